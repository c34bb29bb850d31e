"""Plain Python versions of the corpus operators, for comparison on small tables."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

WORD = r"[^\x20\x09-\x0D]+"


def folded(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def quality_statistics(text: str | None) -> tuple[int, ...]:
    words = re.findall(WORD, text or "")
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
    lines = Counter(line for line in (text or "").split("\n") if re.search(WORD, line))
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            sum(n - 1 for n in lines.values()), len(covered))


def without_repeats(texts: list[str | None], window: int) -> list[tuple[int, int, str, str]]:
    """Words, removed words, the text without the removed passages, and the kept words joined by spaces."""
    words = [re.findall(WORD, t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for t, w in zip(texts, words):
        gone = {i + j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(window)}
        pieces = re.split(f"({WORD})", t or "")  # white space at even places, words at odd ones
        left = "".join(x for i, x in enumerate(pieces)
                       if not (i // 2 in gone if i % 2 else i // 2 - 1 in gone and i // 2 in gone))
        out.append((len(w), len(gone), left, " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def near_duplicate_groups(keys: list[int], texts: list[str | None]) -> list[tuple[int, int, int]]:
    sets = []
    for t in texts:
        w = re.findall(WORD, folded(t))
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()})
    parent = list(range(len(sets)))

    def root(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    holders = defaultdict(list)
    for i, shingles in enumerate(sets):
        same = Counter(j for s in shingles for j in holders[s])
        for s in shingles:
            holders[s].append(i)
        for j, n in same.items():
            if 100 * n >= 75 * (len(shingles) + len(sets[j]) - n):
                parent[root(i)] = root(j)
    name = {}
    for i, key in enumerate(keys):
        name[root(i)] = min(key, name.get(root(i), key))
    return sorted((key, len(sets[i]), name[root(i)]) for i, key in enumerate(keys))


def best_documents(texts: list[str | None], query: int, k: int) -> list[tuple[float, int]]:
    bags = [Counter(re.findall(WORD, folded(t))) for t in texts]
    held, lengths = Counter(w for b in bags for w in b), [sum(b.values()) for b in bags]
    mean, found = sum(lengths) / len(bags), []
    for i, bag in enumerate(bags):
        score = sum(n * math.log(1 + (len(bags) - held[w] + .5) / (held[w] + .5))
                    * bag[w] * 2.2 / (bag[w] + 1.2 * (.25 + .75 * lengths[i] / mean)) for w, n in bags[query].items() if w in bag)
        if score:
            found.append((score, i))
    return sorted(found, key=lambda x: (-x[0], x[1]))[:k]
