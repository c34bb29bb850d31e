"""Mined phrases against plain counting of all phrases, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from catchment.llm.phrase_mining import frequent_prefixes, mine_phrases
from tests.llm.brute import folded


def plain_phrases(rows: list[tuple[str | None, str | None]], least: int, best: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    totals: Counter = Counter()
    for text, lang in rows:
        held = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", folded(text)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            held.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, held in counts.items():
        frequent = {p: n for p, n in held.items() if len(p) > 1 and n >= least}
        covered = Counter()
        for p, n in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    covered[p[i:i + k]] = max(covered[p[i:i + k]], n)
        found = []
        for p, a in frequent.items():
            if covered[p] < a:
                cuts = [(1000 * a * totals[lang] // (held[p[:k]] * held[p[k:]]), k, held[p[:k]], held[p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def test_phrases_equal_plain_counting(spark):
    rng = random.Random(8)
    words = [*"abcdefgh", "É", "é", "Zwei", "x-y", "漢字"]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n", " - "]) for _ in range(rng.randint(0, 150))),
             rng.choice(["en", "de", "und", None])) for _ in range(150)]
    rows += [(None, "en"), ("", "fr"), ("one two three four five six", "en"), ("go on " * 3000, "de")]
    rows += [("a common closing line of all texts!", "en")] * 40
    docs = spark.createDataFrame([(t, x, 1, "clash") for t, x in rows], "text string, lang string, n int, word string").repartition(5)
    for least, best in ((5, 10_000), (30, 12)):
        got = mine_phrases(docs, least=least, best=best, slice_bytes=2000)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, got.collect())) == plain_phrases(rows, least, best)
    assert mine_phrases(docs.limit(0)).count() == 0


def test_prefix_counts_equal_plain_counting():
    rng = np.random.default_rng(2)
    keys = rng.integers(1, 4, (400, 5))
    keys[np.arange(5) >= rng.integers(2, 6, 400)[:, None]] = 0
    n = rng.integers(1, 5, 400)
    want = Counter()
    for row, times in zip(keys.tolist(), n.tolist()):
        for size in range(2, 6):
            if row[size - 1]:
                want[tuple(row[:size])] += times
    found = frequent_prefixes(keys, n, 20)
    assert {tuple(keys[i, :size].tolist()): c for i, size, c in zip(*found)} == {p: c for p, c in want.items() if c >= 20}
