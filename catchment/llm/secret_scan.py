"""Secrets in texts: fixed patterns, and passwords judged by how hard they are to guess.

Keys and tokens have a form that a pattern finds.  A password has none, but it stands behind a word
such as "password:".  Such a value is cut into dictionary words, dates, repeats, keyboard walks and
plain characters at the least total guessing cost.  Values that stay costly are reported; samples
such as "changeme" are cheap and are not.  The dictionary holds words known from passwords and the
words that most documents of the corpus use, so that ordinary prose is cheap as well.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from catchment.llm.frames import map_texts, saved
from catchment.llm.spans import Span, SpanIndex, code_points, digest, written
from catchment.sql import q, run

KINDS = ["assign", "access", "hex", "password"]

ASSIGN = re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{16,}")
ASSIGN_HINTS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")

# A value behind a word that announces a credential, also as the end of a name such as DB_PASSWORD.
CONTEXT = re.compile(rb"""(?i:password|passwd|passphrase|passcode|pwd|secret|credentials?|login|token|api_?key)["']?\x20*[:=]\x20*["']?([\x21\x23-\x26\x28-\x7e]{6,})""")
CONTEXT_HINTS = (b"pass", b"pwd", b"secret", b"credential", b"login", b"token", b"api")
CLOSING = b",;:.)]}>"  # marks behind a value that belong to the text around it

# Values that name a place or a setting and hold no secret: URLs without a user, paths, names and calls in code.
REFERENCE = re.compile(r"""[A-Za-z][A-Za-z0-9+.-]*://[^@]*
                           |(?:[$%][{(]*|[{<(\[]+)[A-Za-z_]+%?
                           |[~./]*[A-Za-z_]+(?:(?:\.|->|::|/)[A-Za-z_]+)+(?:[(\[][A-Za-z_.,]*)?
                           |[A-Za-z_]+[(\[][A-Za-z_.,]*""", re.VERBOSE)

# Words that people use in passwords and in sample settings, the most common first.
COMMON_WORDS = """password admin welcome login user test example secret changeme default guest root master
letmein qwerty dragon monkey football baseball sunshine princess shadow superman batman hello freedom whatever
trustno summer winter spring autumn love angel flower jordan michael jessica daniel charlie thomas george
computer internet server database system service account private public token value string placeholder sample
your here none null true false insert enter todo redacted hidden removed my new old pass word key api the
company office home family money happy lucky star blue green black white red orange purple silver gold tiger
lion eagle horse pepper cookie cheese coffee chocolate banana apple""".split()
RANK = {w: i + 1 for i, w in enumerate(COMMON_WORDS)}
SHORTEST_WORD, LONGEST_WORD = 3, 20  # of those taken from the corpus
WORD_BUCKETS = 1024
LETTERS = bytes(b + 32 if 65 <= b < 91 else b if 97 <= b < 123 or b > 127 else 32 for b in range(256))
KEY_ROWS = ["`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz"]
LOOKALIKE = str.maketrans("4@310$5!7", "aaeiossit")
DATE = re.compile(r"(?:19|20)\d\d(?:[-./]?(?:0[1-9]|1[0-2])(?:[-./]?(?:0[1-9]|[12]\d|3[01]))?)?|"
                  r"(?:0[1-9]|[12]\d|3[01])[-./]?(?:0[1-9]|1[0-2])[-./]?(?:19|20)?\d\d")
STEP = math.log10(2)  # choosing to start another part


def _walks() -> set[str]:
    rows = [*KEY_ROWS, *(r[::-1] for r in KEY_ROWS)]
    return {r[i:i + 2] for r in rows for i in range(len(r) - 1)}


WALKS = _walks()


def corpus_ranks(df: DataFrame, text: str = "text", most: int = 50_000, least: int = 5) -> dict[str, int]:
    """Words of a guessing dictionary with their ranks: ``COMMON_WORDS``, then the ``most`` words that occur in
    the most documents (at least ``least``; words tied at the last place are left out together).
    Values behind credential words are not counted as words."""
    def packed(seen: Counter[bytes]) -> pa.RecordBatch:
        """The counted words as one row per bucket, so that a shuffle moves few rows."""
        words = [w for w in seen if SHORTEST_WORD <= len(w) <= LONGEST_WORD and w.isascii()]
        buckets = np.fromiter((crc32(w) % WORD_BUCKETS for w in words), np.int32, len(words))
        order = np.argsort(buckets, kind="stable")
        filled, first = np.unique(buckets[order], return_index=True)
        ends = pa.array(np.append(first, len(words)), pa.int32())
        counts = np.fromiter((seen[w] for w in words), np.int64, len(words))[order]
        return pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.ListArray.from_arrays(ends, pa.array(words, pa.binary()).take(pa.array(order))),
                                           pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))], names=["bucket", "words", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for data in batch.column(0).cast(pa.large_binary()).to_pylist():
                seen.update(set((CONTEXT.sub(b" ", data) if has_context(data) else data).translate(LETTERS).split()))
                if len(seen) > 1_000_000:
                    yield packed(seen)
                    seen.clear()
        yield packed(seen)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, parts in groupby(rows, key=lambda row: row[0]):
            total: Counter[bytes] = Counter()
            for _, words, counts in parts:
                for word, n in zip(words, counts):
                    total[word] += n
            known = [(w.decode(), n) for w, n in total.items() if n >= least]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in known], pa.string()), pa.array([n for _, n in known], pa.int64())],
                                             names=["word", "n"])

    counted = run(f"SELECT {q(text)} AS t FROM {{d}} WHERE {q(text)} IS NOT NULL", d=df).mapInArrow(
        count, "bucket int, words array<binary>, counts array<long>")
    added = counted.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(add, "word string, n long")
    known = saved(added, "dictionary-words")
    # The words to keep are found by their counts, so that no task and not the driver sees more than these.
    top = run(f"""WITH steps AS (SELECT n, sum(count(1)) OVER (ORDER BY n DESC) AS upto FROM {{k}} GROUP BY n)
                  SELECT word FROM {{k}} WHERE n >= (SELECT min(n) FROM steps WHERE upto <= {int(most)}) ORDER BY n DESC, word""", k=known)
    words = dict.fromkeys([*COMMON_WORDS, *(r.word for r in top.collect())])
    return {w: i + 1 for i, w in enumerate(words)}


def has_context(data: bytes) -> bool:
    low = data.lower()
    return any(h in low for h in CONTEXT_HINTS)


def guess_cost(value: str, ranks: dict[str, int] = RANK) -> float:
    """Log10 of the guesses that an informed attacker needs, at least, for ``value``; ``ranks`` is the dictionary.

    ``least[i]`` is the cheapest cost of the first ``i`` characters; a plain character costs a factor
    of ten.  Parts end at bounded lengths or at the end of a run, so the cost is linear in the length.
    """
    low = value.lower()
    plain = low.translate(LOOKALIKE)
    n = len(value)
    least = [0.0] + [math.inf] * n

    def offer(i: int, j: int, cost: float) -> None:
        least[j] = min(least[j], least[i] + cost + STEP)

    run_end = walk_end = 0
    for i in range(n):
        least[i + 1] = min(least[i + 1], least[i] + 1)
        for j in range(i + 2, min(n, i + LONGEST_WORD) + 1):
            rank = ranks.get(low[i:j]) or ranks.get(plain[i:j])
            if rank:
                varied = (value[i:j] != low[i:j]) + (low[i:j] not in ranks)
                offer(i, j, math.log10(rank + 1) + varied * math.log10(4))
        found = DATE.match(value, i)
        if found:
            offer(i, found.end(), math.log10(365 * 100))
        if i >= run_end - 1:
            run_end = i + 1
            while run_end < n and low[run_end] == low[i]:
                run_end += 1
            if run_end - i > 2:
                offer(i, run_end, 1 + math.log10(run_end - i))
        for size in range(2, 9):  # a block repeated at once, such as "abcabc"
            if low[i:i + size] == low[i + size:i + 2 * size]:
                offer(i, i + 2 * size, size + math.log10(2))
        if i >= walk_end - 1:
            walk_end = i + 1
            while walk_end < n and low[walk_end - 1:walk_end + 1] in WALKS:
                walk_end += 1
            if walk_end - i > 2:
                offer(i, walk_end, math.log10(47 * (walk_end - i)))
    return least[n]


def base_spans(data: bytes) -> list[Span]:
    """Byte spans of the fixed patterns, by start, then kind."""
    low = data.lower()
    found: list[Span] = []
    if any(h in low for h in ASSIGN_HINTS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(data) if m.end(1) - m.start(1) >= 12]
    if b"AKIA" in data:
        found += [("access", *m.span()) for m in ACCESS.finditer(data) if m.end() - m.start() >= 18]
    found += [("hex", *m.span()) for m in HEX.finditer(data)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def password_spans(data: bytes, base: list[Span], least_cost: float, ranks: dict[str, int]) -> list[Span]:
    """Credential values that are at least ``least_cost`` hard to guess and not within a span of ``base``."""
    if not has_context(data):
        return []
    known, found = SpanIndex(base), []
    for m in CONTEXT.finditer(data):
        value = m[1].rstrip(CLOSING)
        start, end = m.start(1), m.start(1) + len(value)
        if not known.holds(start, end) and not REFERENCE.fullmatch(value.decode()) and guess_cost(value.decode(), ranks) >= least_cost:
            found.append(("password", start, end))
    return found


def find_secrets(data: bytes, least_cost: float, ranks: dict[str, int] = RANK) -> tuple[list[Span], list[Span]]:
    """Spans in code points: those of the fixed patterns, and all."""
    base = base_spans(data)
    extra = password_spans(data, base, least_cost, ranks)
    spans = code_points(data, base + extra)
    return spans[:len(base)], sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_secrets(df: DataFrame, text: str = "text", least_cost: float = 7.0, ranks: dict[str, int] | None = None) -> DataFrame:
    """Add ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` and ``spans``.

    Spans are ``kind:start:end`` in code points (end exclusive), by start, then kind, joined by
    commas.  ``base_sha256`` is the SHA-256 of the fixed patterns' spans alone.  A password must cost
    10 to the power ``least_cost`` guesses by the dictionary ``ranks`` (left out: that of ``df``).  NULL and
    empty texts hold no secrets.  Input columns with the names above are replaced; repeated rows are scanned each.
    """
    ranks = corpus_ranks(df, text) if ranks is None else ranks

    def make(texts: pa.Array) -> list[pa.Array]:
        rows = []
        for data in texts.cast(pa.large_binary()).to_pylist():
            base, spans = find_secrets(data or b"", least_cost, ranks)
            kinds = [k for k, _, _ in base]
            rows.append((*map(kinds.count, KINDS[:3]), digest(base), written(spans)))
        columns = list(zip(*rows))
        return [*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string()),
                pa.array(columns[4], pa.string())]

    fields = [T.StructField(f"n_{k}", T.LongType()) for k in KINDS[:3]]
    return map_texts(df, text, [*fields, T.StructField("base_sha256", T.StringType()),
                                T.StructField("spans", T.StringType())], make)
