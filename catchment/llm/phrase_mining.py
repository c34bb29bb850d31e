"""Phrases whose words follow each other more often than chance would have it.

A text is cut into pieces at punctuation and line ends, and every position in a piece starts a suffix of up to
five words.  Suffixes are sorted by a multikey quicksort of pointers: a group is split by one word into those
before, equal and after it, and the equal ones are split by their next word.  The size of an equal group is the
count of the phrase its members start with, so groups that are too small are abandoned unsorted.

Suffixes travel to their task by their leading words.  Before that, a table of counters of fixed size, filled from
all texts, gives an upper bound on how often any one, two or three words occur; a suffix ends where a bound shows
that no longer phrase can be frequent, and equal suffixes of a task travel once, with their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from catchment.llm.frames import saved, slices
from catchment.llm.words import SPACE, Words, mix, series, window_hashes
from catchment.sql import q, run

LONGEST = 5
COUNTER_BITS = 24
TABLES = 2  # a run of words has a counter in each table, and the lower one bounds how often it occurs
PART_BITS = 18  # counters travel in parts of this size
ROWS_PER_TASK = 250_000

BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(10, 14)]] = True
KEYS = [f"w{i}" for i in range(1, LONGEST + 1)]


class Suffixes:
    """Words of a slice of texts as 64-bit keys that differ between languages, and which words go on."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        self.words = Words.of(texts, lower=True, space=SPACE | BREAKS)
        coded = langs.cast(pa.string()).fill_null("und").dictionary_encode()
        self.langs, self.lang_of = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False)
        seeds = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in self.langs] + [0], np.uint64)
        keys = mix(self.words.hashes ^ seeds[self.lang_of[self.words.doc]])
        self.keys = np.where(keys == 0, np.uint64(1), keys)  # 0 marks a suffix's end
        breaks = np.append(0, np.cumsum(BREAKS[self.words.data], dtype=np.int64))
        w = self.words
        self.goes_on = (breaks[w.starts[1:]] == breaks[w.ends[:-1]]) & (w.doc[1:] == w.doc[:-1])

    def counters(self, size: int) -> list[np.ndarray]:
        """The counters of each run of ``size`` words, whether or not it lies within one piece; one array per table."""
        hashes = mix(self.keys) if size == 1 else window_hashes(self.keys, size, seed=10 + size)
        mask = np.uint64((1 << COUNTER_BITS) - 1)
        return [(hashes >> np.uint64(i * COUNTER_BITS) & mask).astype(np.int64) + (i << COUNTER_BITS) for i in range(TABLES)]

    def within(self, size: int) -> np.ndarray:
        """Whether the run of ``size`` words from each position lies within one piece."""
        n = max(0, len(self.keys) - size + 1)
        out = np.ones(n, bool)
        for i in range(size - 1):
            out &= self.goes_on[i:i + n]
        return out


def text_slices(batches: Iterator[pa.RecordBatch], slice_bytes: int) -> Iterator[Suffixes]:
    for batch in batches:
        for lo, hi in slices(batch.column(0), slice_bytes):
            yield Suffixes(batch.column(0).slice(lo, hi - lo), batch.column(1).slice(lo, hi - lo))


def plausible_runs(texts: DataFrame, least: int, slice_bytes: int) -> np.ndarray:
    """One bit per counter: whether runs of words that it counts may occur ``least`` times."""
    part = 1 << PART_BITS

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(TABLES << COUNTER_BITS, "<u4")
        for s in text_slices(batches, slice_bytes):
            for size in (1, 2, 3):
                for at in s.counters(size):
                    np.add.at(counts, at[s.within(size)], np.uint32(1))
        # A count of at least the limit needs no exact value.
        counts = np.minimum(counts, np.uint32(least), out=counts).reshape(-1, part)
        filled = np.flatnonzero(counts.any(axis=1))
        blobs = [pa.compress(counts[i].tobytes(), codec="zstd", asbytes=True) for i in filled.tolist()]
        yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.array(blobs, pa.binary())], names=["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, blob in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts = np.frombuffer(pa.decompress(blob, part * 4, codec="zstd", asbytes=True), "<u4")
                sums[number] = np.minimum(sums.get(number, 0) + counts, least).astype(np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([np.packbits(s >= least).tobytes() for s in sums.values()], pa.binary())],
                                         names=["part", "bits"])

    filled = texts.mapInArrow(fill, "part int, counts binary").repartition("part").mapInArrow(add, "part int, bits binary")
    bits = np.zeros((TABLES << COUNTER_BITS - PART_BITS, part // 8), np.uint8)
    for r in filled.collect():  # 4 MB in all
        bits[r.part] = np.frombuffer(r.bits, np.uint8)
    return bits.ravel()


class Tally:
    """Distinct keys with their counts, and one row of other columns for each."""

    def __init__(self) -> None:
        self.keys, self.counts, self.rest = np.zeros(0, np.uint64), np.zeros(0, np.int64), None

    def add(self, keys: np.ndarray, rest: pa.Table) -> None:
        """Count ``keys``; ``rest`` belongs to the distinct ones in rising order."""
        distinct, counts = np.unique(keys, return_counts=True)
        self.keys, first, which = np.unique(np.concatenate([self.keys, distinct]), return_index=True, return_inverse=True)
        self.counts = np.bincount(which, np.concatenate([self.counts, counts])).astype(np.int64)
        self.rest = (pa.concat_tables([self.rest, rest]) if self.rest is not None else rest).take(pa.array(first))


def key_columns(keys: np.ndarray) -> dict[str, np.ndarray]:
    """Keys of up to five words per row as signed integers, 0 after the last word."""
    filled = np.zeros((len(keys), LONGEST), np.uint64)
    filled[:, :keys.shape[1]] = keys
    return {name: np.ascontiguousarray(filled[:, i]).view(np.int64) for i, name in enumerate(KEYS)}


def counted_suffixes(texts: DataFrame, bits: np.ndarray, slice_bytes: int, most: int = 1_000_000) -> DataFrame:
    """Rows of three kinds, each with a number ``n``: words (``lang``, ``word`` and its key ``w1``), all words of a
    language (no ``word``), and suffixes (no ``lang``, keys ``w1`` to ``w5``, 0 after the last word)."""
    shared = texts.sparkSession.sparkContext.broadcast(bits)
    schema = pa.schema([("lang", pa.string()), ("word", pa.string()), *[(k, pa.int64()) for k in KEYS], ("n", pa.int64())])

    def rows(columns: pa.Table, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        held = {c: columns.column(c) for c in columns.column_names} | {"n": pa.array(n, pa.int64())}
        nothing = {f.name: pa.nulls(len(n), f.type) for f in schema}
        yield from pa.table({**nothing, **held}, schema=schema).to_batches(max_chunksize=100_000)

    def words_of(s: Suffixes, at: np.ndarray) -> pa.Table:
        raw = s.words.data.tobytes()
        spelled = [raw[a:b] for a, b in zip(s.words.starts[at].tolist(), s.words.ends[at].tolist())]
        return pa.table({"lang": pa.array(s.langs, pa.string()).take(pa.array(s.lang_of[s.words.doc[at]])),
                         "word": pa.array(spelled, pa.binary()).cast(pa.string()), "w1": s.keys[at].view(np.int64)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, totals = shared.value, {}
        words, suffixes = Tally(), Tally()
        for s in text_slices(batches, slice_bytes):
            for lang, n in zip(s.langs, np.bincount(s.lang_of[s.words.doc], minlength=len(s.langs)).tolist()):
                totals[lang] = totals.get(lang, 0) + n
            likely = {}
            for size in (1, 2, 3):
                likely[size] = s.within(size)
                for at in s.counters(size):
                    likely[size] &= (table[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
            known = np.flatnonzero(likely[1])
            words.add(s.keys[known], words_of(s, known[np.unique(s.keys[known], return_index=True)[1]]))
            starts = np.flatnonzero(likely[2])
            keys = np.zeros((len(starts), LONGEST), np.uint64)
            keys[:, 0], keys[:, 1] = s.keys[starts], s.keys[starts + 1]
            on = np.arange(len(starts))
            for i in range(2, LONGEST):
                on = on[starts[on] + i - 2 < len(likely[3])]
                on = on[likely[3][starts[on] + i - 2]]
                keys[on, i] = s.keys[starts[on] + i]
            whole = mix((keys * series(20, LONGEST)).sum(axis=1, dtype=np.uint64))
            suffixes.add(whole, pa.table(key_columns(keys[np.unique(whole, return_index=True)[1]])))
            for tally in (words, suffixes):
                if len(tally.keys) > most:
                    yield from rows(tally.rest, tally.counts)
                    tally.__init__()
        for tally in (words, suffixes):
            if len(tally.keys):
                yield from rows(tally.rest, tally.counts)
        yield from rows(pa.table({"lang": pa.array(totals, pa.string())}), np.array([*totals.values()], np.int64))

    return texts.mapInArrow(count, f"lang string, word string, {', '.join(f'{k} long' for k in KEYS)}, n long")


def frequent_prefixes(keys: np.ndarray, n: np.ndarray, least: int) -> tuple[list[int], list[int], list[int]]:
    """A suffix, a number of words (at least two) and a count for each run of words that suffixes start with
    ``least`` times or more.  ``keys`` has one row per suffix and ``n`` says how often it occurs."""
    found: tuple[list[int], list[int], list[int]] = [], [], []
    groups = [(np.arange(len(keys)), 0)]
    while groups:
        group, depth = groups.pop()
        key = keys[group, depth]
        pivot = key[len(key) // 2]
        for part, equal in ((group[key < pivot], False), (group[key > pivot], False), (group[key == pivot], True)):
            total = int(n[part].sum())
            if total < least or equal and not pivot:
                continue
            if equal and depth:
                found[0].append(int(part[0]))
                found[1].append(depth + 1)
                found[2].append(total)
            if not equal or depth + 1 < LONGEST:
                groups.append((part, depth + equal))
    return found


def phrase_counts(suffixes: DataFrame, tasks: int, least: int) -> DataFrame:
    """``phrase`` (keys of two to five words) and ``n`` for all phrases that occur at least ``least`` times.

    Tasks take ranges of the order by leading words, so that a phrase which very many suffixes start with is
    spread over several.  Phrases at the ends of a range may go on in the next one: their counts are always
    reported, and added up afterwards."""
    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        whole = pa.Table.from_batches(held)
        keys = np.column_stack([whole.column(k).to_numpy() for k in KEYS])
        n = whole.column("n").to_numpy()
        ends = keys[np.lexsort(keys[:, ::-1].T)[[0, -1]]]
        at, sizes, counts = frequent_prefixes(keys, n, least)
        phrases = {tuple(keys[i, :size].tolist()): count for i, size, count in zip(at, sizes, counts)}
        for end in ends:
            same = np.ones(len(keys), bool)
            for depth in range(LONGEST):
                same &= keys[:, depth] == end[depth]
                if depth and end[depth]:
                    phrases[tuple(end[:depth + 1].tolist())] = int(n[same].sum())
        yield pa.RecordBatch.from_arrays([pa.array(phrases, pa.list_(pa.int64())), pa.array(phrases.values(), pa.int64())], names=["phrase", "n"])

    sent = suffixes.select(*KEYS, "n").repartitionByRange(tasks, *KEYS)
    return run(f"SELECT phrase, sum(n) AS n FROM {{p}} GROUP BY phrase HAVING sum(n) >= {int(least)}",
               p=sent.mapInArrow(mine, "phrase array<long>, n long"))


def mine_phrases(df: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, best: int = 2000,
                 slice_bytes: int = 2 << 20) -> DataFrame:
    """The ``best`` phrases of each language: ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (its occurrences), ``l`` and
    ``r`` (those of its parts), ``n`` (words of the language) and ``score``.

    Words are lower-cased from A to Z and separated by spaces and tabs; phrases have two to five of them and do not
    cross punctuation marks or line ends.  A phrase that occurs ``least`` times or more is scored by
    ``floor(1000 * a * n / (l * r))`` at the cut into two parts where that is lowest (the first of equal ones).  A
    phrase that never occurs outside a longer frequent one is left out.  Ties in the score go to the more frequent
    phrase, then to the first in byte order.  NULL texts hold no words; a NULL language counts as ``und``.
    """
    texts = run(f"SELECT {q(text)} AS text, coalesce({q(lang)}, 'und') AS lang FROM {{t}} WHERE {q(text)} IS NOT NULL", t=df)
    counted = saved(counted_suffixes(texts, plausible_runs(texts, least, slice_bytes), slice_bytes), "phrase-suffixes")
    suffixes = run("SELECT * FROM {c} WHERE lang IS NULL", c=counted)
    words = saved(run(f"""SELECT lang, w1 AS key, max(word) AS word, sum(n) AS n FROM {{c}} WHERE lang IS NOT NULL
                          GROUP BY lang, w1 HAVING w1 IS NULL OR sum(n) >= {int(least)}""", c=counted), "phrase-words")
    phrases = saved(phrase_counts(suffixes, max(1, suffixes.count() // ROWS_PER_TASK), least), "phrase-counts")
    return run(f"""
      WITH counts AS (SELECT phrase, n FROM {{p}} UNION ALL SELECT array(key), n FROM {{w}} WHERE key IS NOT NULL),
      inner_most AS (  -- how often the most frequent longer phrase around each phrase occurs
        SELECT part AS phrase, max(n) AS n
        FROM (SELECT n, explode(flatten(transform(sequence(2, size(phrase) - 1), s ->
                          transform(sequence(1, size(phrase) - s + 1), b -> slice(phrase, b, s))))) AS part
              FROM {{p}} WHERE size(phrase) > 2)
        GROUP BY part),
      kept AS (SELECT p.* FROM {{p}} p LEFT JOIN inner_most i ON p.phrase = i.phrase WHERE i.n IS NULL OR i.n < p.n),
      cuts AS (SELECT phrase, n AS a, k, slice(phrase, 1, k) AS first_part, slice(phrase, k + 1, size(phrase) - k) AS second_part
               FROM kept LATERAL VIEW explode(sequence(1, size(phrase) - 1)) e AS k),
      scored AS (
        SELECT c.phrase, c.a, c.k, f.n AS l, s.n AS r, t.n AS n, w.lang,
               -- Products may pass 64 bits; decimals hold 38 digits.
               (CAST(1000 * c.a AS DECIMAL(19, 0)) * CAST(t.n AS DECIMAL(19, 0)))
                 div (CAST(f.n AS DECIMAL(19, 0)) * CAST(s.n AS DECIMAL(19, 0))) AS score
        FROM cuts c JOIN counts f ON c.first_part = f.phrase JOIN counts s ON c.second_part = s.phrase
        JOIN {{w}} w ON c.phrase[0] = w.key JOIN {{w}} t ON t.key IS NULL AND t.lang = w.lang),
      lowest AS (SELECT phrase, lang, a, n, min(struct(score, k, l, r)) AS cut FROM scored GROUP BY phrase, lang, a, n),
      spelled AS (
        SELECT o.phrase, array_join(transform(array_sort(collect_list(struct(o.i, w.word))), x -> x.word), ' ') AS spelling
        FROM (SELECT phrase, i, key FROM lowest LATERAL VIEW posexplode(phrase) e AS i, key) o JOIN {{w}} w ON o.key = w.key
        GROUP BY o.phrase),
      ranked AS (
        SELECT l.lang, row_number() OVER (PARTITION BY l.lang ORDER BY l.cut.score DESC, l.a DESC, s.spelling) AS rank,
               s.spelling AS phrase, l.a, l.cut.l AS l, l.cut.r AS r, l.n, l.cut.score AS score
        FROM lowest l JOIN spelled s ON l.phrase = s.phrase)
      SELECT lang, CAST(rank AS LONG) AS rank, phrase, a, l, r, n, score FROM ranked WHERE rank <= {int(best)}""", p=phrases, w=words)
