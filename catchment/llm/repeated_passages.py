"""Removing passages that occur more than once anywhere in the corpus.

A passage is found through its windows of consecutive words.  Comparing every window with every
other would move each word dozens of times.  Instead, consecutive windows that share their smallest
run of ``ANCHOR`` words travel together as one packed string, to the partition of that run.  Equal
windows have equal smallest runs, so they meet there, and sorting them counts them exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from catchment.llm.frames import slices, without
from catchment.llm.words import Words, mix, window_hashes
from catchment.sql import q, run

WINDOW = 35
ANCHOR = 4
CHUNK_ROWS = 20_000
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each run of ``size`` values, by doubling the length covered."""
    out, covered = values, 1
    while covered < size:
        step = min(covered, size - covered)
        out = np.minimum(out[:len(out) - step], out[step:])
        covered += step
    return out


def packed_windows(texts: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share an anchor: text, first window, anchor, packed codes end to end, code counts.

    A code stands for two neighbouring words, so a word inside a window is compared twice.  The codes
    that all windows of a run hold travel as one sum of 64 bits; those that only some of them hold follow
    it one by one, first the ones that leave, then the ones that enter."""
    w = Words.of(texts)
    none = np.zeros(0, np.int64)
    if len(w.starts) < window:
        return none, none, none, np.zeros(0, np.uint32), none
    anchors = sliding_minimum(window_hashes(w.hashes, ANCHOR, seed=5), window - ANCHOR + 1)
    codes = (window_hashes(w.hashes, 2, seed=6) >> np.uint64(32)).astype(np.uint32)
    at = np.flatnonzero(w.doc[:len(anchors)] == w.doc[window - 1:])
    if not len(at):
        return none, none, none, np.zeros(0, np.uint32), none
    new = np.append(True, (np.diff(at) > 1) | (anchors[at[1:]] != anchors[at[:-1]]) | (w.doc[at[1:]] != w.doc[at[:-1]]))
    since = np.arange(len(at)) - np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
    new = since % (window - 1) == 0  # a longer run would have no code that all its windows hold
    first = at[new]
    counts = np.diff(np.append(np.flatnonzero(new), len(at)))

    sums = np.append(np.uint64(0), np.cumsum(code_values(codes) * powers(FACTOR, len(codes))))
    shared = (sums[first + window - 1] - sums[first + counts - 1]) * powers(INVERSE, len(codes))[first]
    sizes = 2 * counts
    row, inside = positions(sizes)
    take = first[row] + inside - 2 + np.where(inside - 2 >= counts[row] - 1, window - counts[row], 0)
    packed = codes[np.maximum(take, 0)]
    packed[inside < 2] = shared.view(np.uint32)
    return w.doc[first], first - w.first[w.doc[first]], anchors[first].view(np.int64), packed, sizes


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def code_values(codes: np.ndarray) -> np.ndarray:
    """The 64-bit value that a code adds to the sum of its window."""
    return mix(codes.astype(np.uint64) + np.uint64(1))


def positions(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and place in the row of each element of rows laid end to end."""
    row = np.repeat(np.arange(len(sizes)), sizes)
    return row, np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row]


def binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Byte strings of the given sizes from one flat array."""
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())])


def pack_runs(df: DataFrame, text: str, window: int) -> DataFrame:
    """``anchor``, ``packed``, ``text_key`` (MD5 of the text) and ``first`` (its first window).

    A text that a task has seen before is not sent again."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        names = ["anchor", "packed", "text_key", "first"]
        for batch in batches:
            for lo, hi in slices(batch.column(0), 1 << 20):
                part = batch.column(0).slice(lo, hi - lo)
                keys = [hashlib.md5(t or b"").digest() for t in part.cast(pa.binary()).to_pylist()]
                fresh = [i for i, k in enumerate(keys) if not (k in seen or seen.add(k))]
                doc, first, anchor, codes, sizes = packed_windows(part.take(pa.array(fresh, pa.int64())), window)
                kept = pa.array([keys[i] for i in fresh], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(anchor), binary_array(codes, sizes * 4),
                                                  kept.take(pa.array(doc)), pa.array(first, pa.int32())], names=names)

    return run(f"SELECT {q(text)} AS t FROM {{d}} WHERE {q(text)} IS NOT NULL", d=df).mapInArrow(
        send, "anchor long, packed binary, text_key binary, first int")


def repeated_runs(anchors: np.ndarray, codes: np.ndarray, sizes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that have an equal elsewhere in the rows: row, first window in the row, count."""
    counts = sizes // 2
    starts = np.cumsum(sizes) - sizes
    shared = codes.view(np.uint64)[starts // 2]
    row, place = positions(sizes)
    power = place - 2 + np.where(place - 2 >= counts[row] - 1, window - counts[row], 0)
    terms = code_values(codes) * powers(FACTOR, 2 * window)[np.maximum(power, 0)]
    sums = np.append(np.uint64(0), np.cumsum(terms))
    row, inside = positions(counts)
    at = starts[row] + 2 + inside  # the codes of a window, but for the shared ones, lie side by side
    values = (sums[at + counts[row] - 1] - sums[at] + shared[row]) * powers(INVERSE, window)[inside]
    values = mix(values) ^ anchors.view(np.uint64)[row]
    order = np.argsort(values)
    same = values[order][1:] == values[order][:-1]
    hit = np.zeros(len(values), bool)
    hit[order[1:][same]] = hit[order[:-1][same]] = True
    found = np.flatnonzero(hit)
    new = np.append(True, (np.diff(found) > 1) | (np.diff(row[found]) > 0)) if len(found) else np.zeros(0, bool)
    starts = np.flatnonzero(new)
    return row[found[starts]], inside[found[starts]], np.diff(np.append(starts, len(found)))


def repeated_windows(runs: DataFrame, window: int) -> DataFrame:
    """``text_key``, ``first`` and ``count`` of windows that occur twice or more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["text_key", "first", "count"]

        def counted(table: pa.Table) -> pa.RecordBatch:
            packed = table["packed"].combine_chunks().cast(pa.large_binary())
            offsets = np.frombuffer(packed.buffers()[1], np.int64, len(packed) + 1, packed.offset * 8)
            codes = np.frombuffer(packed.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].view(np.uint32)
            row, inside, n = repeated_runs(table["anchor"].to_numpy(), codes, np.diff(offsets) // 4, window)
            keys = table["text_key"].combine_chunks().take(pa.array(row))
            return pa.RecordBatch.from_arrays([keys, pa.array(table["first"].to_numpy()[row] + inside, pa.int32()),
                                               pa.array(n, pa.int32())], names=names)

        held: list[pa.RecordBatch] = []
        for batch in batches:  # in the order of anchors
            held.append(batch)
            if sum(map(len, held)) >= CHUNK_ROWS:
                table = pa.Table.from_batches(held)
                anchors = table["anchor"].to_numpy()
                cut = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
                if cut:
                    yield counted(table.slice(0, cut))
                    held = table.slice(cut).to_batches()
        if held and sum(map(len, held)):
            yield counted(pa.Table.from_batches(held))

    by_anchor = run("SELECT * FROM {r} DISTRIBUTE BY anchor SORT BY anchor", r=runs)
    return by_anchor.mapInArrow(count, "text_key binary, first int, count int")


def without_words(data: bytes, gone: np.ndarray) -> bytes:
    """``data`` without the runs of words marked in ``gone``; the white space around each run stays."""
    w = Words.of(pa.array([data.decode()]))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    kept, at = [], 0
    for first, after in edges.reshape(-1, 2):
        kept.append(data[at:w.starts[first]])
        at = w.ends[after - 1]
    return b"".join([*kept, data[at:]])


def remove_repeated_passages(df: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """Cut repeated passages out of the text and add ``n_words`` and ``n_removed``.

    A word goes when it lies in a run of ``window`` words that also starts anywhere else, in the same
    text or another; all copies go.  Runs are judged on the input.  The rest of the text keeps its white
    space, as line breaks tell later steps what belongs together.  NULL becomes an empty text with no
    words; repeated rows are copies of each other.  Input columns with the names above are replaced.
    """
    runs = pack_runs(df, text, window)
    whole = run(f"SELECT md5({q(text)}) AS k FROM {{d}} WHERE {q(text)} IS NOT NULL GROUP BY k HAVING count(1) > 1", d=df)
    found = run("""SELECT lower(hex(text_key)) AS _text_key, array_agg(DISTINCT struct(first, count)) AS _runs
                   FROM {w} GROUP BY text_key""", w=repeated_windows(runs, window))
    # Every window of a text with a copy is repeated, so copies need no window of their own.
    marks = run("""SELECT coalesce(w.k, f._text_key) AS _text_key, w.k IS NOT NULL AS _whole, f._runs
                   FROM {f} f FULL OUTER JOIN {w} w ON f._text_key = w.k""", f=found, w=whole)
    rest = without(df, ["n_words", "n_removed", "_text_key", "_whole", "_runs"])
    joined = run(f"SELECT d.*, m._whole, m._runs FROM {{d}} d LEFT JOIN {{m}} m ON md5(d.{q(text)}) = m._text_key",
                 d=rest, m=marks)
    keep = [c for c in rest.columns if c != text]
    schema = T.StructType([*[rest.schema[c] for c in keep], T.StructField(text, T.StringType()),
                           T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = {n: batch.column(i) for i, n in enumerate(batch.schema.names)}
            texts, words, removed = [], [], []
            for value, whole_text, found_runs in zip(column[text], column["_whole"], column["_runs"]):
                data = (value.as_py() or "").encode()
                n = len(data.split())
                gone = np.zeros(n, bool)
                if whole_text.as_py() and n >= window:
                    gone[:] = True
                elif found_runs.is_valid:
                    steps = np.zeros(n + 1, np.int64)
                    for r in found_runs.as_py():
                        steps[r["first"]] += 1
                        steps[r["first"] + r["count"] + window - 1] -= 1
                    gone = np.cumsum(steps)[:-1] > 0
                texts.append((without_words(data, gone) if gone.any() else data).decode())
                words.append(n)
                removed.append(int(gone.sum()))
            yield pa.RecordBatch.from_arrays([*[column[c] for c in keep], pa.array(texts, pa.string()),
                                              pa.array(words, pa.int64()), pa.array(removed, pa.int64())],
                                             names=schema.names)

    return joined.mapInArrow(cut, schema)
