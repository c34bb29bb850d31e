"""Packing whole documents into as few token windows as possible by the sum-of-squares rule.

A document stays whole unless it is longer than a window; then whole windows are cut off its end.  Pieces
are placed from the longest to the shortest.  Each goes where the squared numbers of open windows per
remaining gap add up to the least, which keeps gaps of many different sizes at hand for what follows.  A
new window opens only where no open one has room.

Tasks pack what they read, a slice of text at a time, and nearly full windows leave at once.  Pieces in
windows with a larger gap are packed again, together with those of other slices.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from catchment.llm.bpe import SETTLED, known_pieces, merge_table
from catchment.llm.frames import saved, slices, without
from catchment.llm.pieces import piece_pattern
from catchment.sql import cols, run

WINDOW = 2048
END_ID = 0
# Windows with at most this share of padding are not packed again.
SMALL_GAP = 1 / 256
# Pieces that one task packs again (some 20 bytes each).
PIECES_PER_TASK = 500_000
# A longer text goes through the encoder that works in batched merge rounds, whatever its words are.
LONG_TEXT = 4 << 20


def least_squares(sizes: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """A window number, from 0, for each size of 1 to ``window``."""
    at = np.zeros(len(sizes), np.int64)
    gaps = np.zeros(window + 1, np.int64)  # open windows by gap
    windows: list[list[int]] = [[] for _ in range(window + 1)]
    opened = 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        now = gaps[size:]
        fits = np.flatnonzero(now)
        if len(fits):
            # Moving a window from gap g to g - size changes the sum of squares by twice this, plus a constant
            # (a full window is no longer counted).
            change = gaps[fits] - now[fits]
            if fits[0] == 0:
                change[0] = -now[0] - 1
            left = int(fits[np.argmin(change)])
            gaps[left + size] -= 1
            at[i] = windows[left + size].pop()
        else:
            left = window - size
            at[i] = opened
            opened += 1
        if left:
            gaps[left] += 1
            windows[left].append(int(at[i]))
    return at


def offsets_within(at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """What lies before each piece in its window, pieces being in the given order."""
    order = np.argsort(at, kind="stable")
    before = np.cumsum(sizes[order]) - sizes[order]
    first = np.append(True, np.diff(at[order]) > 0)[:len(order)]
    out = np.zeros(len(at), np.int64)
    out[order] = before - np.maximum.accumulate(np.where(first, before, 0))
    return out


@lru_cache(maxsize=2)
def text_encoder(tokenizer_file: str):
    """A function from a text to its token ids.

    Ranked merges in native code serve texts of settled characters; the rest goes through the batched merge
    rounds, which fall back on the tokenizer's own splitting."""
    import re

    import tiktoken

    from catchment.llm.bpe import SPLIT

    table = merge_table(tokenizer_file)
    special = dict(table.special)
    ranks = {b: i for i, b in enumerate(table.token_bytes) if i not in special.values()}
    fast = tiktoken.Encoding("ranked", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    find = re.compile(piece_pattern(list(special))).findall
    known = known_pieces(tokenizer_file)

    def encode(text: str) -> np.ndarray:
        if len(text) < LONG_TEXT and (text.isascii() or max(text) < chr(SETTLED)):
            return fast.encode_to_numpy(text, allowed_special="all")
        return known.texts([find(text)])[0]

    return encode


def pack_whole(df: DataFrame, tokenizer_file: str, text: str = "text", window: int = WINDOW, end_id: int = END_ID,
               slice_bytes: int = 8 << 20) -> DataFrame:
    """One row per piece: ``df`` without its text column, with ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length``, ``token_ids`` (little-endian unsigned 32-bit), ``sequence_id`` and ``offset`` (ids
    before it in its sequence).

    Sequences hold at most ``window`` ids and have no gaps between pieces.  Only documents longer than a window
    are cut, and only their first piece may be shorter than a window.  NULL and empty texts are packed as their end
    id alone.  Repeated rows are packed each.  Input columns with the names above are replaced.
    """
    made = [T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
            T.StructField("token_ids", T.BinaryType()), T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
            T.StructField("_gap", T.LongType())]
    rest = without(df, [f.name for f in made if f.name != text.lower()])
    keep = [c for c in rest.columns if c.lower() != text.lower()]
    schema = T.StructType([*[rest.schema[c] for c in keep], *made])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, sequence = text_encoder(tokenizer_file), TaskContext.get().partitionId() << 40
        end = np.array([end_id], "<u4")
        for batch in joined(batches, slice_bytes):
            texts = batch.column(batch.schema.get_field_index(text))
            for lo, hi in slices(texts, slice_bytes):
                ids = [np.concatenate([encode(t or ""), end]).astype("<u4") for t in texts.slice(lo, hi - lo).to_pylist()]
                doc, piece, start, length = whole_pieces(np.array([len(x) for x in ids]), window)
                at = least_squares(length, window)
                blobs = [ids[d][a:a + n].tobytes() for d, a, n in zip(doc.tolist(), start.tolist(), length.tolist())]
                rows = pa.array(doc + lo)
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(batch.schema.get_field_index(c)).take(rows) for c in keep], pa.array(piece, pa.int32()),
                     pa.array(start), pa.array(length), pa.array(blobs, pa.binary()), pa.array(at + sequence),
                     pa.array(offsets_within(at, length)), pa.array(window - np.bincount(at, length).astype(np.int64)[at])],
                    names=schema.names)
                sequence += int(at.max()) + 1

    packed = saved(rest.mapInArrow(pack, schema), "packed-slices")
    return packed_again(packed, window).drop("_gap")


def joined(batches: Iterator[pa.RecordBatch], slice_bytes: int) -> Iterator[pa.RecordBatch]:
    """Batches put together until they hold about ``slice_bytes``, so that a slice is not cut short."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= slice_bytes:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def whole_pieces(tokens: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, number, start and length of each piece: a first one that takes up the rest, then whole windows."""
    counts = -(-tokens // window)
    doc = np.repeat(np.arange(len(tokens)), counts)
    piece = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = tokens - (counts - 1) * window
    return doc, piece, np.where(piece > 0, first[doc] + (piece - 1) * window, 0), np.where(piece > 0, window, first[doc])


def packed_again(packed: DataFrame, window: int) -> DataFrame:
    """``packed`` with the pieces of all windows that have a larger gap packed anew.

    Only lengths are gathered, a bounded number per task; the ids join their new places by a shuffle."""
    least = int(window * SMALL_GAP)
    loose = run(f"SELECT sequence_id AS old_id, offset AS old_offset, length FROM {{p}} WHERE _gap > {least}", p=packed)
    tasks = -(-loose.count() // PIECES_PER_TASK)
    if not tasks:
        return packed

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        held = [b for b in batches if b.num_rows]
        if held:
            whole = pa.concat_batches(held)
            sizes = whole.column(2).to_numpy()
            at = least_squares(sizes, window)
            # Negative numbers are free: the first packing counts from 0 upwards.
            yield pa.RecordBatch.from_arrays(
                [*whole.columns[:2], pa.array(-1 - at - (TaskContext.get().partitionId() << 40)), pa.array(offsets_within(at, sizes))],
                names=["old_id", "old_offset", "new_id", "new_offset"])

    places = saved(loose.coalesce(tasks).mapInArrow(place, "old_id long, old_offset long, new_id long, new_offset long"), "packed-again")
    names = cols([c for c in packed.columns if c not in ("sequence_id", "offset", "_gap")])
    return run(f"""SELECT {names}, sequence_id, offset, _gap FROM {{p}} WHERE _gap <= {least}
                   UNION ALL
                   SELECT {names}, new_id AS sequence_id, new_offset AS offset, _gap
                   FROM {{p}} JOIN {{n}} ON sequence_id = old_id AND offset = old_offset WHERE _gap > {least}""", p=packed, n=places)
