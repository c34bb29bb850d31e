"""Packing documents into token windows of equal capacity by Karmarkar-Karp differencing.

A document is tokenized and ends with one end id.  What fills whole windows is cut off; the rests
are spread over as few windows as their sum allows.  Each rest starts as a partition of its own, and
the two partitions with the largest imbalance are merged again and again, the fullest windows of
one with the emptiest of the other, until one partition with nearly equal windows is left.  When a
window exceeds the capacity, the window count rises and the merging starts again.
"""

from __future__ import annotations

import heapq
from bisect import insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from catchment.llm.bpe import merge_table
from catchment.llm.frames import slices, without
from catchment.llm.pieces import PieceIds

WINDOW = 2048
END_ID = 1

# How the tokenizer splits a word, and the first character that may combine with the one before it.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
COMBINING = chr(0x300)


def balanced_windows(sizes: np.ndarray, count: int) -> np.ndarray:
    """A window (0 to ``count - 1``) for each positive size, the windows' sums nearly equal."""
    owner = np.arange(len(sizes))  # points to an item of the same window
    # A partition: its non-empty windows in rising order, each as its sum and one of its items.
    heap = [(-s, i, [(s, i)]) for i, s in enumerate(sizes.tolist())]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, windows = heapq.heappop(heap)
        _, _, others = heapq.heappop(heap)
        if len(others) > len(windows):
            windows, others = others, windows
        meet = max(0, len(windows) + len(others) - count)
        # The emptiest windows of one meet the fullest of the other; the rest stay as they are.
        met = []
        for (s, item), (t, other) in zip(windows[:meet], others[::-1]):
            owner[other] = item
            met.append((s + t, item))
        del windows[:meet]
        joined = met + others[:len(others) - meet]
        if len(joined) < 8:
            for window in joined:
                insort(windows, window)
        else:
            windows = sorted(windows + joined)
        heapq.heappush(heap, ((windows[0][0] if len(windows) == count else 0) - windows[-1][0], i, windows))
    while (owner != owner[owner]).any():
        owner = owner[owner]
    return np.unique(owner, return_inverse=True)[1]


def place(sizes: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, int]:
    """Windows for sizes of 1 to ``window``, none above the capacity, and how many there are."""
    if not len(sizes):
        return np.zeros(0, np.int64), 0
    count = -(-int(sizes.sum()) // window)
    while True:
        at = balanced_windows(sizes, count)
        if np.bincount(at, sizes).max() <= window:
            return at, int(at.max()) + 1
        count += max(1, count // 200)


@lru_cache(maxsize=2)
def word_ids(tokenizer_file: str) -> PieceIds:
    """Token ids per white-space word, for a tokenizer that drops white space and folds case.

    New words below the first combining character are split and merged in batches; the library
    encodes the others, and those that may hold a special string."""
    import regex
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    find, table = regex.compile(SPLIT).findall, merge_table(tokenizer_file)

    def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        parts, counts, others = [], np.zeros(len(words), np.int64), []
        for i, word in enumerate(words):
            word = word.decode()
            if "<" in word or not word.isascii() and max(word) >= COMBINING:
                others.append(i)
            else:
                found = find(word.lower())
                parts += found
                counts[i] = len(found)
        ids, sizes = table.encode_words([p.encode() for p in parts])
        lengths = np.diff(np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts))])
        if others:
            encoded = [e.ids for e in tokenizer.encode_batch_fast([words[i].decode() for i in others], add_special_tokens=False)]
            at = np.repeat(np.append(0, np.cumsum(lengths))[others], list(map(len, encoded)))
            ids = np.insert(ids, at, [t for e in encoded for t in e])
            lengths[others] = list(map(len, encoded))
        return ids, lengths

    return PieceIds(encode, most=400_000)


def pack_texts(df: DataFrame, tokenizer_file: str, text: str = "text", window: int = WINDOW,
               end_id: int = END_ID, slice_bytes: int = 8 << 20) -> DataFrame:
    """One row per piece: ``df`` without its text column, with ``start`` (ids of the document before
    the piece), ``length``, ``token_ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (with the
    end id), ``sequence_id`` and ``offset`` (ids before it in its sequence).

    Pieces of one sequence have offsets without gaps, and no sequence is longer than ``window``.
    NULL and empty texts are packed as their end id alone.  Repeated rows are packed each.  Input
    columns with the names above are replaced.  The tokenizer must drop white space between words.
    Documents are packed together within one input partition, about ``slice_bytes`` of text at a
    time, so the job needs no shuffle; the last window of each slice may hold more padding.
    """
    made = [T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
            T.StructField("token_ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
            T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    rest = without(df, [f.name for f in made])
    keep = [c for c in rest.columns if c != text]
    schema = T.StructType([*[rest.schema[c] for c in keep], *made])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        sequence = TaskContext.get().partitionId() << 40
        vocabulary = word_ids(tokenizer_file)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text))
            for lo, hi in slices(texts, slice_bytes):
                ids, offsets = encode_parts(vocabulary, texts.slice(lo, hi - lo))
                piece = cut_pieces(np.diff(offsets) + 1, window)
                sequence_of, offset, used = arrange(piece["length"], window)
                data = ids.astype("<u4").tobytes()
                end = int(end_id).to_bytes(4, "little")
                begins = offsets[piece["doc"]] + piece["start"]
                stops = np.minimum(begins + piece["length"], offsets[piece["doc"] + 1])
                last = piece["start"] + piece["length"] == piece["doc_tokens"]
                blobs = [data[a * 4:b * 4] + end if z else data[a * 4:b * 4]
                         for a, b, z in zip(begins.tolist(), stops.tolist(), last.tolist())]
                rows = pa.array(piece["doc"] + lo)
                kept = [batch.column(batch.schema.get_field_index(c)).take(rows) for c in keep]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array(piece["start"]), pa.array(piece["length"]), pa.array(blobs, pa.binary()),
                     pa.array(piece["doc_tokens"]), pa.array(sequence_of + sequence), pa.array(offset)],
                    names=schema.names)
                sequence += used

    return rest.mapInArrow(run, schema)


def encode_parts(vocabulary: PieceIds, texts: pa.Array, part_bytes: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, end to end, and the offsets of each text.

    Only the ids stay in memory: words and their numbers take ten times the text's size, so they are made for about
    ``part_bytes`` of text at a time."""
    parts, lengths = [], []
    for lo, hi in slices(texts, part_bytes):
        ids, offsets = vocabulary.texts([(t or "").encode().split() for t in texts.slice(lo, hi - lo).to_pylist()])
        parts.append(ids)
        lengths.append(np.diff(offsets))
    return np.concatenate(parts), np.append(0, np.cumsum(np.concatenate(lengths)))


def cut_pieces(tokens: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """Pieces of documents with these token counts: whole windows, then the rest."""
    counts = -(-tokens // window)
    doc = np.repeat(np.arange(len(tokens)), counts)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)) * window
    return {"doc": doc, "start": start, "length": np.minimum(window, tokens[doc] - start), "doc_tokens": tokens[doc]}


def arrange(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of each piece, and the number of sequences."""
    full = lengths == window
    sequence = np.zeros(len(lengths), np.int64)
    sequence[~full], used = place(lengths[~full], window)
    sequence[full] = used + np.arange(int(full.sum()))
    order = np.argsort(sequence, kind="stable")
    before = np.cumsum(lengths[order]) - lengths[order]
    first = np.append(True, np.diff(sequence[order]) > 0)
    offset = np.zeros(len(lengths), np.int64)
    offset[order] = before - np.maximum.accumulate(np.where(first, before, 0))
    return sequence, offset, used + int(full.sum())
