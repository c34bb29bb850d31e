"""Byte-level BPE in batched numpy merge rounds.

The symbols of many words lie in one flat array.  Each round finds, for every word, its adjacent
pair of lowest rank (a binary search over the sorted pair keys) and merges that pair's occurrences,
so a round costs a few array passes however many words there are.  Words that have no pair left
leave the array.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from catchment.llm.frames import map_texts, slices, without
from catchment.llm.pieces import PieceIds, piece_pattern

NONE = np.int64(1 << 40)

# How a byte-level tokenizer splits a text; it agrees with the library below the first code point
# whose Unicode class differs between versions.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SETTLED = 0x530


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary: itself where it
    is printable, otherwise the next free character from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class MergeTable:
    """Vocabulary and merges of a byte-level BPE tokenizer file, with or without a mark at word ends."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        symbols = byte_symbols()
        self.byte_ids = np.array([vocab[s] for s in symbols], np.int64)
        end = spec["model"].get("end_of_word_suffix") or ""
        self.last_ids = np.array([vocab[s + end] for s in symbols], np.int64)
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        back = {s: b for b, s in enumerate(symbols)}
        self.token_bytes = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(back[c] for c in token)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or ``NONE``."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NONE)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of non-empty words, end to end, and the number of ids of each."""
        if not words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data, ends = np.frombuffer(b"".join(words), np.uint8), np.cumsum(lengths) - 1
        symbols = self.byte_ids[data]
        symbols[ends] = self.last_ids[data[ends]]
        word = np.repeat(np.arange(len(words)), lengths)
        done_ids, done_words = [], []
        rank = np.full(len(symbols), NONE)
        inside = np.flatnonzero(word[:-1] == word[1:])
        rank[inside] = self.rank(symbols[inside], symbols[inside + 1])
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(word)))
            best = np.minimum.reduceat(rank, starts)
            if (best == NONE).any():
                still = np.repeat(best != NONE, sizes)
                done_ids.append(symbols[~still])
                done_words.append(word[~still])
                symbols, word, rank = symbols[still], word[still], rank[still]
                sizes, best = sizes[best != NONE], best[best != NONE]
                if not len(symbols):
                    break
            chosen = np.flatnonzero(rank == np.repeat(best, sizes))
            # In a run such as "aaa" the pairs overlap: take the first, third, ... of the run.
            fresh = np.append(True, np.diff(chosen) != 1)
            if not fresh.all():
                run_start = np.maximum.accumulate(np.where(fresh, chosen, 0))
                chosen = chosen[(chosen - run_start) % 2 == 0]
            symbols[chosen] = self.merged[rank[chosen]]
            keep = np.ones(len(symbols), bool)
            keep[chosen + 1] = False
            at = np.cumsum(keep)[chosen] - 1
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            touched = np.concatenate([at, at[at > 0] - 1])
            rank[touched] = NONE
            touched = touched[touched + 1 < len(word)]
            touched = touched[word[touched] == word[touched + 1]]
            rank[touched] = self.rank(symbols[touched], symbols[touched + 1])
        ids, owner = np.concatenate([*done_ids, np.zeros(0, np.int64)]), np.concatenate([*done_words, np.zeros(0, np.int64)])
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode_words``, for pieces of text that may hold special strings."""
        import regex

        find = regex.compile(SPLIT).findall
        cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split if self.special else None
        words: list[bytes] = []
        fixed, per_piece = [], []
        for piece in pieces:
            before = len(words)
            parts = cut(piece) if cut and any(s in piece for s in self.special) else [piece]
            for i, part in enumerate(parts):
                if i % 2:
                    fixed.append((len(words), self.special[part]))
                    words.append(b" ")
                elif part:
                    plain = part.isascii() or max(part) < chr(SETTLED)
                    words += [w.encode() for w in (find(part) if plain else self.library_split(part))]
            per_piece.append(len(words) - before)
        ids, lengths = self.encode_words(words)
        starts = np.cumsum(lengths) - lengths
        for i, token in fixed:  # one id stands in for the special string
            ids[starts[i]] = token
        ends = np.cumsum(np.append(0, per_piece))
        total = np.append(0, np.cumsum(lengths))[ends]
        return ids, np.diff(total)

    @staticmethod
    def library_split(part: str) -> list[str]:
        from tokenizers import pre_tokenizers

        split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True).pre_tokenize_str(part)
        return [part[a:b] for _, (a, b) in split]

    def decode_flat(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bytes of all ids, end to end, and the number of bytes of each id."""
        flat, starts, lengths = self._flat_bytes
        n = lengths[ids]
        at = np.repeat(starts[ids] - (np.cumsum(n) - n), n)
        at += np.arange(len(at))
        return flat[at].tobytes(), n

    @property
    def _flat_bytes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if not hasattr(self, "_decoder"):
            lengths = np.array([len(b) for b in self.token_bytes], np.int64)
            self._decoder = np.frombuffer(b"".join(self.token_bytes), np.uint8), np.cumsum(lengths) - lengths, lengths
        return self._decoder


@lru_cache(maxsize=2)
def merge_table(tokenizer_file: str) -> MergeTable:
    """One table per worker process."""
    return MergeTable(tokenizer_file)


@lru_cache(maxsize=2)
def known_pieces(tokenizer_file: str) -> PieceIds:
    return PieceIds(merge_table(tokenizer_file).encode_pieces, most=400_000)


def encode_texts(df: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``token_ids``, the ids as little-endian unsigned 32-bit integers.

    The ids are those of the ``tokenizers`` library without begin and end tokens.  NULL and empty
    texts have none.  Input columns with these names are replaced.
    """
    def make(texts: pa.Array) -> list[pa.Array]:
        table = merge_table(tokenizer_file)
        find = re.compile(piece_pattern(list(table.special))).findall
        ids, offsets = known_pieces(tokenizer_file).texts([find(t or "") for t in texts.to_pylist()])
        data = ids.astype("<u4").tobytes()
        blobs = [data[a * 4:b * 4] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        return [pa.array(np.diff(offsets), pa.int64()), pa.array(blobs, pa.binary())]

    return map_texts(df, text, [T.StructField("n_tokens", T.LongType()), T.StructField("token_ids", T.BinaryType())],
                     make, slice_bytes=4 << 20)


def decode_texts(df: DataFrame, tokenizer_file: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text of the ids, special strings included.

    Bytes that are not UTF-8 become the replacement character; NULL ids decode to an empty text."""
    rest = without(df, ["decoded"])
    schema = T.StructType([*rest.schema.fields, T.StructField("decoded", T.StringType())])

    def run(batches):
        table = merge_table(tokenizer_file)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(ids))
            for lo, hi in slices(column, 2 << 20):
                blobs = [b or b"" for b in column.slice(lo, hi - lo).to_pylist()]
                data, n = table.decode_flat(np.frombuffer(b"".join(blobs), "<u4"))
                ends = np.append(0, np.cumsum(n))[np.cumsum([0, *(len(b) // 4 for b in blobs)])].tolist()
                texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays([*batch.slice(lo, hi - lo).columns, pa.array(texts, pa.string())],
                                                 names=schema.names)

    return rest.mapInArrow(run, schema)
