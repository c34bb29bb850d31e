"""Whole-document packing: every token once, only long documents cut, few windows."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from catchment.llm.best_fit_packing import least_squares, pack_whole

SCHEMA = "doc_id long, text string, Piece string, offset string"


def tightest_fit(sizes: list[int], window: int) -> int:
    """Windows used when each size, from the largest down, goes where it leaves the least room."""
    gaps: list[int] = []
    for size in sorted(sizes, reverse=True):
        fits = [g for g in gaps if g >= size]
        if fits:
            gaps.remove(min(fits))
        gaps.append((min(fits) if fits else window) - size)
    return len(gaps)


def test_packing_keeps_documents_whole(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(4)
    odd = ["a ", " ", "\n", "word ", "é", "漢字", "🙂", "<|endoftext|>", "'s", "12 ", "\x00", "’"]
    texts = ["".join(rng.choices(odd, k=rng.randint(0, 180))) for _ in range(300)]
    texts += [None, "", "x" * 30_000, "plain words " * 700, texts[5], texts[5]]
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    rows = sorted(pack_whole(docs, path, window=256, slice_bytes=4000).collect(), key=lambda r: (r.doc_id, r.piece))
    documents, sequences = {}, {}
    for r in rows:
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        before = documents.setdefault(r.doc_id, [])
        assert r.start == len(before) and r.length == len(ids) and (r.piece == 0 or r.length == 256)
        before.extend(ids)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert documents == {i: library.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    assert len(rows) == sum(-(-len(ids) // 256) for ids in documents.values())
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(sequences) <= 1.02 * tightest_fit([r.length for r in rows], 256) + 1
    assert pack_whole(docs.limit(0), path).count() == 0


def test_windows_are_nearly_full():
    sizes = np.minimum(np.random.default_rng(3).geometric(1 / 700, 5000), 2048)
    sums = np.bincount(least_squares(sizes), sizes)
    assert sums.max() <= 2048 and sums.min() > 0 and len(sums) <= sizes.sum() / 2048 * 1.002 + 1
    assert least_squares(np.array([2048, 2048, 1000, 1048])).tolist() == [0, 1, 2, 2]
