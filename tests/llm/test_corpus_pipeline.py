"""Each stage of the corpus pipeline on its own, and the digests that the corpus queries return, on made-up documents."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from catchment.llm import queries

COLUMNS = "doc_id long, text string, n_chars long, n_words string, copy_number string, kept string, `odd name` int"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(3000)]
    made = [rng.choices(words, k=rng.randint(90, 200)) for _ in range(30)]
    passage = rng.choices(words, k=45)
    made[5][20:20], made[6][50:50] = passage, passage
    made[7][30:30] = ["write", "to", "made.up@example.com", "today"]
    near = [*made[3]]
    near[60] = "changed"
    long = rng.choices(words, k=1500)
    return {i: " ".join(w) for i, w in enumerate([*made, near, long, ["too", "short"]])} | {33: None, 34: ""}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, None if t is None else len(t), "clash", "clash", "clash", i) for i, t in texts.items()]
    spark.createDataFrame([*rows, rows[4]], COLUMNS).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def texts_after(df, docs):
    """Texts by document; the columns must be those of ``docs``, and the others unchanged."""
    assert df.columns == docs.columns
    rows = df.collect()
    assert all(r.n_chars == (None if r.text is None else len(r.text)) and (r.n_words, r.copy_number, r.kept, r["odd name"]) == ("clash",) * 3 + (r.doc_id,)
               for r in rows)
    return sorted((r.doc_id, r.text) for r in rows)


def test_quality_stage_drops_poor_documents(spark, folder, docs, texts):
    left = texts_after(corpus_pipeline.keep_good_documents(spark, docs, folder), docs)
    assert left == sorted([(i, texts[i]) for i in range(32)] + [(4, texts[4])])


def test_one_document_of_each_group_stays(spark, folder, docs, texts):
    left = texts_after(corpus_pipeline.keep_one_of_each_group(spark, docs.where("text IS NOT NULL"), folder), docs)
    assert left == sorted((i, t) for i, t in texts.items() if i not in (30, 33))


def test_shared_passages_go(spark, folder, docs, texts):
    left = dict(texts_after(corpus_pipeline.cut_repeated_passages(spark, docs.where("doc_id NOT IN (3, 4)"), folder), docs))
    assert set(left) == set(texts) - {3, 4, 33, 34}
    assert {i for i in left if left[i] != texts[i]} == {5, 6}
    assert all(len(texts[i].split()) - len(left[i].split()) == 45 for i in (5, 6))


def test_personal_data_is_masked(spark, folder, docs, texts):
    left = dict(texts_after(corpus_pipeline.mask_personal_data(spark, docs, folder), docs))
    assert left[7] == texts[7].replace("made.up@example.com", "<email>")
    assert left[8] == texts[8] and set(left) == set(texts)


def test_all_stages_together(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == set(range(30)) | {31}
    assert all(sum(p.length for p in packed if p.doc_id == r.doc_id) == r.doc_tokens for r in packed)


def test_documents_need_no_other_columns(spark, folder, docs):
    assert corpus_pipeline.cut_repeated_passages(spark, docs.select("doc_id", "text"), folder).columns == ["doc_id", "text"]


def test_digests_of_tokens_and_texts(spark, folder, texts):
    byte_bpe, word_bpe = (Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], n)) for n in (queries.BYTE_BPE, queries.WORD_BPE))

    def ids(model, i, *end):
        return np.array([*model.encode(texts[i] or "", add_special_tokens=False).ids, *end], "<u4")

    for r in queries.document_tokens(spark, folder).collect():
        n = len(ids(byte_bpe, r.doc_id))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((texts[r.doc_id] or "").encode()), n, n > 1024)
    for r in queries.document_encoding(spark, folder).collect():
        whole = ids(byte_bpe, r.doc_id)
        assert r.ids_sha256 == hashlib.sha256(whole.tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(byte_bpe.decode(whole.tolist(), skip_special_tokens=False).encode()).hexdigest()
    for query, model, end in ((queries.document_packing, word_bpe, 1), (queries.document_best_fit, byte_bpe, 0)):
        for r in query(spark, folder).collect():
            assert r.ids_crc32 == zlib.crc32(ids(model, r.doc_id, end)[r.start:r.start + r.length].tobytes())
    for r in queries.document_shards(spark, folder).collect():
        assert r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode())
