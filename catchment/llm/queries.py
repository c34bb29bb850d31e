"""The corpus operators applied to a ``documents`` or ``embeddings`` table, with their production settings.

Each function takes a session and the folder that holds the tables, and returns one row per document
(per piece for packing).  Tokenizer files are found in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from catchment.llm import best_fit_packing, bpe, near_duplicates, packing, personal_data, phrase_mining, quality_rules
from catchment.llm import repeated_passages, secret_scan, shards, token_counts, whitening
from catchment.sql import run

BYTE_BPE, WORD_BPE = "byte_bpe_50k.json", "word_bpe_49k.json"
MODEL_WINDOW = 1024


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a model's window."""
    counted = token_counts.count_tokens(documents(spark, source_dir), tokenizer(BYTE_BPE))
    return run(f"SELECT doc_id, n_bytes, n_tokens, n_tokens > {MODEL_WINDOW} AS over_limit FROM {{t}}", t=counted)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document, by rules learned from the labelled ones."""
    docs = documents(spark, source_dir)
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    rules = quality_rules.learn_rules(*quality_rules.labelled_measures(docs, labels, "doc_id", "quality"))
    return quality_rules.judge_quality(docs, rules).select(
        "doc_id", *quality_rules.STATISTICS, "base_failed", "kept", "rule")


def unrepeated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur more than once.

    The digest is that of the kept words, joined by single spaces."""
    kept = repeated_passages.remove_repeated_passages(documents(spark, source_dir))
    return run(r"""SELECT doc_id, n_words, n_removed,
                          sha2(trim(regexp_replace(text, r'[\x09-\x0D\x20]+', ' ')), 256) AS kept_sha256 FROM {t}""", t=kept)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    placed = shards.shard_texts(documents(spark, source_dir))
    return run("""SELECT doc_id, size, crc32(CAST(coalesce(text, '') AS BINARY)) AS text_crc32, 'bytes' AS law, shard, slot,
                         CAST(NULL AS INT) AS grown_shard FROM {t}""", t=placed)


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys, tokens and passwords in every document."""
    return secret_scan.scan_secrets(documents(spark, source_dir)).drop("text")


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near_duplicates.near_duplicate_groups(documents(spark, source_dir)).select("doc_id", "n_shingles", "component_id")


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = documents(spark, source_dir)
    tagger = personal_data.train_from(personal_data.labelled_windows(docs))
    return personal_data.scan_personal(docs, tagger).drop("text")


def document_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    encoded = bpe.encode_texts(documents(spark, source_dir), tokenizer(BYTE_BPE)).drop("text")
    decoded = bpe.decode_texts(encoded, tokenizer(BYTE_BPE))
    return run("""SELECT doc_id, n_tokens, sha2(token_ids, 256) AS ids_sha256, sha2(CAST(decoded AS BINARY), 256) AS decoded_sha256
                  FROM {t}""", t=decoded)


def document_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into windows of 2048 tokens, one row per piece."""
    packed = packing.pack_texts(documents(spark, source_dir), tokenizer(WORD_BPE))
    return run("""SELECT doc_id, start, length, crc32(token_ids) AS ids_crc32, doc_tokens, sequence_id, offset FROM {t}""", t=packed)


def collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 most telling phrases of each language."""
    return phrase_mining.mine_phrases(spark.read.parquet(f"{source_dir}/documents.parquet").select("text", "lang"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each embedding along the four directions in which embeddings vary most, scaled to unit variance."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet").select("vec_id", "embedding")
    return whitening.whiten(vectors)


def document_best_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed whole, where they fit, into as few windows of 2048 tokens as possible; one row per piece."""
    packed = best_fit_packing.pack_whole(documents(spark, source_dir), tokenizer(BYTE_BPE))
    return run("SELECT doc_id, piece, start, length, crc32(token_ids) AS ids_crc32, sequence_id, offset FROM {t}", t=packed)
