"""From raw documents to packed training windows.

Each stage reads what the stage before it wrote.  ``run`` applies all of them to the ``documents``
table of a folder and returns the packed pieces with their token ids.  Documents need the columns
``doc_id`` and ``text``; all others pass through unchanged, whatever their names, but for ``n_chars``,
which follows the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catchment.llm import near_duplicates, packing, personal_data, quality_rules, repeated_passages
from catchment.llm.frames import saved
from catchment.llm.queries import WORD_BPE, tokenizer
from catchment.sql import cols, q, run as sql


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed limits or a rule learned from the labelled documents."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    rules = quality_rules.learn_rules(*quality_rules.labelled_measures(docs, labels, "doc_id", "quality"))
    return restored(quality_rules.judge_quality(nested(docs), rules).where("kept"), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document that names its group of near-duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs.select("doc_id", "text"))
    names = groups.where("doc_id = component_id OR doc_id IS NULL AND component_id IS NULL").select("doc_id").distinct()
    # A table may repeat a row: one of its copies stays.
    return sql("""
      SELECT d.* FROM (SELECT struct(d.*) AS d, row_number() OVER (PARTITION BY d.doc_id, md5(d.text) ORDER BY d.doc_id) AS copy_number
                       FROM {d} d LEFT SEMI JOIN {n} n ON d.doc_id <=> n.doc_id) WHERE copy_number = 1""", d=docs, n=names)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that several documents share; documents without any other word go."""
    return restored(repeated_passages.remove_repeated_passages(nested(docs)).where("n_removed < n_words"), docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of personal data in place of the data."""
    tagger = personal_data.train_from(personal_data.labelled_windows(docs))
    return restored(personal_data.mask_personal(nested(docs), tagger), docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into windows of 2048 tokens."""
    return packing.pack_texts(docs.select("doc_id", "text"), tokenizer(WORD_BPE))


def nested(docs: DataFrame) -> DataFrame:
    """``text``, and all other columns as the fields of ``others``: what a stage adds can't replace them."""
    return sql(f"SELECT text, struct({cols([c for c in docs.columns if c != 'text'])}) AS others FROM {{d}}", d=docs)


def restored(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns of nested documents; ``n_chars``, if it is one of them, is the length of the text as it is now (NULL for NULL)."""
    now = {"text": "text", "n_chars": "CAST(length(text) AS LONG) AS n_chars"}
    return sql(f"SELECT {', '.join(now.get(c, f'others.{q(c)}') for c in columns)} FROM {{d}}", d=docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
