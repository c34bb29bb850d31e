"""Exact token counts of whole texts without producing their token ids.

A corpus repeats its words, so each distinct piece of text is tokenized once and its token count is
joined to the pieces of every document.  Most occurrences belong to few pieces: a dictionary of the
commonest, of bounded size, goes to every task, and only what is left is joined by a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from catchment.llm.frames import saved, without
from catchment.llm.pieces import piece_pattern, special_strings
from catchment.sql import lit, q, run

# Pieces in the dictionary that each task holds, and their longest length in bytes (10 MB of text).
COMMON_PIECES = 400_000
COMMON_BYTES = 24


def piece_token_counts(df: DataFrame, text: str, tokenizer_file: str) -> DataFrame:
    """``piece``, ``n`` (occurrences in all texts) and ``n_tokens`` of each distinct piece."""
    pattern = lit(piece_pattern(special_strings(tokenizer_file)))
    distinct = run(f"SELECT piece, count(1) AS n FROM (SELECT explode(regexp_extract_all({q(text)}, {pattern}, 0)) "
                   f"AS piece FROM {{t}}) GROUP BY piece", t=df)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            encoded = tokenizer.encode_batch_fast(batch.column(0).to_pylist(), add_special_tokens=False)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([len(e) for e in encoded], pa.int64())],
                                             names=["piece", "n", "n_tokens"])

    return distinct.mapInArrow(encode, "piece string, n long, n_tokens long")


def count_tokens(df: DataFrame, tokenizer_file: str, text: str = "text", common: int = COMMON_PIECES) -> DataFrame:
    """``df`` without its text column, with ``n_bytes`` (of the text in UTF-8) and ``n_tokens``.

    The counts are those of the ``tokenizers`` library without begin and end tokens.  A special
    string inside a text counts as its one token.  A NULL or empty text has 0 bytes and 0 tokens.
    Repeated rows stay separate rows.  Input columns called ``n_bytes`` or ``n_tokens`` are replaced.
    """
    spark = df.sparkSession
    pieces = saved(piece_token_counts(df, text, tokenizer_file), "piece-tokens")
    top = run(f"SELECT piece, n_tokens FROM {{p}} WHERE octet_length(piece) <= {COMMON_BYTES} "
              f"ORDER BY n DESC, piece LIMIT {int(common)}", p=pieces).toArrow()
    known = spark.sparkContext.broadcast(dict(zip(top.column(0).to_pylist(), top.column(1).to_pylist())))
    pattern = piece_pattern(special_strings(tokenizer_file))

    # A row's own number tells repeated rows apart.
    rows = run(f"SELECT {q(text)} AS _text, monotonically_increasing_id() AS _row, * FROM {{t}}",
               t=without(df, ["n_bytes", "n_tokens", "_text", "_row"]))
    keep = [c for c in rows.columns if c not in (text, "_text")]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, counts = re.compile(pattern).findall, known.value
        for batch in batches:
            sums, sizes, ends, rare, rare_n = [], [], [0], [], []
            for value in batch.column(0):
                value = value.as_py() or ""
                total = 0
                for piece, n in Counter(find(value)).items():
                    tokens = counts.get(piece)
                    if tokens is None:
                        rare.append(piece)
                        rare_n.append(n)
                    else:
                        total += n * tokens
                sums.append(total)
                ends.append(len(rare))
                sizes.append(len(value.encode()))
            kept = [batch.column(batch.schema.get_field_index(c)) for c in keep]
            pairs = pa.StructArray.from_arrays([pa.array(rare, pa.string()), pa.array(rare_n, pa.int64())], ["piece", "n"])
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)], names=[*keep, "n_bytes", "_known", "_rare"])

    schema = T.StructType([*[rows.schema[c] for c in keep], T.StructField("n_bytes", T.LongType()),
                           T.StructField("_known", T.LongType()),
                           T.StructField("_rare", T.ArrayType(T.StructType([T.StructField("piece", T.StringType()),
                                                                            T.StructField("n", T.LongType())])))])
    looked_up = saved(rows.mapInArrow(look_up, schema), "document-pieces")
    names = ", ".join(f"d.{q(c)}" for c in keep if c != "_row")
    return run(f"""
      SELECT {names + ', ' if names else ''}d.n_bytes, d._known + coalesce(r.n_tokens, 0) AS n_tokens
      FROM {{d}} d LEFT JOIN (
        SELECT o._row, sum(o.n * p.n_tokens) AS n_tokens
        FROM (SELECT _row, rare.piece AS piece, rare.n AS n FROM {{d}} LATERAL VIEW explode(_rare) e AS rare) o
        JOIN {{p}} p ON o.piece = p.piece GROUP BY o._row) r ON d._row = r._row""", d=looked_up, p=pieces)
