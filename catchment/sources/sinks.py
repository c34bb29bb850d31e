"""Writers that hand tables to the next stage and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  sort_within: list[str] | None = None) -> None:
    """Write a new Parquet table (never over an existing path).

    Rows are sorted within each task by the partition columns first, so the
    writer's own grouping by partition keeps the requested order inside
    every file.
    """
    order = [*(partition_by or []), *(sort_within or [])]
    out = df.sortWithinPartitions(*order) if sort_within else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stage_table(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the written table; the read-back cuts the lineage.

    The table is read back with the schema it was written with, so an empty
    result (no data files) still reads as an empty table of the right shape.
    """
    write_parquet(df, path, partition_by, sort_within)
    back = spark.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


def export_csv(df: DataFrame, path: str) -> None:
    """CSV with a header line and no index column."""
    df.write.mode("errorifexists").option("header", True).csv(path)
