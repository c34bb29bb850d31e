"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from catchment.session import run_folder


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and read it back.

    Cuts the lineage: later steps read the files, whichever executors have been lost since."""
    spark = df.sparkSession
    folder = run_folder(spark, job)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without the columns that an operator is about to make (names compare as Spark
    compares them, ignoring case), so that a clashing input column is replaced."""
    made = {n.lower() for n in names}
    return df.select(*[f"`{c}`" for c in df.columns if c.lower() not in made])


def map_texts(df: DataFrame, text: str, made: list[T.StructField],
              make: Callable[[pa.Array], list[pa.Array]], slice_bytes: int = 1 << 20) -> DataFrame:
    """Add the columns ``made``, computed from the text column for a slice of rows at a time.

    ``make`` gets the texts as an Arrow string array (NULL stays null) and returns one array per
    column.  A slice holds about ``slice_bytes`` of text, or one longer text.  Input columns named
    like a made one are replaced; the text column itself is kept.
    """
    rest = without(df, [f.name for f in made if f.name.lower() != text.lower()])
    schema = T.StructType([*rest.schema.fields, *made])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            for lo, hi in slices(batch.column(at), slice_bytes):
                part = batch.slice(lo, hi - lo)
                columns = make(part.column(at).cast(pa.large_string()))
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=schema.names)

    return rest.mapInArrow(run, schema)


def slices(texts: pa.Array, slice_bytes: int) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``slice_bytes`` of text each."""
    import numpy as np
    import pyarrow.compute as pc

    if not len(texts):
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    lo = 0
    while lo < len(texts):
        before = int(ends[lo - 1]) if lo else 0
        hi = max(lo + 1, int(np.searchsorted(ends, before + slice_bytes, "right")))
        yield lo, hi
        lo = hi
