"""Readers for CSV files as data providers publish them: one wide table with a column per basin, or one
file per basin with its id in the file name."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession

from catchment.sql import lit, q, run

# Joins names inside one SQL literal; it cannot occur in a header.
_MARK = "\x01"


def number(cell: str) -> str:
    """A cell's text as a double: NULL where it is empty, NaN or no number."""
    return f"nanvl(try_cast(trim(BOTH '\"' FROM trim({cell})) AS DOUBLE), CAST(NULL AS DOUBLE))"


def day(cell: str) -> str:
    return f"try_cast(trim(BOTH '\"' FROM trim({cell})) AS DATE)"


def read_wide_series(spark: SparkSession, path: str, value: str, key: str = "basin_id", time: str = "date") -> DataFrame:
    """A CSV with a ``time`` column and one further column per series, as long rows (``key``, ``time``, ``value``).

    The series' names come from the header line.  Every cell becomes a row, NULL where it is empty.  A folder of
    part files works if all of them start with the same header.  A line whose time cannot be read gives rows with
    a NULL time.

    Lines are split once and matched to the header by position, so the plan doesn't grow with the columns.
    """
    lines = spark.read.text(path)
    heads = run(f"SELECT DISTINCT value FROM {{t}} WHERE array_contains(transform(split(lower(value), ','), "
                f"x -> trim(BOTH '\"' FROM trim(x))), {lit(time.lower())}) LIMIT 2", t=lines).collect()
    if len(heads) != 1:
        raise ValueError(f"{path} needs one header line with a column {time!r}; found {len(heads) or 'none'}")
    header = heads[0].value
    names = [n.strip() for n in next(csv.reader([header]))]
    at = [n.lower() for n in names].index(time.lower())
    series = names[:at] + names[at + 1:]
    if len(set(series)) < len(series):
        raise ValueError(f"{path} has two columns of the same name")
    # The time's cell is taken out, so that the remaining cells line up with the series' names.
    return run(f"""
      SELECT series AS {q(key)}, {q(time)}, {number('get(cells, i)')} AS {q(value)}
      FROM (SELECT {day(f'get(cells, {at})')} AS {q(time)},
                   concat(slice(cells, 1, {at}), slice(cells, {at + 2}, {len(names)})) AS cells
            FROM (SELECT split(value, ',') AS cells FROM {{t}} WHERE value <> {lit(header)} AND trim(value) <> ''))
      LATERAL VIEW posexplode(split({lit(_MARK.join(series))}, '{_MARK}')) e AS i, series""", t=lines)


def read_entity_files(spark: SparkSession, folder: str, values: list[str], key: str = "basin_id", time: str = "date") -> DataFrame:
    """All CSV files of a folder, one per entity with its id as the file name, as one table.

    Columns are found by name in each file's own header, in any order; a column that a file lacks is NULL.  Each
    file gives a row for its header (``line`` 0, ``has_time`` telling whether there is a time column) and one for
    each line after it.  Files that cannot be read are passed over; so a file that gives no row is absent or broken.

    A file is read whole, since its header and lines belong together: it holds one entity's record.
    """
    files = (spark.read.option("pathGlobFilter", "*.csv").option("ignoreCorruptFiles", "true")
             .text(folder, wholetext=True).selectExpr("_metadata.file_name AS file", "value"))
    places = ", ".join(f"array_position(names, {lit(c.lower())}) - 1 AS at_{i}" for i, c in enumerate([time, *values]))
    cells = ", ".join(f"{number(f'get(cells, CAST(at_{i} AS INT))')} AS {q(c)}" for i, c in enumerate(values, 1))
    return run(f"""
      SELECT {q(key)}, line, at_0 >= 0 AS has_time, IF(line > 0, {day('get(cells, CAST(at_0 AS INT))')}, NULL) AS {q(time)}, {cells}
      FROM (SELECT {q(key)}, {places}, line, split(text, ',') AS cells
            FROM (SELECT url_decode(regexp_replace(file, '[.]csv$', '')) AS {q(key)}, split(value, '\\r?\\n') AS lines,
                         transform(split(lower(split(value, '\\r?\\n', 2)[0]), ','), x -> trim(BOTH '"' FROM trim(x))) AS names
                  FROM {{f}})
            LATERAL VIEW posexplode(lines) e AS line, text
            WHERE line = 0 OR trim(text) <> '')""", f=files)
