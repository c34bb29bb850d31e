"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame

from catchment.llm.frames import saved
from catchment.sql import run


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) for every id in ``edges`` (columns ``a``, ``b``).

    Every round points each id, and its neighbours, to the smallest id it knows; the number of rounds
    grows with the logarithm of the longest path.  Each round's edges are written to the shared folder.
    """
    def point(stars: DataFrame, both: str, keep: str) -> DataFrame:
        return run(f"""
          WITH n AS ({both}), m AS (SELECT u, least(u, min(v)) AS low FROM n GROUP BY u)
          SELECT DISTINCT * FROM (
            SELECT n.v AS a, m.low AS b FROM n JOIN m ON n.u = m.u WHERE {keep}
            UNION ALL SELECT u AS a, low AS b FROM m) WHERE a <> b""", e=stars)

    current, before = saved(run("SELECT DISTINCT greatest(a, b) AS a, least(a, b) AS b FROM {e} WHERE a <> b", e=edges),
                            "components"), None
    while True:
        state = current.selectExpr("count(1)", "coalesce(sum(CAST(xxhash64(a, b) AS DECIMAL(38, 0))), 0)").first()
        if state == before:
            return run("SELECT a AS id, b AS component FROM {e} UNION ALL SELECT DISTINCT b, b FROM {e}", e=current)
        before = state
        # First all larger neighbours of an id move to its smallest one, then the smaller ones.
        large = point(current, "SELECT a AS u, b AS v FROM {e} UNION ALL SELECT b, a FROM {e}", "n.v > n.u")
        current = saved(point(large, "SELECT a AS u, b AS v FROM {e}", "true"), "components")
