"""Shards of nearly equal bytes by histogram sort.

Rows are ordered by a hash of their text, so equal texts lie together.  Splitters between shards are
found by counting: each round counts the exact bytes below many candidate keys, and keeps only the
gap around each target for the next round, until every splitter is close enough.  Then the rows move
once, straight to their shard.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from catchment.llm.frames import saved, without
from catchment.sql import q, run

PROBES = 1024
KEY_SPAN = 1 << 63
CELLS = 4096  # parts of a shard that are numbered side by side


@dataclass
class Gap:
    """Where one splitter lies: from ``low`` up to ``high`` in the key named by ``level``; within a
    group of equal texts (``group``) the second key decides."""

    target: int
    low: int = 0
    high: int = KEY_SPAN
    before: int = 0
    group: int | None = None

    def width(self) -> int:
        return -(-(self.high - self.low) // PROBES)

    def sql(self, i: int) -> str:
        key, where = ("k1", "") if self.group is None else ("k2", f"k1 = {self.group} AND ")
        top = f"{key} <= {self.high - 1}"
        return f"WHEN {where}{key} >= {self.low} AND {top} THEN {i * PROBES} + ({key} - {self.low}) div {self.width()}"


def find_splitters(keys: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """Splitters ``(k1, k2)``: shard ``s`` starts at the ``s``-th.  ``keys`` has ``k1``, ``k2``, ``size``.

    A splitter is accepted when the bytes below it are within ``tolerance`` of a shard's size of its
    target, or when a single row stands between it and the target."""
    total = int(keys.selectExpr("coalesce(sum(size), 0)").first()[0])
    gaps = {s: Gap(total * s // shards) for s in range(1, shards)}
    allowed = tolerance * total / shards
    found: dict[int, tuple[int, int]] = {}
    while gaps:
        # Splitters that still share a gap share its counts.
        shared = list(dict.fromkeys((g.group, g.low, g.high) for g in gaps.values()))
        first = {(g.group, g.low, g.high): g for g in gaps.values()}
        cases = " ".join(first[k].sql(i) for i, k in enumerate(shared))
        counts = run(f"SELECT probe, sum(size) AS size, count(1) AS n FROM (SELECT CASE {cases} END AS probe, size "
                     f"FROM {{k}}) WHERE probe IS NOT NULL GROUP BY probe ORDER BY probe", k=keys).collect()
        for s, gap in list(gaps.items()):
            i, before, width = shared.index((gap.group, gap.low, gap.high)), gap.before, gap.width()
            split = None
            for r in counts:
                if r.probe // PROBES != i:
                    continue
                if before + r["size"] < gap.target:
                    before += r["size"]
                    continue
                low = gap.low + r.probe % PROBES * width
                high = min(low + width, gap.high)
                left, right = gap.target - before, before + r["size"] - gap.target
                if min(left, right) <= allowed or r.n == 1:
                    split = low if left <= right else high
                elif high - low > 1:
                    gaps[s] = Gap(gap.target, low, high, before, gap.group)
                elif gap.group is None:  # one large group of equal texts: split it by the second key
                    gaps[s] = Gap(gap.target, 0, KEY_SPAN, before, low)
                else:
                    split = low if left <= right else high
                break
            else:
                split = gap.high
            if split is not None:
                found[s] = (split, 0) if gap.group is None else (gap.group, split)
                del gaps[s]
    return [found[s] for s in range(1, shards)]


def shard_texts(df: DataFrame, text: str = "text", shards: int = 16, tolerance: float = 0.001) -> DataFrame:
    """Add ``size`` (bytes of the text and one more), ``shard`` (from 0) and ``slot`` (the row's place in
    its shard, from 0 without gaps).

    Shards have nearly equal total sizes.  Equal texts share a shard unless their group straddles a
    splitter and is larger than the tolerance.  NULL texts have size 1; repeated rows get slots of
    their own; an empty table gives no rows.  Input columns with the names above are replaced.
    """
    rest = without(df, ["size", "shard", "slot", "k1", "k2"])
    keyed = saved(run(f"""
      SELECT *, octet_length(coalesce({q(text)}, '')) + 1L AS size, xxhash64({q(text)}) & {KEY_SPAN - 1} AS k1,
             xxhash64(monotonically_increasing_id()) & {KEY_SPAN - 1} AS k2 FROM {{t}}""", t=rest), "sharding")
    splitters = find_splitters(keyed.select("k1", "k2", "size"), shards, tolerance)
    shard = " + ".join(["0", *(f"CAST(k1 > {a} OR k1 = {a} AND k2 >= {b} AS INT)" if a < KEY_SPAN else "0"
                               for a, b in splitters)])
    counts = run(f"SELECT shard, cell, count(1) AS n FROM (SELECT {shard} AS shard, k2 % {CELLS} AS cell FROM {{k}}) "
                 f"GROUP BY shard, cell", k=keyed)
    # At most shards x CELLS rows, whatever the size of the table.
    offsets = run("SELECT shard, cell, sum(n) OVER (PARTITION BY shard ORDER BY cell) - n AS before FROM {c}", c=counts)
    placed = run(f"""
      SELECT *, row_number() OVER (PARTITION BY shard, cell ORDER BY k2) - 1 AS place
      FROM (SELECT *, {shard} AS shard, k2 % {CELLS} AS cell FROM {{k}})""", k=keyed)
    names = ", ".join(f"p.{q(c)}" for c in rest.columns)
    return run(f"SELECT /*+ BROADCAST(o) */ {names}, p.size, p.shard, o.before + p.place AS slot "
               f"FROM {{p}} p JOIN {{o}} o ON p.shard = o.shard AND p.cell = o.cell", p=placed, o=offsets)
