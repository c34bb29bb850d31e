"""Seeded, partitioning-independent ordering keys.

``h(x) = md5('<seed>:' || x)`` in lower-case hex gives every key a fixed
pseudo-random position that Spark and other engines compute alike, so
samples, splits and folds do not depend on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(key: Column | str, seed: int) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), k))
