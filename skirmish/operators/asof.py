"""As-of joins: for each row, what was last known before its time.

Scaling.  A key's whole history is never sorted in one task.  Rows are shuffled
by key and time chunk and each chunk looks back on its own; what a chunk doesn't
hold comes from a table of the last row of every earlier chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skirmish.operators.form import ORDER, WEEK


def latest_before(rows: DataFrame, events: DataFrame, key: str, values: Sequence[str],
                  chunk_seconds: int = WEEK) -> DataFrame:
    """``rows`` with the ``values`` of the latest event of the same ``key`` strictly
    before the row's ``(start_time, match_id)``; rows without one are dropped.
    Events that tie should agree, otherwise either is taken."""
    asked = [c for c in rows.columns if c not in (key, *ORDER)]
    both = rows.select(key, *ORDER, F.struct(F.lit(1), *asked).alias("_row")).unionByName(
        events.select(key, *ORDER, F.struct(*values).alias("_event")), allowMissingColumns=True)
    both = both.where(F.col(key).isNotNull()).withColumn("_chunk", F.floor(F.col("start_time") / chunk_seconds))
    part = [key, "_chunk"]
    # A row stands before an event of the same time, which it mustn't see.
    so_far = Window.partitionBy(*part).orderBy(*ORDER, F.col("_event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    seen = both.withColumn("_seen", F.last("_event", ignorenulls=True).over(so_far)).where(F.col("_row").isNotNull())
    happened = F.when(F.col("_event").isNotNull(), F.struct(*ORDER))
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy(*part).agg(F.max_by("_event", happened).alias("_last")).select(
        *part, F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    found = seen.join(carried, part).withColumn("_found", F.coalesce("_seen", "_carried")).where(F.col("_found").isNotNull())
    return found.select(key, *ORDER, *[F.col("_row").getField(c).alias(c) for c in asked],
                        *[F.col("_found").getField(v).alias(v) for v in values])
