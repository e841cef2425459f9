"""Numbering rows in a global order without funnelling them into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skirmish.session import shared_dir


def with_global_position(df: DataFrame, order: Sequence[Column | str], name: str = "pos",
                         start: int = 1) -> DataFrame:
    """Add a dense 1-based (or ``start``-based) position in ``order``.

    The rows are range-sorted across tasks and checkpointed to the shared
    folder, so that counting and numbering see the same partitions; each row's
    position is its offset inside its partition plus the sizes of all earlier
    partitions, a table with one row per partition.
    """
    shared_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.select("*", F.shiftright("_mid", 33).alias("_part"),
                           (F.col("_mid") - F.shiftleft(F.shiftright("_mid", 33), 33)).alias("_local"))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    out = tagged.join(F.broadcast(offsets), "_part")
    return out.select(*df.columns, (F.col("_off") + F.col("_local") + start).alias(name))
