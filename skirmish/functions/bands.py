"""Rating-band column functions.

The tiered grid covers ratings 5000 to 9500 with bands that widen as the
rating rises; the width-1 sweep grid covers 6000 to 9000.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Tiers of the rating-band grid as (tier start, tier end, band width):
# width 1 on [5000, 5500), 50 on [5500, 6000), 100 on [6000, 6500),
# 3000 on [6500, 9500) -- 516 half-open bands in all.
BAND_TIERS = ((5000, 5500, 1), (5500, 6000, 50), (6000, 6500, 100), (6500, 9500, 3000))

# The width-1 sweep starts at [6000, 6001) and its last band is [9000, 9001).
SWEEP_START = 6000
SWEEP_STOP = 9001


def band_from(rating: Column, tiers: Sequence[tuple[int, int, int]] = BAND_TIERS) -> Column:
    """Lower edge of the tiered band holding ``rating``; null outside the grid."""
    expr = None
    for lo, hi, width in tiers:
        inside = (rating >= lo) & (rating < hi)
        edge = (F.lit(lo) + F.floor((rating - F.lit(lo)) / F.lit(width)) * F.lit(width)).cast("int")
        expr = F.when(inside, edge) if expr is None else expr.when(inside, edge)
    return expr


def band_to(rating: Column, tiers: Sequence[tuple[int, int, int]] = BAND_TIERS) -> Column:
    """Upper (exclusive) edge of the tiered band holding ``rating``."""
    expr = None
    for lo, hi, width in tiers:
        inside = (rating >= lo) & (rating < hi)
        edge = (band_from(rating, [(lo, hi, width)]) + F.lit(width)).cast("int")
        expr = F.when(inside, edge) if expr is None else expr.when(inside, edge)
    return expr


def band_name(lo: Column, hi: Column) -> Column:
    """``from<lo>to<hi>``, the band's file name."""
    return F.format_string("from%dto%d", lo, hi)


def band_grid(spark: SparkSession,
              tiers: Sequence[tuple[int, int, int]] = BAND_TIERS) -> DataFrame:
    """Every band of the grid (516 with the default tiers), generated in the
    JVM from the tier parameters; its size depends only on them."""
    tier_structs = [F.struct(F.lit(lo).alias("lo"), F.lit(hi).alias("hi"), F.lit(w).alias("width"))
                    for lo, hi, w in tiers]
    t = spark.range(1).select(F.explode(F.array(*tier_structs)).alias("t")).select("t.*")
    g = t.select(F.explode(F.sequence("lo", F.col("hi") - F.col("width"), "width")).alias("band_from"),
                 "width")
    return g.select(band_name(F.col("band_from"), F.col("band_from") + F.col("width")).alias("band"),
                    F.col("band_from").cast("int").alias("band_from"),
                    (F.col("band_from") + F.col("width")).cast("int").alias("band_to"))


def band_of_path(path: Column) -> tuple[Column, Column]:
    """The ``(from, to)`` edges named at the end of a dump file path."""
    pattern = r"from(-?[0-9]+)to(-?[0-9]+)$"
    lo = F.regexp_extract(path, pattern, 1)
    hi = F.regexp_extract(path, pattern, 2)
    return (F.when(lo != "", lo.cast("int")), F.when(hi != "", hi.cast("int")))
