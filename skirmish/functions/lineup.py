"""Column functions for laying out a match's ten players as feature arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from skirmish.schemas import STATS


def side_struct(stats: Sequence[str] = STATS, side: str = "is_radiant") -> Column:
    """Pair a player's averages with their side and id so that a lineup can be
    ordered: Dire (0) first, then Radiant (1), each by ascending account id."""
    return F.struct(F.col(side).alias("side"), F.col("account_id"),
                    *[F.col(f"{s}_avg") for s in stats])


def order_by_side(lineup: Column, stat: str) -> Column:
    """The values of one stat from a collected lineup, in side-then-player order.

    ``array_sort`` orders the structs field by field, so all stats of a slot
    come from the same player.
    """
    return F.transform(F.array_sort(lineup), lambda x: x.getField(f"{stat}_avg"))


def widen_slots(stats: Sequence[str] = STATS, slots: int = 10) -> list[Column]:
    """Spread each ``<stat>_avg`` array into ``<stat>_<i>`` columns; feature
    number ``slots * stat_index + i`` is the training order."""
    return [F.get(F.col(f"{s}_avg"), i).alias(f"{s}_{i}") for s in stats for i in range(slots)]


def feature_array(stats: Sequence[str] = STATS) -> Column:
    """The forty feature values as one array, in training order."""
    return F.concat(*[F.col(f"{s}_avg") for s in stats])


def label(outcome: str = "radiant_win") -> Column:
    """1.0 for a Radiant win, 0.0 otherwise."""
    return F.when(F.col(outcome), F.lit(1.0)).otherwise(F.lit(0.0))
