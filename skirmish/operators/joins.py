"""Joins against a side that is usually small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The most rows a narrow side (ids, or ids with a few numbers) may have to be
# broadcast: a few tens of megabytes per executor at most.
BROADCAST_ROWS = 1_000_000


def join_small(big: DataFrame, small: DataFrame, on: str | Sequence[str], how: str = "inner",
               max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only after counting
    it (never past ``max_rows + 1`` rows).  At or under ``max_rows`` every
    task gets a copy and ``big`` is never shuffled, so a hot key on the big
    side costs nothing extra; above it the join is left to a shuffle, where
    adaptive execution splits skewed keys."""
    if small.limit(max_rows + 1).count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def anti_join_small(small: DataFrame, big: DataFrame, key: str,
                    max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Rows of the (small) work list whose ``key`` does not occur in ``big``.

    A plain anti-join could only broadcast ``big``.  Instead the keys of
    ``small`` are broadcast into a semi-join that merely scans ``big``'s key
    column, and the few hits are then removed from ``small``.
    """
    keys = small.select(key).distinct()
    hits = join_small(big.select(key), keys, key, "left_semi", max_rows).distinct()
    return small.join(hits, key, "left_anti")


def semi_join_small(small: DataFrame, big: DataFrame, key: str,
                    max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Rows of the (small) work list whose ``key`` occurs in ``big``, scanning
    ``big``'s key column against the broadcast keys of ``small``."""
    keys = small.select(key).distinct()
    hits = join_small(big.select(key), keys, key, "left_semi", max_rows).distinct()
    return small.join(hits, key, "left_semi")
