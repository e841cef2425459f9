"""Player rows and player form.

A player's *form* is the running mean of their per-match statistics, in the
order of ``(start_time, match_id)``.  Two flavours exist:

* prior form: the mean over the player's strictly earlier matches, the
  leak-free input for training (a match never sees its own stats);
* current form: the mean up to and including the match, the input for
  forecasting an upcoming match.

Rows of the same player that tie on ``(start_time, match_id)`` (a document
stored twice) are peers: they get equal averages, and neither counts as
earlier than the other.

Scaling.  A running mean partitioned by player alone would put a very busy
player's whole history into one task.  Here every player's history is cut
into time chunks (``chunk_seconds``, a week by default).  Each chunk is
windowed on its own, and the sums of all earlier chunks come from a small
per-(player, chunk) table, built from the same shuffle output and
prefix-summed per player, then joined back on the key the big side is
already partitioned by.  One shuffle of the player rows,
no task larger than one player-week, and exact integer sums.  Right after
that shuffle equal rows (copies of a document) are combined into one
weighted row, with no further exchange and in the sort order of the windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skirmish.operators.joins import BROADCAST_ROWS, join_small
from skirmish.schemas import STATS

ORDER = ("start_time", "match_id")
WEEK = 7 * 24 * 3600

PLAYER_ROW_COLUMNS = ("match_id", "start_time", "account_id", *STATS, "radiant_win", "is_radiant")


def explode_players(matches: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of ``players``, with the document's columns ``keep``;
    a null or empty array gives no rows."""
    return matches.select("match_id", "start_time", *keep, F.explode("players").alias("player"))


def player_fields(exploded: DataFrame, stats: Sequence[str] = STATS, keep: Sequence[str] = ()) -> DataFrame:
    """Lift the player fields to columns; the outcome is the player's own."""
    p = F.col("player")
    return exploded.select(
        "match_id", "start_time", *keep,
        p.getField("account_id").alias("account_id"),
        *[p.getField(s).alias(s) for s in stats],
        p.getField("radiant_win").alias("radiant_win"),
        p.getField("isRadiant").cast("int").alias("is_radiant"),
    )


def drop_incomplete(rows: DataFrame) -> DataFrame:
    """Drop rows with a null in any column, before any history is built.  The
    test is spelled out per column so the optimizer knows every column is
    set and adds no further null checks of its own."""
    cond = None
    for c in rows.columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return rows.where(cond)


def player_rows(matches: DataFrame, stats: Sequence[str] = STATS) -> DataFrame:
    """Match documents to clean player rows (repeats stay repeated)."""
    return drop_incomplete(player_fields(explode_players(matches), stats))


def rows_of(rows: DataFrame, players: DataFrame) -> DataFrame:
    """The rows of the given players only, selected before any window."""
    return join_small(rows, players.select("account_id").distinct(), "account_id", "left_semi")


def _chunked(rows: DataFrame, chunk_seconds: int) -> DataFrame:
    chunk = F.floor(F.col("start_time") / F.lit(chunk_seconds))
    return rows.withColumn("_chunk", F.coalesce(chunk, F.lit(0).cast("long")))


def _distinct_rows(rows: DataFrame, keys: Sequence[str], stats: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys`` with ``_w``, its number of rows, and the sums of ``stats``.

    ``rows`` are already shuffled by player and chunk, the first of ``keys``.  They are
    combined in the sort order that the windows after it need anyway, so a task holds
    its rows once, in a sort that can spill, and no hash tables beside it.
    """
    same = Window.partitionBy(*keys).orderBy(keys[0])
    every = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return rows.select(
        *keys, F.row_number().over(same).alias("_copy"), F.count(F.lit(1)).over(every).alias("_w"),
        *[F.sum(s).over(every).alias(s) for s in stats]).where(F.col("_copy") == 1).drop("_copy")


def running_sums(rows: DataFrame, stats: Sequence[str] = STATS, chunk_seconds: int = WEEK,
                 keep: Sequence[str] = ("is_radiant", "radiant_win")) -> DataFrame:
    """Per player, match and distinct values of the columns ``keep``, with ``_w`` its number of rows:
    ``_n_incl`` / ``<stat>_incl`` (count and sums of the player's rows at or
    before it, peers included) and ``_n_peer`` / ``<stat>_peer`` (count and
    sums of its peer group).

    The rows are shuffled once by (player, chunk) and combined where they sit,
    so the windows run over weighted rows and a document stored many times costs one row.
    """
    part = ("account_id", "_chunk")
    keys = [*part, *ORDER, *[c for c in keep if c not in (*part, *ORDER)]]
    r = _chunked(rows, chunk_seconds).select(*keys, *stats)
    collapsed = _distinct_rows(r.repartition(*part), keys, stats)
    running = Window.partitionBy(*part).orderBy(*ORDER)  # range frame: peers included
    peers = Window.partitionBy(*part, *ORDER)
    windowed = collapsed.select(
        *keys, "_w",
        F.sum("_w").over(running).alias("_n_run"),
        F.sum("_w").over(peers).alias("_n_peer"),
        *[F.sum(s).over(running).alias(f"_{s}_run") for s in stats],
        *[F.sum(s).over(peers).alias(f"{s}_peer") for s in stats],
    )
    # Totals of each player's earlier chunks: one row per player-chunk from
    # the same collapsed rows (the exchange above is shared, the table is not
    # read twice), prefix-summed per player.
    offsets = _earlier_chunks(collapsed.groupBy(*part).agg(
        F.sum("_w").alias("_n_chunk"), *[F.sum(s).alias(f"_{s}_chunk") for s in stats]), stats)
    joined = windowed.join(offsets, list(part))
    return joined.select(
        *[k for k in keys if k != "_chunk"], "_w",
        (F.col("_n_off") + F.col("_n_run")).alias("_n_incl"),
        F.col("_n_peer"),
        *[(F.col(f"_{s}_off") + F.col(f"_{s}_run")).alias(f"{s}_incl") for s in stats],
        *[F.col(f"{s}_peer") for s in stats],
    )


def _earlier_chunks(totals: DataFrame, stats: Sequence[str]) -> DataFrame:
    """Per player and chunk, the count and sums of the player's earlier chunks."""
    earlier = Window.partitionBy("account_id").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    return totals.select(
        "account_id", "_chunk",
        F.coalesce(F.sum("_n_chunk").over(earlier), F.lit(0)).alias("_n_off"),
        *[F.coalesce(F.sum(f"_{s}_chunk").over(earlier), F.lit(0)).alias(f"_{s}_off")
          for s in stats],
    )


def _expand(df: DataFrame, weight: str = "_w") -> DataFrame:
    """One row per copy again: a row with weight ``n`` becomes ``n`` rows."""
    return (df.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col(weight).cast("int"))))
            .drop("_copy", weight))


def _mean(total: Column, count: Column) -> Column:
    return F.when(count > 0, total.cast("double") / count.cast("double"))


def prior_form(rows: DataFrame, stats: Sequence[str] = STATS,
               chunk_seconds: int = WEEK, keep: Sequence[str] | None = None) -> DataFrame:
    """Each player row with ``<stat>_avg`` over the player's strictly earlier
    rows; each player's first match (no earlier row) is dropped."""
    keep = list(keep or ("match_id", "account_id", "start_time", "is_radiant", "radiant_win"))
    s = running_sums(rows, stats, chunk_seconds, keep)
    n_prior = F.col("_n_incl") - F.col("_n_peer")
    return _expand(s.where(n_prior > 0).select(
        *keep, "_w",
        *[_mean(F.col(f"{x}_incl") - F.col(f"{x}_peer"), n_prior).alias(f"{x}_avg") for x in stats],
    ))


def prior_form_collapsed(rows: DataFrame, stats: Sequence[str] = STATS,
                         chunk_seconds: int = WEEK) -> DataFrame:
    """Prior form with equal rows combined into one row and a ``copies`` count.

    Copies of a document are peers and share their averages, so a massively
    repeated document is one row per player before anything is shuffled by match.
    """
    s = running_sums(rows, stats, chunk_seconds)
    n_prior = F.col("_n_incl") - F.col("_n_peer")
    return s.where(n_prior > 0).select(
        "account_id", "match_id", "start_time", "is_radiant", "radiant_win",
        *[_mean(F.col(f"{x}_incl") - F.col(f"{x}_peer"), n_prior).alias(f"{x}_avg") for x in stats],
        F.col("_w").alias("copies"))


def current_form(rows: DataFrame, stats: Sequence[str] = STATS,
                 chunk_seconds: int = WEEK, keep: Sequence[str] | None = None) -> DataFrame:
    """Each player row with ``<stat>_avg`` over the player's rows up to and
    including it (peers included); no row is dropped."""
    keep = list(keep or ("match_id", "account_id", "start_time", "is_radiant"))
    s = running_sums(rows, stats, chunk_seconds, keep)
    return _expand(s.select(*keep, "_w", *[_mean(F.col(f"{x}_incl"), F.col("_n_incl"))
                                          .alias(f"{x}_avg") for x in stats]))


def form_before(rows: DataFrame, asked: DataFrame, stats: Sequence[str] = STATS,
                chunk_seconds: int = WEEK) -> DataFrame:
    """``asked`` (account_id, start_time, match_id and more) with ``<stat>_avg`` over the
    player's ``rows`` strictly before; without such rows it is dropped.

    Rows and questions move together, once, and are summed in one pass.
    """
    part = ("account_id", "_chunk")
    both = rows.select("account_id", *ORDER, *stats).unionByName(
        asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
    both = both.withColumn("_chunk", F.floor(F.col("start_time") / F.lit(chunk_seconds)))
    # A question stands before a row of the same time, which it mustn't see.
    so_far = Window.partitionBy(*part).orderBy(*ORDER, F.col("_asked").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    seen = both.select("*", F.count_if(F.col("_asked").isNull()).over(so_far).alias("_n_run"),
                       *[F.coalesce(F.sum(s).over(so_far), F.lit(0)).alias(f"_{s}_run") for s in stats]).where("_asked")
    offsets = _earlier_chunks(both.groupBy(*part).agg(
        F.count_if(F.col("_asked").isNull()).alias("_n_chunk"), *[F.sum(s).alias(f"_{s}_chunk") for s in stats]), stats)
    n = F.col("_n_off") + F.col("_n_run")
    return seen.join(offsets, list(part)).where(n > 0).select(
        *asked.columns, *[_mean(F.col(f"_{s}_off") + F.col(f"_{s}_run"), n).alias(f"{s}_avg") for s in stats])


def previous_stats(rows: DataFrame, stats: Sequence[str] = STATS,
                   chunk_seconds: int = WEEK) -> DataFrame:
    """Each player row with ``<stat>_lag``: the stats of the player's previous
    row in ``(start_time, match_id)`` order, null for the first.

    Peers are ordered among themselves by all their columns so that the result
    is deterministic.  Identical rows are collapsed before the window (the
    first copy lags the previous distinct row, each further copy lags its
    twin), and the first row of a chunk takes the last row of the player's
    latest earlier chunk.
    """
    r = _chunked(rows, chunk_seconds)
    part = ("account_id", "_chunk")
    order = [*ORDER, *stats, "radiant_win", "is_radiant"]
    collapsed = r.repartition(*part).groupBy(*r.columns).agg(F.count(F.lit(1)).alias("_w"))
    w = Window.partitionBy(*part).orderBy(*order)
    lagged = collapsed.select("*", *[F.lag(s).over(w).alias(f"_{s}_lag") for s in stats])
    last = (collapsed.groupBy(*part)
            .agg(F.max(F.struct(*order)).alias("_last"))
            .select("account_id", "_chunk",
                    *[F.col("_last").getField(s).alias(f"_{s}_last") for s in stats]))
    before = Window.partitionBy("account_id").orderBy("_chunk")
    carried = last.select("account_id", "_chunk",
                          *[F.lag(f"_{s}_last").over(before).alias(f"_{s}_carry") for s in stats])
    joined = lagged.join(carried, list(part)).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_w").cast("int"))))
    return joined.select(
        *rows.columns,
        *[F.when(F.col("_copy") == 1, F.coalesce(F.col(f"_{s}_lag"), F.col(f"_{s}_carry")))
          .otherwise(F.col(s)).alias(f"{s}_lag") for s in stats],
    )


def last_played(rows: DataFrame) -> DataFrame:
    """Latest start time and row count per player (a map-side combinable aggregate)."""
    return rows.groupBy("account_id").agg(
        F.max("start_time").alias("last_start_time"), F.count(F.lit(1)).alias("matches"))


def latest_form(form: DataFrame) -> DataFrame:
    """Each player's form rows at their latest start time; ties are all kept.

    The per-player maximum is a partial aggregate, and the join on
    ``(account_id, start_time)`` spreads a busy player's rows over many tasks.
    """
    last = form.groupBy("account_id").agg(F.max("start_time").alias("start_time"))
    return form.join(last, ["account_id", "start_time"], "left_semi")


def latest_current_form(rows: DataFrame, stats: Sequence[str] = STATS,
                        chunk_seconds: int = WEEK, players: int | None = None) -> DataFrame:
    """Each player's current form at their latest start time (ties kept),
    windowing only the player's last chunk.

    The per-chunk totals give every player's last chunk and the sums of all
    earlier chunks (one row per player); attaching them keeps only last-chunk
    rows, with a broadcast that drops the rest at the scan when the table of
    players is small enough (``players``, when the caller has already counted
    them, saves counting again).  Equal to :func:`latest_form` of
    :func:`current_form`, without a window over whole histories.
    """
    r = _chunked(rows, chunk_seconds)
    part = ("account_id", "_chunk")
    totals = r.groupBy(*part).agg(F.count(F.lit(1)).alias("_n_chunk"),
                                  *[F.sum(s).alias(f"_{s}_chunk") for s in stats])
    earlier = Window.partitionBy("account_id").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    per_chunk = totals.select(
        "account_id", "_chunk",
        F.max("_chunk").over(Window.partitionBy("account_id")).alias("_last"),
        F.coalesce(F.sum("_n_chunk").over(earlier), F.lit(0)).alias("_n_off"),
        *[F.coalesce(F.sum(f"_{s}_chunk").over(earlier), F.lit(0)).alias(f"_{s}_off")
          for s in stats])
    last = per_chunk.where(F.col("_chunk") == F.col("_last")).drop("_last")
    if players is None:
        players = last.limit(BROADCAST_ROWS + 1).count()
    if players <= BROADCAST_ROWS:
        # Filtered where the rows are read, then shuffled once by (player, chunk).
        in_last = r.join(F.broadcast(last), list(part)).repartition(*part)
    else:
        # The join itself shuffles both sides by (player, chunk).
        in_last = r.join(last, list(part))
    collapsed = in_last.groupBy(*in_last.columns).agg(F.count(F.lit(1)).alias("_w"))
    running = Window.partitionBy(*part).orderBy(*ORDER)
    windowed = collapsed.select(
        "*", F.sum("_w").over(running).alias("_n_run"),
        *[F.sum(F.col(s) * F.col("_w")).over(running).alias(f"_{s}_run") for s in stats],
        F.max("start_time").over(Window.partitionBy(*part)).alias("_latest"))
    n = F.col("_n_off") + F.col("_n_run")
    return _expand(windowed.where(F.col("start_time") == F.col("_latest")).select(
        "account_id", "match_id", "start_time", "_w",
        *[_mean(F.col(f"_{s}_off") + F.col(f"_{s}_run"), n).alias(f"{s}_avg") for s in stats]))


def latest_form_single(rows: DataFrame, stats: Sequence[str] = STATS) -> DataFrame:
    """Exactly one latest row per player, ties on the latest time broken by
    match id.  Its current form is the mean over all of the player's rows, so
    this is one aggregate with no window."""
    agg = rows.groupBy("account_id").agg(
        F.max(F.struct(*ORDER)).alias("_latest"),
        *[F.avg(s).alias(f"{s}_avg") for s in stats],
    )
    return agg.select("account_id",
                      F.col("_latest").getField("match_id").alias("match_id"),
                      F.col("_latest").getField("start_time").alias("start_time"),
                      *[f"{s}_avg" for s in stats])


def form_drift(rows: DataFrame, stats: Sequence[str] = STATS) -> DataFrame:
    """Each player's averages before and including their latest match, and the change.

    Rows are summed per player and match, then per player, so no history is
    sorted or gathered.  Players with a single match have no change to report.
    """
    matches = rows.groupBy("account_id", "start_time", "match_id").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(s).alias(s) for s in stats])
    players = matches.groupBy("account_id").agg(
        F.max(F.struct("start_time", "match_id", "n", *stats)).alias("last"),
        F.sum("n").alias("n"), *[F.sum(s).alias(s) for s in stats]).where(F.col("n") > F.col("last.n"))
    measures = []
    for s in stats:
        before = (F.col(s) - F.col(f"last.{s}")) / (F.col("n") - F.col("last.n"))
        now = F.col(s) / F.col("n")
        measures += [before.alias(f"{s}_prior"), now.alias(f"{s}_current"), (now - before).alias(f"{s}_change")]
    return players.select("account_id", "last.match_id", "last.start_time", *measures)


def side_form(prior: DataFrame, teams: DataFrame, stats: Sequence[str] = STATS) -> DataFrame:
    """Mean prior form of every side with exactly five players, with its team.

    ``teams`` holds match_id and both team ids, once per stored document; the
    largest id counts where documents disagree.
    """
    side = ["match_id", "start_time", "is_radiant"]
    averages = [f"{s}_avg" for s in stats]
    players = prior.groupBy(*side, "account_id").agg(*[F.max(a).alias(a) for a in averages])
    sides = players.groupBy(*side).agg(F.count(F.lit(1)).alias("n"), *[F.avg(a).alias(a) for a in averages]) \
        .where("n = 5")
    ids = teams.groupBy("match_id").agg(F.max("radiant_team_id").alias("r"), F.max("dire_team_id").alias("d"))
    team = F.when(F.col("is_radiant") == 1, F.col("r")).otherwise(F.col("d"))
    return sides.join(ids, "match_id", "left").select(*side, team.alias("team_id"), *averages)
