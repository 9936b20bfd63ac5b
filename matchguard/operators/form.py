"""Team form: each side's state before kick-off.

A team's history is every match where it plays, home or away, ordered by
kick-off (NULLs last) and then ``match_id``.  Each match gets, per side, the
outcomes of up to five earlier matches, the current win and loss streaks and
the running goal averages.

Skew-safe running state
-----------------------
A window over ``partitionBy(team)`` puts a team's whole history into one
task, so a hot team, or a feed in which most matches have no date, stalls the stage.
Instead all history rows are put in order across the cluster and stored.  Each stored
partition cuts the histories into *blocks*, whose size is that of a partition
whatever teams and days the rows belong to.  Three steps then give the same result as
a sequential loop:

1. A window inside each block gives the state contributed by its earlier rows.
2. A ``groupBy`` summarizes each block (rows, goals, trailing win/loss runs,
   last five outcomes) and a window over a team's few *block summaries*
   carries state from earlier blocks.
3. A join on the block combines the carried state with that of step 1.

Summaries add up, so a state stored earlier can stand for all rows before it.
:func:`refreshed_history` uses this to recompute only what a change reaches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchguard.session import materialize, store

FORM_COLUMNS = (
    "home_form_last5", "away_form_last5", "home_win_streak", "away_loss_streak",
    "home_avg_goals_scored", "home_avg_goals_conceded",
    "away_avg_goals_scored", "away_avg_goals_conceded",
)

RUNNING_STATE = ("prior_matches", "prior_gf_total", "prior_ga_total", "win_streak", "loss_streak", "last5")

_LATEST_DATE = dt.date(9999, 12, 31)
_LATEST_TS = dt.datetime(9999, 12, 31, 23, 59, 59)


def _order_key(df: DataFrame, order_col: str):
    """Non-null order value; NULL maps past every real value (NULLs last)."""
    dtype = dict(df.dtypes)[order_col]
    if dtype == "date":
        return F.coalesce(F.col(order_col), F.lit(_LATEST_DATE))
    if dtype.startswith("timestamp"):
        return F.coalesce(F.col(order_col), F.lit(_LATEST_TS).cast(dtype))
    return F.coalesce(F.col(order_col).cast("double"), F.lit(float("inf")))


def team_match_history(matches: DataFrame, order_col: str = "date",
                       extra_partition: tuple[str, ...] = ()) -> DataFrame:
    """Two rows per match, one per side (``side_ord`` 0 home, 1 away): team, outcome, goals for and against.

    The outcome comes from ``result``, not from the goals; a NULL goal counts 0.
    """
    keep = ["match_id", "home_team", "away_team", "result", "home_goals", "away_goals",
            *extra_partition]
    m = matches.select(*keep, _order_key(matches, order_col).alias("ord"))
    hg = F.coalesce(F.col("home_goals").cast("long"), F.lit(0))
    ag = F.coalesce(F.col("away_goals").cast("long"), F.lit(0))
    sides = F.array(
        F.struct(F.lit(0).alias("side_ord"),
                 F.col("home_team").alias("team"),
                 F.when(F.col("result") == "H", "W").when(F.col("result") == "A", "L")
                 .when(F.col("result") == "D", "D").alias("outcome"),
                 hg.alias("gf"), ag.alias("ga")),
        F.struct(F.lit(1).alias("side_ord"),
                 F.col("away_team").alias("team"),
                 F.when(F.col("result") == "A", "W").when(F.col("result") == "H", "L")
                 .when(F.col("result") == "D", "D").alias("outcome"),
                 ag.alias("gf"), hg.alias("ga")),
    )
    return m.select("match_id", "ord", *extra_partition, F.inline(sides))


def running_form(history: DataFrame, partition: list[str],
                 before: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """State before every history row, and the block-level carried state.

    ``history`` has ``partition`` columns, ``ord`` (non-null), ``match_id``,
    ``side_ord``, ``outcome``, ``gf`` and ``ga``.  Returns ``(rows, blocks)``:
    rows carry ``prior_matches``, ``prior_gf_total``, ``prior_ga_total``, ``win_streak``,
    ``loss_streak`` and ``last5``; blocks carry the state *after* each block
    (``after_*`` columns) for end-of-partition summaries.  ``before`` holds states to start
    from, as :func:`state_after` gives them.
    """
    chunk = [*partition, "block"]
    ordered = history.repartitionByRange(*partition, "ord", "match_id", "side_ord")
    stored = store(ordered.withColumn("block", F.spark_partition_id()))
    # The join below needs these keys.  Tested here, both of its sides share one exchange of the rows.
    for key in chunk:
        stored = stored.where(F.col(key).isNotNull())
    w_in = Window.partitionBy(*chunk).orderBy("ord", "match_id", "side_ord")
    before_row = w_in.rowsBetween(Window.unboundedPreceding, -1)
    rows = stored.select(
        "*",
        F.row_number().over(w_in).alias("rn"),
        F.count(F.lit(1)).over(Window.partitionBy(*chunk)).alias("chunk_n"),
        F.coalesce(F.sum("gf").over(before_row), F.lit(0)).alias("in_gf"),
        F.coalesce(F.sum("ga").over(before_row), F.lit(0)).alias("in_ga"),
        F.concat_ws("", F.collect_list("outcome").over(w_in.rowsBetween(-5, -1))).alias("in_last5"),
    )
    # Positions of the latest non-W / non-L row before this one, inside the block.
    rows = rows.select(
        "*",
        F.max(F.when(F.col("outcome") != "W", F.col("rn"))).over(before_row).alias("in_non_w"),
        F.max(F.when(F.col("outcome") != "L", F.col("rn"))).over(before_row).alias("in_non_l"),
    )

    chunks = rows.groupBy(*chunk).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("gf").alias("gf"),
        F.sum("ga").alias("ga"),
        F.max(F.when(F.col("outcome") != "W", F.col("rn"))).alias("non_w"),
        F.max(F.when(F.col("outcome") != "L", F.col("rn"))).alias("non_l"),
        F.array_join(F.transform(
            F.array_sort(F.collect_list(F.when(F.col("rn") > F.col("chunk_n") - 5,
                                               F.struct("rn", "outcome")))),
            lambda x: x["outcome"]), "").alias("tail"),
    ).withColumns({
        "trail_w": F.col("n") - F.coalesce(F.col("non_w"), F.lit(0)),
        "trail_l": F.col("n") - F.coalesce(F.col("non_l"), F.lit(0)),
        "all_w": F.col("non_w").isNull(),
        "all_l": F.col("non_l").isNull(),
    }).drop("non_w", "non_l")
    if before is not None:
        chunks = chunks.unionByName(before.withColumn("block", F.lit(-1)))

    w_team = Window.partitionBy(*partition).orderBy("block")
    prior = w_team.rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(
        "*",
        F.coalesce(F.sum("n").over(prior), F.lit(0)).alias("prior_n"),
        F.coalesce(F.sum("gf").over(prior), F.lit(0)).alias("prior_gf"),
        F.coalesce(F.sum("ga").over(prior), F.lit(0)).alias("prior_ga"),
        F.sum("n").over(w_team.rowsBetween(Window.unboundedPreceding, 0)).alias("cum_n"),
        F.concat_ws("", F.collect_list("tail").over(w_team.rowsBetween(-5, -1))).alias("prev_tail5"),
    )
    chunks = chunks.select(
        "*",
        F.last(F.when(~F.col("all_w"), F.col("trail_w")), ignorenulls=True).over(prior).alias("pw_trail"),
        F.last(F.when(~F.col("all_w"), F.col("cum_n")), ignorenulls=True).over(prior).alias("pw_cum"),
        F.last(F.when(~F.col("all_l"), F.col("trail_l")), ignorenulls=True).over(prior).alias("pl_trail"),
        F.last(F.when(~F.col("all_l"), F.col("cum_n")), ignorenulls=True).over(prior).alias("pl_cum"),
    ).withColumns({
        "carry_w": F.coalesce(F.col("pw_trail"), F.lit(0)) + F.col("prior_n")
        - F.coalesce(F.col("pw_cum"), F.lit(0)),
        "carry_l": F.coalesce(F.col("pl_trail"), F.lit(0)) + F.col("prior_n")
        - F.coalesce(F.col("pl_cum"), F.lit(0)),
        "prev_tail": F.expr("right(prev_tail5, 5)"),
    })
    chunks = chunks.withColumns({
        "after_n": F.col("cum_n"),
        "after_gf": F.col("prior_gf") + F.col("gf"),
        "after_ga": F.col("prior_ga") + F.col("ga"),
        "after_win_streak": F.when(F.col("all_w"), F.col("carry_w") + F.col("n"))
        .otherwise(F.col("trail_w")),
        "after_loss_streak": F.when(F.col("all_l"), F.col("carry_l") + F.col("n"))
        .otherwise(F.col("trail_l")),
        "after_last5": F.expr("right(concat(prev_tail, tail), 5)"),
    })

    carried = chunks.select(*chunk, "prior_n", "prior_gf", "prior_ga", "carry_w", "carry_l",
                            "prev_tail")
    joined = rows.join(carried, on=chunk, how="inner")
    k = F.col("rn") - 1
    out = joined.select(
        *[c for c in history.columns],
        (F.col("prior_n") + k).alias("prior_matches"),
        (F.col("prior_gf") + F.col("in_gf")).alias("prior_gf_total"),
        (F.col("prior_ga") + F.col("in_ga")).alias("prior_ga_total"),
        F.when(F.col("in_non_w").isNull(), k + F.col("carry_w"))
        .otherwise(k - F.col("in_non_w")).cast("int").alias("win_streak"),
        F.when(F.col("in_non_l").isNull(), k + F.col("carry_l"))
        .otherwise(k - F.col("in_non_l")).cast("int").alias("loss_streak"),
        F.expr("right(concat(prev_tail, in_last5), 5)").alias("last5"),
    )
    return out, chunks


def state_after(rows: DataFrame, partition: list[str]) -> DataFrame:
    """The state after the last of ``rows``, as returned by :func:`running_form`, per partition."""
    last = rows.groupBy(*partition).agg(F.max_by(
        F.struct("prior_matches", "prior_gf_total", "prior_ga_total", "win_streak", "loss_streak", "last5", "outcome", "gf", "ga"),
        F.struct("ord", "match_id", "side_ord")).alias("s")).select(*partition, "s.*")
    run = lambda streak, outcome: F.when(F.col("outcome") == outcome, F.col(streak) + 1).otherwise(0).cast("long")
    return last.select(*partition, (F.col("prior_matches") + 1).alias("n"), (F.col("prior_gf_total") + F.col("gf")).alias("gf"),
                       (F.col("prior_ga_total") + F.col("ga")).alias("ga"), F.expr("right(concat(last5, outcome), 5)").alias("tail"),
                       run("win_streak", "W").alias("trail_w"), run("loss_streak", "L").alias("trail_l")).withColumns(
        {"all_w": F.col("trail_w") == F.col("n"), "all_l": F.col("trail_l") == F.col("n")})


def refreshed_history(matches: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Every side's running state over ``matches``, reusing what ``stored`` holds of it.

    ``stored`` is an earlier result, or None.  Checksums of each team's history, and then of the
    days of those teams that differ, find the first day on which a team's matches were
    added, changed or withdrawn.  Rows before it are taken from ``stored``, and only the later
    ones are computed, from the state stored there.
    """
    history = team_match_history(matches)
    if stored is None:
        return running_form(history, ["team"])[0]
    stored = stored.select(*history.columns, *RUNNING_STATE)

    def changed(new: DataFrame, old: DataFrame, *keys: str) -> DataFrame:
        content = F.sum(F.xxhash64("ord", "match_id", "side_ord", "outcome", "gf", "ga").cast("decimal(20,0)"))
        sums = [rows.groupBy(*keys).agg(content.alias(name)) for rows, name in ((new, "now"), (old, "then"))]
        return sums[0].join(sums[1], list(keys), "full").where(~F.col("now").eqNullSafe(F.col("then"))).select(*keys)

    teams = materialize(changed(history, stored, "team"))
    affected = [rows.join(teams, "team", "left_semi") for rows in (history, stored)]
    since = materialize(changed(*affected, "team", "ord").groupBy("team").agg(F.min("ord").alias("since")))
    kept = stored.join(since, "team", "left").where(F.col("since").isNull() | (F.col("ord") < F.col("since")))
    before = state_after(kept.where(F.col("since").isNotNull()), ["team"])
    later = history.join(since, "team").where(F.col("ord") >= F.col("since")).drop("since")
    rows, _ = running_form(later, ["team"], before)
    return kept.drop("since").unionByName(rows.select(*stored.columns))


def form_columns(matches: DataFrame, order_col: str = "date",
                 extra_partition: tuple[str, ...] = ()) -> DataFrame:
    """Per ``match_id``: the eight form columns of both sides.

    ``extra_partition`` columns (never NULL) start a new history and are kept.
    """
    history = team_match_history(matches, order_col, extra_partition)
    rows, _ = running_form(history, ["team", *extra_partition])
    return both_sides(rows, extra_partition)


def both_sides(rows: DataFrame, extra_partition: tuple[str, ...] = ()) -> DataFrame:
    """The form columns of each match from the running state of its two sides."""
    denom = F.greatest(F.col("prior_matches"), F.lit(1)).cast("double")
    rows = rows.withColumns({
        "avg_scored": F.col("prior_gf_total") / denom,
        "avg_conceded": F.col("prior_ga_total") / denom,
    })

    def pick(side: str, col: str):
        return F.max(F.when(F.col("side_ord") == ("home", "away").index(side), F.col(col)))

    return rows.groupBy("match_id", *extra_partition).agg(
        pick("home", "last5").alias("home_form_last5"),
        pick("away", "last5").alias("away_form_last5"),
        pick("home", "win_streak").alias("home_win_streak"),
        pick("away", "loss_streak").alias("away_loss_streak"),
        pick("home", "avg_scored").alias("home_avg_goals_scored"),
        pick("home", "avg_conceded").alias("home_avg_goals_conceded"),
        pick("away", "avg_scored").alias("away_avg_goals_scored"),
        pick("away", "avg_conceded").alias("away_avg_goals_conceded"),
    )


def with_team_form(matches: DataFrame, order_col: str = "date",
                   extra_partition: tuple[str, ...] = ()) -> DataFrame:
    """Matches with the eight form columns added (joined on ``match_id``)."""
    if order_col not in matches.columns:
        return matches
    form = form_columns(matches, order_col, extra_partition).drop(*extra_partition)
    return matches.join(form, on="match_id", how="left")


def team_form(clean: DataFrame) -> DataFrame:
    """Form columns per cleaned league match."""
    return form_columns(clean).select("match_id", *FORM_COLUMNS)


def team_season_form(processed: DataFrame) -> DataFrame:
    """Per (team, season): totals, averages, last five and closing streaks.

    Uses the same running state, partitioned by team and season; the
    summary is the state after the season's last block.
    """
    m = processed.where(F.col("season").isNotNull())
    history = team_match_history(m, "date", ("season",)).where(F.col("team").isNotNull())
    partition = ["team", "season"]
    _, chunks = running_form(history, partition)
    totals = history.groupBy(*partition).agg(
        F.count(F.lit(1)).cast("int").alias("matches_played"),
        F.count_if(F.col("outcome") == "W").cast("int").alias("wins"),
        F.count_if(F.col("outcome") == "D").cast("int").alias("draws"),
        F.count_if(F.col("outcome") == "L").cast("int").alias("losses"),
        F.sum("gf").cast("int").alias("goals_scored"),
        F.sum("ga").cast("int").alias("goals_conceded"),
    )
    # Unbeaten run: consecutive non-L outcomes, i.e. the loss streak of the
    # inverted sequence -- computed from the chunk summaries of "not L".
    unbeaten = _closing_run(history, partition, lambda o: o != "L")
    last = chunks.select(
        *partition, "after_win_streak", "after_loss_streak", "after_last5",
        F.row_number().over(Window.partitionBy(*partition).orderBy(F.desc("block"))).alias("r"),
    ).where("r = 1")
    return (totals.join(last, partition).join(unbeaten, partition)
            .select(
                *partition, "matches_played", "wins", "draws", "losses",
                "goals_scored", "goals_conceded",
                F.col("after_win_streak").cast("int").alias("current_win_streak"),
                F.col("after_loss_streak").cast("int").alias("current_loss_streak"),
                F.col("closing_run").cast("int").alias("current_unbeaten_streak"),
                F.col("after_last5").alias("last5_results"),
                (F.col("goals_scored") / F.col("matches_played")).alias("avg_goals_scored"),
                (F.col("goals_conceded") / F.col("matches_played")).alias("avg_goals_conceded"),
            ))


def _closing_run(history: DataFrame, partition: list[str], pred) -> DataFrame:
    """Length of the run of rows meeting ``pred`` that ends each partition.

    Rows after the last row failing ``pred``: one aggregate finds that
    row's order key, a second counts the rows after it.  Both are partial
    aggregates, so a hot partition is combined map-side.
    """
    key = F.struct(F.col("ord"), F.col("match_id"), F.col("side_ord"))
    h = history.withColumn("k", key)
    last_fail = h.groupBy(*partition).agg(
        F.max(F.when(~pred(F.col("outcome")), F.col("k"))).alias("fail_k"))
    return (h.join(last_fail, partition)
            .groupBy(*partition)
            .agg(F.count_if(F.col("fail_k").isNull() | (F.col("k") > F.col("fail_k")))
                 .alias("closing_run")))


# DuckDB statement of team form over cleaned matches (relation ``clean``),
# written with direct per-team windows as an independent check.
TEAM_FORM_TEMPLATE = """
WITH h AS (
  SELECT match_id, date, home_team AS team, 0 AS side_ord,
         CASE result WHEN 'H' THEN 'W' WHEN 'A' THEN 'L' ELSE 'D' END AS o,
         coalesce(home_goals, 0) AS gf, coalesce(away_goals, 0) AS ga FROM {clean}
  UNION ALL
  SELECT match_id, date, away_team, 1,
         CASE result WHEN 'A' THEN 'W' WHEN 'H' THEN 'L' ELSE 'D' END,
         coalesce(away_goals, 0), coalesce(home_goals, 0) FROM {clean}
), r AS (
  SELECT *, row_number() OVER w AS rn,
    concat_ws('', lag(o, 5) OVER w, lag(o, 4) OVER w, lag(o, 3) OVER w, lag(o, 2) OVER w, lag(o, 1) OVER w) AS last5,
    coalesce(sum(gf) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pgf,
    coalesce(sum(ga) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pga
  FROM h WINDOW w AS (PARTITION BY team ORDER BY date ASC NULLS LAST, match_id, side_ord)
), s AS (
  SELECT *,
    rn - 1 - coalesce(max(CASE WHEN o <> 'W' THEN rn END) OVER (PARTITION BY team ORDER BY date ASC NULLS LAST, match_id, side_ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ws,
    rn - 1 - coalesce(max(CASE WHEN o <> 'L' THEN rn END) OVER (PARTITION BY team ORDER BY date ASC NULLS LAST, match_id, side_ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ls,
    pgf / greatest(rn - 1, 1) AS avs, pga / greatest(rn - 1, 1) AS avc
  FROM r
)
SELECT match_id,
  max(CASE WHEN side_ord = 0 THEN last5 END) AS home_form_last5,
  max(CASE WHEN side_ord = 1 THEN last5 END) AS away_form_last5,
  max(CASE WHEN side_ord = 0 THEN ws END)::INTEGER AS home_win_streak,
  max(CASE WHEN side_ord = 1 THEN ls END)::INTEGER AS away_loss_streak,
  max(CASE WHEN side_ord = 0 THEN avs END)::DOUBLE AS home_avg_goals_scored,
  max(CASE WHEN side_ord = 0 THEN avc END)::DOUBLE AS home_avg_goals_conceded,
  max(CASE WHEN side_ord = 1 THEN avs END)::DOUBLE AS away_avg_goals_scored,
  max(CASE WHEN side_ord = 1 THEN avc END)::DOUBLE AS away_avg_goals_conceded
FROM s GROUP BY match_id
"""
