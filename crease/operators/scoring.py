"""Scoring reports over a deliveries table (stored or freshly ingested).

Every report aggregates before it joins or ranks: over-level and match-level
partial sums are small next to the deliveries, so windows and joins run on
the aggregated rows. Rankings use ``row_number`` filters, which Spark limits
per partition before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.text import non_blank
from crease.operators.features import filter_in_play, innings_features, matches_table


def over_summaries(deliveries: DataFrame) -> DataFrame:
    """Runs, wickets and deliveries per match, innings and over in play."""
    return (
        filter_in_play(deliveries)
        .groupBy("match_id", "innings", "over")
        .agg(
            F.try_sum("runs").cast("long").alias("runs"),
            F.try_sum("wicket").cast("long").alias("wickets"),
            F.count(F.lit(1)).alias("deliveries"),
        )
    )


def cumulative_score_by_over(deliveries: DataFrame) -> DataFrame:
    """Running runs and wickets of each innings at the end of every over it reached."""
    w = (
        Window.partitionBy("match_id", "innings")
        .orderBy("over")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return over_summaries(deliveries).select(
        "match_id",
        "innings",
        "over",
        F.try_sum("runs").over(w).cast("long").alias("runs_to_date"),
        F.try_sum("wickets").over(w).cast("long").alias("wickets_to_date"),
    )


# Phases of a twenty-over innings by over number (from 0): the powerplay is
# overs 0-5, the middle overs 6-14, the death overs 15 onward.
POWERPLAY_LAST_OVER = 5
MIDDLE_LAST_OVER = 14


def phase_of(over: str = "over"):
    o = F.col(over)
    return (
        F.when(o <= POWERPLAY_LAST_OVER, F.lit("powerplay"))
        .when(o <= MIDDLE_LAST_OVER, F.lit("middle"))
        .otherwise(F.lit("death"))
    )


def phase_scoring(deliveries: DataFrame) -> DataFrame:
    """Runs, wickets and deliveries per innings (1 and 2) and phase, with run rate."""
    out = (
        deliveries.filter(F.col("innings").isin(1, 2))
        .groupBy("match_id", "innings", phase_of().alias("phase"))
        .agg(
            F.try_sum("runs").cast("long").alias("runs"),
            F.try_sum("wicket").cast("long").alias("wickets"),
            F.count(F.lit(1)).alias("deliveries"),
        )
    )
    return out.withColumn("run_rate", F.col("runs") / (F.col("deliveries") / F.lit(6.0)))


def batter_bowler_matchups(deliveries: DataFrame) -> DataFrame:
    """Head-to-head deliveries, runs and wickets of every striker against every bowler."""
    return (
        filter_in_play(deliveries)
        .groupBy("batsman", "bowler")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.try_sum("runs").cast("long").alias("runs"),
            F.try_sum("wicket").cast("long").alias("wickets"),
        )
    )


def _dated_play(deliveries: DataFrame) -> DataFrame:
    return filter_in_play(deliveries).filter(F.col("date").isNotNull()).withColumn(
        "season", F.year("date")
    )


def season_batting_leaders(deliveries: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` run-scorers of each season, ties broken by name."""
    per_batter = (
        _dated_play(deliveries)
        .filter(non_blank("batsman"))
        .groupBy("season", "batsman")
        .agg(F.try_sum("runs").cast("long").alias("runs"), F.count(F.lit(1)).alias("balls"))
    )
    w = Window.partitionBy("season").orderBy(F.col("runs").desc(), F.col("batsman").asc())
    return (
        per_batter.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("season", F.col("rank").cast("int").alias("rank"), "batsman", "runs", "balls")
    )


def venue_scoring_profile(deliveries: DataFrame) -> DataFrame:
    """Per venue as written: matches hosted and first-innings totals there.

    A match's venue and its innings-1 total come from one grouping by match.
    """
    first = F.col("innings") == 1
    per_match = matches_table(
        deliveries,
        F.try_sum(F.when(first, F.col("runs"))).cast("long").alias("first_runs"),
    ).filter(F.col("venue").isNotNull())
    return per_match.groupBy("venue").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count("first_runs").alias("first_innings"),
        F.avg("first_runs").alias("avg_first_innings_runs"),
        F.max("first_runs").cast("long").alias("max_first_innings_runs"),
    )


def season_summary(deliveries: DataFrame) -> DataFrame:
    """Per season: matches, special matches, deliveries, runs and wickets.

    Each match's date, flags and play totals come from one grouping by match.
    """
    live = F.col("innings") > 0
    per_match = matches_table(
        deliveries,
        F.count_if(live).alias("_deliveries"),
        F.try_sum(F.when(live, F.col("runs")).otherwise(0)).alias("_runs"),
        F.try_sum(F.when(live, F.col("wicket")).otherwise(0)).alias("_wickets"),
    ).filter(F.col("date").isNotNull())
    return per_match.groupBy(F.year("date").alias("season")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if("is_abandoned").alias("abandoned"),
        F.count_if("is_super_over").alias("super_over"),
        F.count_if("is_dls").alias("dls"),
        F.try_sum("_deliveries").cast("long").alias("deliveries"),
        F.try_sum("_runs").cast("long").alias("runs"),
        F.try_sum("_wickets").cast("long").alias("wickets"),
    )


def approx_distinct_players(deliveries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct batters and bowlers per season."""

    def named(c: str):
        return F.when(non_blank(c), F.col(c))

    return _dated_play(deliveries).groupBy(F.col("season").cast("int").alias("season")).agg(
        F.approx_count_distinct(named("batsman"), rsd).alias("batters"),
        F.approx_count_distinct(named("bowler"), rsd).alias("bowlers"),
    )


def approx_innings_total_quantiles(deliveries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of innings-1 and -2 totals per venue."""
    totals = innings_features(deliveries).filter(F.col("innings").isin(1, 2))
    venues = matches_table(deliveries).filter(F.col("venue").isNotNull()).select("match_id", "venue")
    q = F.percentile_approx("runs", [0.5, 0.9], accuracy)
    return (
        totals.join(venues, "match_id")
        .groupBy("venue")
        .agg(F.count(F.lit(1)).alias("innings"), q.alias("_q"))
        .select(
            "venue",
            "innings",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
        )
    )


def top_batters(deliveries: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` batsmen by runs over the whole table (exact totals, top-k plan)."""
    return (
        filter_in_play(deliveries)
        .filter(non_blank("batsman"))
        .groupBy("batsman")
        .agg(F.try_sum("runs").cast("long").alias("runs"))
        .orderBy(F.col("runs").desc(), F.col("batsman").asc())
        .limit(top)
    )


def chase_outcomes(deliveries: DataFrame) -> DataFrame:
    """Target set by innings 1 and whether innings 2 reached it, per two-innings match."""
    inn = F.col("innings")
    per_match = deliveries.filter(inn.isin(1, 2)).groupBy("match_id").agg(
        F.try_sum(F.when(inn == 1, F.col("runs"))).cast("long").alias("first_innings_runs"),
        F.try_sum(F.when(inn == 2, F.col("runs"))).cast("long").alias("second_innings_runs"),
        F.count_if(inn == 1).alias("_first"),
        F.count_if(inn == 2).alias("_second"),
    )
    return per_match.filter((F.col("_first") > 0) & (F.col("_second") > 0)).select(
        "match_id",
        "first_innings_runs",
        "second_innings_runs",
        (F.col("first_innings_runs") + 1).alias("target"),
        (F.col("second_innings_runs") >= F.col("first_innings_runs") + 1).alias("reached"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the view ``delivery_store``, stating what the reports
# above return; the tests compare the two.

OVER_SUMMARIES_SQL = """
SELECT match_id, innings, "over",
       CAST(sum(runs) AS BIGINT) AS runs, CAST(sum(wicket) AS BIGINT) AS wickets,
       CAST(count(*) AS BIGINT) AS deliveries
FROM delivery_store WHERE innings > 0 GROUP BY match_id, innings, "over"
"""

CUMULATIVE_SCORE_BY_OVER_SQL = f"""
WITH o AS ({OVER_SUMMARIES_SQL})
SELECT match_id, innings, "over",
       CAST(sum(runs) OVER w AS BIGINT) AS runs_to_date,
       CAST(sum(wickets) OVER w AS BIGINT) AS wickets_to_date
FROM o
WINDOW w AS (PARTITION BY match_id, innings ORDER BY "over"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

PHASE_SCORING_SQL = """
SELECT match_id, innings,
       CASE WHEN "over" <= 5 THEN 'powerplay' WHEN "over" <= 14 THEN 'middle' ELSE 'death' END AS phase,
       CAST(sum(runs) AS BIGINT) AS runs, CAST(sum(wicket) AS BIGINT) AS wickets,
       CAST(count(*) AS BIGINT) AS deliveries,
       sum(runs)::DOUBLE / (count(*) / 6.0::DOUBLE) AS run_rate
FROM delivery_store WHERE innings IN (1, 2) GROUP BY ALL
"""

BATTER_BOWLER_MATCHUPS_SQL = """
SELECT batsman, bowler, CAST(count(*) AS BIGINT) AS deliveries,
       CAST(sum(runs) AS BIGINT) AS runs, CAST(sum(wicket) AS BIGINT) AS wickets
FROM delivery_store WHERE innings > 0 GROUP BY batsman, bowler
"""

SEASON_BATTING_LEADERS_SQL = r"""
WITH b AS (
  SELECT CAST(year(date) AS INTEGER) AS season, batsman,
         CAST(sum(runs) AS BIGINT) AS runs, CAST(count(*) AS BIGINT) AS balls
  FROM delivery_store
  WHERE innings > 0 AND date IS NOT NULL AND NOT regexp_matches(batsman,
    '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')
  GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY season ORDER BY runs DESC, batsman ASC) AS rank FROM b
)
SELECT season, CAST(rank AS INTEGER) AS rank, batsman, runs, balls FROM r WHERE rank <= 10
"""

_FIRST_VENUE_SQL = r"""
SELECT match_id, venue FROM (
  SELECT match_id, venue, row_number() OVER (
    PARTITION BY match_id ORDER BY innings, "over", ball, venue) AS rn
  FROM delivery_store
  WHERE venue IS NOT NULL AND NOT regexp_matches(venue,
    '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')
) WHERE rn = 1
"""

VENUE_SCORING_PROFILE_SQL = f"""
WITH v AS ({_FIRST_VENUE_SQL}),
f AS (SELECT match_id, sum(runs) AS first_runs FROM delivery_store WHERE innings = 1 GROUP BY match_id)
SELECT v.venue, CAST(count(*) AS BIGINT) AS matches,
       CAST(count(f.first_runs) AS BIGINT) AS first_innings,
       avg(f.first_runs)::DOUBLE AS avg_first_innings_runs,
       CAST(max(f.first_runs) AS BIGINT) AS max_first_innings_runs
FROM v LEFT JOIN f ON f.match_id = v.match_id GROUP BY v.venue
"""

SEASON_SUMMARY_SQL = """
WITH m AS (
  SELECT match_id, min_by(date, (innings, "over", ball, date)) AS date,
         bool_or(is_abandoned) AS ab, bool_or(is_super_over) AS so, bool_or(is_dls) AS dls
  FROM delivery_store GROUP BY match_id
), p AS (
  SELECT match_id, count(*) AS n, sum(runs) AS r, sum(wicket) AS w
  FROM delivery_store WHERE innings > 0 GROUP BY match_id
)
SELECT CAST(year(m.date) AS INTEGER) AS season, CAST(count(*) AS BIGINT) AS matches,
       CAST(count(*) FILTER (WHERE ab) AS BIGINT) AS abandoned,
       CAST(count(*) FILTER (WHERE so) AS BIGINT) AS super_over,
       CAST(count(*) FILTER (WHERE dls) AS BIGINT) AS dls,
       CAST(coalesce(sum(p.n), 0) AS BIGINT) AS deliveries,
       CAST(coalesce(sum(p.r), 0) AS BIGINT) AS runs,
       CAST(coalesce(sum(p.w), 0) AS BIGINT) AS wickets
FROM m LEFT JOIN p ON p.match_id = m.match_id
WHERE m.date IS NOT NULL GROUP BY 1
"""

TOP_BATTERS_SQL = r"""
SELECT batsman, CAST(sum(runs) AS BIGINT) AS runs
FROM delivery_store
WHERE innings > 0 AND NOT regexp_matches(batsman,
  '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')
GROUP BY batsman ORDER BY runs DESC, batsman ASC LIMIT 20
"""


def chase_outcomes_sql(deliveries_sql: str) -> str:
    """Reference SQL of :func:`chase_outcomes` over a deliveries statement."""
    return f"""
SELECT match_id, first_innings_runs, second_innings_runs, first_innings_runs + 1 AS target,
       second_innings_runs >= first_innings_runs + 1 AS reached
FROM (SELECT match_id,
             CAST(sum(runs) FILTER (WHERE innings = 1) AS BIGINT) AS first_innings_runs,
             CAST(sum(runs) FILTER (WHERE innings = 2) AS BIGINT) AS second_innings_runs,
             count(*) FILTER (WHERE innings = 1) AS n1, count(*) FILTER (WHERE innings = 2) AS n2
      FROM ({deliveries_sql}) GROUP BY match_id)
WHERE n1 > 0 AND n2 > 0
"""
