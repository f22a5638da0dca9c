"""Match, innings and player feature tables over a deliveries table.

Each builder is one aggregate keyed on the table's grain, so Spark combines
partial sums map-side and shuffles one row per key and task. Hot keys (a
prolific batter, a home ground) are absorbed by that partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.text import non_blank
from crease.functions.values import overs, run_rate
from crease.schemas import (
    FLAG_COLUMNS,
    INNINGS_FEATURE_COLUMNS,
    MATCH_COLUMNS,
    MATCH_FEATURE_COLUMNS,
    PLAYER_FEATURE_COLUMNS,
)


def order_outputs(table: DataFrame, name: str) -> DataFrame:
    """Sort a produced table the way its consumers expect.

    Players ascend by name; matches by match id; innings by match id and
    innings; match features by match id. Strings compare by code point.
    """
    keys = {
        "player_features": ["player"],
        "matches": ["match_id"],
        "match_features": ["match_id"],
        "innings_features": ["match_id", "innings"],
    }
    return table.orderBy(*keys[name])


def filter_in_play(deliveries: DataFrame) -> DataFrame:
    """Rows that count as play: innings above zero (placeholders and unreadable innings go)."""
    return deliveries.filter(F.col("innings") > 0)


def play_measures(runs: str = "runs", wickets: str = "wickets") -> list:
    return [
        F.try_sum("runs").cast("long").alias(runs),
        F.try_sum("wicket").cast("long").alias(wickets),
        F.count(F.lit(1)).alias("balls"),
    ]


def with_rates(df: DataFrame, runs: str = "runs") -> DataFrame:
    return df.withColumn("overs", overs("balls")).withColumn("run_rate", run_rate(runs, "overs"))


def matches_table(deliveries: DataFrame, *measures) -> DataFrame:
    """Roll deliveries up to one row per match.

    venue is the first non-blank value in (innings, over, ball) order (ties to
    the least value), returned untrimmed; date is the first non-null date in
    the same order; each flag is true if it is true on any row. Extra
    aggregate ``measures`` are computed in the same grouping and appended.
    """
    order = ["innings", "over", "ball"]
    first_venue = F.min(F.when(non_blank("venue"), F.struct(*order, "venue")))
    first_date = F.min(F.when(F.col("date").isNotNull(), F.struct(*order, "date")))
    flags = [F.max(F.coalesce(F.col(c), F.lit(False))).alias(c) for c in FLAG_COLUMNS]
    names = deliveries.groupBy("match_id").agg(
        first_venue["venue"].alias("venue"), first_date["date"].alias("date"), *flags, *measures
    )
    return names.select(*MATCH_COLUMNS, *names.columns[len(MATCH_COLUMNS):])


def match_totals(deliveries: DataFrame) -> DataFrame:
    """Per match over rows in play: runs, wickets, deliveries, overs and run rate."""
    totals = (
        filter_in_play(deliveries)
        .groupBy("match_id")
        .agg(*play_measures("total_runs", "total_wickets"))
    )
    return with_rates(totals, "total_runs")


def innings_features(deliveries: DataFrame) -> DataFrame:
    """Per match innings in play: runs, wickets, deliveries, overs and run rate."""
    totals = filter_in_play(deliveries).groupBy("match_id", "innings").agg(*play_measures())
    return with_rates(totals).select(*INNINGS_FEATURE_COLUMNS)


def match_features(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every match with its play totals; zero-filled for matches without play.

    The totals are aggregated before the join, and deliveries of matches not
    in ``matches`` drop out.
    """
    totals = match_totals(deliveries)
    joined = matches.select(*MATCH_COLUMNS).join(totals, "match_id", "left")
    zero_filled = [
        F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
        for c in ("total_runs", "total_wickets", "balls")
    ] + [F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("overs", "run_rate")]
    return joined.select(*MATCH_COLUMNS, *zero_filled).select(*MATCH_FEATURE_COLUMNS)


def batting_totals(deliveries: DataFrame) -> DataFrame:
    """Per striker name in play: runs credited (extras included) and deliveries faced."""
    return (
        filter_in_play(deliveries)
        .groupBy("batsman")
        .agg(F.try_sum("runs").cast("long").alias("runs_scored"), F.count(F.lit(1)).alias("balls_faced"))
    )


def bowling_totals(deliveries: DataFrame) -> DataFrame:
    """Per bowler name in play: wickets credited and deliveries bowled."""
    return (
        filter_in_play(deliveries)
        .groupBy("bowler")
        .agg(
            F.try_sum("wicket").cast("long").alias("wickets_taken"),
            F.count(F.lit(1)).alias("balls_bowled"),
        )
    )


def player_features(deliveries: DataFrame, sort: bool = True) -> DataFrame:
    """Batting and bowling totals per player name, full outer joined on the exact name.

    Blank names are dropped; absent sides count 0. Sorted by name in code-point
    order when ``sort`` is set.
    """
    bat = batting_totals(deliveries).withColumnRenamed("batsman", "player")
    bowl = bowling_totals(deliveries).withColumnRenamed("bowler", "player")
    joined = bat.join(bowl, "player", "full").filter(non_blank("player"))
    out = joined.select(
        "player",
        *[
            F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
            for c in PLAYER_FEATURE_COLUMNS[1:]
        ],
    )
    return out.orderBy("player") if sort else out


# ---------------------------------------------------------------- reference SQL
# DuckDB statements that state what the builders above return; the tests
# compare the two. Each function takes the deliveries (and matches) relation as
# a view name or a parenthesized statement. BLANK_RE matches text that is empty
# or only Unicode white space.

BLANK_RE = r"^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$"


def matches_table_sql(d: str = "delivery_store") -> str:
    return f"""
SELECT f.match_id, v.venue, dt.date, f.is_dls, f.is_super_over, f.is_abandoned
FROM (SELECT match_id,
             bool_or(coalesce(is_dls, false)) AS is_dls,
             bool_or(coalesce(is_super_over, false)) AS is_super_over,
             bool_or(coalesce(is_abandoned, false)) AS is_abandoned
      FROM {d} GROUP BY match_id) f
LEFT JOIN (SELECT match_id, venue FROM {d}
           WHERE venue IS NOT NULL AND NOT regexp_matches(venue, '{BLANK_RE}')
           QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY innings, "over", ball, venue) = 1) v
  ON v.match_id = f.match_id
LEFT JOIN (SELECT match_id, date FROM {d} WHERE date IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY innings, "over", ball, date) = 1) dt
  ON dt.match_id = f.match_id
"""


def match_totals_sql(d: str = "delivery_store") -> str:
    return f"""
SELECT match_id,
       CAST(sum(runs) AS BIGINT) AS total_runs,
       CAST(sum(wicket) AS BIGINT) AS total_wickets,
       CAST(count(*) AS BIGINT) AS balls,
       count(*) / 6.0::DOUBLE AS overs,
       sum(runs)::DOUBLE / (count(*) / 6.0::DOUBLE) AS run_rate
FROM {d} WHERE innings > 0 GROUP BY match_id
"""


def innings_features_sql(d: str = "delivery_store") -> str:
    return f"""
SELECT match_id, innings,
       CAST(sum(runs) AS BIGINT) AS runs,
       CAST(sum(wicket) AS BIGINT) AS wickets,
       CAST(count(*) AS BIGINT) AS balls,
       count(*) / 6.0::DOUBLE AS overs,
       sum(runs)::DOUBLE / (count(*) / 6.0::DOUBLE) AS run_rate
FROM {d} WHERE innings > 0 GROUP BY match_id, innings
"""


def match_features_sql(d: str = "delivery_store", m: str = "match_store") -> str:
    return f"""
SELECT m.match_id, m.venue, m.date, m.is_dls, m.is_super_over, m.is_abandoned,
       coalesce(t.total_runs, 0) AS total_runs,
       coalesce(t.total_wickets, 0) AS total_wickets,
       coalesce(t.balls, 0) AS balls,
       coalesce(t.overs, 0.0) AS overs,
       coalesce(t.run_rate, 0.0) AS run_rate
FROM {m} m LEFT JOIN ({match_totals_sql(d)}) t ON t.match_id = m.match_id
"""


def batting_totals_sql(d: str = "delivery_store") -> str:
    return f"""
SELECT batsman, CAST(sum(runs) AS BIGINT) AS runs_scored, CAST(count(*) AS BIGINT) AS balls_faced
FROM {d} WHERE innings > 0 GROUP BY batsman
"""


def bowling_totals_sql(d: str = "delivery_store") -> str:
    return f"""
SELECT bowler, CAST(sum(wicket) AS BIGINT) AS wickets_taken, CAST(count(*) AS BIGINT) AS balls_bowled
FROM {d} WHERE innings > 0 GROUP BY bowler
"""


def player_features_sql(d: str = "delivery_store") -> str:
    return f"""
SELECT coalesce(bat.batsman, bowl.bowler) AS player,
       coalesce(bat.runs_scored, 0) AS runs_scored,
       coalesce(bat.balls_faced, 0) AS balls_faced,
       coalesce(bowl.wickets_taken, 0) AS wickets_taken,
       coalesce(bowl.balls_bowled, 0) AS balls_bowled
FROM ({batting_totals_sql(d)}) bat FULL OUTER JOIN ({bowling_totals_sql(d)}) bowl ON bat.batsman = bowl.bowler
WHERE NOT regexp_matches(coalesce(bat.batsman, bowl.bowler), '{BLANK_RE}')
ORDER BY player
"""


FILTER_IN_PLAY_SQL = "SELECT * FROM delivery_store WHERE innings > 0"
MATCHES_TABLE_SQL = matches_table_sql()
MATCH_TOTALS_SQL = match_totals_sql()
INNINGS_FEATURES_SQL = innings_features_sql()
MATCH_FEATURES_SQL = match_features_sql()
BATTING_TOTALS_SQL = batting_totals_sql()
BOWLING_TOTALS_SQL = bowling_totals_sql()
PLAYER_FEATURES_SQL = player_features_sql()
