"""Batting and bowling cards read from the landed files' ball records.

These reports need fields the stored tables drop (extras breakdown, the
non-striker, the dismissed player), so they start from the typed ball records
of the current files (``crease.operators.parse.typed_balls``). Records are
produced per file without a shuffle; the current-version exchange hashes on
``match_id``, so per-innings windows and groupings reuse it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.balls import BOWLER_WICKET_KINDS
from crease.functions.values import add, cricket_overs
from crease.operators.parse import ball_ctes


def in_play(balls: DataFrame) -> DataFrame:
    return balls.filter(F.col("innings") > 0)


def extras_breakdown(balls: DataFrame) -> DataFrame:
    """Extras conceded by kind per match innings, and the extras field's own sum."""
    kinds = ["wides", "noballs", "byes", "legbyes", "penalty", "extras"]
    return in_play(balls).groupBy("match_id", "innings").agg(
        *[F.try_sum(k).cast("long").alias(k) for k in kinds]
    )


def dismissal_breakdown(balls: DataFrame) -> DataFrame:
    """Count of each dismissal kind (field 14) and the matches it occurred in."""
    return (
        in_play(balls)
        .filter(F.col("kind_corrected") != "")
        .groupBy(F.col("kind_corrected").alias("kind"))
        .agg(F.count(F.lit(1)).alias("dismissals"), F.count_distinct("match_id").alias("matches"))
    )


def _bowling_measures() -> list[Column]:
    legal = (F.col("wides") == 0) & (F.col("noballs") == 0)
    charged = add(*map(F.col, ("runs_off_bat", "wides", "noballs", "penalty")))
    return [
        F.count_if(legal).alias("legal_balls"),
        F.try_sum(charged).cast("long").alias("runs_conceded"),
        F.count_if(F.col("kind_corrected").isin(*BOWLER_WICKET_KINDS)).alias("wickets"),
    ]


def bowler_economy(balls: DataFrame) -> DataFrame:
    """Per bowler: legal balls, runs charged to the bowler, bowler's wickets, economy."""
    out = in_play(balls).filter(F.col("bowler") != "").groupBy("bowler").agg(*_bowling_measures())
    economy = F.when(
        F.col("legal_balls") > 0, F.col("runs_conceded") / (F.col("legal_balls") / F.lit(6.0))
    )
    return out.withColumn("economy", economy)


def bowling_figures(balls: DataFrame) -> DataFrame:
    """The bowling card of every innings, overs written as cricket writes them."""
    out = (
        in_play(balls)
        .filter(F.col("bowler") != "")
        .groupBy("match_id", "innings", "bowler")
        .agg(*_bowling_measures())
    )
    return out.select(
        "match_id",
        "innings",
        "bowler",
        "legal_balls",
        cricket_overs("legal_balls").alias("overs"),
        "runs_conceded",
        "wickets",
    )


def _batting_measures() -> list[Column]:
    r = F.col("runs_off_bat")
    return [
        F.try_sum(r).cast("long").alias("runs"),
        F.count_if(F.col("wides") == 0).alias("balls"),
        F.count_if(r == 4).alias("fours"),
        F.count_if(r == 6).alias("sixes"),
    ]


def batting_strike_rate(balls: DataFrame) -> DataFrame:
    """Per batter: runs off the bat, balls faced, boundaries, dismissals, strike rate."""
    out_here = (F.col("kind_corrected") != "") & (F.col("player_out") == F.col("batsman"))
    out = (
        in_play(balls)
        .filter(F.col("batsman") != "")
        .groupBy("batsman")
        .agg(*_batting_measures(), F.count_if(out_here).alias("dismissals"))
    )
    rate = F.when(F.col("balls") > 0, F.lit(100.0) * F.col("runs") / F.col("balls"))
    return out.select(
        "batsman",
        "runs",
        F.col("balls").alias("balls_faced"),
        "fours",
        "sixes",
        "dismissals",
        rate.alias("strike_rate"),
    )


def innings_scorecard(balls: DataFrame) -> DataFrame:
    """The batting card of every innings: runs, balls, boundaries and how out.

    Each ball counts once for its striker's card and, when it ends an innings
    of a batter (striker or not), once for that batter's dismissal, so one
    grouping per (match, innings, name) builds the whole card without a join.
    """
    play = in_play(balls)
    out_here = (F.col("kind_corrected") != "") & (F.col("player_out") != "")
    roles = play.select(
        "match_id",
        "innings",
        "seq",
        "runs_off_bat",
        "wides",
        "kind_corrected",
        F.explode(
            F.array(
                F.struct(F.col("batsman").alias("name"), F.lit(True).alias("bat")),
                F.when(out_here, F.struct(F.col("player_out").alias("name"), F.lit(False).alias("bat"))),
            )
        ).alias("role"),
    ).filter(F.col("role").isNotNull() & (F.col("role.name") != ""))
    bat = F.col("role.bat")
    r = F.when(bat, F.col("runs_off_bat"))
    card = roles.groupBy("match_id", "innings", F.col("role.name").alias("batsman")).agg(
        F.try_sum(r).cast("long").alias("runs"),
        F.count_if(bat & (F.col("wides") == 0)).alias("balls"),
        F.count_if(bat & (F.col("runs_off_bat") == 4)).alias("fours"),
        F.count_if(bat & (F.col("runs_off_bat") == 6)).alias("sixes"),
        F.min_by(F.when(~bat, F.col("kind_corrected")), F.when(~bat, F.col("seq"))).alias("how_out"),
        F.count_if(bat).alias("_faced"),
    )
    return card.filter(F.col("_faced") > 0).select(
        "match_id", "innings", "batsman", "runs", "balls", "fours", "sixes", "how_out"
    )


def partnerships(balls: DataFrame) -> DataFrame:
    """Runs, deliveries and batters of each partnership between successive wickets.

    The ball on which a wicket falls belongs to the partnership it ends.
    """
    wicket = (F.col("kind_corrected") != "").cast("long")
    before = Window.partitionBy("match_id", "innings").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, -1
    )
    numbered = in_play(balls).withColumn(
        "partnership", F.lit(1) + F.coalesce(F.try_sum(wicket).over(before), F.lit(0)).cast("long")
    )
    names = F.array_union(F.collect_set("batsman"), F.collect_set("non_striker"))
    return (
        numbered.groupBy("match_id", "innings", "partnership")
        .agg(
            F.try_sum(add(F.col("runs_off_bat"), F.col("extras"))).cast("long").alias("runs"),
            F.count(F.lit(1)).alias("deliveries"),
            names.alias("_names"),
        )
        .select(
            "match_id",
            "innings",
            "partnership",
            "runs",
            "deliveries",
            F.array_sort(F.filter("_names", lambda n: n != "")).alias("batters"),
        )
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the view ``match_files``; ``typed_balls`` comes from
# ``parse.ball_ctes``.


def _with_balls(select: str) -> str:
    return f"WITH {ball_ctes()}, play AS (SELECT * FROM typed_balls WHERE innings > 0)\n{select}"


_KINDS = ", ".join(f"'{k}'" for k in BOWLER_WICKET_KINDS)
_BOWLING = f"""CAST(count(*) FILTER (WHERE wides = 0 AND noballs = 0) AS BIGINT) AS legal_balls,
       CAST(sum(runs_off_bat + wides + noballs + penalty) AS BIGINT) AS runs_conceded,
       CAST(count(*) FILTER (WHERE kind_corrected IN ({_KINDS})) AS BIGINT) AS wickets"""
_BATTING = """CAST(sum(runs_off_bat) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE wides = 0) AS BIGINT) AS balls,
       CAST(count(*) FILTER (WHERE runs_off_bat = 4) AS BIGINT) AS fours,
       CAST(count(*) FILTER (WHERE runs_off_bat = 6) AS BIGINT) AS sixes"""

EXTRAS_BREAKDOWN_SQL = _with_balls(
    "SELECT match_id, innings, "
    + ", ".join(f"CAST(sum({k}) AS BIGINT) AS {k}" for k in ["wides", "noballs", "byes", "legbyes", "penalty", "extras"])
    + " FROM play GROUP BY match_id, innings"
)

DISMISSAL_BREAKDOWN_SQL = _with_balls(
    """SELECT kind_corrected AS kind, CAST(count(*) AS BIGINT) AS dismissals,
       CAST(count(DISTINCT match_id) AS BIGINT) AS matches
FROM play WHERE kind_corrected <> '' GROUP BY 1"""
)

BOWLER_ECONOMY_SQL = _with_balls(
    f"""SELECT *, CASE WHEN legal_balls > 0 THEN runs_conceded / (legal_balls / 6.0::DOUBLE) END AS economy
FROM (SELECT bowler, {_BOWLING} FROM play WHERE bowler <> '' GROUP BY bowler)"""
)

BOWLING_FIGURES_SQL = _with_balls(
    f"""SELECT match_id, innings, bowler, legal_balls,
       CAST(legal_balls // 6 AS VARCHAR) || '.' || CAST(legal_balls % 6 AS VARCHAR) AS overs,
       runs_conceded, wickets
FROM (SELECT match_id, innings, bowler, {_BOWLING} FROM play WHERE bowler <> '' GROUP BY ALL)"""
)

BATTING_STRIKE_RATE_SQL = _with_balls(
    f"""SELECT batsman, runs, balls AS balls_faced, fours, sixes, dismissals,
       CASE WHEN balls > 0 THEN 100.0::DOUBLE * runs / balls END AS strike_rate
FROM (SELECT batsman, {_BATTING},
             CAST(count(*) FILTER (WHERE kind_corrected <> '' AND player_out = batsman) AS BIGINT) AS dismissals
      FROM play WHERE batsman <> '' GROUP BY batsman)"""
)

INNINGS_SCORECARD_SQL = _with_balls(
    f"""SELECT c.match_id, c.innings, c.batsman, c.runs, c.balls, c.fours, c.sixes, o.how_out
FROM (SELECT match_id, innings, batsman, {_BATTING} FROM play WHERE batsman <> '' GROUP BY ALL) c
LEFT JOIN (SELECT match_id, innings, player_out, arg_min(kind_corrected, seq) AS how_out
           FROM play WHERE kind_corrected <> '' AND player_out <> '' GROUP BY ALL) o
  ON o.match_id = c.match_id AND o.innings = c.innings AND o.player_out = c.batsman"""
)

PARTNERSHIPS_SQL = _with_balls(
    """, numbered AS (
  SELECT *, 1 + coalesce(sum(CASE WHEN kind_corrected <> '' THEN 1 ELSE 0 END) OVER (
           PARTITION BY match_id, innings ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
         AS partnership
  FROM play
)
SELECT match_id, innings, CAST(partnership AS BIGINT) AS partnership,
       CAST(sum(runs_off_bat + extras) AS BIGINT) AS runs, CAST(count(*) AS BIGINT) AS deliveries,
       list_sort(list_distinct(list_filter(flatten(list([batsman, non_striker])), lambda x: x <> '')))
         AS batters
FROM numbered GROUP BY match_id, innings, partnership"""
)
