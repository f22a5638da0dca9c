"""What was known before a match: batters' form, and the record of both teams.

Both tables count only what lies before the match in question, so they can feed models
without leaking results. Totals per match or per day are built before any running sum,
so a team or batter with very many rows leaves one row per day or match to order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.text import non_blank, sql_strip
from crease.operators.features import filter_in_play, matches_table
from crease.operators.players import venue_key, venue_key_sql
from crease.schemas import DELIVERY_COLUMNS

#: Form looks back over this many matches.
FORM_MATCHES = 10


def player_form(deliveries: DataFrame) -> DataFrame:
    """Per match and batter: runs and balls, and their sums over the ten matches before.

    Rows stored twice count once. Matches without a date have no place in the order and are left out.
    """
    innings = (
        filter_in_play(deliveries.select(*DELIVERY_COLUMNS))
        .filter(non_blank("batsman"))
        .distinct()
        .groupBy("match_id", "batsman")
        .agg(F.try_sum("runs").cast("long").alias("runs"), F.count(F.lit(1)).alias("balls"))
    )
    dated = matches_table(deliveries).filter(F.col("date").isNotNull()).select("match_id", "date")
    before = Window.partitionBy("batsman").orderBy("date", "match_id").rowsBetween(-FORM_MATCHES, -1)
    zero = F.lit(0).cast("long")
    return innings.join(dated, "match_id").select(
        "match_id",
        "batsman",
        "date",
        "runs",
        "balls",
        F.count(F.lit(1)).over(before).alias("form_matches"),
        F.coalesce(F.try_sum("runs").over(before), zero).alias("form_runs"),
        F.coalesce(F.try_sum("balls").over(before), zero).alias("form_balls"),
    )


def _record_before(sides: DataFrame, keys: list[str]) -> DataFrame:
    """Decided matches and wins of each ``keys`` before every day on which they occur."""
    days = sides.groupBy(*keys, "date").agg(F.try_sum("decided").alias("played"), F.try_sum("won").alias("won"))
    before = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    return days.select(*keys, "date", *[F.try_sum(c).over(before).alias(c) for c in ("played", "won")])


def prematch_features(results: DataFrame) -> DataFrame:
    """Per match: earlier matches and wins of both teams, overall, against each other and at the ground.

    Only matches won by one of their teams count, and only from days before the match.
    Rows without a date or without two different teams are left out.
    """
    return team_records(results).drop("team_a", "team_b", "winner")


def team_records(results: DataFrame) -> DataFrame:
    """The columns of :func:`prematch_features`, with both teams and the winner."""
    matches = results.filter(
        F.col("date").isNotNull() & non_blank("team_a") & non_blank("team_b") & (F.col("team_a") != F.col("team_b"))
    ).select(
        "match_id", "date", "team_a", "team_b", "winner", F.when(non_blank("venue"), venue_key()).alias("ground")
    )
    a, b, winner = F.col("team_a"), F.col("team_b"), F.col("winner")
    pairs = F.array(*[F.struct(x.alias("team"), y.alias("other")) for x, y in ((a, b), (b, a))])
    sides = matches.select("date", "ground", "winner", F.explode(pairs).alias("s")).select(
        "date",
        "ground",
        F.col("s.team").alias("team"),
        F.col("s.other").alias("other"),
        F.coalesce(winner.isin(F.col("s.team"), F.col("s.other")), F.lit(False)).cast("long").alias("decided"),
        F.coalesce(winner == F.col("s.team"), F.lit(False)).cast("long").alias("won"),
    )
    overall = _record_before(sides, ["team"])
    against = _record_before(sides, ["team", "other"])
    at_ground = _record_before(sides.filter(F.col("ground").isNotNull()), ["team", "ground"])

    out = matches
    for record, keys, names in (
        (overall, {"team": "team_a"}, ("a_played", "a_won")),
        (overall, {"team": "team_b"}, ("b_played", "b_won")),
        (against, {"team": "team_a", "other": "team_b"}, ("meetings", "a_won_meetings")),
        (at_ground, {"team": "team_a", "ground": "ground"}, ("a_venue_played", "a_venue_won")),
        (at_ground, {"team": "team_b", "ground": "ground"}, ("b_venue_played", "b_venue_won")),
    ):
        named = record.withColumnsRenamed({**keys, "played": names[0], "won": names[1]})
        out = out.join(named, [*keys.values(), "date"], "left")
    counts = [c for c in out.columns if c.endswith(("_played", "_won", "meetings"))]
    known = [F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in counts]
    return out.select("match_id", "date", "team_a", "team_b", "winner", *known)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the views ``delivery_store`` and ``match_results``.

PLAYER_FORM_SQL = f"""
WITH dated AS (
  SELECT match_id, arg_min(date, (innings, "over", ball, date)) FILTER (WHERE date IS NOT NULL) AS date
  FROM delivery_store GROUP BY match_id
),
cards AS (
  SELECT match_id, batsman, CAST(sum(runs) AS BIGINT) AS runs, count(*) AS balls
  FROM (SELECT DISTINCT * FROM delivery_store WHERE innings > 0)
  WHERE {sql_strip('batsman')} <> '' GROUP BY match_id, batsman
)
SELECT match_id, batsman, date, runs, balls, count(*) OVER w AS form_matches,
       CAST(coalesce(sum(runs) OVER w, 0) AS BIGINT) AS form_runs,
       CAST(coalesce(sum(balls) OVER w, 0) AS BIGINT) AS form_balls
FROM cards JOIN dated USING (match_id) WHERE date IS NOT NULL
WINDOW w AS (PARTITION BY batsman ORDER BY date, match_id ROWS BETWEEN {FORM_MATCHES} PRECEDING AND 1 PRECEDING)
"""


def _prematch_features_sql() -> str:
    def count(team: str, won: str = "", more: str = "") -> str:
        who = f"{team} IN (e.team_a, e.team_b)"
        return f"count(*) FILTER (WHERE {who}{f' AND e.winner = {team}' if won else ''}{more})"

    ground, both = " AND e.ground = m.ground", " AND m.team_b IN (e.team_a, e.team_b)"
    return f"""
WITH m AS (
  SELECT *, CASE WHEN {sql_strip('venue')} <> '' THEN {venue_key_sql('venue')} END AS ground
  FROM match_results
  WHERE date IS NOT NULL AND {sql_strip('team_a')} <> '' AND {sql_strip('team_b')} <> '' AND team_a <> team_b
)
SELECT m.match_id, any_value(m.date) AS date,
       {count('m.team_a')} AS a_played, {count('m.team_a', 'won')} AS a_won,
       {count('m.team_b')} AS b_played, {count('m.team_b', 'won')} AS b_won,
       {count('m.team_a', '', both)} AS meetings, {count('m.team_a', 'won', both)} AS a_won_meetings,
       {count('m.team_a', '', ground)} AS a_venue_played, {count('m.team_a', 'won', ground)} AS a_venue_won,
       {count('m.team_b', '', ground)} AS b_venue_played, {count('m.team_b', 'won', ground)} AS b_venue_won
FROM m LEFT JOIN m e ON e.date < m.date AND e.winner IN (e.team_a, e.team_b)
GROUP BY m.match_id
"""


PREMATCH_FEATURES_SQL = _prematch_features_sql()
