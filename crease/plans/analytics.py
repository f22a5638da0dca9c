"""Report queries over a data folder: scoring, cards, teams, players, landing health.

Each function takes ``(spark, data_dir)``, reads the folder's tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease import storage
from crease.functions.text import sql_strip
from crease.operators import adjusted, cards, chase, forecast, form, history, landing, parse, players, ratings, scoring, teams
from crease.operators.features import matches_table
from crease.sources import tables


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.delivery_store(spark, data_dir)


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.match_files(spark, data_dir)


def _balls(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.current_typed_balls(_files(spark, data_dir))


# ------------------------------------------------ stored deliveries


def over_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.over_summaries(_store(spark, data_dir))


def cumulative_score_by_over(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.cumulative_score_by_over(_store(spark, data_dir))


def phase_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.phase_scoring(_store(spark, data_dir))


def batter_bowler_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.batter_bowler_matchups(_store(spark, data_dir))


def season_batting_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.season_batting_leaders(_store(spark, data_dir))


def venue_scoring_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.venue_scoring_profile(_store(spark, data_dir))


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.season_summary(_store(spark, data_dir))


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.approx_distinct_players(_store(spark, data_dir))


def approx_innings_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.approx_innings_total_quantiles(_store(spark, data_dir))


def approx_top_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.top_batters(_store(spark, data_dir))


def player_connectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return players.player_connectivity(_store(spark, data_dir))


def name_form_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    balls = parse.extract_deliveries(_files(spark, data_dir))
    uses = players.name_uses(
        (_store(spark, data_dir), ["batsman", "bowler"]), (balls, ["batsman", "bowler"])
    )
    return players.name_form_variants(uses)


def venue_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    store_matches = tables.match_store(spark, data_dir).select("match_id", "venue")
    rolled_up = matches_table(_store(spark, data_dir)).select("match_id", "venue")
    landed = parse.landed_venues(_files(spark, data_dir))
    return players.venue_spellings(store_matches.unionByName(rolled_up).unionByName(landed))


def season_venue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches, runs and wickets per canonical venue and season of the stored archive."""
    return players.season_venue_report(
        _store(spark, data_dir), tables.match_store(spark, data_dir), venue_spellings(spark, data_dir)
    )


def player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batter's last ten matches before every stored match."""
    return form.player_form(_store(spark, data_dir))


def prematch_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known of both teams, their meetings and the ground before each match."""
    return form.prematch_features(tables.match_results(spark, data_dir))


def first_innings_total_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of every first innings' total after each over."""
    return forecast.first_innings_forecast(_store(spark, data_dir))


def match_winner_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both teams' chances in every match, from the results before it."""
    return forecast.winner_forecast(tables.match_results(spark, data_dir))


def duplicate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches stored under two ids, which every total would count twice."""
    return history.duplicate_matches(_store(spark, data_dir))


def team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """All teams of all events on one scale, season by season."""
    return ratings.team_strength(tables.match_results(spark, data_dir))


def adjusted_player_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batters and bowlers by runs per delivery, allowing for their opponents."""
    return adjusted.adjusted_ratings(_store(spark, data_dir))


def chase_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Chances of every stored chase after each over; the model is stored at ``model_path``."""
    return chase.chase_forecast(spark, _store(spark, data_dir), model_path or f"{storage.new_run_dir(spark, 'models')}/chase")


# ------------------------------------------------ landed files


def match_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known of every match at any past moment."""
    return history.match_version_history(_files(spark, data_dir), tables.match_store(spark, data_dir), _store(spark, data_dir))


def resource_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs still to expect by overs gone and wickets lost."""
    return ratings.resource_table(spark, _balls(spark, data_dir))


def par_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score at which each chase would be level if rain ended play after that over."""
    return ratings.par_scores(spark, _balls(spark, data_dir))


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standings of every event and season."""
    return teams.league_table(_files(spark, data_dir))


def extras_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return cards.extras_breakdown(_balls(spark, data_dir))


def dismissal_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return cards.dismissal_breakdown(_balls(spark, data_dir))


def bowler_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    return cards.bowler_economy(_balls(spark, data_dir))


def batting_strike_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return cards.batting_strike_rate(_balls(spark, data_dir))


def innings_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return cards.innings_scorecard(_balls(spark, data_dir))


def bowling_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    return cards.bowling_figures(_balls(spark, data_dir))


def partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    return cards.partnerships(_balls(spark, data_dir))


def chase_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.chase_outcomes(parse.ingest_deliveries(_files(spark, data_dir)))


def team_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return teams.team_results(teams.match_info(_files(spark, data_dir)))


def toss_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return teams.toss_outcomes(teams.match_info(_files(spark, data_dir)))


def player_of_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return teams.player_of_match_counts(_files(spark, data_dir))


def squad_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    return teams.squad_appearances(_files(spark, data_dir))


def player_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return teams.player_registry(_files(spark, data_dir))


def file_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.file_quality_summary(_files(spark, data_dir))


def late_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.late_file_report(_files(spark, data_dir))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the views ``match_files`` and ``delivery_store``.

CHASE_OUTCOMES_SQL = scoring.chase_outcomes_sql(parse.INGEST_DELIVERIES_SQL)


def _name_form_variants_sql() -> str:
    return f"""
WITH {parse.ball_ctes()},
names AS (
  SELECT unnest([batsman, bowler]) AS name FROM delivery_store
  UNION ALL SELECT unnest([batsman, bowler]) FROM typed_balls
),
uses AS (
  SELECT name, count(*) AS uses FROM names
  WHERE name IS NOT NULL AND {sql_strip('name')} <> '' GROUP BY name
)
SELECT nfc_normalize(name) AS canonical, list_sort(list(name)) AS forms, CAST(sum(uses) AS BIGINT) AS uses
FROM uses GROUP BY 1 HAVING count(*) >= 2
"""


NAME_FORM_VARIANTS_SQL = _name_form_variants_sql()
