"""Connected components of small graphs, and of one long chain."""

from __future__ import annotations

from crease.operators import components
from crease.operators.components import connected_components
from crease.operators.players import player_connectivity


def _found(spark, edges, ddl="a STRING, b STRING"):
    rows = connected_components(spark.createDataFrame(edges, ddl), "a", "b").collect()
    assert len({r.node for r in rows}) == len(rows)
    return {r.node: r.component for r in rows}


def test_small_graphs(spark):
    assert _found(spark, [("c", "b"), ("b", "a"), ("x", "y"), ("y", "x"), ("z", "z"), (None, "q")]) == {
        "a": "a", "b": "a", "c": "a", "x": "x", "y": "x",
    }
    assert _found(spark, []) == {}


def test_a_long_chain_is_one_component(spark):
    edges = [(k * 7919 % 400, (k + 1) * 7919 % 400) for k in range(399)]
    assert set(_found(spark, edges, "a INT, b INT").values()) == {0}


def test_players_linked_by_a_chain_of_contests(spark):
    rows = [(1, f"p{k:03}", f"p{k + 1:03}") for k in range(150)] + [(1, "alone", " ")]
    play = spark.createDataFrame(rows, "innings BIGINT, batsman STRING, bowler STRING")
    found = {r.player: (r.component, r.size) for r in player_connectivity(play).collect()}
    assert found.pop("alone") == ("alone", 1)
    assert set(found.values()) == {("p000", 151)} and len(found) == 151


def test_a_hub_with_very_many_neighbours(spark):
    rows = spark.range(1, 200_000).selectExpr("0 AS a", "id AS b")
    found = connected_components(rows, "a", "b")
    assert found.count() == 200_000 and found.filter("component != 0").count() == 0


def test_joins_read_stored_minima(spark):
    """With an aggregate right below the join, Spark could not split a hub's rows."""
    edges = spark.range(9).selectExpr("id + 1 AS u", "id AS v").checkpoint()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for step in (components._large_star, components._small_star):
            plan = step(edges)._jdf.queryExecution().executedPlan().toString()
            for side in plan.split("SortMergeJoin")[1:]:
                below = side.split("Exchange hashpartitioning")
                assert len(below) >= 3 and "HashAggregate" not in below[0] + below[1]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
