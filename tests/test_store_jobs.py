"""Store merges, compaction and the incremental feature refresh."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crease import storage
from crease.operators import features, parse, store
from crease.plans import store as store_plans
from crease.plans.features import feature_paths
from crease.sources import tables


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _data(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_upsert_keeps_one_version_per_match(spark):
    d = _data("odd")
    new = parse.ingest_deliveries(tables.match_files(spark, d))
    stored = tables.delivery_store(spark, d)
    merged = store.upsert_deliveries(new, stored)
    new_ids = {r.match_id for r in new.select("match_id").distinct().collect()}
    merged_bag = _bag(merged)
    want = _bag(new) + _bag(stored.filter(~F.col("match_id").isin(list(new_ids))))
    assert merged_bag == want


def test_upsert_matches_unique(spark):
    d = _data("odd")
    new_rows = parse.ingest_deliveries(tables.match_files(spark, d))
    merged = store.upsert_matches(features.matches_table(new_rows), tables.match_store(spark, d))
    assert merged.count() == merged.select("match_id").distinct().count()


def test_dedupe_laws(spark):
    d = _data("odd")
    stored = tables.delivery_store(spark, d)
    out = store.dedupe_deliveries(stored)
    assert out.count() == out.distinct().count()
    assert set(_bag(stored)) == set(_bag(out))
    assert _bag(store.dedupe_deliveries(out)) == _bag(out)


def test_replace_table_rerun_is_stable(spark, scratch):
    d = _data("odd")
    path = f"{scratch}/delivery_store"
    stored = tables.delivery_store(spark, d)
    storage.replace_table(spark, store.dedupe_deliveries(stored), path)
    first = _bag(storage.read_back(spark, path))
    storage.replace_table(spark, store.dedupe_deliveries(storage.read_back(spark, path)), path)
    assert _bag(storage.read_back(spark, path)) == first


def _assert_features_are_right(spark, folder):
    merged_d, merged_m = (tables.read_table(spark, folder, n) for n in ("delivery_store", "match_store"))
    full = {
        "match_features": features.match_features(merged_m, merged_d),
        "innings_features": features.innings_features(merged_d),
        "player_features": features.player_features(merged_d),
    }
    for name, p in feature_paths(f"{folder}/features").items():
        assert _bag(storage.read_back(spark, p)) == _bag(full[name]), name


def test_incremental_refresh_equals_full_rebuild(spark, scratch):
    d = _data("odd")
    found = store_plans.incremental_feature_refresh(spark, d, scratch)
    _assert_features_are_right(spark, scratch)
    new = parse.ingest_deliveries(tables.match_files(spark, d))
    assert _bag(tables.delivery_store(spark, scratch)) == _bag(store.upsert_deliveries(new, tables.delivery_store(spark, d)))
    assert found.count() == storage.read_back(spark, f"{scratch}/features/innings_features").count()
    players = [r.player for r in storage.read_back(spark, f"{scratch}/features/player_features").collect()]
    assert players == sorted(players)
    assert all(r.ok for r in storage.read_back(spark, f"{scratch}/validation_report").collect())


def test_an_incremental_refresh_stopped_at_any_step_can_run_again(spark, scratch, monkeypatch):
    """Each run stops one step later than the one before, until one gets through."""
    files = tables.match_files(spark, _data("odd"))
    few = files.filter("path LIKE '%1.csv'")
    store_plans.refresh(spark, files.exceptAll(few), store_plans._stores(spark, _data("odd")), scratch)
    write, steps = storage.write_bytes, 0

    class Stop(Exception):
        pass

    for steps in range(9):
        left = [steps]

        def stop_later(*args):
            if not left[0]:
                raise Stop
            left[0] -= 1
            return write(*args)

        monkeypatch.setattr(storage, "write_bytes", stop_later)
        try:
            store_plans.incremental_refresh(spark, few, scratch)
            break
        except Stop:
            pass
    assert steps == 5
    _assert_features_are_right(spark, scratch)


def test_a_merge_rewrites_only_parts_with_its_keys(spark, scratch):
    path = f"{scratch}/t"
    ids = lambda *r: spark.range(*r).selectExpr("cast(id AS string) AS k", "id AS v")
    ids(1000).coalesce(1).write.parquet(f"{scratch}/plain")
    single = next(n for n in os.listdir(f"{scratch}/plain") if n.endswith(".parquet"))
    os.link(f"{scratch}/plain/{single}", path)  # a table kept as one file
    storage.replace_rows(spark, ids(999, 1003), path, "k", ids(999, 1003).select("k"))
    before = storage.current_version(spark, path)
    assert os.path.isfile(path) and before.parts == storage.PARTS
    new = spark.createDataFrame([("5", -1), ("5", -2), ("new", -3)], "k STRING, v BIGINT")
    for _ in range(2):
        storage.replace_rows(spark, new, path, "k", spark.createDataFrame([("5",), ("new",), ("7",)], "k STRING"))
        want = Counter((str(k), k) for k in range(1003) if k not in (5, 7)) + Counter([("5", -1), ("5", -2), ("new", -3)])
        assert _bag(storage.read_back(spark, path)) == want
    now = storage.current_version(spark, path)
    assert len(set(now.folders) - set(before.folders)) <= 3 and len(now.folders) == len(before.folders)
    removed, added = storage.changes(spark, path, before.name)
    assert _bag(added) - _bag(removed) == Counter([("5", -1), ("5", -2), ("new", -3)])
    assert _bag(removed) - _bag(added) == Counter([("5", 5), ("7", 7)])
    storage.replace_rows(spark, new.limit(0), path, "k", storage.read_back(spark, path).select("k").distinct())
    assert storage.read_back(spark, path).count() == 0 and storage.read_back(spark, path).columns == ["k", "v"]


def test_end_to_end_refresh(spark, scratch):
    d = _data("sf0.01")
    out = store_plans.end_to_end_refresh(spark, d, scratch)
    merged_d = storage.read_back(spark, f"{scratch}/delivery_store.parquet")
    merged_m = storage.read_back(spark, f"{scratch}/match_store.parquet")
    assert _bag(out) == _bag(features.match_features(merged_m, merged_d))
    assert out.count() == out.select("match_id").distinct().count()


def test_innings_totals_sum_to_match_totals(spark):
    d = tables.delivery_store(spark, _data("sf0.01"))
    inn = features.innings_features(d).groupBy("match_id").agg(F.sum("runs").alias("r"), F.sum("balls").alias("b"))
    tot = features.match_totals(d).select("match_id", F.col("total_runs").alias("r"), F.col("balls").alias("b"))
    assert _bag(inn) == _bag(tot)


def test_repartitioned_input_changes_nothing(spark):
    files = tables.match_files(spark, _data("sf0.01"))
    a = _bag(parse.ingest_deliveries(files))
    b = _bag(parse.ingest_deliveries(files.repartition(7)))
    assert a == b


def test_feature_job_round_trip(spark, scratch):
    from crease.plans.features import build_features_job
    from crease.plans.ingest import ingest

    files = tables.match_files(spark, _data("sf0.001"))
    result = ingest(spark, files, scratch)
    counts = {r.table_name: r.rows for r in build_features_job(spark, scratch).collect()}
    deliveries = storage.read_back(spark, result.deliveries)
    assert deliveries.schema.simpleString() == (
        "struct<match_id:string,innings:bigint,over:bigint,ball:bigint,batsman:string,bowler:string,"
        "runs:bigint,wicket:bigint,venue:string,date:date,is_dls:boolean,is_super_over:boolean,"
        "is_abandoned:boolean>"
    )
    assert counts["match_features"] == result.matches_rows
    assert _bag(deliveries) == _bag(parse.ingest_deliveries(files))


def test_balls_faced_equal_balls_bowled_without_blank_names(spark):
    d = tables.delivery_store(spark, _data("sf0.01"))
    named = d.filter((F.trim("batsman") != "") & (F.trim("bowler") != ""))
    totals = features.player_features(named).agg(F.sum("balls_faced"), F.sum("balls_bowled")).first()
    assert totals[0] == totals[1] == features.filter_in_play(named).count()


def test_refresh_stores_in_place(spark, scratch):
    import shutil

    d = _data("odd")
    stores = os.path.join(scratch, "stores")
    os.makedirs(stores)
    os.makedirs(os.path.join(stores, "match_store.parquet"))
    shutil.copy(os.path.join(d, "match_store.parquet"), os.path.join(stores, "match_store.parquet", "part-0.parquet"))
    shutil.copy(os.path.join(d, "delivery_store.parquet"), stores)  # a single file
    files = tables.match_files(spark, d)
    want = store.upsert_deliveries(parse.ingest_deliveries(files), tables.delivery_store(spark, d))
    want_bag = _bag(want)
    report = store_plans.refresh_stores(spark, files, stores).collect()
    assert all(r.ok for r in report)
    assert _bag(storage.read_back(spark, os.path.join(stores, "delivery_store.parquet"))) == want_bag
    # A second run with the same files leaves the stores as they are.
    store_plans.refresh_stores(spark, files, stores)
    assert _bag(storage.read_back(spark, os.path.join(stores, "delivery_store.parquet"))) == want_bag
    assert sorted(os.listdir(stores)) == [
        "_versions", "delivery_store.parquet", "features", "ingest", "match_store.parquet", "validation_report"
    ]


def test_a_stopped_replacement_leaves_the_table_before(spark, scratch, monkeypatch):
    path = f"{scratch}/t"
    spark.range(3).write.parquet(path)
    storage.replace_table(spark, storage.read_back(spark, path).union(spark.range(3, 4)), path)
    assert storage.read_back(spark, path).count() == 4

    def stop(*_):
        raise OSError("stopped")

    for step in ("write_table", "write_bytes"):
        with monkeypatch.context() as m:
            m.setattr(storage, step, stop)
            with pytest.raises(OSError):
                storage.replace_table(spark, spark.range(9), path)
        assert storage.read_back(spark, path).count() == 4
    storage.replace_table(spark, storage.read_back(spark, path).filter("id > 0"), path)
    assert storage.read_back(spark, path).count() == 3


def test_a_refresh_stopped_between_the_stores_can_run_again(spark, scratch, monkeypatch):
    d = _data("odd")
    files, stored = tables.match_files(spark, d), [tables.delivery_store(spark, d), tables.match_store(spark, d)]
    for table, name in zip(stored, ("delivery_store", "match_store")):
        storage.replace_table(spark, table, tables.table_path(scratch, name))
    replace, done = storage.replace_rows, []

    def stop_at_second(*args):
        if done:
            raise OSError("stopped")
        done.append(replace(*args))

    with monkeypatch.context() as m:
        m.setattr(storage, "replace_rows", stop_at_second)
        with pytest.raises(OSError):
            store_plans.refresh_stores(spark, files, scratch)
    store_plans.refresh_stores(spark, files, scratch)
    new = parse.ingest_deliveries(files)
    assert _bag(tables.delivery_store(spark, scratch)) == _bag(store.upsert_deliveries(new, stored[0]))
    assert _bag(tables.match_store(spark, scratch)) == _bag(store.upsert_matches(features.matches_table(new), stored[1]))
