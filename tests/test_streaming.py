"""Streaming jobs: batch splits, restarts and re-listed files give the batch result."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from crease import storage
from crease.operators import features, parse
from crease.operators.landing import arrivals_per_hour as arrivals_batch
from crease.sources import tables
from crease.streaming import landing


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _split_listing(src: str, dest: str, parts: int) -> list[str]:
    """Write the listing as ``parts`` Parquet files ordered by landing time; return their names."""
    table = pq.read_table(src).sort_by("modified_at")
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = f"listing-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), os.path.join(dest, name))
        names.append(name)
    return names


def test_ingest_stream_restart_equals_batch(spark, scratch):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    src = tables.table_path(d, "match_files")
    landing_dir = os.path.join(scratch, "landing")
    os.makedirs(landing_dir)
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    names = _split_listing(src, staged, 6)
    state = os.path.join(scratch, "state")
    for chunk in (names[:2], names[2:5], names[5:]):
        for n in chunk:
            os.rename(os.path.join(staged, n), os.path.join(landing_dir, n))
        stream = landing.landed_files_stream(spark, landing_dir, max_files_per_trigger=1)
        landing.incremental_ingest(stream, state).awaitTermination()
    files = tables.match_files(spark, d)
    want = parse.ingest_deliveries(files)
    assert _bag(landing.current_deliveries(spark, state)) == _bag(want)
    assert _bag(landing.current_matches(spark, state)) == _bag(features.matches_table(want))
    assert _bag(landing.scoreboard(spark, state)) == _bag(features.innings_features(want))
    # Compacting the log keeps the result and drops superseded versions.
    before = spark.read.parquet(os.path.join(state, "log", "deliveries")).count()
    landing.compact(spark, state)
    after = spark.read.parquet(os.path.join(state, "log", "deliveries")).count()
    assert after <= before
    assert _bag(landing.current_deliveries(spark, state)) == _bag(want)
    # Re-listing every file again changes nothing.
    for n in names:
        os.link(os.path.join(landing_dir, n), os.path.join(landing_dir, "again-" + n))
    stream = landing.landed_files_stream(spark, landing_dir, max_files_per_trigger=2)
    landing.incremental_ingest(stream, state).awaitTermination()
    assert _bag(landing.current_deliveries(spark, state)) == _bag(want)


def test_arrivals_and_dedup_streams(spark, scratch):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    landing_dir = os.path.join(scratch, "landing")
    os.makedirs(landing_dir)
    names = _split_listing(tables.table_path(d, "match_files"), landing_dir, 4)
    assert len(names) == 4
    out = os.path.join(scratch, "arrivals")
    dedup = os.path.join(scratch, "dedup")
    for _ in range(2):
        stream = landing.landed_files_stream(spark, landing_dir, max_files_per_trigger=1)
        landing.arrivals_per_hour(stream, out).awaitTermination()
        stream = landing.landed_files_stream(spark, landing_dir, max_files_per_trigger=1)
        landing.dedup_files(stream, dedup).awaitTermination()
    files = tables.match_files(spark, d)
    got = storage.read_back(spark, f"{out}/arrivals")
    assert _bag(got) == _bag(arrivals_batch(files))
    passed = spark.read.parquet(f"{dedup}/files").select(*files.columns)
    assert passed.count() == files.select("path").distinct().count()
    assert _bag(passed) == _bag(files.dropDuplicates(["path"]))


def test_path_listed_thousands_of_times_passes_once(spark, scratch):
    source = os.path.join(scratch, "listing")
    row = spark.range(1).selectExpr("'a.csv' path", "timestamp_ntz'2024-01-01 00:00:00' modified_at", "1L length", "X'41' content")
    row.crossJoin(spark.range(3000)).drop("id").repartition(4).write.parquet(source)
    stream = landing.landed_files_stream(spark, source, max_files_per_trigger=1)
    landing.dedup_files(stream, scratch).awaitTermination()
    assert spark.read.parquet(f"{scratch}/files").count() == 1


def test_settled_versions_ignore_batches_and_restarts(spark, scratch):
    """Made-up landings in hours: each case has its own match, and copies and ties meet at the edges of batches."""
    landed = [("a/1", 0), ("b/1", 48), ("a/2", 0), ("b/2", 47), ("a/3", 100), ("b/3", 100), ("a/4", 60), ("a/4", 60), ("a/5", 152), ("a/6", 200), ("z/7", 153)]
    rows = sorted(landed, key=lambda x: x[1])
    start = dt.datetime(2024, 3, 1)
    want = {("a/1", 0), ("b/1", 48), ("b/2", 47), ("b/3", 100), ("a/4", 60), ("a/5", 152)}
    for size in (1, 4, len(rows)):
        folder = os.path.join(scratch, f"{size}")
        os.makedirs(f"{folder}/landing")
        for at in range(0, len(rows), size):
            part = [(f"{p}.csv", start + dt.timedelta(hours=h), 1, b"A") for p, h in rows[at : at + size]]
            table = pa.table(dict(zip(["path", "modified_at", "length", "content"], map(list, zip(*part, strict=True)), strict=True)))
            pq.write_table(table, f"{folder}/landing/{at:03}.parquet")
            landing.settled_versions(landing.landed_files_stream(spark, f"{folder}/landing"), folder).awaitTermination()
        found = spark.read.parquet(f"{folder}/settled").collect()
        hours = lambda x: (x - start) // dt.timedelta(hours=1)
        assert sorted((r.path[:-4], hours(r.modified_at)) for r in found) == sorted(want)
        assert all(r.settled_at - r.modified_at == dt.timedelta(hours=48) for r in found)
        # The same files listed again are copies.
        os.link(f"{folder}/landing/000.parquet", f"{folder}/landing/again.parquet")
        landing.settled_versions(landing.landed_files_stream(spark, f"{folder}/landing"), folder).awaitTermination()
        assert spark.read.parquet(f"{folder}/settled").count() == len(want)
