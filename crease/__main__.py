"""Command line for the batch jobs, for ``spark-submit`` or ``python -m crease``.

    python -m crease ingest   <landing-folder> <processed-folder> [--corrected] [--ordered]
    python -m crease features <processed-folder> [--out <features-folder>]
    python -m crease validate <features-folder>
    python -m crease refresh  <landing-folder> <stores-folder>

``ingest`` reads ``*.csv`` files under the landing folder and writes
``deliveries``, ``matches`` and ``rejects``; ``features`` writes the three
feature tables (next to the input unless ``--out`` is given); ``validate``
prints one PASS or FAIL line per feature table; ``refresh`` ingests the landing
folder, merges it into ``delivery_store.parquet`` and ``match_store.parquet`` under the stores
folder in place, rebuilds the features there and validates them. Each prints
row counts or check lines.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crease")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("ingest")
    p.add_argument("landing")
    p.add_argument("processed")
    p.add_argument("--corrected", action="store_true")
    p.add_argument("--ordered", action="store_true")
    p = sub.add_parser("features")
    p.add_argument("processed")
    p.add_argument("--out")
    p = sub.add_parser("validate")
    p.add_argument("features")
    p = sub.add_parser("refresh")
    p.add_argument("landing")
    p.add_argument("stores")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"crease-{args.job}").getOrCreate()
    if args.job == "ingest":
        from crease.plans.ingest import ingest
        from crease.sources.files import read_landing_folder

        out = ingest(
            spark, read_landing_folder(spark, args.landing), args.processed, args.corrected, args.ordered
        )
        print(f"deliveries rows: {out.deliveries_rows}")
        print(f"matches rows: {out.matches_rows}")
    elif args.job == "features":
        from crease.plans.features import build_features_job

        for row in build_features_job(spark, args.processed, args.out).collect():
            print(f"{row['table_name']} rows: {row['rows']}")
    elif args.job == "validate":
        from crease.plans.features import validate_stored_features

        validate_stored_features(spark, args.features)
    else:
        from crease.plans.store import refresh_stores
        from crease.sources.files import read_landing_folder

        refresh_stores(spark, read_landing_folder(spark, args.landing), args.stores)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
