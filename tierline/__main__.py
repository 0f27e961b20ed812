"""Command line: run the layered job or the batch load from spark-submit.

    spark-submit --py-files tierline.zip -m tierline refresh \\
        --root s3a://bucket/lake --feed user_feed=s3a://bucket/landing/user_feed

Each ``--feed NAME=FOLDER`` adds a feed with the default key (``id``),
sequence (``timestamp``), drop list and sensitive list. ``--settings`` names
a Parquet settings table instead (feed, key_columns, sequence_column,
drop_columns, sensitive_columns, hash_bits), validated before any write.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tierline.plans import layered
from tierline.plans.layout import SESSION_CATALOG, Layout


def _feeds(values: list[str]) -> dict[str, str]:
    out = {}
    for value in values:
        name, sep, folder = value.partition("=")
        if not sep or not name or not folder:
            raise SystemExit(f"--feed expects NAME=FOLDER, got {value!r}")
        out[name] = folder
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tierline")
    parser.add_argument("command", choices=["refresh", "load"], help="layered refresh, or untyped batch load")
    parser.add_argument("--root", required=True, help="storage root for tables, checkpoints and schemas")
    parser.add_argument("--feed", action="append", default=[], help="NAME=FOLDER of a landing folder")
    parser.add_argument("--settings", help="Parquet settings table driving the refresh")
    parser.add_argument("--catalog", default=SESSION_CATALOG, help="existing catalog to make the tables in")
    parser.add_argument("--parallel-feeds", type=int, default=4)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tierline-{args.command}").getOrCreate()
    layout = Layout(root=args.root, catalog=args.catalog)
    landing = _feeds(args.feed)
    if args.command == "load":
        layered.load_tables(spark, layout, layered.default_specs(landing))
        return 0
    if args.settings:
        summary = layered.refresh_from_settings(spark, spark.read.parquet(args.settings), landing, layout)
    else:
        summary = layered.refresh_all(spark, layout, layered.default_specs(landing), args.parallel_feeds)
    summary.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
