"""Run one job from the command line.

    python -m dimcraft players.players_improvement_report /data/raw --show 20
    python -m dimcraft facts.fct_game_details_load /data/raw --out /data/fct --partition-by dim_season

The job is ``<module>.<function>`` under ``dimcraft.plans`` (or ``streaming.jobs.<function>``);
it is called with the session and the folder holding the raw tables. The result is shown,
or written as Parquet to ``--out`` (replacing only the partitions written when
``--partition-by`` is given).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from dimcraft.settings import apply_settings, scale_settings


def resolve(job: str):
    module, _, name = job.rpartition(".")
    package = "dimcraft" if module.startswith("streaming") else "dimcraft.plans"
    return getattr(importlib.import_module(f"{package}.{module}"), name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dimcraft", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function, e.g. players.players_cumulative_backfill")
    parser.add_argument("source_dir", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--partition-by", nargs="*", default=[], help="partition columns for --out")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--shuffle-bytes", type=int, help="size of the largest shuffle, to size partitions")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"dimcraft {args.job}").getOrCreate()
    if args.shuffle_bytes:
        apply_settings(spark, scale_settings(args.shuffle_bytes))
    df = resolve(args.job)(spark, args.source_dir)
    if args.out:
        if args.partition_by:
            df = df.hint("rebalance", *args.partition_by).sortWithinPartitions(*args.partition_by)
        writer = df.write.mode("overwrite")
        if args.partition_by:
            writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*args.partition_by)
        writer.parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
