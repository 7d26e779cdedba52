"""Run one job from the command line and write its result as Parquet.

    spark-submit --conf spark.checkpoint.dir=<shared folder> --py-files panelcast.zip \
        panelcast/__main__.py JOB DATA_DIR OUTPUT
    python -m panelcast --list

The session is taken from ``spark-submit`` (or built locally); adaptive execution with
partition coalescing and skew-join splitting is switched on unless already configured.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from panelcast.plans import (
    baseline_jobs,
    family_jobs,
    feature_jobs,
    market_jobs,
    ml_jobs,
    panel_jobs,
    profile_jobs,
    stat_jobs,
    storage_jobs,
    stream_jobs,
    study_job,
    submitted_jobs,
    window_jobs,
)

MODULES = (
    panel_jobs, feature_jobs, baseline_jobs, market_jobs, stat_jobs, ml_jobs, window_jobs, family_jobs,
    submitted_jobs, profile_jobs, storage_jobs, stream_jobs, study_job,
)

ADAPTIVE = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def jobs() -> dict:
    """Every public function of the job modules that takes ``(spark, data_dir)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="panelcast", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name in sorted(table):
            print(f"{name}: {(table[name].__doc__ or '').strip().splitlines()[0]}")
        return
    if not (args.data_dir and args.output):
        parser.error("JOB, DATA_DIR and OUTPUT are required")
    spark = SparkSession.builder.appName(f"panelcast-{args.job}").getOrCreate()
    for key, value in ADAPTIVE.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    table[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
