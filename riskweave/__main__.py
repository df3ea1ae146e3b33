"""Run one job from the command line and write its result as Parquet.

    python -m riskweave score_accounts s3://bucket/game-logs s3://bucket/out/scores \\
        --as-of 2025-05-01T00:00:00 --platforms android_cn,ios_cn

The session comes from ``spark-submit`` (or a local default); written models
and checkpoints go to its ``spark.checkpoint.dir``.  The output folder must
not exist yet: results are never written over existing files.
"""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskweave.config import RiskParams
from riskweave.plans import jobs
from riskweave.session import configure


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
            and inspect.signature(fn).return_annotation in ("DataFrame", DataFrame)}


def main(argv: list[str] | None = None) -> None:
    table = available_jobs()
    parser = argparse.ArgumentParser(prog="riskweave", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("root", help="folder holding one Parquet dataset per table")
    parser.add_argument("out", help="new folder for the result")
    parser.add_argument("--as-of", type=datetime.fromisoformat, default=RiskParams().as_of)
    parser.add_argument("--platforms", default="", help="comma-separated; empty means every platform")
    args = parser.parse_args(argv)
    platforms = tuple(p for p in args.platforms.split(",") if p) or None
    params = RiskParams(as_of=args.as_of, platforms=platforms)
    spark = configure(SparkSession.builder.appName(f"riskweave-{args.job}").getOrCreate())
    table[args.job](spark, args.root, params).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
