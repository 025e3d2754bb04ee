"""Run one job from the command line.

    python -m quarry JOB INPUT [--out PATH] [--format parquet]

``JOB`` is a function name from ``quarry.plans`` (``forum_clusters``,
``cohort_averages``, ``time_use_report``, ...); ``INPUT`` is the data folder
(or, for ``time_use_report`` and ``survey_from_csv``, the CSV location; for
``text_postings`` the text location). The result is written to ``--out`` when
given, otherwise its first rows are printed. The session takes its master,
resources and ``spark.checkpoint.dir`` from ``spark-submit`` or the
environment, plus the settings in ``quarry.config.RECOMMENDED_CONF``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from quarry.config import RECOMMENDED_CONF
from quarry.plans import accounts, feed, forum, messages, streams, survey, timelines

MODULES = (forum, feed, survey, messages, accounts, streams, timelines)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quarry", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("input")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    builder = SparkSession.builder.appName(f"quarry-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = job(spark, args.input)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(50, truncate=False)
        print(f"{result.count()} rows in all")
    spark.stop()


if __name__ == "__main__":
    main(sys.argv[1:])
