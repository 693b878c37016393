"""Run one job from the command line (or with spark-submit):

    python -m matchstats JOB DATA_DIR [OUT_DIR]

JOB is the name of a job in ``matchstats.jobs`` (for example
``clean_sheet_streaks``), DATA_DIR the folder with one Parquet file per table.
With OUT_DIR the result is written there as Parquet (replacing the folder);
without it the first rows are shown. The session's ``spark.checkpoint.dir``
must name a folder shared by the cluster.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession

JOB_MODULES = ["reports", "records", "goals", "quality", "graphs", "streams", "operators"]


def find_job(name: str):
    """The job function called ``name``: public, taking (spark, data_dir)."""
    for module_name in JOB_MODULES:
        module = importlib.import_module(f"matchstats.jobs.{module_name}")
        job = getattr(module, name, None)
        if inspect.isfunction(job) and not name.startswith("_"):
            params = list(inspect.signature(job).parameters)
            if params[:2] == ["spark", "data_dir"]:
                return job
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m matchstats", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("out_dir", nargs="?")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"matchstats-{args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.out_dir:
        result.write.mode("overwrite").parquet(args.out_dir)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
