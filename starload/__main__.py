"""Run a job over a folder of input tables from the command line.

    python -m starload JOB TABLES [--show N] [--out PATH]
    python -m starload load_files WAREHOUSE FILE...
    python -m starload REPORT WAREHOUSE --stored

JOB is any job of ``starload.plans`` (for example ``weekly_avg_trips``, ``fact_trips``,
``load_progress``, ``batch_quality_report``). The result is shown, or written as Parquet
to ``--out``. ``load_files`` adds CSV trip files to a stored warehouse, and with ``--stored``
the jobs of ``starload.plans.reports`` read such a warehouse. The Spark session comes from the environment (``spark-submit`` settings or
``spark-defaults.conf``); jobs that write keep their files under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

MODULES = ("star", "reports", "checks", "log", "loads", "storage", "history", "streams", "files", "places")


def jobs() -> dict:
    """Every public ``(spark, tables)`` job of ``starload.plans``, by name."""
    found = {}
    for name in MODULES:
        module = importlib.import_module(f"starload.plans.{name}")
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            returns_frame = signature.return_annotation in ("DataFrame", "'DataFrame'")
            if list(signature.parameters)[:2] == ["spark", "tables"] and returns_frame:
                found[attr.removesuffix("_query")] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="starload", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted([*available, "load_files"]))
    parser.add_argument("tables", help="folder holding the input tables, or a stored warehouse")
    parser.add_argument("files", nargs="*", help="CSV files for load_files")
    parser.add_argument("--stored", action="store_true", help="report from a stored warehouse")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    args = parser.parse_args(argv)
    if bool(args.files) != (args.job == "load_files"):
        parser.error("load_files, and no other job, takes files")
    if args.stored and (args.job == "load_files" or available[args.job].__module__ != "starload.plans.reports"):
        parser.error(f"{args.job} does not report from a stored warehouse")

    from pyspark.sql import SparkSession

    from starload.plans.files import load_files
    from starload.sources.warehouse import Warehouse

    spark = SparkSession.builder.appName(f"starload {args.job}").getOrCreate()
    if args.job == "load_files":
        result = load_files(spark, args.tables, args.files)
    else:
        result = available[args.job](spark, Warehouse(spark, args.tables) if args.stored else args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
