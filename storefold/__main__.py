"""Run one job over a landing folder: ``python -m storefold <area>.<job> --source DIR [--out PATH]``.

Works the same under ``spark-submit``. Without ``--out`` the job's row count is
printed; with it the result is written there as Parquet (replacing it).
Keyword parameters of the job (run clocks, lookback days) can be passed as
``--param name=value``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession

AREAS = ("staging", "metrics", "marts", "loads", "nightly", "history", "audit", "analyses")


def as_declared(job, name: str, value: str):
    """A parameter's text as the type that the job declares for it."""
    declared = str(inspect.signature(job).parameters[name].annotation) if name in inspect.signature(job).parameters else "str"
    kinds = {"bool": lambda text: text.lower() in ("true", "yes", "1"), "int": int, "float": float}
    return next((convert(value) for kind, convert in kinds.items() if declared.split(" | ")[0] == kind), value)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="storefold", description="Run a storefold job over a landing folder.")
    parser.add_argument("job", help="area.job, for example marts.build_dim_customers")
    parser.add_argument("--source", required=True, help="folder holding one <table>.parquet per raw source")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--param", action="append", default=[], help="job keyword parameter, name=value")
    args = parser.parse_args(argv)

    area, _, name = args.job.partition(".")
    if area not in AREAS or not name:
        parser.error(f"job must be one of {', '.join(AREAS)} followed by a job name")
    job = getattr(importlib.import_module(f"storefold.jobs.{area}"), name)
    params = {name: as_declared(job, name, value) for name, value in (p.split("=", 1) for p in args.param)}

    spark = SparkSession.builder.appName(f"storefold {args.job}").getOrCreate()
    result = job(spark, args.source, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        print(result.count())


if __name__ == "__main__":
    main()
