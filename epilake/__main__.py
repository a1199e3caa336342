"""Run one job from the command line and store its result.

    spark-submit --py-files epilake.zip -m epilake region_report /data/feeds /lake/out/region_report
    python -m epilake lakehouse_full_build /data/feeds /lake/reports/build --root /lake

The result is written as Parquet (replacing the output folder); jobs that
store tables of their own take ``--root``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from epilake.plans import deaths, lakehouse, quality, series, trends, upkeep, vaccination
from epilake.streaming import backfill

MODULES = (vaccination, series, deaths, trends, quality, lakehouse, upkeep, backfill)


def jobs() -> dict:
    """Every job: a public function of ``(spark, source_dir, ...)`` in the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            optional_rest = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if (
                fn.__module__ == module.__name__
                and not name.startswith("_")
                and [p.name for p in params[:2]] == ["spark", "source_dir"]
                and optional_rest
                and str(sig.return_annotation) == "DataFrame"
            ):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="epilake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("source_dir", help="folder holding the raw feeds")
    parser.add_argument("output", help="folder for the job's result (Parquet, replaced)")
    parser.add_argument("--root", help="folder for the job's stored tables")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"epilake-{args.job}").getOrCreate()
    job = available[args.job]
    kwargs = {"root": args.root} if args.root and "root" in inspect.signature(job).parameters else {}
    job(spark, args.source_dir, **kwargs).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
