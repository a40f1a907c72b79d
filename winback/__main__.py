"""Run one job from the command line and store its result as Parquet.

    spark-submit winback/__main__.py abandoned_carts /data/shop /out/audience \\
        --set as_of="2024-12-02 00:00:00" --set with_voucher=true

or ``python -m winback ...`` with a local Spark.  ``--set`` passes job
settings (numbers and true/false are converted).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def _value(text: str):
    low = text.lower()
    if low in ("true", "false"):
        return low == "true"
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    from winback.plans import jobs

    names = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                   if not n.startswith("_") and f.__module__ == jobs.__name__)
    parser = argparse.ArgumentParser(prog="winback", description="Run one winback job.")
    parser.add_argument("job", choices=names)
    parser.add_argument("root", help="folder holding <table>.parquet files")
    parser.add_argument("output", help="where to write the result as Parquet")
    parser.add_argument("--set", action="append", default=[], metavar="KEY=VALUE")
    args = parser.parse_args(argv)
    settings = {}
    for item in args.set:
        key, _, value = item.partition("=")
        settings[key] = _value(value)
    spark = SparkSession.builder.appName(f"winback-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.root, **settings)
    result.write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
