"""Run one query or job from the command line.

    python -m quipu plans.sales_fact.build_sales_fact_ec /data/extracts
    python -m quipu plans.reports.top_products_yearly /data/extracts --out /data/top --show 20

The first argument names a function ``(spark, base) -> DataFrame`` inside
the package; ``--out`` writes the result as Parquet, ``--show`` prints rows.
"""

from __future__ import annotations

import argparse
import importlib

from quipu.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quipu")
    parser.add_argument("job", help="module.function inside quipu, e.g. plans.reports.web_vs_store_sales")
    parser.add_argument("base", help="folder holding the <table>.parquet extracts")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--shuffle-partitions", type=int, default=8)
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    func = getattr(importlib.import_module(f"quipu.{module_name}"), func_name)
    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    df = func(spark, args.base)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.out and not args.show:
        df.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    main()
