"""Command line: run one job over a data folder and write or show its result.

    python -m shoplens <job> <folder> [--out PATH] [--show N]

``<job>`` is any function of ``shoplens.jobs`` or ``shoplens.streaming``
taking ``(spark, folder)``.  With ``--out`` the result is written as Parquet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from . import jobs, streaming


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shoplens")
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    fn = getattr(jobs, args.job, None) or getattr(streaming, args.job, None)
    if fn is None:
        parser.error(f"unknown job {args.job}")
    spark = SparkSession.builder.appName(f"shoplens-{args.job}").getOrCreate()
    df = fn(spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
