"""Run one named job from the command line.

    python -m blotter <job> <data_folder> [--out PATH] [--show N]

The job's result is written as Parquet to ``--out`` when given, otherwise its
first rows are printed.  ``python -m blotter --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from blotter import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if callable(fn) and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="blotter", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"blotter-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
