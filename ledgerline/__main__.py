"""Run one job over a data folder: ``python -m ledgerline <job> <data_folder> [--out PATH] [--show N]``.

With ``--out`` the result is written as Parquet to a new folder (the write
fails if it exists); otherwise the row count and the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ledgerline.plans import jobs


def available_jobs() -> dict[str, object]:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m ledgerline", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("data_folder")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ledgerline-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
        print(f"wrote {args.out}")
    else:
        print(f"{result.count()} rows")
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
