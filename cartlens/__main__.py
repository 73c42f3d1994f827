"""Run one job over a folder of landed tables: ``python -m cartlens <job> <root> [--out DIR] [--show N]``."""

from __future__ import annotations

import argparse

from cartlens.plans.registry import JOBS
from cartlens.session import builder


def main() -> None:
    parser = argparse.ArgumentParser(prog="cartlens", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("root", help="folder holding one <table>.parquet per input table")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args()
    spark = builder(args.master).getOrCreate()
    result = JOBS[args.job](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
