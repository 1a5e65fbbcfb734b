"""Run one job and store its result: ``spark-submit -m paylake <job> <data_dir> <out_dir>``.

``python -m paylake --list`` prints the available jobs. The result is written as
Parquet to ``out_dir`` (replacing it); ``--show`` prints the first rows instead.
"""

from __future__ import annotations

import argparse
import inspect

from paylake import jobs
from paylake.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> None:
    found = available_jobs()
    parser = argparse.ArgumentParser(prog="paylake", description="Run a paylake job over a lake folder.")
    parser.add_argument("job", nargs="?", choices=sorted(found))
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("out_dir", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--show", action="store_true", help="print the first rows instead of writing")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(found)))
        return
    spark = build_session()
    result = found[args.job](spark, args.data_dir)
    if args.show or not args.out_dir:
        result.show(20, truncate=False)
    else:
        result.write.mode("overwrite").parquet(args.out_dir)


if __name__ == "__main__":
    main()
