"""Run one job from the command line.

    python -m laborlake JOB DATA_DIR [--out PATH] [--show N]

JOB is a function name of ``laborlake.jobs`` (``python -m laborlake --list``
lists them); DATA_DIR holds the tables.  With ``--out`` the result is
written as Parquet to that new folder, otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from laborlake import jobs
from laborlake.session import local_session

HELPERS = {"table", "bronze", "codebook", "fact", "fact_counts"}


def job_names() -> list[str]:
    return sorted(
        n
        for n, f in vars(jobs).items()
        if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_") and n not in HELPERS
    )


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m laborlake")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names():
        parser.error(f"unknown job {args.job}; see --list")
    spark = local_session()
    df = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
