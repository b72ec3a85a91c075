"""Command line: run one weekly job over a folder of raw tables.

    python -m weekpulse JOB FOLDER [--output PATH] [--show N] [--master URL]

Without ``--output`` the first ``--show`` rows (default 20) are printed;
with it the result is written as Parquet to PATH.  ``python -m weekpulse
--list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from weekpulse import jobs
from weekpulse.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m weekpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master URL (default: as configured)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.folder:
        parser.error(f"unknown job or missing folder; jobs: {', '.join(job_names())}")
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
