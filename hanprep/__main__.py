"""Run one job over a table folder and write its result as Parquet.

    python -m hanprep JOB TABLES OUTPUT [--master local[8]]
    python -m hanprep --list

Under spark-submit, pass this file as the application and the same arguments.
"""

from __future__ import annotations

import argparse
import logging
import sys


def main(argv: list[str] | None = None) -> int:
    from hanprep.jobs import JOBS

    parser = argparse.ArgumentParser(prog="hanprep", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(JOBS), metavar="JOB")
    parser.add_argument("tables", nargs="?", help="folder holding the <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="folder to write the result to (must not exist)")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    if args.list:
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:30} {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.tables and args.output):
        parser.error("JOB, TABLES and OUTPUT are required")

    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")
    from hanprep.session import build_session
    spark = build_session(args.master, app_name=f"hanprep-{args.job}")
    JOBS[args.job](spark, args.tables).write.parquet(args.output)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
