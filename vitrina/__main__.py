"""Run one job by name and write its result.

    python -m vitrina JOB --source EXTRACT_FOLDER --out RESULT_FOLDER [--format parquet|csv]
    python -m vitrina --list

The session comes from ``spark-submit`` (or a local session when run
directly); ``spark.checkpoint.dir`` must name a folder shared by all
executors on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from vitrina.operators.sinks import write_csv
from vitrina.plans.catalog import JOBS
from vitrina.session import build_session


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and write its result."""
    parser = argparse.ArgumentParser(prog="vitrina", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--source", help="folder holding <table>.parquet extracts")
    parser.add_argument("--out", help="folder to write the result to")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.source or not args.out:
        parser.error("a known job, --source and --out are required")
    spark = build_session(f"vitrina-{args.job}")
    result = JOBS[args.job](spark, args.source)
    if args.format == "csv":
        write_csv(result, args.out)
    else:
        result.write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
