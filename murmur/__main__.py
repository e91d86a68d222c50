"""Run one named job and write its result.

    python -m murmur <job> <base_dir> <output_dir> [--format parquet|csv|json]
    spark-submit murmur/__main__.py <job> <base_dir> <output_dir>
    python -m murmur --list
"""

from __future__ import annotations

import argparse
import sys

from murmur.plans.catalog import jobs
from murmur.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="murmur", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.base_dir or not args.output:
        parser.error("give a known job, a base folder and an output folder (see --list)")
    spark = build_session()
    result = registry[args.job](spark, args.base_dir)
    result.write.mode("errorifexists").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
