"""Command line: run one job over a folder of stored tables."""

from __future__ import annotations

import argparse

from cardvault.jobs import JOBS
from cardvault.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="cardvault", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--root", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    df = JOBS[args.job](spark, args.root)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
