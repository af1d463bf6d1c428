"""Command line: run one job over a folder of raw tables.

    python -m creditlake list
    python -m creditlake run borrower_scorecard /data/lending/raw --out /data/results/scores
    python -m creditlake run clean_all_feeds /data/lending/raw --at "2027-01-05 02:00:00" --store-root /data/lending/clean
    python -m creditlake run customers_by_place /data/lending/raw --show 20
    python -m creditlake run query_feeds /data/lending/raw --statement "SELECT term, count(*) FROM loans GROUP BY term"

Under spark-submit the cluster's master and settings apply; locally,
``--master local[8]`` starts an in-process session.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from .plans import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
                  and not name.startswith("_") and name != "cleaned"
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="creditlake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("root", help="folder holding the raw tables")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--at", help="load time, e.g. '2027-01-05 02:00:00'")
    run.add_argument("--store-root", help="folder of the cleaned stores and published tables")
    run.add_argument("--run-date", type=dt.date.fromisoformat, help="day of the run, e.g. 2027-01-05")
    run.add_argument("--cutoff", type=dt.date.fromisoformat, help="purge borrowers whose loans had all closed by this day")
    run.add_argument("--db", help="database of the registered tables")
    run.add_argument("--statement", help="SQL over the cleaned feeds: customers, accounts, loans, payments, defaulters, investors")
    run.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    job = getattr(jobs, args.job)
    given = {k: v for k in ("at", "store_root", "run_date", "cutoff", "db", "statement") if (v := getattr(args, k)) is not None}
    if unknown := given.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    if args.job == "query_feeds" and "statement" not in given:
        parser.error("query_feeds needs a --statement")
    from .session import build_session
    spark = build_session(args.master)
    df = job(spark, args.root, **given)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        df.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
