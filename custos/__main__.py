"""Run one job over a table folder: ``python -m custos JOB FOLDER [--out PATH] [--show N]``.

JOB is the name of a job in :mod:`custos.plans` (for example
``gdpr_secure_view`` or ``audit_action_counts``).  Without ``--out`` the first
rows are printed; with it the result is written there as Parquet (the folder
must not exist yet).
"""

from __future__ import annotations

import argparse
import sys

from custos.plans import audit, entitlements, lineage, security, tables
from custos.session import build_session

MODULES = (security, tables, entitlements, lineage, audit)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                if name.startswith("default_"):
                    continue
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="custos", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list' to print the available jobs")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master, for example local[8]")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; try 'list'")
    spark = build_session(master=args.master)
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
