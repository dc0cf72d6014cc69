"""Command line: run one job over a folder of landed tables.

    python -m culturelake tpu_daily_density --tables /data/landed --output /data/out/tpu_daily
    python -m culturelake density_trend --tables /data/landed --param as_of="2024-09-01 00:00:00"
    python -m culturelake --list

Without ``--output`` the first rows are shown.  With it the result is written as
Parquet (the folder must not exist yet).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from culturelake.plans import density_files, gate, ingest, lake, marts, refresh, reports, warehouse

MODULES = (warehouse, reports, density_files, lake, ingest, marts, gate, refresh)


def jobs() -> dict[str, object]:
    """Every public job: functions whose first two parameters are (spark, base_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="culturelake", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--tables", help="folder holding <table>.parquet for each landed table")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.tables:
        parser.error("name a job from --list and give --tables")
    from culturelake.session import build_session

    spark = build_session()
    params = dict(p.split("=", 1) for p in args.param)
    result = available[args.job](spark, args.tables, **{k: _value(v) for k, v in params.items()})
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
