"""Run one job from the command line and store its result.

    python -m skirmish list
    python -m skirmish run match_features --tables /data/landed --out /data/out/features

``run`` builds a session with the library's defaults (``--cluster`` adds the
large-cluster settings), runs the job over the landed tables and writes the
returned rows as Parquet to ``--out``, which must not exist yet.  The same
module works under ``spark-submit``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from skirmish.plans import bands, form, landing, model, odds, ratings, refresh, rosters, sync
from skirmish.streaming import jobs as streaming

_MODULES = (landing, form, refresh, rosters, sync, bands, odds, model, ratings, streaming)


def jobs() -> dict[str, Callable]:
    """Every job of the plans and streaming modules, by name (``<name>_job`` functions)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[name[: -len("_job")]] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m skirmish", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its rows")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder of landed tables")
    run.add_argument("--out", required=True, help="folder for the result (Parquet)")
    run.add_argument("--state", default=None,
                     help="folder that keeps the job's tables or model between runs")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    run.add_argument("--cluster", action="store_true", help="use the large-cluster settings")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see `python -m skirmish list`", file=sys.stderr)
        return 2
    from skirmish.session import build_session

    spark = build_session(args.master, f"skirmish-{args.job}", cluster=args.cluster)
    job = registry[args.job]
    if args.state and len(inspect.signature(job).parameters) < 3:
        print(f"{args.job} keeps no state", file=sys.stderr)
        return 2
    state = [args.state] if args.state else []
    job(spark, args.tables, *state).write.mode("errorifexists").parquet(args.out)
    return 0


__all__ = ["jobs", "main"]

if __name__ == "__main__":
    raise SystemExit(main())
