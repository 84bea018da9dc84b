"""Run one job from the command line and print its result.

    python -m streamlens log_latency_stats /path/to/tables [--rows 20] [--master local[8]]
    python -m streamlens --list
"""

from __future__ import annotations

import argparse
import inspect

from streamlens.jobs import clients, joins, logs, quotes, relations, text, traffic

MODULES = (clients, logs, text, quotes, traffic, joins, relations)


def available_jobs() -> dict:
    """Jobs that take ``(spark, data_dir)``, by name."""
    found = {}
    for mod in MODULES:
        for name, fn in vars(mod).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="streamlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(f"{n}: {(f.__doc__ or '').strip().splitlines()[0]}"
                        for n, f in sorted(jobs.items())))
        return
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job or missing data_dir; jobs: {', '.join(sorted(jobs))}")
    from streamlens.session import build_session

    spark = build_session(master=args.master)
    jobs[args.job](spark, args.data_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
