"""Run one job from the command line and store its result as Parquet.

    python -m cronica JOB TABLES_FOLDER OUTPUT_PATH [--master local[8]]

JOB is the name of a job function in ``cronica.plans`` or ``cronica.streaming.jobs``
(for example ``top_crime_types`` or ``geocode_incidents``); ``--list`` prints them.  The
output path must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from cronica.plans import article_jobs, feed_jobs, incident_jobs, model_jobs
from cronica.session import build_session
from cronica.streaming import jobs as stream_jobs

MODULES = [incident_jobs, feed_jobs, article_jobs, model_jobs, stream_jobs]


def available_jobs() -> dict:
    """Public functions taking (spark, tables) in the job modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "tables"] and optional:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cronica", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            summary = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:32s} {summary[0] if summary else ''}")
        return
    if args.job not in jobs or not args.tables or not args.output:
        parser.error(f"give a job ({', '.join(sorted(jobs))}), a tables folder and an output path")
    spark = build_session(f"cronica-{args.job}", master=args.master)
    jobs[args.job](spark, args.tables).write.mode("error").parquet(args.output)


if __name__ == "__main__":
    main()
