"""Command line: run one job over a folder of exports.

    python -m revel list
    python -m revel <job> <export-folder> [--out <folder>] [--show N]
                                          [--model package.module:factory] [--explain]
                                          [--store-in <folder>] [--database D] [--table T]
                                          [--trained <folder>]

``--out`` writes the result as Parquet to a folder that must not exist
yet; without it the first ``--show`` rows are printed.  ``--explain`` prints
the formatted physical plan instead of running the final query.  Jobs that
store tables take their place and names from ``--store-in``, ``--database`` and
``--table``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from revel.plans import jobs
from revel.session import build_session


def _jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m revel")
    parser.add_argument("job")
    parser.add_argument("exports", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--model", help="classifier factory as package.module:name")
    parser.add_argument("--explain", action="store_true")
    parser.add_argument("--store-in", dest="output")
    parser.add_argument("--database")
    parser.add_argument("--table")
    parser.add_argument("--trained", help="folder of a model saved by train_sentiment_model")
    args = parser.parse_args(argv)
    available = _jobs()
    if args.job == "list":
        for name, fn in sorted(available.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:42s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.exports:
        parser.error("unknown job or missing export folder; try 'list'")
    spark = build_session(master=args.master)
    job = available[args.job]
    kwargs = {}
    if args.model:
        if "model_factory" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} does not label text")
        module, _, attr = args.model.partition(":")
        kwargs["model_factory"] = getattr(importlib.import_module(module), attr)
    for name in ("output", "database", "table", "trained"):
        if getattr(args, name):
            if name not in inspect.signature(job).parameters:
                parser.error(f"{args.job} takes no {name}")
            kwargs[name] = getattr(args, name)
    df = job(spark, args.exports, **kwargs)
    if args.explain:
        df.explain("formatted")
    elif args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
