"""Command line: run a job over a folder of tables.

    python -m meteoflow list
    python -m meteoflow run climate.yearly_highs /data/tables [--show 20] [--out /data/results/highs]

``--out`` writes the result as Parquet (the folder must not exist); without
it the first rows are printed. Jobs are the functions of the
``meteoflow.jobs`` modules that take ``(spark, root)``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

MODULES = ("climate", "precipitation", "stations", "quality", "loading", "forecast", "streaming")


def _jobs():
    for mod_name in MODULES:
        mod = importlib.import_module(f"meteoflow.jobs.{mod_name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_") or name.startswith("save_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_default = all(p.default is not inspect.Parameter.empty or p.kind == p.VAR_KEYWORD
                               for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "root"] and rest_default:
                yield f"{mod_name}.{name}", fn


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="meteoflow")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("root")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master")
    args = parser.parse_args(argv)
    jobs = dict(_jobs())
    if args.cmd == "list":
        for name, fn in sorted(jobs.items()):
            print(f"{name:55s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    from meteoflow.session import build_session

    spark = build_session(args.master)
    df = jobs[args.job](spark, args.root)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
