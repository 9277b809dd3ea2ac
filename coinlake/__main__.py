"""Run a named job from the command line.

    python -m coinlake JOB TABLES [name=value ...] [--output PATH] [--master URL] [--show N]

``JOB`` is a function of ``coinlake.catalog`` (``python -m coinlake --list`` names them all),
``TABLES`` the folder holding the input tables, and ``name=value`` pairs are the job's optional
parameters, such as ``run_date=2024-03-15``. With ``--output`` the result is written there as
Parquet (the folder must not exist yet); otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from coinlake import catalog
from coinlake.session import build_session


def jobs() -> dict:
    """Public job functions of the catalog: those taking ``(spark, base_dir, ...)``."""
    out = {}
    for name, fn in vars(catalog).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != catalog.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "base_dir"]:
            out[name] = fn
    return out


def _convert(fn, key: str, value: str):
    param = inspect.signature(fn).parameters.get(key)
    if param is None:
        raise SystemExit(f"unknown parameter {key!r}; the job takes: "
                         f"{', '.join(list(inspect.signature(fn).parameters)[2:])}")
    if isinstance(param.default, bool):
        return value.lower() in ("1", "true", "yes")
    if isinstance(param.default, int):
        return int(value)
    return value


def main(argv: list[str] | None = None, spark=None) -> int:
    """Parse the command line, run the job and write or show its result."""
    parser = argparse.ArgumentParser(prog="python -m coinlake", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("params", nargs="*", help="name=value job parameters")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing TABLES folder; see --list")
    fn = available[args.job]
    kwargs = {}
    for pair in args.params:
        key, _, value = pair.partition("=")
        kwargs[key] = _convert(fn, key, value)
    spark = spark or build_session(args.master)
    df = fn(spark, args.tables, **kwargs)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
        print(f"wrote {args.job} to {args.output}")
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
