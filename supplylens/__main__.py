"""Run one job and write its result: ``python -m supplylens JOB SOURCE_DIR OUTPUT [--set NAME=VALUE ...]``.

``--list`` shows the jobs and their parameters with the values that they have unless set.
Several values are separated by commas, as in ``--set columns=carrier_name,product_id``. On a cluster the session
picks up the cluster's own settings; ``--cluster-defaults`` adds the recommended
large-scale settings from ``supplylens.session.CLUSTER_CONF``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from supplylens import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def parameters(job: str) -> dict[str, inspect.Parameter]:
    """What can be set of a job, apart from the session and the source folder."""
    return dict(list(inspect.signature(getattr(jobs, job)).parameters.items())[2:])


def parsed(settings: list[str], known: dict[str, inspect.Parameter]) -> dict[str, object]:
    """``NAME=VALUE`` pairs with each value in the type of the parameter's default."""
    values = {}
    for setting in settings:
        name, given, text = setting.partition("=")
        if not given or name not in known:
            raise ValueError(f"{setting!r} sets none of the job's parameters: {', '.join(known) or 'it has none'}")
        default = known[name].default
        values[name] = tuple(v for v in text.split(",") if v) if isinstance(default, tuple) else type(default)(text)
    return values


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="supplylens", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="set a parameter of the job")
    parser.add_argument("--csv", action="store_true", help="write headed CSV instead of Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--cluster-defaults", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in job_names():
            told = [f"{p.name}={','.join(p.default) if isinstance(p.default, tuple) else p.default}" for p in parameters(name).values()]
            print(" ".join([name, *told]))
        return 0
    if args.job not in job_names() or not (args.source_dir and args.output):
        parser.error("give a job name from --list, a source folder and an output path")
    try:
        chosen = parsed(args.set, parameters(args.job))
    except ValueError as wrong:
        parser.error(str(wrong))

    from pyspark.sql import SparkSession

    from supplylens.session import CLUSTER_CONF, RECOMMENDED_CONF
    from supplylens.sources.sinks import write_csv
    from supplylens.sources.versions import publish_table

    builder = SparkSession.builder.appName(f"supplylens-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    conf = dict(RECOMMENDED_CONF, **(CLUSTER_CONF if args.cluster_defaults else {}))
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    result = getattr(jobs, args.job)(spark, args.source_dir, **chosen)
    if args.csv:
        write_csv(result, args.output)
    else:
        print(f"written to {publish_table(result, args.output)}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
