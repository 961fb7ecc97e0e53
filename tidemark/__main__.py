"""Run one named job and write its result as Parquet.

    spark-submit --py-files tidemark.zip -m tidemark minute_trend hdfs:///data/market \
        hdfs:///out/minute_trend [--param symbol=ZOLUSDX ...]

Parameters are passed as ``name=value`` strings (times as ISO 8601, UTC).
The output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tidemark.plans import archive, ingest, model, monitor, signals, stored, streams, text, trend

MODULES = (ingest, stored, archive, trend, monitor, text, signals, model, streams)


def jobs() -> dict:
    """Every public job of the plans modules: functions of (spark, tables_dir, ...)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name.endswith("_job"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"] and fn.__annotations__.get("return") == "DataFrame":
                found[name] = fn
    return found


def converted(job, name: str, value: str):
    """``value`` as the type of the parameter's default; lists are split at commas."""
    default = inspect.signature(job).parameters[name].default
    if isinstance(default, (list, tuple)):
        return value.split(",")
    if isinstance(default, bool):
        return value.lower() in ("true", "1", "yes")
    return type(default)(value) if isinstance(default, (int, float)) else value


def main(argv=None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir")
    parser.add_argument("output")
    parser.add_argument("--param", action="append", default=[], help="name=value")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    params = {name: converted(available[args.job], name, value) for name, value in params.items()}
    spark = SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate()
    available[args.job](spark, args.tables_dir, **params).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
