"""Run one job from the command line and write its result.

    python -m vellum search.build_language_documents --root /data/qbank --out /data/out/docs

The job is named ``<module>.<function>`` of ``vellum.plans``; it is called as
``function(spark, root)`` and its result is written to ``--out`` in the chosen
format (Parquet by default). The session comes from ``spark-submit`` or, when
run with ``--master``, from ``build_session``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from vellum.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m vellum", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="<module>.<function> of vellum.plans, e.g. search.build_language_documents")
    parser.add_argument("--root", required=True, help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", required=True, help="where to write the result; must not exist")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "noop"])
    parser.add_argument("--master", default=None, help="Spark master when not run under spark-submit")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"vellum.plans.{module_name}"), func_name)
    if args.master:
        spark = build_session(args.master, f"vellum {args.job}", args.shuffle_partitions)
    else:
        # Under spark-submit the master and settings come from the submit command.
        spark = SparkSession.builder.appName(f"vellum {args.job}").getOrCreate()
    writer = job(spark, args.root).write.mode("errorifexists" if args.format != "noop" else "overwrite")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.out)


if __name__ == "__main__":
    main()
