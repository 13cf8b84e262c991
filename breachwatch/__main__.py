"""Run one job from the command line and write its result.

    python -m breachwatch <module>.<function> <tables_dir> <output_dir> [--format parquet|csv]
    python -m breachwatch file_loads.breach_file_load <tables_dir> <output_dir> --exports a.csv --breach-csvs b.csv
    python -m breachwatch file_loads.catalog_feed_load <tables_dir> <output_dir> --feeds feed.json

``<module>.<function>`` names a job in ``breachwatch.plans``, for example
``marts.industry_time_metrics`` or ``refresh.landed_to_top_risks``.  The
session comes from ``spark-submit`` (or a local one is built); jobs that
write intermediate tables need ``spark.checkpoint.dir`` set to shared storage.
"""

from __future__ import annotations

import argparse
import importlib

from breachwatch.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="breachwatch", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function inside breachwatch.plans")
    parser.add_argument("tables_dir", help="folder holding the input Parquet tables")
    parser.add_argument("output_dir", help="folder for the result (must not exist)")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    for files in ("exports", "breach-csvs", "feeds"):
        parser.add_argument(f"--{files}", nargs="+", help="files that a loading job reads")
    args = parser.parse_args(argv)
    files = {name: paths for name in ("exports", "breach_csvs", "feeds") if (paths := getattr(args, name))}
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"breachwatch.plans.{module_name}"), function_name)
    spark = build_session()
    result = job(spark, args.tables_dir, **files)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.csv(args.output_dir, header=True, escape='"',
                   ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    else:
        writer.parquet(args.output_dir)


if __name__ == "__main__":
    main()
