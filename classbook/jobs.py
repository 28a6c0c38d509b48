"""Command-line jobs for ``spark-submit``.

    spark-submit classbook/jobs.py load    --input DIR --target DIR [--csv DIR] [--run-id ID]
    spark-submit classbook/jobs.py report  --input DIR --name resumen_resultados --out DIR
    spark-submit classbook/jobs.py reports --input DIR --out DIR
    spark-submit classbook/jobs.py checks  --input DIR --out DIR

``load`` exits with status 2 when the model is refused; the violations are
written under the target. With ``--csv`` rosters and staff come from text files
in the folders ``roster_ds``, ``roster_fs`` and ``staff_roster`` of that folder. Reports and checks are written as Parquet, one
folder per report, never collected to the driver.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from classbook.plans.checks import validation_summary
from classbook.plans.load import LoadRefused, load_model
from classbook.plans.model import RosterModel
from classbook.plans.reports import REPORT_ORDER, REPORTS, all_reports
from classbook.schema import CSV_HEADERS, INPUT_SCHEMAS
from classbook.sources import storage
from classbook.sources.tables import read_csv_inputs, read_inputs


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="classbook")
    sub = p.add_subparsers(dest="job", required=True)
    load = sub.add_parser("load", help="build, check and publish the model all-or-nothing")
    load.add_argument("--input", required=True)
    load.add_argument("--target", required=True)
    load.add_argument("--csv", default=None, help="folder of roster and staff text files")
    load.add_argument("--run-id", default=None, help="defaults to a digest of the input files")
    one = sub.add_parser("report", help="write one report")
    one.add_argument("--input", required=True)
    one.add_argument("--name", required=True, choices=REPORT_ORDER)
    one.add_argument("--out", required=True)
    every = sub.add_parser("reports", help="write all eight reports over one model build")
    every.add_argument("--input", required=True)
    every.add_argument("--out", required=True)
    checks = sub.add_parser("checks", help="write the constraint-check summary")
    checks.add_argument("--input", required=True)
    checks.add_argument("--out", required=True)
    return p


def run(spark: SparkSession, argv: list[str]) -> int:
    args = _parser().parse_args(argv)
    if args.job == "load":
        texts = CSV_HEADERS if args.csv else {}
        paths = [f"{args.csv.rstrip('/')}/{n}" for n in texts]
        paths += [f"{args.input.rstrip('/')}/{n}.parquet" for n in INPUT_SCHEMAS if n not in texts]
        run_id = args.run_id or storage.input_fingerprint(spark, paths)
        model = RosterModel(read_csv_inputs(spark, args.csv, args.input) if args.csv else read_inputs(spark, args.input))
        try:
            load_model(spark, model.tables(), args.target, run_id).show(truncate=False)
        except LoadRefused as refused:
            refused.report.show(truncate=False)
            print(refused, file=sys.stderr)
            return 2
        return 0
    if args.job == "report":
        model = RosterModel.from_folder(spark, args.input)
        REPORTS[args.name](model).write.mode("overwrite").parquet(args.out)
        return 0
    if args.job == "reports":
        model = RosterModel.from_folder(spark, args.input, materialize=True)
        for name, df in all_reports(model).items():
            df.write.mode("overwrite").parquet(f"{args.out.rstrip('/')}/{name}")
        return 0
    model = RosterModel.from_folder(spark, args.input, materialize=True)
    validation_summary(model.tables()).write.mode("overwrite").parquet(args.out)
    return 0


def main() -> None:
    spark = SparkSession.builder.appName("classbook").getOrCreate()
    try:
        code = run(spark, sys.argv[1:])
    finally:
        spark.stop()
    sys.exit(code)


if __name__ == "__main__":
    main()
