"""Command line: run a validation, annotation or quarantine job and write it.

    python -m tablecheck validate   --tables DIR --rule-set NAME --out DIR
    python -m tablecheck validate-all --tables DIR --out DIR
    python -m tablecheck annotate   --tables DIR --rule-set NAME --out DIR
    python -m tablecheck quarantine --tables DIR --out DIR

``--tables`` is a folder of ``<table>.parquet`` tables that also holds the rule
tables (``column_rule`` and ``constraint_spec``). The Spark master and
settings come from ``spark-submit`` or the environment. ``validate`` prints
the report text and exits with status 1 when the rule set fails.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and return the exit status."""
    parser = argparse.ArgumentParser(prog="tablecheck", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("validate", "annotate"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True)
        p.add_argument("--rule-set", required=True)
        p.add_argument("--out", required=True)
    for name in ("validate-all", "quarantine"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True)
        p.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tablecheck-{args.command}").getOrCreate()
    from tablecheck.plans import annotation, validation

    if args.command == "validate":
        report = validation.run_intake_validation(spark, args.tables, args.rule_set, args.out)
        print(report["report"])
        return 0 if report["passed"] else 1
    if args.command == "validate-all":
        for rule_set, reason in validation.run_all_validations(spark, args.tables, args.out).items():
            print(f"{rule_set} rejected: {reason}")
        return 0
    if args.command == "annotate":
        annotation.run_annotation(spark, args.tables, args.rule_set, args.out)
        return 0
    validation.run_claim_quarantine(spark, args.tables, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
