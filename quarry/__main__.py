"""Run one job over a data set folder and write its result as Parquet.

Usage::

    python -m quarry plans.logins:daily_unique_accounts_job /data/set /out/daily [--cluster]

The job is named as ``module:function`` below the ``quarry`` package; it is
called with (spark, folder) and its DataFrame is written to the output path
(which must not exist yet).
"""

from __future__ import annotations

import argparse
import importlib

from quarry.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quarry", description="Run a quarry job.")
    parser.add_argument("job", help="module:function below the quarry package, e.g. plans.logins:geolocate_logins_job")
    parser.add_argument("data", help="folder holding <table>.parquet files")
    parser.add_argument("out", help="Parquet output folder (must not exist)")
    parser.add_argument("--cluster", action="store_true", help="use the settings for very large inputs")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"quarry.{module_name}"), func_name)
    spark = build_session(f"quarry {func_name}", cluster=args.cluster)
    job(spark, args.data).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
