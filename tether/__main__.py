"""Command line: run the whole linking job over a folder of landed tables.

    python -m tether --input /data/landed --output /data/out [--as-of 2017-02-02] [--days 30] [--ui]

Prints the run's report (summary, stage counts, rule counts, sample) as JSON.
"""

from __future__ import annotations

import argparse
import datetime
import json

from pyspark.sql import SparkSession

from tether.plans.linking import run_job
from tether.settings import AS_OF, WINDOW_DAYS


def main(argv: list[str] | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="tether", description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="folder of user_practice, app_user and vendor_page tables")
    parser.add_argument("--output", required=True, help="folder for vendor_user and its JSON Lines export")
    parser.add_argument("--as-of", default=AS_OF.isoformat(), help="as-of date of the activity rule")
    parser.add_argument("--days", type=int, default=WINDOW_DAYS, help="activity window in days")
    parser.add_argument("--ui", action="store_true", help="serve Spark's web UI while the job runs")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName("tether")
        .config("spark.ui.enabled", "true" if args.ui else "false")
        .getOrCreate()
    )
    report = run_job(
        spark, args.input, args.output, as_of=datetime.date.fromisoformat(args.as_of), days=args.days
    )
    print(json.dumps(report, indent=2, default=str))
    return report


if __name__ == "__main__":
    main()
