"""Command line for one stage of a scheduled run, for ``spark-submit``.

    spark-submit orderlake/submit.py silver --run-no 7 --run-date 2026-09-01 \
        --tables hdfs:///lake/orders --landing hdfs:///landing/run=7

Stages are ``bronze``, ``silver``, ``gold`` and ``refresh``, which runs all three. A
failed check or merge ends the job with an error and a non-zero exit status, which tells
a scheduler not to start the run's later stages. Only ``bronze`` and ``refresh`` read
landing files: all of one folder, or each where ``--file`` says.
"""

from __future__ import annotations

import argparse
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans import stages
from orderlake.session import pin_utc
from orderlake.sources.schemas import ENTITIES
from orderlake.sources.tables import TableStore

STAGES = {
    "bronze": stages.bronze_stage_run,
    "silver": stages.silver_stage_run,
    "gold": lambda spark, store, run: stages.gold_stage_run(spark, store, run.run_no),
    "refresh": stages.scheduled_refresh_run,
}


def run_stage(spark: SparkSession, arguments: Sequence[str] | None = None) -> DataFrame:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("stage", choices=STAGES)
    parser.add_argument("--run-no", type=int, required=True)
    parser.add_argument("--run-date", type=dt.date.fromisoformat, required=True)
    parser.add_argument("--started-at", type=dt.datetime.fromisoformat, help="default: now, in UTC")
    parser.add_argument("--tables", required=True, help="root folder of the stored tables")
    parser.add_argument("--landing", help="folder that holds the run's CSV files")
    parser.add_argument("--file", action="append", default=[], metavar="TABLE=PATH", help="landing file of one raw table")
    given = parser.parse_args(arguments)
    started = given.started_at or dt.datetime.now(dt.UTC).replace(tzinfo=None)
    files = {raw: f"{given.landing.rstrip('/')}/{file}" for raw, (_, file, _) in ENTITIES.items()} if given.landing else {}
    files |= dict(f.split("=", 1) for f in given.file)
    run = stages.Run(given.run_no, given.run_date, started, files)
    return STAGES[given.stage](pin_utc(spark), TableStore(spark, given.tables), run)


if __name__ == "__main__":
    run_stage(SparkSession.builder.appName("orderlake").getOrCreate()).show(truncate=False)
