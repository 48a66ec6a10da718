"""Helpers for creating the test Spark session and running queries concurrently in it."""

import traceback
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession

from courtside.catalog import discover_queries
from courtside.session import start_session

# (query name, input folder)
Case = tuple[str, str]


def create_local_session(scratch: Path) -> SparkSession:
    session = start_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            # Tests run thousands of short stages, which the JVM's optimising compiler only slows down.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(scratch / "shared"),
            "spark.sql.warehouse.dir": str(scratch / "warehouse"),
            # Results must not depend on the session time zone, so test with one that observes daylight saving.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def run_queries(scratch: Path, cases: list[Case]) -> dict[Case, pa.Table | str]:
    """Return each case's result or traceback. Cases run concurrently because one small query underutilises Spark."""
    spark = create_local_session(scratch)
    queries = discover_queries()

    def run_case(case: Case) -> pa.Table | str:
        query_name, folder = case
        try:
            return queries[query_name](spark, folder).toArrow()
        except Exception:
            return traceback.format_exc()

    with spark, ThreadPoolExecutor(max_workers=3) as pool:
        return dict(zip(cases, pool.map(run_case, cases)))
