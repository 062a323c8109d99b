"""Results that are kept from run to run below one folder.

Every run writes to a folder of its own and is then entered in a log. Readers take
only runs of the log, so that they never see half of a run, and nothing that earlier
runs wrote has to be removed: a later run adds to them or supersedes them.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "run string, finished_at timestamp"


def new_run(root: str) -> str:
    """A new folder below ``root`` for one run."""
    return os.path.join(root, f"run-{uuid.uuid4().hex[:12]}")


def finish_run(spark: SparkSession, folder: str) -> None:
    """Enter the run that wrote ``folder`` in the log."""
    root, name = os.path.split(folder)
    row = [(name, dt.datetime.now(dt.timezone.utc))]
    spark.createDataFrame(row, LOG).coalesce(1).write.mode("append").parquet(os.path.join(root, "finished"))


def finished_runs(spark: SparkSession, root: str) -> list[str]:
    """The folders of all finished runs, the latest last. One row a run is read."""
    log = os.path.join(root, "finished")
    spark.createDataFrame([], LOG).write.mode("append").parquet(log)
    runs = spark.read.schema(LOG).parquet(log).orderBy(F.col("finished_at"), "run").collect()
    return [os.path.join(root, r.run) for r in runs]


def read_runs(spark: SparkSession, folders: list[str], table: str, schema: str) -> DataFrame:
    """The rows of ``table`` that the given runs wrote."""
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[os.path.join(folder, table) for folder in folders])
