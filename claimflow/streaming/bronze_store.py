"""Bronze tables stored as Parquet folders with one partition per load run.

This is the shape a streaming ingestion leaves behind (each run appends its
files), and what the downstream streams read.  Within a feed, rows are
clustered by load run before the write, so each run partition is written by
few tasks rather than by every task; a large run is split over several.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.sources.landing import LoadReplay

RUN_PARTITION = "_load_run"


def write_bronze_by_run(replay: LoadReplay, root: str, as_landed: bool = False) -> dict[str, str]:
    """Write each replayed feed's Bronze rows under ``root/<feed>``, partitioned by run.

    With ``as_landed``, the replay clusters the rows before it parses them, which shuffles less.
    """
    paths = {}
    for feed in replay.feeds:
        path = f"{root}/{feed}"
        bronze = replay.bronze(feed, by_run=True) if as_landed else replay.bronze(feed).hint("rebalance", F.col("_run_id"))
        bronze = bronze.withColumn(RUN_PARTITION, F.col("_run_id"))
        bronze.write.option("compression", "zstd").partitionBy(RUN_PARTITION).mode("errorifexists").parquet(path)
        paths[feed] = path
    return paths


def stream_bronze(spark: SparkSession, path: str, max_files_per_trigger: int) -> DataFrame:
    """A stored Bronze table read as a stream of its files."""
    schema = spark.read.parquet(path).schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(path)
    )
