"""Streaming monitor of landing volume: files and rows arriving per feed per hour.

The landing log (one row per arriving file version) is read as a stream and
joined to a static table of row counts per file version.  The hourly
aggregate is kept in streaming state in complete mode: its size is bounded by
feeds x hours, not by files or rows.  Each trigger publishes the current
table as a committed snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.parsing import utc_date, utc_hour
from claimflow.sources.landing import FEEDS, LandingLog
from claimflow.sources.tables import SnapshotTable, stored


def rows_per_file_version(log: LandingLog) -> DataFrame:
    """Rows of each landed file version across the three row tables, by feed."""
    parts = [
        log.rows_of(feed).groupBy("landing_file", "landed_at").agg(F.count(F.lit(1)).alias("rows")).withColumn("feed", F.lit(feed))
        for feed in FEEDS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_arrival_log(log: LandingLog, path: str) -> str:
    """Store the landing log of feed files, partitioned by arrival day, as a stream source."""
    files = log.files.filter(F.col("feed").isNotNull()).withColumn("_day", utc_date(F.col("landed_at")))
    files.repartition("_day").write.partitionBy("_day").mode("errorifexists").parquet(path)
    return path


def hourly_arrivals(arrivals: DataFrame, counts: DataFrame) -> DataFrame:
    """Files, empty files and rows per (feed, UTC hour); works on a stream or a batch."""
    joined = arrivals.join(
        counts.withColumnRenamed("landing_file", "file_path"),
        ["feed", "file_path", "landed_at"],
        "left",
    )
    return joined.groupBy("feed", utc_hour(F.col("landed_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("rows").isNull(), F.lit(1))).alias("empty_files"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def run_arrival_monitor(
    spark: SparkSession,
    log: LandingLog,
    arrival_path: str,
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int = 64,
) -> SnapshotTable:
    """Stream the stored arrival log through the hourly aggregate until caught up."""
    schema = spark.read.parquet(arrival_path).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(arrival_path)
    table = SnapshotTable(spark, out_path)
    # Stored, so that micro-batches don't count the landed rows again.
    counts = stored(rows_per_file_version(log), "file-row-counts")

    def publish(batch_df: DataFrame, batch_id: int) -> None:
        tag = str(batch_id)
        if not table.has_batch(tag):
            table.commit(batch_df, tag)

    query = (
        hourly_arrivals(stream, counts)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return table
