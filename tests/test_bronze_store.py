"""Bronze tables written by load run."""

from __future__ import annotations

import os
from types import SimpleNamespace

from pyspark.sql import functions as F

from claimflow.streaming.bronze_store import RUN_PARTITION, write_bronze_by_run


def test_a_large_run_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(0, 400_000, 1, 8).select("id", F.lit(1).alias("_run_id"), F.sha2(F.col("id").cast("string"), 256).alias("value"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "1m")
    try:
        path = write_bronze_by_run(SimpleNamespace(feeds=["a"], bronze=lambda feed: rows), str(tmp_path))["a"]
    finally:
        spark.conf.set(size, before)
    assert sum(f.endswith(".parquet") for f in os.listdir(f"{path}/{RUN_PARTITION}=1")) > 1
    assert spark.read.parquet(path).count() == 400_000
