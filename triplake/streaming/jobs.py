"""Streaming jobs run to completion over a landing folder.

Each run uses a lake, sink and checkpoint folders of its own under the session's shared
checkpoint folder, processes every file available (``availableNow``) and
returns the sink's contents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from triplake.contracts import GREEN, YELLOW
from triplake.sources.lake import Lake, open_partition_files, shared_scratch_root
from triplake.streaming.hourly import start_hourly_trips
from triplake.streaming.ingest import publish_months, start_bronze_ingest


def _run_dir(spark: SparkSession, label: str) -> str:
    return f"{shared_scratch_root(spark)}/{label}-{uuid.uuid4().hex[:10]}"


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the yellow landing table into a private lake's bronze table; return its rows."""
    lake = Lake.private(spark, "stream")
    with open_partition_files(spark):  # the sink reads the setting at every batch
        q = start_bronze_ingest(spark, data_dir, YELLOW, f"{lake.root}/streams/{YELLOW.bronze.name}",
                                f"{lake.root}/streams/checkpoint", file_glob=f"{YELLOW.landing_tables[0]}.parquet")
        q.awaitTermination()
    publish_months(lake, f"{lake.root}/streams/{YELLOW.bronze.name}", YELLOW)
    return lake.read(YELLOW.bronze).select(*YELLOW.bronze.names)


def stream_hourly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both fleets' main landing tables through the hourly aggregate; return the result."""
    run = _run_dir(spark, "stream-hourly")
    q = start_hourly_trips(spark, data_dir,
                           {YELLOW.color: f"{YELLOW.landing_tables[0]}.parquet",
                            GREEN.color: f"{GREEN.landing_tables[0]}.parquet"},
                           f"{run}/hourly_trips", f"{run}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{run}/hourly_trips")
