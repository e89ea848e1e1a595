"""Stream landing files into bronze.

New landing files are picked up by a file stream source, conformed and
stamped exactly as the batch bronze load does (``dt_ingestion`` is the
micro-batch's time, ``year_month_file`` the row's file month), and appended
by a file sink partitioned by file month. The sink's commit log and the
query's checkpoint make every file land exactly once: after a stop, the
query resumes from saved progress without losing or repeating rows.

``publish_months`` then hands the stream's months to the lake's bronze table.
Months are replaced whole, so that publishing again after a stop does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from triplake.contracts import Fleet, fleet as as_fleet
from triplake.operators.conform import conform_schema, stamp_lineage
from triplake.sources.lake import Lake


def landing_stream(spark: SparkSession, landing_dir: str, fleet: Fleet | str, file_glob: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the fleet's landing files and tables matching ``file_glob`` in ``landing_dir``.

    A match may be a file or a folder of part files. The stream schema is the fleet's landing contract; files of a later
    layout with other physical types need their own stream.
    """
    f = as_fleet(fleet)
    reader = spark.readStream.schema(", ".join(f"`{n}` {t}" for n, t in f.landing.columns))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Only as a pattern may a stream's path name a single file as well as a folder.
    return reader.parquet(f"{landing_dir}/{file_glob[:-1]}[{file_glob[-1]}]")


def bronze_stream(stream: DataFrame, fleet: Fleet | str) -> DataFrame:
    """Conform and stamp streaming landing rows to the bronze contract."""
    f = as_fleet(fleet)
    return conform_schema(stamp_lineage(stream, run_time=F.current_timestamp()), f.bronze)


def start_bronze_ingest(spark: SparkSession, landing_dir: str, fleet: Fleet | str,
                        bronze_path: str, checkpoint: str, file_glob: str,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start appending new landing files to the bronze folder at ``bronze_path``.

    While ``open_partition_files`` holds, batches are written without sorting their rows.
    """
    f = as_fleet(fleet)
    rows = bronze_stream(landing_stream(spark, landing_dir, f, file_glob, max_files_per_trigger), f)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .partitionBy(f.bronze.partition).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start(bronze_path)


def publish_months(lake: Lake, bronze_path: str, fleet: Fleet | str) -> list[str]:
    """Replace the lake's bronze months for which the stream has written newer rows; the months replaced.

    The folder is read by its commit log, without rows of batches that failed.
    Months that this stream has never written stay as they are.
    """
    contract = as_fleet(fleet).bronze
    lake.ensure_tables()
    newest = F.max("dt_ingestion")
    rows = lake.spark.read.schema(", ".join(f"`{n}` {t}" for n, t in contract.columns)).parquet(bronze_path)
    held = lake.read(contract).groupBy(contract.partition).agg(newest.alias("held"))
    stale = (rows.groupBy(contract.partition).agg(newest.alias("newest")).join(held, contract.partition, "left")
             .where("held is null or newest > held"))
    months = sorted(r[0] for r in stale.select(contract.partition).collect())  # calendar months
    lake.replace_partitions(rows.where(F.col(contract.partition).isin(months)), contract, months)
    return months
