"""Running hourly trip counts and revenue from both fleets' landing streams.

Rows passing the six silver row rules (no percentile fences, which need
the whole month) are counted per fleet, dropoff month and dropoff hour.
The grouping has at most fleets x months x 24 keys, so the aggregation
state stays small without a watermark, and a late row still lands in its
own group. Each micro-batch rewrites the complete, small result table,
which makes the sink idempotent across restarts.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from triplake.contracts import Fleet, fleet as as_fleet
from triplake.functions import cents, hour_of, year_month
from triplake.operators.conform import harmonize_fleet, union_all
from triplake.operators.rules import rule_survivors
from triplake.streaming.ingest import landing_stream


def hourly_trips(trips_by_fleet: Sequence[tuple[DataFrame, Fleet]]) -> DataFrame:
    """Trips and revenue per fleet, dropoff month and hour over rule survivors.

    Works on batch and streaming frames alike; a finished stream equals the
    batch result over the same rows.
    """
    parts = [rule_survivors(harmonize_fleet(df, f, rename_vendor=False), f).select(
        "taxi_color",
        year_month("dropoff_datetime").alias("dropoff_time_year_month"),
        hour_of("dropoff_datetime").alias("dropoff_time_hour"),
        cents("total_amount").alias("_cents")) for df, f in trips_by_fleet]
    return (union_all(parts)
            .groupBy("taxi_color", "dropoff_time_year_month", "dropoff_time_hour")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("_cents").alias("_cents"))
            .select("taxi_color", "dropoff_time_year_month", "dropoff_time_hour", "trips",
                    (F.col("_cents") / 100.0).alias("amount_sum")))


def start_hourly_trips(spark: SparkSession, landing_dir: str, globs: dict[str, str],
                       result_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start the running aggregate; each batch rewrites the result table at ``result_path``."""
    streams = [(landing_stream(spark, landing_dir, c, g, max_files_per_trigger), as_fleet(c))
               for c, g in globs.items()]
    agg = hourly_trips(streams)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    writer = (agg.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()
