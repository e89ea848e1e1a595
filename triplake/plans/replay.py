"""Run many requests against one lasting lake.

Requests run in the order in which they were made. A later request often
writes the same months again, so a replay first works out, per layer and
month, which write is the last and what its input held at that time, and then
loads each month once. The lake's journal keeps what each request has written,
layer by layer: a replay that was stopped goes on with the first layer that
isn't journaled, and requests that ran before aren't run again.

While requests wait, the landing files of a month must not change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from triplake.contracts import JOURNAL, LAYER_TABLES, LAYERS, Contract
from triplake.operators.conform import union_all
from triplake.plans.layers import bronze_load, gold_load, silver_load
from triplake.sources.lake import Lake
from triplake.sources.landing import complete_months
from triplake.sources.requests import run_plan

WRITTEN_LAYERS = LAYERS[1:]
TAKEN = "none"
"""In the journal, stands for the layer when a request is taken into a batch, before its first write."""
_ORDER = ("batch", "requested_at", "request_id")


def requested_writes(requests: DataFrame, landed: list[str]) -> DataFrame:
    """Every month that a request writes, by layer: requested_at, request_id, written_layer, month.

    Rejected requests write nothing; nor do those with a bronze step and a
    month outside ``landed``, which fail before their first write.
    """
    plan = run_plan(requests).where("status = 'ok'").join(requests.select("request_id", "requested_at"), "request_id")
    absent = F.size(F.array_except("months", F.lit(landed).cast("array<string>"))) > 0
    return (plan.where(~(F.array_contains("steps", "bronze") & absent))
            .select("requested_at", "request_id", "months", F.explode("steps").alias("written_layer"))
            .where(F.col("written_layer").isin(*WRITTEN_LAYERS))
            .select("requested_at", "request_id", "written_layer", F.explode("months").alias("month")))


def new_requests(writes: DataFrame, journal: DataFrame) -> DataFrame:
    """Journal rows that take the requests of ``writes`` which it doesn't hold into its next batch."""
    following = journal.agg(F.coalesce(F.max("batch") + 1, F.lit(0)).cast("bigint")).first()[0]
    return (writes.select("requested_at", "request_id").distinct().join(journal, "request_id", "left_anti")
            .select(F.lit(following).alias("batch"), "requested_at", "request_id", F.lit(None).cast("string").alias("month"), F.lit(TAKEN).alias("written_layer")))


def pending_writes(writes: DataFrame, journal: DataFrame) -> DataFrame:
    """The ``writes`` of requests taken into the journal that it doesn't hold yet, in its columns."""
    taken = journal.where(F.col("written_layer") == TAKEN).select("request_id", "batch")
    return (writes.join(taken, "request_id")
            .join(journal.select("request_id", "written_layer").distinct(), ["request_id", "written_layer"], "left_anti")
            .select(*JOURNAL.names))


def month_states(history: DataFrame) -> DataFrame:
    """Whether each month's silver and gold have rows once all writes of ``history`` are done: month, silver, gold.

    Silver has what bronze held when it was last written, and gold what silver held.
    """
    def of(layer: str) -> Column:
        return F.when(F.col("written_layer") == layer, F.struct(*_ORDER))

    first_last = history.groupBy("month").agg(F.min(of("bronze")).alias("landed"), F.max(of("silver")).alias("cleaned"), F.max(of("gold")).alias("summed"))
    seen = (history.where("written_layer = 'silver'").select("month", F.struct(*_ORDER).alias("at"))
            .join(first_last.select("month", "summed"), "month").where(F.col("at") <= F.col("summed"))
            .groupBy("month").agg(F.max("at").alias("seen")))
    filled = lambda at: F.coalesce(F.col(at) >= F.col("landed"), F.lit(False))
    return first_last.join(seen, "month", "left").select("month", filled("cleaned").alias("silver"), filled("seen").alias("gold"))


def replay(spark: SparkSession, data_dir: str, lake: Lake, requests: DataFrame) -> DataFrame:
    """Run every request that the lake's journal doesn't hold; report all that the journal holds then.

    One row per table and month that any request has written: table_name,
    month, writes (requests that wrote it), last_request_id and row_count (rows
    that it holds now, 0 for a month left empty). Failed and rejected requests
    leave no trace; they are tried again by the next replay.
    """
    lake.ensure_tables()
    journal = lake.create_table(JOURNAL)
    writes = requested_writes(requests, complete_months(spark, data_dir))
    new_requests(writes, spark.table(journal)).write.insertInto(journal)
    pending = pending_writes(writes, spark.table(journal))
    # at most one row per calendar month
    history = spark.table(journal).where("month is not null").unionByName(pending)
    states = {r.month: r for r in month_states(history).collect()}
    for layer in WRITTEN_LAYERS:
        own = pending.where(F.col("written_layer") == layer)
        months = sorted(r.month for r in own.select("month").distinct().collect())
        if months:
            filled = months if layer == "bronze" else [m for m in months if states[m][layer]]
            _load(spark, data_dir, lake, layer, filled)
            for contract in _tables(layer):
                lake.clear(contract, sorted(set(months) - set(filled)))
            own.select(*JOURNAL.names).write.insertInto(journal)
    return written_months(lake, spark.table(journal).where("month is not null"))


def _tables(layer: str) -> list[Contract]:
    return [c for c in LAYER_TABLES if c.layer == layer]


def _load(spark: SparkSession, data_dir: str, lake: Lake, layer: str, months: list[str]) -> None:
    if not months:
        return
    if layer == "bronze":
        bronze_load(spark, data_dir, lake, months)
    elif layer == "silver":
        silver_load(lake, months)
    else:
        gold_load(lake, months)


def written_months(lake: Lake, journal: DataFrame) -> DataFrame:
    """What the journal's requests have written, by table and month, with the rows there now."""
    writes = journal.groupBy("written_layer", "month").agg(
        F.count("*").alias("writes"), F.max_by("request_id", F.struct(*_ORDER)).alias("last_request_id"))
    names = F.create_map(*(x for layer in WRITTEN_LAYERS for x in (F.lit(layer), F.array(*(F.lit(c.name) for c in _tables(layer))))))
    counts = union_all(lake.read(c).groupBy(F.col(c.partition).alias("month")).agg(F.count("*").alias("row_count"))
                       .select(F.lit(c.name).alias("table_name"), "month", "row_count") for c in LAYER_TABLES)
    return (writes.select(F.explode(names[F.col("written_layer")]).alias("table_name"), "month", "writes", "last_request_id")
            .join(counts, ["table_name", "month"], "left").withColumn("row_count", F.coalesce("row_count", F.lit(0))))
