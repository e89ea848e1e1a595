"""The layered lake: four namespaces and six month-partitioned tables.

Tables are catalog tables stored as Parquet under the lake's root folder,
partitioned by file month (bronze, silver) or dropoff month (gold). Writes
replace whole month partitions, so reloading a month never doubles it:

* ``replace_partitions`` replaces exactly the named months and clears
  named months that get no rows;
* ``replace_present_partitions`` replaces the months that occur in the new
  rows and nothing else.

Both write with dynamic partition overwrite, which stages the new files
and swaps partitions only when the job commits; a failed job (including a
row outside the named months, which raises inside the write) leaves the
table as it was. The months actually written are observed during the same
job, so no extra pass over the new rows is needed. Clearing an emptied
month is a static ``INSERT OVERWRITE`` of that one partition.

A write task keeps a file open for each of its months instead of sorting
its rows by month, so it holds encoded columns and never its rows.

The guarantees are per partition, not across partitions, and assume one
writer per table at a time.
"""

from __future__ import annotations

import uuid
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace
from typing import Iterator, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from triplake.contracts import LAYER_TABLES, LAYERS, Contract
from triplake.operators.conform import union_all


class PartitionError(ValueError):
    """Rows fall outside the months a write was allowed to replace."""


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Set session options for the duration of a block and restore them after."""
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


OPEN_FILES = 64
"""Partitions for which a write task keeps a file open; it sorts the rows of any more."""


def open_partition_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Let the partitioned writes of a block write rows as they come, without sorting them in memory first."""
    return session_conf(spark, {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES)})


def shared_scratch_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Lineage cuts and private lakes live here. The setting is read from the
    session (``spark.checkpoint.dir``), or from the context when one is
    reachable (not on a remote Spark Connect session). On a local session
    without a setting a fresh temporary folder is used; a cluster session
    must name one, since a machine-local folder is invisible to executors.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is not None and sc.getCheckpointDir():
        d = sc.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if sc is not None and sc.master.startswith("local"):
        import tempfile
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="triplake-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster session")


def folder_exists(spark: SparkSession, folder: str) -> bool:
    """Whether a folder exists, in any storage that Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


@dataclass(frozen=True)
class Lake:
    """A lake root folder and the catalog namespaces that name its tables.

    ``prefix`` is prepended to the four namespace names (``landing``,
    ``bronze``, ``silver``, ``gold``) so several lakes can share one catalog,
    for example an isolated lake for a trial run.
    """

    spark: SparkSession
    root: str
    prefix: str = ""

    @classmethod
    def private(cls, spark: SparkSession, label: str = "lake") -> "Lake":
        """A new, empty lake under the shared scratch folder, with its own namespaces."""
        tag = uuid.uuid4().hex[:10]
        return cls(spark, f"{shared_scratch_root(spark)}/{label}-{tag}", prefix=f"{label}_{tag}_")

    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def table(self, contract: Contract) -> str:
        return f"`{self.namespace(contract.layer)}`.`{contract.name}`"

    # DDL -------------------------------------------------------------------

    def create_layer_tables(self, contracts: Sequence[Contract] = LAYER_TABLES) -> DataFrame:
        """Create the namespaces and the six tables when absent; list the tables.

        Existing namespaces and tables (and their rows) are left as they are,
        so running this again changes nothing. A lake whose folder already
        holds tables is opened with their rows, also by a new session.
        """
        for layer in LAYERS:
            self._create_namespace(layer)
        for contract in contracts:
            self.create_table(contract)
        return self.layer_tables()

    def layer_tables(self) -> DataFrame:
        """Layer, name, partition column and width of the layer tables that the catalog holds."""
        found = []
        for contract in LAYER_TABLES:
            if self.spark.catalog.tableExists(self.table(contract)):
                columns = self.spark.catalog.listColumns(self.table(contract))
                partition = next(c.name for c in columns if c.isPartition)
                found.append((contract.layer, contract.name, partition, len(columns)))
        return self.spark.createDataFrame(found, "layer string, table_name string, partition_column string, column_count int")

    def ensure_tables(self) -> None:
        """Create the layer tables once per lake object; later calls only check a flag."""
        if not getattr(self, "_tables_ready", False):
            self.create_layer_tables()
            object.__setattr__(self, "_tables_ready", True)

    def _create_namespace(self, layer: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.namespace(layer)}` "
                       f"COMMENT 'Trip lake {layer} layer' LOCATION '{self.root}/{layer}'")

    def create_table(self, contract: Contract) -> str:
        """Create one partitioned table for ``contract`` in its layer's namespace if absent.

        The table names its folder, so rows that an earlier session left there belong to it.
        """
        name = self.table(contract)
        self._create_namespace(contract.layer)
        if not self.spark.catalog.tableExists(name):
            folder = f"{self.root}/{contract.layer}/{contract.name}"
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({contract.ddl()}) USING parquet "
                           f"PARTITIONED BY (`{contract.partition}`) COMMENT '{contract.comment}' LOCATION '{folder}'")
            if folder_exists(self.spark, folder):
                self.spark.sql(f"MSCK REPAIR TABLE {name}")
        return name

    # Reads -----------------------------------------------------------------

    def read(self, contract: Contract, months: Sequence[str] | None = None) -> DataFrame:
        """A layer table, optionally only some month partitions (pruned by the catalog)."""
        df = self.spark.table(self.table(contract))
        if months is not None:
            df = df.where(F.col(contract.partition).isin(list(months)))
        return df

    def partition_counts(self, contract: Contract, months: Sequence[str]) -> DataFrame:
        """Rows per requested month after a write, zero for months without rows."""
        counts = (self.read(contract, months).groupBy(contract.partition)
                  .agg(F.count(F.lit(1)).alias("row_count")))
        wanted = self.spark.createDataFrame([(m,) for m in months], f"`{contract.partition}` string")
        return (wanted.join(counts, contract.partition, "left")
                .select(F.lit(contract.name).alias("table_name"),
                        F.col(contract.partition).alias("month"),
                        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))

    # Writes ----------------------------------------------------------------

    def _insert_dynamic(self, df: DataFrame, contract: Contract) -> list[str]:
        """Dynamic-overwrite ``df`` into the table; return the months it wrote."""
        seen = Observation(f"months_{uuid.uuid4().hex[:8]}")
        rows = df.select(*self.spark.table(self.table(contract)).columns).observe(
            seen, F.collect_set(contract.partition).alias("months"))
        with session_conf(self.spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}), open_partition_files(self.spark):
            rows.write.insertInto(self.table(contract), overwrite=True)
        return sorted(seen.get.get("months") or [])

    def clear(self, contract: Contract, months: Sequence[str]) -> None:
        """Remove the rows of the given months; months that the table doesn't hold cost nothing."""
        held = {r[0].split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {self.table(contract)}").collect()} if months else set()
        for month in sorted(held & set(months)):
            self._clear(contract, month)

    def _clear(self, contract: Contract, month: str) -> None:
        nulls = ", ".join(f"CAST(NULL AS {t}) AS `{c}`" for c, t in contract.columns
                          if c != contract.partition)
        month_sql = month.replace("'", "''")
        with session_conf(self.spark, {"spark.sql.sources.partitionOverwriteMode": "static"}):
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.table(contract)} "
                f"PARTITION (`{contract.partition}` = '{month_sql}') "
                f"SELECT {nulls} FROM (SELECT 1) WHERE false")

    def replace_partitions(self, df: DataFrame, contract: Contract, months: Sequence[str]) -> list[str]:
        """Replace exactly the named months with ``df``'s rows; clear named months it lacks.

        A row whose month is not named fails the write job before it
        commits, so nothing is replaced. Returns the months that got rows.
        """
        named = sorted(set(months))
        p = F.col(contract.partition)
        guarded = df.withColumn(contract.partition, F.when(p.isin(named), p).otherwise(
            F.raise_error(F.concat(F.lit(f"{contract.name}: row outside named months {named}: "),
                                   F.coalesce(p.cast("string"), F.lit("null"))))))
        try:
            written = self._insert_dynamic(guarded, contract) if named else []
        except Exception as e:
            if "row outside named months" in str(e):
                raise PartitionError(str(e).splitlines()[0]) from None
            raise
        self.clear(contract, [m for m in named if m not in written])
        return written

    def replace_present_partitions(self, df: DataFrame, contract: Contract) -> list[str]:
        """Replace only the months that occur in ``df``; an empty frame changes nothing."""
        return self._insert_dynamic(df, contract)


def documented_columns(lake: Lake) -> DataFrame:
    """Comment and filled rows of every column of the layer tables, as the catalog and the tables hold them.

    Each table is read once, whatever its number of columns.
    """
    parts = []
    for contract in LAYER_TABLES:
        table = lake.read(contract)
        about = lake.spark.catalog.getTable(lake.table(contract)).description
        counts = table.agg(F.count(F.lit(1)).alias("table_rows"), *[F.count(c).alias(f"filled_{c}") for c in table.columns])
        columns = [F.struct(F.lit(f.name).alias("column_name"), F.lit(about).alias("table_comment"),
                            F.lit(f.metadata.get("comment")).alias("column_comment"), F.col("table_rows"),
                            F.col(f"filled_{f.name}").alias("filled_rows")) for f in table.schema.fields]
        parts.append(counts.select(F.lit(contract.name).alias("table_name"), F.inline(F.array(*columns))))
    return union_all(parts)


_DICT_TYPES = {"timestamp_ntz": "timestamp"}


def data_dictionary(spark: SparkSession, contracts: Sequence[Contract] = LAYER_TABLES) -> DataFrame:
    """Every column of the six layer tables: position, type and partition flag.

    Built from the contracts, so it describes the tables whether or not they
    exist yet. Trip times are listed as ``timestamp``.
    """
    rows = [(c.name, i + 1, name, _DICT_TYPES.get(t, t), name == c.partition, c.width)
            for c in contracts for i, (name, t) in enumerate(c.columns)]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, "
              "is_partition boolean, column_count int")


def landing_ordered_contracts(spark: SparkSession, data_dir: str) -> list[Contract]:
    """The layer tables' contracts, bronze columns named and ordered as the landing files have them.

    Reads only the footers of each fleet's main landing table. Every landing
    column of the contract must be there (matched ignoring case); the load
    time stands before the file month, where bronze adds it.
    """
    from triplake.contracts import FLEETS
    from triplake.operators.conform import ContractError
    from triplake.sources.landing import read_landing_table

    bronze = []
    for f in FLEETS:
        types = {n.lower(): (n, t) for n, t in f.bronze.columns}
        found = [x.name.lower() for x in read_landing_table(spark, data_dir, f.landing_tables[0]).schema.fields]
        missing = [n for n, _ in f.landing.columns if n.lower() not in found]
        if missing:
            raise ContractError(f"{f.landing_tables[0]}: missing contract columns {missing}")
        last = ["dt_ingestion", f.bronze.partition.lower()]
        names = [n for n in found if n in types and n not in last] + last
        bronze.append(replace(f.bronze, columns=tuple(types[n] for n in names)))
    return bronze + [c for c in LAYER_TABLES if c.layer != "bronze"]


def data_dictionary_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data dictionary with bronze columns named and ordered as the landing files have them."""
    return data_dictionary(spark, landing_ordered_contracts(spark, data_dir))
