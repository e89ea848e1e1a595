"""Copy remote monthly trip files into the landing folder, byte for byte.

The manifest (one row per needed file) is spread over tasks and each task
streams its files: HTTP(S) sources through ``urllib``, other sources and
every target through ``pyarrow.fs`` (local or mounted paths, S3, GCS, HDFS,
Azure URIs). A source may be a file or a folder of part files; each part is
copied under its own name. A copy goes to a temporary name beside the target
and is then moved into place, so a broken download never leaves a partial file
under the final name; a source that ends before its announced length counts
as broken. One missing month does not stop the others.

A ledger remembers what was landed: length, SHA-256 and the version that the
source gave. A file with the same version isn't read again, and one with the
same content isn't replaced.
"""

from __future__ import annotations

import hashlib
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, functions as F

REPORT_SCHEMA = ("taxi_color string, year_month string, file_name string, url string, landing_path string, "
                 "bytes bigint, status string, sha256 string, version string")
LEDGER_SCHEMA = f"{REPORT_SCHEMA}, landed_at timestamp"
KNOWN = ("bytes", "sha256", "version")
TIMEOUT = 60
"""Seconds without data after which a download counts as broken."""
CHUNK = 1 << 20


class SourceFile:
    """One file to copy: its place below the landing path, its version, its length if known, and how to open it."""

    def __init__(self, part: str, version: str | None, length: int | None, open_stream: Callable):
        self.part, self.version, self.length, self.open = part, version, length, open_stream


def source_files(url: str, timeout: int = TIMEOUT) -> list[SourceFile]:
    """The file that ``url`` names, or the part files of a folder; raises ``FileNotFoundError`` or ``OSError``."""
    if url.startswith(("http://", "https://")):
        response = urllib.request.urlopen(url, timeout=timeout)
        length = response.headers.get("Content-Length")
        version = response.headers.get("ETag") or response.headers.get("Last-Modified")
        return [SourceFile("", version, None if length is None else int(length), lambda: response)]
    fs, path = pafs.FileSystem.from_uri(url)
    info = fs.get_file_info(path)
    if info.type == pafs.FileType.NotFound:
        raise FileNotFoundError(url)
    found = [info]
    if info.type == pafs.FileType.Directory:
        found = [i for i in fs.get_file_info(pafs.FileSelector(path)) if i.type == pafs.FileType.File and i.base_name[0] not in "_."]
    return [SourceFile("" if i is info else f"/{i.base_name}", f"{i.size}-{i.mtime_ns}", i.size, lambda i=i: fs.open_input_stream(i.path))
            for i in sorted(found, key=lambda i: i.path)]


def copy_file(source: SourceFile, target: str, known: dict | None) -> dict:
    """Copy one file unless the ledger row ``known`` shows that ``target`` has it; bytes, status, sha256 and version."""
    fs, path = pafs.FileSystem.from_uri(target)
    there = known is not None and fs.get_file_info(path).size == known["bytes"]
    if there and source.version and source.version == known["version"]:
        return {**known, "status": "unchanged"}
    fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
    part, size, digest = f"{path}.{uuid.uuid4().hex}.part", 0, hashlib.sha256()
    try:
        with source.open() as stream, fs.open_output_stream(part) as out:
            while block := stream.read(CHUNK):
                out.write(block)
                digest.update(block)
                size += len(block)
        if source.length is not None and size != source.length:
            raise OSError(f"{target}: {size} of {source.length} bytes")
        same = there and digest.hexdigest() == known["sha256"]
        if not same:
            fs.move(part, path)
        return {"bytes": size, "status": "unchanged" if same else "landed", "sha256": digest.hexdigest(), "version": source.version}
    finally:
        if fs.get_file_info(part).type != pafs.FileType.NotFound:
            fs.delete_file(part)


def _copy_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        report = []
        for row in rows.to_dict("records"):
            landed = row.pop("known")
            known = {} if landed is None else {k["landing_path"]: {name: k[name] for name in KNOWN} for k in landed}
            try:
                for source in source_files(row["url"]):
                    target = row["landing_path"] + source.part
                    report.append({**row, "landing_path": target, **copy_file(source, target, known.get(target))})
            except (urllib.error.URLError, OSError) as error:
                missing = isinstance(error, FileNotFoundError) or getattr(error, "code", None) in (404, 410)
                report.append({**row, "bytes": 0, "status": "not_found" if missing else "failed", "sha256": None, "version": None})
        columns = [c.split()[0] for c in REPORT_SCHEMA.split(", ")]
        yield pd.DataFrame(report, columns=columns).astype({"bytes": "int64"})


def _default_parallelism(spark) -> int:
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return int(spark.conf.get("spark.default.parallelism", "8"))


def land_files(manifest: DataFrame, tasks: int | None = None, ledger: DataFrame | None = None) -> DataFrame:
    """Copy every distinct ``ok`` file of the manifest; one report row per file, or per part of a folder.

    Status is ``landed``, ``unchanged`` (by the ``ledger``, earlier report rows
    with landed_at), ``not_found`` or ``failed``. Files are spread over
    ``tasks`` tasks (default: the cluster's default parallelism) by hashing the
    target path; an explicit partition count is not coalesced by adaptive
    execution, so copies run in parallel. The copy runs when the returned frame
    is evaluated; evaluating it again copies again, which is harmless because
    each copy replaces its target whole.
    """
    files = (manifest.where(F.col("status") == "ok")
             .select("taxi_color", "year_month", "file_name", "url", "landing_path")
             .dropDuplicates(["landing_path"]))
    if ledger is None:
        files = files.withColumn("known", F.lit(None).cast("array<struct<landing_path:string,bytes:bigint,sha256:string,version:string>>"))
    else:
        last = ledger.where("sha256 is not null").groupBy("url", "landing_path").agg(
            F.max_by(F.struct(*KNOWN), "landed_at").alias("last")).select("url", F.struct("landing_path", "last.*").alias("entry"))
        files = files.join(last.groupBy("url").agg(F.collect_list("entry").alias("known")), "url", "left").select(*files.columns, "known")
    n = tasks or _default_parallelism(manifest.sparkSession)
    return files.repartition(n, "landing_path").mapInPandas(_copy_batches, REPORT_SCHEMA)


def land_new_files(spark: SparkSession, manifest: DataFrame, ledger_path: str) -> DataFrame:
    """Land what the ledger in the folder ``ledger_path`` doesn't show as landed, and add the report to it.

    The copy runs once, within this call. Returns the report of this run.
    """
    from triplake.sources.lake import folder_exists

    now = spark.range(1).select(F.current_timestamp().alias("t")).first().t
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path) if folder_exists(spark, ledger_path) else None
    land_files(manifest, ledger=ledger).withColumn("landed_at", F.lit(now)).write.mode("append").parquet(ledger_path)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).where(F.col("landed_at") == F.lit(now)).drop("landed_at")
