"""Monthly landing files by name.

A fleet's file of one month is called ``{fleet}_tripdata_{yyyy-MM}.parquet``.
The rows do not say which file they came in, so the month is taken from the
name. A file may be a single Parquet file or a folder of part files.
"""

from __future__ import annotations

import re
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from triplake.contracts import Fleet, fleet as as_fleet
from triplake.operators.conform import conform_schema, union_all
from triplake.sources.requests import MONTH_PATTERN


def file_month(path: str, fleet: Fleet | str) -> str:
    """The month in a landing file's name; raises ``ValueError`` for another fleet's or another kind of file."""
    found = re.search(rf"(?:^|[/=]){as_fleet(fleet).color}_tripdata_({MONTH_PATTERN})\.parquet/?\Z", path)
    if not found:
        raise ValueError(f"no landing file of the {as_fleet(fleet).color} fleet: {path}")
    return found[1]


def read_landing_files(spark: SparkSession, paths: Sequence[str], fleet: Fleet | str) -> DataFrame:
    """Rows of monthly files conformed to the fleet's landing contract, with the month of each file's name.

    Files are read one by one, because their column types may differ.
    """
    f = as_fleet(fleet)
    months = [file_month(path, f) for path in paths]
    return union_all(
        conform_schema(spark.read.parquet(path).drop(f.landing.partition).withColumn(f.landing.partition, F.lit(month)), f.landing)
        for path, month in zip(paths, months))
