"""Month lists and run requests.

A run request names a step (run only it), a step to start from (run it
and everything after), and a comma-separated month list. The same rules
apply whether months come from a caller (``parse_months``, on the driver)
or from the request table (``request_months``, as Spark expressions):
split on commas, trim each piece, every piece must be exactly ``yyyy-MM``
with month 01-12, repeats count once, and no list means the default months.
"""

from __future__ import annotations

import re
from typing import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from triplake.contracts import DEFAULT_MONTHS, FLEETS, LAYERS

MONTH_PATTERN = r"[0-9]{4}-(0[1-9]|1[0-2])"


class InvalidMonths(ValueError):
    """A month list holds a piece that is not ``yyyy-MM``."""


def parse_months(months: str | Sequence[str] | None) -> list[str]:
    """Validated, deduplicated, ascending months; ``None`` means the default months."""
    if months is None:
        return list(DEFAULT_MONTHS)
    pieces = months.split(",") if isinstance(months, str) else list(months)
    cleaned = [str(p).strip() for p in pieces]
    bad = [p for p in cleaned if not re.fullmatch(MONTH_PATTERN, p)]
    if bad or not cleaned:
        raise InvalidMonths(f"invalid months {bad or pieces!r}; expected yyyy-MM")
    return sorted(set(cleaned))


def _trimmed(text: Column) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(text, r"\A\s+|\s+\z", "")


def month_pieces(months_text: str | Column) -> Column:
    """Trimmed pieces of a month list; the default list when it is null."""
    text = F.col(months_text) if isinstance(months_text, str) else months_text
    text = F.coalesce(text, F.lit(",".join(DEFAULT_MONTHS)))
    return F.transform(F.split(text, ",", -1), _trimmed)


def months_invalid(pieces: Column) -> Column:
    """True when any piece is not a valid ``yyyy-MM``."""
    return F.exists(pieces, lambda x: ~x.rlike(rf"\A{MONTH_PATTERN}\z"))


def request_months(months_text: str | Column) -> tuple[Column, Column]:
    """``(months, invalid)``: distinct ascending months and the invalid flag."""
    pieces = month_pieces(months_text)
    return F.array_sort(F.array_distinct(pieces)), months_invalid(pieces)


def _step(col: str) -> Column:
    return F.lower(_trimmed(F.col(col)))


def run_plan(requests: DataFrame) -> DataFrame:
    """Resolve each request into ordered steps and months, or a rejection reason.

    A step or start that is not one of landing, bronze, silver, gold
    (trimmed, any case) rejects with ``invalid_step``; a bad month list with
    ``invalid_months``; step errors are reported first. A given step wins
    over ``start_from``; with neither, all steps run.
    """
    layers = F.array(*[F.lit(x) for x in LAYERS])
    step, start = _step("step"), _step("start_from")
    bad_step = ((F.col("step").isNotNull() & ~step.isin(*LAYERS))
                | (F.col("start_from").isNotNull() & ~start.isin(*LAYERS)))
    months, bad_months = request_months("months_text")
    start_pos = F.coalesce(F.array_position(layers, start), F.lit(1)).cast("int")
    steps = (F.when(F.col("step").isNotNull(), F.array(step))
             .otherwise(F.slice(layers, start_pos, F.lit(len(LAYERS)) - start_pos + 1)))
    status = (F.when(bad_step, F.lit("invalid_step"))
              .when(bad_months, F.lit("invalid_months")).otherwise(F.lit("ok")))
    return requests.select(
        F.col("request_id").cast("bigint").alias("request_id"),
        F.when(status == "ok", steps).alias("steps"),
        F.when(status == "ok", months).alias("months"),
        status.alias("status"),
    )


def source_manifest(requests: DataFrame, base_url: str, landing_dir: str,
                    fleets: Sequence[str] = tuple(f.color for f in FLEETS)) -> DataFrame:
    """Landing files each request needs: one row per request, fleet and month.

    A request with a bad month list yields a single ``invalid_months`` row.
    Fleets come from an explode of a literal array, not a cross join.
    """
    base = base_url.rstrip("/")
    landing = landing_dir.rstrip("/")
    months, bad = request_months("months_text")
    req = requests.select(F.col("request_id").cast("bigint").alias("request_id"),
                          months.alias("_months"), bad.alias("_bad"))
    ok = (req.where(~F.col("_bad"))
          .select("request_id", F.explode("_months").alias("year_month"))
          .select("request_id", F.explode(F.array(*[F.lit(c) for c in fleets])).alias("taxi_color"),
                  "year_month"))
    file_name = F.format_string("%s_tripdata_%s.parquet", F.col("taxi_color"), F.col("year_month"))
    ok = ok.select(
        "request_id", "taxi_color", "year_month", file_name.alias("file_name"),
        F.concat(F.lit(base + "/"), file_name).alias("url"),
        F.concat(F.lit(landing + "/"), file_name).alias("landing_path"),
        F.lit("ok").alias("status"),
    )
    nul = F.lit(None).cast("string")
    invalid = req.where(F.col("_bad")).select(
        "request_id", nul.alias("taxi_color"), nul.alias("year_month"), nul.alias("file_name"),
        nul.alias("url"), nul.alias("landing_path"), F.lit("invalid_months").alias("status"))
    return ok.unionByName(invalid)
