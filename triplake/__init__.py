"""Layered taxi-trip lake on Apache Spark.

Monthly landing files of two taxi fleets are typed into bronze tables,
cleaned and unified into silver, summarised into gold marts, and queried
for business answers. A profiling toolkit measures the data-quality
problems that motivate each cleaning rule.

Sub-packages:

* ``functions`` - column expressions (durations, month offsets, ratios,
  exact money rounding, percentile labels).
* ``sources`` - landing reads, run-request parsing, file transfer and the
  partitioned layer tables.
* ``operators`` - DataFrame-to-DataFrame steps: schema conformance, row
  rules, percentile fences, marts and profiling reports.
* ``plans`` - the layer jobs and business queries composed from them.
* ``streaming`` - Structured Streaming variants of ingestion and hourly
  counts.
"""

from triplake.contracts import FLEETS, GREEN, YELLOW, Fleet, fleet

__all__ = ["FLEETS", "GREEN", "YELLOW", "Fleet", "fleet"]
