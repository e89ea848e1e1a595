"""Structured Streaming variants of ingestion and hourly counts.

* ``ingest`` - landing files appended to bronze as they arrive, exactly
  once across stops and restarts (file sink with a commit log).
* ``hourly`` - running trips and revenue per fleet, dropoff month and hour
  over rule-passing rows of both fleets.
* ``jobs`` - both run to completion over a landing folder.
"""
