"""Layer jobs and business queries composed from the operators.

* ``cleaning`` - landing to silver as a lazy plan (rules, bounds, fences).
* ``layers`` - the bronze, silver and gold loads that write the lake.
* ``answers`` - the business questions over detail rows or marts.
* ``runs`` - run-request planning and the backfill entry point.
* ``jobs`` - ready-made jobs over a landing folder, one per report.
"""
