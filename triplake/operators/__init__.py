"""DataFrame-to-DataFrame steps of the trip lake.

* ``conform`` - contracts, renames, lineage stamps and unions.
* ``rules`` - the six row rules and the profiling trial variant.
* ``fences`` - per-group percentile bounds and the outlier filter.
* ``marts`` - gold measures.
* ``profiling`` - data-quality reports over landing trips.
* ``quality`` - rule rejections, quarantine and scorecards.
"""
