"""spokewise: bike-share loading, table updates and analytics as Spark jobs.

The package turns raw trip, rider, wallet, rental and campus workbook data into keyed
tables and reports. Everything is expressed with the DataFrame API so Catalyst can push
filters into the Parquet scan, prune columns and pick join strategies; Python only runs
where a job needs per-partition logic that built-in expressions cannot state.

Subpackages:

* ``functions``  column expressions (time parsing, durations, tariffs, text and money)
* ``operators``  reusable DataFrame operators (first row per key, table updates,
  ordered scans that survive hot keys, graph algorithms, sketches)
* ``sources``    readers and writers (Parquet tables, delimited lines, workbook cells,
  JDBC, committed table folders)
* ``plans``      the bike-share and campus queries, each as a DataFrame function plus a
  ``(spark, data_dir)`` job
* ``streaming``  Structured Streaming versions of the loading and charging jobs
"""

__version__ = "0.1.0"
