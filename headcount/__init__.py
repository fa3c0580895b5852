"""headcount: occupancy analytics on Spark.

Head counts of people in the places (rooms) of sites, sampled on a weekly opening-hours grid,
are cleaned and summarised as DataFrame-to-DataFrame operators built from Spark's own
functions.  The layout:

* ``functions``  -- column expressions: calendar fields, labels, seasons, rounding, payload parsing.
* ``sources``    -- tables, weekly log lines, API snapshots, readers and writers.
* ``operators``  -- cleaning, profiles, trends, comparisons, gap filling, reshaping, quality.
* ``plans``      -- jobs of the form ``job(spark, tables_dir, **parameters) -> DataFrame``.
* ``streaming``  -- Structured Streaming ingestion and live views.
"""

__all__ = ["config"]
