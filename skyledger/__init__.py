"""skyledger: a PySpark library for warehousing and analysing sighting reports.

The library loads a staging feed of timestamped, geolocated reports into a star
schema, checks its integrity, and runs regional, duration, calendar, text,
clustering and association-rule analyses over it.  Every operation is a
DataFrame transformation, so Catalyst plans it and Spark distributes it.

Sub-packages:

* ``sources``    -- reading staging tables and delivered CSV files, writing and
                    opening the warehouse.
* ``functions``  -- column expressions (calendar buckets, text cleaning, rounding).
* ``operators``  -- reusable table operators (surrogate keys, checked joins,
                    per-group top-k, itemset mining, k-means).
* ``plans``      -- the analyses themselves, each a function of DataFrames.
* ``streaming``  -- Structured Streaming versions of the ingest and running reports.
* ``jobs``       -- ready-made jobs taking ``(spark, data_dir)``.
"""

__all__ = ["functions", "jobs", "operators", "plans", "sources", "streaming"]
