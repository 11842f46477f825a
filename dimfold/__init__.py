"""dimfold: warehouse data modelling on Spark.

Cumulative dimensions, type-2 slowly changing dimensions, activity date lists,
monthly reduced facts, keyed upserts on Parquet tables, broadcast and bucketed
joins, leaderboards and on-disk layout measurement, all expressed with the
DataFrame API so Catalyst plans them.

Layout:

* ``functions``  Column -> Column helpers (classes, date encodings, arrays).
* ``operators``  DataFrame -> DataFrame building blocks with keys as arguments.
* ``sources``    declared input schemas, versioned table store, CSV and bucketed IO.
* ``plans``      the modelling jobs over the nine input tables, one function per query.
* ``streaming``  Structured Streaming jobs that keep the cumulative tables current.
"""

__version__ = "0.1.0"
