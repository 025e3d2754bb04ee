"""quarry: forum clustering, time-use cohorts and keyed text reductions as Spark jobs.

Every public function takes and returns DataFrames (or takes a session and a
folder of tables), so jobs compose with ``DataFrame.transform`` and stay inside
Catalyst: filters reach the Parquet scans, aggregations run partially before
each shuffle and no row-at-a-time Python runs in the hot paths.

Sub-packages:

* ``quarry.sources``   – reading the posting feed, the survey, CSV files and tables.
* ``quarry.functions`` – column expressions (parsing, labels, rounding, report lines).
* ``quarry.operators`` – DataFrame operators (threads, statistics, sampling, k-means,
  cohorts, keyed reductions, feed audits, subscriptions, checks).
* ``quarry.plans``     – whole jobs over a folder of tables, one function per job.
* ``quarry.streaming`` – Structured Streaming jobs over the feed and survey files.
"""

__version__ = "0.1.0"
