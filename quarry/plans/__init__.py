"""Whole jobs over a data folder: each public function takes ``(spark, data_dir)``.

``data_dir`` holds the tables by name (``post_feed.parquet``,
``activity_summary.parquet``, ``fragments.parquet``, ``subscriptions.parquet``,
``sub_locations.parquet``) and may be local, HDFS or an object store.
"""
