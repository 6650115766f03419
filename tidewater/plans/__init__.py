"""Ready-made jobs over the named Parquet tables of one folder.

Every job is ``job(spark, folder) -> DataFrame``; jobs that write take a
fresh folder under the session's ``spark.checkpoint.dir`` and return what
they committed, read back.

* ``event_streams``, ``stream_jobs``: streaming jobs over the landed log
* ``event_reports``: batch reports over the ``events`` topic
* ``log_jobs``, ``avro_jobs``: keyed-log maintenance and framed Avro messages
* ``retail``, ``sales_models``: staged retail CSV loads, reports and models
* ``access``: web-server access-log parsing, reports and the IP model
* ``profiles``: change capture and DML over the profile table
* ``posts``: text jobs over user posts and the document classifier
* ``filings``, ``prices``: semi-structured filings and price analytics
* ``vectors``: vector similarity, nearest neighbours and clustering
* ``table_jobs``: table layout, catalog tables and upkeep
* ``warehouse``: order, line-item and customer reports

Several modules also hold DuckDB reference SQL constants (``*_SQL``) stating
what a job returns, used by the tests.
"""
