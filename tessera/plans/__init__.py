"""Ready-to-run jobs over a folder of raw tables.

Each job is a function ``(spark, data_dir) -> DataFrame``.  Jobs that publish
snapshots, exports or quarantined rows write them to a new folder under the
cluster's shared checkpoint folder.  Where a result can be stated in SQL, a
module constant ending in ``_SQL`` gives it over views named after the raw
tables; the test suite compares both."""
