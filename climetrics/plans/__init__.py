"""End-to-end jobs over a folder of input tables.

Every public job takes ``(spark, data_dir)``: ``data_dir`` holds the input
tables (``station_days``, ``resource_pages``, ``departments``,
``projection_rows``, ``boundaries``, ``stored_files``) as Parquet. Jobs that
store a table write it below the shared folder of ``spark.checkpoint.dir``
unless given a target, and return what they stored, read back.
"""
