"""climetrics: daily weather-station and climate-scenario analytics on Spark.

The package turns landed station files, a dataset listing, a geography
reference, zone boundaries and gridded scenario rows into typed observation
tables, zone series at day, month and year grain, territory snapshots,
records, smoothed trends and bias-corrected projections.

Layout:

* ``functions``  column rules (number and date parsing, scenario labels, ...)
* ``sources``    readers and flatteners for every input table
* ``operators``  DataFrame-to-DataFrame building blocks (aggregation, records,
                 snapshots, calibration, trends, quality checks)
* ``plans``      end-to-end jobs over a folder of input tables
* ``streaming``  Structured Streaming versions of the load and the daily series
"""

__version__ = "0.1.0"
