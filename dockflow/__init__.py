"""dockflow: bike-share station availability analytics on Apache Spark.

The package turns landed feed snapshots into a cleaned station list and an
availability history, keeps network and per-station rollups current in batch
and with Structured Streaming, serves the dashboard's data sets, and builds
time-offset training tables for linear forecasting models with stepwise
selection and residual diagnostics.

Layout:

* ``functions``  column expressions (text cleaning, clocks, measures)
* ``sources``    table readers, CSV interchange and the versioned table store
* ``operators``  DataFrame-to-DataFrame building blocks
* ``plans``      end-to-end jobs taking ``(spark, data_dir)``
* ``streaming``  Structured Streaming versions of the ingestion and rollups
"""

__version__ = "0.1.0"
