"""panelcast: daily station weather to county-by-season yield panels and forecasts, on Spark.

Layout:

* ``sources``   - explicit-schema readers for the raw tables, landed CSV downloads and sinks.
* ``functions`` - Column builders (geometry, calendar, text parsing) that stay inside the JVM.
* ``operators`` - DataFrame -> DataFrame steps and ``pyspark.ml`` estimators.
* ``plans``     - whole jobs wired from operators; each takes ``(spark, base_dir)``.
* ``streaming`` - Structured Streaming jobs that keep the current observations and weekly
  statistics up to date as records arrive, late ones included.
"""

__version__ = "0.1.0"
