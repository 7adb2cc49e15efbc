"""DataFrame -> DataFrame steps and pyspark.ml estimators."""
