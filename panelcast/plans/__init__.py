"""Whole jobs. Each public function takes ``(spark, base)``, where ``base`` is the folder holding
the raw tables, and returns a DataFrame; jobs that publish tables write them under the session's
shared work folder first and return what they wrote."""
