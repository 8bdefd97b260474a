"""Scalar SQL expression helpers.

Every function takes and returns Spark SQL expression strings. Strings need no session, so table
declarations can use them at import time, and they work in `selectExpr`, `where` and `spark.sql`.
"""
