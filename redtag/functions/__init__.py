"""Builders for scalar Spark SQL expressions.

These functions take and return SQL expression strings for use in ``selectExpr``, ``where``
or ``pyspark.sql.functions.expr``. Strings are composed in Python, so a projection over forty features
needs forty JVM calls instead of thousands, and everything still runs as native Spark expressions.
"""
