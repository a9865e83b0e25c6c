"""Column expressions, all built from Spark SQL functions.

An argument of type `str` is a column name or any other SQL expression.
"""
