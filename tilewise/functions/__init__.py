"""Builders for row-level Spark SQL expressions.

Each function takes SQL expression strings (usually column names) and returns one. The result can be used in
``selectExpr``, ``where`` and SQL function bodies, and is evaluated entirely in the JVM.
"""
