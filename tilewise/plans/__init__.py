"""Predefined queries. Each takes a SparkSession and the raw table directory, and returns a DataFrame.

They call the operators, jobs and models with fixed parameters and serve as usage examples.
Malformed rows are skipped unless a query states otherwise. File and streaming queries first stage their
input tables, unchanged, in the required format in a scratch directory on shared storage.

Each ``<module>_sql`` companion provides equivalent DuckDB SQL, used as a reference in the tests.
"""
