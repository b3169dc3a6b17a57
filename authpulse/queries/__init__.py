"""Predefined queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that publish tables write to a scratch warehouse and read the result back. To publish to persistent
storage, call the underlying job in ``authpulse.plans``.
"""
