"""Predefined queries that run each job against a folder of input tables.

Each function takes a SparkSession and the input folder, and returns a DataFrame. Jobs write only to a
scratch folder and never modify their input. The ``*_sql`` modules compute the same results in DuckDB SQL,
as an independent check.
"""
