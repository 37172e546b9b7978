"""Batch jobs, grouped by domain.

Most jobs have two parts: a DataFrame transformation that holds the logic, and a
``run_<job>(spark, data_dir)`` function that reads the input tables and writes any persisted output.
A ``<job>.sql`` file next to the code gives the equivalent query in plain DuckDB SQL.
"""
