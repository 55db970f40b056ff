"""Batch jobs.

Every job takes a Spark session and a ``source``: a directory of tables, or several directories to
search in order. A job that writes also takes a ``target`` directory, where it commits a new
version. That version can be the source of the next job. Each job returns its main result as a
DataFrame.

Each ``<name>_sql`` module contains DuckDB reference queries for the jobs in ``<name>``. The tests
compare the job output against these queries.
"""
