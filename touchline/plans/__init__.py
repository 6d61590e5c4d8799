"""Batch jobs, organized by domain.

A job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write also take an
``output_dir``. Each job is defined alongside its DataFrame transformations and, where the result
can be expressed in SQL, a DuckDB ``.sql`` reference query that the tests compare it against.
"""
