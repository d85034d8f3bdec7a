"""Batch jobs and queries.

Functions taking ``(spark, data_dir)`` are end-to-end queries over the input tables in ``data_dir``. Each
package's ``sql`` module provides equivalent DuckDB queries as a reference for tests and audits.
"""
