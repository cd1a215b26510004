"""Predefined queries. Each takes a SparkSession and a folder containing the standard tables.

The tables are ``lounge_entries``, ``kiosk_entries``, ``pass_visits``, ``reader_visits``, ``sheet_visits``,
``entry_corrections`` and ``pair_reviews``, each stored as ``NAME.parquet``. Queries that write output use a new folder
under ``spark.checkpoint.dir`` and return the data read back from it. ``sql/`` holds DuckDB SQL reference
implementations of the exact queries, and the tests compare the two.
"""
