"""Predefined queries over a directory of tables. Each is a function taking ``(spark, data_dir)``.

The tables are defined by :class:`stargauge.sources.dataset.Dataset`. Unless documented otherwise, a
query uses all finite ratings, including duplicates. Queries that need to write tables use the
application's scratch directory; call the underlying job to keep those tables.

Each module has a companion ``<module>_sql`` with independent reference implementations in plain
DuckDB SQL, in constants named after the functions. The tests compare the results of the two.
"""
