"""Jobs and reports exposed as functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the input tables defined in ``sources.tables``. Jobs that write output use a new
folder under ``spark.checkpoint.dir`` and return the output read back from there.

Each module has a companion ``*_sql`` module with equivalent DuckDB SQL queries, written
independently of the Spark code. The tests compare their results.
"""
