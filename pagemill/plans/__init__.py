"""Predefined plans that run the jobs and reports against a directory of standard tables.

Every public function takes `(spark, data_dir)` and returns a DataFrame. Input tables are
read-only; jobs write to a new working directory under `spark.checkpoint.dir`. Each `*_sql`
module contains reference queries for the matching plan module, which the tests run in DuckDB.
"""
