"""Entry points for all jobs and reports. Each takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` contains the input tables listed in `reelrank.sources.tables`. Jobs that write output
create a store in the session's shared directory and return the stored data. Each module has a
companion `_sql` module with equivalent DuckDB queries where possible; the tests compare the two.
"""
