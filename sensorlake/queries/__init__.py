"""Jobs and reports, each a function of `(spark, data_dir)` over one capture of fleet data.

`data_dir` contains the Parquet tables listed in `capture.TABLES`. Each job writes to a new
directory under `spark.checkpoint.dir` and returns the output read back from it. The `*_sql`
modules define equivalent queries in DuckDB SQL, and the tests compare the results.
"""
