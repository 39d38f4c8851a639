"""Jobs that read their input tables from a data directory and return a DataFrame.

Jobs that also write output take ``out_dir``. Rerunning with the same directory overwrites or
reuses the existing output; if omitted, the job uses a new directory under ``spark.checkpoint.dir``.

The ``*_sql`` modules contain equivalent DuckDB queries, used as reference implementations in tests.
"""
