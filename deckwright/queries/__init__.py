"""Entry points: every job and report as a function of `(spark, data_dir)`.

`data_dir` is the source table directory, or a list of directories to search in order. Entry points
that write take `warehouse`, the output root, and loads also take `cloud`, the root of the second
destination. Both default to a new directory under `spark.checkpoint.dir`.
"""
