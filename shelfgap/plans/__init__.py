"""Batch pipelines, organised by subject area.

In each package, `jobs` handles I/O and the other modules contain DataFrame transformations.
Job functions take `(spark, data_dir)` and return a DataFrame. Jobs that write output also take
`out_dir`, which defaults to a temporary directory on shared storage.
"""
