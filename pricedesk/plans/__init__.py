"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write output also take ``out_dir``, which defaults to a new directory under the cluster's shared
directory. The ``.sql`` file next to a job contains the equivalent query in plain DuckDB SQL.
"""
