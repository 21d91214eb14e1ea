"""Named queries over a directory of input tables, each a function of ``(spark, data_dir)``.

A query that wraps a job runs it end to end, including writes, against a temporary location in the
scratch directory and returns the stored output. The input directory is never modified.

Each query module has a ``_sql`` counterpart with reference implementations in plain SQL, written
for clarity rather than performance. The tests compare the results of the two.
"""
