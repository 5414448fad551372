"""Report and job entry points, each taking a SparkSession and a table source, such as a directory.

A plan reads the tables it needs, applies an operator with the shop's default parameters, sorts the
result for display and casts monetary columns to double. Plans that write data take an ``output``
directory, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
