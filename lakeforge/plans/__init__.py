"""Domain jobs: the retail star, the retail lakehouse and the media warehouse.

Every job comes in two forms: a DataFrame function that takes its inputs
as DataFrames, and a ``(spark, root)`` entry point that reads the source
tables under ``root`` and calls it.
"""
