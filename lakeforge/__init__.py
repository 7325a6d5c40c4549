"""lakeforge: warehouse building blocks on Spark DataFrames.

The package rebuilds three warehouse workloads as Spark jobs:

* a retail star schema (customer, product and calendar dimensions, a sales
  fact and OLAP reports),
* a retail lakehouse (bronze, silver and gold layers, a type 2 customer
  history and a Data Vault), and
* a video-platform warehouse (staging views, core dimensions and facts,
  engagement, content and subscription marts, data tests, CSV loading and
  streaming ingest).

Sub-packages:

``functions``  column expressions (hashing, text cleaning, calendar, rounding)
``operators``  generic DataFrame operators (keys, dedup, lookups, ranking,
               history, vault, quality checks, cascading deletes)
``sources``    readers and writers (tables, CSV, JDBC, layers, partitions)
``plans``      the domain jobs built from the operators
``streaming``  Structured Streaming ingest and incremental aggregates
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
