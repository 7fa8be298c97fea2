"""vireo: regression analytics on large tables, written as Spark DataFrame jobs.

The library cleans daily temperature readings and house sales, derives
calendar, polynomial and nearest-neighbour features, computes grouped
statistics, makes exact and reproducible splits and samples, fits linear and
polynomial least-squares models with a distributed QR, and evaluates them.

Subpackages:
    sources    declared schemas, readers and table writers
    functions  column expressions (calendar, hashing, polynomial bases)
    operators  DataFrame -> DataFrame building blocks
    plans      end-to-end jobs over the readings, sales and listings tables
    streaming  Structured Streaming jobs and idempotent table merges
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
