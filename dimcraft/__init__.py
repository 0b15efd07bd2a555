"""dimcraft: dimensional and fact modeling jobs on Spark DataFrames.

The package turns raw tables into cumulative snapshots with nested history,
type-2 slowly changing dimensions, deduplicated fact tables, per-user activity
date lists and a property graph, and checks keys and value domains on the way.

Layout:

- ``functions``: column expressions (bands, clock text, marker flags, time parsing).
- ``operators``: DataFrame-in, DataFrame-out building blocks.
- ``sources``: declared input schemas, readers and partitioned table storage.
- ``plans``: the jobs, one function per query, taking ``(spark, source_dir)``.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
