"""kraal: a Spark-native warehouse for park anti-poaching records.

The package turns operational extracts (a load list, dimension snapshots and
landed fact batches) into a star schema with quarantine flags and type 2
history, and builds the reporting marts on top of it. Everything runs as
DataFrame / Spark SQL jobs so the same code scales from a laptop to a cluster.

Sub-packages:
    sources    - reading raw tables, landing JSON lines, archive planning, bronze
    functions  - column expressions (typing, flags, labels, JSON encoding)
    operators  - DataFrame -> DataFrame building blocks (current rows, SCD2, marts)
    plans      - jobs of (spark, root) that read the raw tables and run an operator
    streaming  - Structured Streaming ingest and stateful jobs
"""

__all__ = ["session", "specs"]
