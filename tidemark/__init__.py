"""tidemark: change-data-capture on Spark.

Turns an at-least-once log of inserts, updates and deletes into current-state tables with
sticky soft deletes, a deduplicated history, point-in-time snapshots and keyed dimensions,
with data checks and row-count audits. Every operator is an ordinary DataFrame function, so
a full rebuild, an incremental load and a Structured Streaming run share one definition.
"""

__version__ = "0.1.0"
