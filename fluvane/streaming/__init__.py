"""Streaming jobs that refresh tables incrementally.

No job drops late data, and results do not depend on arrival order, batch sizes or restarts.
For low-cardinality keys, Spark's state store holds the running aggregates. Where keys grow with
the data, state could never be evicted, so the target table serves as the state and each
micro-batch reads only the daily or weekly partitions it affects.
"""
