"""Structured Streaming jobs over the transactions topic and the landing zone.

Every job takes a streaming DataFrame (from ``sources.topic`` or
``sources.json_files``), an output location and one checkpoint location per
query, and returns the started ``StreamingQuery``.  Sinks are either Spark's
file sink (exactly once through its metadata log) or ``foreachBatch`` writes
that replace one folder per batch id, so a replayed batch overwrites itself.
"""
