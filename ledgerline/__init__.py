"""ledgerline: retail transaction analytics on Spark.

Ingests nested transaction JSON and message feeds, lands them in a partitioned
Parquet lake and a session catalog, answers revenue, promotion, trend and top-N
questions, keeps event-time aggregates over streams, and turns rows and
summaries into documents that are chunked, embedded and searched by cosine
similarity.  Every operator is a function from DataFrames to a DataFrame; I/O
lives at the edges (``sources``, ``sinks``) and whole jobs in ``plans`` and
``streaming``.
"""

__all__ = ["schemas", "session"]
