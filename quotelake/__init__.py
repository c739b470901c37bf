"""quotelake: a Spark-native pipeline for government-bond quote files.

Landed quote files are parsed into an append-only bronze table, cleaned into
silver and aggregated into a daily gold table; bronze and gold are exported
as schemaless JSON records to topics and from there to a JSON-lines lake.
Every step is a DataFrame transformation, so the same code runs as a batch
job or inside a Structured Streaming micro-batch.
"""

__all__ = ["schemas"]
