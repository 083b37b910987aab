"""tourlake: ingest and reporting for a tourism marketplace, on Apache Spark.

Queue envelopes (JSON bodies about providers, services, tourists, bookings,
searches and interests) are decoded, normalised and merged into six
current-state tables with ordered partial upserts; reports are DataFrames
computed from those tables.
"""

__all__ = ["schemas"]
