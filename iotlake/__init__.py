"""iotlake: IoT telemetry ingestion and analytics on Spark DataFrames.

Device envelopes, binary card-reader frames, database change events and order
files are decoded, archived by day and aggregated with the same column
operators in batch jobs and Structured Streaming queries.
"""

__version__ = "0.1.0"
