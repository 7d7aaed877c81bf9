"""Streams that keep tables up to date between hourly runs.

Some rows arrive days late, and an event-time watermark would drop them. All but one of these streams therefore back
their state store with tables and process rows regardless of lateness. Spark retries interrupted batches, so every sink
is idempotent.
"""
