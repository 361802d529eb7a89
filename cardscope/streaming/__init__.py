"""Structured Streaming jobs that keep marts and monitoring tables up to date.

Rows can arrive months late and must not be dropped, so no job uses a watermark. Small aggregates use
Spark's state store. State that grows with customers or operations is persisted in columnar tables,
which are pruned by month or key and updated with batches pre-aggregated by key.
"""
