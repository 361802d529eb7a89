"""Batch jobs that publish the marts, the report and extracts."""
