"""Readers for portfolio tables and parsers for raw exports and messages."""
