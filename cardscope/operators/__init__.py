"""Reusable DataFrame operators for building the marts, reports and analyses."""
