"""Sketches and samples for answering queries without rescanning the source tables."""
