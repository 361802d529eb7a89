"""Segmentation, scoring and forecasting models trained on portfolio data."""
