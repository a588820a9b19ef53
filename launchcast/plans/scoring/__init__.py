"""Forecasts and funding verdicts for planned and announced games."""
