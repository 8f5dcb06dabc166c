"""Anomaly detectors that score an order's daily counts against alternative baselines."""
