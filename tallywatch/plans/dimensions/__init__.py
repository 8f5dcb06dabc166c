"""Detectors for measures and dimensions other than transaction counts per order."""
