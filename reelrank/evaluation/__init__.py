"""Offline evaluation: ranking metrics, reports, significance tests, parameter grids and cross-validation."""
