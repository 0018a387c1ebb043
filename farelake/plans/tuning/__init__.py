"""Skew analysis, storage layout and join benchmarks, and synthetic data for load tests."""
