"""Batch jobs: each reads its input, applies the operators and publishes its tables."""
