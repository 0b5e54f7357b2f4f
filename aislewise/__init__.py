"""Aislewise: a Spark pipeline for building and analysing a catalog of scraped best sellers."""

__version__ = "0.1.0"
