"""Data quality checks for the stored catalog and the upstream crawl."""
