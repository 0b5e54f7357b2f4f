"""Models fitted to the catalog: robust trends, missing-value imputation and company clustering."""
