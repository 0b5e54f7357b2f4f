"""DataFrame building blocks: extraction, cleaning, merging, ranking, quantiles and graphs."""
