"""Plain-text reports, rendered from small subsets of the published results."""
