"""Analytics over the catalog and its source listings."""
