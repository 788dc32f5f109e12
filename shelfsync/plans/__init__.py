"""Plans that bind the generic operators to the catalog, index, history and request tables."""
