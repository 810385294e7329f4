"""DataFrame transformations. Operators do not read input paths or publish tables."""
