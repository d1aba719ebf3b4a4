"""DataFrame-to-DataFrame transformations. They take no file paths and are robust to key skew."""
