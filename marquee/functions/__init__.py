"""Column expressions: id trimming, raw-field splitting, number parsing, cast JSON."""
