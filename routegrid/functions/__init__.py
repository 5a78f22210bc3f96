"""Column expressions: grid binning, text renderings, computing a column once per row."""
