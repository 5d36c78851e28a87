"""Column-expression helpers (labels, prices, periods, tokens, correlations)."""
