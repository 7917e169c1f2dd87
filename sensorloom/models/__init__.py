"""Component behaviour models: baselines, trends, forecasts, clustering and classification."""
