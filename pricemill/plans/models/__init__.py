"""Jobs that train models on the catalog. Predictions are out-of-sample to avoid target leakage."""
