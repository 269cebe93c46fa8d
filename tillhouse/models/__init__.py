"""Forecasting, clustering and prediction models trained on the warehouse tables."""
