"""Forecasting: feature engineering, wait time and bed demand forecasts, and surge prediction."""
