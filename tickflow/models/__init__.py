"""Forecasting, clustering and volatility models fitted on archived data."""
