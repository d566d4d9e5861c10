"""Distributed ARIMA and regression models for many series or a single very long series."""
