"""Reusable DataFrame operators: statistics, ranks, outliers, imputation, features,
power transforms, distribution diagnostics, trends and forecasts."""
