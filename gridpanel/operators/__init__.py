"""Reusable DataFrame operators: key reduction, quality rules, time series, statistics, ranking, policies."""
