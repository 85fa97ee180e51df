"""Operators: functions from DataFrames to a DataFrame, all built from Spark built-ins."""
