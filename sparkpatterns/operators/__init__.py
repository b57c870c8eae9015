"""Reusable DataFrame operators.

Every operator takes DataFrames, column names and parameters and returns a lazy DataFrame
built from Spark's own expressions. None collects data to the driver or runs Python per row.
"""
