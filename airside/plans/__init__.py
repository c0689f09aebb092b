"""Batch jobs.

Each job takes a SparkSession and the directory containing the input tables, and returns a DataFrame.
Jobs that publish files also take an ``output`` location. It defaults to the application's
scratch directory, which is deleted when the application exits.
"""
