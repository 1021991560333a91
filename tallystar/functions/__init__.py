"""Spark SQL expression builders.

They take and return SQL strings, so models can be declared at import time, before a SparkSession
exists.
"""
