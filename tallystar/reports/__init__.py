"""Built-in reports. Each is a function that takes ``(spark, source)`` and returns a DataFrame.

``source`` is a directory of Parquet tables or a ``Tables`` object. Most modules have a matching
``*_sql`` module with a reference implementation in DuckDB SQL, written by hand rather than
generated from the models. The tests compare the results of the two.
"""
