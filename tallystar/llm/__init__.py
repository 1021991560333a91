"""Text preprocessing for language model training: filtering, deduplication, mixing and packing.

Operators take DataFrames and read only their documented columns. Any other column, regardless of
its name, is either ignored or passed through unchanged. ``doc_id`` is an integer. Intermediate
results are written to the shared directory set in ``spark.checkpoint.dir``. The rest of the library
does not depend on this package.
"""
