"""The semantic layer: declarative facts, joins and fields, and the DataFrames built from them."""
