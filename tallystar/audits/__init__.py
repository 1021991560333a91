"""Audit jobs that check key uniqueness and whether joins preserve a fact table's grain."""
