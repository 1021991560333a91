"""Helpers for quoting, extracting and rewriting column names in SQL expressions."""

from __future__ import annotations

import re
from collections.abc import Container, Iterable

_STRING_LITERAL = re.compile(r"'(?:[^'\\]|\\.)*'" r'|"(?:[^"\\]|\\.)*"')
_DOTTED_NAME = re.compile(r"[A-Za-z_]\w*(?:\.\w+)*")


def quoted(name: str) -> str:
    """Quote a column name as an identifier, so it can contain spaces, dots and brackets."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Escape and quote a Python string as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def qualified_name(table: str, column: str) -> str:
    """Return a SQL expression for the string ``table.column``, null if either part is null."""
    return f"concat({table}, '.', {column})"


def strip_string_literals(expression: str) -> str:
    """Remove string literals, so that their contents are not mistaken for column names."""
    return _STRING_LITERAL.sub("", expression)


def prefix_columns(expression: str, prefix: str, columns: Container[str]) -> str:
    """Prepend ``prefix`` to each identifier whose first component is in ``columns``."""

    def add_prefix(match: re.Match) -> str:
        return prefix + match[0] if match[0].partition(".")[0] in columns else match[0]

    return re.sub(
        f"{_STRING_LITERAL.pattern}|{_DOTTED_NAME.pattern}", add_prefix, expression
    )


def extract_identifiers(expressions: Iterable[str]) -> set[str]:
    """Return every simple or dotted identifier in the expressions.

    The result includes keywords and function names, so callers match it against known columns.
    """
    return {
        name
        for expression in expressions
        for name in _DOTTED_NAME.findall(
            strip_string_literals(expression).replace("`", "")
        )
    }
