"""SQL expressions for list prices and costs.

A ``decimal(19,6)`` quantity times a ``decimal(18,6)`` price fits ``decimal(38,12)`` exactly, so
costs are never rounded.
"""

from __future__ import annotations


def list_price(pricing: str) -> str:
    """Return the effective price from a ``pricing`` struct, falling back to the base price."""
    return f"coalesce({pricing}.effective_list.default, {pricing}.default)"


def list_cost(quantity: str, price: str) -> str:
    """Return the cost of a usage record, which is null if the price or quantity is null."""
    return f"{quantity} * {price}"
