"""Column expressions shared by the operators."""

from powerlens.functions.columns import (
    clip,
    direction_of,
    ladder,
    num,
    pct,
    safe_div,
    state_of,
)

__all__ = ["clip", "direction_of", "ladder", "num", "pct", "safe_div", "state_of"]
