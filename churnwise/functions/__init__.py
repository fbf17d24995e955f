"""Column expressions shared by the operators. All run inside the JVM."""

from churnwise.functions.columns import (
    DEFAULT_AS_OF,
    as_of_literal,
    clamp,
    days_between,
    flag,
    parse_strict_timestamp,
    safe_ratio,
)

__all__ = [
    "DEFAULT_AS_OF",
    "as_of_literal",
    "clamp",
    "days_between",
    "flag",
    "parse_strict_timestamp",
    "safe_ratio",
]
