"""Column expressions. Each returns a ``Column`` built from Spark's built-in functions, so it stays
inside whole-stage code generation and is pushed down where Catalyst can push it."""
from laborpanel.functions.periods import format_period, period_from_file, year_from_two_digits
from laborpanel.functions.text import (
    concat_key,
    map_lookup,
    pad_state_code,
    split_field,
    split_pieces,
    starts_with,
)

__all__ = [
    "concat_key",
    "format_period",
    "map_lookup",
    "pad_state_code",
    "period_from_file",
    "split_field",
    "split_pieces",
    "starts_with",
    "year_from_two_digits",
]
