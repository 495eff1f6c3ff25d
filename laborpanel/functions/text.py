"""Text expressions: area-title splitting, code keys and state-code padding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from laborpanel.functions.util import as_col


def _literal_pattern(sep: str) -> str:
    # ``split`` takes a Java regular expression; quote the separator so it matches literally.
    return "\\Q" + sep + "\\E"


def split_pieces(title, sep: str = ", ") -> Column:
    """All pieces of ``title`` split on the exact separator; NULL for a NULL title.

    Trailing empty pieces are kept, so ``'X, '`` gives ``['X', '']``.
    """
    return F.split(as_col(title), _literal_pattern(sep), -1)


def split_field(title, index: int, sep: str = ", ") -> Column:
    """Piece ``index`` (0-based) of ``title`` split on ``sep``; NULL when there are fewer pieces.

    ``get`` is used rather than ``getItem`` because under ANSI mode an out-of-range ``getItem``
    raises, while a title without the separator must simply give a NULL state.
    """
    return F.get(split_pieces(title, sep), index)


def concat_key(*cols) -> Column:
    """Codes joined with no separator or padding; NULL when any part is NULL (like ``fips``)."""
    return F.concat(*[as_col(c) for c in cols])


def pad_state_code(code) -> Column:
    """A state code padded on the left with '0' to two characters; longer codes are kept whole.

    ``lpad`` would truncate longer input, so only shorter codes are padded. NULL stays NULL.
    """
    c = as_col(code)
    return F.when(F.length(c) < 2, F.lpad(c, 2, "0")).otherwise(c)


def starts_with(code, prefix: str) -> Column:
    """True when ``code`` starts with ``prefix`` (case-sensitive); NULL for a NULL code."""
    return as_col(code).startswith(prefix)


def map_lookup(c, mapping: dict[str, str]) -> Column:
    """The value ``mapping`` holds for ``c``; NULL for an unknown or NULL key. Exact match.

    For a caller's small literal map. Spark folds the literal map into one constant. A lookup
    kept in a table is joined instead (see ``plans.enrich.with_state_full``).
    """
    pairs = [F.lit(x) for kv in sorted(mapping.items()) for x in kv]
    return F.try_element_at(F.create_map(*pairs), as_col(c))
