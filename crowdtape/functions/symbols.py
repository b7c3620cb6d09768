"""Column expressions for normalizing, validating and encoding exchange symbols."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    conv,
    lit,
    regexp_extract,
    regexp_replace,
    upper,
)

from crowdtape.functions.text import WHITE_SPACE, or_empty


def root_symbol(symbol: Column | str) -> Column:
    """Normalize a directory symbol: trim it, convert it to uppercase and drop any class or warrant suffix."""
    stripped = regexp_replace(
        or_empty(symbol), rf"\A[{WHITE_SPACE}]+|[{WHITE_SPACE}]+\z", ""
    )
    return regexp_extract(upper(stripped), r"\A[^./-]*", 0)


def has_symbol_shape(symbol: Column) -> Column:
    """Check whether a symbol consists of one to five Unicode letters."""
    return symbol.rlike(r"\A\p{L}{1,5}\z")


def no_flag_set(*flags: Column | str) -> Column:
    """Check that none of a directory row's yes/no flags is exactly `Y` or `y`."""
    return ~arrays_overlap(array(*map(or_empty, flags)), lit(["Y", "y"]))


def ticker_id(ticker: Column | str) -> Column:
    """Derive a ticker's id by parsing it as a base-36 number, so the id is stable and unique without a lookup."""
    return conv(ticker, 36, 10).cast("long")


def ticker_from_id(identifier: Column) -> Column:
    """Decode a ticker id back to its ticker."""
    return conv(identifier.cast("string"), 10, 36)
