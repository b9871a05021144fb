"""Text helpers: white space, seller folders, keys and return reasons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the feeds use it: space, tab, line feed, vertical tab, form
# feed, carriage return, and the no-break space (U+00A0) that spreadsheet
# exports put around values.
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r\x{00A0}]"

# Seller folder inside a landing path: landing/<feed>/seller=<id>/<file>.
SELLER_PATTERN = r"seller=([^/]*)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space, no-break spaces included."""
    return F.regexp_replace(
        _col(c), rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z", ""
    )


def is_blank(c: Column | str) -> Column:
    """True when the value is null, empty or only white space."""
    c = _col(c)
    return c.isNull() | c.rlike(rf"^{WHITESPACE_CLASS}*\z")


def seller_from_path(path: Column | str) -> Column:
    """The text between ``seller=`` and the next ``/``; null when absent."""
    path = _col(path)
    return F.when(
        F.instr(path, "seller=") > 0, F.regexp_extract(path, SELLER_PATTERN, 1)
    )


def normalise_key(c: Column | str) -> Column:
    """Order key as a person would read it: trimmed and upper-cased."""
    return F.upper(trim_whitespace(c))


def reason_label(c: Column | str) -> Column:
    """Return reason folded for grouping.

    Surrounding white space is removed, inner runs become one space and the
    text is lower-cased; null or empty gives ``unknown``.
    """
    folded = F.lower(
        F.regexp_replace(trim_whitespace(c), rf"{WHITESPACE_CLASS}+", " ")
    )
    return F.when(folded.isNull() | (folded == ""), F.lit("unknown")).otherwise(
        folded
    )
