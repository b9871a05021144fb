"""Column expressions shared by the jobs.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation and behaves the
same with ANSI mode on or off.
"""

from orderflow.functions.dates import (
    date_format_class,
    is_strict_date,
    strict_date,
    utc_date,
    utc_seconds_between,
)
from orderflow.functions.text import (
    WHITESPACE_CLASS,
    is_blank,
    normalise_key,
    reason_label,
    seller_from_path,
)

__all__ = [
    "WHITESPACE_CLASS",
    "date_format_class",
    "is_blank",
    "is_strict_date",
    "normalise_key",
    "reason_label",
    "seller_from_path",
    "strict_date",
    "utc_date",
    "utc_seconds_between",
]
