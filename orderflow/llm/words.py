"""Splitting text into words with Spark's own functions.

A word is a maximal run of characters other than the ASCII white space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

ASCII_SPACE = " \t\n\x0b\x0c\r"
SPACE_CLASS = r"[\x20\x09-\x0D]"


def text_or_empty(text: Column) -> Column:
    """The text, with null read as an empty text."""
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null."""
    return F.array_remove(F.split(text_or_empty(text), SPACE_CLASS + "+"), "")


def without_space(text: Column) -> Column:
    """``text`` without its ASCII white space."""
    return F.translate(text_or_empty(text), ASCII_SPACE, "")
