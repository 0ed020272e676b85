"""Native word splitting shared by the text operators (built-in functions only)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space and U+0009 to U+000D.  Every other character,
# no-break space included, belongs to a word.
WORD = "[^\\x20\\x09-\\x0D]+"
SPACES = "[\\x20\\x09-\\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """The text column, with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def words(text: Column) -> Column:
    """The words of a text, in order; an empty array for a text without words."""
    return F.filter(F.split(text, SPACES), lambda word: word != "")


def word_count(text: Column) -> Column:
    """Number of words, without building them."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once.

    A column used several times inside array lambdas is otherwise computed
    again for each element; a one-element array hands it over as a variable.
    """
    return F.transform(F.array(value), body).getItem(0)


def fold_case(text: Column) -> Column:
    """Lower-case the letters A to Z only, leaving all other characters."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
