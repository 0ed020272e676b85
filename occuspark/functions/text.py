"""Text parsing helpers shared by the rules; all are built-in column expressions."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHOLE_INTEGER = r"^[+-]?[0-9]+$"

# Characters with the Unicode property White_Space.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def whole_integer(col: Column) -> Column:
    """The value as BIGINT when it is a whole integer after trimming spaces, else NULL.

    NULL, '', '1.5', 'abc' and '12 34' give NULL; ' 123 ' gives 123.  Values
    beyond the BIGINT range give NULL instead of failing the job.
    """
    trimmed = F.trim(col)
    return F.when(trimmed.rlike(WHOLE_INTEGER), trimmed.try_cast("bigint"))


def id_text(col: Column) -> Column:
    """A BIGINT source id as its decimal text, the form the ledger stores."""
    return col.cast("string")


def observer_tokens(col: Column) -> Column:
    """Split an '&'-joined observer list into its raw tokens.

    NULL and '' give an empty array (no observers); a trailing '&' gives a
    trailing empty token so it can be reported.
    """
    return F.when(col.isNull() | (col == F.lit("")), F.array().cast("array<string>")) \
        .otherwise(F.split(col, "&", -1))


def normalised_surname(nom: Column) -> Column:
    """Surname without surrounding spaces, upper-cased (tabs and accents stay)."""
    return F.upper(F.trim(nom))


def normalised_given_name(prenom: Column) -> Column:
    """Given name without surrounding spaces, case kept."""
    return F.trim(prenom)


def identity(surname: Column, given_name: Column) -> Column:
    """'SURNAME Given name', a NULL part counting as '', outer spaces removed."""
    return F.trim(F.concat_ws(" ", F.coalesce(surname, F.lit("")), F.coalesce(given_name, F.lit(""))))


def collapse_spaces_lower(col: Column) -> Column:
    """Name key for fuzzy matching: trimmed white space, runs collapsed, lower case."""
    return F.lower(F.regexp_replace(F.regexp_replace(col, r"^\s+|\s+$", ""), r"\s+", " "))


def outer_trim_upper(col: Column) -> Column:
    """Upper case without outer white space of any kind; NULL when nothing is left."""
    trimmed = F.regexp_replace(F.upper(col), f"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$", "")
    return F.when(trimmed != "", trimmed)


def plain_name(text: str) -> str:
    """A name in upper case, without accents, its words one space apart."""
    letters = "".join(c for c in unicodedata.normalize("NFD", text.upper()) if unicodedata.category(c) != "Mn")
    return re.sub(f"[{WHITE_SPACE}]+", " ", letters).strip(" ")


@F.pandas_udf(T.StringType())
def plain_names(names: pd.Series) -> pd.Series:
    """``plain_name`` of a column, as Spark has no Unicode decomposition; NULL when nothing is left."""
    return names.map(lambda name: plain_name(name) or None, na_action="ignore")
