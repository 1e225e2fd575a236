"""Parsing of comma-separated id lists, the legacy concatenated form of multi-valued fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed list: one or more optionally signed decimal integers joined by commas, no spaces.
_LIST_PATTERN = r"^-?[0-9]+(,-?[0-9]+)*$"
_TOKEN_PATTERN = r"^-?[0-9]+$"


def id_list_text(ids: Column) -> Column:
    """Comma-joined decimal text of an array of ids; NULL for a NULL array."""
    return F.array_join(F.transform(ids, lambda x: x.cast("string")), ",")


def parse_id_list(text: Column) -> Column:
    """Array of longs parsed from ``text``; NULL when ``text`` is NULL or malformed.

    Malformed means an empty token, a token that is not a decimal integer, or a value outside the
    range of a long; :func:`id_list_problem` names the reason.
    """
    parsed = F.transform(F.split(text, ","), lambda t: t.try_cast("bigint"))
    return F.when(id_list_problem(text).isNull() & text.isNotNull(), parsed)


def id_list_problem(text: Column) -> Column:
    """Why ``text`` is not a well-formed id list, or NULL when it is (or is NULL)."""
    tokens = F.split(text, ",")
    parsed = F.transform(tokens, lambda t: t.try_cast("bigint"))
    return (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(F.exists(tokens, lambda t: t == F.lit("")), F.lit("empty token"))
        .when(~F.forall(tokens, lambda t: t.rlike(_TOKEN_PATTERN)), F.lit("non-integer token"))
        .when(F.exists(parsed, lambda x: x.isNull()), F.lit("integer out of range"))
        .when(~text.rlike(_LIST_PATTERN), F.lit("malformed list"))
    )
