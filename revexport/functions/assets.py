"""Column expressions for asset (image and photo) source and target paths.

Paths come from the database unchecked. A relative part that starts with ``/`` or has a ``..``
segment would escape its folder, so such rows are rejected and never read or written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ABSOLUTE = "absolute"
PARENT = "parent"

# Number of leading characters dropped from a stored file path to make it relative to the store
# root; the stored paths begin with the six characters "files/".
STORE_PREFIX_LENGTH = 6


def store_relative(filepath: Column) -> Column:
    """``filepath`` without its first six characters, whatever they are."""
    return F.substring(filepath, STORE_PREFIX_LENGTH + 1, 1 << 30)


def basename(path: Column) -> Column:
    """The part of ``path`` after its last ``/`` (the whole path when it has none)."""
    return F.substring_index(path, "/", -1)


def escape_reason(rel: Column) -> Column:
    """``'absolute'``, ``'parent'``, or NULL for a relative path that stays inside its folder."""
    return F.when(F.startswith(rel, F.lit("/")), F.lit(ABSOLUTE)).when(
        F.array_contains(F.split(rel, "/"), ".."), F.lit(PARENT)
    )


def join_path(*parts: Column | str) -> Column:
    """Concatenate path parts with ``/``; NULL when any part is NULL (unlike ``concat_ws``)."""
    cols: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit("/"))
        cols.append(F.lit(p) if isinstance(p, str) else p)
    return F.concat(*cols)
