"""Decoding of stored text whose byte encoding is uncertain.

Body text is stored as raw bytes. Most of it is UTF-8; some was saved in a single-byte Western
encoding, and some ends in a truncated multi-byte sequence. Bytes that form valid UTF-8 are read
as UTF-8; any other bytes are read as ISO-8859-1, one character per byte, so nothing is lost and
re-encoding the text in its reported encoding gives back the stored bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF8 = "utf-8"
LATIN1 = "latin-1"


def decode_text(raw: Column) -> Column:
    """Unicode text of ``raw`` bytes: valid UTF-8 as is, anything else as ISO-8859-1. NULL stays NULL."""
    as_utf8 = F.try_validate_utf8(raw.cast("string"))
    return F.when(raw.isNotNull(), F.coalesce(as_utf8, F.decode(raw, "ISO-8859-1")))


def text_encoding(raw: Column) -> Column:
    """``'utf-8'`` or ``'latin-1'``: the encoding :func:`decode_text` applies to ``raw``."""
    return F.when(raw.isNull(), F.lit(None).cast("string")).when(
        F.is_valid_utf8(raw.cast("string")), F.lit(UTF8)
    ).otherwise(F.lit(LATIN1))
