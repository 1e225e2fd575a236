"""Legacy concatenated id lists: parse ``'3,17,17'`` text into integer arrays, reject the rest.

Some sources deliver a multi-valued field already concatenated into one comma-separated text per
revision. Parsing is a column expression over the whole table; a malformed list (an empty or
non-integer token, or a value out of range) goes to a rejects output with its raw text and the
reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revexport.functions.ids import id_list_problem, parse_id_list


def parse_id_lists(df: DataFrame, text_column: str = "ids_text", output: str = "byline_ids") -> tuple[DataFrame, DataFrame]:
    """``(parsed, rejects)``: rows with well-formed (or NULL) lists parsed into ``output``, and
    rows with malformed lists carrying ``reason``."""
    text = F.col(text_column)
    marked = df.withColumn("reason", id_list_problem(text))
    parsed = marked.where(F.col("reason").isNull()).drop("reason").withColumn(output, parse_id_list(text))
    rejects = marked.where(F.col("reason").isNotNull())
    return parsed, rejects
