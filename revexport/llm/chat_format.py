"""Rebuild conversations from their event logs and render them for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_END = "</s>\n"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """``text`` with a backslash after each ``<`` and ``[``, so that no control string remains."""
    return F.replace(F.replace(text, F.lit("<"), F.lit("<\\")), F.lit("["), F.lit("[\\"))


def unescaped(text: Column) -> Column:
    """The text before :func:`escaped`."""
    return F.replace(F.replace(text, F.lit("<\\"), F.lit("<")), F.lit("[\\"), F.lit("["))


def final_messages(events: DataFrame) -> DataFrame:
    """Fold an event log into the messages that stand at its end.

    ``events``: ``conv_id``, ``seq`` (order within the conversation), ``kind``, ``message`` (the
    ``seq`` of the message that the event changes), ``role`` and ``text``. A ``message`` event opens
    a message; ``delta`` appends to it, ``edit`` replaces its text, and ``regenerate`` discards the
    text so far and starts again with its own. NULL kinds count as ``message``, NULL roles and texts as
    empty. Changes to a message that no event opened form a message of their own. Repeated
    ``message`` events stay separate messages. Returns ``conv_id``, ``seq``, ``role``, ``text``.
    """
    rows = events.select(
        "conv_id", "seq", "message", F.coalesce("kind", F.lit("message")).alias("kind"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    opened = rows.where("kind = 'message'").select("conv_id", "seq", "role", "text")
    steps = F.array_sort(F.collect_list(F.struct("seq", "kind", "text", "role")))
    changes = rows.where("kind <> 'message'").groupBy("conv_id", "message").agg(steps.alias("steps"))
    resets = F.transform("steps", lambda s, i: F.when(s["kind"] != "delta", i).otherwise(-1))
    changes = changes.withColumn("from", F.array_max(resets)).select(
        F.col("conv_id").alias("_conv"), F.col("message").alias("_message"), (F.col("from") >= 0).alias("replaced"),
        F.array_join(F.transform(F.filter("steps", lambda s, i: i >= F.col("from")), lambda s: s["text"]), "").alias("added"),
        F.col("steps")[0]["role"].alias("_role"),
    )
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & F.col("seq").eqNullSafe(F.col("_message"))
    text = F.when(F.col("replaced"), F.col("added")).otherwise(F.concat(F.coalesce("text", F.lit("")), F.coalesce("added", F.lit(""))))
    return opened.join(changes, same, "full").select(
        F.coalesce("conv_id", "_conv").alias("conv_id"), F.coalesce("seq", "_message").alias("seq"),
        F.coalesce("role", "_role").alias("role"), text.alias("text"),
    )


def render_conversations(messages: DataFrame) -> DataFrame:
    """One training text per conversation, with a loss mask.

    Each turn becomes ``<|role|>``, a line break, the escaped text and ``</s>`` with a line break.
    Control strings inside roles and texts are escaped, so the output reads back without loss.
    Returns ``conv_id``, ``formatted`` and ``segments``: the same text in pieces, each with a flag
    ``loss`` that is true for what assistants wrote. Messages of equal ``seq`` follow by role, then
    text; a NULL ``seq`` comes first. An empty table gives an empty result.
    """
    turns = F.array_sort(F.collect_list(F.struct("seq", "role", "text")))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    head = lambda role: F.concat(F.lit("<|"), F.replace(escaped(role), F.lit("|"), F.lit("|\\")), F.lit("|>\n"))
    pieces = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                piece(head(t["role"]), F.lit(False)),
                piece(escaped(t["text"]), t["role"] == TRAINED_ROLE),
                piece(F.lit(TURN_END), F.lit(False)),
            ),
        )
    )
    return (
        messages.groupBy("conv_id").agg(turns.alias("turns")).select("conv_id", pieces.alias("segments"))
        .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a rendered conversation holds."""
    parts = F.split(formatted, TURN_END)
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda p: F.struct(
            unescaped(F.replace(F.substring_index(F.substr(p, F.lit(3)), "|>\n", 1), F.lit("|\\"), F.lit("|"))).alias("role"),
            unescaped(F.substr(p, F.locate("|>\n", p) + 3)).alias("text"),
        ),
    )


def conversation_digests(rendered: DataFrame) -> DataFrame:
    """Counts and digests of what rendered conversations hold, read back from the rendered text."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    return rendered.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learned.alias("learned")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def format_events(events: DataFrame) -> DataFrame:
    """Digests of all conversations that an event log (see :func:`final_messages`) holds."""
    return conversation_digests(render_conversations(final_messages(events)))
