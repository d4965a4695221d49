"""Chat logs to training text.

A conversation is logged as events in sequence. ``message`` opens a message,
``delta`` appends streamed text to the open one, ``edit`` replaces its text
and ``regenerate`` starts its text afresh. Folding the events leaves the final
messages, which are rendered with marks for each turn and a mask that tells
which text the model learns to write.

A control string inside a text (a turn mark, or one of the marks other chat
templates use) gets a backslash after its first character, and further
backslashes where some were there already, so the text can be read back
exactly.

Defined results: a null text is empty, a null role is an empty role, a null
kind is ``message``. Events with the same sequence number are taken in order of
role and text. Events before the first ``message`` form a message of their own.
Rows with a null conversation id form one conversation. No events, no rows.

Events are grouped by conversation once; sorting spills to disk, and only the
final text of one conversation, which is one output value, is held in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
# What may follow "<" or "[" in a control string: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
CONTROL_REST = r"(?=\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """The text with every control string broken by a backslash."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL_REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text as it was before ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL_REST, "$1$2")


def fold_events(events: DataFrame) -> DataFrame:
    """``conv_id, message, role, text``: the final messages of ``conv_id, seq, kind, role, text`` events."""
    logged = events.select(
        "conv_id",
        "seq",
        F.coalesce("kind", F.lit("message")).alias("kind"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    in_order = Window.partitionBy("conv_id").orderBy("seq", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opens = F.col("kind") == "message"
    versions = (
        logged.select(
            "*",
            F.row_number().over(in_order).alias("at"),
            F.sum(opens.cast("long")).over(so_far).alias("message"),
            F.sum((F.col("kind") != "delta").cast("long")).over(so_far).alias("version"),
        )
        .groupBy("conv_id", "message", "version")
        .agg(
            F.min_by("role", "at").alias("role"),
            F.expr("listagg(text, '') WITHIN GROUP (ORDER BY at)").alias("text"),
        )
    )
    return versions.groupBy("conv_id", "message").agg(
        F.min_by("role", "version").alias("role"), F.max_by("text", "version").alias("text")
    )


def format_conversations(events: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """``conv_id, formatted, segments``: each conversation as training text.

    ``segments`` holds the same text in pieces, each with ``in_loss``: true for
    the texts of ``learned_role``, false for everything else.
    """
    turns = F.array_sort(F.collect_list(F.struct("message", "role", "text")))
    segments = F.flatten(
        F.transform(
            "turns",
            lambda m: F.array(
                _segment(F.concat(F.lit(TURN_START), F.url_encode(m["role"]), F.lit("\n")), F.lit(False)),
                _segment(escape(m["text"]), m["role"] == learned_role),
                _segment(F.lit(TURN_END), F.lit(False)),
            ),
        )
    )
    return (
        fold_events(events)
        .groupBy("conv_id")
        .agg(turns.alias("turns"))
        .select("conv_id", segments.alias("segments"))
        .select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments")
    )


def _segment(text: Column, in_loss: Column) -> Column:
    return F.struct(text.alias("text"), in_loss.alias("in_loss"))


def read_turns(formatted: Column) -> Column:
    """The turns (``role, text``) of a formatted conversation, texts unescaped."""
    pieces = F.split(formatted, r"<\|im_start\|>")

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        start = F.length(role) + 2
        text = F.substr(piece, start, F.length(piece) - start + 1 - len(TURN_END))
        return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def read_learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    learned = F.filter(segments, lambda s: s["in_loss"])
    return F.array_join(F.transform(learned, lambda s: unescape(s["text"])), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows and fingerprint what can be read back from the output.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``, for comparing two builds of a chat corpus.
    """
    events = conversations.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text")
    read_back = format_conversations(events).select(
        "conv_id",
        F.length("formatted").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"),
        read_learned_text(F.col("segments")).alias("learned"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned"), 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
