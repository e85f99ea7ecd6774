"""Chat transcripts from event logs, formatted for training.

A log has one row per event: ``conversation_id``, ``seq`` (its order in the
conversation), ``message`` (the message's place), ``kind``, ``role`` and ``text``:

* ``delta`` appends its text to the message (streamed output),
* ``edit`` replaces the message's text,
* ``regenerate`` discards the text; new deltas follow.

The log is partitioned by conversation once; folding, rendering and the loss mask
all keep that partitioning. Everything is built from DataFrame expressions.

A rendered turn is ``<s>[INST]role[/INST]text</s>``. Control strings inside a text
are broken up by an escape (a backslash and a hyphen after their first character),
and backslashes are doubled, so a text can neither open nor close a turn and is
restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, ROLE_END, END = "<s>[INST]", "[/INST]", "</s>"
#: A bracket that begins a control string of common chat templates.
CONTROL = r"([<\[])(?=/?s>|/?INST\]|</?SYS>|/?SYS>|\||/?[a-z_]+\|)"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\-")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\)|\\-", "$1")


def fold_messages(events: DataFrame) -> DataFrame:
    """The final text of every message: ``conversation_id``, ``message``, ``role``, ``text``.

    The text is that of the last edit or regeneration and of all later deltas, in
    order of ``seq`` (equal ones by text). A message without text is empty; its role is
    the first one given. Null texts count as empty. Repeated events count as often as
    they occur.
    """
    resets = F.col("kind").isin("edit", "regenerate")
    kept = F.when(F.col("kind") == "regenerate", F.lit("")).otherwise(F.coalesce("text", F.lit("")))
    grouped = (
        events.repartition("conversation_id")
        .groupBy("conversation_id", "message")
        .agg(
            F.min(F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).alias("first"),
            F.coalesce(F.max(F.when(resets, F.struct("seq", kept.alias("text")))), F.struct(F.lit(None).cast("long").alias("seq"), F.lit("").alias("text"))).alias("reset"),
            F.array_sort(F.collect_list(F.when(~resets | F.col("kind").isNull(), F.struct("seq", kept.alias("text"))))).alias("deltas"),
        )
    )
    later = F.filter("deltas", lambda d: F.col("reset.seq").isNull() | (d["seq"] > F.col("reset.seq")))
    return grouped.select("conversation_id", "message", F.col("first.role").alias("role"), F.concat("reset.text", F.array_join(F.transform(later, lambda d: d["text"]), "")).alias("text"))


def format_chats(messages: DataFrame) -> DataFrame:
    """Render each conversation: ``conversation_id``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` are the places (``start``, ``end`` in code points) of the assistant's
    texts, on which a model is trained. A null role is rendered as an empty one, a null
    text as an empty text.
    """
    text = escaped(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(START), F.url_encode(F.coalesce("role", F.lit(""))), F.lit(ROLE_END))
    turns = messages.select("conversation_id", "message", "role", head.alias("head"), text.alias("body")).withColumn("turn", F.concat("head", "body", F.lit(END)))
    before = Window.partitionBy("conversation_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn").cast("long")).over(before), F.lit(0)) + F.length("head")
    placed = turns.select("conversation_id", F.struct("message", "turn", (F.col("role") == LEARNED_ROLE).alias("learned"), start.alias("start"), (start + F.length("body")).alias("end")).alias("t"))
    chats = placed.groupBy("conversation_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end")))
    return chats.select("conversation_id", F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"), spans.alias("loss_spans"))


def parsed_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation, as an array of ``role`` and ``text``."""
    parts = F.split(formatted, END)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, ROLE_END, 1)
        return F.struct(F.url_decode(F.substring(role, len(START) + 1, 1 << 30)).alias("role"), unescaped(part.substr(F.length(role) + len(ROLE_END) + 1, F.length(part))).alias("text"))

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def masked_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(formatted.substr((s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")


def format_event_log(events: DataFrame) -> DataFrame:
    """Rebuild all conversations of a log and render them. An empty log gives no rows."""
    return format_chats(fold_messages(events))


def read_back(chats: DataFrame) -> DataFrame:
    """What rendered conversations say when parsed again.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text, line feed of
    each turn), ``loss_chars`` and ``loss_sha256`` of the text under the loss mask, and
    ``formatted_chars``.
    """
    read = chats.select("conversation_id", F.length("formatted").cast("long").alias("formatted_chars"), parsed_turns(F.col("formatted")).alias("turns"), masked_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("conversation_id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
