"""Repairing the structure of chats: faulty turns out, roles in their order.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn. A row is faulty if it has no visible character (blank), if its role and
text came before (duplicate) or if it does not end with ``.``, ``!`` or ``?``
(truncated); its first fault counts. The cheapest edits make it sound: keeping a row is
free, giving it another role costs 1, deleting it 2 and inserting an empty turn 5. Blank
and duplicate rows must go, and a truncated row that stays costs 5.

What a row allows depends only on its signature, one letter for its role and fault,
so conversations are strings of few letters, and most share their endings. The distinct
strings are sorted from the end and form an automaton in which equal endings are one
node. The cost to go and the best next edit are worked out once per node and grammar
state, for all conversations that end alike, and each string then follows its edits.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timeledger.llm.checkpoints import checkpointed

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: The grammar's states are the last role kept; per state, the roles that may follow.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
FINAL = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
#: The letter of a row that must go. Others have their role's initial, or ``o``, as a capital letter if truncated.
GONE = "x"

WHITE = " \t\n\x0b\x0c\r"
EDITS = "signature string, audit string, cost long, edits array<struct<row:int,role:string>>"


@dataclass
class Suffix:
    """A row's letter and all that follows it: per state the cost to go, the edit's initial and the next state."""

    letter: str
    rest: Suffix | None
    best: dict[str, tuple[int, str, str]]


def suffix(letter: str, rest: Suffix | None) -> Suffix:
    """The node for ``letter`` before ``rest``, or the end of all conversations without both."""
    best = {}
    for state, roles in FOLLOWS.items():
        if rest is None:
            options = [(0, "", state)] if state in FINAL else []
        else:
            options = [(DELETE + rest.best[state][0], "D", state)]
            if letter != GONE:
                late = TRUNCATED if letter.isupper() else 0
                if (own := letter.lower()) in roles:
                    options.append((KEEP + late + rest.best[own][0], "K", own))
                options += [(REROLE + late + rest.best[r][0], "R", r) for r in roles if r in ROLES]
        best[state] = min(options, default=(float("inf"), "", state))
    for _ in FOLLOWS:  # a cheapest way inserts at most once per state before the next row
        for state, roles in FOLLOWS.items():
            best[state] = min([best[state], *((INSERT + best[r][0], "I", r) for r in roles if r in ROLES)])
    return Suffix(letter, rest, best)


END = suffix("", None)


def follow(node: Suffix) -> tuple[str, list[dict]]:
    """The best edits from the start: their initials, and the rows that result.

    A result is a row's number, or -1 for an inserted turn, and its role if that is new.
    """
    state, row, audit, result = "", 0, [], []
    while (choice := node.best[state])[1]:
        _, edit, state = choice
        audit.append(edit)
        if edit != "D":
            result.append({"row": -1 if edit == "I" else row, "role": None if edit == "K" else ROLES[state]})
        if edit != "I":
            node, row = node.rest, row + 1
    return "".join(audit), result


def cheapest_edits(batches):
    """Edits of signatures that come reversed and sorted; only the nodes of the last one are held."""
    path, last = [END], ""
    for batch in batches:
        found = []
        for ending in batch.column(0).to_pylist():
            shared = next((i for i, (x, y) in enumerate(zip(ending, last)) if x != y), min(len(ending), len(last)))
            del path[shared + 1 :]
            for letter in ending[shared:]:
                path.append(suffix(letter, path[-1]))
            last = ending
            audit, edits = follow(path[-1])
            found.append({"signature": ending[::-1], "audit": audit, "cost": path[-1].best[""][0], "edits": edits})
        yield pa.RecordBatch.from_pylist(found, pa.schema([("signature", pa.string()), ("audit", pa.string()), ("cost", pa.int64()), ("edits", pa.list_(pa.struct([("row", pa.int32()), ("role", pa.string())])))]))


def signature_edits(signatures: DataFrame) -> DataFrame:
    """The cheapest edits of each distinct ``signature``."""
    endings = signatures.select(F.reverse("signature").alias("ending")).distinct()
    parts = int(signatures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return endings.repartitionByRange(parts, "ending").sortWithinPartitions("ending").mapInArrow(cheapest_edits, EDITS)


def _fault(text: Column, copies: Column) -> Column:
    visible = F.rtrim(text, F.lit(WHITE))
    return F.when(visible == "", "blank").when(copies > 1, "duplicate").when(~F.substring(visible, -1, 1).isin(".", "!", "?"), "truncated")


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Repair conversations given as ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per conversation: ``gaps`` (turn numbers missing between the lowest
    and the highest), the number of ``blank``, ``duplicate`` and ``truncated`` rows and of
    ``illegal`` neighbours by role, the edits' ``cost`` and initials (``audit``, of equally
    cheap ones the first by ASCII), and ``messages``, the repaired turns' roles and texts.

    Rows are taken by turn, null turns first, then by role and text. Null roles and texts
    count as empty, null turns as no turn number; a null ``conv_id`` is a conversation of
    its own. Repeated rows are duplicates; other columns are ignored; an empty table gives
    no rows.
    """
    filled = rows.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    initial = F.substring("role", 1, 1)
    placed = filled.select("*", F.row_number().over(order).alias("place"), F.lag(initial).over(order).alias("before"), F.lag("turn").over(order).alias("turn_before"))
    copies = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place"))
    judged = placed.withColumn("copies", copies).withColumn("fault", _fault(F.col("text"), F.col("copies")))
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    count = lambda condition: F.count_if(condition)
    turns = count(F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before")))
    conversations = judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - turns, F.lit(0)).cast("long").alias("gaps"),
        *(count(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
        count(F.col("before").isNotNull() & ~F.concat("before", initial).isin("su", "ua", "au")).alias("illegal"),
        F.array_sort(F.collect_list(F.struct("place", letter.alias("letter"), "role", "text"))).alias("rows"),
    )
    signed = checkpointed(conversations.withColumn("signature", F.array_join(F.col("rows.letter"), "")))
    given = lambda e, name: F.get(F.col("rows"), e["row"])[name]
    message = lambda e: F.struct(
        F.coalesce(e["role"], given(e, "role")).alias("role"),
        F.when(e["row"] < 0, F.lit("")).otherwise(given(e, "text")).alias("text"),
    )
    return signed.join(signature_edits(signed.select("signature")), "signature").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", F.transform("edits", message).alias("messages")
    )
