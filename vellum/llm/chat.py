"""Chat formatting with a declarative template.

The template gives each role's markers and whether its text is learned. Texts
are escaped, so that markers in a formatted conversation are always real ones
and the turns can be read back. A finite-state machine over the roles tells
whether the turns come in a valid order.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class ChatTemplate:
    """Markers around a turn, roles whose text is learned, and the valid order of roles.

    A turn is written as ``opening``, its role, ``body``, its text and ``closing``.
    ``follows`` maps a state (``start`` or the last role) to the roles that may come next;
    ``final`` names the roles that a conversation may end with. ``control`` lists
    further strings that must not appear in a text as they are.
    """

    opening: str = "<s>[INST:"
    body: str = "]"
    closing: str = "[/INST]</s>"
    learned: tuple[str, ...] = ("assistant",)
    control: tuple[str, ...] = ("<s>", "</s>", "[INST", "[/INST]")
    final: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


def escaped(text: Column, template: ChatTemplate) -> Column:
    """Double each backslash, then break every control string with a backslash after its first character."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return reduce(lambda t, s: F.replace(t, F.lit(s), F.lit(s[0] + "\\" + s[1:])), template.control, doubled)


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def valid_order(roles: Column, template: ChatTemplate) -> Column:
    """Run the roles through the machine: true if each may follow the one before it and the last may end."""
    moves = F.create_map(*[x for state, nexts in template.follows.items()
                           for x in (F.lit(state), F.array(*map(F.lit, nexts)))])
    step = lambda state, role: F.when(
        F.coalesce(F.array_contains(F.try_element_at(moves, state), role), F.lit(False)), role).otherwise(F.lit(""))
    return F.aggregate(roles, F.lit(START), step).isin(*template.final)


def formatted(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: ``conv_id``, ``valid``, ``segments`` and ``formatted``.

    ``segments`` holds the pieces of the formatted text in order, each with its
    ``loss`` flag, which is true for learned text and false for markers. Rows
    are put in order by turn, then role and text; null turns come first. Null
    roles and texts count as empty, and a conversation whose roles are out of
    order is formatted like any other, with ``valid`` false. Other columns are ignored.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    rows = turns.select("conv_id", F.struct("turn", text("role").alias("role"), text("text").alias("text")).alias("row"))

    def pieces(row: Column) -> Column:
        loss = row["role"].isin(*template.learned)
        piece = lambda content, flag: F.struct(content.alias("text"), flag.alias("loss"))
        head = F.concat(F.lit(template.opening), escaped(row["role"], template), F.lit(template.body))
        return F.array(piece(head, F.lit(False)), piece(escaped(row["text"], template), loss),
                       piece(F.lit(template.closing), F.lit(False)))

    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
            .select("conv_id", valid_order(F.col("rows.role"), template).alias("valid"),
                    F.flatten(F.transform("rows", pieces)).alias("segments"))
            .withColumn("formatted", F.array_join("segments.text", "")))


def read_back(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    parts = F.split(text, "\\Q" + template.opening + "\\E", -1)
    turns = F.slice(parts, F.lit(2), F.size(parts))

    def turn(piece: Column) -> Column:
        body = F.instr(piece, F.lit(template.body))
        length = F.char_length(piece) - body - len(template.body + template.closing) + 1
        return F.struct(unescaped(F.substr(piece, F.lit(1), body - 1)).alias("role"),
                        unescaped(F.substr(piece, body + len(template.body), length)).alias("text"))

    return F.transform(turns, turn)


def format_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Digests of every formatted conversation, taken from the formatted text itself.

    ``turns_sha256`` covers role and text of each turn as read back, and
    ``loss_sha256`` all text under the loss mask; both let a reader compare
    the output with its source without storing the text twice.
    """
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (formatted(turns, template).withColumn("turns", read_back(F.col("formatted"), template))
            .withColumn("learned", learned)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
                    F.char_length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars"), "valid"))
