"""Chat conversations as training text: one string, cut into segments with loss flags.

A ``ChatTemplate`` states the markup, which roles are trained on, and a finite-state machine
over roles.  The machine runs along a conversation's turns and tells whether their order is
valid; a conversation in another order is formatted all the same and marked.

A control string inside a text is made harmless by a backslash between ``<`` and ``|``; one that
already has backslashes there gets one more.  ``unescaped`` takes exactly that one away, so every
text comes back as it was.

Defined results: a null text or role is empty; equal turn numbers are ordered by role, then text;
repeated rows are repeated turns; a null ``conv_id`` is a conversation of its own; an empty table
gives an empty result; other columns are ignored.  One conversation is one row, so its turns
have to fit in a task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Markup of a turn, and the turn order as state -> role -> next state."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    start: str = "start"
    final: tuple[str, ...] = ("answered",)
    turns: dict[str, dict[str, str]] = field(
        default_factory=lambda: {
            "start": {"system": "briefed", "user": "asked"},
            "briefed": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked"},
        }
    )


CHATML = ChatTemplate()


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _end_state(roles: Column, template: ChatTemplate) -> Column:
    """The machine's state after all roles; null once a role was not allowed."""
    steps = {f"{state}\n{role}": after for state, allowed in template.turns.items() for role, after in allowed.items()}
    table = F.create_map(*[F.lit(x) for step in steps.items() for x in step])
    return F.aggregate(roles, F.lit(template.start), lambda state, role: F.element_at(table, F.concat(state, F.lit("\n"), role)))


def format_conversations(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Per conversation (conv_id, turn, role, text): conv_id, segments, formatted and valid.

    ``segments`` is an array of (text, loss) whose texts, joined, are ``formatted``; ``loss`` is true
    for the words of trained roles and false for markup and all others.
    """
    turn = F.struct(
        "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )

    def segments(said: Column) -> Column:
        def segment(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        return F.array(
            segment(F.concat(F.lit(template.opening), escaped(said["role"]), F.lit("\n")), F.lit(False)),
            segment(escaped(said["text"]), said["role"].isin(*template.trained_roles)),
            segment(F.lit(template.closing), F.lit(False)),
        )

    state = _end_state(F.transform("turns", lambda said: said["role"]), template)
    return (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), F.coalesce(state.isin(*template.final), F.lit(False)).alias("valid"))
        .withColumn("formatted", F.array_join(F.transform("segments", lambda part: part["text"]), ""))
    )


def read_back(formatted: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """What a formatted conversation holds: its turns as ``role\\ntext``, and the text under the loss mask."""
    marked = F.split("formatted", r"\Q" + template.closing + r"\E", -1)
    turns = F.transform(
        F.slice(marked, F.lit(1), F.size(marked) - 1), lambda turn: unescaped(F.substr(turn, F.lit(len(template.opening) + 1)))
    )
    trained = F.transform(F.filter("segments", lambda part: part["loss"]), lambda part: unescaped(part["text"]))
    return formatted.select("conv_id", turns.alias("turns"), F.array_join(trained, "").alias("trained_text"), "formatted", "valid")


def conversation_digests(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Format conversations and digest what reads back, to compare with the turns that went in."""
    return read_back(format_conversations(turns, template), template).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda turn: F.concat(turn, F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("trained_text").cast("bigint").alias("loss_chars"),
        F.sha2("trained_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "valid",
    )
