"""Chat formatting: conversations to marked-up training text with a loss mask.

A template declares the control strings around a turn, which roles may follow
one another and which roles are trained on. The role order is checked by a
finite-state machine whose states are the template's keys. Each turn becomes
segments of text with a loss flag; their concatenation is the formatted
conversation. Control strings inside a turn's own text are escaped, so that
the formatted text can always be read back.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BROKEN = "start", "broken"


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings must begin with ``<|``, which escaping keeps out of texts."""

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    line_break: str = "<|nl|>"
    next_roles: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            START: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    loss_roles: tuple[str, ...] = ("assistant",)


CHAT_TEMPLATE = ChatTemplate()


def escape(text: Column) -> Column:
    """Put one more backslash into each ``<|``, ``<\\|``, ``<\\\\|``, ..."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
    text: str = "text", template: ChatTemplate = CHAT_TEMPLATE,
) -> DataFrame:
    """One row per conversation: ``segments`` (array of text and loss),
    ``formatted`` (their concatenation) and ``valid_order`` (the state machine
    accepted every role).

    Turns are ordered by ``turn``, null first, then by role and text. A null
    role or text counts as empty and repeated rows stay separate turns. An
    invalid order is reported, not repaired: all turns are still formatted. A
    conversation is one output row, so it must fit in one; no other rows meet
    it in its group. An empty table gives an empty result.
    """
    grouped = turns.groupBy(F.col(conversation)).agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col(turn).alias("turn"),
                    F.coalesce(F.col(role), F.lit("")).alias("role"),
                    F.coalesce(F.col(text), F.lit("")).alias("text"),
                )
            )
        ).alias("turns")
    )
    trained = F.array(*[F.lit(name) for name in template.loss_roles]).cast("array<string>")

    def segments(item: Column) -> Column:
        name = F.replace(escape(item["role"]), F.lit("\n"), F.lit(template.line_break))
        parts = (
            (F.concat(F.lit(template.turn_start), name, F.lit("\n")), F.lit(False)),
            (escape(item["text"]), F.array_contains(trained, item["role"])),
            (F.lit(template.turn_end + "\n"), F.lit(False)),
        )
        return F.array(*[F.struct(value.alias("text"), loss.alias("loss")) for value, loss in parts])

    def next_state(state: Column, item: Column) -> Column:
        allowed = F.lit(False)
        for source, roles in template.next_roles.items():
            allowed = allowed | ((state == source) & item["role"].isin(*roles))
        return F.when(allowed, item["role"]).otherwise(F.lit(BROKEN))

    return grouped.select(
        conversation,
        F.flatten(F.transform("turns", segments)).alias("segments"),
        (F.aggregate("turns", F.lit(START), next_state) != BROKEN).alias("valid_order"),
    ).withColumn("formatted", F.array_join(F.transform("segments", lambda part: part["text"]), ""))


def read_turns(formatted: Column, template: ChatTemplate = CHAT_TEMPLATE) -> Column:
    """Array of role and text parsed from formatted text."""
    chunks = F.filter(
        F.split(formatted, _literal(template.turn_start)), lambda _, position: position > 0
    )

    def parse(chunk: Column) -> Column:
        name = F.replace(F.substring_index(chunk, "\n", 1), F.lit(template.line_break), F.lit("\n"))
        body = F.regexp_extract(chunk, rf"(?s)^[^\n]*\n(.*){_literal(template.turn_end)}\n$", 1)
        return F.struct(unescape(name).alias("role"), unescape(body).alias("text"))

    return F.transform(chunks, parse)


def _literal(control: str) -> str:
    return control.replace("|", r"\|")


def conversation_digests(turns: DataFrame, template: ChatTemplate = CHAT_TEMPLATE) -> DataFrame:
    """Format conversations, read the output back and return its sizes and
    digests, by which two runs can be compared without keeping the texts."""
    lines = F.transform(
        read_turns(F.col("formatted"), template),
        lambda item: F.concat(item["role"], F.lit("\n"), item["text"], F.lit("\n")),
    )
    trained = F.transform(
        F.filter("segments", lambda part: part["loss"]), lambda part: unescape(part["text"])
    )
    return (
        format_conversations(turns, template=template)
        .withColumn("lines", lines)
        .withColumn("trained", F.array_join(trained, ""))
        .select(
            "conv_id",
            F.size("lines").cast("long").alias("n_turns"),
            F.sha2(F.array_join("lines", ""), 256).alias("turns_sha256"),
            F.char_length("trained").cast("long").alias("loss_chars"),
            F.sha2("trained", 256).alias("loss_sha256"),
            F.char_length("formatted").cast("long").alias("formatted_chars"),
            "valid_order",
        )
    )
