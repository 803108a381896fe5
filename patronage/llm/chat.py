"""Formatting conversations for training, with a loss mask, and reading them back.

A formatted conversation is a list of text segments, each with a flag that says
whether its text counts towards the loss.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Role:
    """A role of the template: the states after which it may speak, and whether its text is learned."""

    name: str
    after: tuple[str, ...]
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """Control strings, all starting with ``<|``, and the roles with their turn order.

    A role's name is also the state after its turn; the first state is "start".
    """

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    roles: tuple[Role, ...] = (
        Role("system", ("start",)),
        Role("user", ("start", "system", "assistant")),
        Role("assistant", ("user",), loss=True),
    )


TEMPLATE = Template()


def escape(text: Column) -> Column:
    """Part ``<`` and ``|`` by one more backslash, so that no control string occurs in a text."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(conversations: DataFrame, template: Template = TEMPLATE) -> DataFrame:
    """One row per conversation, its turns in order, as segments with loss flags.

    Returns ``conv_id``, ``segments`` (array of text and loss) and ``first_misplaced``
    (position from 1 of the first turn that breaks the template's turn order, such
    as an unknown role or two users in a row; null if there is none).  Misplaced
    turns are formatted all the same.

    Null roles and texts count as empty.  Turns with equal numbers, repeated rows
    included, are all kept, ordered by role and text.  Rows with a null ``conv_id``
    form one conversation.  An empty table gives an empty result.
    """
    role = F.coalesce(F.col("role"), F.lit(""))
    text = F.coalesce(F.col("text"), F.lit(""))
    turns = conversations.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns")
    )
    learned = [r.name for r in template.roles if r.loss]

    def segments(t):
        return F.array(
            F.struct(F.concat(F.lit(template.turn), escape(t["role"]), F.lit(template.text)).alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(t["text"]).alias("text"), t["role"].isin(learned).alias("loss")),
            F.struct(F.lit(template.end).alias("text"), F.lit(False).alias("loss")),
        )

    return turns.select(
        "conv_id",
        F.flatten(F.transform("turns", segments)).alias("segments"),
        _first_misplaced(F.transform("turns", lambda t: t["role"]), template).alias("first_misplaced"),
    )


def _first_misplaced(roles: Column, template: Template) -> Column:
    """Run the template's state machine over the roles until a turn has no transition."""
    moves = [F.lit(f"{state}>{r.name}") for r in template.roles for state in r.after]

    def step(acc, role):
        allowed = F.concat_ws(">", acc["state"], role).isin(moves)
        return F.struct(
            role.alias("state"),
            (acc["at"] + 1).alias("at"),
            F.when(acc["wrong"].isNull() & ~allowed, acc["at"] + 1).otherwise(acc["wrong"]).alias("wrong"),
        )

    start = F.struct(F.lit("start").alias("state"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("wrong"))
    return F.aggregate(roles, start, step, lambda acc: acc["wrong"])


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column, template: Template = TEMPLATE) -> Column:
    """The turns of a formatted conversation: array of role and text."""
    quoted = lambda control: control.replace("|", r"\|")
    parts = F.filter(F.split(formatted, quoted(template.turn), -1), lambda p, i: i > 0)

    def turn(part):
        halves = F.split(part, quoted(template.text), -1)
        body = F.element_at(halves, 2)
        return F.struct(
            unescape(F.element_at(halves, 1)).alias("role"),
            unescape(F.substr(body, F.lit(1), F.length(body) - len(template.end))).alias("text"),
        )

    return F.transform(parts, turn)


def conversation_digests(conversations: DataFrame, template: Template = TEMPLATE) -> DataFrame:
    """Format conversations, read them back and digest what was read.

    Per conversation: ``n_turns``, ``turns_sha256`` (role and text of every turn, a
    line feed after each), ``loss_chars`` and ``loss_sha256`` (the learned text),
    ``formatted_chars``, and ``first_misplaced``.
    """
    done = format_conversations(conversations, template).withColumn("formatted", formatted_text(F.col("segments")))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    read = done.select(
        "conv_id", "first_misplaced", F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted"), template).alias("turns"), F.array_join(learned, "").alias("learned"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned"), 256).alias("loss_sha256"),
        "formatted_chars", "first_misplaced",
    )
