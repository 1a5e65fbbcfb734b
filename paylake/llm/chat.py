"""Chat formatting: conversations as one training text with a loss flag per segment.

A template declares the control strings, the roles whose text counts towards the loss and
the order of roles as a finite-state machine. Control strings inside a text are escaped,
so the turns can be read back from the formatted text alone.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked: a turn is ``head + role + body + text + end``.

    The three control strings, without outer white space, need two characters or more and
    must not end with what they begin with. ``follows`` lists the roles that may come
    after each role; "" stands for the start.
    """

    head: str = "<turn "
    body: str = "|>"
    end: str = "</turn>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


def escape(text: Column, template: ChatTemplate) -> Column:
    """Doubles backslashes and puts one after the first character of each control string."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control in (template.head.strip(), template.body.strip(), template.end.strip()):
        out = F.replace(out, F.lit(control), F.lit(control[0] + "\\" + control[1:]))
    return out


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given: single backslashes go, doubled ones become one."""
    around_doubled = F.split(text, r"\\\\", -1)
    return F.array_join(F.transform(around_doubled, lambda part: F.replace(part, F.lit("\\"), F.lit(""))), "\\")


def format_conversations(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per ``conv_id``: ``formatted``, its ``segments`` (text, loss) and ``valid``.

    Rows (``conv_id``, ``turn``, ``role``, ``text``) are taken by turn, equal turns by role
    and text; repeated rows stay. A null role or text counts as empty. ``valid`` tells
    whether the roles follow the template's state machine; others are formatted as well.
    """
    steps = [f"{a}>{b}" for a, after in template.follows.items() for b in after]
    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")))).alias("turns"))

    def segments(turn: Column) -> Column:
        segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            segment(F.concat(F.lit(template.head), escape(turn["role"], template), F.lit(template.body)), F.lit(False)),
            segment(escape(turn["text"], template), turn["role"].isin(*template.loss_roles)),
            segment(F.lit(template.end), F.lit(False)))

    broken = F.lit("!")
    state = F.aggregate("turns", F.lit(""), lambda at, turn: F.when(
        (at != broken) & F.concat(at, F.lit(">"), turn["role"]).isin(*steps), turn["role"]).otherwise(broken))
    return (turns.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), (state != broken).alias("valid"))
            .select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments", "valid"))


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The (role, text) turns of a formatted conversation, unescaped."""
    pieces = F.split(formatted, re.escape(template.end), -1)

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, template.body, 1)
        return F.struct(unescape(F.substr(head, F.lit(len(template.head) + 1))).alias("role"),
                        unescape(F.substr(piece, F.char_length(head) + len(template.body) + 1)).alias("text"))

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def formatted_digest(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """What can be read back from formatted conversations, as counts and SHA-256 digests.

    ``turns_sha256`` covers role, line break, text, line break of every turn;
    ``loss_sha256`` all text under the loss flags, unescaped.
    """
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (formatted.select("conv_id", "formatted", "valid", parse_turns(F.col("formatted"), template).alias("turns"),
                             loss.alias("loss"))
            .select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                    F.char_length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("bigint").alias("formatted_chars"), "valid"))
