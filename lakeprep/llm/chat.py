r"""Rendering conversations as training text that reads back exactly.

A turn is ``<|im_start|>role``, a newline, the text and ``<|im_end|>`` with a
newline.  A text that holds a control string would read back as other turns,
or reach a model as a control token.  So each turn is rendered plainly,
parsed again and compared with its source, and escaped where they differ:
``</s>`` becomes ``<\/s>``, ``<\/s>`` becomes ``<\\/s>``, and reading takes
one backslash away again.

Everything is a DataFrame expression.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, END = "<|im_start|>", "<|im_end|>\n"
#: Stands for a newline in a role.
NEWLINE = "<|newline|>"
#: Strings that common chat formats reserve; none may stand in a text.
CONTROL = (
    "<|im_start|>", "<|im_end|>", NEWLINE, "<|endoftext|>", "<|system|>", "<|user|>", "<|assistant|>",
    "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
)
LEARNED_ROLE = "assistant"

_RESTS = {first: "|".join(re.escape(c[1:]) for c in CONTROL if c[0] == first) for first in "<["}
_PLAIN = "|".join(f"{re.escape(first)}(?:{rest})" for first, rest in _RESTS.items())
_HELD = "|".join(rf"{re.escape(first)}\\*(?={rest})" for first, rest in _RESTS.items())
_ESCAPED = "|".join(rf"({re.escape(first)}\\*)\\(?={rest})" for first, rest in _RESTS.items())


def escape(text: Column) -> Column:
    """``text`` with a backslash more behind the first character of every control string."""
    return F.regexp_replace(text, F.lit(_HELD), F.lit(r"$0\\"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` made this one from."""
    return F.regexp_replace(text, F.lit(_ESCAPED), F.lit("$1$2"))


def _rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit(TURN), role, F.lit("\n"), text, F.lit(END))


def parse(rendered: Column) -> Column:
    """The turns of a rendered conversation, as an array of (role, text)."""
    parts = F.split(rendered, re.escape(TURN), -1)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substr(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(END))
        return F.struct(unescape(F.replace(role, F.lit(NEWLINE), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def render(conversations: DataFrame) -> DataFrame:
    """One text for each conversation of ``conversations`` (conv_id, turn, role, text).

    Returns conv_id, text and loss_spans: (start, length) in characters, from
    0, of what a model learns to write.  Rows are ordered by turn, equal
    turns by role and text, and all are kept.  A null role or text counts as
    empty; rows without a conv_id form one conversation.
    """
    rows = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("source")
    )
    plain = _rendered(F.col("role"), F.col("source"))
    same = parse(plain) == F.array(F.struct(F.col("role").alias("role"), F.col("source").alias("text")))
    safe = same & ~F.concat_ws("\n", "role", "source").rlike(_PLAIN)
    rows = rows.withColumns({
        "head": F.when(safe, F.col("role")).otherwise(F.replace(escape(F.col("role")), F.lit("\n"), F.lit(NEWLINE))),
        "body": F.when(safe, F.col("source")).otherwise(escape(F.col("source"))),
    })
    size = F.length("head") + F.length("body") + len(TURN) + 1 + len(END)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "source")
    placed = rows.select(
        "conv_id",
        F.row_number().over(order).alias("at"),
        _rendered(F.col("head"), F.col("body")).alias("piece"),
        F.when(
            F.col("role") == LEARNED_ROLE,
            F.struct((F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) - len(END) - F.length("body")).alias("start"), F.length("body").cast("long").alias("length")),
        ).alias("span"),
    )
    turns = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "piece", "span"))).alias("turns"))
    return turns.select(
        "conv_id",
        F.array_join("turns.piece", "").alias("text"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
    )


def learned_text(rendered: Column, loss_spans: Column) -> Column:
    """What stands under the loss spans, unescaped, one after another."""
    cut = F.transform(loss_spans, lambda s: unescape(F.substr(rendered, (s.start + 1).cast("int"), s.length.cast("int"))))
    return F.array_join(cut, "")


def read_back(rendered: DataFrame) -> DataFrame:
    """Digests of rendered conversations, taken from their text alone.

    turns_sha256 covers role, newline, text and newline of every turn;
    loss_sha256 everything that is learned.
    """
    turns = rendered.select("conv_id", "text", parse(F.col("text")).alias("turns"), learned_text(F.col("text"), F.col("loss_spans")).alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
