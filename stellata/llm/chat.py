"""Format conversations for training, checked by parsing the result back.

Each turn stands between marks that name its role: ``[INST] … [/INST]`` for
users, ``<s> … </s>`` for assistants, ``<<SYS>> … <</SYS>>`` for system
prompts. Any other role is written out: ``<<ROLE>> name <</ROLE>>`` before
``<<TEXT>> … <</TEXT>>``. The parser takes every mark for what it says, so a
text that holds marks of its own does not come back as it went in. Such a text
is escaped: each mark in it, also one escaped before, gets one more backslash
behind its first character. Taking one away restores the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stellata.llm.text import let, sha256

MARK = r"\[/?INST\]|</?s>|<</?(?:SYS|ROLE|TEXT)>>"
OPENING = {"user": "[INST]", "assistant": "<s>", "system": "<<SYS>>"}
CLOSING = {"[INST]": "[/INST]", "<s>": "</s>", "<<SYS>>": "<</SYS>>", "<<ROLE>>": "<</ROLE>>", "<<TEXT>>": "<</TEXT>>"}
# What follows the first character of a mark, with any backslashes between.
_REST = r"(/?INST\]|/?s>|</?(?:SYS|ROLE|TEXT)>>)"


def escape(text: Column) -> Column:
    """Defuse every mark in a text."""
    return F.regexp_replace(text, rf"([\[<])(\\*){_REST}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, rf"([\[<])\\(\\*){_REST}", "$1$2$3")


def _unit(mark: str, text: Column) -> Column:
    return F.concat(F.lit(f"{mark} "), text, F.lit(f" {CLOSING[mark]}"))


def lead(role: Column, name: Column) -> Column:
    """What stands before the text of a turn."""
    other = F.concat(_unit("<<ROLE>>", name), F.lit("<<TEXT>> "))
    for known, mark in OPENING.items():
        other = F.when(role == known, f"{mark} ").otherwise(other)
    return other


def close(role: Column) -> Column:
    """What stands behind the text of a turn."""
    other = F.lit(" <</TEXT>>")
    for known, mark in OPENING.items():
        other = F.when(role == known, f" {CLOSING[mark]}").otherwise(other)
    return other


def parse(formatted: Column) -> Column:
    """Read formatted text back as an array of (role, text)."""
    marks = F.regexp_extract_all(formatted, F.lit(MARK), F.lit(0))
    between = F.split(formatted, MARK, -1)
    pieces = F.arrays_zip(marks.alias("mark"), F.slice(between, 2, F.size(between)).alias("text"))
    units = F.transform(
        F.filter(pieces, lambda _, i: i % 2 == 0),
        lambda x: F.struct(x["mark"].alias("mark"), unescape(_inner(x["text"])).alias("text")),
    )

    def role(unit: Column, before: Column) -> Column:
        named = F.coalesce(before["text"], F.lit(""))
        for known, mark in OPENING.items():
            named = F.when(unit["mark"] == mark, known).otherwise(named)
        return named

    turns = let(
        units,
        lambda u: F.transform(u, lambda x, i: F.struct(x["mark"].alias("mark"), role(x, F.get(u, i - 1)).alias("role"), x["text"].alias("text"))),
    )
    return F.transform(F.filter(turns, lambda t: t["mark"] != "<<ROLE>>"), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))


def _inner(padded: Column) -> Column:
    """A text without the space on either side that sets it off from the marks."""
    return F.substring(padded, F.lit(2), F.greatest(F.lit(0), F.length(padded) - 2))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format rows of (``conv_id``, ``turn``, ``role``, ``text``) as one text per conversation.

    Returns ``conv_id``, ``formatted``, ``loss`` (the stretches that hold the
    assistants' texts, as ``start`` and ``end`` in code points) and ``turns``
    (role and text, read back from ``formatted``). Turns are ordered by
    ``turn``, NULL first; equal ones by role, then text, so a repeated row is
    a further turn. NULL texts are empty, and a NULL role is a role without a
    name. Other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    plain = F.concat(lead(F.col("role"), F.col("role")), F.col("text"), close(F.col("role")))
    same = parse(plain) == F.array(F.struct("role", "text"))
    written = rows.withColumn("same", F.coalesce(same, F.lit(False))).select(
        "conv_id", "turn", "role", "text",
        lead(F.col("role"), F.when(F.col("same"), F.col("role")).otherwise(escape(F.col("role")))).alias("lead"),
        F.when(F.col("same"), F.col("text")).otherwise(escape(F.col("text"))).alias("body"),
    ).withColumn("whole", F.concat("lead", "body", close(F.col("role"))))

    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    ends = F.sum(F.length("whole").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    start = F.col("ends") - F.length("whole") + F.length("lead")
    stretch = F.struct(start.alias("start"), (start + F.length("body")).alias("end"))
    placed = written.select("*", ends.alias("ends"), F.row_number().over(order).alias("place"))
    whole = placed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "whole"))).alias("wholes"),
        F.array_sort(F.collect_list(F.when(F.col("role") == "assistant", stretch))).alias("loss"),
    )
    formatted = whole.select("conv_id", F.array_join(F.col("wholes.whole"), "").alias("formatted"), "loss")
    return formatted.withColumn("turns", parse(F.col("formatted")))


def conversation_report(turns: DataFrame) -> DataFrame:
    """Digests of the turns and of the text under the loss mask, both read back from the formatted text."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    masked = let(
        F.struct("formatted", "loss"),
        lambda x: F.transform(x["loss"], lambda s: unescape(F.substring(x["formatted"], (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))),
    )
    read = format_conversations(turns).withColumn("masked", F.array_join(masked, ""))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        sha256(said).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"),
        sha256(F.col("masked")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
