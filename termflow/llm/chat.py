"""Chat records of many layouts as canonical turns, and turns as one training text with a loss mask.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termflow.llm.quality import let

TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """Where records of one shape keep their turns.

    ``shape`` is the record's schema as Spark writes it for variants, without the types of
    values: all nested fields, sorted. ``turns`` gives the role and text of each turn in order.
    A role is a path such as ``$.role`` or a constant. With ``each``, both are fields of the
    elements of that list. ``roles`` renames roles.
    """

    shape: str
    turns: tuple[tuple[str, str], ...]
    each: str | None = None
    roles: tuple[tuple[str, str], ...] = ()


_OTHER_NAMES = (("human", "user"), ("gpt", "assistant"))
LAYOUTS = (
    Layout("OBJECT<role, text>", (("$.role", "$.text"),)),
    Layout("OBJECT<content, role>", (("$.role", "$.content"),)),
    Layout("OBJECT<prompt, response>", (("user", "$.prompt"), ("assistant", "$.response"))),
    Layout("OBJECT<completion, prompt>", (("user", "$.prompt"), ("assistant", "$.completion"))),
    Layout("OBJECT<instruction, output>", (("user", "$.instruction"), ("assistant", "$.output"))),
    Layout("OBJECT<input, instruction, output>", (("system", "$.instruction"), ("user", "$.input"), ("assistant", "$.output"))),
    Layout("OBJECT<messages: ARRAY<OBJECT<content, role>>>", (("role", "content"),), each="$.messages"),
    Layout("OBJECT<conversations: ARRAY<OBJECT<from, value>>>", (("from", "value"),), each="$.conversations", roles=_OTHER_NAMES),
)


def fingerprint(record: Column) -> Column:
    """Hash of the nested field paths of a variant. Values and their types don't matter."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT<|ARRAY<)[A-Z]+(\([0-9,]+\))?", ""))


def canonical_turns(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Turns of a record (a variant) as an array of role and text, by the layout of its shape.

    Null roles and texts become empty. A null record or one of unknown shape gives null.
    """
    known = F.lit(None).cast(TURNS)
    for layout in layouts:
        known = F.when(F.col("_shape") == F.xxhash64(F.lit(layout.shape)), _turns(record, layout)).otherwise(known)
    return known


def with_turns(records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` with ``turns`` in place of the variant column ``record``."""
    shaped = records.withColumn("_shape", fingerprint(F.col(record)))
    return shaped.withColumn("turns", canonical_turns(F.col(record), layouts)).drop("_shape", record)


def _turns(record: Column, layout: Layout) -> Column:
    named = dict(layout.roles)

    def turn(role: Column, text: Column) -> Column:
        for old, new in named.items():
            role = F.when(role == old, new).otherwise(role)
        return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))

    if layout.each:
        role, text = layout.turns[0]
        items = F.variant_get(record, layout.each, f"array<struct<`{role}`:string,`{text}`:string>>")
        return F.transform(items, lambda x: turn(x[role], x[text]))
    value = lambda path: F.variant_get(record, path, "string") if path.startswith("$") else F.lit(path)
    return F.array(*(turn(value(role), value(text)) for role, text in layout.turns))


START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Control strings of this and of other common templates: none may appear inside a text.
_CONTROL = r"\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|/?SYS>"


def escaped(text: Column) -> Column:
    """Put a backslash behind the first letter of each control string, and one more where some are."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_CONTROL})", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_CONTROL})", "$1$2$3")


def formatted(turns: Column) -> Column:
    """A conversation as segments of ``text`` and ``loss``; joined, the texts are the training text.

    The loss covers the assistant's texts, without the marks around them.
    """

    def segments(turn: Column) -> Column:
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        head = F.concat(F.lit(START), escaped(turn["role"]), F.lit(MIDDLE))
        return F.array(part(head, F.lit(False)), part(escaped(turn["text"]), turn["role"] == "assistant"), part(F.lit(END), F.lit(False)))

    return F.flatten(F.transform(turns, segments))


def read_back(text: Column) -> Column:
    """The turns of a training text: the inverse of ``formatted``."""
    ends = F.split(text, END.replace("|", r"\|"), -1)

    def turn(x: Column) -> Column:
        parts = F.split(F.substr(x, F.lit(len(START) + 1)), MIDDLE.replace("|", r"\|"), 2)
        return F.struct(unescaped(parts[0]).alias("role"), unescaped(parts[1]).alias("text"))

    return let(ends, lambda x: F.transform(F.slice(x, F.lit(1), F.size(x) - 1), turn))


def format_conversations(rows: DataFrame) -> DataFrame:
    """Format conversations given as rows of ``conv_id, turn, role, text``: ``conv_id, segments``.

    Turns come in the order of ``turn``, then role and text, so repeated rows are repeated turns.
    Null roles and texts are empty. Rows without a conv_id form one conversation.
    """
    records = rows.select("conv_id", "turn", F.to_variant_object(F.struct("role", "text")).alias("record"))
    turns = with_turns(records).groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "turns"))).alias("t"))
    return turns.select("conv_id", formatted(F.flatten("t.turns")).alias("segments"))


def chat_digests(rows: DataFrame) -> DataFrame:
    """Digests of the turns and of the text under the loss, both read back from the training text."""
    done = format_conversations(rows).select("conv_id", "segments", F.array_join("segments.text", "").alias("formatted"))
    lossy = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"]))
    read = done.select("conv_id", "formatted", read_back(F.col("formatted")).alias("turns"), F.array_join(lossy, "").alias("loss"))
    each = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(each, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
