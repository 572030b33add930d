"""One chat format for conversations from tables of different layouts.

The nested field paths of a table are hashed, and the fingerprint selects a declarative
mapping to canonical turns (``conv_id``, ``turn``, ``role``, ``text``). Turns are then written
with control strings; inside roles and texts these are escaped so that they can be read
back unchanged. Everything is a column expression.
"""

from __future__ import annotations

import hashlib
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnrank.llm.store import stored

#: Control strings of the template: a turn's begin, the border between role and text, and its end.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: The role whose texts a model is trained on.
LEARNED_ROLE = "assistant"


class Layout(NamedTuple):
    """Field paths that tell a layout, and the SQL expression of its turns."""

    paths: tuple[str, ...]
    turns: str


LAYOUTS = (
    Layout(("conv_id", "role", "text", "turn"), "array(struct(CAST(turn AS BIGINT) AS turn, role, text))"),
    Layout(("conv_id", "messages[].content", "messages[].role"), "transform(messages, (m, i) -> struct(CAST(i AS BIGINT) AS turn, m.role AS role, m.content AS text))"),
    Layout(
        ("conv_id", "conversations[].from", "conversations[].value"),
        "transform(conversations, (m, i) -> struct(CAST(i AS BIGINT) AS turn, CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END AS role, m.value AS text))",
    ),
    Layout(("completion", "conv_id", "prompt"), "array(struct(0L AS turn, 'user' AS role, prompt AS text), struct(1L AS turn, 'assistant' AS role, completion AS text))"),
    Layout(
        ("conv_id", "input", "instruction", "output"),
        "array(struct(0L AS turn, 'user' AS role, concat_ws('\\n', instruction, nullif(input, '')) AS text), struct(1L AS turn, 'assistant' AS role, output AS text))",
    ),
)


def field_paths(kind: T.DataType, path: str = "") -> set[str]:
    """Paths of all leaf fields; ``[]`` stands for an array's elements."""
    if isinstance(kind, T.StructType):
        return set().union(*(field_paths(f.dataType, f"{path}.{f.name}".lstrip(".")) for f in kind.fields))
    return field_paths(kind.elementType, f"{path}[]") if isinstance(kind, T.ArrayType) else {path}


def fingerprint(paths: set[str] | tuple[str, ...]) -> str:
    """Hash of a set of field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


_BY_FINGERPRINT = {fingerprint(layout.paths): layout for layout in LAYOUTS}


def layouts_of(schema: T.StructType) -> list[Layout]:
    """The mappings for a table's layout; fields that no layout knows are ignored.

    A table that holds fields of several layouts has several mappings, in the order of ``LAYOUTS``.
    """
    paths = field_paths(schema)
    known = paths & {p for layout in LAYOUTS for p in layout.paths}
    exact = _BY_FINGERPRINT.get(fingerprint(known))
    complete = [layout for layout in LAYOUTS if paths.issuperset(layout.paths)]
    if not exact and not complete:
        raise ValueError(f"no chat layout has the fields {sorted(paths)}")
    return [exact] if exact else complete


def _is_filled(layout: Layout) -> Column:
    """Whether a row has a value in any field of the layout but the conversation id."""
    fields = sorted({re.split(r"[.\[]", path)[0] for path in layout.paths} - {"conv_id"})
    return F.coalesce(*[F.when(F.col(name).isNotNull(), F.lit(True)) for name in fields], F.lit(False))


def canonical_turns(records: DataFrame) -> DataFrame:
    """Turns of all conversations, one row each; null roles and texts become empty.

    In a table of several layouts, each row goes by the first one that it fills. A row that
    fills none has no turns.
    """
    first, *others = layouts_of(records.schema)
    turns = F.expr(first.turns)
    if others:
        turns = F.coalesce(*[F.when(_is_filled(layout), F.expr(layout.turns)) for layout in (first, *others)])
    turns = records.select("conv_id", F.explode(turns).alias("x"))
    return turns.select("conv_id", F.col("x.turn").alias("turn"), *[F.coalesce(F.col(f"x.{c}").cast("string"), F.lit("")).alias(c) for c in ("role", "text")])


def escape(text: Column) -> Column:
    """Make control strings in a text harmless: a backslash splits each ``<|``, and backslashes are doubled."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """Invert :func:`escape`."""
    return F.regexp_replace(text, r"\\(.)", "$1")


def format_chats(records: DataFrame) -> DataFrame:
    """Format every conversation of a table in any known layout.

    Returns ``conv_id``, ``formatted`` and ``learned``: the spans (``begin`` and ``length`` in
    characters of ``formatted``) of the assistant's texts, which carry the training loss.
    Turns go by ``turn``, then role and text; repeated rows are repeated turns. Null roles and
    texts are empty, and turns with a null ``conv_id`` form one conversation. An empty input
    gives an empty result.
    """
    turns = canonical_turns(records)
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    pieces = turns.select("conv_id", "turn", "role", "text", head.alias("head"), escape(F.col("text")).alias("body"))
    size = f"length(head) + length(body) + {len(END)}"
    placed = pieces.selectExpr(
        "conv_id", "role", "head", "body",
        "row_number() OVER (PARTITION BY conv_id ORDER BY turn, role, text) AS place",
        f"sum({size}) OVER (PARTITION BY conv_id ORDER BY turn, role, text ROWS UNBOUNDED PRECEDING) - length(body) - {len(END)} AS begin",
    )
    span = F.when(F.col("role") == LEARNED_ROLE, F.struct("begin", F.length("body").alias("length")))
    rows = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", F.concat("head", "body", F.lit(END)).alias("piece"), span.alias("span")))).alias("x"))
    return rows.select("conv_id", F.array_join("x.piece", "").alias("formatted"), F.filter("x.span", lambda s: s.isNotNull()).alias("learned"))


def read_turns(formatted: Column) -> Column:
    """Turns of a formatted conversation as an array of ``role`` and ``text``."""
    turns = F.filter(F.split(formatted, r"<\|turn\|>"), lambda t: t != "")
    body = lambda t: F.substring_index(F.substring_index(t, TEXT, -1), END, 1)
    return F.transform(turns, lambda t: F.struct(unescape(F.substring_index(t, TEXT, 1)).alias("role"), unescape(body(t)).alias("text")))


def learned_text(formatted: Column, learned: Column) -> Column:
    """All text under the loss mask, unescaped and in order."""
    return F.array_join(F.transform(learned, lambda s: unescape(F.substring(formatted, (s["begin"] + 1).cast("int"), s["length"].cast("int")))), "")


def chat_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold when read back: sizes and digests of turns and of learned text."""
    read = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("learned")).alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def chat_format_report(records: DataFrame) -> DataFrame:
    """Format all conversations, store the result, and describe each one as read back from it."""
    return chat_digests(stored(format_chats(records), "chats"))
