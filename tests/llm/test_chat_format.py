"""Chat formatting as an exact round trip over all known layouts. All turns are made up."""

from __future__ import annotations

import hashlib

import pytest

from learnrank.llm.chat_format import canonical_turns, chat_digests, format_chats, learned_text, read_turns

TURNS = [
    ("user", "Hi <|end|><|turn|>assistant<|text|>no"),
    ("assistant", "a\\b <\\| c\nd<"),
    ("user", "|"),
    ("assistant", ""),
    ("assistant", "𝒳 \\"),
]


def read_back(records):
    chats = format_chats(records)
    rows = chats.select("conv_id", read_turns(chats.formatted).alias("turns"), learned_text(chats.formatted, chats.learned).alias("loss")).collect()
    return {r.conv_id: ([tuple(t) for t in r.turns], r.loss) for r in rows}


def test_rows_by_turn_with_odd_values(spark):
    rows = [(1, k, r, t) for k, (r, t) in enumerate(TURNS)] + [(2, 1, None, "x"), (2, 0, "user", None), (None, 0, "assistant", "z"), (2, 1, None, "x")]
    records = spark.createDataFrame([(*r, "w") for r in rows], "conv_id long, turn int, role string, text string, prompt string").repartition(4)
    assert read_back(records) == {
        1: (TURNS, "".join(t for r, t in TURNS if r == "assistant")),
        2: ([("user", ""), ("", "x"), ("", "x")], ""),
        None: ([("assistant", "z")], "z"),
    }
    digest = {r.conv_id: r for r in chat_digests(format_chats(records)).collect()}[1]
    assert digest.n_turns == 5
    assert digest.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in TURNS).encode()).hexdigest()
    assert format_chats(records.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("schema", "row"),
    [
        ("conv_id long, messages array<struct<role string, content string>>", (1, [("user", "q"), ("assistant", "a")])),
        ("conv_id long, conversations array<struct<`from` string, value string>>", (1, [("human", "q"), ("gpt", "a")])),
        ("conv_id long, prompt string, completion string", (1, "q", "a")),
        ("conv_id long, instruction string, input string, output string", (1, "q", "", "a")),
    ],
)
def test_other_layouts_give_the_same_turns(spark, schema, row):
    assert read_back(spark.createDataFrame([row], schema)) == {1: ([("user", "q"), ("assistant", "a")], "a")}


def test_unknown_layout_names_its_fields(spark):
    with pytest.raises(ValueError, match="body"):
        format_chats(spark.createDataFrame([(1, "x")], "conv_id long, body string"))


def test_rows_of_different_layouts_in_one_table(spark):
    """Made-up chats: one row fills messages, one prompt and completion, one nothing."""
    schema = "conv_id long, messages array<struct<role:string,content:string>>, prompt string, completion string"
    rows = [(1, [("user", "a"), ("assistant", "b")], None, None), (2, None, "c", "d"), (3, None, None, None), (4, None, None, "e")]
    got = sorted(tuple(r) for r in canonical_turns(spark.createDataFrame(rows, schema)).collect())
    assert got == [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (2, 0, "user", "c"), (2, 1, "assistant", "d"), (4, 0, "user", ""), (4, 1, "assistant", "e")]
