"""Quality measures against a brute-force version, and verdicts on small made-up documents."""

from __future__ import annotations

import random
from collections import Counter

from learnrank.llm.quality_rules import judge_quality, measure_documents
from learnrank.llm.store import stored
from tests.llm.samples import sample_texts, words


def brute_force(text):
    text, w = text or "", words(text)
    windows = [tuple(w[k : k + 8]) for k in range(len(w) - 7)]
    times = Counter(windows)
    repeated = {k + j for k, x in enumerate(windows) if times[x] > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if words(x)]
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def prose(rnd, words_of):
    return " ".join(rnd.choice(words_of) for _ in range(150)) + "."


def test_measures_equal_brute_force(spark):
    rnd = random.Random(8)
    rows = sample_texts() + [(5000 + k, "\n".join(rnd.choice(["a b", "a b ", "", "# $", "c d e f g h i j k"]) for _ in range(30))) for k in range(40)]
    docs = spark.createDataFrame([(d, t, "en", 3) for d, t in rows], "doc_id long, text string, lang string, n_words int")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = {r.doc_id: tuple(r[n] for n in names) for r in measure_documents(docs).collect()}
    assert got == {d: brute_force(t) for d, t in rows}


def test_menus_and_noise_go_and_prose_stays(spark):
    rnd = random.Random(2)
    english = ["the", "of", "and", "to", "in", "that", "river", "stone", "walks", "evening", "letter", "quiet"]
    german = ["der", "die", "und", "den", "von", "zu", "Wasser", "Stein", "geht", "Abend", "Brief", "leise"]
    rows = [(k, prose(rnd, english), "en") for k in range(30)] + [(100 + k, prose(rnd, german), "de") for k in range(30)]
    rows += [(200, prose(rnd, english), None), (201, prose(rnd, english), "xx")]
    noise = [(300, prose(rnd, english).replace(" ", "### "), "en"), (301, prose(rnd, german).upper(), "de"), (302, "too short", "en"), (303, None, "en"), (304, "", None)]
    docs = spark.createDataFrame(rows + noise, "doc_id long, text string, lang string")
    judged = judge_quality(stored(measure_documents(docs), "test"))
    assert {r.doc_id for r in judged.where("kept").collect()} == {r[0] for r in rows}
    assert judge_quality(measure_documents(docs.limit(0))).collect() == []
