"""Quality rules: repetition counts, and divergence from what a language normally looks like.

Each document gets two histograms: its characters by class, and its most common function
words. Summed over all documents of a language they give that language's reference, and
the Jensen-Shannon distance to it (0: same shares, 1: nothing in common) tells menus,
symbol noise and shouting from prose. Short texts have noisy histograms, so a minimum length
guards each comparison. Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnrank.llm.store import stored
from learnrank.llm.words import SPACE_CLASS
from learnrank.sources.tables import read_raw

#: Function words by language; the languages listed here have references of their own.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "that"],
    "de": ["der", "die", "und", "den", "von", "zu"],
    "fr": ["de", "la", "le", "et", "les", "des"],
    "es": ["de", "la", "que", "el", "en", "los"],
}
#: Character classes; digits, lower-case and all other letters form one more class.
CHARACTER_CLASSES = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", ".,;:'\"-()", "!?", "#*$%&|<>@{}[]\\^~_=+/"]

#: Largest distance from the language's reference, and the length from which it counts.
MAX_CHARACTER_DISTANCE, LEAST_CHARACTERS = 0.2, 200
MAX_WORD_DISTANCE, LEAST_WORDS = 0.35, 60

#: Base rules: least words, window length for repeats, and most repeated words in percent.
MIN_WORDS, REPEAT_WINDOW, MAX_REPEAT_PERCENT = 20, 8, 30

_WORD_LIST = sorted({w for words in COMMON_WORDS.values() for w in words})
_MARKS = "".join(chr(1 + k) for k in range(len(CHARACTER_CLASSES)))
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "character_distance", "word_distance")
_HISTOGRAMS = ("characters", "common")


def _bind(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` (an expression that names it repeatedly)."""
    return F.transform(F.array(value), body)[0]


def _count(text: Column, mark: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(mark)))


def split_on_space(text: Column) -> Column:
    """The words of a text as an array; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"{SPACE_CLASS}+"), lambda w: w != "")


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Words that lie in windows of ``window`` words found twice or more in the same text."""

    def covered(marked: Column) -> Column:
        places = F.sort_array(F.transform(F.filter(marked, lambda x: x["twice"]), lambda x: x["place"]))
        steps = lambda p: F.transform(p, lambda x, k: F.least(F.coalesce(F.get(p, k + 1) - x, F.lit(window)), F.lit(window)))
        return _bind(places, lambda p: F.aggregate(steps(p), F.lit(0), lambda a, x: a + x))

    def neighbours(s: Column) -> Column:
        same = lambda x, other: F.coalesce(other["hash"] == x["hash"], F.lit(False))
        return F.transform(s, lambda x, k: F.struct((same(x, F.get(s, k + 1)) | (F.when(k > 0, same(x, F.get(s, k - 1))).otherwise(False))).alias("twice"), x["place"].alias("place")))

    def of_hashes(h: Column) -> Column:
        pairs = F.transform(h, lambda x, k: F.struct(x.alias("hash"), k.alias("place")))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_bind(_bind(F.sort_array(pairs), neighbours), covered))

    return _bind(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.when(F.size(h) <= window, 0).otherwise(_bind(_window_hashes(h, window), of_hashes))).cast("long")


def _with_later(step: int):
    return lambda h: F.transform(h, lambda x, k: F.xxhash64(x, F.get(h, k + step)))


def _window_hashes(hashes: Column, window: int) -> Column:
    """One hash for each run of ``window`` values, from hashes of runs of 2, 4, 8 and so on."""
    n_windows, size = F.size(hashes) - window + 1, 1
    while size < window:
        step = min(size, window - size)
        hashes = _bind(hashes, _with_later(step))
        size += step
    return F.slice(hashes, 1, n_windows)


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def character_histogram(text: Column) -> Column:
    """Characters of each class, then all others that aren't white space (close to it: marks and blanks count once)."""
    classes = "".join(CHARACTER_CLASSES)
    marks = "".join(_MARKS[k] * len(c) for k, c in enumerate(CHARACTER_CLASSES))
    folded = F.translate(F.coalesce(text, F.lit("")), classes + " \n\t\r", marks)
    return _bind(folded, lambda t: _bind(F.array(*[_count(t, m) for m in _MARKS]), lambda n: F.concat(n, F.array(F.length(t) - F.aggregate(n, F.lit(0), lambda a, x: a + x)))))


def word_histogram(words: Column) -> Column:
    """Occurrences of each common word, A-Z folded, then all other words."""
    longest = max(map(len, _WORD_LIST))
    known = F.array(*map(F.lit, _WORD_LIST))
    short = lambda w: F.filter(F.transform(F.filter(w, lambda x: F.length(x) <= longest), lambda x: F.array_position(known, F.lower(x))), lambda k: k > 0)
    counts = lambda p: F.array(*[F.size(p) - F.size(F.array_remove(p, k + 1)) for k in range(len(_WORD_LIST))])
    return _bind(words, lambda w: _bind(_bind(short(w), counts), lambda n: F.concat(n, F.array(F.size(w) - F.aggregate(n, F.lit(0), lambda a, x: a + x)))))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def _shares(counts: Column) -> Column:
    """Each bin's share of a histogram; nulls if it is empty."""
    return _bind(counts, lambda c: _bind(_total(c), lambda n: F.transform(c, lambda x: F.when(n > 0, x / n))))


def jensen_shannon_distance(counts: Column, reference: Column) -> Column:
    """Square root of the Jensen-Shannon divergence in bits between two histograms; null if one is empty."""
    part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(F.when(p.isNotNull(), 0.0))
    terms = F.zip_with(_shares(counts), _shares(reference), lambda p, q: (part(p, (p + q) / 2) + part(q, (p + q) / 2)) / 2)
    return F.sqrt(F.greatest(_total(terms), F.lit(0.0)))


def measure_documents(docs: DataFrame) -> DataFrame:
    """Add the base measures and both histograms (``characters``, ``common``) to every document."""
    text, words = F.coalesce(F.col("text"), F.lit("")), F.col("_words")
    docs = docs.drop(*_MEASURES, *_HISTOGRAMS)
    return docs.withColumn("_words", split_on_space(text)).select(
        *docs.columns,
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words"),
        character_histogram(text).alias("characters"),
        word_histogram(words).alias("common"),
    )


def language_references(measured: DataFrame) -> dict[str, dict[str, list[float]]]:
    """For each listed language that occurs, the median share of every bin of both histograms.

    Medians show what is usual in a language; odd documents, however long, don't bend them.
    """
    sizes = {"characters": len(CHARACTER_CLASSES) + 1, "common": len(_WORD_LIST) + 1}
    shares = measured.where(F.col("lang").isin(*COMMON_WORDS)).select("lang", *[_shares(F.col(name)).alias(name) for name in sizes])
    medians = [F.percentile_approx(F.col(name)[k], 0.5, 1000).alias(f"{name}_{k}") for name, n in sizes.items() for k in range(n)]
    # At most one row for each listed language.
    rows = shares.groupBy("lang").agg(*medians).collect()
    return {r.lang: {name: [r[f"{name}_{k}"] or 0.0 for k in range(n)] for name, n in sizes.items()} for r in rows}


def _distance(name: str, references: dict[str, dict[str, list[float]]]) -> Column:
    """Distance of a histogram to the reference of the document's language, or else to the closest one."""
    if not references:
        return F.lit(0.0)
    distances = {language: jensen_shannon_distance(F.col(name), F.array(*map(F.lit, x[name]))) for language, x in references.items()}
    own = F.coalesce(*[F.when(F.col("lang") == language, d) for language, d in distances.items()])
    closest = F.array_min(F.array(*distances.values()))
    return F.coalesce(F.when(F.col("lang").isin(*references), own).otherwise(closest), F.lit(0.0))


def judge_quality(measured: DataFrame) -> DataFrame:
    """Add a verdict to measured documents; pass a stored table, as it is read twice.

    Added: ``base_failed`` (too few words or too many repeated ones), ``character_distance``
    and ``word_distance`` to the language's reference, and ``kept``: not failed, and no
    distance beyond its limit in a text long enough to tell. A null text counts as empty and
    fails; a document of a null or unlisted language is compared with the language that it is
    closest to. An empty input gives an empty result.
    """
    references = language_references(measured)
    judged = measured.withColumns({"character_distance": _distance("characters", references), "word_distance": _distance("common", references)})
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    odd_characters = (F.col("word_chars") >= LEAST_CHARACTERS) & (F.col("character_distance") > MAX_CHARACTER_DISTANCE)
    odd_words = (F.col("n_words") >= LEAST_WORDS) & (F.col("word_distance") > MAX_WORD_DISTANCE)
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & ~odd_characters & ~odd_words)


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_raw(spark, folder, "documents").select("doc_id", "text", "lang")
    judged = judge_quality(stored(measure_documents(docs).drop("text"), "measures"))
    return judged.select("doc_id", *_MEASURES)
