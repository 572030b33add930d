"""Token counts with a shortcut for words that are whole tokens.

Before the job starts, every string of the vocabulary is encoded alone. Those that come out
as one token are proven to be whole tokens: wherever one stands as a word, it counts one,
without merging. Only the remaining words are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnrank.llm.tokens import MOST_PIECES, Encoder, _groups, encoder_of, pieces, share_vocabulary, vocabulary_path
from learnrank.sources.tables import read_raw

_REST: dict[int, dict[str, int]] = {}


def whole_tokens(encoder: Encoder) -> frozenset[str]:
    """Words (without their leading space) that the vocabulary encodes as one token after a space."""
    decoded = encoder.tokenizer.decode_batch([[k] for k in range(encoder.tokenizer.get_vocab_size())], skip_special_tokens=False)
    words = sorted({text[1:] for text in decoded if text.startswith(" ") and len(pieces(text[1:])) == 1})
    return frozenset(word for word, ids in zip(words, encoder.merge([" " + word for word in words]), strict=True) if len(ids) == 1)


def _counter(vocabulary: Broadcast, whole: Broadcast):
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder, single = encoder_of(vocabulary), whole.value
        rest = _REST.setdefault(id(encoder), {})
        for texts in batches:
            totals = []
            for group in _groups(texts):
                cut = [pieces(text) for text in group]
                merged = [[x for x in parts[1:] if x not in single] for parts in cut]
                if len(rest) > MOST_PIECES:
                    rest.clear()
                missing = encoder.after_space(set().union(*merged).difference(rest))
                rest.update({x: len(ids) // 4 for x, ids in missing.items()})
                first = encoder.merge([parts[0] for parts in cut])
                totals += [len(ids) + len(parts) - 1 - len(others) + sum(map(rest.__getitem__, others)) for ids, parts, others in zip(first, cut, merged, strict=True)]
            yield pd.Series(totals, dtype="int64")

    return F.pandas_udf(count, "long")


def count_tokens(docs: DataFrame, vocabulary_file: str, text_column: str = "text") -> DataFrame:
    """Add ``n_tokens``: tokens of each whole text, without begin, end or padding tokens.

    Special strings inside a text are special tokens, as is the library's default. A null
    or empty text has no tokens. An input column ``n_tokens`` is replaced, others pass through.
    """
    spark = docs.sparkSession
    vocabulary = share_vocabulary(spark, vocabulary_file)
    whole = spark.sparkContext.broadcast(whole_tokens(Encoder(vocabulary.value)))
    return docs.withColumn("n_tokens", _counter(vocabulary, whole)(F.coalesce(F.col(text_column), F.lit(""))))


def token_counts_job(spark: SparkSession, folder: str, token_limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    docs = read_raw(spark, folder, "documents").select("doc_id", "text")
    counted = count_tokens(docs, vocabulary_path("byte_bpe_50k.json"))
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > token_limit).alias("over_limit"))
