"""Fast exact encoding with a byte-pair vocabulary file, inside Spark tasks.

Every different piece of text is encoded once; repeated pieces come from a bounded table. The
vocabulary's own library encodes them, but for the bulk, pieces of printable Latin-1 characters,
whose merges a faster library makes from the same file. A piece begins at a single space between two characters that
aren't white space. No token of the supported vocabularies (those that split text before
merging, white space apart or at the front of a word) crosses such a place, so the ids of
the pieces, one after another, are those of the whole text.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Pieces that one Python worker remembers.
MOST_PIECES = 500_000

_SPACES_TOGETHER = re.compile(r"\s\s")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_ENCODERS: dict[bytes, "Encoder"] = {}


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Send a vocabulary file (a few MB, whatever the corpus) to all executors."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def pieces(text: str) -> list[str]:
    """Cut a text at its single spaces; all pieces but the first have lost one leading space."""
    return _SINGLE_SPACE.split(text) if _SPACES_TOGETHER.search(text) else text.split(" ")


#: How a byte-level vocabulary that names no pattern of its own splits text before merging.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_PLAIN = re.compile(r"(?:[\n!-;=-~\u00A1-\u00FF]|<(?!\|))+(?<!\n)")
_WORD_END = "\0"
#: Stands, between spaces, behind each of several pieces encoded together; no plain piece holds it.
_PIECE_END = "\1"


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class _Merges:
    """A vocabulary whose ids are the order of its merges: single bytes, then word ends, then merges."""

    def __init__(self, vocabulary: str):
        about = json.loads(vocabulary)
        model, letters = about["model"], _byte_letters()
        suffix, of_letter = model["end_of_word_suffix"] or "", {x: b for b, x in enumerate(letters)}
        names = letters + ([x + suffix for x in letters] if suffix else [])
        names += ["".join(x.split(" ") if isinstance(x, str) else x) for x in model["merges"]]
        ids = [model["vocab"][name] for name in names]
        first = len(names) - len(model["merges"])
        if max(ids[:first]) != first - 1 or ids[first:] != sorted(ids[first:]):
            raise ValueError("the vocabulary's ids don't follow the order of its merges")
        plain = lambda name: (name.removesuffix(suffix), _WORD_END) if suffix and name.endswith(suffix) else (name, "")
        ranks = {bytes(of_letter[x] for x in word) + end.encode(): k for k, (word, end) in zip(ids, map(plain, names), strict=True)}
        splits = [x["pattern"]["Regex"] for x in about["pre_tokenizer"].get("pretokenizers", []) if x["type"] == "Split"]
        pattern = splits[0] if splits else _PATTERN
        lower = any(x["type"] == "Lowercase" for x in (about["normalizer"] or {}).get("normalizers", []))
        self.words = regex.compile(pattern) if suffix else None
        self.lower = lower
        self.ranks = tiktoken.Encoding("ranks", pat_str=r"[^\x00]+\x00" if suffix else pattern, mergeable_ranks=ranks, special_tokens={})

        self.piece_end = self._ids(f" {_PIECE_END}")

    def _ids(self, text: str) -> np.ndarray:
        if self.lower:
            text = text.lower()
        if self.words:
            text = _WORD_END.join(self.words.findall(text)) + _WORD_END
        return self.ranks.encode_to_numpy(text, disallowed_special=())

    def after_space(self, parts: list[str]) -> list[bytes]:
        """Ids of each plain piece with the space that it stood behind."""
        if not parts:
            return []
        ids = self._ids(" " + f" {_PIECE_END} ".join(parts) + f" {_PIECE_END}").astype("<u4", copy=False)
        ends = np.flatnonzero(ids == self.piece_end[-1]) + 1
        first, last = [0, *(4 * ends[:-1]).tolist()], (4 * (ends - len(self.piece_end))).tolist()
        data = ids.tobytes()
        return [data[a:b] for a, b in zip(first, last, strict=True)]


class Encoder:
    """Token ids of texts as arrays of unsigned 32-bit numbers."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merges = _Merges(vocabulary)
        self.known: dict[str, bytes] = {}

    def merge(self, texts: list[str]) -> list[list[int]]:
        """Ids by the library, without added special tokens."""
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _folded(self, text: str) -> str:
        """Fold case early where the vocabulary does so anyway: then more pieces are known."""
        if self.merges.lower and "<|" not in text:
            try:
                text.encode("latin-1")
            except UnicodeEncodeError:
                return text
            return text.lower()
        return text

    def after_space(self, parts: set[str]) -> dict[str, bytes]:
        """Ids of each piece with the space that it stood behind."""
        others = [x for x in parts if not _PLAIN.fullmatch(x)]
        found = dict(zip(others, (array("I", ids).tobytes() for ids in self.merge([" " + x for x in others])), strict=True))
        plain = list(parts.difference(others))
        found.update(zip(plain, self.merges.after_space(plain), strict=True))
        return found

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text; none for a null text."""
        for group in _groups(texts):
            cut = [pieces(self._folded(text)) for text in group]
            needed = set()
            for parts in cut:
                needed.update(parts[1:])
            if len(self.known) > MOST_PIECES:
                self.known.clear()
            self.known.update(self.after_space(needed.difference(self.known)))
            first = self.merge([parts[0] for parts in cut])
            for ids, parts in zip(first, cut, strict=True):
                yield array("I", ids).tobytes() + b"".join(map(self.known.__getitem__, parts[1:]))


def _groups(texts: Iterable[str | None], limit: int = 1_000_000) -> Iterator[list[str]]:
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size > limit:
            yield group
            group, size = [], 0
    if group:
        yield group


def encoder_of(vocabulary: Broadcast) -> Encoder:
    """The worker's encoder for a shared vocabulary; later tasks of the worker find it warm."""
    key = hashlib.sha256(vocabulary.value.encode()).digest()
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(vocabulary.value)
    return _ENCODERS[key]
