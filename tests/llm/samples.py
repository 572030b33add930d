"""Small made-up documents for the corpus tests, with odd rows among them."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def sample_texts(seed: int = 1, count: int = 60) -> list[tuple[int, str | None]]:
    """Documents that share passages, copies with small edits, and null, blank and very long texts."""
    rnd = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)] + ["Été", "ñandú", "x y", "“q”", "𝒳𝒴"]
    make = lambda n: " ".join(rnd.choice(vocabulary) for _ in range(n))
    shared = [make(20), make(14), make(60)]
    rows: list[tuple[int, str | None]] = []
    for k in range(count):
        parts = [make(rnd.randint(0, 50)), rnd.choice(shared), make(rnd.randint(0, 30))]
        rows.append((k * 3 + 1, rnd.choice([" ", "\n", " \t "]).join(parts[: rnd.randint(1, 3)])))
    base = make(80).split(" ")
    for k in range(12):
        copy = list(base)
        for _ in range(rnd.randint(0, 4)):
            copy[rnd.randrange(len(copy))] = rnd.choice(vocabulary)
        rows.append((1000 - k, " ".join(copy)))
    rows += [(2000, None), (2001, ""), (2002, " \n\t "), (2003, "one"), (2004, "a b c"), (2005, "A B C")]
    rows += [(2006, make(6000)), (2007, rows[3][1]), (2008, "same " * 40), (2009, "same " * 40)]
    rnd.shuffle(rows)
    return rows
