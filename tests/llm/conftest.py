"""Rows that the tests of the corpus operators share."""

from __future__ import annotations

import random

import pytest

WORDS = {
    "en": "the of and to in that is was he for it with as his on be at by had not are but from or have they which one you were".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero sus le ha me si sin sobre".split(),
}


def prose(seed: int, n: int, lang: str = "en") -> str:
    """``n`` words in lines that end like sentences."""
    pick = random.Random(seed)
    words = [pick.choice(WORDS[lang]) + str(pick.choice(["", "", ",", "er", "ly"])) for _ in range(n)]
    return "\n".join(" ".join(words[i : i + 12]) + "." for i in range(0, n, 12))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty, blank, repeated, very short and very long texts, with rare characters among them."""
    long = prose(1, 30_000)
    return [None, "", " \n\t ", "a", "ß İ K ſ 漢字 \U0001f600 é \x85  ", prose(2, 60), prose(2, 60), long, long, prose(3, 5), "1 2 3", "'s's it's\n\n ' x"]


@pytest.fixture(scope="session")
def documents(spark, odd_texts):
    """The odd texts with null and tied labels, a repeated row, and columns named like those of the operators."""
    names = ["size", "digest", "shard", "node", "count", "fingerprint", "root", "_text", "weight", "n_words", "before", "kind"]
    rows = [(i, t, ["en", None, "de"][i % 3], ["b", None, "a"][i % 3], None if t is None else len(t), *["x"] * len(names)) for i, t in enumerate(odd_texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names)
    return spark.createDataFrame([*rows, rows[5]], schema).repartition(3)
