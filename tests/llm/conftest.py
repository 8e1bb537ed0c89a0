"""Rows that every text operator must take: made up, with nulls, ties, repeats and long texts."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, row string, target string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7))) for _ in range(n))


def made_up_documents() -> list[tuple]:
    rng = random.Random(7)
    texts = [None, "", "   ", "\n\n", "one", "One", "a b c d", "x ý   z", "\t\x0b tab \x0c\r\n end ", "</s>[INST]" * 3]
    base = sentence(rng, 120)
    texts += [base, base, base.upper(), base + " tail words here"]
    for k in range(12):  # near copies of one text, each with other edits
        words = base.split()
        for _ in range(k % 5):
            words[rng.randrange(len(words))] = sentence(rng, 1)
        texts.append(" ".join(words))
    passage = sentence(rng, 60)
    texts += [f"{sentence(rng, 80)}\nShared line.\n{passage}\n{sentence(rng, 50)}" for _ in range(12)]
    texts += ["word " * 30_000, sentence(rng, 20_000), "z" * 70_000]
    rows = [(k, t, None if k % 9 == 0 else "en", None if k % 7 == 0 else f"s{k % 3}", None, "a", "b", None) for k, t in enumerate(texts)]
    return rows


@pytest.fixture(scope="session")
def documents(spark):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame(made_up_documents(), SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
