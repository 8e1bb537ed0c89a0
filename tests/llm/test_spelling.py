"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from forecourt.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def by_brute_force(texts: list[str | None], min_length: int, min_count: int, factor: int) -> dict:
    runs = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    counts = {w: n for w, n in Counter(runs).items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= factor * n else None
    rows = {}
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, n, len(near[w]), counts[form[w]] if form[w] else None)
    return rows


def found(frame) -> dict:
    rows = frame.collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["".join(rng.choice("abÉz") for _ in range(rng.randint(1, 9))) for _ in range(500)]
    words += ["garantie"] * 400 + ["garantee"] * 30 + ["Garante"] * 2 + ["voiture", "voitures", "voitre"] * 5 + ["Ünterwegs", "ünterwegs"] * 3
    rng.shuffle(words)
    texts = [rng.choice([" ", "\n", "-", "1"]).join(words[k : k + 40]) for k in range(0, len(words), 40)]
    return texts + texts[:3] + [None, "", " 42 ", "q" * 70_000, "q" * 70_000, "q" * 69_999 + " " + "q" * 69_999]


@pytest.mark.parametrize("min_length, block_words", [(7, 256), (1, 256), (2, 8)])
def test_variants_equal_brute_force(spark, monkeypatch, min_length, block_words):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)  # small blocks cut every larger group
    texts = made_up_texts()
    frame = spark.createDataFrame([(t, "a", 1) for t in texts], "text string, word string, n int").repartition(4)
    expected = by_brute_force([t if t is None or len(t) < 60_000 else "" for t in texts], min_length, 2, 10)
    expected |= {"q" * 70_000: (None, "q" * 70_000, 2, 1, None), "q" * 69_999: (None, "q" * 69_999, 2, 1, None)}
    assert found(spelling.spelling_variants(frame, min_length=min_length)) == expected


def test_roots_follow_chains(spark):
    texts = ["bonjour " * 5000, "bonjoure " * 500, "bonjouree " * 50, "bonjoureee " * 5]
    rows = found(spelling.spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string")))
    assert rows["bonjoureee"] == ("bonjouree", "bonjour", 5, 1, 50) and rows["bonjour"][:2] == (None, "bonjour")


def test_no_words(spark, no_documents):
    assert spelling.spelling_variants(no_documents).count() == 0


def test_factor_must_order_words(spark, no_documents):
    with pytest.raises(ValueError):
        spelling.spelling_variants(no_documents, factor=1)
