"""Secret scans against plain patterns and a search of all ways to tell a value. All secrets here are made up."""

from __future__ import annotations

import math
import random
import re

import pytest

from forecourt.llm import credentials

PATTERNS = {
    "assign": (r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def known_spans(text: str | None) -> list[tuple]:
    spans = []
    for rank, (kind, (pattern, group, length)) in enumerate(PATTERNS.items()):
        spans += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text or "") if len(m[group]) >= length]
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    pieces = ["password", "PassWD", "secret", "ToKen", "api_key", "apikey", '"', "'", " ", "  ", ":", "=", "é", "\n", "\U0001f511", "AKIA", "akia"]
    texts = []
    for _ in range(300):
        words = [rng.choice(pieces) if rng.random() < 0.7 else "".join(rng.choice("0123456789abcdefAKI_/") for _ in range(rng.randint(1, 40))) for _ in range(30)]
        texts.append("".join(words))
    return texts + [None, "", "f" * 70_000, "password=token: abcdefgh12", "AKIA" * 5 + "x", "token = '" + "ab" * 16 + "'"]


def test_known_forms_equal_plain_patterns(spark):
    texts = made_up_texts()
    rows = [(None if k % 10 == 0 else k // 2, t, "x", 1, "y") for k, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, value string, row int, spans string").repartition(4)
    found = [(r.doc_id, [tuple(s)[:3] for s in r.spans if s.kind != "guess"]) for r in credentials.find_secrets(frame).collect()]
    order = lambda row: (-1 if row[0] is None else row[0], row[1])
    assert sorted(found, key=order) == sorted([(r[0], known_spans(r[1])) for r in rows], key=order)


def cheapest(value: str, words: dict[str, float]) -> float:
    """The least bits over all ways to cut a short value into parts."""
    signs = lambda part: sum(math.log2(10 if c.isdigit() else 26 if c.isalpha() else 33) for c in part)
    parts = {}
    for find in (lambda v: credentials._words(v, words), credentials._dates, credentials._repeats, credentials._walks):
        for start, end, bits in find(value):
            parts[start, end] = min(bits, parts.get((start, end), math.inf))

    def rest(at: int) -> float:
        if at == len(value):
            return 0.0
        cuts = range(at + 1, len(value) + 1)
        return min(credentials.PART_BITS + min(signs(value[at:end]), parts.get((at, end), math.inf)) + rest(end) for end in cuts)

    return rest(0)


def test_guesses_equal_a_search_of_all_parts():
    rng = random.Random(2)
    words = {"summer": 9.0, "sum": 7.0, "merry": 12.0, "dragon": 11.0}
    pieces = ["summer", "Merry", "DRAGON", "2019", "1.12.1999", "abab", "aaaa", "qwer", "zxcv", "7", "x", "!", "Q"]
    for _ in range(60):
        value = "".join(rng.choice(pieces) for _ in range(3))[:12]
        assert credentials.guess_bits(value, words) == pytest.approx(cheapest(value, words))


def test_parts_are_found():
    signs = lambda value: len(value) * math.log2(26)
    assert credentials.guess_bits("qwertyuiop", {}) < 20 < signs("qwertyuiop")
    assert credentials.guess_bits("abcabcabcabc", {}) < 20
    assert credentials.guess_bits("24/12/2018", {}) < 22
    assert credentials.guess_bits("kxvqzjwpgh", {}) == pytest.approx(2 + signs("kxvqzjwpgh"))


def test_values_that_are_hard_to_guess(spark):
    hard = ['passphrase: "vQ9#kd!2Lm;xZ"', "mot de passe = tr0Ub4;dour&3xK", "see https://ann:kJ8$wq!zP4nd@host/x", "Contraseña: Zx9;qLw!82hT"]
    easy = ["passphrase: summer2019", "pwd = qwertyuiop", "credentials: aaaaaaaaaaaaaaaa", "the password of summer", "senha: 24-12-2018", "https://ann:summer@host"]
    prose = ["a summer like any other summer"] * 200
    texts = hard + easy + prose
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.spans for r in credentials.find_secrets(frame).collect()}
    said = ["vQ9#kd!2Lm;xZ", "tr0Ub4;dour&3xK", "kJ8$wq!zP4nd", "Zx9;qLw!82hT"]
    for k, value in enumerate(said):
        assert [texts[k][s.start : s.end] for s in rows[k]] == [value] and rows[k][0].kind == "guess"
    assert all(rows[k] == [] for k in range(len(hard), len(texts)))


def test_no_rows(spark, no_documents):
    assert credentials.find_secrets(no_documents).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents(spark, data_dir, folder):
    import hashlib

    from forecourt.llm import jobs

    base = f"{data_dir}/{folder}"
    expected = []
    for doc_id, text in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect():
        spans = known_spans(text)
        counts = [sum(s[0] == kind for s in spans) for kind in PATTERNS]
        expected.append((doc_id, *counts, hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()))
    rows = jobs.scan_for_secrets(spark, base).collect()
    assert sorted(tuple(r)[:5] for r in rows) == sorted(expected)
    assert all(r.spans.count(",") + bool(r.spans) >= r.n_assign + r.n_access + r.n_hex for r in rows)
