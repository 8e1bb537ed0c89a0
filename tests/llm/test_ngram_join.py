"""The n-gram join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from forecourt.llm.components import connected_components
from forecourt.llm.ngram_join import near_duplicates
from forecourt.llm.sketch import occurrences
from forecourt.llm.words import mix

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    sets = {k: shingles(t) for k, t in rows}
    group = {k: k for k in sets}
    holders: dict[tuple, list[int]] = {}
    for k, s in sets.items():
        for g in s:
            holders.setdefault(g, []).append(k)
    for a in sorted(sets):
        near = {b for g in sets[a] for b in holders[g] if b > a}
        for b in near:
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


def found(frame) -> dict[int, tuple[int, int]]:
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame).collect()}


def test_made_up_documents(documents):
    expected = brute_force([(r.doc_id, r.text) for r in documents.collect()])
    assert len({c for _, c in expected.values()}) < len(expected) - 8
    assert found(documents) == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables(spark, data_dir, folder):
    docs = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").dropDuplicates(["doc_id"]).cache()
    assert found(docs) == brute_force([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])


def test_no_documents(no_documents):
    assert found(no_documents) == {}


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(8, 40)] + [(5, 5), (3, 2), (2, 3)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {k: 100 for k in range(100, 161)} | {k: 7 for k in range(7, 40)} | {2: 2, 3: 2}
    assert {r.id: r.component for r in rows} == expected


def test_groups_of_near_copies_of_all_sizes(spark):
    """Made-up copies of two texts, each with edits of its own or of a shared pool, some cut short."""
    rng = random.Random(3)
    pool = [f"pool{k}" for k in range(12)]
    rows = []
    for start in (0, 1000):
        base = [f"w{start + k}" for k in range(120)]
        for k in range(150):
            words = base[: 120 - rng.choice((0, 0, 1, 5, 12, 25))]
            for _ in range(rng.randrange(9)):
                words[rng.randrange(len(words))] = rng.choice((f"own{start + k}", rng.choice(pool)))
            if k % 10 == 0:
                words += [f"tail{k % 20}-{j}" for j in range(30)]
            rows.append((start + k, " ".join(words)))
    expected = brute_force(rows)
    assert 10 < len({c for _, c in expected.values()}) < 250
    assert found(spark.createDataFrame(rows, "doc_id long, text string")) == expected


def test_single_hashes_of_a_large_table_are_known(spark):
    """Of 30 million hashes, one in a thousand repeats, up to nine times."""
    size = 1_000_000
    rare = mix(np.arange(30 * size, 30 * size + 1000, dtype=np.uint64))

    def hashes(column):
        for k in column.to_pylist():
            yield np.concatenate((mix(np.arange(k * size, (k + 1) * size, dtype=np.uint64)), rare if k < 9 else rare[:0]))

    table = occurrences(spark.range(30, numPartitions=8), hashes)
    assert table.may_repeat(rare).all()
    assert table.may_repeat(mix(np.arange(size, dtype=np.uint64))).mean() < 0.08
    assert 8 <= np.median(table.count(rare)) <= 9
