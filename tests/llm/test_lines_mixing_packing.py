"""Line removal, source mixing and packing on small and odd tables."""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections import Counter, defaultdict

import pytest

from forecourt.llm import lines, mixing, packing

WHITE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_lines_that_many_documents_hold_go(documents, scratch):
    docs = [(r.doc_id, r.text or "") for r in documents.collect()]
    keys = lambda t: [x.strip(WHITE).translate(LOWER) for x in t.split("\n")]
    held = Counter(k for _, t in docs for k in set(keys(t)) if k)
    expected = {d: "\n".join(x for x, k in zip(t.split("\n"), keys(t), strict=True) if held[k] < 3) for d, t in docs}
    store = lines.index_in_batches(documents, f"{scratch}/runs", batches=5, fanout=2)
    assert [len(level) for level in store.runs] == [1, 0, 1]
    rows = store.clean(documents, min_docs=3).collect()
    assert {r.row.doc_id: r.kept_text for r in rows} == expected
    assert all(r.n_lines - r.n_dropped == (len(expected[r.row.doc_id].split("\n")) if r.n_lines > r.n_dropped else 0) for r in rows)


def test_lines_of_no_documents(no_documents, scratch):
    assert lines.index_in_batches(no_documents, scratch).clean(no_documents, 2).count() == 0


def test_targets_stop_at_the_cap(spark):
    sizes = {"a": 10, "b": 1000, "c": 500, None: 300, "d": 0}
    rows = mixing.share_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (5, 2, 1), 3.0).collect()
    found = {r.source: r.target for r in rows}
    weight = {"a": 5, "b": 2, "c": 1, "d": 5, None: 2}
    # By hand: "a" and "d" stop at 30 and 0; the rest share 1780 as 2 : 1 : 2, where null stops at 900.
    assert found == pytest.approx({"a": 30, "d": 0, "b": 1780 * 2 / 5, "c": 1780 / 5, None: 1780 * 2 / 5})
    assert sum(found.values()) == pytest.approx(sum(sizes.values())) and len(weight) == 5


def test_mix_meets_targets_and_repeats(documents, no_documents):
    rows = mixing.mix(documents).collect()
    assert len(rows) == documents.count() and mixing.mix(no_documents).count() == 0
    taken, target = defaultdict(int), {}
    for r in rows:
        words = r.copies * r["size"] + r.part
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.row.text or "")) and 0 <= words <= 3 * r["size"]
        taken[r.row.source] += words
        target[r.row.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    again = mixing.mix(documents.repartition(3)).collect()
    assert {r.row.doc_id: (r.copies, r.part) for r in rows} == {r.row.doc_id: (r.copies, r.part) for r in again}


def test_copies_are_whole_and_near_the_target(documents):
    mixed = mixing.mix(documents)
    out = mixing.copies(mixed)
    assert out.columns == documents.columns
    texts = {r.doc_id: r.text for r in documents.collect()}
    words, longest, target = defaultdict(int), defaultdict(int), {}
    for r in mixed.collect():
        target[r.row.source], longest[r.row.source] = r.target, max(longest[r.row.source], r["size"])
    for r in out.collect():
        assert r.text == texts[r.doc_id]
        words[r.source] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    assert all(abs(words[s] - target[s]) <= longest[s] / 2 + 1 for s in target)


def test_packing_places_every_id_once(documents, no_documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1] for r in documents.collect()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(documents).collect():
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(part)}I", *part)) and r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length, r.tier))
    for found, length in [(pieces[d], len(ids[d])) for d in ids] + [([x[:2] for x in s], None) for s in sequences.values()]:
        at = 0
        for start, n in sorted(found):
            assert start == at and n > 0
            at += n
        assert length in (None, at)
    lengths = [(sum(x[1] for x in s), s[0][2]) for s in sequences.values()]
    assert all(n <= tier for n, tier in lengths) and sum(n < tier for n, tier in lengths) <= documents.rdd.getNumPartitions()
    assert packing.pack(no_documents).count() == 0
