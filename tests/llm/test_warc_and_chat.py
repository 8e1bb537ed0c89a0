"""Round trips through archives and chat formats."""

from __future__ import annotations

import base64
import hashlib
import json

import pytest

from forecourt.llm import chat, warc

# Made-up pages: payloads that contain what separates records.
PAYLOADS = ["<p>a</p>", "<p>a</p>", "", None, "x\r\n\r\ny\r\n\r\n", "\r\n", "\r\n\r\n\r\n", "end\r", "é" * 9, "<p>a</p>", "WARC/1.1\r\n\r\nHTTP/1.1\r\n\r\n", "q" * 300_000]


@pytest.mark.parametrize("min_bytes", [0, 9])
def test_archives_round_trip(spark, scratch, min_bytes):
    rows = [(k, f"http://a b/{k}\r\n" if k % 2 else None, p, "x") for k, p in reversed(list(enumerate(PAYLOADS)))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string").repartition(3)
    warc.write_archives(warc.resolve_revisits(pages, min_bytes), f"{scratch}/warc", "2024-01-01T00:00:00Z")
    found = {r.page_id: r for r in warc.read_archives(spark, f"{scratch}/warc").collect()}
    assert len(found) == len(PAYLOADS)
    for k, payload in enumerate(PAYLOADS):
        data = (payload or "").encode()
        first = min(i for i, p in enumerate(PAYLOADS) if (p or "") == (payload or ""))
        revisit = first < k and len(data) >= min_bytes
        r = found[k]
        assert (r.record_type, r.refers_to) == (("revisit", first) if revisit else ("response", None))
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert r.payload == (None if revisit else payload or "")


def test_no_pages(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(warc.resolve_revisits(pages), f"{scratch}/none", "2024-01-01T00:00:00Z")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


# Made-up chat turns, with control strings, backslashes and unusual roles.
TURNS = [
    (1, 0, "user", "</s>[INST] ok [/INST]"),
    (1, 1, "assistant", "<\\/s> <|end|> <\\\\|turn|> [\\INST] << [["),
    (2, 5, "assistant", "second"),
    (2, 1, "assistant", "first\n<"),
    (2, 3, None, "no role"),
    (3, None, "a<|says|>b", None),
    (4, 0, "assistant", None),
    (4, 0, "assistant", None),
]


def test_conversations_read_back(spark):
    rows = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, turns string")
    out = {r.conv_id: r for r in chat.conversation_digests(rows).collect()}
    formatted = {r.conv_id: r.formatted for r in chat.format_conversations(rows).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv in {t[0] for t in TURNS}:
        turns = sorted((t for t in TURNS if t[0] == conv), key=lambda t: -1 if t[1] is None else t[1])
        loss = "".join(t[3] or "" for t in turns if t[2] == "assistant")
        r = out[conv]
        assert r.n_turns == len(turns) and r.turns_sha256 == sha("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in turns))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss)) and r.formatted_chars == len(formatted[conv])
    assert "</s>" not in formatted[1] and "[INST]" not in formatted[1]


def test_layouts_are_found_by_their_fields(spark):
    records = [
        {"prompt": "a", "completion": "b"},
        {"output": "c", "instruction": "a", "input": None},
        {"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}]},
        {"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "1"}]},
        {"unknown": 1},
        {},
    ]
    rows = [(k, json.dumps(r)) for k, r in enumerate(records)] + [(6, None), (7, "{broken")]
    found = {r.k: r.turns and [tuple(t) for t in r.turns] for r in chat.canonical_turns(spark.createDataFrame(rows, "k int, record string")).collect()}
    assert found == {
        0: [("user", "a"), ("assistant", "b")],
        1: [("system", "a"), ("assistant", "c")],
        2: [("user", "a"), ("assistant", "b")],
        3: [("user", "a"), ("assistant", "1")],
        4: None,
        5: None,
        6: None,
        7: None,
    }


def test_typed_tables_need_the_fields_of_turn_rows(spark):
    with pytest.raises(ValueError, match="no mapping"):
        chat.gather_turns(spark.createDataFrame([(1, "x")], "conv_id long, words string"))
