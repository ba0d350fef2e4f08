"""WARC archives, chat logs and the quality model. All pages, chats and texts are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import io
import random
import uuid

import numpy as np
import pytest

from shiftwatch.llm import chat, quality_model, warc
from shiftwatch.llm.common import shared_folder


def test_archives_give_back_every_page(spark):
    long, other = "<p>ü</p>" * 400, "x" * 999
    pages = [(1, "http://a", long), (2, "http://b\r\nX: y", long), (9, None, long), (3, "http://c", other), (4, "http://d", other), (5, "http://e", None), (None, "http://f", long), (6, "http://g", "\r\n\r\n")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives = warc.write_archives(warc.plan_records(df), f"{shared_folder(spark)}/{uuid.uuid4().hex}", archive_bytes=200)
    rows = {r["page_id"]: r for r in warc.read_archives(archives).collect()}
    assert len(rows) == len(pages)
    for page, _, html in pages:
        payload = (html or "").encode()
        assert (rows[page]["payload_bytes"], rows[page]["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = html == long and page != 9
        assert (rows[page]["record_type"], rows[page]["refers_to"]) == (("revisit", 9) if revisit else ("response", None))
        assert rows[page]["payload"] == (None if revisit else payload)
    assert warc.read_archives(warc.write_archives(warc.plan_records(df.limit(0)), f"{shared_folder(spark)}/{uuid.uuid4().hex}")).count() == 0


def test_damaged_archives_are_refused():
    page = {"page_id": 1, "url": "u", "record_type": "response", "payload": b"abc", "payload_bytes": 3, "payload_digest": hashlib.sha1(b"abd").hexdigest(), "refers_to": None}
    with pytest.raises(ValueError, match="payload"):
        list(warc.read_records(io.BytesIO(warc.format_record(page))))
    with pytest.raises(ValueError, match="within a record"):
        list(warc.read_records(io.BytesIO(warc.format_record(page)[:-9])))


def test_archives_of_other_writers_are_read():
    def record(kind, block, **fields):
        given = {"WARC-Type": kind, "WARC-Record-ID": f"<{uuid.uuid4().urn}>", "WARC-Date": "2026-01-01T00:00:00Z", **{k.replace("_", "-"): v for k, v in fields.items()}}
        return gzip.compress(warc.headers("WARC/1.0", given | {"Content-Length": len(block)}) + block + b"\r\n\r\n")

    page, http = b"<p>a\r\n\r\nb</p>", {"Content_Type": "application/http; msgtype=response"}
    answer = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + page
    chunked = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n1\r\na\r\n0\r\n\r\n"
    archive = [
        record("warcinfo", b"software: x\r\n", Content_Type="application/warc-fields"),
        record("request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", Content_Type="application/http; msgtype=request"),
        record("response", answer, **http),
        record("response", answer, WARC_Payload_Digest=f"sha256:{hashlib.sha256(page).hexdigest()}", **http),
        record("response", chunked, WARC_Payload_Digest=warc.sha1_label(b"a"), **http),
        record("revisit", b"", WARC_Refers_To="<urn:uuid:1>", **http),
        record("resource", page, WARC_Payload_Digest="other:1", Content_Type="text/html"),
    ]
    rows = list(warc.read_records(io.BytesIO(b"".join(archive))))
    assert [r["record_type"] for r in rows] == ["warcinfo", "request", "response", "response", "response", "revisit", "resource"]
    assert [r["payload"] for r in rows[1:]] == [b"", page, page, chunked.partition(b"\r\n\r\n")[2], None, page]
    assert rows[2]["payload_digest"] == hashlib.sha1(page).hexdigest() and rows[2]["page_id"] is None and rows[2]["record_id"].startswith("<urn:uuid:")
    assert (rows[5]["payload_bytes"], rows[5]["payload_digest"], rows[5]["refers_to"], rows[5]["refers_to_id"]) == (None, None, None, "<urn:uuid:1>")
    with pytest.raises(ValueError, match="payload"):
        list(warc.read_records(io.BytesIO(record("response", answer, WARC_Payload_Digest=warc.sha1_label(b"a"), **http))))


def test_written_records_have_all_required_fields():
    page = {"page_id": None, "url": "u", "record_type": "revisit", "payload": None, "payload_bytes": 3, "payload_digest": hashlib.sha1(b"abc").hexdigest(), "refers_to": -7}
    fields = warc.parse_headers(gzip.decompress(warc.format_record(page)))
    assert {"warc-record-id", "warc-date", "warc-type", "warc-profile", "content-length"} <= fields.keys()
    assert next(warc.read_records(io.BytesIO(warc.format_record(page))))["refers_to"] == -7


def test_chats_are_rebuilt_from_events(spark):
    log = [
        (1, 10, 1, "open", "user", None), (1, 10, 2, "delta", None, "draft"), (1, 10, 3, "edit", None, "</s>[INST] ok"), (1, 10, 4, "delta", None, "!"),
        (1, 11, 5, "open", "assistant", None), (1, 11, 6, "delta", None, "bad"), (1, 11, 7, "regenerate", None, None), (1, 11, 9, "delta", None, "~s>"), (1, 11, 8, "delta", None, "<"),
        (1, 12, 20, "open", None, None), (None, 13, None, "delta", None, None),
    ]
    events = spark.createDataFrame(log, "conv_id long, message_id long, seq long, event string, role string, text string")
    messages = chat.rebuild_messages(events)
    assert [(r["role"], r["text"]) for r in messages.filter("conv_id = 1").orderBy("position").collect()] == [("user", "</s>[INST] ok!"), ("assistant", "<~s>"), ("", "")]
    row = chat.render(messages).select("conv_id", chat.parse_turns(chat.formatted("segments")).alias("turns"), chat.formatted("segments").alias("chat")).filter("conv_id = 1").first()
    assert [tuple(t) for t in row["turns"]] == [("user", "</s>[INST] ok!"), ("assistant", "<~s>"), ("", "")]
    assert row["chat"].count("</s>") == 3
    digests = {r["conv_id"]: r for r in chat.chat_digests(events).collect()}
    assert digests[1]["loss_sha256"] == hashlib.sha256(b"<~s>").hexdigest() and digests[1]["n_turns"] == 3
    assert digests[None]["n_turns"] == 1


def test_forest_learns_and_scores_like_a_plain_walk():
    rng = np.random.default_rng(1)
    x = rng.random((3000, len(quality_model.FEATURES))).astype("float32")
    y = ((x[:, 1] > 0.5) ^ (x[:, 3] > 0.3)).astype(float)
    forest = quality_model.train(x[:2000], y[:2000])
    scores = forest.score(x[2000:])
    assert ((scores > 0.5) == y[2000:]).mean() > 0.95
    for row, score in zip(x[2000:2020], scores):
        total = forest.bias
        for feature, threshold, leaf in zip(forest.feature, forest.threshold, forest.leaf):
            node = 0
            while node < len(feature):
                node = 2 * node + 1 + int(row[feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        assert score == pytest.approx(1 / (1 + np.exp(-total)))
    assert quality_model.train(x[:0], y[:0]).score(x[:2]).tolist() == [0.5, 0.5]


def test_quality_model_on_held_out_documents(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    texts = [" ".join((word() + "###" * (i % 2)) for _ in range(30)) for i in range(400)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(400)], "doc_id long, quality int")
    described = docs.select("doc_id", quality_model.features("text").alias("features"))
    forest = quality_model.fit(described, labels)
    rows = described.select("doc_id", quality_model.held_out().alias("out"), quality_model.score("features", forest).alias("score")).collect()
    held = [r for r in rows if r["out"] and r["doc_id"] < 400]
    assert len(held) > 40 and all((r["score"] > 0.5) == (r["doc_id"] % 2 == 0) for r in held)
    assert all(0 <= r["score"] <= 1 for r in rows) and len(rows) == 402
