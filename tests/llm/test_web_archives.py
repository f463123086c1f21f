"""Archives written and read back, on pages made up for the test."""

from __future__ import annotations

import base64
import hashlib

from pyspark.sql import functions as F

from yieldcast.llm.web_archives import BEGIN, END, RECORD, assemble_captures, read_records, write_captures
from yieldcast.session import work_dir

BETWEEN = END + BEGIN
TRICKY = f"a{END}b{BETWEEN}0\r\nContent-Length: 3{END}xyz{BETWEEN}"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def round_trip(spark, rows, **options):
    path = work_dir(spark, "archives")
    pages = spark.createDataFrame([(i, u, p, "x") for i, u, p in rows], "capture_id long, url string, payload string, digest string")
    write_captures(pages.repartition(3), path, "2024-01-01T00:00:00Z", **options)
    return {x.capture: x for x in assemble_captures(read_records(spark, path)).collect()}


def test_every_capture_comes_back(spark):
    rows = [
        (1, "http://a/", "same"), (2, "http://b/", "same"), (3, None, "same"), (4, "http://c/\r\nX: y", None), (5, "u", ""), (6, "u", TRICKY),
        (7, "u", TRICKY), (8, "u", "é" * 300_000), (9, "u", END), (10, "u", BETWEEN), (11, f"http://{BEGIN}0/", BEGIN), (12, "u", "\r\n\r"), (None, "u", "lost"),
    ]
    got = round_trip(spark, rows)
    assert len(got) == 12
    last = {p or "": i for i, _, p in rows if i}
    for i, url, text in rows[:-1]:
        x, payload = got[f"urn:capture:{i}:response"], (text or "").encode()
        assert x.response.payload_digest == digest(payload)
        assert x.response.payload_bytes == len(payload)
        keeper = last[text or ""]
        if keeper == i:
            assert (x.response.type, x.response.refers_to, bytes(x.response.payload)) == ("response", None, payload)
        else:
            assert (x.response.type, x.response.refers_to) == ("revisit", f"urn:capture:{keeper}:response")
        assert x.response.url == (url.replace("\r\n", "  ") if url else None)
        assert x.request.record_id == f"urn:capture:{i}:request"
        assert [m.record_id for m in x.metadata] == [f"urn:capture:{i}:metadata"]


def test_short_payloads_are_not_revisits_and_no_rows(spark):
    got = round_trip(spark, [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")], revisit_bytes=4)
    assert [got[f"urn:capture:{i}:response"].response.type for i in (1, 2, 3, 4)] == ["response", "response", "revisit", "response"]
    assert round_trip(spark, []) == {}


def test_many_small_captures(spark):
    """More records than fit a reader's buffer, ending in parts of what ends a record."""
    path = work_dir(spark, "archives")
    ends = F.element_at(F.array(*(F.lit(x) for x in ["", "\r", "\r\n", "\r\n\r", END, "W", "WARC", "WARC/1"])), (F.col("id") % 8 + 1).cast("int"))
    pages = spark.range(150_000).select(F.col("id").alias("capture_id"), F.lit("u").alias("url"), F.concat(F.repeat(F.lit("x"), (F.col("id") % 97).cast("int")), ends).alias("payload"))
    write_captures(pages.repartition(2), path, "2024-01-01T00:00:00Z", revisit_bytes=1 << 20)
    records = read_records(spark, path)
    assert {r["type"]: r["count"] for r in records.groupBy("type").count().collect()} == dict.fromkeys(["request", "response", "metadata"], 150_000)
    back = records.where("type = 'response'").select(F.regexp_extract("record_id", r"(\d+)", 1).cast("long").alias("capture_id"), F.col("payload").cast("string").alias("payload"))
    assert back.exceptAll(pages.select("capture_id", "payload")).isEmpty()


def test_responses_that_name_their_request(spark):
    """Records made up for the test, as crawlers write them: the response names the request, metadata names either."""
    def record(name, kind, *to):
        return (name, kind, list(to), None, "u", "d", None, 1, b"x")

    rows = [
        record("a", "response", "a-ask", "a-more"), record("a-ask", "request"), record("a-more", "metadata"), record("a-note", "metadata", "a-ask"),
        record("b", "response"), record("b-ask", "request", "b"), record("b-note", "metadata", "other", "b"),
        record("lost-ask", "request", "gone"), record("alone", "metadata"), record("info", "warcinfo"), record("c", "revisit"), record("c", "revisit"),
    ]
    got = {x.capture: x for x in assemble_captures(spark.createDataFrame(rows, RECORD)).collect()}
    assert {k: (x.response and x.response.record_id, x.request and x.request.record_id, sorted(m.record_id for m in x.metadata)) for k, x in got.items()} == {
        "a": ("a", "a-ask", ["a-more", "a-note"]), "b": ("b", "b-ask", ["b-note"]), "gone": (None, "lost-ask", []), "alone": (None, None, ["alone"]), "c": ("c", None, []),
    }
