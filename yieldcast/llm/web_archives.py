"""Web archives (WARC): writing captures as records and assembling captures from records.

A capture is a transaction: the response, or a revisit record where an equal payload
is archived already, and the request and metadata beside it. They name each other
with WARC-Concurrent-To, in either direction. Archives are gzip-compressed text files
whose records end in two line breaks, so Spark's text source writes and reads
them on any file system; a file is read as one stream, one record at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldcast.session import ship_package, stored, work_dir

END = "\r\n\r\n"
#: Begins every record and splits a file into them; what it splits inside a record is joined again.
#: No end of it is also its beginning, so that a reader finds it wherever its buffers end.
BEGIN = "WARC/1."
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD = "record_id string, type string, concurrent_to array<string>, refers_to string, url string, date string, payload_digest string, payload_bytes long, payload binary"


def base32(digits: Column) -> Column:
    """A SHA-1 given as hexadecimal digits in upper-case base32: four signs for each five digits."""
    groups = [F.conv(F.substring(digits, 5 * g + 1, 5), 16, 10).cast("int") for g in range(8)]
    signs = [F.substring(F.lit(BASE32), F.shiftright(n, 15 - 5 * k).bitwiseAND(31) + 1, F.lit(1)) for n in groups for k in range(4)]
    return F.concat(*signs)


def _record(kind: str, record_id: Column, headers: dict[str, Column], block: Column) -> Column:
    """A record without its closing line breaks; headers that are null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in headers.items()]
    return F.concat(
        F.lit(f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <"), record_id, F.lit(">\r\n"),
        *(F.coalesce(x, F.lit("")) for x in lines),
        F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(END), block,
    )


def write_captures(captures: DataFrame, path: str, date: str, revisit_bytes: int = 0, id_col: str = "capture_id", url_col: str = "url", payload_col: str = "payload") -> None:
    """Write a request, a response or revisit, and a metadata record for each row.

    Of rows with equal payloads of at least `revisit_bytes` bytes, the one with
    the largest id is a response, and the others are revisits that refer to it.
    The payload may be text (written in UTF-8) or binary; null is empty. `date`
    is the capture time as WARC-Date has it. Line breaks in urls become spaces;
    a null url leaves its headers out. Record ids are urn:capture:<id>:<type>,
    and the type of revisits is also `response` there. Rows without an id are
    left out; ids must be unique.
    """
    rows = captures.select(
        F.col(id_col).cast("long").alias("capture_id"),
        F.regexp_replace(F.col(url_col), r"[\r\n]", " ").alias("url"),
        F.coalesce(F.col(payload_col).cast("string"), F.lit("")).alias("payload"),
    ).where("capture_id IS NOT NULL")
    digests = rows.where(F.octet_length("payload") >= revisit_bytes).select("capture_id", F.unhex(F.sha1("payload")).alias("digest"))
    digests = stored(digests, work_dir(captures.sparkSession, "captures"), "digests")
    repeated = digests.groupBy("digest").agg(F.max("capture_id").alias("original"), F.count("*").alias("rows")).where("rows > 1")
    revisits = digests.join(repeated, "digest").where("capture_id != original").select("capture_id", "original")
    # sizes and digests are taken again from the payload, which is cheaper than moving them
    rows = rows.join(revisits.hint("shuffle_hash"), "capture_id", "left").withColumn("bytes", F.octet_length("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload")).withColumn("digest", base32(F.col("sha1")))

    def name(kind: str, number: str = "capture_id") -> Column:
        return F.concat(F.lit("urn:capture:"), F.col(number).cast("string"), F.lit(f":{kind}"))

    def named(kind: str, number: str = "capture_id") -> Column:
        return F.concat(F.lit("<"), name(kind, number), F.lit(">"))

    common = {"WARC-Date": F.lit(date), "WARC-Target-URI": F.col("url")}
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit(END))
    answer = common | {"WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")), "Content-Type": F.lit("application/http;msgtype=response")}
    revisit = answer | {"WARC-Profile": F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"), "WARC-Refers-To": named("response", "original")}
    beside = common | {"WARC-Concurrent-To": named("response")}
    records = F.array(
        _record("request", name("request"), beside | {"Content-Type": F.lit("application/http;msgtype=request")}, F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1" + END))),
        F.when(F.col("original").isNull(), _record("response", name("response"), answer, F.concat(http, F.col("payload")))).otherwise(_record("revisit", name("response"), revisit, http)),
        _record("metadata", name("metadata"), beside | {"Content-Type": F.lit("application/warc-fields")}, F.concat(F.lit("payloadBytes: "), F.col("bytes").cast("string"), F.lit("\r\n"))),
    )
    rows.select(F.explode(records)).write.option("lineSep", END).option("compression", "gzip").text(path)


def _headers(head: bytes) -> dict[str, list[str]]:
    found: dict[str, list[str]] = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        found.setdefault(name.strip().lower(), []).append(value.strip())
    return found


def _parsed(head: dict[str, list[str]], block: bytes) -> dict:
    def last(name: str, headers: dict[str, list[str]] = head) -> str | None:
        return headers.get(name, [None])[-1] or None

    def ids(name: str) -> list[str]:
        return [x.strip("<>") for x in head.get(f"warc-{name}", []) if x.strip("<>")]

    payload, size = block, len(block)
    if (last("content-type") or "").startswith("application/http"):
        http, _, payload = block.partition(END.encode())
        size = len(payload)
        if last("warc-type") == "revisit":  # the payload is elsewhere; its size is in the headers
            told = last("content-length", _headers(http)) or ""
            size = int(told) if told.isdigit() else None
    return {
        "record_id": (ids("record-id") or [None])[-1], "type": last("warc-type"), "concurrent_to": ids("concurrent-to"),
        "refers_to": (ids("refers-to") or [None])[-1], "url": last("warc-target-uri"), "date": last("warc-date"),
        "payload_digest": (last("warc-payload-digest") or "").rpartition(":")[2] or None, "payload_bytes": size, "payload": payload,
    }


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "array<string>": pa.list_(pa.string())}
    schema = pa.schema([(n, kinds.get(t, pa.string())) for n, t in (c.split() for c in RECORD.split(", "))])
    found: list[dict] = []
    # a record so far: its file, its bytes, and how many there must be (None until its headers are whole)
    source, parts, have, need, waiting = None, [], 0, None, 0

    def close() -> None:
        if need is not None and have >= need:
            head, _, block = b"".join(parts).partition(END.encode())
            head = _headers(head)
            found.append(_parsed(head, block[: int(head["content-length"][-1])]))

    for batch in batches:
        for file, chunk in zip(batch["file"].to_pylist(), batch["value"]):
            chunk = chunk.as_py()
            if file == source and parts and (need is None or have < need):  # the record itself has what begins records
                parts += [BEGIN.encode(), chunk]
                have += len(BEGIN) + len(chunk)
            else:
                close()
                source, parts, have, need = file, [chunk] if chunk[1:3] == b"\r\n" else [], len(chunk), None
            if need is None and END.encode() in (top := b"".join(parts)):
                top = top.partition(END.encode())[0]
                size = _headers(top).get("content-length", [""])[-1]
                if size.isdigit():
                    need = len(top) + len(END) + int(size)
                else:
                    parts = []  # not a record
            waiting += len(chunk)
            if waiting > 8 << 20:
                yield pa.RecordBatch.from_pylist(found, schema)
                found, waiting = [], 0
    close()
    yield pa.RecordBatch.from_pylist(found, schema)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the gzip-compressed archives at `path`, with its payload.

    For records of HTTP messages the payload is the body. payload_bytes is the
    size of the full payload; a revisit takes it from the HTTP headers it kept.
    concurrent_to has all ids that the record names. A last record that is cut
    short is left out.
    """
    ship_package(spark)
    text = spark.read.option("lineSep", BEGIN).text(path)
    return text.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("value")).mapInArrow(_records, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: capture (the response's record id), response, request and metadata (all of them).

    A request or metadata record belongs to the response that it names, that names
    it, or that another record it names belongs to in one of these ways. One that
    leads to no response gives a row without a response, under the first id it
    names. Of repeated responses or requests of a capture one is kept, of repeated
    metadata all. Other record types are left out.
    """
    answer = F.col("type").isin("response", "revisit")
    body = F.struct("record_id", "type", "refers_to", "url", "date", "payload_digest", "payload_bytes", "payload")
    side = F.struct("record_id", "date", "payload")
    # what leads from record to record is small beside the responses' payloads, so the archives are read twice
    narrow = records.where(answer | F.col("type").isin("request", "metadata")).select(
        "record_id", "type", "concurrent_to", "date", F.when(~answer, F.col("payload")).alias("payload")
    )
    narrow = stored(narrow, work_dir(records.sparkSession, "captures"), "links")
    answers = narrow.where(answer).select("record_id", F.explode(F.array_union(F.array("record_id"), "concurrent_to")).alias("id"))
    owners = answers.groupBy("id").agg(F.min("record_id").alias("owner"))
    sides = narrow.where(~answer)
    named = sides.select("record_id", F.explode(F.array_union("concurrent_to", F.array("record_id"))).alias("id")).join(owners, "id")
    direct = named.groupBy("record_id").agg(F.min("owner").alias("owner"))
    # over a record beside it, such as metadata that names the request
    over = sides.select(F.col("record_id").alias("from"), F.explode("concurrent_to").alias("record_id")).join(direct, "record_id")
    over = over.groupBy(F.col("from").alias("record_id")).agg(F.min("owner").alias("over"))
    placed = sides.join(direct, "record_id", "left").join(over, "record_id", "left")
    capture = F.coalesce("owner", "over", F.get("concurrent_to", 0), "record_id")
    beside = placed.groupBy(capture.alias("capture")).agg(
        F.first(F.when(F.col("type") == "request", side), ignorenulls=True).alias("request"),
        F.collect_list(F.when(F.col("type") == "metadata", side)).alias("metadata"),
    )
    responses = records.where(answer).groupBy(F.col("record_id").alias("capture")).agg(F.first(body).alias("response"))
    both = responses.join(beside, "capture", "full_outer")
    return both.select("capture", "response", "request", F.coalesce("metadata", F.array()).alias("metadata"))
