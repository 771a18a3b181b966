"""Web archives (WARC 1.1): writing captures, reading them back, assembling transactions.

A capture is three records: the request, the response (or a revisit that refers to an
earlier response with the same payload) and metadata. Request and metadata name their
response in WARC-Concurrent-To, by which a reader puts the capture together again.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import staged

END = "\r\n"
BETWEEN = END * 2
RECORDS = ("record_id string, type string, date string, target_uri string, "
           "concurrent_to array<string>, payload_digest string, payload_bytes long, "
           "digest_matches boolean, fields map<string,string>, payload binary")
RESPONSES = ("response", "revisit")
PARTS = ("request", "metadata")
BODY = "record_id: string, date: string, target_uri: string, fields: string"


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _record_id(kind: str) -> Column:
    """A name for one record, unique by the row's page, payload and place."""
    name = F.md5(F.concat_ws("/", F.lit(kind), "page", "sha1", "place"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
        name, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _record(headers: list[tuple[str, Column]], block: Column) -> Column:
    """One record as text; headers with a null value are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(END))
             for name, value in [*headers, ("Content-Length", F.octet_length(block))]]
    return F.concat(F.lit(f"WARC/1.1{END}"),
                    *[F.coalesce(line, F.lit("")) for line in lines], F.lit(END), block)


def write_archives(pages: DataFrame, path: str, *, date: str, least_bytes: int = 0) -> None:
    """Write one capture per row of ``pages`` (page_id, url, html) as compressed archives.

    Of rows with equal payloads of ``least_bytes`` or more, the one with the smallest
    page_id keeps the payload; the others become revisits of it. Rows that share that
    page_id all keep it. A null html is an empty payload; a null page_id comes after all
    others; a null url becomes an address made from the page_id.
    """
    html = F.coalesce("html", F.lit(""))
    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    # Line ends would break a header, so control characters are taken out of addresses.
    uri = F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7F]", ""), F.concat(F.lit("urn:page:"), page))
    rows = pages.select("page_id", page.alias("page"), uri.alias("uri"), html.alias("html"),
                        F.sha1(html).alias("sha1"))
    order = F.struct(F.col("page_id").isNull().alias("last"), "page_id")
    first = (rows.groupBy("sha1").agg(F.min(F.struct(order.alias("order"), "uri")).alias("kept"))
             .select(F.col("sha1").alias("kept_sha1"), "kept"))
    to_base32 = F.pandas_udf(lambda hexes: hexes.map(lambda x: base32(bytes.fromhex(x))), "string")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=UTF-8{END}"
                          "Content-Length: "), F.octet_length("html"), F.lit(BETWEEN))
    revisit = ((F.octet_length("html") >= least_bytes)
               & ~F.col("page_id").eqNullSafe(F.col("kept.order.page_id")))
    rows = (rows.join(first, F.col("sha1") == F.col("kept_sha1"))
            .withColumn("place", F.monotonically_increasing_id())
            .withColumns({"revisit": revisit, "http": http,
                          "digest": F.concat(F.lit("sha1:"), to_base32("sha1"))}))
    response = _record_id("response")
    common = [("WARC-Date", F.lit(date)), ("WARC-Target-URI", F.col("uri"))]
    seen = F.col("revisit")
    records = [
        _record([("WARC-Type", F.lit("request")), ("WARC-Record-ID", _record_id("request")),
                 ("WARC-Concurrent-To", response), *common,
                 ("Content-Type", F.lit("application/http; msgtype=request"))],
                F.lit(f"GET / HTTP/1.1{BETWEEN}")),
        _record([("WARC-Type", F.when(seen, "revisit").otherwise("response")),
                 ("WARC-Record-ID", response), *common,
                 ("WARC-Payload-Digest", F.col("digest")),
                 ("WARC-Profile", F.when(seen, F.lit(
                     "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
                 ("WARC-Refers-To-Target-URI", F.when(seen, F.col("kept.uri"))),
                 ("WARC-Refers-To-Date", F.when(seen, F.lit(date))),
                 ("Content-Type", F.lit("application/http; msgtype=response"))],
                F.concat("http", F.when(seen, "").otherwise(F.col("html")))),
        _record([("WARC-Type", F.lit("metadata")), ("WARC-Record-ID", _record_id("metadata")),
                 ("WARC-Concurrent-To", response), *common,
                 ("Content-Type", F.lit("application/warc-fields"))],
                F.concat(F.lit("page-id: "), "page", F.lit(f"{END}refers-to-page-id: "),
                         F.when(seen, F.coalesce(F.col("kept.order.page_id").cast("string"),
                                                 F.lit(""))).otherwise(""), F.lit(END))),
    ]
    # Every record ends with two line ends; the text writer adds the last pair.
    (rows.select(F.concat_ws(BETWEEN, *records).alias("value"))
     .write.option("lineSep", BETWEEN).option("compression", "gzip").text(path))


def _headers(lines: list[bytes]) -> list[tuple[str, str]]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return [(name.strip().lower(), value.strip()) for name, _, value in pairs]


def parse_records(stream: BinaryIO, *, keep_payload: bool) -> Iterator[dict]:
    """The records of one archive in order, each block read by its stated length."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record should begin here, not {line[:40]!r}")
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line)
        pairs = _headers(lines)
        head = dict(pairs)
        length = int(head["content-length"])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(f"record {head.get('warc-record-id')} is cut short")
        kind = head.get("warc-type")
        record = {
            "record_id": head.get("warc-record-id"), "type": kind, "date": head.get("warc-date"),
            "target_uri": head.get("warc-target-uri"),
            "concurrent_to": [value for name, value in pairs if name == "warc-concurrent-to"],
            "payload_digest": head.get("warc-payload-digest"), "payload_bytes": None,
            "digest_matches": None, "fields": None, "payload": None}
        if kind in RESPONSES:
            top, _, payload = block.partition(b"\r\n\r\n")
            record["fields"] = dict(_headers(top.split(b"\r\n")[1:]))
            if kind == "response":
                found = f"sha1:{base32(hashlib.sha1(payload).digest())}"
                record["digest_matches"] = found == (record["payload_digest"] or found)
                record["payload_digest"] = found
                record["payload_bytes"] = len(payload)
                record["payload"] = payload if keep_payload else None
            else:  # a revisit leaves the payload out but keeps the headers that came with it
                size = record["fields"].get("content-length", "")
                record["payload_bytes"] = int(size) if size.isdigit() else None
        elif head.get("content-type") == "application/warc-fields":
            record["fields"] = dict(_headers(block.strip().split(b"\r\n")))
        yield record


def read_archives(spark: SparkSession, path: str, *, keep_payload: bool = True) -> DataFrame:
    """All records of the ``.gz`` archives under ``path``, put together where a file allows it.

    Request and metadata records that belong to a response or revisit of their own file stand
    in its row, in the columns of these names; other records have rows of their own. A task
    holds one compressed archive (2 GB at most), its small records and one payload at a time.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [field.split()[0] for field in RECORDS.split(", ")] + list(PARTS)
        for content in (content for batch in batches for content in batch["content"]):
            rows: list[dict] = []
            size = 0
            for record in _joined_records(content, keep_payload):
                rows.append(record)
                size += len(record["payload"] or b"") + 500
                if size > 1 << 23:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=columns)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    parts = "".join(f", {name} struct<{BODY}>" for name in PARTS)
    return files.select("content").mapInPandas(parse, RECORDS + parts)


def _joined_records(content: bytes, keep_payload: bool) -> Iterator[dict]:
    """The records of one archive, those of a capture as one.

    The first pass keeps the small records and the names of all captures, the second
    completes each capture as it comes by, so that no payload has to wait for its parts.
    """

    def records(**settings) -> Iterator[dict]:
        return parse_records(gzip.GzipFile(fileobj=io.BytesIO(content)), **settings)

    small, belongs = {}, set()
    for record in records(keep_payload=False):
        if record["type"] in RESPONSES:
            belongs.add((record["record_id"], record["record_id"]))
            belongs.update((record["record_id"], part) for part in record["concurrent_to"])
        else:
            small[record["record_id"]] = record
    captures = {capture for capture, _ in belongs}
    belongs.update((capture, name) for name, record in small.items()
                   for capture in record["concurrent_to"] if capture in captures)
    own: dict[tuple[str, str], str] = {}
    for capture, name in belongs:
        if name in small:
            place = capture, small[name]["type"]
            own[place] = min(name, own.get(place, name))
    placed = {name for _, name in belongs}
    for record in records(keep_payload=keep_payload):
        if record["type"] in RESPONSES:
            for kind in PARTS:
                part = small.get(own.get((record["record_id"], kind)))
                record[kind] = part and {
                    "record_id": part["record_id"], "date": part["date"],
                    "target_uri": part["target_uri"],
                    "fields": None if part["fields"] is None else json.dumps(
                        part["fields"], ensure_ascii=False, separators=(",", ":"))}
            yield record
        elif record["record_id"] not in placed:
            yield record | dict.fromkeys(PARTS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per response or revisit: capture_id, response, request, metadata.

    Records belong together when either names the other in WARC-Concurrent-To. Those that lie
    in one archive were joined when it was read; only captures that lack a part there are
    joined with the records left over from all archives. A capture without a request or metadata
    record has null there; of several, the one with the smallest record id is taken. Records
    that name no known response are left out.
    """
    answers = F.col("type").isin(*RESPONSES)
    response = F.struct(*[c for c in records.columns if c not in ("concurrent_to", *PARTS)])
    capture = [F.col("record_id").alias("capture_id"), response.alias("response"), *PARTS]
    lacking = F.col("request").isNull() | F.col("metadata").isNull()
    whole = records.where(answers & ~lacking).select(*capture)

    left = records.where(~answers | lacking)
    named = left.select("record_id", "type", F.explode("concurrent_to").alias("other"))
    links = (named.where(~answers).select(F.col("record_id").alias("part"), F.col("other").alias("capture_id"))
             .union(named.where(answers).select("other", "record_id")).distinct())
    body = F.struct("record_id", "date", "target_uri", F.to_json("fields").alias("fields"))
    found = (left.where(F.col("type").isin(*PARTS))
             .select(F.col("record_id").alias("part"), "type", body.alias("body"))
             .join(links, "part").groupBy("capture_id")
             .agg(*[F.min(F.when(F.col("type") == kind, F.col("body"))).alias(f"other_{kind}")
                    for kind in PARTS]))
    completed = (left.where(answers).select(*capture).join(found, "capture_id", "left")
                 .select("capture_id", "response",
                         *[F.coalesce(kind, f"other_{kind}").alias(kind) for kind in PARTS]))
    return whole.union(completed)


def archived_captures(pages: DataFrame, path: str, **settings) -> DataFrame:
    """Write ``pages`` to ``path`` and return the captures read back, with their payloads."""
    write_archives(pages, path, **settings)
    # Stored whole, so that a caller who reads a few columns doesn't take payloads out of them.
    return assemble_captures(staged(read_archives(pages.sparkSession, path), "captures"))
