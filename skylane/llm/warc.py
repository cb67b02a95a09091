"""Web archives: writing pages as WARC records and assembling captures when reading them back.

A capture is written as a request, a response (or a revisit, if an earlier response has the same
payload) and a metadata record; the first and last name the second as concurrent. Reading joins
the records through these identifiers into one nested row per capture.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylane.llm.common import broadcast_if_few, staged

MIN_REVISIT_BYTES = 100
FILE_BYTES = 32 << 20
END = "\r\n"
RECORD = (
    "record_id string, type string, concurrent_to string, refers_to string, target_uri string, "
    "fields map<string,string>, payload_bytes long, payload_digest string, payload string"
)


def _record(headers: dict[str, Column], block: Column) -> Column:
    """A record without its closing line ends; headers with a null value are left out."""
    lines = [F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit(END))).otherwise("") for name, value in headers.items()]
    return F.concat(F.lit(f"WARC/1.1{END}"), *lines, F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(END + END), block)


def write_pages(pages: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z") -> None:
    """Write ``page_id, url, html`` as gzipped WARC files of about FILE_BYTES of text.

    Of pages with equal payloads of MIN_REVISIT_BYTES or more, the one with the smallest page_id is the response and the
    others revisit it; among rows that repeat a page_id one is chosen. A null html is an empty payload; a null url gives no target.
    """
    html = F.coalesce("html", F.lit(""))
    uuid = F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))
    rows = pages.select("page_id", F.col("url").alias("url"), html.alias("html"), F.octet_length(html).alias("n"), F.sha2(html, 256).alias("digest"), uuid.alias("id"))
    rows = staged(rows, "pages")
    same = rows.where(F.col("n") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.min(F.struct("page_id", "id")).alias("first"), F.count(F.lit(1)).alias("copies"))
    same = staged(same.where("copies > 1").select("digest", F.col("first.id").alias("first")), "repeated-payloads")
    rows = rows.join(broadcast_if_few(same, 200_000), "digest", "left")
    revisit = F.coalesce(F.col("first") != F.col("id"), F.lit(False))
    target = F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")
    of = {"WARC-Date": F.lit(date), "WARC-Target-URI": target}
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.col("n").cast("string"), F.lit(END + END))
    main = _record(
        {
            "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": F.col("id"),
            "WARC-Refers-To": F.when(revisit, F.col("first")),
            "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.col("digest")),
            "Content-Type": F.lit("application/http; msgtype=response"),
            **of,
        },
        F.when(revisit, http).otherwise(F.concat(http, "html")),
    )

    def beside(kind: str, content: str, block: Column) -> Column:
        own = F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))
        return _record({"WARC-Type": F.lit(kind), "WARC-Record-ID": own, "WARC-Concurrent-To": F.col("id"), "Content-Type": F.lit(content), **of}, block)

    request = beside("request", "application/http; msgtype=request", F.concat(F.lit("GET "), F.coalesce(target, F.lit("/")), F.lit(f" HTTP/1.1{END}{END}")))
    metadata = beside("metadata", "application/warc-fields", F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(END)))
    size = rows.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    files = (size[0] + 1000 * size[1]) // FILE_BYTES + 1
    # Every record ends with two line ends, which the text writer adds; one text row holds a capture's three.
    capture = F.concat(request, F.lit(END * 2), main, F.lit(END * 2), metadata)
    rows.repartition(files, "id").select(capture.alias("value")).write.option("lineSep", END * 2).option("compression", "gzip").text(path)


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")) != b"":
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def parse(stream: io.BufferedIOBase, with_payload: bool) -> Iterator[tuple]:
    """The records of one archive as RECORD rows.

    Digest and size are those of the full payload: computed for a record that has it, and as its headers say for a revisit.
    A record cut short raises ValueError.
    """
    while True:
        version = stream.readline()
        if not version:
            return
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        head = _headers(stream)
        length = int(head["content-length"])
        block = stream.read(length)
        if len(block) != length:
            raise ValueError(f"record {head.get('warc-record-id')} is cut short")
        kind, fields = head.get("warc-type"), {}
        if kind in ("response", "revisit") and head.get("content-type", "").startswith("application/http"):
            start, end, payload = block.partition(b"\r\n\r\n")
            rest = io.BytesIO(start + end)
            rest.readline()
            fields = _headers(rest)
        elif head.get("content-type", "").startswith("application/warc-fields"):
            payload, fields = b"", _headers(io.BytesIO(block))
        else:
            payload = block
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
        if kind == "revisit":
            size, digest = int(fields.get("content-length", 0)), head.get("warc-payload-digest", "").removeprefix("sha256:")
        text = payload.decode("utf-8", "replace") if with_payload and kind != "revisit" else None
        names = ("warc-record-id", "warc-type", "warc-concurrent-to", "warc-refers-to", "warc-target-uri")
        yield (*map(head.get, names), fields, size, digest, text)


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives under ``path``, gzipped or plain; one task reads an archive at a time."""

    def read(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [column.split()[0] for column in RECORD.split(", ")]
        for batch in files:
            for content in batch["content"]:
                stream: io.BufferedIOBase = io.BytesIO(content)
                stream = gzip.GzipFile(fileobj=stream) if content[:2] == b"\x1f\x8b" else stream
                rows, size = [], 0
                for row in parse(stream, with_payload):
                    rows.append(row)
                    size += 1000 + (row[6] if with_payload else 0)
                    if size > 16 << 20:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names)

    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content").mapInPandas(read, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit: ``record_id, response, requests, metadata, first``.

    ``requests`` and ``metadata`` are the records that name it as concurrent, or that it names, and ``first`` is the metadata of the response that a revisit
    refers to. Records without a partner leave their place empty; a capture is not dropped for it.
    """
    records = staged(records, "records")
    main = records.where("type IN ('response', 'revisit')")
    others = records.where("type IN ('request', 'metadata')").drop("payload")
    beside = others.where("concurrent_to IS NOT NULL").select(F.col("concurrent_to").alias("capture"), F.struct("*").alias("r"))
    named = main.where("concurrent_to IS NOT NULL").select(F.col("record_id").alias("capture"), F.col("concurrent_to").alias("other"))
    beside = beside.unionByName(named.join(others.withColumn("r", F.struct(*others.columns)).select(F.col("record_id").alias("other"), "r"), "other").select("capture", "r"))
    grouped = beside.groupBy("capture").agg(
        F.collect_list(F.when(F.col("r.type") == "request", F.col("r"))).alias("requests"),
        F.collect_list(F.when(F.col("r.type") == "metadata", F.col("r"))).alias("metadata"),
    )
    rows = main.select("record_id", F.struct(*main.columns).alias("response")).join(grouped.withColumnRenamed("capture", "record_id"), "record_id", "left")
    first = grouped.select(F.col("capture").alias("refers_to"), F.col("metadata").alias("first"))
    columns = ["record_id", "response", "requests", "metadata", "first"]
    revisits = rows.where("response.refers_to IS NOT NULL").withColumn("refers_to", F.col("response.refers_to")).join(first, "refers_to", "left")
    # Responses refer to nothing and would all meet in one task of that join.
    responses = rows.where("response.refers_to IS NULL").withColumn("first", F.lit(None).cast(first.schema["first"].dataType))
    return revisits.select(*columns).unionByName(responses.select(*columns))
