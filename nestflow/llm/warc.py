"""Web archives written and read as tables of record chunks.

A payload is written as chunks of bounded size, each a record of its own with its number, as
the WARC standard's segments. No step holds a whole archive, and a payload of many chunks is
read back one chunk at a time. Each chunk carries the digest of the payload up to its end.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.storage import keep_possible, key_filter, read_table
from nestflow.session import scratch_path, store

CHUNK_CHARS = 256 << 10
# Smaller payloads are stored again rather than referred to.
MIN_REVISIT_BYTES = 1000
VERSION = "WARC/1.1"
END = "\r\n\r\n"


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The stored ``pages``, written to archives and read back from them."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(hadoop)
    return read_archives(spark, path)


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", uri_column: str = "url",
                   payload_column: str = "html") -> None:
    """Writes one record per page, in gzip files under a new folder ``path``.

    Of pages with the same payload of at least ``MIN_REVISIT_BYTES``, that with the largest
    id is a ``response``; the others are ``revisit`` records that refer to it. Rows that
    repeat both are all responses. A null payload is empty, a null address left out. Other
    columns are ignored.
    """
    payload = F.coalesce(payload_column, F.lit(""))
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(uri_column).alias("uri"), payload.alias("payload"),
                        F.sha1(payload.cast("binary")).alias("digest"))
    copies = store(rows.filter(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy("digest")
                   .agg(F.max("id").alias("keep"), F.count("*").alias("copies")).filter("copies > 1").drop("copies"), "copies")
    marked = keep_possible(rows, key_filter(copies, "digest"), F.col("digest"), others=True)
    once = marked.filter("not possible").withColumn("keep", F.lit(None).cast("long"))
    shared = marked.filter("possible").join(copies, "digest", "left")
    columns = ["id", "uri", "digest", F.octet_length("payload").cast("long").alias("size"),
               F.when(~F.col("id").eqNullSafe(F.col("keep")), F.col("keep")).alias("refers"), "payload"]
    chunks = once.select(columns).unionByName(shared.select(columns)).mapInArrow(
        partial(_chunk_records, datetime.now(UTC)), "value string")
    chunks.write.option("lineSep", END).option("compression", "gzip").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` of each archived page.

    Sizes and digests of responses are taken anew from their chunks.
    """
    chunks = read_chunks(spark, path)
    fields = [F.col("fields")["Page-ID"].cast("long").alias("page_id")]
    revisits = chunks.filter("type = 'revisit'").select(
        *fields, F.col("fields")["Payload-Length"].cast("long").alias("payload_bytes"), "digest", "type",
        F.regexp_extract(F.col("fields")["WARC-Refers-To"], r"page:(-?\d+)", 1).cast("long").alias("refers_to"))
    nothing = F.lit(None).cast("long").alias("refers_to")
    single = chunks.filter("type = 'response' and chunks = 1").select(
        *fields, F.octet_length("data").cast("long"), F.sha1(F.col("data").cast("binary")), "type", nothing)
    long = (chunks.filter("type <> 'revisit' and chunks > 1")
            .select(*fields, "record", "chunk", "chunks", "digest", "data").repartition("record")
            .sortWithinPartitions("record", "chunk")
            .mapInArrow(_join_chunks, "page_id long, size long, digest string")
            .select("page_id", "size", "digest", F.lit("response"), nothing))
    return revisits.union(single).union(long).toDF(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """``(record, chunk, chunks, type, digest, fields, data)``, one row per stored chunk."""
    rows = spark.read.option("lineSep", f"{VERSION}\r\n").text(path).filter("value <> ''")
    head = F.substring_index("value", END, 1)
    rows = rows.select(F.str_to_map(head, F.lit("\r\n"), F.lit(": ")).alias("fields"),
                       F.expr(f"substring(value, length(substring_index(value, '{END}', 1)) + 5)").alias("rest"))
    data = F.expr("left(rest, length(rest) - 4)")
    sound = F.octet_length(data) == F.col("fields")["Content-Length"].cast("long")
    return rows.select(
        F.col("fields")["WARC-Segment-Origin-ID"].alias("record"), F.col("fields")["WARC-Segment-Number"].cast("long").alias("chunk"),
        F.col("fields")["Segment-Count"].cast("long").alias("chunks"), F.col("fields")["WARC-Type"].alias("type"),
        F.substring_index(F.col("fields")["WARC-Payload-Digest"], ":", -1).alias("digest"), "fields",
        F.when(sound, data).otherwise(F.raise_error(F.lit("A record is not as long as it says"))).alias("data"))


def cut_payload(payload: str, chars: int = CHUNK_CHARS) -> list[str]:
    """Chunks of a payload, none of which holds the text that starts a record."""
    chunks, start = [], 0
    while True:
        end = start + chars
        # A start that lies across the end is cut by it.
        inside = payload.find(VERSION, start, end)
        if inside >= 0:
            end = inside + len(VERSION) // 2
        chunks.append(payload[start:end])
        start = end
        if start >= len(payload):
            return chunks


def _chunk_records(now: datetime, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    values, size = [], 0
    for batch in batches:
        for page in range(len(batch)):
            row = {name: batch[name][page].as_py() for name in batch.schema.names}
            record = f"<urn:uuid:{uuid.uuid4()}>"
            chunks = [""] if row["refers"] is not None else cut_payload(row["payload"])
            digest = hashlib.sha1()
            for number, data in enumerate(chunks, 1):
                content = data.encode()
                digest.update(content)
                so_far = row["digest"] if row["refers"] is not None else digest.hexdigest()
                kind = "revisit" if row["refers"] is not None else "response" if number == 1 else "continuation"
                head = {
                    "WARC-Type": kind, "WARC-Record-ID": record if number == 1 else f"<urn:uuid:{uuid.uuid4()}>",
                    "WARC-Date": f"{now:%Y-%m-%dT%H:%M:%SZ}", "WARC-Target-URI": _one_line(row["uri"]), "Page-ID": row["id"],
                    "WARC-Refers-To": None if row["refers"] is None else f"<urn:page:{row['refers']}>",
                    "WARC-Payload-Digest": f"sha1:{so_far}", "Payload-Length": row["size"], "WARC-Segment-Number": number,
                    "WARC-Segment-Origin-ID": record, "Segment-Count": len(chunks), "Content-Length": len(content)}
                lines = [VERSION, *[f"{name}: {value}" for name, value in head.items() if value is not None]]
                values.append("\r\n".join(lines) + END + data)
                size += len(data)
                if size >= CHUNK_CHARS:
                    yield pa.RecordBatch.from_pydict({"value": pa.array(values, pa.string())})
                    values, size = [], 0
    yield pa.RecordBatch.from_pydict({"value": pa.array(values, pa.string())})


def _one_line(uri: str | None) -> str | None:
    return None if uri is None else "%20".join(uri.split()).replace(VERSION, VERSION.replace("/", "%2F"))


def _join_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sizes and digests of payloads whose chunks arrive in order, one at a time."""
    digest, size = hashlib.sha1(), 0
    for batch in batches:
        for k in range(len(batch)):
            content = batch["data"][k].as_py().encode()
            if batch["chunk"][k].as_py() == 1:
                digest, size = hashlib.sha1(), 0
            digest.update(content)
            size += len(content)
            if digest.hexdigest() != batch["digest"][k].as_py():
                raise ValueError(f"Chunk {batch['chunk'][k]} of {batch['record'][k]} is damaged or out of place")
            if batch["chunk"][k].as_py() == batch["chunks"][k].as_py():
                yield pa.RecordBatch.from_arrays([batch["page_id"].slice(k, 1), pa.array([size]), pa.array([digest.hexdigest()])],
                                                 names=["page_id", "size", "digest"])
