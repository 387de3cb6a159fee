"""Write and read WARC archives as Zstandard files: a dictionary frame first, then one frame per record.

Spark's text writer puts the archives on any storage it can reach.  It ends every
row with a line separator, so the separator is an empty skippable frame, which
every Zstandard reader passes over; the files are ordinary ``.warc.zst`` content.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsight.llm.arrow_columns import texts_of
from termsight.session import ship_package

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
WINDOW = 1 << 16
ARCHIVE_BYTES = 1 << 26
RECORD = ("record_type string, record_id string, target_uri string, refers_to string, payload_bytes long, "
          "payload_digest string, payload binary, problem string")


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
                   min_revisit_bytes: int = 0, dictionary_samples: int = 1000, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one WARC record per row of ``pages`` to archives in ``folder``.

    An archive holds at most ``archive_bytes`` bytes, or a single larger record,
    since readers load archives whole.

    The payload is the page's text in UTF-8 (null: empty).  Of pages with equal
    payloads of at least ``min_revisit_bytes`` bytes, the one with the largest
    key becomes a ``response`` record and the others ``revisit`` records that
    refer to it; smaller payloads are all responses.  A null key is written as
    an empty record id and always becomes a response.  Missing URLs leave out
    ``WARC-Target-URI``.  The shared dictionary is trained on the beginnings of
    at most ``dictionary_samples`` pages.  Other columns are ignored.
    """
    spark = pages.sparkSession
    ship_package(spark)
    dictionary = _dictionary([row[0].encode() for row in pages.select(
        F.substring(F.coalesce(html, F.lit("")), 1, 8192)).limit(dictionary_samples).collect()])
    body = F.coalesce(html, F.lit(""))
    rows = pages.select(F.col(key).cast("string").alias("id"), F.col(key).alias("order"), F.col(url).alias("url"),
                        body.alias("body"), F.sha1(body.cast("binary")).alias("digest"))
    # Only payloads that occur more than once need a lookup, so most pages meet no partner in the join.
    firsts = (rows.where(F.octet_length("body") >= min_revisit_bytes).groupBy("digest")
              .agg(F.max("order").alias("last"), F.count("*").alias("n")).where("n > 1")
              .select("digest", F.col("last").cast("string").alias("refers_to")))
    linked = rows.join(firsts, "digest", "left").select(
        "id", "url", F.when(F.col("refers_to") != F.col("id"), F.col("refers_to")).alias("refers_to"), "body")

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        leading = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary
        archive = bytearray(leading)
        for batch in batches:
            ids, urls, targets = (batch.column(name).to_pylist() for name in ("id", "url", "refers_to"))
            for i, u, r, t in zip(ids, urls, targets, texts_of(batch, "body")):
                frame = packer.compress(_record(i or "", u, r, t.encode()))
                if len(archive) > len(leading) and len(archive) + len(frame) + len(EMPTY_FRAME) > archive_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([archive], pa.binary())], names=["archive"])
                    archive = bytearray(leading)
                archive += frame
        if len(archive) > len(leading):
            yield pa.RecordBatch.from_arrays([pa.array([archive], pa.binary())], names=["archive"])

    # Each row is a whole archive and gets a file of its own.
    (linked.mapInArrow(frames, "archive binary").select(F.col("archive").cast("string").alias("value"))
     .write.option("lineSep", EMPTY_FRAME).option("compression", "none").option("maxRecordsPerFile", 1).text(folder))


def _dictionary(samples: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(1 << 16, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on: their text itself serves as the dictionary
        return b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n" + b"".join(samples)[:1 << 16]


def _record(record_id: str, url: str | None, refers_to: str | None, payload: bytes) -> bytes:
    """A response with the payload, or a revisit whose HTTP head still tells the payload's length."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to is not None else 'response'}", f"WARC-Record-ID: <urn:page:{record_id}>",
            "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{digest_of(payload)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
        payload = b""
    block = http + payload
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of every archive in ``folder``: the columns of ``RECORD``.

    Identifiers are returned bare, without ``<urn:page:`` and ``>``.  ``problem``
    is null for a valid record and else says what is wrong: a missing version
    line, a wrong length, a missing end, a digest that does not match.  A frame
    that cannot be decoded gives one such row and ends its archive.  Each
    archive is read by one task and decoded record by record.
    """
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(f.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[f.split()[1]])
                            for f in RECORD.split(", ")])
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for record in records_of(content.as_buffer()):
                    rows.append(record)
                    size += len(record["payload"] or b"")
                    if size > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(run, RECORD)


def records_of(archive: bytes) -> Iterator[dict]:
    """The records of one archive, each decoded from a frame of its own."""
    data, at, dictionary = memoryview(archive), 0, None
    while at < len(data):
        magic, size = struct.unpack_from("<II", data, at) if len(data) - at >= 8 else (0, 0)
        if magic in SKIPPABLE:
            if magic == DICTIONARY_MAGIC and at == 0:
                body = bytes(data[8:8 + size])
                if body[:4] == zstandard.FRAME_HEADER:
                    body = zstandard.ZstdDecompressor().decompressobj().decompress(body)
                dictionary = zstandard.ZstdCompressionDict(body)
            at += 8 + size
            continue
        frame = (zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()).decompressobj()
        parts = []
        try:
            while not frame.eof and at < len(data):
                piece = data[at:at + WINDOW]
                parts.append(frame.decompress(piece))
                at += len(piece) - len(frame.unused_data)
        except zstandard.ZstdError as error:
            yield _problem(f"undecodable frame: {error}")
            return
        yield parse_record(b"".join(parts)) if frame.eof else _problem("archive ends within a frame")


def _problem(what: str) -> dict:
    return {"problem": what, "payload": None}


def _headers(head: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def parse_record(record: bytes) -> dict:
    """The fields of one WARC record, checked against its own headers."""
    head, _, rest = record.partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/1."):
        return _problem("no WARC version line")
    fields = _headers(head)
    length = fields.get("content-length", "")
    if not length.isdigit() or rest[int(length):] != b"\r\n\r\n":
        return _problem("content length does not match the record")
    http, _, payload = rest[:int(length)].partition(b"\r\n\r\n")
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    full = _headers(http).get("content-length", "")
    problem = None
    if kind == "response" and (full != str(len(payload)) or digest != digest_of(payload)):
        problem = "payload does not match its length or digest"
    bare = lambda name: fields[name].removeprefix("<urn:page:").removesuffix(">") if name in fields else None
    return {"record_type": kind, "record_id": bare("warc-record-id"), "target_uri": fields.get("warc-target-uri"),
            "refers_to": bare("warc-refers-to"), "payload_bytes": int(full) if full.isdigit() else None,
            "payload_digest": digest, "payload": payload, "problem": problem}
