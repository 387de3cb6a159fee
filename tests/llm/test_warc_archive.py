import base64
import hashlib
import struct

import zstandard
from pyspark.sql import functions as F

from termsight.llm.warc_archive import _record, parse_record, read_archives, records_of, write_archives


def test_pages_are_read_back_with_revisits(spark, tmp_path):
    html = [None, "", "<p>a</p>", "<p>a</p>", "<p>a</p>", "\r\n\r\nWARC/1.1 é", "x" * 300_000, "P*M\x18\0\0\0\0"]
    rows = [(i, None if i % 3 == 0 else f"http://a.org/{i} \n", t, "clash") for i, t in enumerate(html)]
    for least in (0, 1):
        folder = str(tmp_path / f"archives-{least}")
        write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, digest string"), folder, min_revisit_bytes=least)
        found = {int(r.record_id): r for r in read_archives(spark, folder).collect()}
        assert len(found) == len(rows)
        for i, _, text, _ in rows:
            payload = (text or "").encode()
            last = max(j for j, t in enumerate(html) if (t or "") == (text or ""))
            revisit = last != i and len(payload) >= least
            row = found[i]
            assert row.problem is None and row.payload_bytes == len(payload)
            assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
            assert (row.record_type, row.refers_to) == (("revisit", str(last)) if revisit else ("response", None))
            assert bytes(row.payload) == (b"" if revisit else payload)


def test_archives_are_bounded_and_complete(spark, tmp_path):
    """Made-up pages that hardly compress, one of them larger than an archive may be."""
    noise = lambda i, n: "".join(hashlib.sha512(f"{i}:{k}".encode()).hexdigest() for k in range(n))
    rows = [(i, noise(i, 200 if i == 7 else 5)) for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn("url", F.lit("http://a.org/")).coalesce(2)
    folder, limit = tmp_path / "archives", 6_000
    write_archives(pages, str(folder), dictionary_samples=4, archive_bytes=limit)
    contents = [f.read_bytes() for f in folder.glob("part-*")]
    assert len(contents) > 4 and all(len(c) <= limit or len(list(records_of(c))) == 1 for c in contents)
    found = {int(r.record_id): bytes(r.payload).decode() for r in read_archives(spark, str(folder)).where("problem is null").collect()}
    assert found == dict(rows)


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    write_archives(pages, str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).collect() == []


def test_damaged_records_are_reported():
    good = _record("1", "http://a.org", None, b"payload")
    assert parse_record(good)["problem"] is None
    # Deliberately corrupted for the test.
    assert "length" in parse_record(good[:-1])["problem"]
    assert "digest" in parse_record(good.replace(b"payload\r\n", b"daolyap\r\n"))["problem"]
    assert "version" in parse_record(b"GIF89a")["problem"]
    frame = zstandard.ZstdCompressor().compress(good)
    skipped = struct.pack("<II", 0x184D2A53, 3) + b"abc"
    first, second = records_of(skipped + frame + skipped + frame[:-4])
    assert first["payload"] == b"payload" and "ends within" in second["problem"]
    assert "undecodable" in list(records_of(frame + b"no frame at all"))[1]["problem"]
