import gzip
import hashlib
from base64 import b32encode

import pytest
from pyspark.sql import functions as F

from tidewater.llm import warc


def expected(rows, min_bytes=0):
    groups = {}
    for i, html in rows:
        groups.setdefault((html or "").encode(), []).append(i)
    out = []
    for payload, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        for i in ids:
            again = i != keep and len(payload) >= min_bytes
            out.append((i, len(payload), digest, "revisit" if again else "response", keep if again else None))
    return sorted(out, key=repr)


def test_report_over_tables(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        rows = [tuple(r) for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "html").collect()]
        assert sorted(map(tuple, warc.page_archive_report(spark, folder).collect()), key=repr) == expected(rows)


def test_payloads_come_back_unchanged(spark, tmp_path):
    # Made-up pages; some texts look like parts of an archive.
    html = {1: "<p>é</p>", 2: None, 3: "", 4: "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", 5: "<p>é</p>", 6: "x" * 3_000_000}
    rows = [(i, f"http://site.example/ä b\r\n{i}" if i != 4 else None, h, "-") for i, h in html.items()]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string")
    for at, kept in ((0, {3, 4, 5, 6}), (1, {2, 3, 4, 5, 6})):
        path = str(tmp_path / str(at))
        warc.write_archives(warc.page_records(pages, min_revisit_bytes=at), path)
        got = {int(r.record_id[9:]): r for r in warc.read_archives(spark, path).filter("record_type = 'response'").collect()}
        assert {i: bytes(r.payload).decode() for i, r in got.items()} == {i: html[i] or "" for i in kept}
        assert got[5].target_uri == "http://site.example/ä%20b%0D%0A5" and got[4].target_uri is None


def test_conditions_on_headers_are_pushed_down(spark, tmp_path):
    pages = spark.range(50).select(F.col("id").alias("page_id"), F.concat(F.lit("http://a.example/"), "id").alias("url"), F.lit("x").alias("html"))
    warc.write_archives(warc.page_records(pages), str(tmp_path / "a"))
    found = warc.read_archives(spark, str(tmp_path / "a"), "record_type", "target_uri")
    found = found.filter(F.col("target_uri").startswith("http://a.example/4") & (F.col("record_type") == "revisit"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Filter (" not in plan
    assert found.count() == 10


def test_archives_of_other_tools(spark, tmp_path):
    # A made-up plain archive with a record that is no HTTP message.
    block = b"any text"
    head = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Length: 8\r\n\r\n"
    (tmp_path / "one.warc").write_bytes(2 * (head + block + b"\r\n\r\n"))
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(head + block + b"\r\n\r\n"))
    (tmp_path / "notes.txt").write_text("no archive")
    rows = warc.read_archives(spark, str(tmp_path)).collect()
    assert [(r.record_id, r.payload_bytes, bytes(r.payload)) for r in rows] == 3 * [("urn:x:1", 8, block)]


def test_empty_table_and_existing_folder(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(warc.page_records(pages), str(tmp_path))
    assert warc.read_archives(spark, str(tmp_path)).count() == 0
    with pytest.raises(Exception, match="never replaced"):
        warc.page_records(pages).write.format("warc").mode("overwrite").save(str(tmp_path))
