"""WARC archives written and read back, on pages made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from telesure.llm import jobs
from telesure.llm.warc import page_uri, read_archives, read_records, record_bytes, write_archives, write_record
from telesure.session import new_work_path

SCHEMA = "page_id long, url string, html string, digest string, first long, path string"
_TEXTS = [None, "", "", "<p>é</p>", "<p>é</p>", "<p>é</p>", "one\r\n\r\nWARC/1.1\r\n", "x" * 3_000_000, "<b>last</b>"]


def _digest(text: str | None) -> str:
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(i, f"http://a.example/ü {i}\r\nX: y" if i % 2 else None, t, "d", 1, "p") for i, t in enumerate(_TEXTS)]
    rows += [rows[5], (None, "http://b.example", "<b>last</b>", "d", 1, "p")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_round_trip(spark, pages):
    archives = write_archives(pages, new_work_path(spark, "warc"), archive_bytes=500)
    assert archives.agg(F.sum("records")).first()[0] == len(_TEXTS) + 2 and archives.count() > 3
    found = read_archives(archives, keep_payload=True).collect()
    assert all(r["intact"] in (True, None) and "\n" not in r["target_uri"] for r in found)
    got = {(r["record_uri"], r["record_type"], r["payload_bytes"], r["payload_digest"], r["refers_to_uri"]) for r in found}
    last = {t or "": i for i, t in enumerate(_TEXTS)}
    expected = set()
    for i, t in [*enumerate(_TEXTS), (None, "<b>last</b>")]:
        first = last[t or ""]
        kind = ("response", None) if i == first else ("revisit", page_uri(first))
        expected.add((page_uri(i), kind[0], len((t or "").encode()), _digest(t), kind[1]))
    assert got == expected
    assert {r["payload"].decode() for r in found if r["record_type"] == "response"} == set(last)


def test_small_payloads_are_all_responses(spark, pages):
    found = read_archives(write_archives(pages, new_work_path(spark, "warc"), least_bytes=5)).collect()
    assert {r["record_type"] for r in found if r["payload_bytes"] < 5} == {"response"}
    assert {r["record_type"] for r in found if r["payload_bytes"] == 9} == {"response", "revisit"}


def test_empty_table(spark):
    archives = write_archives(spark.createDataFrame([], SCHEMA), new_work_path(spark, "warc"))
    assert archives.collect() == [] and read_archives(archives).collect() == []


def _archive(*payloads: bytes) -> bytes:
    out = io.BytesIO()
    for i, p in enumerate(payloads):
        write_record(out, record_bytes(i, None, p, None, "2026-01-01T00:00:00Z"))
    return out.getvalue()


def test_every_record_is_a_gzip_member():
    data = _archive(b"one", b"two")
    assert gzip.decompress(data).count(b"WARC/1.1\r\n") == 2
    assert data.startswith(_archive(b"one"))


def test_damaged_archives_are_noticed():
    data = _archive(b"first page", b"second page")
    with pytest.raises(EOFError):
        list(read_records(io.BytesIO(data[:-9])))
    plain = gzip.decompress(_archive(b"first page"))
    altered = gzip.compress(plain.replace(b"first", b"worst"))
    assert [r.intact for r in read_records(io.BytesIO(altered))] == [False]
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(gzip.compress(plain.replace(b"first", b"")))))


def test_job_columns(spark, odd_dir):
    found = jobs.page_archives(spark, odd_dir)
    assert dict(found.dtypes) == {"page_id": "bigint", "payload_bytes": "bigint", "payload_digest": "string", "record_type": "string", "refers_to": "bigint", "intact": "boolean"}
    rows = {r["page_id"]: r["html"] or "" for r in spark.read.parquet(f"{odd_dir}/pages.parquet").collect()}
    last = {h: i for i, h in sorted(rows.items())}
    for r in found.collect():
        html = rows[r["page_id"]]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(html.encode()), _digest(html))
        assert r["refers_to"] == (None if last[html] == r["page_id"] else last[html])
        assert r["record_type"] == ("revisit" if r["refers_to"] is not None else "response")
