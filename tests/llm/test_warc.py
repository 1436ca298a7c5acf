"""Round trips of archives, and archives damaged on purpose."""

from __future__ import annotations

import pyarrow as pa
import pytest

from telemart.llm import warc


def test_pages_survive_a_round_trip(spark):
    rows = [(1, "http://a", "same", 1), (5, "http://b", "same", 1), (3, "u\r\nX: y", None, 1), (9, None, "", 1), (4, "u", "é\U0001f600 " * 90000, 1), (None, "u", "lone", 1)]
    pages = spark.createDataFrame([*rows, *[(100 + i, f"u{i}", f"<p>page {i} of many</p>" * 9, 1) for i in range(300)]], "page_id long, url string, html string, size int")
    found = {r["page_id"]: r for r in warc.round_trip(pages).collect()}
    assert len(found) == 306 and not any(r["error"] for r in found.values())
    for page_id, _, html, _ in rows:
        r, payload = found[page_id], (html or "").encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), warc.digest(payload))
        assert r["record_type"] == ("revisit" if page_id in (1, 3) else "response")
        assert bytes(r["payload"]) == (b"" if page_id in (1, 3) else payload)
    assert found[1]["refers_to"] == 5 and found[3]["refers_to"] == 9 and found[5]["refers_to"] is None
    assert warc.round_trip(pages.where("page_id = 4")).count() == 1


def test_damage_is_reported(spark):
    records = [warc.record(i, "u", f"payload {i}".encode() * 20, None) for i in range(50)]
    whole = warc.archive(records)
    assert whole.startswith(warc.DICTIONARY_FRAME) and list(warc.frames(whole)) == records
    files = spark.createDataFrame([(bytearray(whole[:-9]),), (bytearray(b"no archive"),), (bytearray(b""),)], "content binary")
    found = warc.read_archives(files).collect()
    assert sum(r["error"] is None for r in found) == 49 and sum(r["error"] is not None for r in found) == 2
    for bad in (b"WARC/1.1\r\n\r\n", records[0].replace(b"payload 0", b"payload 1", 1), records[0] + b"x", records[0].replace(b"WARC/1.1", b"HTTP/1.1")):
        with pytest.raises(ValueError):
            warc.parse(bad)


def test_records_are_read_in_batches_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 1000)
    data = warc.archive([warc.record(i, "u", b"x" * 300, None) for i in range(10)])
    batches = list(warc._read(True)(iter([pa.RecordBatch.from_arrays([pa.array([data, data])], names=["content"])])))
    assert [b.num_rows for b in batches] == [4] * 5
    assert [i for b in batches for i in b.column(0).to_pylist()] == [*range(10)] * 2
