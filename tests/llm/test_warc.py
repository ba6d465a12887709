"""Archives round trip, foreign archives are read, and header filters reach the reader."""

from __future__ import annotations

import gzip
import hashlib

from linkkpi.llm import warc


def test_round_trip_with_revisits(spark, work_dir):
    long = "<p>é</p>\r\n\r\n" * 50
    pages = [(5, "u", long), (2, "u\r\nx", long), (9, None, long), (3, "u", None), (4, "u", "short"), (6, "u", "short"), (7, "u", "")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, payload string")
    warc.register(spark)
    warc.page_records(table).write.format("warc").mode("append").save(f"{work_dir}/a")
    records = spark.read.format("warc").load(f"{work_dir}/a")
    rows = {r["page_id"]: tuple(r)[1:5] for r in warc.stored_pages(records).collect()}
    want = {}
    for i, _, html in pages:
        data = (html or "").encode()
        copy = html == long and i != 2
        want[i] = (len(data), hashlib.sha256(data).hexdigest(), "revisit" if copy else "response", 2 if copy else None)
    assert rows == want
    only = records.where("record_type = 'revisit'")
    assert {r["record_id"] for r in only.collect()} == {"<urn:page:5>", "<urn:page:9>"}
    assert records.where("record_type = 'revisit' AND record_type = 'response'").count() == 0
    warc.page_records(table.limit(0)).write.format("warc").mode("append").save(f"{work_dir}/none")
    assert spark.read.format("warc").load(f"{work_dir}/none").count() == 0


def test_plain_and_foreign_archives_skip_unwanted_payloads(spark, work_dir):
    row = dict.fromkeys(warc.HEADERS) | {"payload_length": None}
    records = [warc.encode_record(row | {"record_type": t, "record_id": t, "payload": b"x" * 3000}) for t in ("response", "resource")]
    for name, data in (("a.warc", b"".join(records)), ("b.warc.gz", b"".join(map(gzip.compress, records)))):
        with open(f"{work_dir}/{name}", "wb") as f:
            f.write(data)
    warc.register(spark)
    found = spark.read.format("warc").load(work_dir)
    assert found.count() == 4
    assert [r["payload"] for r in found.where("record_type = 'resource'").collect()] == [b"x" * 3000] * 2
    wanted = warc.Wanted(f"{work_dir}/a.warc", {"record_type": ["resource"]})
    assert [r["record_id"] for r in warc.read_records(wanted)] == ["resource"]
