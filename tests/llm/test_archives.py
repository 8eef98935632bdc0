"""Web archives read back: revisits of equal payloads, and lookups where a key of
the index goes on over several files. Pages are made up."""

import hashlib

from weft.llm.archives import CaptureIndex, find_records, write_archives


def test_keys_over_several_files_hide_no_records(spark, scratch):
    urls = [None] * 9000 + ["http://m.example/"] * 9000 + [f"http://{c}.example/{k}" for c in "alnz" for k in range(50)]
    pages = spark.createDataFrame([(k, url, f"<p>{k}</p>") for k, url in enumerate(urls)],
                                  "page_id long, url string, html string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_archives(pages, f"file://{scratch}/all")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    index = CaptureIndex(f"file://{scratch}/all")
    for key in (")/", "example,m)/"):
        assert len({x["file"] for x in index.directory if x["first_key"] == key}) > 2
    for k in range(18000, len(urls)):
        assert [payload for _, _, payload in index.find(urls[k])] == [f"<p>{k}</p>".encode()]

    def found(wanted):
        rows = find_records(spark.createDataFrame([(u,) for u in wanted], "url string"), f"file://{scratch}/all")
        return sorted(r["page_id"] for r in rows.collect())

    assert found(urls) == list(range(len(urls)))
    assert found([None, None, "http://N.example/7", "http://q.example/"]) == [*range(9000), 18107]


def test_equal_payloads_are_revisits(spark, scratch):
    long, accented = "<p>" + "x" * 97, "é" * 50  # both have 100 bytes
    html = {9: long, 4: long, 7: long, 1: long[:-1], 2: long[:-1], 3: accented, 8: accented, 5: None, 6: "", 10: "y" * 300_000}
    pages = spark.createDataFrame([(k, f"http://a.example/{k % 3}", h, "x") for k, h in html.items()],
                                  "page_id long, url string, html string, record_type string")
    write_archives(pages, f"file://{scratch}/revisits")
    found = find_records(pages, f"file://{scratch}/revisits").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    refers_to = {7: 4, 9: 4, 8: 3}
    payloads = {k: (h or "").encode() for k, h in html.items()}
    assert sorted(map(tuple, found)) == sorted(
        (k, len(data), hashlib.sha256(data).hexdigest(), "revisit" if k in refers_to else "response", refers_to.get(k))
        for k, data in payloads.items())
