import hashlib

from chorus.llm import warc
from chorus.session import work_dir


def written(folder, manifest):
    where, path = warc._place(folder)
    out = {}
    for r in manifest.collect():
        with where.open_input_stream(f"{path}/{r.file}", compression=None) as f:
            out[r.file] = hashlib.sha1(f.read()).hexdigest()
    return out


def test_round_trip_and_equal_files(spark, monkeypatch):
    monkeypatch.setattr(warc, "SHARD_BYTES", 20_000)
    monkeypatch.setattr(warc, "FILE_BYTES", 3_000)
    # Made-up pages: nulls, equal pages, blank lines, a very long one, repeated rows.
    html = [None, "", "<p>é 漢</p>", "a\r\n\r\nb", "<p>same</p>"] + ["<p>same</p>"] * 20 + [f"<p>{i}" + str(i * 7) * 300 for i in range(60)] + ["x y" * 100_000]
    rows = [(i, None if i % 9 == 0 else f"http://a.example/{i}?q=a b%20é", h) for i, h in enumerate(html)]
    rows += [rows[3], rows[7], rows[30]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    one, two = work_dir(spark, "warc-test"), work_dir(spark, "warc-test")
    first = written(one, warc.write_warc(pages, one))
    assert len(first) > 5
    assert first == written(two, warc.write_warc(pages.repartition(7), two))
    got = warc.read_warc(spark, one).collect()
    assert sorted(r.page_id for r in got) == sorted(r[0] for r in rows)
    lowest = {}
    for i, _, h in rows:
        lowest[h or ""] = min(lowest.get(h or "", i), i)
    responses = [r for r in got if r.record_type == "response"]
    assert sorted((r.page_id, bytes(r.payload).decode()) for r in responses) == sorted((i, h) for h, i in lowest.items())
    text = {i: h or "" for i, _, h in rows}
    for r in got:
        assert r.payload_bytes == len(text[r.page_id].encode())
        assert (r.refers_to is None) == (r.record_type == "response")
        assert r.refers_to in (None, lowest[text[r.page_id]])


def test_no_pages(spark):
    folder = work_dir(spark, "warc-test")
    assert warc.write_warc(spark.createDataFrame([], "page_id long, url string, html string"), folder).count() == 0
    assert warc.read_warc(spark, folder).count() == 0


def test_addresses_keep_their_escapes(spark):
    urls = {"http://a.example/x%20y?q=%c3%a9": None, "http://a.example/100%": "http://a.example/100%25", "http://a.example/a b%zz": "http://a.example/a%20b%25zz"}
    pages = spark.createDataFrame([(i, url, "<p>x") for i, url in enumerate(urls)], "page_id long, url string, html string")
    folder = work_dir(spark, "warc-test")
    warc.write_warc(pages, folder)
    assert [r.url for r in warc.read_warc(spark, folder).orderBy("page_id").collect()] == [want or url for url, want in urls.items()]


def test_far_ids_leave_the_shards_as_they_are(spark, monkeypatch):
    monkeypatch.setattr(warc, "SHARD_BYTES", 50_000)
    pages = spark.range(2_000).selectExpr("id AS page_id", "repeat('x', 500) AS html")
    far = spark.createDataFrame([(-(1 << 63), "a"), ((1 << 63) - 1, "b"), (None, "c")], "page_id long, html string")
    sizes = lambda df: [r["count"] for r in warc._shards(df).groupBy("shard").count().orderBy("shard").collect()]
    alone, together = sizes(pages), sizes(pages.union(far))
    assert 25 <= len(alone) <= 60 and max(alone) <= 200  # 40 shards of 50 pages on average
    assert abs(len(together) - len(alone)) <= 1 and max(together) <= 200
