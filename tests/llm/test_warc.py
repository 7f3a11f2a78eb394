import base64
import gzip
import hashlib
import random

import pytest

from carewright.llm import warc


def test_round_trip_and_history(spark):
    # Made-up pages.
    html = {1: "<p>a</p>", 2: "é\r\n\r\nWARC/1.1", 3: None, 4: "<p>a</p>", 5: "", 6: "x" * 300_000, 7: "<p>a</p>", 8: "\x00 end"}
    rows = [(i, ["http://www.b.org/x y", "https://a.b.org/é?q=1", None][i % 3], h, "2024-01-0%d 00:00:00" % (9 - i), "extra") for i, h in html.items()]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, at string, digest string").repartition(3)
    got = warc.capture_history(warc.write_archives(pages, "page_id", "url", "html", "at")).collect()
    assert len(got) == len(html)
    for r in got:
        data = (html[r.page_id] or "").encode()
        same = min(i for i, h in html.items() if (h or "").encode() == data)
        assert r.payload_bytes == len(data)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if same == r.page_id else ("revisit", same))
    assert [(r.url_key, r.captured_at) for r in got] == sorted((r.url_key, r.captured_at) for r in got)


def test_times_are_utc_in_any_session_and_repeated_rows_stay(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        pages = spark.createDataFrame([(1, "u", "a", 1_700_000_000)] * 2 + [(2, "u", "a", 1_700_000_060)], "page_id long, url string, html string, s long")
        pages = pages.selectExpr("*", "timestamp_seconds(s) as at")
        got = warc.capture_history(warc.write_archives(pages, "page_id", "url", "html", "at")).collect()
        assert [(r.page_id, r.captured_at, r.record_type) for r in got] == [(1, "2023-11-14T22:13:20Z", "response")] * 2 + [(2, "2023-11-14T22:14:20Z", "revisit")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_small_payloads_are_never_revisits(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "long"), (4, "u", "long")], "page_id long, url string, html string").selectExpr("*", "cast(null as timestamp) as at")
    got = warc.capture_history(warc.write_archives(pages, "page_id", "url", "html", "at", least_revisit=3)).collect()
    assert sorted((r.page_id, r.record_type) for r in got) == [(1, "response"), (2, "response"), (3, "response"), (4, "revisit")]


def test_empty(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string, at timestamp")
    assert warc.capture_history(warc.write_archives(pages, "page_id", "url", "html", "at")).count() == 0


@pytest.mark.parametrize("k", [0, 1, 2, 3, 5, 8, 13])
def test_loser_tree(k):
    rng = random.Random(k)
    runs = [sorted([(0,) * 5 + (str(rng.randrange(50)), "", str(r), i) for i in range(rng.randrange(0, 30))], key=warc.order) for r in range(k)]
    assert list(warc.merge_runs(runs)) == sorted((x for run in runs for x in run), key=warc.order)


def test_url_keys():
    assert warc.url_key("http://www.Sub.Example.org:80/A?b=C") == "org,example,sub)/A?b=C"
    assert warc.url_key("https://example.org") == "org,example)/"
    assert warc.url_key("no url") == "no url"
