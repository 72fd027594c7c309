"""URL rules against a plain loop, and archives as an exact round trip."""

import gzip
import hashlib
import random

import numpy as np
import pytest

from cellmetry.llm import urlfilter, warc

URLS = [None, "", "no scheme", "http://", "http://Example.COM", "http://example.com/", "http://example.com/en/x?y=/fr/",
        "https://www.example.com/en/a#b", "https://a.www.example.com/en/", "http://badexample.com/en/",
        "http://x.net/es/1", "http://x.net/e", "http://net/fr/", "http://x.net?/fr/", "http://user@x.net:80/fr/",
        "a://b.net/fr/://c.com/", "http://ÉX.com/É/", "http://..com/", "http://x.org/\nen/"]


def slow_verdict(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = "".join(c.lower() if c.isascii() else c for c in rest[:end]), rest[end:]
        path = path[:min([path.find(c) for c in "?#" if c in path], default=len(path))]
    fitting = []
    for rule, action in rules:
        name, start = rule.split("/", 1)
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fitting.append((len(rule), len(name), rule, action))
    best = max(fitting, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_verdicts_equal_a_plain_loop(spark, small_dir):
    urls = URLS + [r.url for r in spark.read.parquet(f"{small_dir}/pages.parquet").select("url").collect()]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id int, url string, host string, keys string")
    rules = spark.createDataFrame(urlfilter.SITE_RULES, "rule string, action string")
    got = urlfilter.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == [slow_verdict(u, urlfilter.SITE_RULES) for u in urls]


def test_a_list_in_parts_gives_the_same_verdicts(spark):
    rules = [(f"{'a.' * (i % 3)}site{i}.com/{'x/' * (i % 2)}", ("allow", "block")[i % 5 > 1]) for i in range(200)] + [("com/", "block")]
    urls = [f"http://{'a.' * (i % 4)}site{i % 230}.{('com', 'org')[i % 7 == 0]}/{'x/' * (i % 3)}" for i in range(900)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = urlfilter.judge_urls(pages, spark.createDataFrame(rules, "rule string, action string"), max_filter_bytes=20).orderBy("page_id")
    assert [tuple(r)[1:] for r in got.collect()] == [slow_verdict(u, rules) for u in urls]


def test_long_urls_are_judged(spark):
    urls = ["http://" + "a." * 500_000 + "net/es/", "http://" + "b" * 1_000_000 + ".com/" + "c/" * 100_000, "http://" + "." * 1_000_000]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = urlfilter.judge_urls(pages, spark.createDataFrame(urlfilter.SITE_RULES, "rule string, action string")).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in got] == [("net/es/", "block"), ("com/", "allow"), (None, "allow")]


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    rules = spark.createDataFrame([], "rule string, action string")
    assert urlfilter.judge_urls(pages, rules).first().verdict == "allow"
    assert urlfilter.judge_urls(pages.limit(0), rules).count() == 0


def test_cascade_is_exact_for_its_universe(spark):
    rng = np.random.default_rng(4)
    keys = rng.integers(-2**63, 2**63, (20_000, 2), dtype=np.int64)
    universe = spark.createDataFrame(keys.tolist(), "a long, b long")
    cascade = urlfilter.build_cascade(spark.createDataFrame(keys[:900].tolist(), "a long, b long"), universe)
    found = cascade.contains(*keys.T.copy().view(np.uint64))
    assert found[:900].all() and not found[900:].any()
    assert len(cascade.levels) > 1 and sum(level.size for level in cascade.levels) < 900 * 20


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """Made-up pages: equal, near the size limit, empty, null and not quite HTML."""
    rng = random.Random(2)
    html = [None, "", "é" * 499, "é" * 500, "é" * 500, "x" * 999, "x" * 999, "WARC/1.0\r\n\r\n" * 300, "<p>" + "a b\r\n" * 5000]
    html += [rng.choice(html) for _ in range(40)]
    rows = [(i, None if i == 3 else f"http://a.com/{i}\nX-Header: no", h, "clash") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string")
    warc.register(spark)
    folder = f"file://{tmp_path_factory.mktemp('warc')}/new"
    warc.archive_records(pages.repartition(3)).write.format("warc").mode("append").save(folder)
    return folder, {i: (h or "").encode() for i, _, h, _ in rows}


def page_of(name):
    return name and int(name.removeprefix("<urn:page:").removesuffix(">"))


def test_archives_come_back(spark, archive):
    folder, html = archive
    last = {h: i for i, h in html.items() if len(h) >= 1000}
    rows = {page_of(r.record_id): r for r in spark.read.format("warc").load(folder).collect()}
    assert rows.keys() == html.keys()
    for i, r in rows.items():
        first = last.get(html[i], i)
        assert r.record_type == ("response" if first == i else "revisit")
        assert page_of(r.refers_to) == (None if first == i else first)
        assert r.payload == (html[i] if first == i else None)
        assert r.payload_bytes == len(html[i]) and r.payload_digest == "sha1:" + hashlib.sha1(html[i]).hexdigest()


def test_unwanted_payloads_are_not_decoded(spark, archive, monkeypatch):
    folder, html = archive
    reader = warc.WarcReader({"path": folder}, spark.read.format("warc").load(folder).schema)
    from pyspark.sql.datasource import EqualTo, GreaterThan
    kept = list(reader.pushFilters([EqualTo(("record_type",), "revisit"), GreaterThan(("payload_bytes",), 5)]))
    assert len(kept) == 1
    monkeypatch.setattr(warc.zlib, "decompress", lambda *a, **k: pytest.fail("decoded"))
    found = [r for p in reader.partitions() for batch in reader.read(p) for r in batch.to_pylist()]
    assert found and {r["record_type"] for r in found} == {"revisit"}


def test_compressed_archives_and_other_records(spark, tmp_path):
    # A made-up archive as other tools write it.
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    body = b"HTTP/1.0 200 OK\r\nA: b\r\n\r\n<p>hi</p>"
    page = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(body), body)
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(info) + gzip.compress(page))
    warc.register(spark)
    rows = spark.read.format("warc").load(str(tmp_path)).collect()
    assert [(r.record_type, r.payload) for r in rows] == [("warcinfo", b"hello"), ("response", b"<p>hi</p>")]


def test_round_trip_of_the_pages(spark, small_dir):
    got = warc.archived_pages(spark, small_dir)
    assert got.count() == spark.read.parquet(f"{small_dir}/pages.parquet").count()
    assert got.where("(record_type = 'revisit') != (refers_to IS NOT NULL)").count() == 0
