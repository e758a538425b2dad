"""Pages through WARC files and their index, against what the test wrote. All pages are made up."""

import gzip
import hashlib
import os
from base64 import b32encode

import pytest

from labelsieve.llm import web_archives as module
from labelsieve.llm.worktables import WorkTables

PAGES = [
    (1, "http://www.Example.org/a?b=1#top", "same"), (2, "https://example.org:8080", "same"), (3, None, "same"), (3, "http://b.example.org/", "same"),
    (4, "http://example.org/x y\n", None), (5, "http://example.org/é", ""), (6, "", "longer " * 50_000), (None, "http://example.org/é", "longer " * 50_000),
    (7, "http://example.org/é", "\r\n\r\nWARC/1.1\r\n"), (8, "http://example.org/é", "alone"), (8, "http://example.org/é", "alone")]


def expected(pages, least=0):
    last = {}
    for page, _, html in pages:
        last[html or ""] = max(last.get(html or "", -1), -1 if page is None else page)
    out = []
    for page, url, html in pages:
        data = (html or "").encode()
        revisit = len(data) >= least and last[html or ""] != (-1 if page is None else page)
        out.append((page, module._written_url(url) if url is not None else None, "revisit" if revisit else "response", last[html or ""] if revisit else None,
                    b32encode(hashlib.sha1(data).digest()).decode(), len(data), None if revisit else data))
    return sorted(out, key=str)


def number(text):
    return None if text is None else int(text)


@pytest.fixture
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id int, url string, html string").repartition(3)


@pytest.mark.parametrize("least", [0, 10])
def test_pages_come_back(spark, pages, least, monkeypatch):
    index = module.write_archives(pages, WorkTables(spark, "test"), least_revisit_bytes=least)
    rows = module.read_records(module.all_captures(index)).collect()
    assert sorted(((number(r[0]), r[1], r[2], number(r[3]), r[4], r[5], None if r[6] is None else bytes(r[6])) for r in rows), key=str) == expected(PAGES, least)


def test_look_up_reads_only_what_it_finds(spark, monkeypatch):
    monkeypatch.setattr(module, "LINES_IN_BLOCK", 4)
    many = [(i, f"http://site{i % 7}.example.org/{i % 40}", f"page {i}") for i in range(400)]
    index = module.write_archives(spark.createDataFrame(many, "page_id int, url string, html string"), WorkTables(spark, "test"))
    asked = ["https://SITE3.example.org/3", "http://site0.example.org/0#x", "http://site9.example.org/0", "http://nothing.example"]
    found = module.look_up(spark.createDataFrame([(u,) for u in asked], "url string"), index)
    got = sorted(int(r.id) for r in module.read_records(found, with_payload=False).collect())
    assert got == sorted(i for i, url, _ in many if module.url_key(url) in {module.url_key(u) for u in asked}) and len(got) > 2


def test_archives_are_plain_warc_files(spark, pages):
    index = module.write_archives(pages, WorkTables(spark, "test"))
    for (file,) in module.all_captures(index).select("file").distinct().collect():
        path = file.removeprefix("file:")
        assert path.endswith(".warc.gz") and os.path.getsize(path)
        with gzip.open(path) as f:
            assert f.read().startswith(b"WARC/1.1\r\nWARC-Type: re")


def test_keys_empty_table_and_damage(spark):
    assert module.url_key("http://me@www.Example.org:80/A/b?c#d") == "org,example,www:80)/A/b?c"
    assert module.url_key("example.org") == "org,example)/" and module.url_key(None) == ""
    empty = spark.createDataFrame([], "page_id int, url string, html string")
    index = module.write_archives(empty, WorkTables(spark, "test"))
    assert module.read_records(module.all_captures(index)).count() == 0
    record = module._record("1", "u", b"payload", hashlib.sha1(b"payload").digest(), None, "now")
    assert module._parsed(record)[-1] == b"payload"
    with pytest.raises(ValueError):
        module._parsed(record.replace(b"payload\r\n", b"paYload\r\n"))
