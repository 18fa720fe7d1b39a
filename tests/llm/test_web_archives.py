"""Converted archives against records made up for the test."""

from __future__ import annotations

import gzip

from pricewise.llm.web_archives import arc_records, convert_arc, payload_digest, read_warc

HEAD = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n"


def arc(version: int, rows: list[tuple[str, str, bytes]]) -> bytes:
    extra = "" if version == 1 else "200 - - 0 x.arc "
    block = f"{version} 0 test\nnames\n".encode()
    parts = [f"filedesc://x 0.0.0.0 2001 text/plain {extra}{len(block)}\n".encode() + block]
    parts += [f"{url} 1.2.3.4 {date} text/html {extra}{len(body)}\n".encode() + body for url, date, body in rows]
    return b"".join(gzip.compress(p + b"\n") for p in parts)


def test_both_versions_become_warc(spark, tmp_path):
    same, marked = b"same \xff bytes", b"a\r\n\r\nWARC/1.1\r\nWARC-Type: x\r\n\r\n"
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.arc.gz").write_bytes(arc(1, [("http://b/", "20010203040506", HEAD + same), ("http://c/", "20010203040507", HEAD + marked), ("dns:c", "2001", b"1.2.3.4")]))
    (tmp_path / "in/b.arc.gz").write_bytes(arc(2, [("http://a/", "20010203040506", HEAD + same), ("http://d/", "20020203040506", HEAD + same), ("http://e/", "2003", HEAD), ("http://f/", "2004", HEAD), ("http://g/a b  c", "2004", HEAD + b"g")]))
    (tmp_path / "in/c.arc.gz").write_bytes(arc(1, []))
    convert_arc(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    found = {r.headers["WARC-Target-URI"]: r for r in read_warc(spark, f"{tmp_path}/out").collect()}
    kinds = {url: (r.headers["WARC-Type"], r.headers.get("WARC-Refers-To-Target-URI"), bytes(r.payload)) for url, r in found.items()}
    assert kinds == {"http://a/": ("response", None, same), "http://b/": ("revisit", "http://a/", b""), "http://d/": ("revisit", "http://a/", b""),
                     "http://c/": ("response", None, marked), "dns:c": ("resource", None, b"1.2.3.4"), "http://e/": ("response", None, b""), "http://f/": ("revisit", "http://e/", b""), "http://g/a b  c": ("response", None, b"g")}
    assert found["http://b/"].headers["WARC-Refers-To"] == found["http://a/"].headers["WARC-Record-ID"]
    assert found["http://b/"].headers["WARC-Payload-Digest"] == f"sha1:{payload_digest(same)}" and found["http://a/"].headers["WARC-Date"] == "2001-02-03T04:05:06Z"
    assert len({r.headers["WARC-Record-ID"] for r in found.values()}) == 8


def test_broken_headers_are_set_aside(spark, tmp_path):
    """Archives made up for the test, with a header that lacks fields, one without a length, and a file cut off in a header."""
    whole = lambda version, rows: gzip.decompress(arc(version, rows))
    good = [("http://a/", "2001", HEAD + b"a"), ("http://b/", "2002", HEAD + b"b")]
    for version in (1, 2):
        first, last = (whole(version, [row])[len(whole(version, [])):] for row in good)
        for bad in (b"http://x/ 12\nsome text\n\nand more\n", b"http://x/ 1.2.3.4 2001 text/html 200 - - 0 x.arc none\nbody\n"):
            found = list(arc_records(memoryview(gzip.compress(whole(version, []) + first + bad + last + b"http://y"))))
            assert [(r[0], r[3]) for r in found] == [("http://a/", HEAD + b"a"), (None, bad), ("http://b/", HEAD + b"b"), (None, b"http://y")]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.arc.gz").write_bytes(gzip.compress(whole(1, good[:1]) + b"http://x/ 12\nbody\n" + whole(1, good[1:])[len(whole(1, [])):]))
    convert_arc(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert sorted(r.headers["WARC-Target-URI"] for r in read_warc(spark, f"{tmp_path}/out").collect()) == ["http://a/", "http://b/"]
