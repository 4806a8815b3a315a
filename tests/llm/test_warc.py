import gzip
import hashlib
import io
from collections import defaultdict

from oalake.llm import warc
from oalake.llm.warc import archived_pages


def expected(rows):
    groups = defaultdict(list)
    for page_id, _, html in rows:
        groups[(html or "").encode()].append(page_id)
    out = []
    for payload, ids in groups.items():
        first = min((i for i in ids if i is not None), default=None)
        for i in ids:
            again = len(payload) >= 100 and i != first
            out.append((i, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", first if again else None))
    return sorted(out, key=str)


def test_pages_come_back(spark):
    rows = [(i, f"http://x.example/{i}\r\nbad é", draw) for i, draw in enumerate(
        [None, "", "short", "short", "x" * 100, "x" * 100, "é" * 50, "é" * 50, "WARC/1.1\r\n\r\n" * 20, "long " * 200_000, "y" * 99, "y" * 99])]
    rows += [(None, None, "x" * 100), (4, "http://repeated", "x" * 100), (70, "u", "z" * 300), (None, "u", "w" * 300)]
    pages = spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, digest string")
    assert sorted(map(tuple, archived_pages(pages).collect()), key=str) == expected(rows)


def test_archives_roll_over(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 2000)
    rows = [(i, "u", f"page {i} " * 60) for i in range(50)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert sorted(map(tuple, archived_pages(pages).collect()), key=str) == expected(rows)


def test_every_record_is_a_member_at_its_indexed_place():
    records = [warc.record(i, "http://x", b"payload %d" % i, hashlib.sha256(b"payload %d" % i).hexdigest(), None) for i in range(5)]
    target, index = io.BytesIO(), io.BytesIO()
    assert warc.normalise(io.BytesIO(gzip.compress(b"".join(records))), target, index) == 5
    for line, expected_record in zip(index.getvalue().splitlines(), records):
        _, offset, length = line.split()
        assert gzip.decompress(target.getvalue()[int(offset): int(offset) + int(length)]) == expected_record
    assert gzip.decompress(target.getvalue()) == b"".join(records)


def test_empty_table(spark):
    assert archived_pages(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
