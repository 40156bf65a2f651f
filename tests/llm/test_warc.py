"""Archives are valid WARC and round-trip their input; lookups read only the blocks they need."""

import gzip
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from barflow.llm.capture_index import lookup_captures, url_key, write_index
from barflow.llm.warc import read_archive, write_archive
from barflow.sources.workspace import create_small_df

pytestmark = pytest.mark.usefixtures("side_by_side")

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic pages. Some deliberately contain WARC headers and record delimiters.
ROWS = [
    *(
        (n, f"http://site{n % 5}.example.org/{n}", f"<p>page {n}</p>")
        for n in range(60)
    ),
    *((n, "http://hot.example.com/", "<p>the same</p>") for n in range(100, 160)),
    (200, None, None),
    (201, "", ""),
    (
        202,
        "http://é.example.net/a b\r\nWARC-Type: x\u2028",
        "é😀\r\n\r\nWARC/1.1\r\n\0",
    ),
    (203, "not a url", "x" * 2_000_000),
    (None, "http://example.net/no-id", "<p>page 3</p>"),
    *[(204, "http://example.net/twice", "<p>twice</p>")] * 2,
    *[(199, "http://example.net/twice-before", "<p>twice</p>")] * 2,
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("archives") / "with space")
    pages = (
        create_small_df(spark, ROWS, PAGES_SCHEMA)
        .repartition(3)
        .withColumn("digest", lit("clashes"))
    )
    write_archive(pages, archive_dir, file_bytes=8000, block_lines=4, shard_blocks=3)
    return archive_dir


def make_urls(spark, *urls):
    return create_small_df(spark, [(url,) for url in urls], "url string")


def test_url_key_canonicalizes_to_surt_form(spark):
    expected = {
        "HTTPS://user@www.Example.org:443/a?y=1&x=2#top": "org,example)/a?x=2&y=1",
        "http://blog.example.org:8080": "org,example,blog:8080)/",
        "example.org/a b": "org,example)/a%20b",
        None: ")/",
    }
    assert (
        dict(make_urls(spark, *expected).select("url", url_key(col("url"))).collect())
        == expected
    )


def test_all_pages_round_trip(spark, archive):
    rows = read_archive(
        make_urls(spark, *(url for _, url, _ in ROWS)), archive
    ).collect()
    expected = Counter(
        (page_id, url, (html or "").encode()) for page_id, url, html in ROWS
    )
    assert (
        Counter((row.page_id, row.url, bytes(row.payload)) for row in rows) == expected
    )
    revisits = {
        row.page_id: row.refers_to for row in rows if row.record_type == "revisit"
    }
    assert revisits == dict.fromkeys(range(100, 159), 159) | {
        199: 204,
        200: 201,
        None: 3,
    }


def test_files_parse_with_sequential_warc_reader(archive):
    files = list(Path(archive).rglob("*.warc.gz"))
    records = []
    for file in files:
        with gzip.open(file) as stream:
            while version := stream.readline():
                assert version == b"WARC/1.1\r\n"
                header = b"".join(iter(stream.readline, b"\r\n")).decode("ascii")
                records.append(dict(re.findall(r"(.+?): (.*)\r\n", header)))
                assert stream.read(int(records[-1]["Content-Length"]) + 4).endswith(
                    b"\r\n\r\n"
                )
    type_counts = Counter(record["WARC-Type"] for record in records)
    assert len(files) > 3
    assert type_counts == {
        "warcinfo": len(files),
        "revisit": 63,
        "response": len(ROWS) - 63,
    }
    records_by_id = {record["WARC-Record-ID"]: record for record in records}
    assert len(records_by_id) == len(records)
    for revisit in (record for record in records if record["WARC-Type"] == "revisit"):
        original = records_by_id[revisit["WARC-Refers-To"]]
        assert original["WARC-Type"] == "response"
        assert original["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]
        assert original["Page-ID"] == revisit["Refers-To-Page-ID"]


def test_prefix_lookup_returns_all_pages_of_site(spark, archive):
    prefixes_df = make_urls(spark, "site2.example.org", "absent.example.org")
    rows = read_archive(prefixes_df, archive, prefix=True).collect()
    assert sorted(row.page_id for row in rows) == list(range(2, 60, 5))


def test_writing_to_existing_archive_raises(spark, archive):
    with pytest.raises(FileExistsError):
        write_archive(create_small_df(spark, [], PAGES_SCHEMA), archive)


def test_small_payloads_are_not_deduplicated(spark, out):
    pages = create_small_df(
        spark, [(n, "a.org", html) for n, html in enumerate("ééee")], PAGES_SCHEMA
    )
    write_archive(pages, out, min_revisit_bytes=2)
    assert [row.refers_to for row in sorted(read_archive(pages, out).collect())] == [
        1,
        *[None] * 3,
    ]


def test_lookup_reads_only_matching_index_block(spark, out):
    entries = [(f"a.org/{n:03}", f"entry {n}") for n in range(200)]
    write_index(
        create_small_df(spark, entries, "url string, entry string"), out, block_lines=10
    )
    # Corrupt the first block so that any lookup that reads it fails.
    shard = Path(out, min(spark.read.parquet(f"{out}/shards").collect()).directory.file)
    shard.write_bytes(bytes(20) + shard.read_bytes()[20:])
    assert lookup_captures(make_urls(spark, "a.org/015"), out).collect() == [
        ("org,a)/015", "entry 15")
    ]
    with pytest.raises(Exception, match="decompressing"):
        lookup_captures(make_urls(spark, "a.org/005"), out).collect()
