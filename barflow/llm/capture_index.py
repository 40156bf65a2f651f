"""A two-level index from URLs to their capture records.

Lines are sorted by a reversed-host key, so that a site's pages are contiguous, and stored in
compressed blocks. Each shard file ends with a sparse directory: the first and last key of every
block. A lookup binary-searches the shards' key ranges, then the shard's directory, and range-reads
only the blocks that may contain the key.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    trim,
)

from barflow.llm.frames import (
    to_column_batches,
    map_batches,
    rows_of,
    get_shuffle_partitions,
)
from barflow.llm.members import LOCATION_TYPE, MemberReader, new_member_file
from barflow.sources.files import full_uri

_SHARD_SCHEMA = f"first_key string, last_key string, directory {LOCATION_TYPE}"
_URL_PATTERN = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?"
    r"(\[[^\]/]*\]|[^/?#:]*)(:\d*)?([^?#]*)\??([^#]*)"  # host, port, path and query
)
_MAX_UNICODE_CHAR = chr(0x10FFFF)


def url_key(url: Column) -> Column:
    """The sort key: ``http://www.Example.org:80/a?y=1&x=2#top`` gives ``org,example)/a?x=2&y=1``.

    Every string has a key, and null has that of the empty string.
    """
    normalized = regexp_replace(lower(trim(coalesce(url, lit("")))), r"\s", "%20")
    host, port, path, query = (
        regexp_extract(normalized, _URL_PATTERN, group) for group in range(1, 5)
    )
    host_labels = split(regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")
    sorted_query = array_join(sort_array(split(query, "&")), "&")
    return concat(
        array_join(reverse(host_labels), ","),
        regexp_replace(port, r"^:(80|443)?$", ""),
        lit(")/"),
        regexp_replace(path, "^/", ""),
        regexp_replace(sorted_query, "^(?=.)", "?"),
    )


def write_index(
    entries: DataFrame, folder: str, *, block_lines: int = 512, shard_blocks: int = 4096
) -> None:
    """Write an index of ``entries`` (``url`` and a single-line text ``entry``) to ``folder``.

    The folder must not already contain an index. Sorting by entry as well as key avoids skew by
    spreading the captures of a hot URL across tasks and shards.
    """
    uri = full_uri(entries.sparkSession, folder)

    def write_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        blocks = batched(rows_of(batches), block_lines)
        for first_block in blocks:
            with new_member_file(uri, ".cdx.gz") as shard:
                directory = [
                    (block[0][0], block[-1][0], shard.add(_encode_block(block))[1:])
                    for block in chain([first_block], islice(blocks, shard_blocks - 1))
                ]
                location = shard.add(json.dumps(directory).encode())
            yield directory[0][0], directory[-1][1], location

    lines = entries.select(url_key(col("url")).alias("key"), "entry").orderBy(
        "key", "entry"
    )
    shards = map_batches(
        lines, lambda batches: to_column_batches(write_shards(batches)), _SHARD_SCHEMA
    )
    # Spark commits this manifest atomically, and only the files it lists are part of the index.
    shards.write.parquet(f"{folder}/shards")


def lookup_captures(urls: DataFrame, folder: str, *, prefix: bool = False) -> DataFrame:
    """Return the ``key`` and ``entry`` of every capture matching each distinct ``url`` key.

    If ``prefix`` is true, match on key prefix instead, for example to fetch a whole site.
    """
    uri = full_uri(urls.sparkSession, folder)
    # Safe to collect: with one row per file, this is no larger than a directory listing.
    manifest = (
        urls.sparkSession.read.schema(_SHARD_SCHEMA)
        .parquet(f"{folder}/shards")
        .collect()
    )
    shards = sorted(
        (first, last, tuple(location)) for first, last, location in manifest
    )
    suffix = _MAX_UNICODE_CHAR if prefix else ""

    def route_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for (key,) in rows_of(batches):
            yield from (
                (shard, key)
                for shard in _find_overlapping_parts(shards, key, key + suffix)
            )

    def search_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        with MemberReader(uri) as reader:
            for shard, rows in groupby(rows_of(batches), itemgetter(0)):
                key_ranges = ((key, key + suffix) for _, key in rows)
                yield from _search_shard(reader, shards[shard][2], key_ranges)

    keys = urls.select(url_key(col("url")).alias("key")).distinct()
    routed = map_batches(
        keys,
        lambda batches: to_column_batches(route_keys(batches)),
        "shard int, key string",
    )
    n_partitions = max(1, min(len(shards), get_shuffle_partitions(urls)))
    by_shard = routed.repartitionById(n_partitions, "shard").sortWithinPartitions(
        "shard", "key"
    )
    return map_batches(
        by_shard,
        lambda b: to_column_batches(search_shards(b)),
        "key string, entry string",
    )


def _encode_block(block: Iterable[tuple[str, str]]) -> bytes:
    return "".join(f"{key} {entry}\n" for key, entry in block).encode()


def _find_overlapping_parts(parts: list, low: str, high: str) -> range:
    """Return indices of the sorted ``(first_key, last_key, ...)`` parts overlapping [low, high]."""
    return range(
        bisect_left(parts, low, key=itemgetter(1)),
        bisect_right(parts, high, key=itemgetter(0)),
    )


def _search_shard(
    reader: MemberReader, location: tuple, key_ranges: Iterable[tuple[str, str]]
) -> Iterator[list[str]]:
    directory = json.loads(reader.read(*location))

    @lru_cache(maxsize=2)
    def read_block(block_index: int) -> list[list[str]]:
        text = reader.read(location[0], *directory[block_index][2]).decode()
        return [line.split(" ", 1) for line in text.split("\n")[:-1]]

    for low, high in key_ranges:
        for lines in map(read_block, _find_overlapping_parts(directory, low, high)):
            start = bisect_left(lines, low, key=itemgetter(0))
            yield from lines[
                start : bisect_right(lines, high, start, key=itemgetter(0))
            ]
