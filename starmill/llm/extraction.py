"""Extract the main text of web pages by diffing each page against its nearest URL neighbours on the same host.

The lines of two pages are aligned by longest common subsequence, and a line is dropped if most
neighbours share it. Diffing misses ads, menus and comments that vary between pages, and would remove
a paragraph repeated in neighbouring articles. Markup therefore takes precedence whenever it
identifies a line as boilerplate or article content.

Pages are parsed before a single shuffle that range-partitions them by URL. A large host spans
many ranges, and each task keeps only a few pages in memory at a time.
"""

from collections import Counter, deque
from collections.abc import Iterable, Iterator
from itertools import chain
from os.path import commonprefix

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.alignment import find_lcs_indices
from starmill.llm.executors import make_text_udf
from starmill.llm.page_lines import extract_page_lines
from starmill.llm.ranges import OverlappingRanges

NUM_NEIGHBOURS = 3

_URL_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*://|//)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
_LINES_TYPE = pa.list_(
    pa.struct({"hash": pa.int64(), "text": pa.string(), "is_content": pa.bool_()})
)
_RESULT_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "shared_lines": pa.int64(),
    }
)
_RESULT_BATCH_SIZE = 256


def extract_main_text(
    pages: DataFrame, num_neighbours: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Remove boilerplate from each page and return (page_id, url, text, n_chars, shared_lines).

    The remaining blocks are joined in page order, separated by blank lines. Pages are never truncated,
    and null or empty HTML yields empty text. A page with no URL, or the only page on its host, is
    filtered by markup alone. Ties on URL are broken by page_id, and a page's duplicates are never used
    as its neighbours. Duplicate input rows each produce an output row. Extra columns are ignored.
    """
    url = F.coalesce("url", F.lit(""))
    host = F.lower(F.regexp_extract(url, _URL_PATTERN, 1))
    path = F.regexp_extract(url, _URL_PATTERN, 2)
    keyed_df = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        "html",
        host.alias("host"),
        F.concat_ws(" ", host, path, "page_id").alias("key"),
    )
    parse_udf = make_text_udf(
        _parse_pages, "array<struct<hash: bigint, text: string, is_content: boolean>>"
    )
    parsed_df = keyed_df.withColumn("lines", parse_udf("html")).drop("html")
    sorted_df = (
        OverlappingRanges.of(keyed_df, "key", num_neighbours)
        .deal(parsed_df, "key")
        .sortWithinPartitions("range", "key")
    )

    def diff_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(_RESULT_BATCH_SIZE)
        )
        results = []
        for page, window in _iter_page_windows(
            (page for chunk in chunks for page in chunk.to_pylist()), num_neighbours
        ):
            if page["is_own"]:
                results.append(
                    _remove_shared_lines(
                        page, _find_nearest_pages(page, window, num_neighbours)
                    )
                )
            if len(results) == _RESULT_BATCH_SIZE:
                yield pa.RecordBatch.from_pylist(results, _RESULT_SCHEMA)
                results = []
        yield pa.RecordBatch.from_pylist(results, _RESULT_SCHEMA)

    result_df = sorted_df.mapInArrow(
        diff_partition, "page_id bigint, url string, text string, shared_lines bigint"
    )
    return result_df.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        "shared_lines",
    )


def _parse_pages(pages: pa.Array) -> pa.Array:
    """Parse HTML into hashed lines. Boilerplate keeps its hash for alignment, but its text is not shuffled."""
    lines = [
        [
            (
                xxhash.xxh3_64_intdigest(text.encode()) >> 1,
                None if is_content is False else text,
                is_content,
            )
            for text, is_content in extract_page_lines(html)
        ]
        for html in pages.to_pylist()
    ]
    return pa.array(lines, _LINES_TYPE)


def _iter_page_windows(
    pages: Iterable[dict], radius: int
) -> Iterator[tuple[dict, list[dict]]]:
    """Yield each page with up to `radius` pages on either side."""
    window = deque([None] * 2 * radius, maxlen=2 * radius + 1)
    for next_page in chain(pages, [None] * radius):
        window.append(
            next_page
            and next_page | {"hashes": [line["hash"] for line in next_page["lines"]]}
        )
        if page := window[radius]:
            yield page, [other for other in window if other and other is not page]


def _find_nearest_pages(page: dict, candidates: list[dict], limit: int) -> list[dict]:
    """Return the same-host pages with the longest common URL prefix, excluding any that contain all the page's text."""
    text_hashes = {line["hash"] for line in page["lines"] if line["text"]}
    same_host = [
        other for other in candidates if page["host"] and other["host"] == page["host"]
    ]
    non_duplicates = [
        other
        for other in same_host
        if other["hashes"] and not text_hashes.issubset(other["hashes"])
    ]
    return sorted(
        non_duplicates,
        key=lambda other: -len(commonprefix([page["key"], other["key"]])),
    )[:limit]


def _remove_shared_lines(page: dict, neighbours: list[dict]) -> dict:
    votes = Counter(
        i
        for other in neighbours
        for i in find_lcs_indices(page["hashes"], other["hashes"])
    )
    shared_indices = {i for i, count in votes.items() if 2 * count > len(neighbours)}
    main_lines = [
        line["text"]
        for i, line in enumerate(page["lines"])
        if line["is_content"] or i not in shared_indices
    ]
    return page | {
        "text": "\n\n".join(filter(None, main_lines)),
        "shared_lines": len(shared_indices),
    }
