"""Extract the main text of web pages by removing boilerplate repeated across each host.

The token streams of a host's pages are concatenated, and a suffix array finds long passages that occur on multiple
pages. These form the host's template. Blocks covered by the template are removed, and unique text is kept.

Page structure corrects two kinds of error in this approach. Articles quote one another, so a covered block is kept
if it shares a container with the page's unique text. Comments and adverts may not repeat, and a host may have only
one page, so elements that the markup identifies as boilerplate are also removed.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.llm.hashing import (
    hash_space_delimited_words,
    count_distinct_values,
    hash_windows,
)
from farelake.llm.html_blocks import (
    Block,
    Element,
    pack_blocks,
    parse_blocks,
    unpack_blocks,
)
from farelake.llm.packing import pack_counts, pack_sorted, unpack_counts, unpack_sorted
from farelake.llm.suffix_array import find_shared_passages
from farelake.llm.tasks import (
    Columns,
    columns_of,
    map_cogroups,
    map_groups,
    map_texts,
    to_utf8_bytes,
)
from farelake.operators.joins import BROADCAST_ROWS, broadcast_if_small

_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?([^/?#:]{0,255})"

# A block is classified as repeated, or as a link list, when its fraction of repeated or link text exceeds this.
_MAJORITY_THRESHOLD = 0.7

# Weight of a repeated character relative to a unique one when scoring article candidates.
_REPEATED_WEIGHT = 0.1

# Size of a host's fingerprint space per byte of HTML. About one passage in thirty has a collision.
_FINGERPRINTS_PER_BYTE = 4

# A host gets one bucket per shard up to _FEW_BUCKETS. Above that, each bucket holds several full shards' worth of
# passages, which avoids producing many small reports.
_FEW_BUCKETS, _SHARDS_PER_BUCKET = 32, 4

# Shards report passage `keys` to buckets, which return the frequent ones as matches. `places` holds each passage's
# index within its shard, in hash order, and `found` holds the number of pages in the shard that contain it.
_REPORT_SCHEMA = "host string, pages bigint, shard bigint, bucket bigint, keys binary, places binary, found binary"
_MATCH_SCHEMA = "host string, shard bigint, bucket bigint, places binary, found binary"
_SHARD_KEYS = ["host", "shard"]


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying a passage as part of a host's template.

    A passage must have at least `min_tokens` tokens and occur on at least two pages, regardless of host size. Tokens
    are the words, plus a marker before each block and at the end of the page. `min_share` also requires a minimum
    fraction of the host's pages. It defaults to 0 because hosts rotate many adverts, menus and teasers.
    """

    min_tokens: int = 8
    min_share: float = 0.0

    def pages_needed(self, num_pages: int) -> int:
        return max(math.ceil(self.min_share * num_pages), 2)


def extract_main_text(
    pages: DataFrame,
    rule: TemplateRule = TemplateRule(),
    *,
    shard_bytes: int = 8 << 20,
    shard_pages: int = 512,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each page's id, URL and main `text`, with one decoded, whitespace-normalised block per line.

    Each suffix array is limited to roughly `shard_bytes` of HTML or `shard_pages` pages. Larger hosts are split into
    shards; every passage is counted per shard and the counts are then summed. No template passage can be missed, so
    the result is independent of shard size.

    Null or empty HTML and pages without an article produce an empty string. Pages are never truncated. Pages without
    a host are grouped as one host. Every row is counted and returned, including duplicates and rows with a null id.
    If two articles have equal weight, the first is used. Other columns are ignored.
    """
    rows = pages.select(
        F.col(id_column).alias("id"),
        F.col(url_column).cast("string").alias("url"),
        F.regexp_extract(
            F.lower(F.coalesce(url_column, F.lit(""))), _HOST_PATTERN, 1
        ).alias("host"),
        to_utf8_bytes(html_column).alias("html"),
    )
    schema = StructType(rows.schema.fields[:2]).add("text", "string")
    host_stats = rows.groupBy("host").agg(
        F.count("*").alias("pages"), F.sum(F.length("html")).alias("bytes")
    )
    num_shards = F.ceil(
        F.greatest(F.col("bytes") / shard_bytes, F.col("pages") / shard_pages)
    )
    min_buckets = F.ceil(F.col("bytes") / (_SHARDS_PER_BUCKET * shard_bytes))
    num_buckets = F.greatest(F.least(num_shards, F.lit(_FEW_BUCKETS)), min_buckets)
    large_hosts = host_stats.withColumns(
        {"shards": num_shards, "buckets": num_buckets}
    ).filter("shards > 1")
    large_hosts = broadcast_if_small(large_hosts, BROADCAST_ROWS)

    blocks = map_texts(
        pages.sparkSession, _parse_and_pack_page, "html", "binary"
    ).alias("blocks")
    shard = F.pmod(F.xxhash64("id", "url", "html"), "shards").alias("shard")
    small_host_pages = rows.join(large_hosts, "host", "anti").select(
        "host", "id", "url", blocks
    )
    large_host_pages = rows.join(large_hosts, "host").select(
        "host", shard, "pages", "bytes", "buckets", "id", "url", blocks
    )
    small_host_texts = map_groups(
        small_host_pages, ["host"], partial(_extract_host_text, rule), schema
    )
    return small_host_texts.unionByName(
        _extract_multi_shard_text(large_host_pages, rule, schema)
    ).toDF(id_column, url_column, "text")


def _parse_and_pack_page(html: str) -> bytes:
    return pack_blocks(parse_blocks(html))


@dataclass(eq=False)
class _TokenisedPage:
    """A page's blocks and its stream of hashed tokens."""

    blocks: list[Block]
    tokens: np.ndarray

    def passages_among(
        self, passages: np.ndarray, window_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of token windows found in `passages`, which must be sorted."""
        windows = hash_windows(self.tokens, window_size) if len(passages) else passages
        starts = np.flatnonzero(
            passages.take(np.searchsorted(passages, windows), mode="clip") == windows
        )
        return starts, windows[starts]

    def main_text(self, template: np.ndarray, window_size: int) -> str:
        if not self.blocks:
            return ""
        starts, _ = self.passages_among(template, window_size)
        covered = np.zeros(len(self.tokens), int)
        covered[starts[:, None] + np.arange(window_size)] = 1
        word_counts = np.array([block.text.count(" ") + 1 for block in self.blocks])
        block_ends = (word_counts + 1).cumsum() - 1
        covered_cumsum = covered.cumsum()
        repeated_mask = (
            covered_cumsum[block_ends] - covered_cumsum[block_ends - word_counts]
            > _MAJORITY_THRESHOLD * word_counts
        )
        return "\n".join(
            block.text
            for block in _select_article_blocks(self.blocks, repeated_mask.tolist())
        )


def _select_article_blocks(
    blocks: list[Block], repeated_mask: list[bool]
) -> list[Block]:
    """Select the unique content blocks, along with repeated blocks in the same containers."""
    labelled_blocks = [
        (block, is_repeated)
        for block, is_repeated in zip(blocks, repeated_mask)
        if not block.element.furniture
    ]
    article = _find_declared_article(labelled_blocks)
    if article:
        labelled_blocks = [
            (block, is_repeated)
            for block, is_repeated in labelled_blocks
            if block.element.article is article
        ]
    unique_text_slots = {
        block.element.slot
        for block, is_repeated in labelled_blocks
        if not is_repeated and block.link_share <= _MAJORITY_THRESHOLD
    }
    # Exclude the body (slot 0): it contains everything, so it is not a useful signal.
    content_slots = unique_text_slots - {0}
    if article or not unique_text_slots:
        # An article published several times on one host fully matches the template, so keep the top-weighted container.
        content_slots |= {
            slot
            for slot, weight in _sum_weights_by(labelled_blocks, "slot").most_common(1)
            if weight
        }
    if article:
        content_slots.add(article.slot)
    return [
        block
        for block, is_repeated in labelled_blocks
        if block.element.slot in content_slots
        or not (is_repeated or block.link_share > _MAJORITY_THRESHOLD)
    ]


def _find_declared_article(labelled_blocks: list[tuple[Block, bool]]) -> Element | None:
    """Return the top-weighted article element, unless it is so short relative to the page that it is a teaser."""
    weights = _sum_weights_by(labelled_blocks, "article")
    unique_chars_outside = sum(
        len(block.text)
        for block, is_repeated in labelled_blocks
        if not is_repeated and not block.element.article
    )
    weights.pop(None, None)
    article = max(weights, key=weights.get, default=None)
    article_chars = sum(
        len(block.text)
        for block, _ in labelled_blocks
        if block.element.article is article
    )
    return article if article_chars >= _REPEATED_WEIGHT * unique_chars_outside else None


def _sum_weights_by(
    labelled_blocks: list[tuple[Block, bool]], attribute: str
) -> Counter:
    """Sum non-link character counts by the given element attribute, down-weighting repeated blocks."""
    weights = Counter()
    for block, is_repeated in labelled_blocks:
        weight = (
            len(block.text)
            * (1 - block.link_share)
            * (_REPEATED_WEIGHT if is_repeated else 1)
        )
        weights[getattr(block.element, attribute)] += weight
    return weights


def _tokenise(pages: pa.Table) -> list[_TokenisedPage]:
    parsed = [unpack_blocks(packed) for packed in pages["blocks"].to_pylist()]
    streams = [
        " ".join(
            [*(f"<{block.element.tag}> {block.text}" for block in blocks), "</body>"]
        ).encode()
        for blocks in parsed
    ]
    ends = np.cumsum([stream.count(b" ") + 1 for stream in streams])
    return list(
        map(
            _TokenisedPage,
            parsed,
            np.split(hash_space_delimited_words(b" ".join(streams)), ends[:-1]),
        )
    )


def _extract_host_text(rule: TemplateRule, host: pa.Table) -> Columns:
    pages = _tokenise(host)
    min_pages = rule.pages_needed(len(pages))
    template = np.sort(
        find_shared_passages(
            [page.tokens for page in pages], rule.min_tokens, min_pages
        )[0]
    )
    return [
        host["id"],
        host["url"],
        [page.main_text(template, rule.min_tokens) for page in pages],
    ]


def _extract_multi_shard_text(
    pages: DataFrame, rule: TemplateRule, schema: StructType
) -> DataFrame:
    """Extract the main text for hosts that span multiple shards.

    A passage that is unique within its shard may occur in another, so all passages are reported. Their full hashes
    would be larger than the pages, so counts are first aggregated by short fingerprint. Collisions can only
    overestimate a count. The remaining template candidates are then counted by full hash.

    All three passes read the same shard columns so that Spark writes the shuffle once and reuses it.
    """

    def find_frequent_passages(reports: DataFrame) -> DataFrame:
        return map_groups(
            reports, ["host", "bucket"], partial(_match_reports, rule), _MATCH_SCHEMA
        )

    shards = pages.repartition(*_SHARD_KEYS)
    candidates = find_frequent_passages(
        map_groups(
            shards, _SHARD_KEYS, partial(_report_fingerprints, rule), _REPORT_SCHEMA
        )
    )
    templates = find_frequent_passages(
        map_cogroups(
            shards,
            candidates,
            _SHARD_KEYS,
            partial(_report_hashes, rule),
            _REPORT_SCHEMA,
        )
    )
    return map_cogroups(
        shards, templates, _SHARD_KEYS, partial(_extract_shard_text, rule), schema
    )


def _report_fingerprints(rule: TemplateRule, shard: pa.Table) -> Columns:
    passages, page_counts = find_shared_passages(
        [page.tokens for page in _tokenise(shard)], rule.min_tokens, 1
    )
    order = np.argsort(passages)
    passages = passages[order]
    page_counts = page_counts[order]
    indices = np.cumsum(np.diff(passages, prepend=passages[:1]) != 0)
    num_fingerprints = max(_FINGERPRINTS_PER_BYTE * shard["bytes"][0].as_py(), 2)
    return _build_bucket_reports(
        shard, passages, indices, page_counts, hashes_per_key=2**64 // num_fingerprints
    )


def _report_hashes(
    rule: TemplateRule, shard: pa.Table, candidates: pa.Table
) -> Columns:
    if not len(candidates):
        return []
    return _build_bucket_reports(
        shard,
        *_get_matched_passages(rule, _tokenise(shard), candidates),
        hashes_per_key=1,
    )


def _build_bucket_reports(
    shard: pa.Table,
    passages: np.ndarray,
    indices: np.ndarray,
    page_counts: np.ndarray,
    hashes_per_key: int,
) -> Columns:
    """Range-partition sorted passage hashes into the host's equal-width buckets."""
    *shard_metadata, num_buckets = (
        shard[column][0].as_py() for column in ("host", "pages", "shard", "buckets")
    )
    keys = passages // np.uint64(hashes_per_key)
    bucket_ids, sizes = count_distinct_values(
        passages // np.uint64(2**64 // num_buckets + 1)
    )
    bucket_spans = zip(
        bucket_ids.tolist(), map(slice, sizes.cumsum() - sizes, sizes.cumsum())
    )
    return columns_of(
        (
            *shard_metadata,
            bucket,
            pack_sorted(keys[span]),
            pack_sorted(indices[span]),
            pack_counts(page_counts[span]),
        )
        for bucket, span in bucket_spans
    )


def _match_reports(rule: TemplateRule, reports: pa.Table) -> Columns:
    """Filter each report to the passages whose key meets the minimum page count across the host."""
    host, bucket, num_pages = (
        reports[column][0].as_py() for column in ("host", "bucket", "pages")
    )
    keys = np.concatenate(
        [unpack_sorted(packed) for packed in reports["keys"].to_pylist()]
    )
    page_counts = [unpack_counts(packed) for packed in reports["found"].to_pylist()]
    order, (_, sizes) = np.argsort(keys), count_distinct_values(keys)
    totals = np.add.reduceat(np.concatenate(page_counts)[order], sizes.cumsum() - sizes)
    is_frequent = np.empty(len(keys), bool)
    is_frequent[order] = np.repeat(totals >= rule.pages_needed(num_pages), sizes)
    report_masks = np.split(
        is_frequent, np.cumsum([len(counts) for counts in page_counts])[:-1]
    )
    report_rows = zip(
        reports["shard"].to_pylist(),
        reports["places"].to_pylist(),
        page_counts,
        report_masks,
    )
    return columns_of(
        (
            host,
            shard,
            bucket,
            pack_sorted(unpack_sorted(packed_indices)[mask]),
            pack_counts(counts[mask]),
        )
        for shard, packed_indices, counts, mask in report_rows
        if mask.any()
    )


def _get_matched_passages(
    rule: TemplateRule, pages: list[_TokenisedPage], answers: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted hashes, indices and page counts of a shard's matched passages. `answers` must be non-empty."""
    answers = answers.sort_by("bucket")
    indices = np.concatenate(
        [unpack_sorted(packed) for packed in answers["places"].to_pylist()]
    )
    page_counts = np.concatenate(
        [unpack_counts(packed) for packed in answers["found"].to_pylist()]
    )
    passages, _ = count_distinct_values(
        np.concatenate([hash_windows(page.tokens, rule.min_tokens) for page in pages])
    )
    return passages[indices], indices, page_counts


def _extract_shard_text(
    rule: TemplateRule, shard: pa.Table, answers: pa.Table
) -> Columns:
    pages = _tokenise(shard)
    template = (
        _get_matched_passages(rule, pages, answers)[0]
        if len(answers)
        else np.empty(0, np.uint64)
    )
    return [
        shard["id"],
        shard["url"],
        [page.main_text(template, rule.min_tokens) for page in pages],
    ]
