"""Detection of in-article notices and ads that appear on only part of a site.

A block's peer groups are the distinct articles on its host that contain its slot, either host-wide
or within one section, language or layout. The block is a notice if it appears in most articles of
a peer group, or if that group's slot consists mostly of recurring blocks, as with rotating ads.
All blocks in all shards are counted, so the result does not depend on how a host is sharded.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from airloom.llm.html_blocks import FURNITURE, PLAIN, Block
from airloom.llm.templates import SITE_WIDE_PAGES, SITE_WIDE_SHARE, block_hash

KINDS = ("section", "language", "layout")

_ARTICLES_SCHEMA = pa.schema(
    dict.fromkeys(("shard", "host", "article", *KINDS), pa.int64())
)
_COUNTS_SCHEMA = pa.schema(
    dict.fromkeys(
        ("asking_shard", "block", "slot", *KINDS, "n_articles", "n_blocks"), pa.int64()
    )
)


def article_hash(blocks: list[Block], regions: list[int]) -> int:
    """Hash an article's text so that duplicates match regardless of surrounding boilerplate."""
    return block_hash(
        "\n".join(blocks[i].text for i in _candidate_block_indices(regions)).encode()
    )


def layout_hash(blocks: list[Block]) -> int:
    """Hash a page's set of slots to identify its layout."""
    return block_hash(str(sorted({block.slot for block in blocks})).encode())


def group_articles_by_owner(shards: GroupedData) -> GroupedData:
    """Deduplicate articles and group them by the single shard responsible for counting each."""
    return (
        shards.applyInArrow(_select_articles, from_arrow_schema(_ARTICLES_SCHEMA))
        .groupBy("host", "article", *KINDS)
        .agg(F.min("shard").alias("owner"))
        .groupBy("owner")
    )


def flag_representative_pages(pages: pa.Table, owned: pa.Table) -> Iterator[bool]:
    """Yield whether each page in a shard is the first occurrence of an article the shard owns."""
    key_cols = ("article", *KINDS)
    uncounted = set(zip(*(owned[name].to_pylist() for name in key_cols), strict=True))
    for article_key in zip(
        *(pages[name].to_pylist() for name in key_cols), strict=True
    ):
        yield article_key in uncounted
        uncounted.discard(article_key)


def find_notices(shards: GroupedData, owned: GroupedData) -> DataFrame:
    """Return each ``block`` that is a notice on its host, once per ``asking_shard`` it is in."""
    counts = shards.cogroup(owned).applyInArrow(
        _count_blocks_and_slots, from_arrow_schema(_COUNTS_SCHEMA)
    )
    n_articles = F.col("n_articles")
    is_slot_row = F.col("n_blocks").isNotNull()
    block_window = Window.partitionBy("block")
    peer_keys = [
        F.xxhash64("slot"),
        *(F.xxhash64("slot", F.lit(kind), kind) for kind in KINDS),
    ]
    peer_counts = (
        counts.withColumn("on_host", F.sum(n_articles).over(block_window))
        .where(is_slot_row | (F.col("on_host") >= SITE_WIDE_PAGES))
        .withColumn("peers", F.explode(F.array(*peer_keys)))
        .withColumn(
            "n_having", F.sum(n_articles).over(Window.partitionBy("block", "peers"))
        )
    )
    is_recurring = ~is_slot_row & (F.col("n_having") >= SITE_WIDE_PAGES)
    n_recurring = F.sum(F.when(is_recurring, n_articles))
    slot_stats = peer_counts.groupBy("peers").agg(
        F.sum(F.when(is_slot_row, n_articles)).alias("n_peers"),
        (n_recurring >= SITE_WIDE_SHARE * F.sum("n_blocks")).alias("rotates"),
    )
    is_common = F.col("n_having") >= SITE_WIDE_SHARE * F.col("n_peers")
    return (
        peer_counts.join(slot_stats, "peers")
        .withColumn(
            "is_notice",
            F.bool_or(is_recurring & (is_common | F.col("rotates"))).over(block_window),
        )
        .where("is_notice")
        .select("asking_shard", "block")
        .distinct()
    )


def _candidate_block_indices(regions: list[int]) -> Iterator[int]:
    """Return the indices of the blocks in the region that contains the page's article."""
    content_region = max(
        (region for region in regions if region != FURNITURE), default=PLAIN
    )
    return (i for i, region in enumerate(regions) if region == content_region)


def _select_articles(pages: pa.Table) -> pa.Table:
    return pages.select(_ARTICLES_SCHEMA.names)


def _count_blocks_and_slots(pages: pa.Table, owned: pa.Table) -> pa.Table:
    """For each block and slot in a shard, count the shard's owned articles that contain it.

    ``n_blocks`` is set on slot rows and null on block rows.
    """
    shard = pages["shard"][0].as_py()
    host = pages["host"][0].as_py()
    columns = (
        pages[name].to_pylist() for name in ("texts", "slots", "regions", *KINDS)
    )
    block_counts = Counter()
    slot_counts = Counter()
    blocks_per_slot = Counter()
    weights = map(int, flag_representative_pages(pages, owned))
    for weight, compressed_texts, slots, regions, *kinds in zip(
        weights, *columns, strict=True
    ):
        texts = zstandard.decompress(compressed_texts).splitlines()
        blocks = {
            (host ^ slots[i], texts[i]) for i in _candidate_block_indices(regions)
        }
        for slot, text in blocks:
            block_counts[block_hash(text, slot), slot, *kinds] += weight
        for slot, n_blocks in Counter(slot for slot, _ in blocks).items():
            slot_counts[slot, *kinds] += weight
            blocks_per_slot[slot, *kinds] += weight * n_blocks
    rows = [(shard, *key, n, None) for key, n in block_counts.items()]
    rows += [
        (shard, shard ^ key[0], *key, n, blocks_per_slot[key])
        for key, n in slot_counts.items()
    ]
    if not rows:
        return _COUNTS_SCHEMA.empty_table()
    return pa.table(list(map(list, zip(*rows, strict=True))), schema=_COUNTS_SCHEMA)
