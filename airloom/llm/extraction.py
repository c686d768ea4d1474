"""Extract the main text of web pages by removing boilerplate repeated across a host.

A host's pages are concatenated into one stream of words and block boundaries. A suffix array over
that stream finds long token runs that occur on several distinct pages. Blocks covered by such runs
are dropped as the site's template, and unique runs are kept (see ``templates``).

Large hosts are split into shards, each with its own suffix array. Each shard first reports its runs
by hash, and Spark aggregates the reports, so a run is detected even if all its pages are in
different shards. The visible text is shuffled once, in compressed form, and reused by all passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from airloom.llm.columns import url_host, url_path, utf8
from airloom.llm.html_blocks import PLAIN, parse_blocks
from airloom.llm.notices import (
    article_hash,
    flag_representative_pages,
    find_notices,
    layout_hash,
    group_articles_by_owner,
)
from airloom.llm.templates import (
    REPORT_SCHEMA,
    SITE_WIDE_PAGES,
    Shard,
    pack_block_texts,
)
from airloom.llm.workers import Batches, Columns, map_batches
from airloom.sources.folders import stage_as_parquet

SHARD_BYTES = 16 << 20

_KEYS = ("page_id", "url", "host", "host_pages", "shard", "section", "language")
_PARSED_SCHEMA = (
    "page_id bigint, url string, host bigint, host_pages bigint, shard bigint, "
    "section bigint, language bigint, layout bigint, article bigint, "
    "texts binary, slots array<bigint>, regions array<tinyint>, links array<boolean>"
)
_EXTRACTED_SCHEMA = (
    "page_id bigint, url string, text string, n_blocks bigint, n_template_blocks bigint"
)
_FIRST_PATH_SEGMENT = r"^/([^/]*+)/"
_LANGUAGE = r"""(?i)<html\b[^<>]*?\blang\s*+=\s*+["']?([\w-]++)"""


def extract_main_text(
    pages: DataFrame,
    min_repeat: int = 8,
    shard_pages: int = 400,
    use_markup: bool = True,
) -> DataFrame:
    """Extract the article ``text`` from each row of ``pages`` (``page_id``, ``url``, ``html``).

    Blocks are joined with newlines. ``n_template_blocks`` counts how many of a page's ``n_blocks``
    were dropped because repeats of at least ``min_repeat`` tokens cover them. Within the article,
    only site-wide repeats and the notices of a slot, section, language or layout are dropped (see
    ``notices``). These are kept if they make up most of the article, so duplicates keep their text.

    With ``use_markup``, blocks are also dropped if they are marked up as menus, ads, comments or
    similar, or fall outside the page's ``article`` or ``main`` element. Link lists alongside an
    article are always dropped. A task holds about ``shard_pages`` pages or ``SHARD_BYTES`` of HTML
    at a time.

    Null or textless HTML yields an empty string. Pages without a host are treated as one host. Rows
    with null or duplicate ids each produce an output row. Empty input yields an empty result.
    """
    with_host = pages.select(
        "page_id", "url", F.xxhash64(url_host("url")).alias("host"), "html"
    )
    shard_estimates = (
        F.count("*") / shard_pages,
        F.sum(F.octet_length("html")) / SHARD_BYTES,
    )
    host_sizes = with_host.groupBy("host").agg(
        F.count("*").alias("host_pages"),
        F.ceil(F.greatest(*shard_estimates)).alias("n_shards"),
    )
    shard_index = F.pmod(
        F.xxhash64("page_id", "url", "html"), F.coalesce("n_shards", F.lit(1))
    )
    sharded = with_host.join(
        stage_as_parquet(host_sizes.where("n_shards > 1")), "host", "left"
    ).withColumns(
        {
            "shard": F.xxhash64("host", shard_index),
            "section": F.xxhash64(
                F.regexp_extract(url_path("url"), _FIRST_PATH_SEGMENT, 1)
            ),
            "language": F.xxhash64(F.lower(F.regexp_extract("html", _LANGUAGE, 1))),
            "html": utf8("html"),
        }
    )
    shards = map_batches(
        sharded, _parse_batches, _PARSED_SCHEMA, use_markup=use_markup
    ).groupBy("shard")

    def report_runs(shard: pa.Table, owned_articles: pa.Table) -> pa.Table:
        is_whole_host = shard["host_pages"].null_count > 0
        is_representative = flag_representative_pages(shard, owned_articles)
        return (
            REPORT_SCHEMA.empty_table()
            if is_whole_host
            else Shard(shard, min_repeat, is_representative).report()
        )

    def extract_shard_text(shard: pa.Table, host_totals: pa.Table) -> pa.Table:
        notices = set(host_totals["block"].drop_null().to_pylist())
        runs = host_totals.filter(host_totals["block"].is_null())
        return Shard(
            shard, min_repeat, flag_representative_pages(shard, shard)
        ).main_texts(runs, notices)

    articles_by_owner = group_articles_by_owner(shards)
    totals = _aggregate_run_counts(
        shards.cogroup(articles_by_owner).applyInArrow(
            report_runs, from_arrow_schema(REPORT_SCHEMA)
        )
    )
    totals = totals.unionByName(
        find_notices(shards, articles_by_owner), allowMissingColumns=True
    )
    return shards.cogroup(totals.groupBy("asking_shard")).applyInArrow(
        extract_shard_text, _EXTRACTED_SCHEMA
    )


def _aggregate_run_counts(reports: DataFrame) -> DataFrame:
    """Compute host-level totals for each shard's runs, keeping only repeated or site-wide runs.

    A run has at most one row per shard, regardless of how many pages contain it.
    """
    run_window = Window.partitionBy("run")
    totals = reports.select(
        *(F.col("shard").alias("asking_shard"), "run"),
        F.sum("n_pages").over(run_window).alias("n_pages"),
        F.sum("n_articles").over(run_window).alias("n_articles"),
        (F.min("lowest").over(run_window) < F.max("highest").over(run_window)).alias(
            "is_repeated"
        ),
    )
    return totals.where(F.col("is_repeated") | (F.col("n_pages") >= SITE_WIDE_PAGES))


def _parse_batches(batches: Batches, use_markup: bool) -> Iterator[Columns]:
    for batch in batches:
        pages = [
            parse_blocks(page.decode(errors="replace"))
            for page in batch["html"].to_pylist()
        ]
        regions = [
            [block.region if use_markup else PLAIN for block in page] for page in pages
        ]
        yield {
            **{name: batch[name] for name in _KEYS},
            "layout": list(map(layout_hash, pages)),
            "article": list(map(article_hash, pages, regions)),
            "texts": [pack_block_texts(page) for page in pages],
            "slots": [[block.slot for block in page] for page in pages],
            "regions": regions,
            "links": [[block.is_link for block in page] for page in pages],
        }
