"""End-to-end tests for the pipeline and jobs on full tables."""

import html
import re
import subprocess
import sys
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from airloom.llm import jobs
from airloom.llm.columns import url_host
from airloom.llm.extraction import extract_main_text
from airloom.llm.tables import SCHEMAS, read_table
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset, make_documents, prose
from tests.support import make_arrow_table, assert_same_rows

STAGES = dict(corpus_pipeline.STAGES)


def write_tables(data_dir, **tables):
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path, out):
    # "grumble" is a placeholder for a toxic word.
    text_generators = {
        (1, 0): prose,
        (0, 0): lambda seed: prose(seed).replace(" ", "### "),
        (1, 1): lambda seed: prose(seed).replace("\n", " grumble\n"),
    }
    labels = [
        (i, *label) for i, label in enumerate([(1, 0)] * 200 + [(0, 0), (1, 1)] * 40)
    ]
    texts = {i: text_generators[quality, toxic](i) for i, quality, toxic in labels}
    long_text = prose(500, 6000)
    texts |= {
        500: long_text,
        501: text_generators[0, 0](501),
        502: None,
        503: text_generators[1, 1](503),
    }
    texts |= {
        504: long_text,
        505: f"{long_text} more",
        506: texts[7].replace("ba", "BA"),
    }
    rows = [(i, text, "en", None, None) for i, text in texts.items()]
    packed_df = corpus_pipeline.run(
        spark, write_tables(tmp_path, documents=rows, labels=labels), out
    )

    remaining_ids = set(texts)
    removed_by_stage = [
        {*range(200, 280, 2), 501, 502},
        {*range(201, 280, 2), 503},
        {504},
        {505, 506},
    ]
    for name, removed_ids in zip(STAGES, removed_by_stage, strict=False):
        remaining_ids -= removed_ids
        stage_df = spark.read.parquet(f"{out}/{name}")
        assert collect_multiset(stage_df, *stage_df.columns) == Counter(
            row for row in rows if row[0] in remaining_ids
        )
    assert {
        row.doc_id
        for row in packed_df.collect()
        if row.ids_crc32 == zlib.crc32(row.ids)
    } == remaining_ids


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, tmp_path, name):
    labels = [(100, 1, 0), (100, 1, 0), (101, 0, None), (3, None, 1), (None, 1, 1)]
    data_dir = write_tables(tmp_path, labels=labels)
    docs_df = make_documents(spark, EDGE_CASE_ROWS)
    result_df = STAGES[name](spark, docs_df, data_dir)
    if name == "best_fit_packing":
        assert collect_multiset(
            result_df.where("piece = 0"), "doc_id"
        ) == collect_multiset(docs_df, "doc_id")
    else:
        assert result_df.columns == docs_df.columns
        assert (
            Counter()
            < collect_multiset(result_df, "*")
            <= collect_multiset(docs_df, "*")
        )
    assert STAGES[name](spark, make_documents(spark, []), data_dir).isEmpty()


def test_job_runs_from_cli(spark, tmp_path, out):
    rows = [
        (i, text, "en", None, None) for i, text in enumerate(["same", "other", "same"])
    ]
    job_args = [
        "copy_groups",
        write_tables(tmp_path, documents=rows),
        "--cores",
        "2",
        "--save",
        out,
    ]
    repo_root = Path(corpus_pipeline.__file__).parent
    subprocess.run(
        [sys.executable, "-m", "airloom.llm", *job_args], cwd=repo_root, check=True
    )
    assert pq.read_table(out).sort_by("doc_id")["keep_id"].to_pylist() == [2, 1, 2]


def test_copy_groups_matches_reference_sql(spark, sample_data):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(sample_data / "sf0.01/documents.parquet")
        )
        expected = connection.sql(jobs.DUPLICATE_GROUPS_SQL).to_arrow_table()
    assert_same_rows(jobs.copy_groups(spark, f"{sample_data}/sf0.01"), expected)


def test_extracts_exact_article_text_from_sample_pages(spark, sample_data):
    def extract_article(page_html):
        blocks = re.split(
            r"</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        texts = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages_df = read_table(spark, f"{sample_data}/sf0.1", "pages")
    expected = Counter(
        (page.page_id, extract_article(page.html)) for page in pages_df.collect()
    )
    assert (
        collect_multiset(
            jobs.main_texts(spark, f"{sample_data}/sf0.1"), "page_id", "text"
        )
        == expected
    )

    # On a host with many pages, repeat detection is nearly as accurate without markup hints.
    (largest_host,), _ = collect_multiset(pages_df, url_host("url")).most_common(1)[0]
    host_pages_df = pages_df.where(url_host("url") == largest_host)
    articles = {
        page.page_id: extract_article(page.html).split("\n")
        for page in host_pages_df.collect()
    }
    extracted_rows = extract_main_text(host_pages_df, use_markup=False).collect()
    is_article = [
        line in articles[row.page_id]
        for row in extracted_rows
        for line in row.text.split("\n")
    ]
    n_article_blocks = sum(map(len, articles.values()))
    assert is_article.count(True) > 0.95 * n_article_blocks
    assert is_article.count(False) < 0.05 * (
        sum(row.n_blocks for row in extracted_rows) - n_article_blocks
    )
