import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from airloom.llm import exact_dedup
from airloom.llm.columns import utf8
from airloom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    fold_case_and_space,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents,
    no_python_in_plans,
    prose,
)
from tests.support import get_physical_plan, settings

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")
MANY_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "12"}
# One third of the rows are duplicates of a single text, and another third share a long prefix.
SKEWED_ROWS = [
    (1000 + i, (prose(1), f"{prose(2)} {i}", prose(i // 9))[i % 3]) for i in range(900)
]


def reference_dedup(rows, select_keep_id):
    groups, result = defaultdict(list), Counter()
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    for text, ids in groups.items():
        keep_id = select_keep_id((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        for index, doc_id in enumerate(ids):
            result[doc_id, keep_id, len(ids), index == ids.index(keep_id), digest] += 1
    return result


@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_groups_duplicates_across_range_boundaries_without_python_udfs(
    spark, keep, best
):
    rows = [*EDGE_CASE_ROWS, *SKEWED_ROWS, (None, prose(1))]
    with settings(spark, MANY_PARTITIONS_CONF), no_python_in_plans(spark):
        actual = collect_multiset(
            find_exact_duplicates(make_documents(spark, rows), keep=keep), *COLUMNS
        )
    assert actual == reference_dedup(rows, best)


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    original_hash = F.xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda value: original_hash(value).bitwiseAND(3))
    with settings(spark, MANY_PARTITIONS_CONF):
        actual = collect_multiset(
            find_exact_duplicates(make_documents(spark, SKEWED_ROWS)), *COLUMNS
        )
    assert actual == reference_dedup(SKEWED_ROWS, min)


def test_skewed_texts_are_spread_across_ranges_in_one_shuffle(spark):
    rows_df = make_documents(spark, SKEWED_ROWS).select(F.struct("*").alias("row"))
    content = utf8("row.text")
    with settings(spark, MANY_PARTITIONS_CONF):
        partitioned_df = exact_dedup._partition_by_range(rows_df, content)
    assert (
        max(collect_multiset(partitioned_df, "range").values()) < len(SKEWED_ROWS) / 6
    )
    assert (
        get_physical_plan(
            exact_dedup._number_runs(partitioned_df, content, "smallest", F.lit(0))
        ).count("Exchange")
        == 1
    )


def test_dedup_preserves_columns_and_can_ignore_case_and_whitespace(spark):
    rows = [(3, "a  b"), (2, " A\nB "), (2, " A\nB "), (1, "ab"), (5, None), (4, "\t")]
    docs_df = make_documents(spark, rows)
    deduped_df = drop_exact_duplicates(docs_df, fold_case_and_space)
    assert deduped_df.columns == docs_df.columns
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(
        [(1, "ab"), (2, " A\nB "), (4, "\t")]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(make_documents(spark, [])).isEmpty()


def test_rejects_unknown_keep_strategy(spark):
    with pytest.raises(ValueError, match="newest"):
        find_exact_duplicates(make_documents(spark, []), keep="newest")
