"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

SYLLABLES = [
    "ba",
    "co",
    "dé",
    "fi",
    "gu",
    "ha",
    "jo",
    "ki",
    "lü",
    "me",
    "no",
    "pa",
    "ri",
    "so",
]
WORDS = [a + b + c for a in SYLLABLES for b in SYLLABLES for c in ["", *SYLLABLES]]

# Names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = (
    "kept row key content range run place leads carried stratum level row_hash n_words grade ids "
    "fingerprint first length offset piece wave shard host path rule site payload record_id tree "
    "node size position a.b"
).split()


def prose(seed: int, n_words: int = 120) -> str:
    """Generate lines of random words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = rng.choices(WORDS, k=n_words)
    return "\n".join(
        " ".join(words[start : start + 15]) + "." for start in range(0, n_words, 15)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "a a a a",
    "a b c a b c d a b",
    "same line\nsame line\n \n \nsame line\r\nother\n",
    "#tag *star* $5 100% a&b x|y <b> ~ a~",
    "no\u00a0break\u2003em\x85next\x1cfield \0nul",
    "ÀÉÎ İstanbul ΟΔΟΣ e\u0301 \u0301x 😀😀 漢字かな it's we'll 1234567",
    "<|endoftext|> and <|ENDOFTEXT|>",
    "x" * 30_000,
    prose(0, 30_000),
    "to and fro " * 5_000,
]
# All edge-case texts, followed by a duplicate row, an id with two different texts, and null ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(100, prose(100))] * 2,
    *[(101, prose(101)), (101, "another text")],
    *[(None, prose(102)), (None, prose(102)), (None, "one")],
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build documents from (id, text) or (id, text, language), plus ``CLASHING_NAMES`` columns."""
    padded_rows = [(*row, None)[:3] for row in rows]
    return with_clashing_columns(
        frame(spark, padded_rows, "doc_id bigint, text string, lang string")
    )


def make_pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_clashing_columns(
        frame(spark, rows, "page_id bigint, url string, html string")
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of tuples for order-independent comparison."""
    return Counter(tuple(row) for row in df.select(*columns).collect())


@contextmanager
def no_python_in_plans(spark: SparkSession) -> Iterator[None]:
    """Fail if any query run within the block has a Python operator in its physical plan."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions() -> dict[int, object]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList(
            max(status_store.executionsCount() - 60, 0), 60
        )
        return {
            execution.executionId(): execution
            for execution in map(executions.apply, range(executions.size()))
        }

    baseline_id = max(get_recent_executions(), default=-1)
    yield
    plans = [
        execution.physicalPlanDescription()
        for execution_id, execution in get_recent_executions().items()
        if execution_id > baseline_id
    ]
    assert plans
    assert not [
        operator
        for operator in ("EvalPython", "InArrow", "InPandas")
        if operator in "".join(plans)
    ]
