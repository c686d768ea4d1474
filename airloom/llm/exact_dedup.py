"""Sort-based exact deduplication.

The normalised bytes are range-partitioned using sampled splitters. Spark's external sort then makes
equal texts adjacent within each range, and each is compared in full with its neighbour. Equality
never relies on a hash, and the texts are shuffled once.

A splitter is a fixed-width key: a text prefix, a hash of the full text and a hash of the id. This
handles skew by letting a boundary fall between texts with a common prefix, or inside a large group
of duplicates. Split groups are merged afterwards by comparing one text from each part.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airloom.llm.columns import expand_struct, let, or_empty, utf8
from airloom.sources.folders import stage_as_parquet

Normaliser = Callable[[Column], Column]
KeepStrategy = Literal["smallest", "largest"]

MAX_RANGES = 65_536
ROWS_PER_RANGE = 50_000

_SAMPLES_PER_RANGE = 20
_PREFIX_BYTES = 16
_TEXT_KEY_BYTES = _PREFIX_BYTES + 8
_SPLITTER_BYTES = _TEXT_KEY_BYTES + 8
_IRREGULAR_WHITESPACE = r"(?U)\s(?:\s+|(?<! ))"


def unchanged(text: Column) -> Column:
    """Return the text as is, so only identical texts count as duplicates."""
    return text


def fold_case_and_space(text: Column) -> Column:
    """Lowercase the text, collapse whitespace to single spaces and trim both ends."""
    return F.trim(F.regexp_replace(F.lower(text), _IRREGULAR_WHITESPACE, " "))


def find_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = unchanged, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id``, ``text``) to its group of exact duplicates.

    Returns ``doc_id``, ``keep_id`` (the id of the retained row), ``group_size``, ``kept`` and the
    ``text_sha256`` of the normalised text. Null text is treated as an empty string. Exactly one row
    per group is kept, even if that row is itself duplicated. A null id is kept only if the group
    has no non-null id. Empty input yields an empty result.
    """
    digest = F.sha2("content", 256)
    groups = _group_duplicates(docs.select("doc_id", "text"), normalise, keep, digest)
    return groups.withColumnRenamed("carried", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = unchanged, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_exact_duplicates`` keeps, with all their columns."""
    groups = _group_duplicates(
        docs, normalise, keep, F.when(F.col("leads"), F.col("row"))
    )
    return groups.where("kept").select("carried.*")


def _group_duplicates(
    docs: DataFrame, normalise: Normaliser, keep: KeepStrategy, payload: Column
) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    df = docs.select(F.struct("*").alias("row"))
    content = utf8(normalise(or_empty("row.text")))
    runs = stage_as_parquet(
        _number_runs(_partition_by_range(df, content), content, keep, payload)
    )
    keep_range = F.coalesce("winning_range", "range")
    return runs.join(
        stage_as_parquet(_merge_split_runs(runs, keep)), ["range", "run"], "left"
    ).select(
        "doc_id",
        F.coalesce("group_keep_id", "keep_id").alias("keep_id"),
        F.coalesce("group_size", "run_size").alias("group_size"),
        (F.col("leads") & (keep_range == F.col("range"))).alias("kept"),
        "carried",
    )


def _partition_by_range(df: DataFrame, content: Column) -> DataFrame:
    """Repartition by ``range``. ``at_splitter`` flags texts that may span multiple ranges."""

    def hash_to_bytes(value: Column | str) -> Column:
        return F.unhex(F.lpad(F.hex(F.xxhash64(value)), 16, "0"))

    prefix = F.rpad(content, _PREFIX_BYTES, F.lit(b"\0"))
    range_key = F.concat(prefix, hash_to_bytes(content), hash_to_bytes("row.doc_id"))
    splitters = _sample_splitters(df, range_key)
    with_range = df.select(
        "row", expand_struct(let(range_key, lambda key: _find_range(key, splitters)))
    )
    return with_range.repartitionById(len(splitters), "range")


def _sample_splitters(df: DataFrame, range_key: Column) -> list[bytes]:
    """Sample each range's lower bound. Bounds become plan literals, so retries are consistent."""
    row_count = df.count()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(max(num_partitions, row_count // ROWS_PER_RANGE), MAX_RANGES)
    fraction = min(1.0, num_ranges * _SAMPLES_PER_RANGE / max(row_count, 1))
    sampled_keys = df.sample(fraction=fraction, seed=1).select(range_key)
    keys = sorted(bytes(row[0]) for row in sampled_keys.collect())
    splitters = {
        keys[len(keys) * i // num_ranges] for i in range(1, num_ranges) if keys
    }
    return sorted({bytes(_SPLITTER_BYTES), *splitters})


def _find_range(range_key: Column, splitters: list[bytes]) -> Column:
    """Binary search for the last splitter less than or equal to ``range_key``."""
    packed = F.lit(b"".join(splitters))

    def get_splitter(index: Column, width: int) -> Column:
        return F.substring(packed, index * _SPLITTER_BYTES + 1, width)

    def advance(index: Column, step: Column) -> Column:
        probe = index + step
        can_advance = (probe < len(splitters)) & (
            get_splitter(probe, _SPLITTER_BYTES) <= range_key
        )
        return F.when(can_advance, probe).otherwise(index)

    def build_result(index: Column) -> Column:
        bounds = get_splitter(index, _TEXT_KEY_BYTES), get_splitter(
            index + 1, _TEXT_KEY_BYTES
        )
        at_splitter = F.substring(range_key, 1, _TEXT_KEY_BYTES).isin(*bounds)
        return F.struct(index.alias("range"), at_splitter.alias("at_splitter"))

    steps = [1 << bit for bit in reversed(range(len(splitters).bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance, build_result)


def _number_runs(
    df: DataFrame, content: Column, keep: KeepStrategy, payload: Column
) -> DataFrame:
    """Number the runs of equal texts per range. ``leads`` flags the row with the id to keep."""
    id_order = F.asc_nulls_last if keep == "smallest" else F.desc_nulls_last
    content_window = Window.partitionBy("range").orderBy("content", id_order("doc_id"))
    is_run_start = ~F.col("content").eqNullSafe(F.lag("content").over(content_window))
    flagged = (
        df.withColumns({"content": content, "doc_id": F.col("row.doc_id")})
        .withColumns(
            {"leads": is_run_start, "place": F.row_number().over(content_window)}
        )
        .select(
            *("range", "place", "doc_id", "leads"),
            F.when(F.col("leads") & F.col("at_splitter"), F.col("content")).alias(
                "split_content"
            ),
            payload.alias("carried"),
        )
    )
    cumulative_window = Window.partitionBy("range").orderBy("place")
    run_window = Window.partitionBy("range", "run")
    run_id = F.max(F.when(F.col("leads"), F.col("place"))).over(cumulative_window)
    keep_id = F.max(F.when(F.col("leads"), F.col("doc_id")))
    return flagged.withColumn("run", run_id).withColumns(
        {"run_size": F.count("*").over(run_window), "keep_id": keep_id.over(run_window)}
    )


def _merge_split_runs(runs: DataFrame, keep: KeepStrategy) -> DataFrame:
    """Aggregate duplicate groups across range boundaries. A group has at most one run per range."""
    agg_fn = F.min if keep == "smallest" else F.max
    nulls_last_key = F.isnull("doc_id") if keep == "smallest" else F.isnotnull("doc_id")
    groups = (
        runs.where(F.col("split_content").isNotNull())
        .groupBy("split_content")
        .agg(
            agg_fn(F.struct(nulls_last_key, "doc_id", "range")).alias("winner"),
            F.sum("run_size").alias("group_size"),
            F.collect_list(F.struct("range", "run")).alias("parts"),
        )
    )
    return groups.select(
        F.inline("parts"),
        "group_size",
        F.col("winner.doc_id").alias("group_keep_id"),
        F.col("winner.range").alias("winning_range"),
    )
