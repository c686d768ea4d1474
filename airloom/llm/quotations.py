"""Convert message threads into chats in reply order, with quoted text removed.

A line's quote level is its number of leading ``>`` markers. Lines and paragraphs are normalised and
hashed at each level, so quotes still match after being rewrapped. Joining on these hashes links
each quote to the message in which the passage first appeared.

Uses only built-in Spark functions and does not require a conversation to fit in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.llm.columns import content_hash, let, or_empty
from airloom.llm.exact_dedup import fold_case_and_space
from airloom.llm.preorder import preorder
from airloom.operators.timeline import Timeline, overall, running
from airloom.sources.folders import stage_as_parquet

CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
UNKNOWN_ROLE = "unknown"

_QUOTE_PREFIX_CHARS = " \t>"
_ATTRIBUTION = r"(?i)\b(wrote|writes|said):\s*$"


def link_quotations(conversations: DataFrame) -> DataFrame:
    """Thread the messages (``conv_id``, ``turn``, ``role``, ``text``) of each conversation.

    A message's parent is the earlier message it quotes at the lowest quote level, with ties broken
    by most quoted characters, then by recency. If no quote matches, the parent is the previous
    message. The result has ``text`` (without quoted lines and their "... wrote:" attributions),
    ``reply_to`` (the parent's turn), ``quote_level`` (null if no quote matched), ``depth`` in the
    thread and ``position``. Positions are in preorder: replies follow their parent, earliest
    first.

    Duplicate rows are removed; distinct messages with the same turn are kept in a deterministic
    order. Null IDs form one conversation, null turns sort first, null text is treated as empty and
    null roles are preserved. Empty input returns an empty result.
    """
    messages = conversations.select(
        F.struct("conv_id").alias("tree"),
        "turn",
        content_hash("role", "text").alias("variant"),
        "role",
        _parse_lines("text").alias("lines"),
    )
    key_cols = ["tree", "turn", "variant"]
    hashed = messages.select(
        *key_cols, let(F.col("lines"), _hash_passages).alias("passages")
    )
    timeline = Timeline.of(
        stage_as_parquet(hashed.dropDuplicates(key_cols)), ["tree"], ["turn", "variant"]
    )
    nodes = stage_as_parquet(
        timeline.scan(node=running(F.lit(1)), size=overall(F.lit(1))).to_frame()
    )
    replies = stage_as_parquet(_link_replies(nodes))
    # Wrap the join key in a struct so that null IDs and turns compare equal.
    join_key = F.struct(*key_cols).alias("message")
    return (
        messages.select(join_key, "role", _unquoted_text(F.col("lines")).alias("text"))
        .dropDuplicates(["message"])
        .join(
            replies.join(preorder(replies), ["tree", "node"]).select("*", join_key),
            "message",
        )
        .select(
            *("tree.conv_id", "position", "turn", "role", "text"),
            *("reply_to", "quote_level", "depth"),
        )
    )


def format_chats(
    threaded: DataFrame, template: str = CHAT_TEMPLATE, messages_per_part: int = 256
) -> DataFrame:
    """Format the output of ``link_quotations`` as one ``text`` per conversation and ``part``.

    ``template`` is rendered with the role and text of each non-empty message. ``messages`` lists
    the turn and reply links of every message, including empty ones, in the same order.
    """
    line = F.format_string(template, F.coalesce("role", F.lit(UNKNOWN_ROLE)), "text")
    message = F.struct(
        "position",
        F.struct("turn", "reply_to", "quote_level", "depth").alias("links"),
        F.when(F.col("text") != "", line).alias("line"),
    )
    return (
        threaded.groupBy(
            "conv_id", F.floor(F.col("position") / messages_per_part).alias("part")
        )
        .agg(F.sort_array(F.collect_list(message)).alias("ordered"))
        .select(
            "conv_id",
            "part",
            F.col("ordered.links").alias("messages"),
            F.array_join("ordered.line", "").alias("text"),
        )
    )


def _parse_lines(text_col: str) -> Column:
    """Parse each line into ``level`` and ``body``, dropping attributions before a deeper quote."""

    def parse_line(line: Column) -> Column:
        body = F.ltrim(line, F.lit(_QUOTE_PREFIX_CHARS))
        prefix = F.left(line, F.octet_length(line) - F.octet_length(body))
        level = F.length(F.translate(prefix, " \t", ""))
        return F.struct(
            level.alias("level"), F.when(level > 0, body).otherwise(line).alias("body")
        )

    def drop_attributions(lines: Column) -> Column:
        def should_keep(line: Column, index: Column) -> Column:
            next_line = F.get(lines, index + 1)
            lookahead = F.when(
                F.trim(next_line["body"]) == "", F.get(lines, index + 2)
            ).otherwise(next_line)
            opens_quote = F.coalesce(lookahead["level"], F.lit(0)) > line["level"]
            return ~(opens_quote & line["body"].rlike(_ATTRIBUTION))

        return F.filter(lines, should_keep)

    lines = F.split(F.replace(or_empty(text_col), F.lit("\r\n"), F.lit("\n")), "\n")
    return let(F.transform(lines, parse_line), drop_attributions)


def _hash_passages(lines: Column) -> Column:
    """Return the ``level``, ``hash`` and length (``chars``) of each distinct line and paragraph."""

    def hash_level(level: Column) -> Column:
        def hash_passage(passage: Column) -> Column:
            digest = F.xxhash64(passage).alias("hash")
            chars = F.length(passage).alias("chars")
            return F.struct(level.alias("level"), digest, chars)

        def hash_lines_and_paragraphs(bodies: Column) -> Column:
            paragraphs = F.transform(
                F.split(F.array_join(bodies, " "), "  +"), lambda p: F.trim(p)
            )
            return F.transform(
                F.array_remove(F.array_union(bodies, paragraphs), ""), hash_passage
            )

        def normalise_line(line: Column) -> Column:
            return F.when(
                line["level"] == level, fold_case_and_space(line["body"])
            ).otherwise("")

        return let(F.transform(lines, normalise_line), hash_lines_and_paragraphs)

    return F.flatten(F.transform(F.array_distinct(lines["level"]), hash_level))


def _unquoted_text(lines: Column) -> Column:
    unquoted_lines = F.filter(lines, lambda line: line["level"] == 0)
    return F.btrim(F.array_join(unquoted_lines["body"], "\n"), F.lit("\n"))


def _link_replies(nodes: DataFrame) -> DataFrame:
    """Add each message's ``parent`` node, the parent's turn (``reply_to``) and ``quote_level``."""
    passages = nodes.select("tree", "node", F.inline("passages"))
    originals = (
        passages.where("level = 0")
        .groupBy("tree", "hash")
        .agg(F.min("node").alias("by"))
    )
    match_priority = F.struct(-F.col("level"), "chars", "by")
    links = (
        passages.where("level > 0")
        .join(originals, ["tree", "hash"])
        .where(F.col("by") < F.col("node"))
        .groupBy("tree", "node", "level", "by")
        .agg(F.sum("chars").alias("chars"))
        .groupBy("tree", "node")
        .agg(
            F.max(match_priority)["by"].alias("quoted"),
            F.min("level").alias("quote_level"),
        )
    )
    turns = nodes.select(
        "tree", F.col("node").alias("parent"), F.col("turn").alias("reply_to")
    )
    return (
        nodes.drop("passages")
        .join(links, ["tree", "node"], "left")
        .withColumn(
            "parent", F.coalesce("quoted", F.nullif(F.col("node") - 1, F.lit(0)))
        )
        .join(turns, ["tree", "parent"], "left")
    )
