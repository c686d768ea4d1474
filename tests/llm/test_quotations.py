"""All chat turns in these tests are synthetic."""

import random
from collections import Counter, defaultdict

from airloom.llm.preorder import SMALL_TREE_NODES, preorder
from airloom.llm.quotations import format_chats, link_quotations
from airloom.llm.tables import SCHEMAS
from tests.llm.corpus import (
    collect_multiset,
    no_python_in_plans,
    prose,
    with_clashing_columns,
)
from tests.support import frame, collect_sorted_rows

THREAD = [
    (1, 0, "ann", "Shall we meet\non Monday?\n\nBring the plans."),
    (1, 1, "bob", "Ann wrote:\n\n> shall we  MEET on\n> monday?\n\nMonday is fine."),
    (1, 2, "cy", "> Bring the plans.\nWhich plans?"),
    (
        1,
        3,
        "dee",
        "Not for me.\r\nBob wrote:\r\n> Ann wrote:\n>> Shall we meet\n> Monday is fine.",
    ),
    (1, 4, "ann", "Then Tuesday."),
    (1, 5, "eve", " > > Which plans?\n> a reply that was lost\nThe old ones: 2 > 1."),
    (1, 6, "bob", "> Then Tuesday."),
]


def make_conversations(spark, rows):
    return with_clashing_columns(frame(spark, rows, SCHEMAS["conversations"]))


def test_links_replies_to_quoted_messages_without_python_udfs(spark):
    with no_python_in_plans(spark):
        threaded_df = link_quotations(make_conversations(spark, THREAD))
        actual = collect_sorted_rows(
            threaded_df, "position", "turn", "reply_to", "quote_level", "depth", "text"
        )
        parts = collect_sorted_rows(
            format_chats(threaded_df, "%s: %s|", messages_per_part=5), "part", "text"
        )
    assert actual == [
        (0, 0, None, None, 0, "Shall we meet\non Monday?\n\nBring the plans."),
        (1, 1, 0, 1, 1, "Monday is fine."),
        (2, 3, 1, 1, 2, "Not for me."),
        (3, 4, 3, None, 3, "Then Tuesday."),
        (4, 6, 4, 1, 4, ""),
        (5, 2, 0, 1, 1, "Which plans?"),
        (6, 5, 2, 2, 2, "The old ones: 2 > 1."),
    ]
    assert parts == [
        (
            0,
            f"ann: {THREAD[0][3]}|bob: Monday is fine.|dee: Not for me.|ann: Then Tuesday.|",
        ),
        (1, "cy: Which plans?|eve: The old ones: 2 > 1.|"),
    ]


def test_traverses_chain_star_and_random_trees_depth_first(spark, any_pieces):
    rng = random.Random(3)
    parent_fns = [lambda turn: turn - 1, lambda turn: 0, rng.randrange, rng.randrange]
    rows, expected = [], Counter()
    for conv_id, (parent_fn, size) in enumerate(
        zip(parent_fns, (60, 60, 64, 5), strict=True)
    ):
        children = defaultdict(list)
        rows.append((conv_id, 0, "user", "message 0"))
        for turn in range(1, size):
            children[parent := parent_fn(turn)].append(turn)
            rows.append((conv_id, turn, "user", f"> message {parent}\nmessage {turn}"))
        stack = [(0, 0)]
        for position in range(size):
            turn, depth = stack.pop()
            expected[conv_id, position, depth, f"message {turn}"] += 1
            stack += [(child, depth + 1) for child in reversed(children[turn])]
    threaded_df = link_quotations(make_conversations(spark, rows))
    assert (
        collect_multiset(threaded_df, "conv_id", "position", "depth", "text")
        == expected
    )


def test_traverses_depth_first_at_small_tree_size_limit(spark):
    # The root has two branches: a chain of even nodes and a chain of odd nodes.
    size = SMALL_TREE_NODES
    parents = {1: None, 2: 1} | {node: node - 2 for node in range(3, size + 1)}
    schema = "tree int, size bigint, node bigint, parent bigint"
    traversal_df = preorder(
        frame(spark, [(0, size, *edge) for edge in parents.items()], schema)
    )
    order = [1, *range(2, size + 1, 2), *range(3, size + 1, 2)]
    expected = [(position, node, node // 2) for position, node in enumerate(order)]
    assert collect_sorted_rows(traversal_df, "position", "node", "depth") == expected


def test_assigns_positions_to_edge_case_messages(spark):
    long_text = prose(1, 20_000)
    rows = [
        *[(None, 1, None, None), (None, None, "a", "no turn")] * 2,
        (2, 0, "a", "> said later\nfirst"),
        (2, 1, "b", "> no turn\nsaid later"),
        *[(3, 0, "a", "this"), (3, 0, "a", "that")],
        *[
            (4, 0, "a", long_text),
            (4, 1, "b", ""),
            (4, 2, "c", ">" * 9_000 + long_text.replace("\n", " ")),
        ],
    ]
    threaded_df = link_quotations(make_conversations(spark, rows))
    columns = ("conv_id", "position", "turn", "reply_to", "quote_level", "text")
    assert collect_sorted_rows(
        threaded_df.where("conv_id IS DISTINCT FROM 3"), *columns
    ) == [
        (None, 0, None, None, None, "no turn"),
        (None, 1, 1, None, None, ""),
        (2, 0, 0, None, None, "first"),
        (2, 1, 1, 0, None, "said later"),
        (4, 0, 0, None, None, long_text),
        (4, 1, 1, 0, None, ""),
        (4, 2, 2, 0, 9_000, ""),
    ]
    assert collect_sorted_rows(threaded_df.where("conv_id = 3"), "position") == [
        (0,),
        (1,),
    ]
    assert format_chats(threaded_df).count() == 4


def test_empty_input_returns_no_chats(spark):
    assert format_chats(link_quotations(make_conversations(spark, []))).isEmpty()
