"""Test the conversation trie against brute-force prefix enumeration. All chats are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from cellwake.llm import prefix_trie
from cellwake.sources.workspace import ScratchSpace
from tests.compare import assert_same_table
from tests.llm import corpus

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force_trie(rows, turnless=()):
    """Return the expected node rows, including digests, and each conversation's terminal node."""
    convs = defaultdict(list, {conv_id: [] for conv_id in turnless})
    for conv_id, turn, role, text in rows:
        role, text = role or "", text or ""
        tiebreaker = hashlib.sha256(
            f"{len(role.encode())}:{role}{text}".encode()
        ).digest()
        convs[conv_id].append((turn is not None, turn or 0, tiebreaker, (role, text)))
    convs = {
        c: tuple(entry[-1] for entry in sorted(entries))
        for c, entries in convs.items()
        if c is not None
    }
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(convs.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    n_children = Counter(node[:-1] for node in ids_by_prefix if node)
    n_leaves = Counter()
    saved_bytes = Counter()
    for node, conv_ids in ids_by_prefix.items():
        for depth in range(len(node) + 1):
            n_leaves[node[:depth]] += not n_children[node]
            saved_bytes[node[:depth]] += (
                (len(conv_ids) - 1) * len(node[-1][1].encode()) if node else 0
            )
    nodes = []
    for node, conv_ids in ids_by_prefix.items():
        terminal_ids = [
            str(conv_id) for conv_id in conv_ids if len(convs[conv_id]) == len(node)
        ]
        keys = conv_ids[0], len(node), ids_by_prefix[node[:-1]][0] if node else None
        counts = (
            len(conv_ids),
            n_children[node],
            n_leaves[node],
            saved_bytes[node],
            len(terminal_ids),
        )
        nodes.append(
            (
                *keys,
                *counts,
                hashlib.sha256(",".join(terminal_ids).encode()).hexdigest(),
            )
        )
    return nodes, [
        (conv_id, ids_by_prefix[turns][0], len(turns))
        for conv_id, turns in convs.items()
    ]


def assert_equals_brute_force(spark, rows, turnless=()):
    turns_df = corpus.with_clashing_columns(corpus.table(spark, rows, TURNS_SCHEMA))
    conv_ids_df = corpus.table(
        spark, [(conv_id,) for conv_id in turnless], "conv_id long"
    )
    trie = prefix_trie.build_trie(
        turns_df.selectExpr("*", "1 AS depth", "2 AS symbols"), conv_ids_df
    )
    expected_nodes, expected_ends = brute_force_trie(rows, turnless)
    assert_same_table(prefix_trie.with_ending_digests(trie), expected_nodes)
    assert_same_table(trie.ends, expected_ends)


@pytest.mark.parametrize("segment_turns", [4, prefix_trie.SEGMENT_TURNS])
def test_branching_trie_with_edge_cases_matches_brute_force(
    spark, monkeypatch, segment_turns
):
    monkeypatch.setattr(prefix_trie, "SEGMENT_TURNS", segment_turns)
    monkeypatch.setattr(prefix_trie, "ID_BLOCK_BITS", 3)
    rng, convs = random.Random(11), [[]]
    messages = [
        ("user", "hi"),
        ("bot", "hi"),
        ("use", "rhi"),
        (None, "é🦖"),
        ("", "é🦖"),
        ("bot", None),
    ]
    for _ in range(250):
        prefix = rng.choice(convs[-20:])[: rng.randint(0, 25)]
        convs.append((prefix + rng.choices(messages, k=rng.randint(0, 6)))[:27])
    convs += [convs[40]] * 120 + [[("user", "long " * 200_000)]] * 2
    ids = rng.sample(range(-50, 1200), len(convs))
    rows = [
        (c, 3 * n - 4, *message)
        for c, turns in zip(ids, convs)
        for n, message in enumerate(turns)
    ]
    rows += [
        rows[0],
        (2000, 1, "a", "tie"),
        (2000, 1, "b", "tie"),
        (2000, None, "user", "hi"),
    ]
    rows += [(None, 0, "user", "lost"), (2001, None, None, None)]
    assert max(map(len, convs)) > 16
    rng.shuffle(rows)
    assert_equals_brute_force(spark, rows, turnless=[-99, 5000, ids[7]])


@pytest.mark.parametrize("longest", [0, 1, 4])
def test_recursion_boundary_depths_match_brute_force(spark, longest):
    rows = [
        (c, n, "user", "xy"[c >> n & 1])
        for c in range(12)
        for n in range(min(c, longest))
    ]
    assert_equals_brute_force(spark, rows, turnless=range(12))


def test_conversation_of_duplicate_rows_is_split_into_bounded_segments(spark):
    n_turns = 10 * prefix_trie.SEGMENT_TURNS + 7
    turns_df = spark.range(n_turns).selectExpr(
        "7 conv_id", "int(NULL) turn", "'a' role", "'hi' text"
    )
    with ScratchSpace() as scratch:
        segments = prefix_trie._build_segments(
            prefix_trie._steps(turns_df, turns_df), scratch
        ).collect()
    sizes = [len(row.symbols) // 20 for row in sorted(segments)]
    assert sizes == [prefix_trie.SEGMENT_TURNS] * 10 + [7]


def test_empty_input_returns_no_nodes(spark):
    assert_equals_brute_force(spark, [])
