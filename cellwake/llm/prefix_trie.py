"""Build a trie of shared conversation prefixes using van Emde Boas recursion.

A forest of height h is built by splitting its sequences at h / 2. Identical upper halves are merged
and identified by their smallest member id; the lower halves become new trees rooted at those ids.
The upper trie and all lower trees then form one forest of half the height, which is split the same
way until every subsequence is a single edge. Finally, each lower tree's totals are propagated to
the path above its split point.

Both recursions have depth logarithmic in the longest conversation. Texts are hashed map-side and
never shuffled, and conversations are deduplicated before the first split, however often they repeat.

No row holds more than one *segment* of turns. A longer conversation is first split as a sequence of
segment hashes, and each edge of that trie is then expanded back into its segment.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwake.functions.columns import assign
from cellwake.operators import ranking
from cellwake.sources.workspace import ScratchSpace, materialize

# A turn's symbol is a 128-bit hash of its role and text, followed by the text's size in bytes.
_HASH_BYTES, _SYMBOL_BYTES = 16, 20
# Must be a power of two so that the recursion splits on segment boundaries.
SEGMENT_TURNS = 4096
# Member ids are collected in blocks whose ids differ only in this many low-order bits.
ID_BLOCK_BITS = 14
_DIGESTS_PER_BATCH = 10_000

_TOTAL_COLUMNS = ("n_leaves", "saved_tokens")
_MEMBER_COLUMNS = ("conv_id", "n_convs", "n_ending", "first_ending")
_N_TURNS_SQL = f"length(symbols) DIV {_SYMBOL_BYTES}"
_SORTED_SYMBOLS_SQL = (
    "transform(sort_array(collect_list(step)), step -> hex(step.symbol))"
)
_PACKED_SYMBOLS_SQL = f"unhex(array_join({_SORTED_SYMBOLS_SQL}, '')) AS symbols"


@dataclass(frozen=True)
class Trie:
    """A trie in which each node is a distinct prefix of turns, shared by its member conversations.

    ``nodes`` has one row per node, keyed by ``conv_id`` (its smallest member) and ``depth``. It has
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_ending`` (members that end at the node) and
    two subtree totals that include the node itself: ``n_leaves``, and ``saved_tokens``, the UTF-8
    bytes of text saved by processing each node's last turn once for all its members.

    ``ends`` maps each ``member_id`` to the ``conv_id`` and ``depth`` of its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(turns: DataFrame, members: DataFrame | None = None) -> Trie:
    """Build the trie of ``turns(conv_id, turn, role, text)``. The root has depth 0 and no text.

    ``members(conv_id)`` may list additional conversations; those without turns end at the root.

    Turns are ordered by ``turn``, nulls first, with ties broken by content hash. Duplicate rows
    count as repeated turns. A null role or text is treated as empty, and rows with a null
    ``conv_id`` are dropped. Texts and conversations are never truncated, and no task holds a long
    conversation in full. Other columns are ignored, and empty input gives no nodes, not even a root.
    """
    with ScratchSpace() as scratch:
        segments = scratch.table(
            _build_segments(scratch.table(_steps(turns, members)), scratch)
        )
        forest = _build_forest(
            segments, segments.agg(F.min("conv_id")).first()[0], scratch
        )
        nodes = materialize(
            _with_subtree_totals(_build_nodes(forest.edges, forest.whole))
        )
        member_mapping = materialize(forest.copies)
    subtree_totals = _propagate_subtree_totals(
        nodes, nodes.select("node", *_TOTAL_COLUMNS).where("false"), forest.height
    )
    nodes_with_totals = nodes.join(
        subtree_totals.toDF("node", "all_leaves", "all_saved"), "node", "left"
    )
    return Trie(
        nodes_with_totals.selectExpr(
            "node.conv_id",
            "node.depth",
            "try_element_at(roots, -1).conv_id AS parent_conv_id",
            "n_convs",
            "coalesce(n_children, 0) AS n_children",
            "own_leaves + coalesce(all_leaves, n_leaves, 0) AS n_leaves",
            "own_saved + coalesce(all_saved, saved_tokens, 0) AS saved_tokens",
            "n_ending",
        ),
        member_mapping.join(nodes, "first_ending").select(
            "member_id", "node.conv_id", "node.depth"
        ),
    )


def _steps(turns: DataFrame, members: DataFrame | None) -> DataFrame:
    """Encode each turn as a ``step(turn, symbol)`` struct, plus a null step for each member."""
    role, text = (f"coalesce(string({name}), '')" for name in ("role", "text"))
    digest = f"sha2(concat(octet_length({role}), ':', {role}, {text}), 256)"
    size = f"lpad(hex(octet_length({text})), {2 * (_SYMBOL_BYTES - _HASH_BYTES)}, '0')"
    symbol = f"unhex(concat(left({digest}, {2 * _HASH_BYTES}), {size}))"
    steps = turns.selectExpr(
        "bigint(conv_id) conv_id", f"struct(turn, {symbol} AS symbol) step"
    )
    if members is not None:
        steps = steps.union(members.selectExpr("bigint(conv_id)", "NULL").distinct())
    return steps.where("conv_id IS NOT NULL")


def _build_segments(steps: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Pack each conversation's ``symbols``, in order, into one binary value per ``segment``."""
    turn_counts = steps.groupBy("conv_id").agg(F.count("step").alias("n_turns"))
    long_conv_ids = scratch.table(
        turn_counts.where(F.col("n_turns") > SEGMENT_TURNS).select("conv_id")
    )
    short_conv_steps = steps.join(long_conv_ids, "conv_id", "left_anti")
    segments = short_conv_steps.groupBy("conv_id", F.expr("0L AS segment")).agg(
        F.expr(_PACKED_SYMBOLS_SQL)
    )
    if long_conv_ids.isEmpty():
        return segments
    # Duplicate rows can be in any order. A materialized unique id lets range partitioning split them.
    numbered = assign(
        steps.join(long_conv_ids, "conv_id").dropna(),
        copy="monotonically_increasing_id()",
    )
    partitioned = scratch.table(numbered).repartitionByRange("conv_id", "step", "copy")
    ranked = ranking.running_total(
        assign(partitioned, n="1"), ["conv_id"], F.spark_partition_id(), ["step"], "n"
    )
    return segments.union(_pack_segments(ranked, "running_total - 1", "step.symbol"))


def _pack_segments(df: DataFrame, place: str, symbol: str) -> DataFrame:
    """Pack sequences into segments, given a ``symbol`` at every zero-based index ``place``."""
    step = f"struct({place} AS place, {symbol} AS symbol)"
    steps = assign(df, segment=f"({place}) DIV {SEGMENT_TURNS}", step=step)
    return steps.groupBy("conv_id", "segment").agg(F.expr(_PACKED_SYMBOLS_SQL))


@dataclass(frozen=True)
class _Forest:
    """Sequences recursively split into ``edges``, starting from ``height``.

    ``whole`` has one row per distinct sequence, and ``copies`` maps every ``member_id`` to the
    ``first_ending`` of its sequence.
    """

    edges: DataFrame
    whole: DataFrame
    copies: DataFrame
    height: int


def _build_forest(
    segments: DataFrame, root_id: int | None, scratch: ScratchSpace
) -> _Forest:
    """Split the sequences in ``segments`` into edges under a root identified by ``root_id``."""
    is_short = F.expr(f"segment = 0 AND {_N_TURNS_SQL} < {SEGMENT_TURNS}")
    short_segments = segments.where(is_short)
    ending_aggs = F.min("conv_id").alias("first_ending"), F.count("*").alias("n_ending")
    deduplicated = scratch.table(short_segments.groupBy("symbols").agg(*ending_aggs))
    member_mapping = short_segments.join(deduplicated, "symbols").selectExpr(
        "conv_id AS member_id", "first_ending"
    )
    root = F.struct(F.lit(0), F.lit(root_id)).cast("struct<depth: long, conv_id: long>")
    sequences = assign(deduplicated, conv_id="first_ending", n_convs="n_ending")
    sequences = sequences.select(
        F.array(root).alias("roots"), "symbols", *_MEMBER_COLUMNS
    )
    max_turns = segments.selectExpr(f"max({_N_TURNS_SQL})").first()[0] or 0
    if max_turns < SEGMENT_TURNS:
        height = 1 << (max(max_turns, 2) - 1).bit_length()
        edges = _split_into_edges(
            sequences.where(f"{_N_TURNS_SQL} = {height}"), sequences, height, scratch
        )
        return _Forest(edges, sequences, member_mapping, height)
    long_segments = segments.where(~is_short)
    segment_hashes = _pack_segments(
        long_segments,
        "segment",
        f"unhex(left(sha2(symbols, 256), {2 * _SYMBOL_BYTES}))",
    )
    segment_forest = _build_forest(scratch.table(segment_hashes), root_id, scratch)
    return _Forest(
        _split_into_edges(
            scratch.table(_expand_segment_edges(segment_forest.edges, long_segments)),
            sequences,
            SEGMENT_TURNS,
            scratch,
        ),
        sequences.union(segment_forest.whole),
        member_mapping.union(segment_forest.copies),
        segment_forest.height * SEGMENT_TURNS,
    )


def _expand_segment_edges(edges: DataFrame, segments: DataFrame) -> DataFrame:
    """Expand each segment-hash edge into the turns of that segment in its smallest member."""
    scaled_root = (
        f"struct(root.depth * {SEGMENT_TURNS} AS depth, root.conv_id AS conv_id)"
    )
    scaled_edges = assign(
        edges.drop("symbols"),
        segment="element_at(roots, -1).depth",
        roots=f"transform(roots, root -> {scaled_root})",
    )
    return scaled_edges.join(segments, ["conv_id", "segment"]).select(
        "roots", "symbols", *_MEMBER_COLUMNS
    )


def _split_into_edges(
    forest: DataFrame, sequences: DataFrame, height: int, scratch: ScratchSpace
) -> DataFrame:
    """Recursively halve a forest of distinct subsequences until each is a single turn.

    A subsequence's ``roots`` lists the roots of all trees it has been split into, outermost first.
    Each row of ``sequences`` enters the forest at the first split point it reaches, so one very
    long conversation does not force all the others through its extra recursion levels.
    """
    if height == 1:
        return forest
    half = height // 2
    subsequences = forest.union(
        sequences.where(f"{_N_TURNS_SQL} BETWEEN {half} AND {height - 1}")
    )
    upper = scratch.table(_merge_upper_halves(subsequences, half))
    split_node = (
        f"struct(element_at(roots, -1).depth + {half} AS depth, name AS conv_id)"
    )
    lower = (
        assign(subsequences, upper=f"substr(symbols, 1, {half * _SYMBOL_BYTES})")
        .where(f"{_N_TURNS_SQL} > {half}")
        .join(
            upper.selectExpr("roots", "symbols AS upper", "conv_id AS name"),
            ["roots", "upper"],
        )
        .selectExpr(
            f"concat(roots, array({split_node})) AS roots",
            f"substr(symbols, {half * _SYMBOL_BYTES + 1}) AS symbols",
            *_MEMBER_COLUMNS,
        )
    )
    return _split_into_edges(
        upper.union(scratch.table(lower)), sequences, half, scratch
    )


def _merge_upper_halves(subsequences: DataFrame, half: int) -> DataFrame:
    """Group each tree's subsequences by their first ``half`` turns and aggregate their members."""
    ends_in_upper_half = f"{_N_TURNS_SQL} <= {half}"
    prefix = F.expr(f"substr(symbols, 1, {half * _SYMBOL_BYTES}) AS symbols")
    return subsequences.groupBy("roots", prefix).agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
        F.expr(f"sum(if({ends_in_upper_half}, n_ending, 0)) AS n_ending"),
        F.expr(f"min(if({ends_in_upper_half}, first_ending, NULL)) AS first_ending"),
    )


def _build_nodes(edges: DataFrame, sequences: DataFrame) -> DataFrame:
    """Return the root and each edge's child node, with each node's own contribution to the totals."""
    root = assign(_merge_upper_halves(sequences, 0), roots="slice(roots, 1, 0)")
    text_size = (
        f"bigint(conv(concat('0', hex(substr(symbols, {_HASH_BYTES + 1}))), 16, 10))"
    )
    return edges.unionByName(root).selectExpr(
        "struct(coalesce(try_element_at(roots, -1).depth + 1, 0) AS depth, conv_id) AS node",
        "roots",
        *_MEMBER_COLUMNS[1:],
        "bigint(n_ending = n_convs) AS own_leaves",
        f"(n_convs - 1) * {text_size} AS own_saved",
    )


def _with_subtree_totals(nodes: DataFrame) -> DataFrame:
    """Add ``n_children`` and the totals of the lower tree split off at each node."""
    lower_totals = (
        nodes.withColumn("root", F.explode("roots"))
        .groupBy("root")
        .agg(
            F.expr("count_if(node.depth = root.depth + 1) AS n_children"),
            F.sum("own_leaves").alias("n_leaves"),
            F.sum("own_saved").alias("saved_tokens"),
        )
    )
    return nodes.join(lower_totals.withColumnRenamed("root", "node"), "node", "left")


def _propagate_subtree_totals(
    nodes: DataFrame, partial_totals: DataFrame, height: int
) -> DataFrame:
    """Compute the totals over the descendants of every internal node except the root.

    A split node at half of ``height`` adds its lower tree's totals to its ``partial_totals`` from
    earlier recursion levels. The later split nodes on the path above it are listed in its ``roots``,
    and each of them in turn propagates the sum to its own part of the path.
    """
    half = height // 2
    split_nodes = nodes.where(
        f"node.depth % {height} = {half} AND n_children > 0"
    ).selectExpr(
        "node",
        *_TOTAL_COLUMNS,
        f"filter(roots, root -> root.depth > node.depth - {half}) AS above",
    )
    totals = (
        split_nodes.unionByName(partial_totals, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
            F.max("above").alias("above"),
        )
    )
    if half == 1:
        return totals.drop("above")
    path_nodes = "explode(array_append(coalesce(above, array()), node)) AS node"
    return _propagate_subtree_totals(
        nodes, totals.selectExpr(path_nodes, *_TOTAL_COLUMNS), half
    )


def with_ending_digests(trie: Trie) -> DataFrame:
    """Return the nodes with an ``ends_sha256`` checksum for comparing groups across builds.

    The checksum covers the ids that end at the node, sorted ascending and joined by commas. The ids
    are sorted and serialized in bounded blocks, which are then hashed incrementally.
    """
    node_keys = ["conv_id", "depth"]
    blocks = (
        trie.ends.groupBy(
            *node_keys, F.shiftright("member_id", ID_BLOCK_BITS).alias("block")
        )
        .agg(
            F.sort_array(F.collect_list("member_id")).cast("array<string>").alias("ids")
        )
        .withColumn("ids", F.array_join("ids", ","))
        .repartition(*node_keys)
        .sortWithinPartitions(*node_keys, "block")
    )
    digests = blocks.mapInArrow(
        _compute_digest_batches, "conv_id long, depth long, ends_sha256 string"
    )
    return trie.nodes.join(digests, node_keys, "left").fillna(
        {"ends_sha256": _sha256([])}
    )


def _compute_digest_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    blocks = (block for batch in batches for block in batch.to_pylist())
    digests = (
        {
            "conv_id": conv_id,
            "depth": depth,
            "ends_sha256": _sha256(block["ids"] for block in node_blocks),
        }
        for (conv_id, depth), node_blocks in groupby(
            blocks, itemgetter("conv_id", "depth")
        )
    )
    while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows)


def _sha256(parts: Iterable[str]) -> str:
    digest = hashlib.sha256()
    for index, part in enumerate(parts):
        digest.update(f"{',' if index else ''}{part}".encode())
    return digest.hexdigest()
