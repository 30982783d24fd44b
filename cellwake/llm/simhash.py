"""Near-duplicate detection with SimHash (Charikar 2002) and Golay-code fuzzy hashing.

Each fingerprint is split into three segments. If two fingerprints differ in at most two bits, at
least one segment is equal, and the 23 bits after it differ in at most two bits and therefore share
a Golay index. A bucket key combines a segment with such an index, so a fingerprint has up to 18
keys of about 33 bits, and every near-duplicate pair shares at least one. Candidate pairs are then
verified on the full fingerprint.

Identical fingerprints are deduplicated first, however many exact copies there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwake.llm import frames, golay
from cellwake.llm.kernels import arrays, strings
from cellwake.operators import components
from cellwake.sources.workspace import ScratchSpace, materialize

SEED = 42
# Buckets up to this size are self-joined; larger ones are linked without enumerating all pairs.
MAX_JOINED_BUCKET = 32
# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group near duplicates, returning ``doc_id, fingerprint, component_id`` for each input row.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A fingerprint bit is set if it
    is set in the XXH64 of more than half the shingles, including repeats. A text shorter than a
    shingle counts as one shingle; a null text or one without words has fingerprint 0 and is linked
    like any other. Fingerprints are linked if their Hamming distance is at most ``max_distance``
    (0 to 2). ``component_id`` is the smallest ``doc_id`` in the connected component, and is null
    only if all of its ids are null.

    All shingles are used regardless of text length, and a tied bit is 0. Duplicate rows get
    identical results. Other columns are ignored, and empty input returns no rows.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def keep_one_per_group(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Keep the row of ``docs`` with the smallest id in each :func:`find_near_duplicates` group.

    All columns are preserved, and a duplicated row is returned once. Null ids sort last. Texts
    without words form one group.

    Removing shared lines reduces near duplicates to their differences. Pass the texts from before
    such edits as ``originals`` to link documents by those as well. An original is used only if its
    id is in ``docs`` and all originals with that id have the same fingerprint.
    """
    document_col = frames.make_unique_column_name(docs, "document")
    copy_col = frames.make_unique_column_name(docs, "copy")
    grouped = _assign_components(docs, shingle_words, max_distance, originals)
    representative_counts = grouped.groupBy(F.col("document").alias(document_col)).agg(
        F.count_if(F.col("document") == F.col("first_document")).alias("n_first")
    )
    duplicate_keys = materialize(representative_counts.where("n_first != 1"))
    keyed = docs.withColumn(document_col, frames.document_key())
    deduplicated = keyed.join(duplicate_keys, document_col, "left_anti")
    repeated_keys = duplicate_keys.where("n_first > 1")
    if not repeated_keys.isEmpty():
        deduplicated = deduplicated.union(
            keyed.join(repeated_keys, document_col, "left_semi").dropDuplicates(
                [document_col]
            )
        )
    return deduplicated.drop(document_col)


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute the SimHash of each text as a signed 64-bit integer."""
    words = strings.words(pc.ascii_lower(texts))
    word_bytes, offsets = strings.to_byte_buffer(words.values)
    joined_words = np.insert(word_bytes, offsets[1:], ord(" ")).tobytes()
    offsets = offsets + np.arange(len(offsets))
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    starts = arrays.concat_ranges(words.bounds[:-1], n_shingles)
    stops = starts + np.repeat(np.minimum(n_words, shingle_words), n_shingles)
    spans = zip(memoryview(offsets[starts]), memoryview(offsets[stops] - 1))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined_words[a:b], SEED) for a, b in spans), "<u8", len(starts)
    )
    bounds = arrays.sizes_to_bounds(n_shingles)
    fingerprints = np.zeros(len(texts), np.int64)
    for byte_index, byte in enumerate(hashes.view(np.uint8).reshape(-1, 8).T.copy()):
        for bit in range(8):
            is_set = 2 * arrays.row_sums(byte >> bit & 1, bounds) > n_shingles
            fingerprints |= is_set.astype(np.int64) << (8 * byte_index + bit)
    return fingerprints


def find_similarity_edges(
    distinct_fingerprints: DataFrame, max_distance: int, scratch: ScratchSpace
) -> DataFrame:
    """Return enough edges ``a, b`` to connect all fingerprints within ``max_distance`` bits."""
    keys = _keys(distinct_fingerprints)
    shared_keys = scratch.table(keys.groupBy("key").count().where("count > 1"))
    members = scratch.replace(shared_keys, keys.join(shared_keys, "key"))
    small_buckets = members.where(F.col("count") <= MAX_JOINED_BUCKET)
    pairs = small_buckets.selectExpr("key", "fingerprint a").join(
        small_buckets.selectExpr("key", "fingerprint b"), "key"
    )
    large_bucket_members = (
        members.where(F.col("count") > MAX_JOINED_BUCKET)
        .select("fingerprint")
        .distinct()
    )
    candidates = (
        pairs.where("a < b")
        .drop("key")
        .union(_link_large_buckets(large_bucket_members, max_distance))
    )
    return candidates.where(f"bit_count(a ^ b) <= {max_distance}")


def _keys(distinct_fingerprints: DataFrame) -> DataFrame:
    segment_exprs = []
    for segment_index, (offset, width) in enumerate(_SEGMENTS):
        wrapped_bits = f"shiftleft(fingerprint, {64 - offset})"
        rotated = f"(shiftrightunsigned(fingerprint, {offset}) | {wrapped_bits})"
        segment = (
            f"({rotated} & {(1 << width) - 1}) * {len(_SEGMENTS)} + {segment_index}"
        )
        following_bits = (
            f"shiftrightunsigned({rotated}, {width}) & {(1 << golay.WORD_BITS) - 1}"
        )
        segment_exprs.append(
            f"struct({segment} AS segment, {following_bits} AS following)"
        )
    segments = distinct_fingerprints.selectExpr(
        "fingerprint", f"inline(array({', '.join(segment_exprs)}))"
    )
    key_expr = f"shiftleft(segment, {golay.INDEX_BITS}) + index AS key"
    return golay.explode_indices(segments, "following").selectExpr(
        "fingerprint", key_expr
    )


def _link_large_buckets(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect near duplicates in large buckets exactly, in time linear in the fingerprint count.

    Two near-duplicate fingerprints are both within one bit of some midpoint. At most 65
    fingerprints share a midpoint, and each is linked to a single hub for that midpoint.
    """
    flip_masks = F.lit([0, -(1 << 63), *(1 << bit for bit in range(63))])
    exploded = fingerprints.withColumn("flip", F.explode(flip_masks))
    by_midpoint = exploded.groupBy(F.expr("fingerprint ^ flip").alias("midpoint")).agg(
        F.collect_list("fingerprint").alias("members")
    )
    hub = "array_min(members)"
    if max_distance < 2:
        hub = "if(array_contains(members, midpoint), midpoint, NULL)"
    return by_midpoint.where("size(members) > 1").selectExpr(
        f"{hub} AS a", "explode(members) AS b"
    )


def _fingerprint_docs(docs: DataFrame, shingle_words: int) -> DataFrame:
    def hash_chunk(chunk: pa.RecordBatch) -> frames.Columns:
        fingerprints = compute_fingerprints(chunk["text"], shingle_words)
        return {
            "doc_id": chunk["doc_id"],
            "document": chunk["document"],
            "fingerprint": fingerprints,
        }

    key_type = "struct<id: long, digest: long>"
    keyed = frames.select_texts(docs).withColumn(
        "document", frames.document_key().cast(key_type)
    )
    schema = f"doc_id long, document {key_type}, fingerprint long"
    return frames.map_chunks(keyed, hash_chunk, schema)


def _find_changed_fingerprints(
    fingerprinted: DataFrame, originals: DataFrame
) -> DataFrame:
    """Pair each document's current fingerprint ``a`` with its original ``b`` where they differ."""
    original_ranges = originals.groupBy("doc_id").agg(
        F.min("fingerprint").alias("b"), F.max("fingerprint").alias("highest")
    )
    changed = fingerprinted.join(original_ranges.where("b = highest"), "doc_id").where(
        "fingerprint != b"
    )
    return changed.selectExpr("fingerprint AS a", "b")


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    originals: DataFrame | None = None,
) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_distance <= 2:
        raise ValueError(
            "shingle_words must be positive and max_distance between 0 and 2"
        )
    fingerprinted = materialize(_fingerprint_docs(docs, shingle_words))
    min_aggs = [F.min("doc_id").alias("doc_id"), F.min("document").alias("document")]
    with ScratchSpace() as scratch:
        distinct_fingerprints = scratch.table(
            fingerprinted.groupBy("fingerprint").agg(*min_aggs)
        )
        if originals is None:
            edges = find_similarity_edges(distinct_fingerprints, max_distance, scratch)
        else:
            edit_edges = scratch.table(
                _find_changed_fingerprints(
                    fingerprinted, _fingerprint_docs(originals, shingle_words)
                )
            )
            all_fingerprints = (
                distinct_fingerprints.select("fingerprint")
                .union(edit_edges.select("b"))
                .distinct()
            )
            edges = find_similarity_edges(
                scratch.table(all_fingerprints), max_distance, scratch
            ).union(edit_edges)
        roots = components.find_connected_components(edges, scratch)
        with_roots = distinct_fingerprints.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        with_roots = scratch.table(
            with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
        )
        representatives = (
            with_roots.groupBy("root")
            .agg(*min_aggs)
            .toDF("root", "component_id", "first_document")
        )
        groups = with_roots.select("fingerprint", "root").join(
            scratch.table(representatives), "root"
        )
        return fingerprinted.join(materialize(groups.drop("root")), "fingerprint")
