"""Test SimHash fingerprints, Golay keys and near-duplicate groups against brute force."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from cellwake.llm import golay, queries, simhash
from cellwake.operators import components
from cellwake.sources.workspace import ScratchSpace
from tests.llm import corpus


def reference_fingerprint(text, width=3):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles if shingle]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def connected_component_ids(nodes, edges):
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    return {node: min(group) for node, group in groups.items()}


def find_pairs_within_distance(fingerprints, max_distance):
    pairs = combinations(fingerprints.items(), 2)
    return [(a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= max_distance]


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_reference(width):
    texts = [
        *corpus.EDGE_CASE_TEXTS[:-1],
        "Two WORDS",
        "a b c d",
        "a a a a a a b",
        "É é",
    ]
    actual = simhash.compute_fingerprints(pa.array(texts), width).tolist()
    assert actual == [
        to_signed_int64(reference_fingerprint(text, width)) for text in texts
    ]


def test_words_within_hamming_distance_two_share_a_golay_index(spark):
    bit_masks = [0, *(1 << bit for bit in range(23))]
    centres = [0, 1, 3, 7, *random.Random(6).sample(range(1 << 23), 20)]
    pairs = {
        (centre, centre ^ a ^ b)
        for centre in centres
        for a in bit_masks
        for b in bit_masks
    }
    words_df = corpus.table(spark, {(word,) for _, word in pairs}, "word long")
    indices = defaultdict(set)
    for word, index in golay.explode_indices(words_df, "word").collect():
        indices[word].add(index)
    assert all(indices[centre] & indices[word] for centre, word in pairs)
    assert {len(word_indices) for word_indices in indices.values()} == {1, 6}


@pytest.mark.parametrize(("distance", "joined_bucket"), [(2, 10**6), (2, 4), (1, 4)])
def test_similarity_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, distance, joined_bucket
):
    monkeypatch.setattr(simhash, "MAX_JOINED_BUCKET", joined_bucket)
    rng, fingerprints = random.Random(7), {0, 1, 1 << 63}
    for cluster_size, n_noisy_bits in [(500, 16), *[(4, 64)] * 200]:
        centre = rng.getrandbits(64)
        noisy_bits = rng.sample(range(64), n_noisy_bits)
        for _ in range(cluster_size):
            flipped_bits = rng.sample(
                noisy_bits, rng.randint(0, 2 if cluster_size == 4 else 9)
            )
            fingerprints.add(centre ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = {to_signed_int64(value): value for value in fingerprints}
    with ScratchSpace() as scratch:
        distinct_df = corpus.table(spark, zip(fingerprints), "fingerprint long")
        edges = simhash.find_similarity_edges(distinct_df, distance, scratch).collect()
    assert connected_component_ids(fingerprints, edges) == connected_component_ids(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(8).sample(range(100), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 1000)),
        (7000, 7000),
    ]
    with ScratchSpace() as scratch:
        result_df = components.find_connected_components(
            corpus.table(spark, edges, "a long, b long"), scratch
        )
        expected = connected_component_ids(
            {node for edge in edges for node in edge}, edges
        )
        assert sorted(result_df.collect()) == sorted(
            row for row in expected.items() if row[0] != row[1]
        )


def test_groups_and_deduplicates_edge_case_rows(spark):
    rows = corpus.with_edge_case_rows(["the first row, which comes twice"])
    docs = corpus.documents(spark, rows)
    actual = simhash.find_near_duplicates(docs).collect()
    expected = {doc_id: doc_id for doc_id, _ in rows} | {2: 1, 3: 1, 4: 1, 9: 8}
    assert Counter((row.doc_id, row.component_id) for row in actual) == Counter(
        (doc_id, expected[doc_id]) for doc_id, _ in rows
    )
    deduplicated_df = simhash.keep_one_per_group(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        set(expected.values())
    )


def test_empty_input_returns_no_rows_and_unsupported_distance_raises(spark):
    empty_df = corpus.documents(spark, [])
    assert simhash.find_near_duplicates(empty_df).collect() == []
    with pytest.raises(ValueError, match="max_distance"):
        simhash.find_near_duplicates(empty_df, max_distance=3)


def test_sample_corpus_matches_brute_force(spark, tables):
    docs = queries.read(spark, tables, "documents").collect()
    fingerprints = {row.doc_id: reference_fingerprint(row.text) for row in docs}
    component_ids = connected_component_ids(
        fingerprints, find_pairs_within_distance(fingerprints, 2)
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert sorted(queries.near_duplicate_groups(spark, tables).collect()) == expected
