"""Test the Jaccard similarity join against brute force over all texts that share a shingle."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode

from tests.llm import brute_force
from tests.llm.made_up import (
    BLANK_TEXTS,
    documents,
    apply_random_edits,
    sort_rows,
    preserves_colliding_columns,
    random_words,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import records, settings, values
from touchline.llm import batches, near_duplicates, screening
from touchline.llm.components import connected_components
from touchline.llm.jobs import group_near_duplicates
from touchline.llm.near_duplicates import (
    drop_near_duplicates,
    jaccard_join,
    cluster_near_duplicates,
)
from touchline.llm.parity import (
    FIRST_BAND_SIZE,
    JaccardThreshold,
    build_bit_sketches,
    build_foldable_sketches,
)


def make_edge_case_texts(rng: random.Random) -> list[str | None]:
    """Build similar texts near the threshold, across size bands, in chains and with a shared prefix."""
    texts = []
    for size in (6, 12, 40, 150, 400, FIRST_BAND_SIZE, 620, 2 * FIRST_BAND_SIZE):
        base = random_words(rng, size)
        texts += (
            apply_random_edits(rng, base, rng.randrange(size // 16 + 2))
            for _ in range(14)
        )
    for n_shingles in (4, 400, 600, 680, 30_000):
        for n_missing in (0, 1):
            words = random_words(rng, n_shingles + 4)
            texts += [words, words[: n_shingles * 3 // 4 + 4 - n_missing]]
    chain = random_words(rng, 600)
    texts += (chain[start : start + 100] for start in range(0, 500, 12))
    shared_prefix = random_words(rng, 100)
    texts += (
        shared_prefix + random_words(rng, rng.randrange(12, 70)) for _ in range(120)
    )
    texts += (random_words(rng, rng.randrange(1, 14), vocabulary=2) for _ in range(80))
    edge_cases = [
        "A b  C",
        "a\tB\nc ",
        "a b",
        "É x",
        "é x",
        "a\xa0b c",
        "x " * 900,
        "x x x x x",
    ]
    return [*map(" ".join, texts), *edge_cases, *BLANK_TEXTS * 2]


@pytest.mark.parametrize(
    "width, percent, block_tokens", [(5, 75, 4000), (2, 90, 1 << 19)]
)
def test_clusters_match_brute_force(spark, width, percent, block_tokens):
    rng = random.Random(width)
    texts = make_edge_case_texts(rng)
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [
        rows[0],
        (rows[1][0], "same id"),
        (None, rows[2][1]),
        (None, "no id"),
        (None, None),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        actual = cluster_near_duplicates(docs, width, percent, block_tokens).collect()
    assert sort_rows(actual) == sort_rows(
        brute_force.find_near_duplicate_clusters(rows, width, percent)
    )


def test_stored_document_clusters_match_brute_force(spark, data):
    expected = brute_force.find_near_duplicate_clusters(
        read_stored_rows(data, "documents", 2)
    )
    assert values(group_near_duplicates(spark, data)) == sorted(expected)
    assert any(doc_id != component for doc_id, _, component in expected)


def test_large_cluster_is_deduplicated_in_bounded_tiles_without_enumerating_pairs(
    spark, monkeypatch
):
    rng = random.Random(1)
    tile_sizes = []
    original_links = near_duplicates._links
    base = random_words(rng, 150)
    rows = [
        (n, " ".join(apply_random_edits(rng, base, 1) + random_words(rng, 1)))
        for n in range(3000)
    ]

    def links_spy(tiled_df, *args):
        tile_counts_df = tiled_df.select(explode("tiles")).groupBy("col").count()
        tile_sizes.extend(row["count"] for row in tile_counts_df.collect())
        return original_links(tiled_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    edge_case_rows = [rows[0], (None, rows[5][1]), (-1, ""), (-2, "")]
    docs = with_clashing_columns(documents(spark, rows + edge_case_rows))
    deduplicated = records(drop_near_duplicates(docs, block_tokens=100_000))
    assert sorted(row["doc_id"] for row in deduplicated) == [-2, -1, 0]
    assert preserves_colliding_columns(deduplicated)
    assert max(tile_sizes) < 300
    assert sum(tile_sizes) < 3 * len(rows)


@pytest.mark.parametrize("n_replaced", [4, 10])
def test_templated_documents_fetch_shingle_sets_only_for_candidates(
    spark, monkeypatch, n_replaced
):
    rng = random.Random(n_replaced)
    fetch_counts = []
    original_links = near_duplicates._links
    template, rows = random_words(rng, 300), []
    for doc_id in range(400):
        positions = rng.sample(range(300), n_replaced + doc_id % 3)
        words = (
            f"own{doc_id}" if n in positions else word
            for n, word in enumerate(template)
        )
        rows.append((doc_id, " ".join(words)))

    def links_spy(tiled_df, *args):
        fetch_counts.append(tiled_df.select(explode("tiles")).count())
        return original_links(tiled_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    actual = values(cluster_near_duplicates(documents(spark, rows), block_tokens=8000))
    assert actual == brute_force.find_near_duplicate_clusters(rows)
    assert fetch_counts[0] < 1.3 * len(rows)
    assert fetch_counts[1] == 0 if n_replaced == 10 else fetch_counts[1] > 0


def test_small_buckets_counted_incrementally_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(screening, "_BUCKET_TEXT_BYTES", 30_000)
    monkeypatch.setattr(screening, "_SEGMENTS_AT_ONCE", 20)
    monkeypatch.setattr("touchline.llm.tables.MAX_BROADCAST_KEYS", 0)
    rng = random.Random(4)
    rows = list(enumerate(rng.sample(texts := make_edge_case_texts(rng), len(texts))))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        actual = values(cluster_near_duplicates(documents(spark, rows)))
    assert actual == brute_force.find_near_duplicate_clusters(rows)


def test_bucket_counter_stores_shared_segment_once():
    counter = screening._BucketSegmentCounter()
    shared_doc_ids = []
    for doc_id in range(100):
        keys = np.array([7, 1000 + doc_id % 99], np.uint32)
        doc_ids = np.full(2, doc_id)
        columns = {
            "keys": batches.pack_binary(keys, [2]),
            "holders": batches.pack_binary(doc_ids, [2]),
        }
        counter.add(pa.record_batch(columns))
        shared_doc_ids += counter.newly_shared().tolist()
    assert sorted(shared_doc_ids) == [0, *range(100), 99]
    assert sum(map(len, counter.keys)) == 100


def test_join_returns_each_similar_pair_of_distinct_sets_once(spark):
    rows = list(enumerate(make_edge_case_texts(random.Random(3))))
    sets = [brute_force.shingles(text) for _, text in rows]
    canonical_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    expected = [
        (a, b)
        for a, b in combinations(sorted(set(canonical_ids)), 2)
        if (n_shared := len(sets[a] & sets[b]))
        and 7 * n_shared >= 3 * (len(sets[a]) + len(sets[b]))
    ]
    result = jaccard_join(
        documents(spark, [*rows, (None, rows[0][1])]), block_tokens=20_000
    )
    assert values(result.membership) == list(enumerate(canonical_ids))
    assert values(result.pairs) == expected


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


@hypothesis_settings(deadline=None, database=None)
@given(
    st.integers(1, 1500),
    *[st.floats(0, 0.4)] * 2,
    st.integers(0, 12),
    st.integers(0, 99),
)
def test_sketch_filters_have_no_false_negatives(
    n_shared, left_ratio, right_ratio, shift_bits, seed
):
    # Right-shifting the tokens skews them into a few segments.
    n_left = int(n_shared * left_ratio)
    n_right = int(n_shared * right_ratio)
    tokens = np.random.default_rng(seed).integers(
        2**64, size=n_left + n_shared + n_right, dtype="u8"
    )
    sets = [
        np.sort(subset >> shift_bits)
        for subset in (tokens[: n_left + n_shared], tokens[n_left:])
    ]
    left, right = build_bit_sketches(sets)
    assert np.bitwise_count(left ^ right).sum() <= n_left + n_right

    if JaccardThreshold(75).holds(*sets):
        set_ids = np.repeat([0, 1], list(map(len, sets)))
        sketches = batches.pack_binary(
            *build_foldable_sketches(set_ids, np.concatenate(sets))
        ).to_pylist()
        candidate_pairs = JaccardThreshold(75).near_pairs(
            np.bincount(set_ids), sketches, *np.array([[0], [1]])
        )
        assert np.array(list(candidate_pairs)).ravel().tolist() == [0, 1]
        segments = JaccardThreshold(75).segments(set_ids, np.concatenate(sets))
        shared_digests = np.intersect1d(
            *(segments.digests[segments.owners == set_id] for set_id in (0, 1))
        )
        is_shared = np.isin(segments.digests, shared_digests)
        assert any(
            np.count_nonzero(in_band := is_shared & (segments.bands == band)) / 2
            >= segments.needed[in_band].max()
            for band in set(segments.bands[is_shared])
        )


def test_connected_components_of_long_path_and_star_with_high_id_centre(spark):
    path = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 150)),
        (500, 500),
    ] * 2
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected_star = [(node, 100) for node in [*range(101, 150), 999]]
    assert values(components_df) == [
        *((node, 0) for node in range(1, 60)),
        *expected_star,
    ]
