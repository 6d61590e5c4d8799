"""Test source mixing on synthetic texts whose words encode their document ID and position."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.llm import brute_force
from tests.llm.made_up import (
    BLANK_TEXTS,
    documents,
    sort_rows,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import records, settings, values
from touchline.llm.jobs import mix_documents, build_weighted_mixture
from touchline.llm.mixing import mix_sources, pack_sources, permute_index

BLOCK_WORDS, SHARD_BLOCKS = 16, 200
WEIGHTS = [
    ("large", 1.0),
    ("large", 1.0),
    ("small", 4.0),
    (None, 1.0),
    ("unwanted", 0.0),
    ("absent", 9.0),
]


def make_synthetic_rows() -> list[tuple]:
    rng = random.Random(1)
    sizes = [("large", rng.randrange(1, 90)) for _ in range(300)] + [("large", 20_000)]
    sizes += [
        ("small", 33),
        ("small", 70),
        ("unwanted", 50),
        ("unlisted", 50),
        *[(None, 100)] * 70,
    ]
    rows = [
        (
            doc_id,
            " \n".join(f"{doc_id}.{position}" for position in range(size)),
            None,
            source,
        )
        for doc_id, (source, size) in enumerate(sizes)
    ]
    return rows + [(None, text, None, "large") for text in BLANK_TEXTS * 2]


def build_mixture(docs, seed: int = 0):
    weights_df = docs.sparkSession.createDataFrame(
        WEIGHTS, "source string, weight double"
    )
    packing = pack_sources(docs, BLOCK_WORDS, seed)
    return mix_sources(packing, weights_df, shard_blocks=SHARD_BLOCKS, seed=seed)


@pytest.fixture(scope="module")
def mixed(spark) -> tuple[list[dict], list[dict]]:
    mixture = build_mixture(
        with_clashing_columns(documents(spark, make_synthetic_rows()))
    )
    return records(mixture.usage()), records(mixture.blocks())


def test_sources_meet_targets_and_excess_is_redistributed_by_weight(mixed):
    usage, _ = mixed
    remaining_words = sum(row["size"] for row in usage) - 3 * 103
    expected = {
        "small": 3 * 103,
        "large": remaining_words * 2 / 3,
        None: remaining_words / 3,
        "unwanted": 0,
        "unlisted": 0,
    }
    assert {row["source"]: row["target"] for row in usage} == pytest.approx(expected)
    for source, target in expected.items():
        assert sum(row["taken"] for row in usage if row["source"] == source) == round(
            target
        )
    assert len(usage) == len(make_synthetic_rows())


def test_block_contents_match_reported_usage(mixed):
    usage, blocks = mixed
    sampled_words = Counter()
    word_counts_by_source = defaultdict(Counter)
    for block in blocks:
        chunks = [chunk.split() for chunk in block["text"].split("\n\n")]
        assert sum(map(len, chunks)) == block["n_words"]
        for doc_id, words in zip(block["doc_ids"], chunks, strict=True):
            start = int(words[0].split(".")[1])
            assert words == [
                f"{doc_id}.{start + offset}" for offset in range(len(words))
            ]
            sampled_words[doc_id] += len(words)
            word_counts_by_source[block["source"]].update(words)
    assert sampled_words == Counter({row["doc_id"]: row["taken"] for row in usage})
    repeat_counts = {
        source: set(counts.values()) for source, counts in word_counts_by_source.items()
    }
    assert repeat_counts == {"large": {1}, None: {1, 2}, "small": {3}}
    assert sum(block["n_words"] != BLOCK_WORDS for block in blocks) <= 6


def test_shards_are_contiguous_and_randomly_interleave_sources_in_proportion(mixed):
    shards = defaultdict(dict)
    for block in mixed[1]:
        shards[block["shard"]][block["slot"]] = block["source"]
    assert sum(map(len, shards.values())) == len(mixed[1])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in [shards, *shards.values()]
    )
    large_fractions = [
        list(shards[n].values()).count("large") / len(shards[n])
        for n in range(len(shards) - 2)
    ]
    assert all(0.5 < fraction < 0.8 for fraction in large_fractions)
    assert len(set(large_fractions)) > 3
    assert sum(shards[0][slot] != shards[0][slot + 1] for slot in range(100)) > 20


def test_mixture_depends_on_seed_but_not_partitioning(spark, mixed):
    docs = documents(spark, make_synthetic_rows()[::-1]).repartition(3)
    with settings(spark, {"spark.sql.shuffle.partitions": "21"}):
        assert sort_rows(build_mixture(docs).blocks().collect()) == sort_rows(
            b.values() for b in mixed[1]
        )
    reseeded_usage = build_mixture(docs, seed=1).usage().collect()
    assert sort_rows(reseeded_usage) != sort_rows(row.values() for row in mixed[0])


def test_slots_match_python_reference_and_shards_are_balanced(spark):
    sources = {"a": (900, 1500), "b": (1000, 600), "c": (500, 300)}
    rows = [
        (None, "x y " * size, None, source) for source, (size, _) in sources.items()
    ]
    weights_df = spark.createDataFrame(
        zip(sources, [5, 2, 1]), "source string, weight int"
    )
    mixture = mix_sources(
        pack_sources(documents(spark, rows), 2), weights_df, shard_blocks=48
    )
    slots = values(mixture.slots, "shard", "slot", "origin.source", "epoch", "block")
    assert slots == brute_force.assign_mixture_slots(sources, 48)

    shard_sizes = Counter(slot[0] for slot in slots)
    assert len(shard_sizes) == 50 and all(
        abs(size - 48) <= 3 for size in shard_sizes.values()
    )
    assert len({(shard, source) for shard, _, source, *_ in slots}) == 50 * 3


def test_sources_too_small_to_sample_still_meet_targets(spark):
    rows = [(n, "x " * 10, None, f"s{n}") for n in range(60)]
    assert_usage_matches_cyclic_weights(
        records(build_weighted_mixture(documents(spark, rows)).usage()), rows
    )


def assert_usage_matches_cyclic_weights(usage: list[dict], rows: list[tuple]) -> None:
    source_sizes, sampled_words = Counter(), Counter()
    for _, text, _, source, *_ in rows:
        source_sizes[source] += len(brute_force.words(text))
    targets = brute_force.compute_source_targets(source_sizes)
    for row in usage:
        assert row["source_size"] == source_sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert 0 <= row["taken"] <= 3 * row["size"]
        sampled_words[row["source"]] += row["taken"]
    assert sampled_words == pytest.approx(targets, abs=0.5)
    expected = sort_rows((row[0], len(brute_force.words(row[1]))) for row in rows)
    assert sort_rows((row["doc_id"], row["size"]) for row in usage) == expected


def test_stored_documents_meet_source_targets(spark, data):
    assert_usage_matches_cyclic_weights(
        records(mix_documents(spark, data)), read_stored_rows(data, "documents")
    )


def test_redistribution_handles_cascading_epoch_caps(spark):
    sizes = {"": 1, "B": 0, "a": 900, "é": 115, "\uffff": 45, "😀": 400, None: 130}
    rows = [(size, "x " * size, None, source) for source, size in sizes.items()] * 2
    assert_usage_matches_cyclic_weights(
        records(build_weighted_mixture(documents(spark, rows)).usage()), rows
    )


def test_empty_input_returns_no_rows(spark):
    mixture = build_weighted_mixture(documents(spark, []))
    assert mixture.usage().collect() == mixture.blocks().collect() == []


def test_permutations_are_bijective_and_differ_by_key(spark):
    rows = [
        (count, key, index)
        for count in (1, 2, 97)
        for key in (1, 2)
        for index in range(count)
    ]
    df = spark.createDataFrame(rows, "count long, key long, index long")
    actual = values(
        df.withColumn("to", permute_index(col("index"), col("count"), col("key")))
    )
    assert (
        sorted((count, key, permuted_index) for count, key, _, permuted_index in actual)
        == rows
    )
    assert (
        sum(first[3] == second[3] for first, second in zip(actual[-194:], actual[-97:]))
        < 8
    )
