"""Tests for benchmark decontamination against a brute-force reference."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.made_up import (
    BLANK_TEXTS,
    create_corpus_df,
    documents,
    sort_rows,
    preserves_colliding_columns,
    random_words,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import records, values
from touchline.llm import decontamination
from touchline.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    cut_contaminated_spans,
    drop_contaminated,
    find_overlaps,
)
from touchline.llm.jobs import find_contamination

QUESTION = "Which of the two trains, A or B, reaches Zürich first?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION.upper()),
    (2, "forty-two"),
    (None, "no id"),
    (3, None),
    (4, "?"),
]


@pytest.mark.parametrize(
    "max_bytes", [MAX_BROADCAST_BYTES, 800], ids=["whole", "in parts"]
)
def test_overlaps_match_brute_force(spark, max_bytes):
    rng = random.Random(1)
    items = BENCHMARK_ITEMS * 2 + [
        (20 + n, " ".join(random_words(rng, n, 3))) for n in range(4, 30)
    ]
    texts = [
        " ".join(random_words(rng, count, 3)) for count in [*range(1, 60), 100_000]
    ]
    texts += [
        f"Q: {QUESTION.lower()} A: Forty_Two",
        QUESTION[:-14],
        "forty",
        "NO\x7fID",
        *BLANK_TEXTS,
    ]
    rows = [*enumerate(texts), (0, QUESTION), (None, QUESTION), (None, None)]
    docs = documents(spark, rows + rows[-9:])
    benchmark = create_corpus_df(spark, "benchmark", items)

    overlaps_df = find_overlaps(
        *map(with_clashing_columns, (docs, benchmark)), max_broadcast_bytes=max_bytes
    )
    assert sort_rows(overlaps_df.drop("row").collect()) == sort_rows(
        brute_force.find_ngram_overlaps(rows, items)
    )


@pytest.mark.parametrize("max_bytes, n_scans", [(MAX_BROADCAST_BYTES, 1), (400_000, 2)])
def test_scan_emits_only_matches_regardless_of_benchmark_size(
    spark, monkeypatch, max_bytes, n_scans
):
    rng = random.Random(2)
    candidate_counts = []
    original_settle = decontamination.settle
    items = [(n, " ".join(random_words(rng, n % 60 + 1, 3000))) for n in range(4000)]
    rows = [(n, " ".join(random_words(rng, 1000, 3000))) for n in range(100)] + items[
        50:60
    ]

    def settle_spy(df, label):
        checkpointed_df = original_settle(df, label)
        candidate_counts.extend([checkpointed_df.count()] * (label == "candidates"))
        return checkpointed_df

    monkeypatch.setattr(decontamination, "settle", settle_spy)
    benchmark = create_corpus_df(spark, "benchmark", items)
    overlaps_df = find_overlaps(
        documents(spark, rows), benchmark, max_broadcast_bytes=max_bytes
    )
    expected = brute_force.find_ngram_overlaps(rows, items)
    assert sort_rows(overlaps_df.drop("row").collect()) == sort_rows(expected)
    assert len(candidate_counts) == n_scans
    assert (
        sum(candidate_counts)
        <= sum(n_scans + len(hits) for _, _, hits, _ in expected)
        < 4000
    )


def test_stored_documents_match_brute_force(spark, data):
    overlaps = brute_force.find_ngram_overlaps(
        read_stored_rows(data, "documents", 2), read_stored_rows(data, "benchmark")
    )

    def hash_ids(item_ids: list[int]) -> str:
        return brute_force.sha256(",".join(sorted(map(str, item_ids))))

    expected = [
        (*doc, len(hits), len(item_ids), hash_ids(item_ids), bool(hits))
        for *doc, hits, item_ids in overlaps
    ]
    assert values(find_contamination(spark, data)) == sorted(expected)
    assert any(row[-1] for row in expected)


def test_removes_only_contaminated_spans_or_documents(spark):
    rows = [
        (1, f"« Intro.\n{QUESTION}\nIt is FORTY two!", "en", None, 0),
        (1, " clean "),
        (None, None),
    ]
    docs = with_clashing_columns(documents(spark, rows * 2))
    benchmark = create_corpus_df(spark, "benchmark", BENCHMARK_ITEMS)

    trimmed_rows = records(cut_contaminated_spans(docs, benchmark))
    expected = [("« Intro.\nIt is ", 15), (" clean ", None), (None, None)]
    assert sort_rows(
        (row["text"], row["n_chars"]) for row in trimmed_rows
    ) == sort_rows(expected * 2)
    clean_rows = records(drop_contaminated(docs, benchmark))
    assert sort_rows((row["doc_id"], row["text"]) for row in clean_rows) == sort_rows(
        rows[1:] * 2
    )
    assert preserves_colliding_columns(trimmed_rows + clean_rows)


@pytest.mark.parametrize(
    "max_keys, join", [(9, "BroadcastHashJoin"), (0, "ShuffledHashJoin")]
)
def test_uses_hash_join_without_sort_regardless_of_drop_count(
    spark, monkeypatch, capsys, max_keys, join
):
    monkeypatch.setattr("touchline.llm.tables.MAX_BROADCAST_KEYS", max_keys)
    docs = documents(spark, [(None, QUESTION), (None, "clean")] * 2)
    benchmark = create_corpus_df(spark, "benchmark", BENCHMARK_ITEMS)
    for transform, expected_texts in [
        (drop_contaminated, ["clean"]),
        (cut_contaminated_spans, ["", "clean"]),
    ]:
        result_df = transform(docs, benchmark)
        result_df.explain()
        plan = capsys.readouterr().out
        assert join in plan and "Sort" not in plan
        assert values(result_df, "text") == sorted(zip(expected_texts * 2))


def test_empty_tables(spark):
    docs = documents(spark, [(1, QUESTION)])
    benchmark = create_corpus_df(spark, "benchmark", BENCHMARK_ITEMS)
    assert values(find_overlaps(docs, benchmark.limit(0)).drop("row")) == [
        (1, 11, [], [])
    ]
    assert find_overlaps(docs.limit(0), benchmark).collect() == []
