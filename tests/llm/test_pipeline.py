"""Test the corpus pipeline by validating each stage's output against its input."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.made_up import (
    BLANK_TEXTS,
    documents,
    sort_rows,
    read_stored_rows,
    with_clashing_columns,
)
from touchline.llm import jobs
from touchline.llm.secrets import REDACTION


@pytest.fixture(scope="module")
def outputs(spark, data, tmp_path_factory) -> list[list[tuple]]:
    """Return each stage's input and the final output, for the stored documents plus edge cases."""
    rows = read_stored_rows(data, "documents")
    _, text, *metadata = rows[0]
    rows += [
        (-1, text, "en", "src0")
        for text in [*BLANK_TEXTS, "0 1 2", "совсем другой язык"]
    ]
    rows += [
        rows[1],
        (None, text),
        (-2, f"{text}\n" * 500, *metadata),
        (-3, rows[2][1]),
        (None,),
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    (corpus_dir / "benchmark.parquet").symlink_to(f"{data}/benchmark.parquet")

    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, sf_dir):
            assert docs.dtypes == documents(spark, []).dtypes
            stage_inputs.append(list(map(tuple, docs.collect())))
            return stage(spark, with_clashing_columns(docs), sf_dir)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        stages = [
            (name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES
        ]
        patch.setattr(corpus_pipeline, "STAGES", stages)
        blocks = corpus_pipeline.run(spark, str(corpus_dir)).collect()
    return [*stage_inputs, blocks]


def test_language_filter_drops_only_unidentified_texts(outputs):
    assert sort_rows(outputs[1]) == sort_rows(
        row for row in outputs[0] if row[0] != -1 and row[1]
    )


def test_deduplication_keeps_one_document_per_cluster(outputs):
    clusters = brute_force.find_near_duplicate_clusters([row[:2] for row in outputs[1]])
    expected = [
        row
        for row, (doc_id, _, canonical_id) in zip(outputs[1], clusters)
        if doc_id == canonical_id
    ]
    assert sort_rows(outputs[2]) == sort_rows(set(expected))
    assert len(outputs[2]) < len(expected) < len(outputs[1])


def test_decontamination_drops_documents_overlapping_benchmark(outputs, data):
    overlaps = brute_force.find_ngram_overlaps(
        [row[:2] for row in outputs[2]], read_stored_rows(data, "benchmark")
    )
    assert sort_rows(outputs[3]) == sort_rows(
        row for row, overlap in zip(outputs[2], overlaps) if not overlap[2]
    )
    assert len(outputs[3]) < len(outputs[2])


def test_secrets_are_redacted(outputs):
    def redact_row(doc_id, text, lang, source, n_chars) -> tuple:
        text, count = re.subn(r'(?i)(?<=token = ")[0-9a-f]{40}', REDACTION, text)
        return doc_id, text, lang, source, len(text) if count else n_chars

    assert sort_rows(outputs[4]) == sort_rows(redact_row(*row) for row in outputs[3])
    assert sort_rows(outputs[4]) != sort_rows(outputs[3])


def test_mixture_samples_remaining_documents_by_source_weight(outputs):
    source_sizes = Counter()
    sampled_words = Counter()
    texts_by_id = {row[0]: row[1] for row in outputs[4]}
    for _, text, _, source, _ in outputs[4]:
        source_sizes[source] += len(brute_force.words(text))
    for block in outputs[5]:
        sampled_words[block.source] += len(brute_force.words(block.text))
        chunks = zip(block.doc_ids, block.text.split("\n\n"), strict=True)
        assert all(chunk in texts_by_id[doc_id] for doc_id, chunk in chunks)
    assert sampled_words == pytest.approx(
        brute_force.compute_source_targets(source_sizes), abs=0.5
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, data, name, stage):
    long_text = " ".join(f"word{n}" for n in range(50_000))
    rows = [
        (n, text, None, "a", None)
        for n, text in enumerate([*BLANK_TEXTS, "0 1", "😀", long_text])
    ]
    rows += [
        (None,) * 5,
        (None, "no id", None, None, 5),
        (3, "same id", None, "a", 7),
        rows[0],
    ]
    actual = stage(
        spark, with_clashing_columns(documents(spark, [*rows, rows[3]])), data
    ).collect()
    if name == "source_mix":
        assert sum(block.n_words for block in actual) == 50_000 + 9
    else:
        # No row declares a language, so the language filter has no labels to train on.
        assert sort_rows(actual) == sort_rows(
            rows + [rows[3]] * (name != "near_duplicates")
        )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, data, name, stage):
    assert stage(spark, documents(spark, []), data).collect() == []


@pytest.mark.parametrize(
    "job",
    [jobs.pseudonymise_documents, jobs.apply_quality_rules, jobs.find_contamination],
)
def test_query_plans_have_no_python_udfs_rdds_or_cross_joins(
    spark, data, job, monkeypatch, capsys
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer: DataFrameWriter, path: str) -> None:
        writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    job(spark, data).explain()
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
