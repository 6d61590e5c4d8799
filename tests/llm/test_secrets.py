"""Tests for secret scanning and redaction. All credentials here are synthetic test data."""

import random
import re
from string import ascii_letters, ascii_uppercase, digits

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, concat, lit, struct
from tests.llm.made_up import (
    BLANK_TEXTS,
    documents,
    sort_rows,
    preserves_colliding_columns,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import records, values
from touchline.llm import secrets
from touchline.llm.forest import flatten_forest
from touchline.llm.jobs import redact_documents
from touchline.llm.secret_examples import generate_synthetic_findings
from touchline.llm.vocabularies import load_common_words

_rng = random.Random(4)


def drawn(length: int, alphabet: str = ascii_letters + digits) -> str:
    return "".join(_rng.choices(alphabet, k=length))


HEX_TOKEN = drawn(40, "0123456789abcdef")
SECRETS = {
    'api_key = "{}"': drawn(32),
    "token: {}": HEX_TOKEN,
    "AWS_SECRET_ACCESS_KEY={}": drawn(40),
    "he pasted {} into the chat": "ghp_" + drawn(36),
    "aws_access_key_id = {}": "AKIA" + drawn(16, ascii_uppercase + "234567"),
    "😀 password={} é": "Tr0ub4dor&3",
    "mysql://root:{}@localhost/shop": drawn(12),
    "key:\n{}\nend": f"-----BEGIN RSA PRIVATE KEY-----\n{drawn(64)}\n-----END RSA PRIVATE KEY-----",
}
FALSE_POSITIVES = [
    f"fixed in commit {HEX_TOKEN} last week",
    f'"integrity": "sha512-{drawn(60)}"',
    'api_key = "YOUR_API_KEY_HERE"',
    "token = os.environ['TOKEN']",
    "password: ********",
    "class AbstractRequestHandlerFactory extends it",
    "see /usr/local/library/application/config",
    "DEFAULT_CONNECTION_MANAGER_CLASS",
]


@pytest.fixture(scope="module")
def model(spark):
    words = load_common_words()
    return secrets.train_secret_model(generate_synthetic_findings(spark, words), words)


def redacted(spark, model, texts: list[str]) -> list[str]:
    redacted_df = secrets.redact_secrets(documents(spark, enumerate(texts)), model)
    return [text for _, text in values(redacted_df, "doc_id", "text")]


def test_redacts_secrets_and_preserves_other_content(spark, model):
    filler = "plain words " * 100_000
    cases = [
        (template.format(secret), template.format(secrets.REDACTION), 1)
        for template, secret in SECRETS.items()
    ]
    cases.append((*(f"{text} {filler}\n{text}" for text in cases[0][:2]), 2))
    cases += [(text, text, 0) for text in FALSE_POSITIVES + BLANK_TEXTS]
    cases += cases[:2]
    docs_df = with_clashing_columns(
        documents(spark, [(None, text) for text, *_ in cases])
    )

    actual = records(
        secrets.redact_secrets(docs_df.withColumn("n_secrets", lit("own")), model)
    )
    assert sort_rows((row["text"], row["n_secrets"]) for row in actual) == sort_rows(
        case[1:] for case in cases
    )
    assert all(row["n_chars"] == len(row["text"]) for row in actual if row["n_secrets"])
    assert preserves_colliding_columns(actual)


def test_false_positives_reach_the_classifier_as_candidates(spark, model):
    findings = secrets.scan_secrets(
        documents(spark, enumerate(FALSE_POSITIVES)), model
    ).collect()
    assert {row.doc_id for row in findings} == set(range(len(FALSE_POSITIVES)))
    assert all(
        FALSE_POSITIVES[row.doc_id][row.start : row.end] == row.value
        for row in findings
    )


def test_redaction_runs_in_one_pass_without_shuffle(spark, model, capsys):
    docs_df = documents(spark, [(1, f"token: {HEX_TOKEN}")])
    secrets.redact_secrets(docs_df, model).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("redacted(") == 1


def test_redacts_document_with_more_secrets_than_batch_size(spark, model):
    docs_df = documents(
        spark,
        [(1, f"token: {HEX_TOKEN}\n" * 5000), (2, "plain"), (3, f"token: {HEX_TOKEN}")],
    )
    actual = values(
        secrets.redact_secrets(docs_df.coalesce(1), model),
        "doc_id",
        "text",
        "n_secrets",
    )
    redacted_line = f"token: {secrets.REDACTION}"
    assert actual == [
        (1, f"{redacted_line}\n" * 5000, 5000),
        (2, "plain", 0),
        (3, redacted_line, 1),
    ]


@pytest.mark.parametrize("depth", [0, 8])
def test_flattened_forest_matches_mllib_probabilities(spark, depth):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 5, (400, 4)).astype(float)
    labels = features[:, 0] * features[:, 1] + rng.normal(size=400) > features[:, 2]
    rows = [(Vectors.dense(row), float(label)) for row, label in zip(features, labels)]
    estimator = RandomForestClassifier(numTrees=7, maxDepth=depth, seed=1)
    mllib_model = estimator.fit(spark.createDataFrame(rows, ["features", "label"]))

    # Half-integers fall exactly on the split thresholds between the integer training values.
    test_features = rng.integers(-1, 10, (100, 4)) / 2
    expected = [
        mllib_model.predictProbability(Vectors.dense(row))[1] for row in test_features
    ]
    assert flatten_forest(spark, mllib_model).votes(test_features) == pytest.approx(
        expected, abs=1e-12
    )


def test_accuracy_on_held_out_findings(spark, model):
    held_out_df = generate_synthetic_findings(
        spark, load_common_words(), count=1000, seed=1
    ).select(
        struct("is_secret", "value").alias("doc_id"),
        concat("before", "value", "after").alias("text"),
        "path",
    )
    scored_df = secrets.scan_secrets(held_out_df, model, "path").filter(
        "value = doc_id.value"
    )
    is_correct = [
        row.doc_id.is_secret == (row.score >= 0.5) for row in scored_df.collect()
    ]
    assert sum(is_correct) > 0.97 * len(is_correct) > 800


def test_learns_path_features_from_reviewed_findings(spark):
    paths = ["deploy/live.env", "tests/keys.py"]
    docs_df = documents(
        spark, [(n, f"token={drawn(30)}", None, paths[n % 2]) for n in range(200)]
    )
    findings_df = secrets.find_candidates(docs_df.filter("doc_id >= 20"))
    reviewed_df = findings_df.withColumn("is_secret", col("path") == paths[0])
    scored_df = secrets.scan_secrets(
        docs_df.filter("doc_id < 20"), secrets.train_secret_model(reviewed_df, [])
    )
    assert values(scored_df.filter("score >= 0.5"), "doc_id") == [
        (n,) for n in range(0, 20, 2)
    ]
    with pytest.raises(ValueError, match="both"):
        secrets.train_secret_model(reviewed_df.filter("is_secret"), [])


def test_dictionary_ranks_words_by_frequency_then_alphabetically(spark):
    docs_df = documents(
        spark, [(1, "Zeta beta a a a x1x1"), (2, "zeta alpha über"), (3, None)]
    )
    assert secrets.build_corpus_dictionary(docs_df, size=2) == ["zeta", "alpha"]


def test_empty_input_returns_empty_output(spark, model):
    assert secrets.build_corpus_dictionary(documents(spark, [])) == []
    assert secrets.redact_secrets(documents(spark, []), model).collect() == []


def test_job_redacts_only_secret_tokens(spark, data):
    token_pattern = re.compile(r'(?i)(?<=token = ")[0-9a-f]{40}')
    expected = [
        (doc_id, *token_pattern.subn(secrets.REDACTION, text))
        for doc_id, text in read_stored_rows(data, "documents", 2)
    ]
    assert values(
        redact_documents(spark, data), "doc_id", "text", "n_secrets"
    ) == sorted(expected)
    assert any(count for *_, count in expected)
