"""Test language identification: held-out accuracy and the effect of each signal."""

import random
from itertools import product
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.made_up import (
    BLANK_TEXTS,
    create_corpus_df,
    documents,
    sort_rows,
    preserves_colliding_columns,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import records, values
from touchline.llm import language
from touchline.llm.jobs import identify_corpus_languages
from touchline.llm.tables import is_held_out, read_corpus

ENGLISH_TEXT = "the weather is fine and we walk through the woods to the hotel"
GERMAN_TEXT = "das wetter ist schön und wir gehen durch den wald zum hotel"
AMBIGUOUS_TEXT = "hotel"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, ENGLISH_TEXT, "en-GB"),
        (2, GERMAN_TEXT, "DE"),
        (3, None, "fr"),
        (4, "xyz", None),
        (5, "q", "?"),
    ]
    return language.train_language_model(with_clashing_columns(documents(spark, rows)))


@pytest.fixture(scope="module")
def verdicts(spark, model) -> dict[str, list]:
    rows = [
        ("crowd", ENGLISH_TEXT, "en", "www.english.com"),
        ("crowd", GERMAN_TEXT, "de", "www.german.com"),
    ] * 40
    rows += [
        ("declared", AMBIGUOUS_TEXT, "de-AT", None),
        ("host", AMBIGUOUS_TEXT, None, "WWW.german.com"),
        ("other host", AMBIGUOUS_TEXT, None, "www.english.com"),
        ("domain", AMBIGUOUS_TEXT, None, "new.german.com"),
        ("suffix", AMBIGUOUS_TEXT, None, "unseen.de"),
        ("other suffix", AMBIGUOUS_TEXT, None, "unseen.co.uk"),
        ("nothing", AMBIGUOUS_TEXT, None, "unseen.com"),
        ("text", ENGLISH_TEXT, "de", "www.german.com"),
        (
            "long",
            " ".join([ENGLISH_TEXT] * 10_000 + [GERMAN_TEXT] * 30_000),
            "en",
            "www.english.com",
        ),
        ("unknown", "погода сегодня очень хорошая", "en", "www.english.com"),
        ("gibberish", "xqzj vvkp qqzx jjxq zzkv pqxj kxzq", "en", "www.english.com"),
        *(
            ("no letters", text, "en", "www.english.com")
            for text in [*BLANK_TEXTS, "12 + 3 €"]
        ),
        (None, ENGLISH_TEXT, None, "alone"),
    ]
    signals_df = spark.createDataFrame(
        rows, "key string, text string, declared string, host string"
    )
    predictions_by_key = {}
    for row in language.identify_languages(
        signals_df.withColumn("vote", lit(0)), model
    ).collect():
        predictions_by_key.setdefault(row.key, []).append(row)
    assert sum(map(len, predictions_by_key.values())) == len(rows)
    return predictions_by_key


def test_model_includes_only_languages_with_valid_tag_and_text(model):
    assert model.languages == ["de", "en"]


@pytest.mark.parametrize(
    "evidence, expected",
    [
        *(
            (evidence, "de")
            for evidence in ("declared", "host", "domain", "suffix", "long")
        ),
        *(
            (evidence, "en")
            for evidence in ("other host", "other suffix", "text", None)
        ),
    ],
)
def test_each_signal_can_determine_language(verdicts, evidence, expected):
    (prediction,) = verdicts[evidence]
    assert (prediction.language, prediction.accepted) == (expected, True)


def test_low_confidence_prediction_is_rejected(verdicts):
    (prediction,) = verdicts["nothing"]
    assert prediction.confidence == pytest.approx(0.5, abs=0.15)
    assert not prediction.accepted


@pytest.mark.parametrize("kind", ["unknown", "gibberish", "no letters"])
def test_unrecognized_text_is_undetermined_despite_declared_language(verdicts, kind):
    assert {(row.language, row.accepted) for row in verdicts[kind]} == {("und", False)}


def test_posteriors_match_python_reference(spark, model):
    rng = random.Random(1)
    words = [*f"{ENGLISH_TEXT} {GERMAN_TEXT}".split(), "xqzj", "погода"]
    hosts = [
        (f"{subdomain}{domain}.{suffix}", f"{domain}.{suffix}", suffix.split(".")[-1])
        for subdomain, domain, suffix in product(
            ["", "www."], "ab", ["com", "de", "co.uk"]
        )
    ]
    rows = [
        (
            " ".join(rng.choices(words, k=size)),
            rng.choice(["en", "de", "und", None]),
            *host_levels,
        )
        for size, host_levels in product(
            [1, 1, 2, 3, 8, 400], [*hosts, ("bare", "bare", "")]
        )
    ]
    input_rows = [(key, *row[:3]) for key, row in enumerate(rows)]
    signals_df = spark.createDataFrame(
        input_rows, "key int, text string, declared string, host string"
    )
    signals_df = signals_df.replace("und", "fr", "declared")
    actual = values(
        language.identify_languages(signals_df, model), "key", "language", "confidence"
    )

    labelled = [(ENGLISH_TEXT, "en"), (GERMAN_TEXT, "de")]
    tld_languages = {"de": "de", "uk": "en"}
    expected = brute_force.compute_language_posteriors(labelled, rows, tld_languages)
    assert [row[1] for row in actual] == [
        max(probs, key=probs.get) for probs in expected
    ]
    assert [row[2] for row in actual] == pytest.approx(
        [max(probs.values()) for probs in expected]
    )
    assert sum(row[2] < 0.99 for row in actual) > 5


@pytest.mark.parametrize("n_languages", [103, 1500])
def test_every_declared_language_is_modelled_and_keeps_its_documents(
    spark, n_languages
):
    rng, rows = random.Random(2), []
    for letters in list(product(ascii_lowercase, repeat=3))[:n_languages]:
        words = ["".join(rng.choices(ascii_lowercase, k=5)) for _ in range(8)]
        texts = (" ".join(rng.choices(words, k=30)) for _ in range(rng.randint(1, 4)))
        rows += [(None, text, "".join(letters), "one source") for text in texts]
    docs = documents(spark, rows)
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sort_rows(row[:4] for row in filtered_df.collect()) == sort_rows(rows)


def test_model_exceeding_max_cells_raises(spark):
    with pytest.raises(ValueError, match="raise max_cells"):
        language.train_language_model(
            documents(spark, [(1, ENGLISH_TEXT, "en")]), max_cells=10
        )


def test_drops_unidentified_documents_and_leaves_others_unchanged(spark, model):
    valid_rows = [
        (1, ENGLISH_TEXT, "en", "a"),
        (1, ENGLISH_TEXT, "en", "a"),
        (None, GERMAN_TEXT, None, None),
    ]
    docs = with_clashing_columns(
        documents(spark, [*valid_rows, (1, "42", "en"), (None, None)])
    )
    actual = records(language.drop_unidentified(docs, model))
    assert sort_rows(list(row.values())[:4] for row in actual) == sort_rows(valid_rows)
    assert preserves_colliding_columns(actual)


def test_empty_input_or_training_set_returns_no_rows(spark, model):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, ENGLISH_TEXT)])
    assert language.drop_unidentified(empty_df, model).collect() == []
    assert (
        language.drop_unidentified(
            single_doc_df, language.train_language_model(empty_df)
        ).collect()
        == []
    )


def test_extracts_page_text_declared_language_and_host(spark):
    html = "<HTML class=x LANG='pt-BR'><nav>Home</nav><script>a<b</script>"
    html += "<p>Olá&nbsp;<!-- c -->mundo"
    pages_df = create_corpus_df(
        spark, "pages", [(1, "https://me@Blog.Site.br:8080/x?y", html), (2,)]
    )
    first, second = sorted(
        language.extract_page_signals(pages_df, col("page_id")).collect()
    )
    assert first.text.split() == ["Olá", "mundo"]
    assert (first.declared, first.host) == ("pt-BR", "Blog.Site.br")
    assert second == (2, None, None, None)


def test_html_edge_cases_preserve_page_text(spark, model):
    entity_encoded_text = "".join(f"&#{ord(letter)};" for letter in ENGLISH_TEXT)
    pages = [
        f"<nav-bar></nav-bar><p>{ENGLISH_TEXT}",
        f"<p>{entity_encoded_text}</p>",
        f"<script-box><footer-note>{ENGLISH_TEXT}",
        "<nav>" * 20_000 + f"<p>{ENGLISH_TEXT}",
        f"<ASIDE class=x>{GERMAN_TEXT}</aside >{ENGLISH_TEXT.replace(' ', '<br>')}<!-- {GERMAN_TEXT}",
    ]
    pages_df = create_corpus_df(
        spark, "pages", [(n, None, page) for n, page in enumerate(pages)]
    )
    signals_df = language.extract_page_signals(pages_df, col("page_id"))
    assert [row.text.split() for row in signals_df.collect()] == [
        ENGLISH_TEXT.split()
    ] * len(pages)
    assert values(language.identify_languages(signals_df, model), "language") == [
        ("en",)
    ] * len(pages)


def test_held_out_accuracy_without_declared_language(spark, data):
    docs = read_corpus(spark, data, "documents")
    trained_model = language.train_language_model(docs.where(~is_held_out()))
    signals_df = language.extract_document_signals(
        docs.where(is_held_out()), col("lang")
    )
    undeclared_df = signals_df.withColumn("declared", lit(None).cast("string"))
    predictions = values(
        language.identify_languages(undeclared_df, trained_model), "key", "language"
    )
    assert sum(label == predicted for label, predicted in predictions) > 0.97 * len(
        predictions
    )


def test_job_covers_all_documents_and_pages(spark, data):
    result_pdf = identify_corpus_languages(spark, data).toPandas()
    assert sorted(result_pdf.doc_id.dropna()) == sorted(
        row[0] for row in read_stored_rows(data, "documents")
    )
    assert sorted(result_pdf.page_id.dropna()) == sorted(
        row[0] for row in read_stored_rows(data, "pages")
    )
    assert result_pdf.accepted.mean() > 0.98
