"""Secret detection: broad regexes find candidates, and a random forest filters out false positives.

Features include a candidate's length, character class transitions, dictionary word coverage and
surrounding syntax, plus log odds learned from labelled findings for words in its path and context.
Labelled findings use the columns returned by ``find_candidates``, so reviewed results from one scan
can train the model for the next. ``secret_examples`` provides an initial training set.

Each text is searched, scored and redacted in the task that reads it, so a scan needs no shuffle.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Set
from dataclasses import dataclass
from itertools import groupby, islice, pairwise, product
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, inline_outer, struct

from touchline.llm import batches
from touchline.llm.forest import FlatForest, flatten_forest
from touchline.llm.tables import frugally, hash_sample, settle, unpack_with_text

REDACTION = "<SECRET>"

_PASSWORD_NAME = r"(?i:pass(?:word|wd|phrase)|_pass|pwd)"
_ASSIGNMENT_PREFIX = (
    rf"""(?:(?i:key|token|secret)|{_PASSWORD_NAME})["']?[ \t]*(?::=|=>|[:=])[ \t]*"""
)

# Group 1 captures the candidate: a private key, a value assigned to a credential-like name (quoted,
# a multi-word passphrase or unquoted), or any long run of key characters. If two candidates start
# at the same offset, the earlier pattern takes precedence.
CANDIDATE_PATTERNS = (
    r"(-----BEGIN [A-Z ]*PRIVATE KEY-----(?:-?[\w\s+/=:,\\])*(?:-----END [A-Z ]*-----)?)",
    rf"""{_ASSIGNMENT_PREFIX}["'`]([^\s"'`][^\n"'`]{{5,199}})["'`]""",
    r"(?i:passphrase)[ \t]*[:=][ \t]*([A-Za-z]+(?: [A-Za-z]+){2,11})[ \t]*(?:[\r\n]|$)",
    rf"""(?:{_ASSIGNMENT_PREFIX}|{_PASSWORD_NAME} is:? )["'`]?([^\s"'`,;]{{5,}}[^\s"'`,;.])""",
    r"([A-Za-z0-9+/_-]{20,}(?:\.[A-Za-z0-9_-]{10,})*={0,2})",
)

# URLs are searched separately for passwords, credential-like parameters, and long segments or values.
URL_PATTERN = r"""(?:://|\bwww\.)[^\s"'<>`]+"""
URL_CANDIDATE_PATTERNS = (
    r"://[^\s:/@]*:([^\s/@]{4,})@",
    rf"{_ASSIGNMENT_PREFIX}([^&#;,)]{{6,}})",
    r"[/=#]([\w+%-]{20,}(?:\.[\w-]{10,})*={0,2})",
)

# Encoded data that is public by design: data URIs, certificates, signatures and public keys.
PUBLIC_DATA_PATTERN = (
    r"data:[\w/+.;=-]*;base64,[\w+/=%-]+"
    r"|-----BEGIN [A-Z ]*(?:CERTIFICATE|PUBLIC KEY|SIGNATURE)[A-Z ]*-----[\w\s+/=:.\\]*-----END"
    r"|(?:ssh-\w+|ecdsa-[\w-]+) AAAA[\w+/=]+"
)

# Syntax immediately before and after a candidate. Each pattern yields one binary feature.
_PREFIX_PATTERNS = (
    r"(?://|www\.)\S*$",
    r"/$",
    r"[?&][\w.-]+=$",
    r"""[:=>][ \t]*["'`]?$""",
    r"""["'`]$""",
    rf"{_PASSWORD_NAME}(?: is)?\W*$|://[^\s:/@]*:$",
    r"(?i:key|token|secret|bearer|basic|auth|hook)\S*\W*$",
)
_SUFFIX_PATTERNS = (r"""["'`,;]*[ \t]*(?:[\r\n]|$)""", r"[,.]? [\w(]", r"\.\w", "@")

# Words that indicate a placeholder value.
PLACEHOLDER_WORDS = frozenset(
    "access changeme dummy example here insert password placeholder redacted replace sample secret "
    "string test token value xxxx your".split()
)

CONTEXT_COLUMNS = ("value", "before", "after", "path")

_CONTEXT_CHARS = 64
_SHORTEST_WORD, _LONGEST_WORD = 4, 10
_MIN_CUE_COUNT = 10
_SCORING_BATCH_SIZE = 4096

_CANDIDATE_DDL = "start int, end int, value string, before string, after string"
_CANDIDATE_ARROW_FIELDS = {"start": pa.int32(), "end": pa.int32()} | dict.fromkeys(
    CONTEXT_COLUMNS[:3], pa.string()
)


class _Candidate(NamedTuple):
    start: int
    end: int
    value: str
    before: str
    after: str


@dataclass(frozen=True)
class SecretModel:
    """A trained forest with the ``dictionary`` and word ``cues`` used to compute its features."""

    forest: FlatForest
    dictionary: Set[str]
    cues: Mapping[tuple[str, str], float]


def build_corpus_dictionary(docs: DataFrame, size: int = 20_000) -> list[str]:
    """Return the ``size`` most frequent words of four to ten ASCII letters, in lowercase.

    Intended for languages without a word list. A model trained with it depends on this corpus.
    """

    def count_words(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_batches(record_batches):
            _, indices, words = batches.split_words(pc.ascii_lower(batch["text"]))
            counts = pa.record_batch(
                {"word": words, "n": np.bincount(indices, minlength=len(words))}
            )
            word_pattern = f"^[a-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}$"
            yield counts.filter(pc.match_substring_regex(words, word_pattern))

    counts_df = docs.select("text").mapInArrow(count_words, "word string, n long")
    totals_df = counts_df.groupBy("word").agg(F.sum("n").alias("n"))
    with frugally(docs.sparkSession):
        return [row.word for row in totals_df.orderBy(desc("n"), "word").take(size)]


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Return one row per candidate with ``doc_id``, ``start``, ``end`` and ``CONTEXT_COLUMNS``.

    Offsets are zero-based and count code points. ``path`` names the source path column.
    """

    @arrow_udf(f"array<struct<{_CANDIDATE_DDL}>>")
    def candidates_udf(texts: pa.Array) -> pa.Array:
        return _group_by_text(
            _iter_candidates(texts), len(texts), _CANDIDATE_ARROW_FIELDS
        )

    candidates_df = docs.select(
        "doc_id", col(path).alias("path"), inline_outer(candidates_udf("text"))
    )
    return candidates_df.filter("value is not null")


def train_secret_model(
    findings: DataFrame,
    dictionary: list[str],
    max_findings: int = 50_000,
    n_trees: int = 40,
    seed: int = 0,
) -> SecretModel:
    """Fit the forest on at most ``max_findings`` rows of ``CONTEXT_COLUMNS`` and ``is_secret``.

    Findings with a null value or label are dropped. Both classes must be present.
    """
    labelled_df = findings.select(*CONTEXT_COLUMNS, "is_secret").dropna(
        subset=["value", "is_secret"]
    )
    sample = hash_sample(labelled_df, max_findings, *labelled_df.columns).toArrow()
    if len(sample["is_secret"].unique()) < 2:
        raise ValueError("the findings must hold both secrets and false alarms")
    words = PLACEHOLDER_WORDS.union(dictionary)
    cues = _fit_cue_log_odds(sample.to_pylist())

    @arrow_udf("array<double>")
    def features_udf(*columns: pa.Array) -> pa.Array:
        contexts = zip(*(column.to_pylist() for column in columns))
        return pa.array(
            [_extract_features(words, cues, *row) for row in contexts],
            pa.list_(pa.float64()),
        )

    spark = findings.sparkSession
    train_df = (
        spark.createDataFrame(sample)
        .coalesce(1)
        .select(
            array_to_vector(features_udf(*CONTEXT_COLUMNS)).alias("features"),
            col("is_secret").cast("double").alias("label"),
        )
    )
    classifier = RandomForestClassifier(
        numTrees=n_trees, maxDepth=16, featureSubsetStrategy="onethird", seed=seed
    )
    return SecretModel(
        flatten_forest(spark, classifier.fit(settle(train_df, "examples"))), words, cues
    )


def scan_secrets(
    docs: DataFrame, model: SecretModel, path: str = "source"
) -> DataFrame:
    """Return the rows of ``find_candidates`` with the model's ``score``, from 0 to 1.

    Null and empty texts yield no candidates, and texts are never truncated. A null path is treated
    as empty. Duplicate rows produce duplicate findings. Other columns are ignored.
    """

    @arrow_udf(f"array<struct<{_CANDIDATE_DDL}, score double>>")
    def score_udf(texts: pa.Array, paths: pa.Array) -> pa.Array:
        scored = _score_candidates(model, texts, paths)
        findings = (
            (text_idx, (*candidate, score)) for text_idx, candidate, score in scored
        )
        return _group_by_text(
            findings, len(texts), _CANDIDATE_ARROW_FIELDS | {"score": pa.float64()}
        )

    finding_cols = inline_outer(score_udf("text", path))
    return docs.select("doc_id", col(path).alias("path"), finding_cols).filter(
        "value is not null"
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, path: str = "source", min_score: float = 0.5
) -> DataFrame:
    """Replace each secret with ``REDACTION`` and add the count per document as ``n_secrets``.

    The ``min_score`` threshold is inclusive. Each row is scored independently on its full text and
    path, even if its id is null or duplicated. Null texts stay null. An existing ``n_secrets``
    column is overwritten and all other columns are preserved. Empty input produces an empty
    result.
    """

    @arrow_udf("text string, count int")
    def redact_udf(texts: pa.Array, paths: pa.Array) -> pa.Array:
        # Send only modified texts back to the JVM.
        redacted_texts = [None] * len(texts)
        counts = np.zeros(len(texts), np.int32)
        secrets = (
            finding
            for finding in _score_candidates(model, texts, paths)
            if finding[2] >= min_score
        )
        for text_idx, text_secrets in groupby(secrets, itemgetter(0)):
            spans = [
                (candidate.start, candidate.end) for _, candidate, _ in text_secrets
            ]
            redacted_texts[text_idx], counts[text_idx] = _redact_spans(
                texts[text_idx].as_py(), spans
            ), len(spans)
        fields = [pa.array(redacted_texts, pa.string()), pa.array(counts)]
        return pa.StructArray.from_arrays(fields, ["text", "count"])

    packed_df = docs.select(
        struct("*").alias("document"), redact_udf("text", path).alias("redacted")
    )
    return unpack_with_text(
        packed_df, col("redacted.text"), n_secrets=col("redacted.count")
    )


def _iter_candidates(texts: pa.Array) -> Iterator[tuple[int, _Candidate]]:
    """Yield ``(text index, candidate)`` pairs in order."""
    # Prefilter with Arrow: its regex engine is much faster than Python's, and few texts match.
    has_match = pc.match_substring_regex(
        texts, "|".join([*CANDIDATE_PATTERNS, *URL_CANDIDATE_PATTERNS])
    )
    for text_idx in pc.indices_nonzero(has_match).to_pylist():
        yield from (
            (text_idx, candidate)
            for candidate in _extract_candidates(texts[text_idx].as_py())
        )


def _score_candidates(
    model: SecretModel, texts: pa.Array, paths: pa.Array
) -> Iterator[tuple[int, _Candidate, float]]:
    """Yield each item of ``_iter_candidates`` with its score, computed in bounded batches."""
    candidates = _iter_candidates(texts)
    while batch := list(islice(candidates, _SCORING_BATCH_SIZE)):
        contexts = (
            (c.value, c.before, c.after, paths[text_idx].as_py())
            for text_idx, c in batch
        )
        features = np.array(
            [_extract_features(model.dictionary, model.cues, *row) for row in contexts]
        )
        scores = model.forest.votes(features).tolist()
        yield from ((*item, score) for item, score in zip(batch, scores))


def _group_by_text(
    items: Iterable[tuple[int, tuple]], n_texts: int, fields: Mapping[str, pa.DataType]
) -> pa.Array:
    groups = [[] for _ in range(n_texts)]
    for text_idx, item in items:
        groups[text_idx].append(item)
    return pa.array(groups, pa.list_(pa.struct(fields)))


def _extract_candidates(text: str) -> Iterator[_Candidate]:
    public_matches = list(re.finditer(PUBLIC_DATA_PATTERN, text, re.ASCII))
    masked_text = _mask_matches(text, public_matches)
    urls = list(re.finditer(URL_PATTERN, masked_text, re.ASCII))
    searches = [(_mask_matches(masked_text, urls), 0, CANDIDATE_PATTERNS)]
    searches += ((url[0], url.start(), URL_CANDIDATE_PATTERNS) for url in urls)
    spans = [
        (offset + match.start(1), offset + match.end(1))
        for segment, offset, patterns in searches
        for pattern in patterns
        for match in re.finditer(pattern, segment, re.ASCII)
        if not (match[0].isalpha() and match[0][1:].islower())
    ]
    prev_end = 0
    for start, end in sorted(spans, key=itemgetter(0)):
        if start >= prev_end:
            before = text[max(start - _CONTEXT_CHARS, 0) : start]
            yield _Candidate(
                start, end, text[start:end], before, text[end : end + _CONTEXT_CHARS]
            )
            prev_end = end


def _mask_matches(text: str, matches: list[re.Match]) -> str:
    """Replace matched characters with newlines, preserving the offsets of the remaining text."""
    boundaries = [
        0,
        *(offset for match in matches for offset in match.span()),
        len(text),
    ]
    segments = (text[start:end] for start, end in pairwise(boundaries))
    return "".join(
        "\n" * len(segment) if idx % 2 else segment
        for idx, segment in enumerate(segments)
    )


def _redact_spans(text: str, spans: list[tuple[int, int]]) -> str:
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return REDACTION.join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def _extract_context_words(
    before: str | None, after: str | None, path: str | None
) -> dict[str, list[str]]:
    """Return a candidate's context words by location, splitting camelCase and snake_case."""
    before_words, after_words, path_words = (
        [
            word.lower()
            for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", text or "")
        ]
        for text in (before, after, path)
    )
    return {
        "name": before_words[-1:],
        "before": before_words[-3:-1],
        "after": after_words[:2],
        "path": path_words,
    }


def _fit_cue_log_odds(findings: list[dict]) -> dict[tuple[str, str], float]:
    """Compute the smoothed log odds of a secret for each frequent ``(location, word)`` cue."""
    total_counts, secret_counts = Counter(), Counter()
    for finding in findings:
        context_words = _extract_context_words(
            finding["before"], finding["after"], finding["path"]
        )
        cues = {
            (location, word)
            for location, words in context_words.items()
            for word in words
        }
        total_counts.update(cues)
        secret_counts.update(cues if finding["is_secret"] else ())
    frequent_cues = (
        cue for cue, count in total_counts.items() if count >= _MIN_CUE_COUNT
    )
    return {
        cue: math.log(
            (secret_counts[cue] + 1) / (total_counts[cue] - secret_counts[cue] + 1)
        )
        for cue in frequent_cues
    }


def _extract_features(
    dictionary: Set[str],
    cues: Mapping[tuple[str, str], float],
    value: str,
    *context: str | None,
) -> list[float]:
    before, after, _ = (text or "" for text in context)
    masked_value = _mask_dictionary_words(value, dictionary)
    features = [
        *_compute_character_features(value),
        masked_value.count("\0") / len(value),
        _mask_dictionary_words(value, PLACEHOLDER_WORDS).count("\0") / len(value),
        *(max(map(len, re.split(r"[\W_]", text))) for text in (value, masked_value)),
        *(float(bool(re.search(pattern, before))) for pattern in _PREFIX_PATTERNS),
        *(float(bool(re.match(pattern, after))) for pattern in _SUFFIX_PATTERNS),
    ]
    for location, words in _extract_context_words(*context).items():
        weights = [cues.get((location, word), 0.0) for word in words] or [0.0]
        features += [min(weights), max(weights)]
    return features


def _compute_character_features(value: str) -> list[float]:
    """Compute length, entropy, and the frequency of each character class and class transition."""
    char_classes = [
        "a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "-"
        for c in value
    ]
    transitions = Counter(pairwise(char_classes))
    counts = [
        *(char_classes.count(char_class) for char_class in "aA0-"),
        *(transitions[pair] for pair in product("aA0-", repeat=2)),
        sum(ord(second) - ord(first) in (0, 1) for first, second in pairwise(value)),
        len(re.findall(r"[0-9a-fA-F-]", value)),
        len(re.findall(r"[aeiouAEIOU]", value)),
        len(re.findall(r"[a-z][.(\[]|^[$<{%/~]", value)),
        value.count(" "),
        -sum(n * math.log2(n / len(value)) for n in Counter(value).values()),
    ]
    return [len(value), *(count / len(value) for count in counts)]


def _mask_dictionary_words(value: str, dictionary: Set[str]) -> str:
    """Replace every character that is part of a dictionary word with a NUL character."""
    lowered, covered_indices = value.lower(), set()
    for start in range(len(lowered)):
        for end in range(
            start + _SHORTEST_WORD, min(start + _LONGEST_WORD, len(lowered)) + 1
        ):
            if lowered[start:end] in dictionary:
                covered_indices.update(range(start, end))
    return "".join(
        "\0" if idx in covered_indices else char for idx, char in enumerate(value)
    )
