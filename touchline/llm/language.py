"""Bayesian language identification from a text, its declared language and its host.

    P(language | all) ~ P(text | language) * P(declared | language) * P(language | host)

The text model counts letter trigrams. The other two factors are estimated from the corpus itself
by summing the text-only probabilities ("votes"): how often declared languages are correct, and
which languages each host uses. Host priors are smoothed hierarchically: host towards domain, domain
towards suffix, and suffix towards the whole corpus and the language of the suffix's country.

Any number of languages is supported. The model is sparse, storing only the trigrams observed in
each language, and a text or host is counted only under its candidate languages.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    struct,
    when,
)

from touchline.functions.columns import ColumnOrName
from touchline.functions.markup import html_to_text, strip_non_rendered
from touchline.llm import batches
from touchline.llm.expressions import null_to_empty
from touchline.llm.tables import row_key, settle, exclude_by_row_key
from touchline.operators.skew import join_lookup

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.8

# Country-code top-level domains, grouped by the country's dominant language.
COUNTRY_SUFFIXES = {
    "de": ["de", "at"],
    "en": ["uk", "us", "au", "nz", "ie"],
    "es": ["es", "mx", "ar", "cl"],
    "fr": ["fr"],
    "it": ["it"],
    "ja": ["jp"],
    "nl": ["nl"],
    "pl": ["pl"],
    "pt": ["pt", "br"],
    "ru": ["ru"],
    "zh": ["cn", "tw"],
}

_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS

# An unknown language is modelled as a uniform distribution over this many trigrams. Each known
# language is smoothed by mixing in this share of that background distribution.
_BACKGROUND_TRIGRAMS = 32**3
_BACKGROUND_SHARE = 0.05

# Each letter appears in three overlapping trigrams, so each counts as a third of an observation.
_TRIGRAM_WEIGHT = 1 / 3
_UNSEEN_LOG_ODDS = _TRIGRAM_WEIGHT * math.log(_BACKGROUND_SHARE)

# Pruning threshold for candidate languages. Even with 10**15 texts, the host and declared language
# together favour no language by more than 10**80, so a language whose relative likelihood is below
# this threshold has a posterior that is negligible in double precision.
_EPSILON = 1e-100

# Block sizes for the text-by-language matrix multiplication.
_TEXTS_AT_ONCE, _LANGUAGES_AT_ONCE = 64, 64


@dataclass(frozen=True)
class LanguageModel:
    """Sparse log-likelihoods of trigram buckets, relative to an unknown language.

    A bucket never observed in a language scores ``_UNSEEN_LOG_ODDS``. Observed buckets add their
    entry in ``lifts`` to that baseline. ``cells`` holds the matching flat indices in ascending
    order, computed as bucket * number of languages + language.
    """

    languages: list[str]
    cells: np.ndarray
    lifts: np.ndarray

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        """Return log-odds per language for a small batch, plus a final 0 column for "unknown"."""
        text_indices, buckets = _hash_trigrams(texts)
        is_used = np.zeros(_BUCKETS, bool)
        is_used[buckets] = True
        used = np.flatnonzero(is_used)
        bucket_to_col = np.empty(_BUCKETS, np.intp)
        bucket_to_col[used] = np.arange(len(used))
        counts = np.bincount(
            text_indices * len(used) + bucket_to_col[buckets],
            None,
            len(texts) * len(used),
        )
        counts = counts.reshape(len(texts), len(used)).astype(float)

        baseline = _UNSEEN_LOG_ODDS * counts.sum(axis=1, keepdims=True)
        block_starts = range(0, len(self.languages), _LANGUAGES_AT_ONCE)
        block_scores = (
            baseline + counts @ self._dense_lifts(used, start) for start in block_starts
        )
        return np.hstack([*block_scores, np.zeros_like(baseline)])

    def _dense_lifts(self, buckets: np.ndarray, lang_start: int) -> np.ndarray:
        """Return the dense bucket-by-language matrix for the language block at ``lang_start``."""
        width = min(_LANGUAGES_AT_ONCE, len(self.languages) - lang_start)
        first_cells = (buckets * len(self.languages) + lang_start).astype(
            self.cells.dtype
        )
        starts, ends = np.searchsorted(self.cells, [first_cells, first_cells + width])
        rows = np.repeat(np.arange(len(buckets)), ends - starts)
        cell_indices = np.arange(len(rows)) + (ends - np.cumsum(ends - starts))[rows]
        lifts = np.zeros((len(buckets), width))
        lifts[rows, self.cells[cell_indices] - first_cells[rows]] = self.lifts[
            cell_indices
        ]
        return lifts


def train_language_model(
    labelled_df: DataFrame, max_cells: int = 1 << 25
) -> LanguageModel:
    """Train a trigram model on ``text``, covering every language that appears in ``lang``.

    The model uses 8 bytes per observed (language, bucket) pair. Raises ``ValueError`` if there are
    more than ``max_cells`` pairs; the model is never truncated, so no tie-breaking is needed.

    Rows with a null text or an unparseable language tag are skipped. Texts are not truncated or
    deduplicated. Other columns are ignored. Empty input produces a model with no languages.
    """
    training_df = labelled_df.select(
        parse_language_code("lang").alias("lang"), "text"
    ).dropna()
    # Safe to collect: codes have two or three letters, so there are fewer than 20,000.
    languages = sorted(
        row.lang for row in training_df.select("lang").distinct().collect()
    )

    def count_trigrams(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_batches(record_batches):
            lang_ids = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.uint32)
            )
            text_indices, buckets = _hash_trigrams(batch["text"])
            cells, counts = np.unique_counts(
                buckets * len(languages) + lang_ids[text_indices]
            )
            yield pa.record_batch({"cell": cells.astype(np.int64), "n": counts})

    partial_counts_df = training_df.mapInArrow(count_trigrams, "cell long, n long")
    counts_df = settle(
        partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")), "trigram-counts"
    )
    if (n_cells := counts_df.count()) > max_cells:
        raise ValueError(
            f"{len(languages)} languages take {n_cells:,} cells; raise max_cells"
        )
    cells, counts = (
        column.to_numpy() for column in counts_df.toArrow().sort_by("cell").columns
    )
    cell_lang_ids = cells % max(len(languages), 1)
    frequencies = counts / np.bincount(cell_lang_ids, counts)[cell_lang_ids]
    ratios = (
        (1 - _BACKGROUND_SHARE) * frequencies * _BACKGROUND_TRIGRAMS / _BACKGROUND_SHARE
    )
    lifts = _TRIGRAM_WEIGHT * np.log1p(ratios)
    return LanguageModel(languages, cells.astype(np.uint32), lifts.astype(np.float32))


def identify_languages(
    texts_df: DataFrame,
    model: LanguageModel,
    min_confidence: float = MIN_CONFIDENCE,
    prior_strength: float = 5.0,
) -> DataFrame:
    """Predict a language for each row of ``key``, ``text``, ``declared`` (a tag) and ``host``.

    Returns ``key``, ``language``, its posterior ``confidence``, the text-only prediction
    ``text_language``, and ``accepted``, which is true for a known language with at least
    ``min_confidence``. ``prior_strength`` is the number of texts a host, domain or suffix needs for
    its own data to weigh as much as its parent level. Each text is excluded from its own prior.

    A text that is null or has no letters is "und" with confidence 0, and one that matches no known
    language is also "und". Texts are not truncated. A null ``declared`` has no effect, and rows
    without a host are treated as one host. Ties are broken alphabetically. Each input row produces
    one output row, including duplicates. Other columns are ignored; empty input gives empty output.
    """
    lang_code = parse_language_code("declared")
    declared = when(lang_code.isin(model.languages), lang_code).when(
        lang_code.isNotNull(), UNDETERMINED
    )
    scored_df = texts_df.select(
        "key",
        null_to_empty(declared).alias("declared"),
        lower(null_to_empty("host")).alias("host"),
        _score_candidate_languages(texts_df, model).alias("contenders"),
    )
    indexed_df = settle(
        scored_df.withColumn("row_no", monotonically_increasing_id()), "language-votes"
    )
    votes_df = indexed_df.select("*", inline("contenders")).drop("contenders")

    declarations_df = _estimate_declaration_likelihoods(
        votes_df, len(model.languages) + 1
    )
    host_priors_df = _estimate_host_priors(votes_df, declarations_df, prior_strength)
    joined_df = votes_df.join(host_priors_df, ["host", "language"]).join(
        declarations_df, ["declared", "language"]
    )
    # The prior's denominator is the same for all of a text's candidates, so it is omitted.
    prior = _leave_one_out_votes("host_votes", "vote") + prior_strength * col(
        "inherited"
    )
    weighted_df = joined_df.withColumn(
        "weight", col("vote") * prior * col("declaration")
    )

    def argmax_language(score_col: str) -> Column:
        sort_key = struct(-col(score_col), col("language") == UNDETERMINED, "language")
        return F.min(sort_key)["language"]

    predictions_df = weighted_df.groupBy("row_no", "key").agg(
        argmax_language("weight").alias("language"),
        (F.max("weight") / F.sum("weight")).alias("confidence"),
        argmax_language("vote").alias("text_language"),
    )
    default_values = map(lit, [UNDETERMINED, 0.0, UNDETERMINED])
    no_letters_df = indexed_df.filter(size("contenders") == 0).select(
        "key", *default_values
    )
    is_accepted = (col("language") != UNDETERMINED) & (
        col("confidence") >= min_confidence
    )
    return (
        predictions_df.drop("row_no")
        .union(no_letters_df)
        .withColumn("accepted", is_accepted)
    )


def drop_unidentified(
    docs_df: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Keep the documents ``identify_languages`` accepts, preserving all columns and duplicates."""
    key_cols = ("lang", "source")
    predictions_df = identify_languages(
        extract_document_signals(docs_df, row_key(*key_cols)), model, min_confidence
    )
    rejected_df = predictions_df.filter("not accepted").withColumnRenamed("key", "row")
    return exclude_by_row_key(docs_df, rejected_df, *key_cols)


def extract_document_signals(docs_df: DataFrame, key: Column) -> DataFrame:
    """Build ``identify_languages`` input, with ``lang`` as declared and ``source`` as host."""
    declared = col("lang").alias("declared")
    host = col("source").alias("host")
    return docs_df.select(key.alias("key"), "text", declared, host)


def extract_page_signals(pages_df: DataFrame, key: Column) -> DataFrame:
    """Build ``identify_languages`` input from each page's visible text, root ``lang`` and URL host.

    Closed ``nav``, ``aside`` and ``footer`` elements are removed because they reflect the site's
    language rather than the page's. Character references are decoded. In malformed markup, only an
    unclosed comment or script hides the content after it. Pages are not truncated. A null ``html``
    or ``url`` produces nulls, and values that cannot be found are empty strings. Each input row
    produces one output row; other columns are ignored.
    """
    boilerplate_pattern = (
        r"(?i)<(nav|aside|footer)(?=[\s/>])(?:[^<]++|<(?!/?\1[\s/>]))*+</\1\s*>"
    )
    content = regexp_replace(strip_non_rendered("html"), boilerplate_pattern, " ")
    lang_pattern = r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([\w-]+)"""
    host_pattern = r"^\s*(?:[\w+.-]+:)?(?://)(?:[^/?#]*@)?([^/?#:\s]*[^/?#:\s.])"
    return pages_df.select(
        key.alias("key"),
        html_to_text(replace(content, lit("<"), lit(" <"))).alias("text"),
        regexp_extract("html", lang_pattern, 1).alias("declared"),
        regexp_extract("url", host_pattern, 1).alias("host"),
    )


def parse_language_code(tag: ColumnOrName) -> Column:
    """Extract the language code from a tag such as "pt-BR", or null if there is none."""
    code = regexp_extract(lower(tag), r"^\s*([a-z]{2,3})(?:[-_]|\s*$)", 1)
    return when(~code.isin("", UNDETERMINED), code)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of the byte trigram centred on each letter byte.

    All non-letter ASCII characters are treated as the same separator.
    """
    lowered = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    padded = pc.binary_join_element_wise(lowered, "", " ")
    sizes = pc.binary_length(padded).to_numpy()
    raw_bytes = np.frombuffer(padded.buffers()[2], np.uint8, sizes.sum())
    is_letter = ((raw_bytes >= ord("a")) & (raw_bytes <= ord("z"))) | (
        raw_bytes >= 0x80
    )
    letters = np.pad(raw_bytes * is_letter, 1).astype(np.uint32)
    packed = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    # Knuth's multiplicative hash.
    buckets = packed[is_letter] * np.uint32(2654435761) >> (32 - _BUCKET_BITS)
    n_letters = np.add.reduceat(is_letter, np.cumsum(sizes) - sizes)
    return np.repeat(np.arange(len(sizes)), n_letters), buckets


def _score_candidate_languages(texts_df: DataFrame, model: LanguageModel) -> Column:
    """Return each candidate ``language`` and its text-only ``vote``; empty if there is no letter."""
    broadcast_model = texts_df.sparkSession.sparkContext.broadcast(
        (model.languages, model.cells, model.lifts)
    )

    @arrow_udf("array<struct<language string, vote double>>")
    def score_candidates(batch: pa.Array) -> pa.Array:
        local_model = LanguageModel(*broadcast_model.value)
        chunks = []
        labels = pa.array([*local_model.languages, UNDETERMINED])
        has_letter = np.array(pc.match_substring_regex(batch, r"\pL").fill_null(False))
        for start in range(0, len(batch), _TEXTS_AT_ONCE):
            chunk_slice = slice(start, start + _TEXTS_AT_ONCE)
            scores = local_model.log_odds(batch[chunk_slice])
            odds = np.exp(scores - scores.max(axis=1, keepdims=True))
            rows, lang_ids = np.nonzero(
                (odds > _EPSILON) & has_letter[chunk_slice, None]
            )
            fields = (
                labels.take(lang_ids),
                odds[rows, lang_ids] / odds.sum(axis=1)[rows],
            )
            entries = pa.StructArray.from_arrays(fields, ["language", "vote"])
            offsets = np.searchsorted(rows, np.arange(len(scores) + 1))
            chunks.append(pa.ListArray.from_arrays(offsets, entries))
        return pa.concat_arrays(chunks)

    return score_candidates("text")


def _leave_one_out_votes(total_col: str, member_col: str) -> Column:
    """Subtract one member's votes from its group's total, clamping at zero."""
    return greatest(col(total_col) - col(member_col), lit(0.0))


def _estimate_declaration_likelihoods(votes_df: DataFrame, n_classes: int) -> DataFrame:
    """Estimate P(declared | language) as ``declaration`` and P(language) as ``overall``."""
    confusion_df = settle(
        votes_df.groupBy("declared", "language").agg(F.sum("vote").alias("n")),
        "confusion",
    )
    n_texts = confusion_df.agg(F.sum("n")).first()[0] or 0
    is_declared = col("declared") != ""
    language_window = Window.partitionBy("language")
    # Smooth with a prior that the declared language is correct nine times out of ten.
    pseudocount = 9 * (col("declared") == col("language")).cast("int") + 1 / n_classes
    n_declared = F.sum(when(is_declared, col("n"))).over(language_window)
    likelihood = when(
        is_declared, (col("n") + pseudocount) / (n_declared + 10)
    ).otherwise(1.0)
    overall = (F.sum("n").over(language_window) + 1) / (n_texts + n_classes)
    likelihoods_df = confusion_df.withColumns(
        {"declaration": likelihood, "overall": overall}
    )
    return settle(likelihoods_df.drop("n"), "declarations")


def _estimate_host_priors(
    votes_df: DataFrame, declarations_df: DataFrame, prior_strength: float
) -> DataFrame:
    """Compute total ``host_votes`` and the ``inherited`` prior per ``host`` and ``language``."""
    domain_pattern = (
        r"[^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)$|^[^.]*$"
    )
    host_votes_df = votes_df.groupBy("host", "language").agg(
        F.sum("vote").alias("host_votes")
    )
    levels = {
        "domain": regexp_extract("host", domain_pattern, 0),
        "suffix": regexp_extract("host", r"\.([a-z][^.]*)$", 1),
    }
    hosts_df = settle(host_votes_df.withColumns(levels), "hosts")
    joined_df = hosts_df.join(
        declarations_df.select("language", "overall").distinct(), "language"
    )
    group_keys = {f"{level}_texts": [level] for level in ["host", *levels]}
    for name, keys in (
        group_keys | {f"{level}_votes": [level, "language"] for level in levels}
    ).items():
        joined_df = join_lookup(
            joined_df, hosts_df.groupBy(keys).agg(F.sum("host_votes").alias(name)), keys
        )

    prior = col("overall")
    for language, suffixes in COUNTRY_SUFFIXES.items():
        country_prior = 0.8 * (col("language") == language).cast("int") + 0.2 * col(
            "overall"
        )
        prior = when(col("suffix").isin(suffixes), country_prior).otherwise(prior)
    for level, child in (("suffix", "domain"), ("domain", "host")):
        n_votes, n_texts = (
            _leave_one_out_votes(f"{level}_{stat}", f"{child}_{stat}")
            for stat in ("votes", "texts")
        )
        prior = (n_votes + prior_strength * prior) / (n_texts + prior_strength)
    priors_df = joined_df.select(
        "host", "language", "host_votes", prior.alias("inherited")
    )
    return settle(priors_df, "host-priors")
