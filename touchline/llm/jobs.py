"""Jobs that run each operator with production settings on the full tables in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    isnull,
    length,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    struct,
)

from touchline.llm import chat, extraction, language, mixing, packing, secrets
from touchline.llm.decision_lists import learn_decision_list
from touchline.llm.decontamination import find_overlaps
from touchline.llm.hard_negatives import mine_negatives
from touchline.llm.near_duplicates import cluster_near_duplicates
from touchline.llm.page_examples import generate_synthetic_pages
from touchline.llm.quality_classifier import train_quality_model, with_quality_score
from touchline.llm.secret_examples import generate_synthetic_findings
from touchline.llm.surrogates import replace_personal_data
from touchline.llm.tables import is_held_out, read_corpus, settle
from touchline.llm.text_statistics import RATIOS, compute_text_statistics
from touchline.llm.vector_codes import train_codebooks, with_codes
from touchline.llm.vocabularies import (
    RANKS_FILE,
    load_common_words,
    load_token_encoder,
    get_vocabulary_path,
)
from touchline.operators.running import with_row_index
from touchline.operators.skew import repartition_by_key

logger = logging.getLogger(__name__)

MIN_QUALITY = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
END_ID, PAD_ID = 2, 0
ANCHOR_INTERVAL = 100

# Spark redacts config keys containing "secret". The fallback key is public and for demos only.
SURROGATE_KEY_SETTING = "spark.touchline.surrogateSecret"
DEMO_SURROGATE_KEY = "trial"


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained on the labels that are not held out."""
    docs = read_corpus(spark, data_dir, "documents")
    model = train_quality_model(docs, _read_training_labels(spark, data_dir))
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    scored = with_quality_score(docs, model)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def pseudonymise_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Replace PII with surrogates, using the key in ``spark.touchline.surrogateSecret``."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        logger.warning(
            "%s is not set: surrogates use a public key", SURROGATE_KEY_SETTING
        )
    docs = _read_repartitioned_documents(spark, data_dir)
    return replace_personal_data(
        docs, key or DEMO_SURROGATE_KEY, load_common_words(tokenizer_dir)
    )


def extract_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on synthetic and weakly labelled pages."""
    pages = read_corpus(spark, data_dir, "pages")
    labelled = generate_synthetic_pages(spark).unionByName(
        extraction.weakly_label_pages(pages)
    )
    model = extraction.train_extractor(settle(labelled, "labelled-pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extraction.with_main_text(pages, model).select(
        "page_id", "url", "text", n_chars
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share at least 75% of their five-word shingles."""
    return cluster_near_duplicates(read_corpus(spark, data_dir, "documents"))


def identify_corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and page. Rows have a ``doc_id`` or a ``page_id``."""
    docs, pages = (
        read_corpus(spark, data_dir, name) for name in ("documents", "pages")
    )
    null_id = lit(None).cast("bigint")
    doc_signals = language.extract_document_signals(
        docs, struct("doc_id", null_id.alias("page_id"))
    )
    page_signals = language.extract_page_signals(
        pages, struct(null_id.alias("doc_id"), "page_id")
    )
    model = language.train_language_model(docs)
    predictions = language.identify_languages(
        doc_signals.unionByName(page_signals), model
    )
    return predictions.select(
        "key.*", "language", "confidence", "text_language", "accepted"
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the base rules, then a decision list learned from the labels."""
    statistics = settle(
        compute_text_statistics(_read_repartitioned_documents(spark, data_dir)),
        "statistics",
    )
    labelled = statistics.filter("not base_failed").join(
        _read_training_labels(spark, data_dir), "doc_id"
    )
    rules = learn_decision_list(
        settle(labelled, "examples"), list(RATIOS), col("quality") == 0
    )
    logger.info("quality rules: %s", rules.describe())
    passes_rules = ~col("base_failed") & isnull("rejected_by")
    return statistics.withColumn("rejected_by", rules.rejected_by()).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", passes_rules.alias("kept"), "rejected_by"),
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and return the number of words used from each document."""
    return build_weighted_mixture(read_corpus(spark, data_dir, "documents")).usage()


def format_conversations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format all conversations as training windows with loss masks."""
    return build_training_windows(
        read_corpus(spark, data_dir, "conversations"), tokenizer_dir
    )


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram that also occurs in the benchmark."""
    docs = _read_repartitioned_documents(spark, data_dir)
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_overlaps(docs, read_corpus(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def redact_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Redact and count the credentials in each document."""
    return redact_with_default_model(
        read_corpus(spark, data_dir, "documents"), tokenizer_dir
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the tokens of all documents into padded training sequences."""
    packed_chunks = packing.pack_chunks(
        _read_document_chunks(spark, data_dir, tokenizer_dir)
    )
    return packing.assemble_sequences(packed_chunks, PAD_ID)


def list_packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's position in the ``pack_documents`` output, with a token id checksum."""
    packed_chunks = packing.pack_chunks(
        _read_document_chunks(spark, data_dir, tokenizer_dir).drop("ids")
    )
    return packed_chunks.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise each vector to a 16-byte code and report the error per vector and per label."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    codebooks = train_codebooks(vectors)
    # Wrap the label in a struct to make the join key null-safe.
    encoded = with_codes(vectors, codebooks).withColumn("label", struct("label"))
    codes = settle(encoded.drop("embedding"), "codes")
    label_errors = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    return codes.join(settle(label_errors, "label-errors"), "label").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.digest()).alias("codebooks_sha256"),
    )


def mine_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine positives and hard negatives from all vectors, using every hundredth id as an anchor."""
    return build_training_triples(read_corpus(spark, data_dir, "embeddings"))


def build_training_triples(vectors: DataFrame) -> DataFrame:
    """Build triples for the anchors whose id is a multiple of ``ANCHOR_INTERVAL``."""
    return mine_negatives(vectors, col("vec_id") % ANCHOR_INTERVAL == 0)


def build_weighted_mixture(docs: DataFrame) -> mixing.Mixture:
    """Build a mixture, assigning ``SOURCE_WEIGHTS`` round-robin to sorted sources (nulls last)."""
    packed_sources = mixing.pack_sources(docs)
    source_names = packed_sources.sources.select(
        "source", isnull("source").alias("is_unnamed")
    )
    ranked = with_row_index(source_names, ["is_unnamed", "source"], "rank")
    weight = lit(list(SOURCE_WEIGHTS))[col("rank") % len(SOURCE_WEIGHTS)]
    return mixing.mix_sources(
        packed_sources, ranked.select("source", weight.alias("weight"))
    )


def build_training_windows(
    turns: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build windows sized in BPE tokens. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = get_vocabulary_path(RANKS_FILE, tokenizer_dir)
    return chat.format_windows(
        turns, count_tokens=chat.make_bpe_counter(turns.sparkSession, path)
    )


def redact_with_default_model(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Redact secrets with a forest model trained on synthetic findings, independent of ``docs``."""
    dictionary = load_common_words(tokenizer_dir)
    findings = generate_synthetic_findings(docs.sparkSession, dictionary)
    return secrets.redact_secrets(
        docs, secrets.train_secret_model(findings, dictionary)
    )


def _read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents, repartitioning single-file input so costly regexes don't run in one task."""
    docs = read_corpus(spark, data_dir, "documents")
    return repartition_by_key(docs, "doc_id") if len(docs.inputFiles()) == 1 else docs


def _read_document_chunks(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None
) -> DataFrame:
    encode = load_token_encoder(
        spark, get_vocabulary_path(PACKING_TOKENIZER_FILE, tokenizer_dir)
    )
    return packing.chunk_documents(
        read_corpus(spark, data_dir, "documents"), encode, END_ID
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "labels").filter(~is_held_out())
