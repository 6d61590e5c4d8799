"""Detect and remove benchmark contamination in training texts, using only built-in functions.

The benchmark's word windows (n-grams) are hashed into a compact set and broadcast. Each executor
runs a sliding window over its texts and looks up the windows whose first word passes a prefix
filter. Only candidate matches are shuffled, and they are verified by comparing the actual words.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_size,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode_outer,
    regexp_extract,
    sequence,
    shiftright,
    size,
    sort_array,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from touchline.llm.expressions import let, matches, index_range
from touchline.llm.tables import rewrite_texts, row_key, settle, exclude_by_row_key
from touchline.operators.frames import union_by_name

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 256 << 20

# All non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

# First words are hashed into this many slots, which caps the prefix filter at about 30 MB.
_PREFIX_FILTER_SIZE = 1 << 18

# The hash set is a table of buckets, each an array of about this many 32-bit fingerprints. A hash
# costs 4 bytes in its array, plus under 4 bytes of amortised overhead for the bucket's row and slot.
_BUCKET_SIZE = 32
_BYTES_PER_HASH = 8


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find the n-gram overlap between each document and the benchmark.

    Returns one row per document with ``doc_id``, ``n_words``, ``hit_words``, ``item_ids`` and its
    ``row`` key.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window
    is ``width`` consecutive words of a benchmark item's ``text``, or the whole item if shorter.
    ``hit_words`` lists the zero-based positions of the words covered by any matching window.
    A hash set larger than ``max_broadcast_bytes`` (33 million windows by default) is broadcast in
    chunks of that size, and the documents are scanned once per chunk.

    Null and empty texts and items have no words. Texts are scanned in full regardless of length.
    Documents are deduplicated on id and text, and a null id is treated like any other id. Duplicate
    items count once; an item with a null id produces hits but is not listed. Other columns are
    ignored. An empty benchmark produces no hits, and empty ``docs`` gives empty output.
    """
    windows = _benchmark_windows(benchmark, width)
    prefix_hash = pmod(xxhash64(col("window")[0]), _PREFIX_FILTER_SIZE).alias("opening")
    hashes = windows.select("digest", prefix_hash, size("window").alias("n")).distinct()
    hashes = settle(hashes, "window-hashes")
    prefix_filter = hashes.groupBy("opening").agg(collect_set("n").alias("widths"))
    n_buckets = hashes.count() // _BUCKET_SIZE + 1
    buckets_per_chunk = max(max_broadcast_bytes // (_BUCKET_SIZE * _BYTES_PER_HASH), 1)

    def scan_chunk(first_bucket: int) -> DataFrame:
        in_chunk = col("bucket").between(
            first_bucket, first_bucket + buckets_per_chunk - 1
        )
        chunk = hashes.withColumns(_hash_set_columns(n_buckets)).filter(in_chunk)
        buckets = chunk.groupBy("bucket").agg(
            collect_list("fingerprint").alias("fingerprints")
        )
        return settle(
            _find_candidate_windows(docs, prefix_filter, buckets, n_buckets),
            "candidates",
        )

    candidate_dfs = [
        scan_chunk(first_bucket)
        for first_bucket in range(0, n_buckets, buckets_per_chunk)
    ]
    candidate_hashes = settle(
        union_by_name(*candidate_dfs).select(_window_hash()).distinct(), "suspected"
    )
    by_window = windows.join(candidate_hashes, "digest", "left_semi").groupBy("window")
    window_items = settle(
        by_window.agg(collect_set("item_id").alias("item_ids")), "windows"
    )
    hits = union_by_name(*candidate_dfs).join(window_items, "window")
    hit_positions = sequence("start", col("start") + array_size("window") - 1)
    by_doc = union_by_name(
        hits, candidate_dfs[0].filter("start = 0").drop("window")
    ).groupBy("row", "n_words")
    overlaps = by_doc.agg(
        _collect_sorted_union(hit_positions).alias("hit_words"),
        _collect_sorted_union(col("item_ids")).alias("item_ids"),
    )
    return overlaps.select("row.doc_id", "n_words", "hit_words", "item_ids", "row")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents with any hit, preserving all columns and duplicates. See ``find_overlaps``."""
    return exclude_by_row_key(docs, _find_contaminated(docs, benchmark, width))


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Remove hit words and their trailing separators, keeping every row. See ``find_overlaps``."""

    def remove_hit_words(text: Column) -> Column:
        def join_clean_words(words: Column) -> Column:
            clean_positions = array_except(index_range(size(words)), "hit_words")
            return concat_ws(
                "", transform(clean_positions, lambda position: words[position])
            )

        leading_separators = regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
        return concat(
            leading_separators,
            let(matches(text, f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), join_clean_words),
        )

    hits = _find_contaminated(docs, benchmark, width).select("row", "hit_words")
    return rewrite_texts(docs, hits, remove_hit_words)


def _find_contaminated(docs: DataFrame, benchmark: DataFrame, width: int) -> DataFrame:
    return find_overlaps(docs, benchmark, width).filter(size("hit_words") > 0)


def _window_hash() -> Column:
    return xxhash64("window").alias("digest")


def _hash_set_columns(n_buckets: int) -> dict[str, Column]:
    """Derive the hash set's ``bucket`` and 32-bit ``fingerprint`` columns from ``digest``."""
    high_bits = shiftright("digest", 32).cast("int")
    return {"bucket": pmod("digest", n_buckets), "fingerprint": high_bits}


def _find_candidate_windows(
    docs: DataFrame, prefix_filter: DataFrame, buckets: DataFrame, n_buckets: int
) -> DataFrame:
    """Return each ``window`` found in the hash set, with its ``start`` and its text's ``n_words``.

    Every text also gets a row at start 0, possibly with a null window, so that clean documents
    appear in the output.
    """
    tokenised = docs.select(row_key(), _normalised_words().alias("words"))
    starts = tokenised.select(
        "*", posexplode_outer("words").alias("start", "word")
    ).withColumns(
        {
            "start": zeroifnull("start"),
            "opening": pmod(xxhash64("word"), _PREFIX_FILTER_SIZE),
        }
    )
    is_first = col("start") == 0
    prefix_matches = starts.join(broadcast(prefix_filter), "opening", "left")
    prefix_matches = prefix_matches.filter(is_first | isnotnull("widths"))
    with_widths = prefix_matches.withColumn("n", explode_outer("widths"))
    windows = with_widths.withColumn("window", F.slice("words", col("start") + 1, "n"))
    hashed = windows.select("*", _window_hash()).withColumns(
        _hash_set_columns(n_buckets)
    )

    joined = hashed.join(broadcast(buckets), "bucket", "left")
    in_hash_set = array_contains("fingerprints", col("fingerprint"))
    return joined.filter(
        in_hash_set | is_first & col("n").eqNullSafe(get("widths", 0))
    ).select(
        "row",
        size("words").cast("bigint").alias("n_words"),
        "start",
        when(in_hash_set, col("window")).alias("window"),
    )


def _normalised_words() -> Column:
    return matches(
        translate("text", ascii_uppercase, ascii_lowercase), f"[^{_SEPARATORS}]+"
    )


def _benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Explode the benchmark into one row per ``window``, with its ``item_id`` and ``digest``."""

    def sliding_windows(words: Column) -> Column:
        n_windows = greatest(size(words) - width + 1, least(size(words), lit(1)))
        return transform(
            index_range(n_windows), lambda start: F.slice(words, start + 1, width)
        )

    windows = explode(let(_normalised_words(), sliding_windows)).alias("window")
    return benchmark.select("item_id", windows).select("*", _window_hash())


def _collect_sorted_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))
