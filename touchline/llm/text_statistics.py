"""Counts and ratios that tell prose from junk, with built-in functions and without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
)

from touchline.functions.columns import alias_columns
from touchline.llm.expressions import (
    WORD_PATTERN,
    let,
    matches,
    null_to_empty,
    index_range,
    total,
)

REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Each ratio's numerator and denominator.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, the counts and ``RATIOS`` of each row's whole ``text``, and ``base_failed``.

    ``n_dup_lines`` counts lines with a word that equal an earlier line. ``n_repeat_words`` counts
    the words in any five-word window that the text has twice or more. A text fails the base rules
    if it has under ten words, or if over a fifth of them are repeated so.

    A null text counts as empty, and a ratio without a denominator is 0. Every row gives one row,
    whatever its id. Other columns are ignored; no rows give no rows.
    """
    text = null_to_empty("text")

    def n_chars(kind: str) -> Column:
        return length(regexp_replace("marks", f"[^{kind}]+", ""))

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Most of a text is of no counted kind, and is passed over only once.
    marks = regexp_replace(text, r"[ \p{Ll}]+", "")
    pieces = {"words": matches(text, WORD_PATTERN), "lines": lines, "marks": marks}
    parts = docs.select("doc_id", *alias_columns(pieces))
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": n_chars("#*$%&|<>"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": let(col("words"), _count_repeated_words),
        "n_lines": size("lines"),
        "n_capitals": n_chars(r"\p{Lu}"),
        "n_digits": n_chars("0-9"),
        "n_punctuation": n_chars(r"\p{P}"),
    }
    counted = parts.select(
        "doc_id", *alias_columns({k: v.cast("bigint") for k, v in counts.items()})
    )
    n_words = col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    ratios = {name: zeroifnull(try_divide(*terms)) for name, terms in RATIOS.items()}
    return counted.withColumns(ratios | {"base_failed": failed})


def _count_repeated_words(words: Column) -> Column:
    """Sorting hashes finds the few windows that may repeat. Sorting those as text settles it."""

    def window(start: Column) -> Column:
        return F.slice(words, start + 1, REPEAT_WINDOW)

    def hashed(start: Column) -> Column:
        return shiftleft(xxhash64(window(start)), 32) + start

    def spelled(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(concat_ws(" ", window(start)).alias("text"), start.alias("start"))

    def covered(starts: Column) -> Column:
        def new_words(start: Column, place: Column) -> Column:
            return least(start - get(starts, place - 1), lit(REPEAT_WINDOW))

        return total(transform(starts, new_words))

    hashes = transform(index_range(size(words) - REPEAT_WINDOW + 1), hashed)
    suspects = _filter_duplicated_items(hashes, lambda packed: shiftright(packed, 32))
    repeated = _filter_duplicated_items(
        transform(suspects, spelled), lambda item: item["text"]
    )
    return let(sort_array(repeated["start"]), covered)


def _filter_duplicated_items(items: Column, key) -> Column:
    """The items whose key another item has too. Sorting must bring equal keys together."""

    def twins(ordered: Column) -> Column:
        def has_twin(item: Column, place: Column) -> Column:
            before, after = (key(get(ordered, place + step)) for step in (-1, 1))
            return (key(item) == before) | (key(item) == after)

        return F.filter(ordered, has_twin)

    return let(sort_array(items), twins)
