"""Detect person names using context rules and corpus word statistics.

Each run of capitalised words is encoded as a tag sequence with one letter per word class. Regexes
over that sequence identify names, such as two adjacent out-of-vocabulary (OOV) words, or one after
a title or before an initial. A word is ordinary if it is in a word list or often appears in
lowercase in the corpus; otherwise it is OOV. An OOV word that is often part of a name also counts
as a name on its own. One that often follows "in" or "the" needs stronger evidence than an adjacent
OOV word.

Only built-in functions, joins and aggregations are used, so the word tables can be of any size.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    exists,
    explode,
    get,
    initcap,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    upper,
    when,
)

from touchline.llm.expressions import let, matches
from touchline.llm.name_words import (
    NAME_TRIGGER_PHRASES,
    SURNAME_PARTICLES,
    PERSON_CONTEXT_WORDS,
    LOCATION_CUE_WORDS,
    WORD_CLASSES,
)
from touchline.llm.tables import row_key, settle

# Tags in addition to ``WORD_CLASSES``: N = OOV word, O = ordinary word, o = ordinary word short
# enough to be a syllable of a name, I = initial, i = initial that could be a one-letter word,
# v = particle or hyphen, V = person context word or possessive, p = location cue, w = any other
# lowercase word.
_SKIPPABLE_TAGS = "[Iiv]{0,3}"

# Each pattern matches individual tags: those of locations and other non-person entities, names with
# an explicit cue, and names inferred only from adjacent words, respectively.
_LOCATION_PATTERN = "(?<=P[NAF]{0,4})[NAF]|(?<=p[Nv]{0,4})N(?![Nv]*[GV])|(?<![GTR][NAF]{0,4})[NAF](?=[NAF]*P)"
_DEFINITE_NAME_PATTERN = "|".join(
    [
        f"(?<=T{_SKIPPABLE_TAGS})[NAFMOo]|(?<=R{_SKIPPABLE_TAGS})[NAF]|(?<=[TR][NA]{_SKIPPABLE_TAGS})[NF]",
        f"(?<=G{_SKIPPABLE_TAGS})[NAF]|(?<=G)(?<!RG)[Oo](?![OoNP])",
        "(?<=I|[wi]i)[NF]|(?<=i)[NF](?=V)|[NF](?=,[Ii])",
    ]
)
_LIKELY_NAME_PATTERN = "|".join(
    [
        f"[NA](?={_SKIPPABLE_TAGS}[GNF])|(?<=[NAM]{_SKIPPABLE_TAGS})[NF]|N(?=A)|(?<=N)A",
        "[NA](?=OV|o(?![OoN]))|(?<=[NA])(?:O(?=V)|o(?![OoN]))",
        "(?<=w)[Mo](?=N)|(?<=wo)N|M(?=[NF]V)",
    ]
)

_WORD_START = r"(?<![\p{L}\p{N}])"
_CAPITALISED_WORD = r"\p{Lu}\p{L}{1,40}+(?![\p{L}\p{N}])"
_INITIAL = r"\p{Lu}\."
_TOKEN = (
    rf"(?:(?i:Dr|Mrs?|Ms|Prof|Sra?|St)\.|{_INITIAL}|(?:[OD]['’])?{_CAPITALISED_WORD})"
)
_NEXT_TOKEN = rf"(?: (?:(?:{'|'.join(SURNAME_PARTICLES)})[ -]){{0,2}}|-|(?<=\.)){_TOKEN}|, {_INITIAL}"
_PHRASE = (
    rf"{_WORD_START}(?:(?:{'|'.join(NAME_TRIGGER_PHRASES)}) {_TOKEN}"
    rf"|(?:\p{{Ll}}++,? )?+(?=\p{{Lu}}){_TOKEN}(?:{_NEXT_TOKEN}))(?:{_NEXT_TOKEN}){{0,10}}+"
    rf"(?:['’]s\b|,? (?:{'|'.join(PERSON_CONTEXT_WORDS)})\b)?"
)
_PHRASE_WORD = (
    rf"^name is|U\.[SKN]\.|['’]s$|[OD]['’]|{_INITIAL}|\p{{L}}+|-|,(?= {_INITIAL})"
)
_STANDALONE_LOWERCASE_WORD = r"""(?<![^\s("])\p{Ll}{2,40}+(?![\p{L}\p{N}@_]|\.\w)"""


def find_names(
    docs_df: DataFrame,
    ordinary_words: Collection[str],
    min_lowercase_ratio: float = 0.25,
    min_name_ratio: float = 0.1,
    max_location_ratio: float = 0.2,
) -> DataFrame:
    """Return distinct pairs of document ``row`` key and name ``word``, in its original casing.

    A word is ordinary if it is in the lowercase ``ordinary_words``, or if at least
    ``min_lowercase_ratio`` of its uses are lowercase. Any other word is treated as a name across
    the corpus if it is part of a name in at least ``min_name_ratio`` of the documents that
    capitalise it. A word that denotes a location or other non-person entity in more than
    ``max_location_ratio`` of those documents, and in at least two, needs an explicit cue to count
    as a name. All counts are document frequencies.
    """
    extracted_df = docs_df.select(
        row_key(),
        array_distinct(matches("text", _PHRASE)).alias("phrases"),
        array_distinct(
            matches("text", rf"(?=\p{{Lu}}){_WORD_START}{_CAPITALISED_WORD}")
        ).alias("words"),
    )
    extracted_df = settle(extracted_df, "capitalised")
    phrases_df = extracted_df.select("row", explode("phrases").alias("phrase"))
    words_df = extracted_df.select("row", explode("words").alias("word"))
    words_df = words_df.withColumn("name", normalize_name("word"))

    tokens_df = (
        phrases_df.select("phrase")
        .distinct()
        .withColumn("tokens", _tokenize_phrase(col("phrase")))
    )
    tokens_df = settle(tokens_df.select("phrase", inline("tokens")), "phrase-words")
    seed_names_df = _build_word_table(docs_df, WORD_CLASSES["G"].split())
    candidates_df = tokens_df.select("name").union(seed_names_df).distinct()
    usage_df = _compute_word_usage(
        docs_df, words_df, candidates_df, ordinary_words, min_lowercase_ratio
    )

    mentions_df = phrases_df.join(
        _classify_name_tokens(tokens_df, usage_df), "phrase"
    ).drop("phrase")
    mentions_df = settle(mentions_df.distinct(), "readings")
    label = col("sign")
    counts_df = mentions_df.groupBy("name").agg(
        count_if(label == "placed").alias("n_placed"),
        count_if(label != "placed").alias("n_named"),
    )
    counts_df = settle(counts_df.join(usage_df, "name"), "name-counts")
    n_docs = col("n_capitalised")
    n_location = col("n_placed")
    is_location = (n_location > 1) & (n_location > max_location_ratio * n_docs)
    is_global_name = (
        (col("n_named") >= min_name_ratio * n_docs) & ~col("is_ordinary") & ~is_location
    )

    local_names_df = mentions_df.join(counts_df, "name").filter(
        (label == "clear") | (label == "likely") & ~is_location
    )
    given_names_df = (
        usage_df.filter("not is_mostly_lower")
        .join(seed_names_df, "name")
        .select("name")
    )
    global_names_df = settle(
        counts_df.filter(is_global_name).select("name").union(given_names_df), "names"
    )
    local_matches_df = words_df.join(counts_df, "name", "left_semi").join(
        local_names_df, ["row", "name"], "left_semi"
    )
    matches_df = words_df.join(global_names_df, "name", "left_semi").unionByName(
        local_matches_df
    )
    return matches_df.select("row", "word").distinct()


def normalize_name(word: Column | str) -> Column:
    """Convert a word to title case for case-insensitive matching."""
    return initcap(lower(word))


def _build_word_table(df: DataFrame, words: Collection[str]) -> DataFrame:
    word_col = explode(split(lit(" ".join(words)), " ")).alias("word")
    words_df = df.sparkSession.range(1, numPartitions=1).select(word_col)
    return words_df.select(normalize_name("word").alias("name"))


def _compute_word_usage(
    docs_df: DataFrame,
    capitalised_df: DataFrame,
    candidates_df: DataFrame,
    ordinary_words: Collection[str],
    min_lowercase_ratio: float,
) -> DataFrame:
    """Compute ``n_capitalised``, ``is_ordinary`` and ``is_mostly_lower`` per candidate ``name``."""
    lowercase_word = explode(
        array_distinct(matches("text", _STANDALONE_LOWERCASE_WORD))
    ).alias("word")
    lowercase_counts_df = (
        docs_df.select(lowercase_word).groupBy("word").agg(count("*").alias("n_lower"))
    )
    capitalised_counts_df = capitalised_df.groupBy("name").agg(
        count("*").alias("n_capitalised")
    )
    vocabulary = [*ordinary_words, *(WORD_CLASSES[tag] for tag in "AFM")]
    vocabulary_df = (
        _build_word_table(docs_df, vocabulary)
        .distinct()
        .withColumn("is_known", lit(True))
    )
    counts_df = candidates_df.withColumn("word", lower("name")).join(
        lowercase_counts_df, "word", "left"
    )
    counts_df = (
        counts_df.join(capitalised_counts_df, "name", "left")
        .join(vocabulary_df, "name", "left")
        .fillna(0)
    )
    is_often_lower = col("n_lower") >= min_lowercase_ratio * (
        col("n_lower") + col("n_capitalised")
    )
    is_ordinary = (isnotnull("is_known") | is_often_lower).alias("is_ordinary")
    is_mostly_lower = (col("n_lower") > col("n_capitalised")).alias("is_mostly_lower")
    return settle(
        counts_df.select("name", "n_capitalised", is_ordinary, is_mostly_lower), "usage"
    )


def _tokenize_phrase(phrase: Column) -> Column:
    """Split a phrase into tokens with a position (``place``), ``name`` and tag (``letter``).

    The tag is null when it depends on corpus statistics.
    """

    def build_tokens(words: Column) -> Column:
        def build_token(word: Column, position: Column) -> Column:
            neighbours = array_compact(
                array(get(words, position - 1), get(words, position + 1))
            )
            name = normalize_name(word).alias("name")
            return struct(
                position.alias("place"),
                name,
                _tag_word(word, neighbours).alias("letter"),
            )

        return transform(words, build_token)

    return let(matches(phrase, _PHRASE_WORD), build_tokens)


def _tag_word(word: Column, neighbours: Column) -> Column:
    tag = (
        when(word == ",", ",")
        .when(word.isin(NAME_TRIGGER_PHRASES), "R")
        .when(word.isin(*SURNAME_PARTICLES, "-") | word.rlike("^[OD]['’]"), "v")
        .when(word.isin(*PERSON_CONTEXT_WORDS, "'s", "’s"), "V")
        .when(word.isin(*LOCATION_CUE_WORDS, "The"), "p")
        .when(word.rlike(r"^\p{Ll}"), "w")
        .when(word.rlike(r"^[\p{IsLatin}&&[^B-DF-HJ-NP-TV-XZ]]\.$"), "i")
        .when(word.rlike(f"^{_INITIAL}$"), "I")
        .when(word.endswith("."), "P")
    )
    for class_tag, words in WORD_CLASSES.items():
        tag = tag.when(normalize_name(word).isin(words.split()), class_tag)

    # An all-caps word is an abbreviation unless it is long or next to a name-like all-caps word.
    all_caps_names = "|".join(
        " ".join(WORD_CLASSES[class_tag] for class_tag in "GAT").upper().split()
    )
    name_like_pattern = rf"^(?:\p{{Lu}}{{5,}}|{all_caps_names})$"
    has_name_context = exists(
        array_append(neighbours, word), lambda token: token.rlike(name_like_pattern)
    )
    is_abbreviation = (word == upper(word)) & (
        ~has_name_context | word.rlike("^.[A-Z&&[^AEIOUY]]*$")
    )
    return tag.when(array_contains(neighbours, word), "S").when(is_abbreviation, "O")


def _classify_name_tokens(tokens_df: DataFrame, usage_df: DataFrame) -> DataFrame:
    """Label each ``name`` in a ``phrase`` with a ``sign``: placed (location), clear or likely."""
    ordinary_tag = when(length("name") > 3, "O").otherwise("o")
    usage_tag = when(col("is_ordinary"), ordinary_tag).otherwise("N")
    is_ambiguous = (col("letter") == "G") & col("is_mostly_lower")
    tag = (
        when(is_ambiguous, "A").otherwise(coalesce("letter", usage_tag)).alias("letter")
    )
    sorted_tokens = sort_array(collect_list(struct("place", "name", tag))).alias(
        "tokens"
    )
    phrases_df = tokens_df.join(usage_df, "name").groupBy("phrase").agg(sorted_tokens)

    tag_sequence = regexp_replace(
        concat_ws("", "tokens.letter"), _LOCATION_PATTERN, "#"
    )
    masks = {
        "placed": translate(tag_sequence, "#", "*"),
        "clear": regexp_replace(tag_sequence, _DEFINITE_NAME_PATTERN, "*"),
        "likely": regexp_replace(tag_sequence, _LIKELY_NAME_PATTERN, "*"),
    }
    words_df = phrases_df.withColumns(masks).select("phrase", *masks, inline("tokens"))
    labels = (
        when(substring(label, col("place") + 1, 1) == "*", label) for label in masks
    )
    labelled_df = words_df.select("phrase", "name", coalesce(*labels).alias("sign"))
    return settle(labelled_df.filter("sign is not null"), "signs")
