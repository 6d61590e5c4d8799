"""Pseudonymize personal data with surrogates of the same kind, using only Spark built-ins.

Each surrogate is derived from a keyed hash of its entity and preserves the entity's format, script
and gender. A corpus-wide mapping table guarantees that:

* all mentions of an entity get the same surrogate, across documents and notations;
* different entities get different surrogates;
* no surrogate equals a real value from the corpus. Listed given names are the exception: there are
  too few of them, so they are permuted among themselves instead.

Anyone with the key can test guesses against the output. The key appears in the query plan, so
protect Spark's event logs like the key itself, and the shared scratch directory like the input.
"""

import hmac
from collections.abc import Collection
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    conv,
    initcap,
    isnotnull,
    isnull,
    length,
    lit,
    lpad,
    map_from_arrays,
    map_from_entries,
    map_keys,
    pmod,
    posexplode,
    regexp,
    regexp_count,
    regexp_extract,
    regexp_replace,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from touchline.llm.expressions import let, matches, index_range, total
from touchline.llm.name_words import AMBIGUOUS_GIVEN_NAMES, GIVEN_NAMES
from touchline.llm.names import find_names
from touchline.llm.personal_data import (
    STRUCTURED_PII_PATTERN,
    GIVEN_NAME,
    NAME,
    canonicalize_mention,
    classify_mention,
    build_name_pattern,
)
from touchline.llm.tables import rewrite_texts, row_key, settle
from touchline.llm.vocabularies import load_common_words
from touchline.operators.frames import union_by_name

# Consonants and vowels per script. Letters from other scripts fall back to Latin.
ALPHABETS = {
    "Latin": ("bcdfghjklmnprstvz", "aeiou"),
    "Cyrillic": ("бвгдзклмнпрстфх", "аеиоу"),
    "Greek": ("βγδζθκλμνπρτφχ", "αεηιο"),
}

# Suffixes that mark gender in Slavic and Greek surnames, and in given names in these and many other
# languages. Surrogates preserve them.
GENDERED_ENDINGS = (
    "ov ova ová ska ski ев ева ин ина ов ова ская ский ας άς ης ής ος ός ου ού "
    "a elle ette ie ine o а я α η"
).split()

FORMAT_PRESERVING_ATTEMPTS = 6

# IPv6 digits to randomize. Zeros are preserved so that abbreviated notations stay equivalent.
_IPV6_DIGITS = "[1-9a-fA-F]"


def replace_personal_data(
    docs: DataFrame,
    key: str,
    common_words: Collection[str] | None = None,
    format_preserving_attempts: int = FORMAT_PRESERVING_ATTEMPTS,
) -> DataFrame:
    """Replace personal data in ``text`` with surrogates and add the mention count, ``n_replaced``.

    See ``personal_data`` and ``find_names`` for detection, and ``build_surrogate_table`` for
    surrogate generation. ``common_words`` defaults to ``load_common_words()``. The result is
    deterministic for a given key and corpus.

    Null texts and texts without personal data are unchanged, and texts are never truncated. Rows
    with null or duplicate ids and duplicate rows are all retained. An existing ``n_replaced``
    column is overwritten and all other columns are preserved. Empty input produces an empty result.
    """
    names_df = find_names(
        docs, load_common_words() if common_words is None else common_words
    )
    structured_mentions = posexplode(matches("text", STRUCTURED_PII_PATTERN)).alias(
        "place", "mention"
    )
    mentions_df = union_by_name(
        docs.select(row_key(), structured_mentions), names_df.toDF("row", "mention")
    )
    mentions_df = mentions_df.withColumn("kind", classify_mention(col("mention")))
    canonical_value = canonicalize_mention(col("kind"), col("mention"))
    mentions_df = settle(mentions_df.withColumn("value", canonical_value), "mentions")

    surrogates_df = build_surrogate_table(
        mentions_df.select("kind", "value"), key, format_preserving_attempts
    )
    is_name = isnull("place")
    ordered_replacements = sort_array(
        collect_set(when(~is_name, struct("place", "new")))
    )["new"]
    name_map = map_from_entries(collect_list(when(is_name, struct("mention", "new"))))
    edits_df = (
        mentions_df.join(surrogates_df, ["kind", "value"])
        .withColumn("new", _format_like_mention())
        .groupBy("row")
        .agg(ordered_replacements.alias("others"), name_map.alias("names"))
        .withColumn(
            "pattern", when(size("names") > 0, build_name_pattern(map_keys("names")))
        )
    )
    pattern = col("pattern")

    def replace_names(text: Column) -> Column:
        replacements = transform(
            matches(text, pattern), lambda word: col("names")[word]
        )
        return when(pattern.isNull(), text).otherwise(
            _interleave(split(text, pattern), replacements)
        )

    def replace_mentions(text: Column) -> Column:
        return _interleave(
            transform(split(text, STRUCTURED_PII_PATTERN), replace_names), col("others")
        )

    masked_text = regexp_replace("document.text", STRUCTURED_PII_PATTERN, " ")
    n_names = when(pattern.isNotNull(), regexp_count(masked_text, pattern))
    n_replaced = zeroifnull(array_size("others")) + zeroifnull(n_names)
    return rewrite_texts(docs, edits_df, replace_mentions, n_replaced=n_replaced)


def build_surrogate_table(
    entities: DataFrame,
    key: str,
    format_preserving_attempts: int = FORMAT_PRESERVING_ATTEMPTS,
) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``kind`` and canonical ``value``.

    On a collision, the smallest value gets the surrogate and the others retry. A format may have
    too few possible values, so after ``format_preserving_attempts`` failures each retry adds one
    character: uniqueness takes priority over preserving length.
    """
    distinct_df = settle(entities.select("kind", "value").distinct(), "entities")
    is_given_name = col("kind") == GIVEN_NAME
    surrogates_df = distinct_df.filter(is_given_name).withColumn(
        "surrogate", _build_given_name_map(key)[col("value")]
    )
    pending_df = distinct_df.filter(~is_given_name)
    for attempt in count():
        if pending_df.isEmpty():
            return surrogates_df
        # Reserve real values and already assigned surrogates by adding them with a null owner.
        reserved_df = distinct_df.union(
            surrogates_df.select("kind", "surrogate")
        ).withColumn("by", lit(None))
        candidate = _generate_surrogate(
            key, attempt, extra=max(attempt + 1 - format_preserving_attempts, 0)
        )
        candidates_df = pending_df.select("kind", candidate.alias("surrogate"), "value")
        resolved_df = (
            candidates_df.union(reserved_df)
            .groupBy("kind", "surrogate")
            .agg(
                F.min("value").alias("value"),
                bool_and(isnotnull("value")).alias("is_free"),
            )
        )
        assigned_df = settle(
            resolved_df.filter("is_free").drop("is_free"), "surrogates"
        )
        surrogates_df = surrogates_df.unionByName(assigned_df)
        pending_df = settle(
            pending_df.join(assigned_df, ["kind", "value"], "left_anti"), "pending"
        )


def _interleave(segments: Column, replacements: Column) -> Column:
    return concat_ws(
        "",
        zip_with(
            segments, replacements, lambda left, right: concat_ws("", left, right)
        ),
    )


def _build_given_name_map(key: str) -> Column:
    """Map each given name to the next one of the same script and gender, in cyclic HMAC order."""
    names, successors = [], []
    for name_group in [*GIVEN_NAMES.values(), *AMBIGUOUS_GIVEN_NAMES.values()]:
        shuffled = sorted(
            name_group.split(),
            key=lambda n: hmac.digest(key.encode(), n.encode(), "sha256"),
        )
        names += shuffled
        successors += shuffled[1:] + shuffled[:1]
    return map_from_arrays(lit(names), lit(successors))


def _generate_surrogate(key: str, attempt: int, extra: int) -> Column:
    """Generate a candidate surrogate in canonical form from the ``kind`` and ``value`` columns."""
    kind, value = col("kind"), col("value")

    def derive_seed(*parts: Column | int) -> Column:
        inner_hash = sha2(concat_ws("\0", lit(key), kind, *map(lit, parts)), 256)
        return sha2(concat(lit(key), inner_hash), 256)

    def randomize(
        template: Column, pad_char: str, seed_source: Column = value
    ) -> Column:
        return _randomize_characters(
            concat(template, lit(pad_char * extra)), derive_seed(seed_source, attempt)
        )

    # Seed domains and stems separately, so emails keep a shared domain and family surnames stay alike.
    user, domain, suffix = (
        regexp_extract(value, r"^(.*)(@.*)(\..*)$", n) for n in (1, 2, 3)
    )
    ending_pattern = f"^(.{{2,}}?)({'|'.join(GENDERED_ENDINGS)})?$"
    stem, ending = (regexp_extract(value, ending_pattern, n) for n in (1, 2))
    network = F.left(value, lit(1))
    account = substring(value, 2, length(value) - 2)
    surrogate_by_kind = {
        "email": concat(
            randomize(user, "a"),
            _randomize_characters(domain, derive_seed(domain)),
            suffix,
        ),
        NAME: initcap(concat(randomize(stem, "a", stem), ending)),
        "ip": concat(
            _generate_ipv4(value, derive_seed(value, attempt)), randomize(lit(""), "0")
        ),
        "ipv6": _generate_ipv6(
            concat(value, lit("1" * extra)), derive_seed(value, attempt)
        ),
        "card": let(concat(network, randomize(account, "0")), _append_luhn_digit),
        "iban": _build_iban(
            F.left(value, lit(2)), randomize(substr(value, lit(5)), "0")
        ),
    }
    branches = (
        when(kind == name, surrogate) for name, surrogate in surrogate_by_kind.items()
    )
    return coalesce(*branches, randomize(value, "0"))


def _split_characters(text: Column) -> Column:
    return matches(text, "(?s).")


def _randomize_characters(template: Column, seed: Column) -> Column:
    """Randomize only digits and letters, alternating consonants and vowels of the same script."""
    alphabets_by_pattern = {
        rf"\p{{Is{script}}}": alphabets for script, alphabets in ALPHABETS.items()
    }
    alphabets_by_pattern[r"\p{L}"] = ALPHABETS["Latin"]

    def randomize(bound_seed: Column) -> Column:
        def replace_character(character: Column, idx: Column) -> Column:
            pool = when(character.rlike(r"\p{N}"), "0123456789")
            for pattern, alphabets in alphabets_by_pattern.items():
                pool = pool.when(
                    character.rlike(pattern), lit(list(alphabets))[idx % 2]
                )
            hash_value = xxhash64(bound_seed, idx)
            return let(
                pool.otherwise(character),
                lambda chars: substring(
                    chars, pmod(hash_value, length(chars)).cast("int") + 1, 1
                ),
            )

        return concat_ws("", transform(_split_characters(template), replace_character))

    return let(seed, randomize)


def _generate_ipv4(value: Column, seed: Column) -> Column:
    """Generate an IPv4 address with the same number of digits per octet as the original."""

    def generate_octet(octet: Column, idx: Column) -> Column:
        min_value, n_choices = (
            lit(lookup)[length(octet) - 1] for lookup in ([1, 10, 100], [9, 90, 155])
        )
        return (min_value + pmod(xxhash64(seed, idx), n_choices)).cast("string")

    return concat_ws(".", transform(split(value, r"\."), generate_octet))


def _generate_ipv6(value: Column, seed: Column) -> Column:
    def replace_character(character: Column, idx: Column) -> Column:
        pool = when(character.rlike("[a-f]"), "abcdef").otherwise("123456789")
        position = pmod(xxhash64(seed, idx), length(pool)).cast("int") + 1
        replacement = when(character.rlike(_IPV6_DIGITS), substring(pool, position, 1))
        return replacement.otherwise(character)

    return concat_ws("", transform(_split_characters(value), replace_character))


def _append_luhn_digit(digits: Column) -> Column:
    def compute_luhn_term(digit: Column, idx: Column) -> Column:
        weighted = digit.cast("int") * (2 - idx % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    check_digit = pmod(
        -total(transform(_split_characters(reverse(digits)), compute_luhn_term)), 10
    )
    return concat(digits, check_digit.cast("string"))


def _build_iban(country: Column, account: Column) -> Column:
    def update_mod97(acc: Column, character: Column) -> Column:
        return concat(acc.cast("string"), conv(character, 36, 10)).cast("int") % 97

    remainder = aggregate(
        _split_characters(concat(account, country, lit("00"))), lit(0), update_mod97
    )
    return upper(
        concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)
    )


def _format_like_mention() -> Column:
    """Format ``surrogate`` with the casing, separators and country code of its ``mention``."""
    kind = col("kind")
    mention = col("mention")
    surrogate = col("surrogate")

    char_pattern = when(kind == "ipv6", _IPV6_DIGITS).otherwise(r"\p{Alnum}")
    surrogate_chars = concat_ws("", matches(surrogate, char_pattern))
    n_value_chars = regexp_count("value", char_pattern)

    def replace_character_at(idx: Column) -> Column:
        character = substring(mention, idx + 1, 1)
        position = n_value_chars - regexp_count(substr(mention, idx + 2), char_pattern)
        is_replaced = regexp(character, char_pattern) & (position > 0)
        replacement = match_case(substring(surrogate_chars, position, 1), idx)
        return when(is_replaced, replacement).otherwise(character)

    def match_case(character: Column, idx: Column) -> Column:
        is_upper = substring(mention, idx + 1, 1).rlike(r"\p{Lu}")
        return when(is_upper, upper(character)).otherwise(character)

    formatted_chars = transform(index_range(length(mention)), replace_character_at)
    return (
        when(
            kind.isin(GIVEN_NAME, NAME) & (mention == upper(mention)), upper(surrogate)
        )
        .when(kind.isin(GIVEN_NAME, NAME, "ip"), surrogate)
        .when(
            kind == "email",
            concat_ws("", transform(_split_characters(surrogate), match_case)),
        )
        .otherwise(
            concat_ws("", formatted_chars, substr(surrogate_chars, n_value_chars + 1))
        )
    )
