"""Tests for replacing PII with surrogates. All names, addresses and numbers here are synthetic."""

import ipaddress
import random
import re
from collections import Counter
from string import ascii_lowercase, digits

import pytest
from pyspark.sql.functions import lit

from tests.llm import brute_force
from tests.llm.made_up import (
    BLANK_TEXTS,
    documents,
    preserves_colliding_columns,
    read_stored_rows,
    with_clashing_columns,
)
from tests.llm.written_names import ANNOTATED_SENTENCES, marked_words, plain
from tests.support import records, values
from touchline.llm.jobs import pseudonymise_documents
from touchline.llm.name_words import GIVEN_NAMES, WORD_CLASSES
from touchline.llm.surrogates import replace_personal_data, build_surrogate_table

PII_TEXTS = {
    "email": "Jo.Doe7@mail.example.com|jo.doe7@mail.example.com|boss@mail.example.com"
    "|иван@почта.рф",
    "phone": "+1 (212) 555-0142|212-555-0142|+12125550142|+44 20 7946 0958|212 555 0142"
    "|020 7946 0958",
    "card": "4111 1111 1111 1111|4111111111111111|5500-0000-0000-0005|0123456789012345",
    "ip": "192.0.2.17|192.0.2.17|8.8.8.8",
    "ipv6": "2001:db8::8a2e:370:7334|2001:0DB8:0000:0000:0000:8A2E:0370:7334|fe80::1",
    "ssn": "078-05-1120",
    "iban": "DE89 3704 0044 0532 0130 00|GB82WEST12345698765432",
    "names": "Anna Schmidt|Ms. Schmidt|Schmidt|Anna|John Miller"
    "|Ольга Петрова|Иван Петров|Νίκος Παππάς",
    "elsewhere": "Write to jo.doe7@mail.example.com, said Dr Schmidt.",
    "title only": "Ask Herr Schmidt",
    "cited": "Miller, J.|JOHN MILLER",
    "alone": "Miller wrote it.",
    "long": "plain words " * 200_000 + "192.0.2.17",
}
PII_FREE_TEXTS = [
    "Nobody wrote version 1.2.3.4.5 on 2024-01-15 at 10:30, for $1,234,567 @ 999.1.1.1.",
    "Call Face::add at 10:30:15 on aa:bb:cc:dd:ee:01, for 100 200 3000 times in xs[100::2].",
    *BLANK_TEXTS,
]


def shape(text: str) -> str:
    return "".join(
        "0" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    )


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


@pytest.fixture(scope="module")
def rows(spark) -> list[dict]:
    pii_rows = [(1, text, None, source) for source, text in PII_TEXTS.items()]
    docs_df = documents(
        spark, [*pii_rows, *pii_rows[:2], *((None, text) for text in PII_FREE_TEXTS)]
    )
    docs_df = with_clashing_columns(docs_df).withColumn("n_replaced", lit("own"))
    return records(replace_personal_data(docs_df, "a key"))


@pytest.fixture(scope="module")
def replaced(rows) -> dict[str, list[str]]:
    return {row["source"]: row["text"].split("|") for row in rows if row["source"]}


@pytest.mark.parametrize(
    "kind", ["email", "phone", "card", "ip", "ipv6", "ssn", "iban"]
)
def test_replaces_every_mention_and_preserves_format(replaced, kind):
    for original, surrogate in zip(
        PII_TEXTS[kind].split("|"), replaced[kind], strict=True
    ):
        assert surrogate.lower() != original.lower()
        assert shape(surrogate) == shape(original)


def test_surrogates_are_consistent_across_formats_and_documents(replaced):
    email, phone, card, ip = (
        replaced[kind] for kind in ("email", "phone", "card", "ip")
    )
    assert email[0].lower() == email[1]
    assert (
        email[1].partition("@")[2] == email[2].partition("@")[2] != "mail.example.com"
    )
    assert (
        extract_digits(phone[0])
        == "1" + extract_digits(phone[1])
        == extract_digits(phone[2])
    )
    assert phone[3] == "+44 " + phone[5][1:]
    assert phone[4] == phone[1].replace("-", " ")
    compressed_ipv6, expanded_ipv6, other_ipv6 = map(
        ipaddress.IPv6Address, replaced["ipv6"]
    )
    assert (
        other_ipv6
        != compressed_ipv6
        == expanded_ipv6
        != ipaddress.IPv6Address(PII_TEXTS["ipv6"].split("|")[0])
    )
    full_name = replaced["names"][4]
    assert replaced["cited"] == [f"{full_name.split()[1]}, J.", full_name.upper()]
    assert replaced["alone"] == [f"{full_name.split()[1]} wrote it."]
    assert extract_digits(card[0]) == card[1]
    assert ip[0] == ip[1]
    assert replaced["title only"] == [f"Ask Herr {replaced['names'][2]}"]
    assert replaced["long"] == ["plain words " * 200_000 + ip[0]]
    assert replaced["elsewhere"] == [
        f"Write to {email[1]}, said Dr {replaced['names'][2]}."
    ]


def test_surrogates_pass_checksum_and_format_validation(replaced):
    for card in replaced["card"]:
        luhn_terms = (
            int(digit) * (1 + position % 2)
            for position, digit in enumerate(extract_digits(card)[::-1])
        )
        assert sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    for iban in replaced["iban"]:
        assert (
            int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4] if c != " ")) % 97
            == 1
        )
    assert all(map(ipaddress.IPv4Address, replaced["ip"]))
    assert re.fullmatch(r"[а-я]+@[а-я]+\.рф", replaced["email"][3])


def test_name_surrogates_preserve_gender_script_and_shared_surnames(replaced):
    (
        latin_female,
        titled_name,
        surname,
        given_name,
        latin_male,
        cyrillic_female,
        cyrillic_male,
        greek_male,
    ) = map(str.split, replaced["names"])
    assert (titled_name, surname, given_name) == (
        ["Ms.", latin_female[1]],
        latin_female[1:],
        latin_female[:1],
    )
    categories = [
        ("Latin", "female"),
        ("Latin", "male"),
        ("Cyrillic", "female"),
        ("Cyrillic", "male"),
    ]
    for name, category in zip(
        [latin_female, latin_male, cyrillic_female, cyrillic_male, greek_male],
        [*categories, ("Greek", "male")],
    ):
        assert name[0] in GIVEN_NAMES[category].split()
    assert re.fullmatch("[А-Я][а-я]{3}ов", cyrillic_male[1])
    assert cyrillic_female[1] == cyrillic_male[1] + "а"
    assert re.fullmatch("[Α-Ω][α-ω]{3}άς", greek_male[1])
    for original, surrogate in zip(
        re.split("[ |]", PII_TEXTS["names"]), " ".join(replaced["names"]).split()
    ):
        assert original != surrogate or original == "Ms."


def test_preserves_pii_free_texts_other_columns_and_duplicate_rows(rows):
    pii_free_rows = [
        (row["text"], row["n_replaced"]) for row in rows if not row["source"]
    ]
    assert sorted(pii_free_rows, key=repr) == sorted(
        ((text, 0) for text in PII_FREE_TEXTS), key=repr
    )
    first, second = (row for row in rows if row["source"] == "email")
    assert first == second
    assert (first["n_replaced"], first["n_chars"]) == (4, len(first["text"]))
    assert preserves_colliding_columns(rows)


def test_surrogates_are_deterministic_per_key(spark, replaced):
    docs_df = documents(spark, [(7, PII_TEXTS["card"])])
    same_key_text, other_key_text = (
        replace_personal_data(docs_df, key).first().text for key in ("a key", "another")
    )
    assert same_key_text.split("|") == replaced["card"]
    assert not set(other_key_text.split("|")) & set(replaced["card"])


def test_surrogates_stay_unique_and_disjoint_from_originals_when_format_is_exhausted(
    spark,
):
    names = [
        first.upper() + second
        for first in ascii_lowercase[:8]
        for second in ascii_lowercase
    ]
    entities = [("name", name) for name in names] + [
        ("phone", digit) for digit in digits[:6]
    ]
    surrogates_df = build_surrogate_table(
        spark.createDataFrame(entities * 2, "kind string, value string"), "k"
    )
    actual = values(surrogates_df, "kind", "value", "surrogate")
    surrogates = {(kind, surrogate) for kind, _, surrogate in actual}
    assert [row[:2] for row in actual] == sorted(entities)
    assert len(surrogates - set(entities)) == len(entities)


def test_numeric_surrogates_match_sequential_reference(spark):
    rng = random.Random(1)
    numbers = {f"{rng.randrange(10**9):09}" for _ in range(50)}
    expected = brute_force.generate_digit_surrogates(numbers, "ssn", "k", 6)
    ssns_per_doc = [rng.choices(sorted(numbers), k=n % 5) for n in range(100)]

    def format_ssns(ssns: list[str]) -> str:
        return " and ".join(
            f"{number[:3]}-{number[3:5]}-{number[5:]}" for number in ssns
        )

    result_df = replace_personal_data(
        documents(spark, enumerate(map(format_ssns, ssns_per_doc))), "k"
    )
    assert values(result_df, "doc_id", "text") == [
        (doc_id, format_ssns([expected[number] for number in ssns]))
        for doc_id, ssns in enumerate(ssns_per_doc)
    ]


@pytest.mark.parametrize("draws_in_format, lengths", [(1, {2, 3}), (50, {2})])
def test_collision_resolution_matches_sequential_reference(
    spark, draws_in_format, lengths
):
    numbers = {str(number) for number in range(10, 35)}
    entities_df = spark.createDataFrame(
        [("ssn", n) for n in numbers], "kind string, value string"
    )
    actual = dict(
        values(
            build_surrogate_table(entities_df, "k", draws_in_format),
            "value",
            "surrogate",
        )
    )
    assert actual == brute_force.generate_digit_surrogates(
        numbers, "ssn", "k", draws_in_format
    )
    assert set(map(len, actual.values())) == lengths


def test_name_detection_precision_and_recall_on_annotated_sentences(spark):
    docs_df = documents(spark, enumerate(map(plain, ANNOTATED_SENTENCES)))
    actual = values(replace_personal_data(docs_df, "k"), "doc_id", "text")
    confusion_matrix, replacements = Counter(), set()
    for sentence, (_, text) in zip(ANNOTATED_SENTENCES, actual):
        for (old_word, is_name), (new_word, _) in zip(
            *map(marked_words, (sentence, text)), strict=True
        ):
            confusion_matrix[is_name, old_word != new_word] += 1
            replacements.update(
                [(old_word.lower(), new_word.lower())] * (old_word != new_word)
            )
    true_positives = confusion_matrix[True, True]
    assert true_positives >= 0.9 * (
        true_positives
        + max(confusion_matrix[True, False], confusion_matrix[False, True])
    )
    assert [len(set(words)) for words in zip(*replacements)] == [len(replacements)] * 2
    names = {
        word.lower()
        for line in ANNOTATED_SENTENCES
        for word, is_name in marked_words(line)
        if is_name
    }
    oov_names = names - set(" ".join(WORD_CLASSES.values()).lower().split())
    assert len(oov_names & set(dict(replacements))) >= 0.9 * len(oov_names) > 60
    assert not {"we", "please", "customer", "license"} & set(dict(replacements))


def test_corpus_statistics_distinguish_names_from_common_words(spark):
    texts = [
        "Zelvo Marrik came.",
        "Grumble Thistle came.",
        "Tolva Brenn came.",
        "So did Marrik.",
    ]
    texts += [
        "a grumble and a thistle",
        "mail zelvo.marrik@post.example",
        *["Fly to Brenn."] * 20,
    ]
    texts += [
        "Oska Velm won.",
        "Dr Oska Velm won.",
        "We live in Oska Velm.",
        "rain in Oska Velm",
    ]
    texts += ["Mike is on.", "a mike", "that mike"]
    actual = values(replace_personal_data(documents(spark, enumerate(texts)), "k", []))
    assert [row[-1] for row in actual] == [
        2,
        0,
        2,
        1,
        0,
        1,
        *[0] * 20,
        0,
        2,
        0,
        0,
        0,
        0,
        0,
    ]


def test_empty_input_returns_empty_output(spark):
    assert replace_personal_data(documents(spark, []), "k").collect() == []


def test_job_replaces_only_pii(spark, data):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d+(?:\.\d+){3}|\d{16}|\+1 \(\d{3}\) \d{3}-\d{4}"
    )
    actual = dict(values(pseudonymise_documents(spark, data), "doc_id", "text"))
    replacements = set()
    for doc_id, text in read_stored_rows(data, "documents", 2):
        assert pii_pattern.split(text) == pii_pattern.split(actual[doc_id])
        replacements.update(
            zip(
                *(
                    pii_pattern.findall(doc_text.lower())
                    for doc_text in (text, actual[doc_id])
                )
            )
        )
    originals, surrogates = map(set, zip(*replacements))
    assert len(originals) == len(surrogates) == len(replacements) > 10
    assert not originals & surrogates
