"""Test sequence packing against reference token IDs and sequential best-fit decreasing."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.made_up import (
    BLANK_TEXTS,
    documents,
    sort_rows,
    preserves_colliding_columns,
    random_words,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import records, settings, values
from touchline.llm import jobs, vocabularies
from touchline.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    plan_runs,
)
from touchline.llm.vocabularies import (
    pack_token_ids,
    load_token_encoder,
    get_vocabulary_path,
)

EDGE_CASE_TEXTS = [
    *BLANK_TEXTS,
    "It's 2024: ΟΔΟΣ İstanbul cafe\u0301 \u0301x 😀😀 日本語のテキスト",
    "no\xa0break and\x1cother\x85spaces\u200b \0 we 'll",
    "an <|endoftext|> inside",
    "x" * 5000,
]


def reference_token_ids(
    tokenizer_file: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_vocabulary_path(tokenizer_file))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_sequences_round_trip_document_token_ids(spark, name):
    rng, window = random.Random(1), 100
    texts = [" ".join(random_words(rng, count, 500)) for count in [*range(60), 20_000]]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (0, "same id"),
        (None, "no id"),
        (3, texts[3]),
    ]
    encode = load_token_encoder(spark, get_vocabulary_path(name))
    chunks_df = chunk_documents(
        with_clashing_columns(documents(spark, rows)), encode, 2, window
    )
    packed_df = pack_chunks(chunks_df, window)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 7, window).collect()
    }

    actual, chunks_by_sequence = [], defaultdict(list)
    for chunk in packed_df.orderBy("offset").collect():
        chunk_ids = unpack_token_ids(sequences[chunk.sequence_id].ids)[chunk.offset :][
            : chunk.length
        ]
        actual.append((chunk.doc_id, chunk.start, chunk.doc_tokens, chunk_ids))
        chunks_by_sequence[chunk.sequence_id].append((chunk.doc_id, chunk.length))
    expected = [
        (doc_id, start, len(ids), ids[start : start + window])
        for (doc_id, _), ids in zip(
            rows, reference_token_ids(name, [text for _, text in rows])
        )
        for start in range(0, len(ids), window)
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert chunks_by_sequence == {
        n: list(zip(row.doc_ids, row.lengths)) for n, row in sequences.items()
    }


@pytest.mark.parametrize("length, size", [(1, 1), (3, 12), (8, 8), (9, 12), (12, 12)])
def test_sequence_is_padded_unless_length_is_power_of_two(spark, length, size):
    schema = "sequence_id long, offset long, doc_id long, length long, ids binary"
    packed_df = spark.createDataFrame(
        [(0, 0, None, length, pack_token_ids([5] * length))], schema
    )
    (sequence,) = assemble_sequences(packed_df, 70_000, window=12).collect()
    assert unpack_token_ids(sequence.ids) == [5] * length + [70_000] * (size - length)


def test_placements_match_best_fit_decreasing_regardless_of_partitioning(spark):
    rng = random.Random(2)
    lengths = [rng.choice([7, 7, 64, rng.randint(1, 64)]) for _ in range(1500)]
    rows = [*enumerate(lengths), (None, 5), (None, 5)]
    chunks_df = spark.createDataFrame(rows, "doc_id long, length int").withColumn(
        "offset", lit("x")
    )

    packed_rows = records(pack_chunks(with_clashing_columns(chunks_df), 64, ["doc_id"]))
    placements = sorted(
        (row["sequence_id"], row["offset"], row["length"]) for row in packed_rows
    )
    assert placements == brute_force.best_fit_decreasing(
        [length for _, length in rows], 64
    )
    assert preserves_colliding_columns(packed_rows)

    columns = ["sequence_id", "offset", "doc_id"]
    expected = sorted(tuple(row[name] for name in columns) for row in packed_rows)
    with settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert (
            values(pack_chunks(chunks_df.repartition(3), 64, ["doc_id"]), *columns)
            == expected
        )
    assert values(pack_chunks(chunks_df, 64, ["doc_id"], seed=1), *columns) != expected


@hypothesis_settings(deadline=None, database=None)
@given(
    st.integers(1, 40),
    st.lists(st.tuples(st.integers(0, 99), st.integers(1, 25)), max_size=20),
)
def test_plan_matches_best_fit_decreasing(window, length_counts):
    lengths = [
        raw_length % window + 1
        for raw_length, count in length_counts
        for _ in range(count)
    ]
    placements = [
        (
            run.first_sequence + sequence_index,
            run.first_offset + position * run.length,
            run.length,
        )
        for run in plan_runs(Counter(lengths), window)
        for sequence_index, position in (
            divmod(i, run.per_sequence) for i in range(run.n_pieces)
        )
    ]
    assert sorted(placements) == brute_force.best_fit_decreasing(lengths, window)


def test_plan_stays_small_for_a_trillion_chunks():
    rng = random.Random(3)
    histogram = {
        length: rng.randrange(10**12 // length) + 1 for length in range(1, 4097)
    }
    runs = plan_runs(histogram, 4096)
    assert sum(run.n_pieces for run in runs) == sum(histogram.values()) > 10**12
    assert len(runs) < 2 * 4096 * (2 + math.log2(4096))


@pytest.mark.parametrize("length", [None, 0, 9])
def test_invalid_chunk_length_raises(spark, length):
    chunks_df = spark.createDataFrame([(1, 8), (2, length)], "doc_id long, length int")
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_chunks(chunks_df, 8, ["doc_id"])


@pytest.fixture
def encoder() -> vocabularies._Encoder:
    with open(
        get_vocabulary_path(jobs.PACKING_TOKENIZER_FILE), encoding="utf-8"
    ) as file:
        return vocabularies._Encoder(file.read(), {})


def test_encoder_fast_paths_are_enabled_and_match_reference_ids(encoder):
    assert encoder.ignores_spacing and encoder.plain_word.fullmatch("Größe,")
    rng = random.Random(5)
    alphabets = [
        "aeInrst'",
        "abß.,!1",
        list(map(chr, range(0x600))),
        vocabularies._LETTERS,
    ]
    texts = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 6)))
        + rng.choice(" .)")
        for _ in range(20_000)
    ]
    actual = [
        unpack_token_ids(ids) + [2]
        for ids in encoder.encode(pa.array(texts)).to_pylist()
    ]
    assert actual == reference_token_ids(jobs.PACKING_TOKENIZER_FILE, texts)


def test_words_evicted_from_cache_are_reencoded(encoder, monkeypatch):
    monkeypatch.setattr(vocabularies, "_REMEMBERED_WORDS", 50)
    rng = random.Random(4)
    texts = [" ".join(random_words(rng, 20, 200)) for _ in range(30)]
    actual = [
        unpack_token_ids(encoder.encode(pa.array([text]))[0].as_py()) + [2]
        for text in texts
    ]
    assert actual == reference_token_ids(jobs.PACKING_TOKENIZER_FILE, texts)
    assert 0 < len(encoder.remembered) <= 50


def test_unset_tokenizer_dir_raises(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        get_vocabulary_path("words.json")


def test_stored_documents_are_packed_tightly_with_correct_offsets(spark, data):
    doc_ids, texts = zip(*read_stored_rows(data, "documents", 2))
    expected = [
        (
            doc_id,
            start,
            len(chunk_ids := ids[start:][:4096]),
            zlib.crc32(pack_token_ids(chunk_ids)),
            len(ids),
        )
        for doc_id, ids in zip(
            doc_ids, reference_token_ids(jobs.PACKING_TOKENIZER_FILE, texts)
        )
        for start in range(0, len(ids), 4096)
    ]
    chunks = jobs.list_packed_pieces(spark, data).collect()
    assert sorted(chunk[:5] for chunk in chunks) == sorted(expected)

    sequences = dict(values(jobs.pack_documents(spark, data), "sequence_id", "ids"))
    for chunk in chunks:
        chunk_ids = sequences[chunk.sequence_id][4 * chunk.offset :][: 4 * chunk.length]
        assert zlib.crc32(chunk_ids) == chunk.ids_crc32
    assert len(sequences) <= sum(chunk.length for chunk in chunks) / 4096 + 2
