"""Locate public tokenizer files, load their vocabularies and encode text as token ids."""

import os
import re
import struct
from base64 import b64decode
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from touchline.llm.batches import slice_texts_by_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
RANKS_FILE = "byte_bpe_50k.tiktoken"

# Token ids are packed into one binary value as little-endian unsigned integers of this size.
ID_BYTES = 4

TokenEncoder = Callable[[Column], Column]

# Limits that keep each worker's word-to-ids cache to about 100 MB.
_REMEMBERED_WORDS = 680_000
_MAX_CACHED_WORD_CHARS = 32

_BYTES_PER_BATCH = 4 << 20
_WHITESPACE_PROBE = " It's  a\ttest,\n\nno 42\r\n"

# Latin, Greek and Cyrillic letters, and the punctuation that commonly follows a word.
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
_TRAILING_PUNCTUATION = ".,;:!?)"
_NEVER_MATCH_PATTERN = "(?!)"


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR} to it"
        )
    return os.path.join(folder, name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {b64decode(token): int(rank) for token, rank in lines}


def load_common_words(folder: str | None = None) -> list[str]:
    """Load about 19,000 English words that are more common in lowercase than capitalised.

    The byte-level vocabulary in ``RANKS_FILE`` has a space-prefixed token for every frequent word,
    and more frequent words have lower ranks.
    """
    byte_ranks = read_ranks(get_vocabulary_path(RANKS_FILE, folder))
    ranks = {token.decode(errors="replace"): rank for token, rank in byte_ranks.items()}
    return [
        token[1:]
        for token, rank in ranks.items()
        if token[0] == " " and token[1:].isalpha() and token.islower()
        if rank < ranks.get(token.title(), rank + 1)
    ]


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def load_token_encoder(spark: SparkSession, path: str) -> TokenEncoder:
    """Build a UDF from a ``tokenizers`` file that encodes text in the ``pack_token_ids`` format.

    No special tokens are added, and null text produces no ids. Executors do not need access to the
    file.
    """
    # Workers reuse a broadcast value across tasks, so the word cache inside it persists too.
    broadcast_state = spark.sparkContext.broadcast(
        (Path(path).read_text(encoding="utf-8"), {})
    )

    @arrow_udf("binary")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(*broadcast_state.value)
        for texts in batches:
            for row_slice in slice_texts_by_bytes(texts, _BYTES_PER_BATCH):
                yield encoder.encode(texts[row_slice].fill_null(""))

    return encode_texts


class _Encoder:
    """A tokenizer with two fast paths, each enabled only if it gives identical ids on probe text.

    If whitespace does not affect the ids, each distinct word is encoded once. If a run of letters
    is always a single pre-token, it is mapped through a translation table and passed directly to
    the model.
    """

    def __init__(self, tokenizer_json: str, word_cache: dict[str, bytes]):
        # Each Spark task has a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.remembered = word_cache
        per_word_ids = b"".join(map(self._in_full, _WHITESPACE_PROBE.split()))
        self.ignores_spacing = per_word_ids == self._in_full(_WHITESPACE_PROBE)

        self.endings = {
            suffix: self._in_full(suffix) for suffix in ["", *_TRAILING_PUNCTUATION]
        }
        self.spellings = dict(self._letter_spellings())
        letters = "".join(map(chr, self.spellings))
        self.plain_word = re.compile(
            f"([{letters}]+)([{_TRAILING_PUNCTUATION}]?)"
            if letters
            else _NEVER_MATCH_PATTERN
        )
        probes = [
            letters,
            *(letters[::-7] + suffix for suffix in _TRAILING_PUNCTUATION),
        ]
        if any(self._of_word(probe) != self._in_full(probe) for probe in probes):
            self.plain_word = re.compile(_NEVER_MATCH_PATTERN)

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self.ignores_spacing:
            return pa.array(map(self._in_full, texts.to_pylist()), pa.binary())
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self._of_words(distinct_words), pa.binary()).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")

    def _of_words(self, words: list[str]) -> list[bytes]:
        ids = list(map(self.remembered.get, words))
        cache_misses = [
            index for index, cached_ids in enumerate(ids) if cached_ids is None
        ]
        if len(self.remembered) + len(cache_misses) > _REMEMBERED_WORDS:
            # Evict the newest entries, since the words seen first tend to be the most common.
            while len(self.remembered) > _REMEMBERED_WORDS // 2:
                self.remembered.popitem()
        for index in cache_misses:
            ids[index] = self._of_word(word := words[index])
            if len(word) <= _MAX_CACHED_WORD_CHARS:
                self.remembered[word] = ids[index]
        return ids

    def _of_word(self, word: str) -> bytes:
        if word_match := self.plain_word.fullmatch(word):
            tokens = self.model.tokenize(word_match[1].translate(self.spellings))
            return (
                pack_token_ids([token.id for token in tokens])
                + self.endings[word_match[2]]
            )
        return self._in_full(word)

    def _in_full(self, text: str) -> bytes:
        return pack_token_ids(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )

    def _letter_spellings(self) -> Iterator[tuple[int, str]]:
        """Yield (code point, model input) for each letter that maps to a single pre-token."""
        normaliser = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        for letter in _LETTERS if pre_tokenizer is not None else ():
            normalised = (
                letter if normaliser is None else normaliser.normalize_str(letter)
            )
            if len(pre_tokens := pre_tokenizer.pre_tokenize_str(normalised)) == 1:
                yield ord(letter), pre_tokens[0][0]
