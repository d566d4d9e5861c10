"""Broadcast public tokenizer files to the executors and encode texts in batches."""

import base64
import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cached_property, partial
from importlib import metadata
from itertools import chain, compress, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

from seriesflow.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    utf8_bytes,
)
from seriesflow.llm.columns import WHITESPACE

# Maximum size of a tokenizer file to broadcast.
MAX_FILE_BYTES = 64 << 20

# A task clears its cache of encoded words once its tokens and words together exceed this limit.
MAX_REMEMBERED_TOKENS = 2_500_000

# The published pre-tokenization pattern for tiktoken rank files of the GPT-2 family.
_RANK_FILE_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken overflows its stack on a million spaces, so inputs longer than this are split in half.
_RANK_FILE_CHARS = 900_000

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece", ".tiktoken": "tiktoken"}

# Split a text only at spaces whose neighbouring bytes cannot be part of any Unicode whitespace or
# of U+2581, SentencePiece's space marker.
_MAY_END_WORD = ~np.isin(range(256), [*range(0x21), 0x81, 0xFF])
_MAY_BEGIN_WORD = ~np.isin(range(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3, 0xFF])
_SPANS_WORDS = re.compile(r"[^\s▁][ ▁]")

# Sentinel prefix for a text's first word, which has no leading space. It never occurs in UTF-8.
_FIRST = 0xFF

_PROBE = "It's one of the 12 (small)  tests,\n né? Yes\t- it is."


class Vocabulary:
    """A ``tokenizers`` JSON file, a SentencePiece ``.model`` or a ``.tiktoken`` rank file.

    A relative ``path`` is resolved against ``TOKENIZER_DIR``. The file only needs to exist on the
    driver. ``version`` is a hash of the file content and the tokenizer library's version.
    """

    def __init__(self, spark: SparkSession, path: str):
        file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        if file.suffix not in _LIBRARIES or file.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(
                f"{file} is no tokenizer file of up to {MAX_FILE_BYTES} bytes."
            )
        content = file.read_bytes()
        self.name = file.name
        self.library = _LIBRARIES[file.suffix]
        self.version = hashlib.sha256(
            metadata.version(self.library).encode() + content
        ).hexdigest()
        self._content = spark.sparkContext.broadcast(content)

    def processor(self) -> sentencepiece.SentencePieceProcessor:
        """Load the file as a SentencePiece model."""
        return sentencepiece.SentencePieceProcessor(model_proto=self._content.value)

    def encoder(self, plain: bool = False) -> "Encoder":
        """Build an encoder that does not add special tokens, truncate or pad.

        A JSON tokenizer recognizes special tokens in the input unless ``plain`` is set.
        """
        if self.library == "sentencepiece":
            return self._piece_encoder()
        return (
            self._rank_encoder()
            if self.library == "tiktoken"
            else self._json_encoder(plain)
        )

    def _piece_encoder(self) -> "Encoder":
        model = self.processor()
        ids = list(range(len(model)))
        is_byte = np.logical_or(model.is_byte(ids), model.is_unknown(ids))
        return Encoder(
            partial(model.encode, num_threads=1), model.id_to_piece(ids), is_byte
        )

    def _rank_encoder(self) -> "Encoder":
        lines = map(bytes.split, self._content.value.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encoding = tiktoken.Encoding(
            self.name,
            pat_str=_RANK_FILE_SPLIT,
            mergeable_ranks=ranks,
            special_tokens={},
        )

        def encode(word: str) -> list[int]:
            if len(word) <= _RANK_FILE_CHARS:
                return encoding.encode_ordinary(word)
            return encode(word[: len(word) // 2]) + encode(word[len(word) // 2 :])

        tokens = [
            token.decode(errors="replace") for token in sorted(ranks, key=ranks.get)
        ]
        return Encoder(lambda words: list(map(encode, words)), tokens)

    def _json_encoder(self, plain: bool) -> "Encoder":
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self._content.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = plain

        def encode(texts: list[str]) -> list[list[int]]:
            return [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]

        single_token_ids = [
            [token_id] for token_id in range(tokenizer.get_vocab_size())
        ]
        return Encoder(encode, tokenizer.decode_batch(single_token_ids))


class Encoder:
    """A tokenizer wrapper that returns the same token ids but caches them per distinct word.

    Texts are split at single spaces if no token spans two words and a probe string encodes the
    same way word by word. Otherwise they are encoded whole. ``is_byte`` flags the tokens that
    represent raw bytes, by default those that decode to an incomplete character.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], list[list[int]]],
        tokens: Sequence[str],
        is_byte: np.ndarray | None = None,
    ):
        if is_byte is None:
            is_byte = np.array(
                ["\N{REPLACEMENT CHARACTER}" in token for token in tokens]
            )
        self.is_byte = is_byte
        self.size = len(tokens)
        self._encode = encode
        candidate_prefixes = () if any(map(_SPANS_WORDS.search, tokens)) else ("", " ")
        self._lead = next(filter(self._restores_cut_space, candidate_prefixes), None)
        self._forget()

    @property
    def ignores_spacing(self) -> bool:
        """Whether tokenization is invariant to the type and amount of whitespace around words."""
        variants = [
            separator + separator.join(_PROBE.split()) + separator
            for separator in (*WHITESPACE, WHITESPACE)
        ]
        expected, *actual = self._encode([_PROBE, *variants])
        return all(ids == expected for ids in actual)

    def encode(self, texts: "Texts") -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the per-text offsets."""
        if self._lead is None:
            return _flatten_token_ids(self._encode(texts.whole.to_pylist()))
        if len(self._ids) + len(self._numbers) > MAX_REMEMBERED_TOKENS:
            self._forget()
        distinct_words, word_indices, text_offsets = texts.words
        num_cached = len(self._numbers)
        cache_indices = np.fromiter(
            map(self._numbers.__getitem__, distinct_words),
            np.int64,
            len(distinct_words),
        )
        is_new = (cache_indices >= num_cached).tolist()
        new_words = [
            _decode_word(word, self._lead) for word in compress(distinct_words, is_new)
        ]
        ids, offsets = _flatten_token_ids(self._encode(new_words) if new_words else [])
        self._offsets = np.concatenate([self._offsets, len(self._ids) + offsets[1:]])
        self._ids = np.concatenate([self._ids, ids])

        starts = self._offsets.take(cache_indices)
        lengths = (self._offsets.take(cache_indices + 1) - starts).take(word_indices)
        token_indices = concat_ranges(starts.take(word_indices), lengths)
        return self._ids.take(token_indices), lengths_to_offsets(lengths)[text_offsets]

    def _forget(self) -> None:
        self._numbers = defaultdict(count().__next__)
        self._ids = np.zeros(0, np.int32)
        self._offsets = np.zeros(1, np.int64)

    def _restores_cut_space(self, lead: str) -> bool:
        words = [
            _decode_word(word, lead) for word in Texts(pa.array([_PROBE])).words[0]
        ]
        expected_ids, *ids_per_word = self._encode([_PROBE, *words])
        return expected_ids == list(chain.from_iterable(ids_per_word))


class Texts:
    """A batch of texts to encode, whose split into words is cached and shared across encoders."""

    def __init__(self, whole: pa.Array):
        self.whole = whole

    @cached_property
    def words(self) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """The distinct words, each occurrence's dictionary index, and the per-text offsets."""
        data, bounds = utf8_bytes(self.whole)
        data = np.insert(data, bounds, _FIRST)
        bounds = bounds + np.arange(len(bounds))
        spaces = np.flatnonzero(data == ord(" "))
        prev_bytes = data.take(spaces - 1)
        next_bytes = data.take(spaces + 1)
        single_spaces = spaces[
            _MAY_END_WORD.take(prev_bytes) & _MAY_BEGIN_WORD.take(next_bytes)
        ]
        split_points = np.insert(
            single_spaces, single_spaces.searchsorted(bounds), bounds
        )
        words = to_binary_array(data, split_points).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        return (
            distinct_words,
            words.indices.to_numpy().astype(np.int64),
            split_points.searchsorted(bounds),
        )


def _decode_word(word: bytes, lead: str) -> str:
    return word[1:].decode() if word[0] == _FIRST or not lead else word.decode()


def _flatten_token_ids(encoded: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(np.fromiter(map(len, encoded), np.int64, len(encoded)))
    return np.fromiter(chain.from_iterable(encoded), np.int32, offsets[-1]), offsets
