"""Compute token counts and token ids that exactly match the `tokenizers` or `sentencepiece` library.

Texts are split at safe boundaries and passed to the library through Arrow in batches of equal byte size, so neither a
long text nor many short ones cause an oversized call. No special tokens are added, and nothing is truncated or padded.
"""

from __future__ import annotations

import codecs
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from roadgrade.llm import fragments
from roadgrade.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    map_texts,
    cache_per_worker,
)

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "\u2581"
MAX_VOCABULARY_BYTES = 256 * 2**20

# The serialized protobuf field `normalizer_spec {add_dummy_prefix: false, remove_extra_whitespaces: false}`.
PRESERVE_WHITESPACE_PROTO = b"\x1a\x04\x18\x00\x20\x00"

# Latin letters with an optional leading space, which byte-level BPE treats as a single pre-token.
PLAIN_WORD_PATTERN = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]*")

# Byte-level BPE maps visible bytes to their Latin-1 characters, and the rest, in order, to code points from U+0100.
NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
BYTE_ALPHABET = "".join(
    chr(256 + NON_PRINTABLE_BYTES.index(byte) if byte in NON_PRINTABLE_BYTES else byte)
    for byte in range(256)
)


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add an `n_tokens` column, which is 0 for null or empty texts. Python workers return only the counts."""
    encoder = get_shared_encoder(docs.sparkSession, tokenizer_path)
    n_tokens = map_texts(
        "text",
        lambda texts: encoder().count(texts),
        "long",
        fragments.LOOKUP_BATCH_BYTES,
    )
    return docs.withColumn("n_tokens", n_tokens)


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file to send to the executors, so that they do not need a local copy."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer")
    return Path(path).read_bytes()


def get_shared_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Return a callable that gets the current worker's cached encoder for a `.json` or `.model` file."""
    encoder_classes = {".json": _TokenizersEncoder, ".model": _SentencePieceEncoder}
    if Path(path).suffix not in encoder_classes:
        raise ValueError(
            f"{path} is neither a .json tokenizer nor a SentencePiece .model"
        )
    return cache_per_worker(
        spark, encoder_classes[Path(path).suffix], read_vocabulary(path)
    )


def respects_word_boundaries(processor: SentencePieceProcessor) -> bool:
    """Return True if no vocabulary piece spans a safe boundary."""
    pieces = processor.id_to_piece(list(range(len(processor))))
    return fragments.has_no_inner_boundaries(
        [piece.replace(SPACE_MARK, " ") for piece in pieces]
    )


def normalize_texts(processor: SentencePieceProcessor, texts: pa.Array) -> pa.Array:
    """Apply a SentencePiece model's normalization, then convert its space symbols back to plain spaces."""
    return pa.array(
        [
            processor.normalize(text).replace(SPACE_MARK, " ")
            for text in texts.to_pylist()
        ],
        pa.string(),
    )


class Encoder(ABC):
    """A tokenizer over Arrow arrays. Texts are left unsplit if the tokenizer has no known safe boundaries."""

    def __init__(self, n_ids: int, can_split: bool) -> None:
        self.n_ids, self._can_cut = n_ids, can_split
        self._cached_ids = fragments.FragmentCache(self._id_lists)
        self._cached_lengths = fragments.FragmentCache(
            lambda uncached: pa.array(self._lengths(uncached.to_pylist()), pa.int32())
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        parts, text_offsets = self._cut(texts)
        return pa.array(
            np.diff(
                sizes_to_offsets(self._cached_lengths(parts).to_numpy())[text_offsets]
            )
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text."""
        parts, text_offsets = self._cut(texts)
        ids = self._cached_ids(parts)
        return np.split(
            ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets[1:-1]]
        )

    @abstractmethod
    def _ids(self, parts: list[str]) -> Iterator[list[int]]:
        """Encode each text fragment to token ids with the underlying library."""

    def _lengths(self, parts: list[str]) -> list[int]:
        return list(map(len, self._ids(parts)))

    def _id_lists(self, parts: pa.Array) -> pa.Array:
        values, sizes = [], []
        for ids in self._ids(parts.to_pylist()):
            values += ids
            sizes.append(len(ids))
        return to_list_array(np.array(values, np.int32), np.array(sizes, np.int64))

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return (
            fragments.cut(texts)
            if self._can_cut
            else (texts.cast(pa.string()), np.arange(len(texts) + 1))
        )


class _TokenizersEncoder(Encoder):
    def __init__(self, content: bytes) -> None:
        # Disable the library's parallelism because Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        is_plain_byte_level = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and fragments.has_no_inner_boundaries(
                [token.content for token in added_tokens]
            )
            and not any(
                token.rstrip
                or token.single_word
                or PLAIN_WORD_PATTERN.fullmatch(token.content)
                for token in added_tokens
            )
        )
        super().__init__(max(tokenizer.get_vocab().values()) + 1, is_plain_byte_level)

    def _lengths(self, parts: list[str]) -> list[int]:
        return list(
            map(len, self._tokenizer.encode_batch_fast(parts, add_special_tokens=False))
        )

    def _ids(self, parts: list[str]) -> Iterator[list[int]]:
        # Fast path: plain words need no pre-tokenization, and calling the model directly takes a third of the time.
        plain_mask = [
            self._can_cut and bool(PLAIN_WORD_PATTERN.fullmatch(part)) for part in parts
        ]
        non_plain_parts = [
            part for part, is_plain in zip(parts, plain_mask) if not is_plain
        ]
        encodings = iter(
            self._tokenizer.encode_batch_fast(non_plain_parts, add_special_tokens=False)
        )
        tokenize_word = self._tokenizer.model.tokenize
        for part, is_plain in zip(parts, plain_mask):
            if is_plain:
                yield [
                    token.id
                    for token in tokenize_word(
                        codecs.charmap_decode(part.encode(), "strict", BYTE_ALPHABET)[0]
                    )
                ]
            else:
                yield next(encodings).ids


class _SentencePieceEncoder(Encoder):
    def __init__(self, content: bytes) -> None:
        # Whitespace is normalized once for the full text and must not be normalized again for each fragment.
        self._normalizer = SentencePieceProcessor(model_proto=content)
        self._processor = SentencePieceProcessor(
            model_proto=content + PRESERVE_WHITESPACE_PROTO
        )
        super().__init__(
            len(self._processor), respects_word_boundaries(self._processor)
        )

    def _ids(self, parts: list[str]) -> Iterator[list[int]]:
        return map(self._processor.encode, parts)

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return super()._cut(normalize_texts(self._normalizer, texts))
