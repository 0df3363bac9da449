"""SentencePiece N-best encoding and decoding.

A segmentation's score is the sum of its pieces' log-probabilities. Unigram models store these directly. BPE models
store merge ranks, which are converted to log-probabilities using Zipf's law. The best path for a BPE model is a valid,
short encoding, but may differ from the standard merge-order encoding. The standard encoding is what a model sees at
inference time, so it is returned alongside the N best.

Pieces never cross word boundaries, so the Viterbi forward pass runs once per distinct word. It also computes each
word's margin between its best and second-best paths. The N best paths of a text can differ only in the N - 1 words
with the smallest margins, so the backward A* search runs on just those words, regardless of text length. Long runs
without spaces, such as Chinese text or encoded data, are first split at positions that no piece spans.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from roadgrade.llm import fragments
from roadgrade.llm.batches import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    map_texts,
    cache_per_worker,
)
from roadgrade.llm.findings import get_unused_column_name
from roadgrade.llm.lattice import Lattice, PieceTrie
from roadgrade.llm.tokens import (
    PRESERVE_WHITESPACE_PROTO,
    SPACE_MARK,
    respects_word_boundaries,
    normalize_texts,
    read_vocabulary,
)

# Out-of-vocabulary characters get the lowest piece score minus this penalty, matching SentencePiece.
UNKNOWN_PENALTY = 10.0

CACHE_BYTES = 3 * 2**20
DECODE_BATCH_ROWS = 256

ENCODING_FIELDS = {
    "piece_ids": "array<int>",
    "score": "double",
    "alternatives": "array<struct<score double, edits array<struct<start int, n_replaced int, piece_ids array<int>>>>>",
    "round_trip": "boolean",
    "standard_ids": "array<int>",
}
EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "n_replaced": pa.int32(), "piece_ids": pa.list_(pa.int32())}
)
ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(EDIT_TYPE)})
)


def encode_pieces(docs: DataFrame, model_path: str, n_best: int = 4) -> DataFrame:
    """Encode `text` and add the `ENCODING_FIELDS` columns, with the best segmentation in `piece_ids` and `score`.

    `alternatives` has up to `n_best - 1` entries in descending score order, each stored as edits to `piece_ids`; see
    `apply_edits`. Ties favour longer trailing pieces. `round_trip` is true if decoding reproduces the text, which
    holds unless the model normalises the text or the text contains the model's whitespace marker. `standard_ids` is
    the SentencePiece library's own encoding, for training without subword regularisation. A null or empty text has
    no pieces, a score of 0 and no alternatives. No shuffle is required.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    get_model = cache_per_worker(
        docs.sparkSession, PieceModel, read_vocabulary(model_path)
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in ENCODING_FIELDS.items()
    )
    encoding = map_texts(
        "text", lambda texts: get_model().encode(texts, n_best), schema
    )
    temp_col = get_unused_column_name(docs, "encoding")
    return (
        docs.withColumn(temp_col, encoding)
        .withColumns({name: F.col(temp_col)[name] for name in ENCODING_FIELDS})
        .drop(temp_col)
    )


def apply_edits(piece_ids: Column, edits: Column) -> Column:
    """Reconstruct an alternative's piece ids by applying its `edits` to the best segmentation."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit.start + edit.n_replaced + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit.start), edit.piece_ids, suffix)

    return F.aggregate(F.reverse(edits), piece_ids, apply_edit)


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode `piece_ids` into `text`. Nulls stay null, control pieces are dropped and invalid UTF-8 becomes U+FFFD."""
    get_model = cache_per_worker(
        df.sparkSession, PieceModel, read_vocabulary(model_path)
    )

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield from (
                get_model().decode(ids[start : start + DECODE_BATCH_ROWS])
                for start in range(0, len(ids), DECODE_BATCH_ROWS)
            )

    return df.withColumn("text", F.arrow_udf(decode, "string")("piece_ids"))


class PieceModel:
    """A SentencePiece model for Arrow arrays. The library handles model loading, normalisation and `standard_ids`."""

    def __init__(self, content: bytes) -> None:
        self._processor = processor = SentencePieceProcessor(model_proto=content)
        self._word_encoder = SentencePieceProcessor(
            model_proto=content + PRESERVE_WHITESPACE_PROTO
        )
        ids = range(len(processor))
        special_checks = (
            processor.is_unknown,
            processor.is_control,
            processor.is_unused,
            processor.is_byte,
        )
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        self.spellings = {
            processor.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in normal_ids
        }
        self.scores = _log_probabilities(
            np.array([processor.get_score(piece_id) for piece_id in ids]), normal_ids
        )
        self._trie = PieceTrie(self.spellings, self.scores, processor.unk_id())
        self._byte_pieces = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self._has_bytes = processor.is_byte(int(self._byte_pieces[0]))
        self._can_cut = respects_word_boundaries(processor)
        # Without byte fallback, SentencePiece merges consecutive unknown characters into a single piece.
        self._seams = partial(self._trie.seams, joins_unknown=not self._has_bytes)
        self._added_prefix = " " * processor.normalize("a").startswith(SPACE_MARK)
        self._best_paths = fragments.FragmentCache(self._viterbi, CACHE_BYTES)

        surfaces = {
            int(piece_id): bytes([byte])
            for byte, piece_id in enumerate(self._byte_pieces)
        }
        surfaces |= {
            piece_id: piece_text.encode()
            for piece_text, piece_id in self.spellings.items()
        }
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        self._surfaces = pa.array([surfaces.get(piece_id, b"") for piece_id in ids])

    def encode(self, texts: pa.Array, n_best: int) -> pa.StructArray:
        """Encode each text into a struct of `ENCODING_FIELDS`."""
        normalized = normalize_texts(self._processor, texts)
        words, text_offsets = (
            fragments.cut(normalized)
            if self._can_cut
            else (normalized, np.arange(len(normalized) + 1))
        )
        words, text_offsets = fragments.split_long_fragments(
            words, text_offsets, self._seams
        )
        ids, word_scores, margins, standard_ids = self._best_paths(words).flatten()
        word_offsets = ids.offsets.to_numpy()
        piece_ids = to_list_array(ids.values, np.diff(word_offsets[text_offsets]))
        text_indices = np.repeat(np.arange(len(texts)), np.diff(text_offsets))
        scores = np.bincount(text_indices, word_scores.to_numpy(), len(texts)).astype(
            float
        )

        margins = np.split(margins.to_numpy(), text_offsets[1:-1])
        candidates = [
            first_word + _smallest_k_indices(text_margins, n_best - 1)
            for first_word, text_margins in zip(text_offsets, margins)
        ]
        lattice = Lattice(self._trie, words.take(np.concatenate(candidates)))
        boundaries = lattice.edges.tolist()
        alternatives = []
        for score, first_word, word_indices, offset in zip(
            scores,
            text_offsets,
            candidates,
            sizes_to_offsets(list(map(len, candidates))),
        ):
            starts = (word_offsets[word_indices] - word_offsets[first_word]).tolist()
            text_alternatives = self._alternatives(
                lattice,
                boundaries[offset : offset + len(word_indices) + 1],
                starts,
                score,
                n_best,
            )
            alternatives.append(list(text_alternatives))
        return to_struct_array(
            piece_ids=piece_ids,
            score=scores,
            alternatives=pa.array(alternatives, ALTERNATIVES_TYPE),
            round_trip=pc.equal(self.decode(piece_ids), texts),
            standard_ids=to_list_array(
                standard_ids.values,
                np.diff(standard_ids.offsets.to_numpy()[text_offsets]),
            ),
        )

    def decode(self, piece_ids: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids into text."""
        surfaces = self._surfaces.take(piece_ids.flatten()).fill_null(b"")
        joined = pc.binary_join(
            to_list_array(surfaces, piece_ids.value_lengths().fill_null(0).to_numpy()),
            b"",
        )
        texts = [
            raw.decode(errors="replace").removeprefix(self._added_prefix)
            for raw in joined.to_pylist()
        ]
        return pc.if_else(piece_ids.is_valid(), pa.array(texts, pa.string()), None)

    def _viterbi(self, words: pa.Array) -> pa.StructArray:
        lattice = Lattice(self._trie, words)
        last_positions, pieces, piece_margins = lattice.best_path()
        word_indices = np.searchsorted(lattice.edges, last_positions, "right") - 1
        margins = np.full(len(words), np.inf)
        np.minimum.at(margins, word_indices, piece_margins)
        ids, id_counts = self._spell_unknown(pieces, lattice.points[last_positions])
        return to_struct_array(
            ids=to_list_array(
                ids, np.bincount(word_indices, id_counts, len(words)).astype(np.int64)
            ),
            score=np.bincount(word_indices, self.scores[pieces], len(words)).astype(
                float
            ),
            lead=margins,
            standard_ids=pa.array(
                self._word_encoder.encode(words.to_pylist(), num_threads=1),
                pa.list_(pa.int32()),
            ),
        )

    def _alternatives(
        self,
        lattice: Lattice,
        boundaries: list[int],
        starts: list[int],
        score: float,
        n_best: int,
    ) -> Iterator[dict]:
        """Yield the next-best paths for the words delimited by `boundaries`, as edits at the piece offsets `starts`."""
        best_ids_by_word = None
        for score_gap, path in lattice.paths(boundaries[0], boundaries[-1], n_best):
            ids_by_word = [[] for _ in starts]
            for last_position, piece_id in path:
                ids = [piece_id]
                if piece_id == self._trie.unknown:
                    ids = self._spell_unknown(
                        np.array(ids), lattice.points[last_position : last_position + 1]
                    )[0].tolist()
                ids_by_word[bisect_right(boundaries, last_position) - 1] += ids
            if best_ids_by_word is None:
                best_ids_by_word = ids_by_word
            else:
                edits = [
                    (start, len(old), new)
                    for start, old, new in zip(starts, best_ids_by_word, ids_by_word)
                    if old != new
                ]
                yield {"score": score - score_gap, "edits": edits}

    def _spell_unknown(
        self, pieces: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback to unknown characters, if supported. Return the ids and the id count per input piece."""
        id_counts = np.ones(len(pieces), np.int64)
        needs_fallback = (pieces == self._trie.unknown) & self._has_bytes
        utf8_chars = [
            chr(code_point).encode()
            for code_point in code_points[needs_fallback].tolist()
        ]
        id_counts[needs_fallback] = list(map(len, utf8_chars))
        ids = np.repeat(pieces, id_counts)
        ids[np.repeat(needs_fallback, id_counts)] = self._byte_pieces[
            np.frombuffer(b"".join(utf8_chars), np.uint8)
        ]
        return ids, id_counts


def _log_probabilities(raw_scores: np.ndarray, normal_ids: list[int]) -> np.ndarray:
    scores = raw_scores[normal_ids]
    are_ranks = np.array_equal(scores, np.round(scores))
    if are_ranks:
        weights = 1 / (1 + np.abs(scores))
        scores = np.log(weights / weights.sum())
    log_probs = np.full(len(raw_scores), scores.min() - UNKNOWN_PENALTY)
    log_probs[normal_ids] = scores
    # Sums of single-precision values are exact in double precision, so ties do not depend on summation order.
    return log_probs.astype(np.float32).astype(float)


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the `k` smallest values, breaking ties by lowest index."""
    if len(values) <= k:
        return np.arange(len(values))
    candidates = np.flatnonzero(values <= np.partition(values, k)[k])
    return np.sort(candidates[np.argsort(values[candidates], kind="stable")[:k]])
