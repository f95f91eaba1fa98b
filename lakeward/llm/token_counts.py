"""Token counting for unigram tokenizers, without building the token sequence.

An Aho-Corasick automaton finds all vocabulary pieces in a word. The Viterbi algorithm then tracks
only the best score at each position and the token count of the path that reaches it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from functools import partial
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from lakeward.llm import arrays
from lakeward.llm.runtime import Columns, map_partitions
from lakeward.llm.words import WordCache

# SentencePiece's whitespace marker, and its unknown-piece penalty relative to the lowest score.
SPACE_MARKER = "\u2581"
UNKNOWN_PENALTY = 10.0


class UnigramCounter:
    """Counts the tokens in a unigram tokenizer's highest-scoring segmentation.

    Scores are summed in double precision. Ties at a position go to the path with the longest last
    piece. With ``byte_fallback``, an out-of-vocabulary character counts as one token per UTF-8
    byte; without it, consecutive out-of-vocabulary characters count as one unknown token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self.crosses_words = any(
            map(re.compile(f"[^{SPACE_MARKER}]{SPACE_MARKER}").search, scores)
        ) or not (byte_fallback or SPACE_MARKER in scores)

    @classmethod
    def of_model(cls, model: SentencePieceProcessor) -> UnigramCounter:
        piece_ids = range(model.vocab_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            i for i in piece_ids if not any(check(i) for check in special_checks)
        ]
        scores = {model.id_to_piece(i): model.get_score(i) for i in normal_ids}
        return cls(scores, any(map(model.is_byte, piece_ids)))

    def count(self, text: str) -> int:
        """Return the number of tokens in already normalised text."""
        matches = self._automaton.iter(text)
        if not self._characters.issuperset(text):
            matches = sorted(
                [*matches, *self._unknown_matches(text)], key=itemgetter(0)
            )
        # Indexed by the last character covered; index -1 is the empty prefix.
        best_scores = [-math.inf] * len(text) + [0.0]
        token_counts = [0] * (len(text) + 1)
        last_unknown_end = -2
        # Matches are ordered by end, longest first, so only a strictly better score replaces one.
        for end, (length, score, num_tokens) in matches:
            score += best_scores[end - length]
            if score > best_scores[end]:
                if num_tokens is None:
                    num_tokens = int(last_unknown_end != end - 1)
                    last_unknown_end = end
                best_scores[end] = score
                token_counts[end] = token_counts[end - length] + num_tokens
        return token_counts[len(text) - 1]

    def _unknown_matches(self, text: str) -> Iterator[tuple[int, tuple]]:
        for index, character in enumerate(text):
            if character not in self._characters:
                num_tokens = len(character.encode()) if self._byte_fallback else None
                yield index, (1, self._unknown_score, num_tokens)


def count_tokens(docs_df: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row's full ``text``.

    The SentencePiece file at ``model_path`` provides the normalisation rules, pieces and scores,
    and is always interpreted as a unigram model. Null or empty text has zero tokens. Rows are
    counted independently, regardless of ``doc_id``, so no shuffle is needed. Other columns are
    ignored, and empty input gives an empty result.
    """
    model_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )
    return map_partitions(
        docs_df.select(col("doc_id").cast("long"), "text"),
        partial(_count_partition, model_broadcast),
        "doc_id long, n_bytes long, n_tokens long",
    )


def _count_partition(
    model_file: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    model = counter = None
    cache = WordCache(pa.int64())
    for batch in batches:
        if model is None:
            model = SentencePieceProcessor(model_proto=model_file.value)
            counter = UnigramCounter.of_model(model)
        normalised = [
            model.normalize(text) for text in arrays.decode_strings(batch["text"])
        ]
        data, offsets = arrays.flatten_bytes(pa.array(normalised, pa.large_string()))
        boundaries = (
            offsets if counter.crosses_words else np.append(offsets, _word_starts(data))
        )
        boundaries = arrays.sorted_distinct(boundaries)
        cumulative_counts = arrays.sizes_to_offsets(
            cache.values(data, boundaries, partial(map, counter.count)).to_numpy()
        )
        yield {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(arrays.flatten_bytes(batch["text"])[1]),
            "n_tokens": np.diff(
                cumulative_counts[np.searchsorted(boundaries, offsets)]
            ),
        }


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offset at which each run of space markers starts.

    If no piece crosses these boundaries, each word can be counted independently.
    """
    first, second, third = SPACE_MARKER.encode()
    space_offsets = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    return space_offsets[np.diff(space_offsets, prepend=-4) != 3]
