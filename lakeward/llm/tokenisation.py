"""Tokenise documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from lakeward.llm import arrays
from lakeward.llm.runtime import Columns, map_partitions, release_free_memory
from lakeward.llm.words import WordCache

# Possible leading bytes of a UTF-8 whitespace character.
_SPACE_LEAD_BYTES = bytes(range(ord(" ") + 1)) + b"\xc2\xe1\xe2\xe3"
_WORDS_PER_CALL = 64


def tokenise_into_pieces(
    docs_df: DataFrame, tokenizer_path: str, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Encode each ``text``, append ``end_id``, and split into pieces of at most ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids`` as
    little-endian unsigned 32-bit integers. Only a document's first piece can be shorter than
    ``max_tokens``. A null or empty text produces one piece containing only ``end_id``. Rows are
    encoded independently, even if they share a ``doc_id``. Other columns are ignored, and empty
    input produces an empty DataFrame.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_broadcast = docs_df.sparkSession.sparkContext.broadcast(tokenizer_json)
    return map_partitions(
        docs_df.select(col("doc_id").cast("long"), "text"),
        partial(_tokenise_partition, tokenizer_broadcast, max_tokens, end_id),
        "doc_id long, piece int, start long, length long, ids binary",
    )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word when this does not affect the output.

    The byte-level pre-tokenizer always splits before a word's leading space, and never looks back
    past that boundary. Other tokenizers are given whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._by_word = _is_plain_byte_level(tokenizer)
        self._cache = WordCache(pa.large_binary())
        added = {
            i: t.content.encode()
            for i, t in tokenizer.get_added_tokens_decoder().items()
        }
        self._starts_word = np.full(256, self._by_word)
        self._starts_word[
            [*_SPACE_LEAD_BYTES, *(token[0] for token in added.values())]
        ] = False
        # A byte-level vocabulary represents each byte as one character.
        id_to_token = {i: token for token, i in tokenizer.get_vocab().items()} | added
        self._token_bytes = np.zeros(max(id_to_token) + 1, np.int64)
        self._token_bytes[list(id_to_token)] = list(map(len, id_to_token.values()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        data, offsets = arrays.flatten_bytes(texts)
        boundaries = arrays.sorted_distinct(np.append(offsets, self._word_starts(data)))
        encode_fn = self._encode_words if self._by_word else self._encode_texts
        ids, word_offsets = arrays.flatten_bytes(
            self._cache.values(data, boundaries, encode_fn)
        )
        return (
            ids.view(np.uint32),
            word_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        space_offsets = np.flatnonzero(data[:-1] == ord(" "))
        return space_offsets[self._starts_word[data[space_offsets + 1]]]

    def _encode_texts(self, texts: Iterable[str]) -> Iterator[bytes]:
        for text in texts:
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            yield array("I", encoding.ids).tobytes()

    def _encode_words(self, words: list[str]) -> np.ndarray:
        """Encode words in concatenated batches for speed, then split the ids by byte offset."""
        data, offsets = arrays.flatten_bytes(pa.array(words, pa.large_string()))
        split_mask = ~np.isin(offsets, self._word_starts(data), kind="table")
        split_mask[::_WORDS_PER_CALL] = True
        texts = (
            "".join(words[start:stop])
            for start, stop in pairwise(np.flatnonzero(split_mask))
        )
        ids = np.frombuffer(b"".join(self._encode_texts(texts)), np.uint32)
        token_offsets = np.searchsorted(
            arrays.sizes_to_offsets(self._token_bytes[ids]), offsets
        )
        return arrays.to_blobs(ids, token_offsets).to_numpy(zero_copy_only=False)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is a lossless byte-level BPE using the standard split regex."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and not any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens
        )
    )


def _tokenise_partition(
    tokenizer_broadcast: Broadcast,
    max_tokens: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    # Spark already runs one task per core, so tokenizer threads are unnecessary.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = None
    for batch in batches:
        if encoder is None:
            encoder = CachingEncoder(Tokenizer.from_str(tokenizer_broadcast.value))
            # Parsing the vocabulary allocates far more memory than the loaded tokenizer needs.
            release_free_memory()
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // max_tokens)
        row_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        piece_idx = (
            np.arange(len(row_idx)) - arrays.sizes_to_offsets(piece_counts)[row_idx]
        )
        ends = (
            doc_lengths[row_idx] - (piece_counts[row_idx] - 1 - piece_idx) * max_tokens
        )
        piece_lengths = np.minimum(ends, max_tokens)
        yield {
            "doc_id": batch["doc_id"].take(row_idx),
            "piece": piece_idx,
            "start": ends - piece_lengths,
            "length": piece_lengths,
            "ids": arrays.to_blobs(ids, arrays.sizes_to_offsets(piece_lengths)),
        }
