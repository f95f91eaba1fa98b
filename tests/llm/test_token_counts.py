"""Tests for count-only Viterbi against the Unigram model in the tokenizers library."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from lakeward.llm.jobs import resolve_tokenizer_path
from lakeward.llm.token_counts import UnigramCounter, count_tokens
from tests.helpers import assert_rows_equal, get_executed_plan
from tests.llm.helpers import documents, random_text

MODEL = "piece_bpe_32k.model"


def expected_counts(texts: list[str | None]) -> list[int]:
    model = SentencePieceProcessor(model_file=resolve_tokenizer_path(MODEL))
    pieces = [
        (model.id_to_piece(i), model.get_score(i)) for i in range(model.vocab_size())
    ]
    unigram = Unigram(pieces, unk_id=model.unk_id(), byte_fallback=True)
    return [len(unigram.tokenize(model.normalize(text or ""))) for text in texts]


def test_tie_break_prefers_longest_final_piece_even_with_more_tokens():
    scores = {"a": -1, "b": -1, "cd": -2, "abc": -3, "d": -1, "c": -9}
    assert UnigramCounter(scores, byte_fallback=False).count("abcd") == 3


def test_unknown_characters_count_as_bytes_or_one_token_per_run():
    assert UnigramCounter({"a": -1}, byte_fallback=True).count("a€éa") == 7
    assert UnigramCounter({"a": -1}, byte_fallback=False).count("a€éa€") == 4


@settings(max_examples=400, deadline=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=3), st.integers(-4, -1), min_size=1
    ),
    st.text("abéx", max_size=14),
)
def test_counts_match_tokenizer_with_many_tied_scores(scores, text):
    pieces = [
        ("<unk>", 0.0),
        *((piece, float(score)) for piece, score in scores.items()),
    ]
    expected = len(Unigram(pieces, unk_id=0).tokenize(text))
    assert UnigramCounter(scores, byte_fallback=False).count(text) == expected


def test_counts_tokens_in_every_row_without_truncation(spark):
    texts = [
        None,
        "",
        " ",
        "  two   spaces \n\ttab ",
        "▁ 𝔘\0 梦",
        "x" * 30_000,
        random_text(60_000, 1),
    ]
    rows = [*enumerate(texts), (None, "The cat"), (3, "The cat"), (3, "The cat")]
    counts = expected_counts([text for _, text in rows])
    expected = [
        (i, len((text or "").encode()), n) for (i, text), n in zip(rows, counts)
    ]
    assert_rows_equal(
        count_tokens(documents(spark, rows), resolve_tokenizer_path(MODEL)), expected
    )
    assert_rows_equal(
        count_tokens(documents(spark, []), resolve_tokenizer_path(MODEL)), []
    )


def test_count_tokens_does_not_shuffle(spark):
    docs_df = spark.range(3).selectExpr("id AS doc_id", "'a' AS text")
    assert "Exchange" not in get_executed_plan(
        count_tokens(docs_df, resolve_tokenizer_path(MODEL))
    )
