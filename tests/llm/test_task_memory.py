"""Tests that a task's objects are freed when it ends, since Spark reuses Python workers."""

from __future__ import annotations

import gc
import weakref

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lakeward.llm.jobs import resolve_tokenizer_path
from lakeward.llm.tokenisation import CachingEncoder
from tests.llm.helpers import random_text


@pytest.fixture
def no_cycle_collection():
    gc.disable()
    yield
    gc.enable()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_is_freed_when_last_reference_is_deleted(no_cycle_collection, name):
    encoder = CachingEncoder(Tokenizer.from_file(resolve_tokenizer_path(name)))
    encoder.encode(pa.array([random_text(50, 1)]))
    encoder_ref = weakref.ref(encoder)

    del encoder

    assert encoder_ref() is None
