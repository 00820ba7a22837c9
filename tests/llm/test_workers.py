"""Tests that processing long texts in chunks does not change the results."""

import os
from pathlib import Path

import pytest

from saleroom.llm import simhash, workers
from saleroom.llm.bpe import Encoder
from saleroom.llm.quality import text_features
from tests.llm.made_up import generate_text

TEXTS = [
    "",
    "a b",
    "one two three",
    "one two three four",
    f" It's\n\n{generate_text(1, 40, 'bb')}  {generate_text(2, 9, 'cc')}\t",
]


@pytest.mark.parametrize("chunk_bytes", [0, 9])
def test_results_do_not_depend_on_chunk_boundaries(monkeypatch, chunk_bytes):
    paths = (
        Path(os.environ["TOKENIZER_DIR"], name)
        for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
    )
    transforms = [Encoder(path.read_text(encoding="utf-8")).encode for path in paths]
    transforms += [
        lambda text: simhash._fingerprint(text, 4),
        lambda text: text_features(text).tolist(),
    ]
    expected = [transform(text.encode()) for transform in transforms for text in TEXTS]
    monkeypatch.setattr(workers, "CHUNK_BYTES", chunk_bytes)
    assert len(list(workers.chunk_text(TEXTS[-1].encode()))) > 10
    assert [
        transform(text.encode()) for transform in transforms for text in TEXTS
    ] == expected


def test_batches_split_at_size_or_count_limit_without_dropping_items():
    assert list(workers.iter_batches(["aaaa", "b", "c", "d", "ee"], 4, 3)) == [
        ["aaaa"],
        ["b", "c", "d"],
        ["ee"],
    ]
