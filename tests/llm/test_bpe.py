import hashlib
import json
import os
from functools import cache
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from saleroom.llm import bpe
from saleroom.llm.bpe import (
    Decoder,
    Encoder,
    WordEncoder,
    decode_documents,
    encode_documents,
)
from saleroom.llm.queries import token_digests
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_nulls_first,
    edge_case_documents,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)

WITH_WORD_ENDS = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
EDGE_CASE_TOKENS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "'s",
    "'LL",
]
EDGE_CASE_TOKENS += ["ΟΔΟΣ", "İ", "e\u0301", "\x1c", "\x85"]
TEXTS = st.lists(
    st.text(max_size=8)
    | st.text("abeht !.\n\t", max_size=12)
    | st.sampled_from(EDGE_CASE_TOKENS)
).map("".join)


def path_of(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def loaded(name):
    tokenizer_json = bpe.read_tokenizer_json(path_of(name))
    return (
        Tokenizer.from_str(tokenizer_json),
        Encoder(tokenizer_json),
        Decoder(tokenizer_json),
    )


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def merge_by_rank(word, merges):
    tokens = list(word)
    ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
    while candidates := [
        (ranks[pair], i) for i, pair in enumerate(pairwise(tokens)) if pair in ranks
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@pytest.mark.parametrize("name", [WITH_WORD_ENDS, BYTE_LEVEL])
@settings(max_examples=500, deadline=None, database=None)
@given(text=TEXTS)
def test_encode_and_decode_match_tokenizers_library(name, text):
    reference, encoder, decoder = loaded(name)
    ids = reference.encode(text, add_special_tokens=False).ids
    assert encoder.encode(text.encode()) == pack_token_ids(ids)
    assert decoder.decode(pack_token_ids(ids)) == reference.decode(
        ids, skip_special_tokens=False
    )


@pytest.mark.parametrize("name", [WITH_WORD_ENDS, BYTE_LEVEL])
def test_encoding_of_all_latin_character_pairs_matches_tokenizers_library(name):
    reference, encoder, _ = loaded(name)
    chars_with_latin_lowercase = [
        char for char in sorted(bpe.LATIN_CHARS) if char.lower() in bpe.LATIN_CHARS
    ]
    texts = [char.join(chars_with_latin_lowercase) for char in sorted(bpe.LATIN_CHARS)]
    for text, expected in zip(
        texts, reference.encode_batch(texts, add_special_tokens=False)
    ):
        assert encoder.encode(text.encode()) == pack_token_ids(expected.ids)


def test_applies_multi_character_normaliser():
    config = json.loads(bpe.read_tokenizer_json(path_of(WITH_WORD_ENDS)))
    config["normalizer"]["normalizers"].append(
        {"type": "Replace", "pattern": {"String": "ph"}, "content": "f"}
    )
    reference = Tokenizer.from_str(json.dumps(config))
    text = "A Photograph of a dolphin."
    expected = reference.encode(text, add_special_tokens=False).ids
    assert Encoder(json.dumps(config)).encode(text.encode()) == pack_token_ids(expected)


@settings(max_examples=300, deadline=None, database=None)
@given(
    choices=st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=14),
    word=st.text("ab", min_size=1),
)
def test_backtracking_matches_merge_by_rank_for_arbitrary_merges(choices, word):
    vocab, merges = ["a", "b"], []
    for pair in choices:
        merge = [vocab[choice % len(vocab)] for choice in pair]
        if "".join(merge) not in vocab:
            merges.append(merge)
            vocab.append("".join(merge))
    encoder = WordEncoder(
        {token: token_id for token_id, token in enumerate(vocab)}, merges, ""
    )
    for text in (word, word + "".join(vocab[-3:])[:60]):
        assert encoder.encode(text) == pack_token_ids(
            [vocab.index(token) for token in merge_by_rank(text, merges)]
        )


@pytest.mark.parametrize(
    "word",
    ["a" * 100_001, "!" * 100_003, generate_text(1, 20_000).replace(" ", "")],
    ids=len,
)
def test_encodes_very_long_words_correctly_across_cache_resets(word, monkeypatch):
    monkeypatch.setattr(bpe, "MEMO_ENTRIES", 50)
    reference, encoder, _ = loaded(WITH_WORD_ENDS)
    assert encoder.encode(word.encode()) == pack_token_ids(
        reference.encode(word, add_special_tokens=False).ids
    )


def test_query_matches_tokenizers_library(spark, corpus_dir, corpus):
    reference = loaded(WITH_WORD_ENDS)[0]
    expected = []
    for doc_id, row in sorted(corpus.items()):
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        payloads = (
            pack_token_ids(ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert (
        collect_sorted_tuples(
            token_digests(spark, corpus_dir),
            "doc_id",
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )


def test_edge_case_rows_round_trip(spark):
    encoded_df = with_clashing_columns(
        encode_documents(edge_case_documents(spark), path_of(BYTE_LEVEL))
    )
    decoded_df = decode_documents(encoded_df, path_of(BYTE_LEVEL))
    assert collect_sorted_tuples(decoded_df, "doc_id", "decoded") == sort_nulls_first(
        (doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS
    )


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(bpe.read_tokenizer_json(path_of(BYTE_LEVEL)))
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="add_prefix_space"):
        bpe.read_tokenizer_json(str(tmp_path / "spaced.json"))


def test_empty_input(spark):
    assert encode_documents(
        make_documents(spark, []), path_of(WITH_WORD_ENDS), with_decoded=True
    ).isEmpty()
