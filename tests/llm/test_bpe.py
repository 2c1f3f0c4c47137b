import hashlib
import itertools
import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import assert_same_rows, get_executed_plan, collect_rows, table
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    create_docs_df,
    generate_prose,
    read_rows,
    write_tables,
)
from tripleshard.llm import encoders, queries
from tripleshard.llm.automaton import NO_ARC, START_STATE, TokenAutomaton
from tripleshard.llm.bpe import BpeCodec, decode_ids, encode_texts
from tripleshard.llm.encoders import tokenizer_file


@pytest.fixture(scope="module")
def codec():
    return BpeCodec(tokenizer_file(queries.VOCABULARY))


def apply_merges(tokens, merges):
    for left, right, merged in merges:
        result = []
        for token in tokens:
            if result and (result[-1], token) == (left, right):
                result[-1] = merged
            else:
                result.append(token)
        tokens = result
    return list(tokens)


def generate_merges(seed, n_merges):
    rng = random.Random(seed)
    vocab = ["a", "b"]
    merges = []
    while len(merges) < n_merges:
        left, right = (
            min(rng.randrange(len(vocab)), rng.randrange(len(vocab))) for _ in range(2)
        )
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    return vocab, merges


@pytest.mark.parametrize("seed", range(40))
def test_automaton_accepts_exactly_the_canonical_bpe_sequences(seed):
    vocab, merges = generate_merges(seed, 12)
    automaton = TokenAutomaton({0: "a", 1: "b"}, merges)
    for length in range(9):
        for symbols in itertools.product([0, 1], repeat=length):
            assert automaton.path(
                "".join("ab"[symbol] for symbol in symbols)
            ) == apply_merges(symbols, merges)
    for tokens in itertools.product(range(len(vocab)), repeat=3):
        state = START_STATE
        for token in tokens:
            state = state if state == NO_ARC else automaton.step(state, token)
        symbols = ["ab".index(char) for token in tokens for char in vocab[token]]
        assert (state != NO_ARC) == (apply_merges(symbols, merges) == list(tokens))


def test_rejects_merge_with_forward_token_reference():
    with pytest.raises(ValueError, match="earlier tokens"):
        TokenAutomaton({0: "a"}, [(1, 0, 2), (0, 0, 1)])


TEXT_FRAGMENTS = st.sampled_from(
    [" ", "\n", "'s", "'", "<|endoftext|>", "<|", "́", " ", "J̌", "Σ", "aaaa", "</w>"]
)
TEXT_FRAGMENTS |= st.sampled_from(["It", "A", ".", "!?", "'S", "<|ENDOFTEXT|>"])


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(TEXT_FRAGMENTS | st.text(max_size=6), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encode_and_decode_match_reference_tokenizer(codec, tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode(pa.array(texts).cast(pa.binary()))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == [
        tokenizer.decode(token_ids, skip_special_tokens=False) for token_ids in expected
    ]


def test_encodes_very_long_words(codec, tokenizer):
    texts = ["a" * 100_001, "!?" * 30_000, generate_prose(1, 20_000).replace(" ", "")]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_full_cache_does_not_affect_encoding(codec, tokenizer, monkeypatch):
    monkeypatch.setattr(encoders, "_CACHE_BYTES", 2000)
    for seed in range(6):
        assert codec.encode(pa.array([generate_prose(seed % 4)])).to_pylist() == [
            tokenizer.encode(generate_prose(seed % 4)).ids
        ]


def test_byte_level_vocabulary_round_trips_losslessly(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    codec = BpeCodec(path)
    reference_tokenizer = Tokenizer.from_file(path)
    result_df = decode_ids(
        encode_texts(create_docs_df(spark, EDGE_CASE_DOCS), codec), codec
    )
    expected = [
        (doc_id, reference_tokenizer.encode(text or "").ids, text or "", "other")
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert_same_rows(
        result_df.select("doc_id", "token_ids", "decoded", "doc"), expected
    )


def test_decoding_skips_null_and_unknown_ids(spark, codec, tokenizer):
    ids_df = table(
        spark,
        [(None,), ([],), ([320, None, -5, 10**6, 49407],)],
        "token_ids array<int>",
    ).coalesce(1)
    expected_text = tokenizer.decode([320, 49407], skip_special_tokens=False)
    assert collect_rows(decode_ids(ids_df, codec).select("decoded")) == [
        ("",),
        ("",),
        (expected_text,),
    ]


def test_rejects_unsupported_tokenizer_options(tmp_path):
    config = json.loads(Path(tokenizer_file(queries.VOCABULARY)).read_text())
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        BpeCodec(str(tmp_path / "dropout.json"))


def test_round_trip_digests_match_for_sample_and_edge_case_rows(
    spark, tokenizer, sample_dir, tmp_path
):
    rows = read_rows(sample_dir, "documents", "doc_id", "text") + EDGE_CASE_DOCS
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        hash_inputs = (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in hash_inputs),
            )
        )
    result_df = queries.bpe_round_trip(spark, write_tables(tmp_path, documents=rows))
    assert_same_rows(result_df, expected)
    plan = get_executed_plan(result_df)
    assert "Exchange" not in plan and plan.count("mapped(") == 1


def test_encodes_empty_table(spark, codec):
    assert (
        encode_texts(table(spark, [], DOCS_SCHEMA), codec, packed=True).collect() == []
    )
