"""Tests comparing BPE with a naive merge implementation and the `tokenizers` library."""

import json
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farelake.llm.backtracking import BacktrackingEncoder
from farelake.llm.bpe import (
    ID_TYPE,
    Codec,
    decode_ids,
    encode_texts,
    get_vocabulary_path,
)
from farelake.sources.workspace import create_local_dataframe
from tests.support import collect_sorted_tuples

# Synthetic strings that tend to expose differences in normalisation, pre-tokenisation and merging.
EDGE_CASE_FRAGMENTS = [
    *(
        "It's",
        "'LL",
        "ΟΔΟΣ",
        "İ",
        "J\u030c",
        "e\u0301",
        "ﬁ",
        "½",
        "2024",
        "言語",
        "🙂",
        "aaaaaaa",
        "!!!",
        "</w>",
    ),
    *(
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        " ",
        "  ",
        "\n",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        "\u200b",
    ),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codecs(request):
    path = get_vocabulary_path(request.param)
    return Codec(Path(path).read_text("utf-8")), Tokenizer.from_file(path)


def assert_matches_reference(codecs, text):
    codec, reference = codecs
    packed_ids = codec.encode(text.encode())
    expected_ids = reference.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(packed_ids, ID_TYPE).tolist() == expected_ids
    assert codec.decode(packed_ids) == reference.decode(
        expected_ids, skip_special_tokens=False
    )


def replay_merges(word, merges):
    tokens = list(word)
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in merges
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


def test_backtracking_matches_naive_bpe_on_random_vocabularies():
    rng = random.Random(1)
    for _ in range(150):
        tokens, merges = ["a", "b"], []
        while len(tokens) < 25:
            pair = tuple(
                rng.choices(tokens, [len(token) ** -2 for token in tokens], k=2)
            )
            if "".join(pair) not in tokens:
                tokens.append("".join(pair))
                merges.append(pair)
        merge_ids = [
            tuple(map(tokens.index, (*pair, "".join(pair)))) for pair in merges
        ]
        encoder = BacktrackingEncoder(dict(enumerate(tokens)), merge_ids)
        for word in ("".join(rng.choices("aab", k=length)) for length in range(25)):
            assert [
                tokens[token_id] for token_id in encoder.encode(word)
            ] == replay_merges(word, merges)


@settings(database=None, deadline=None, max_examples=400)
@given(
    text=st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=8), max_size=8
    ).map("".join)
)
def test_codec_matches_reference_on_arbitrary_text(codecs, text):
    assert_matches_reference(codecs, text)


def test_codec_matches_reference_on_long_words_and_full_vocabulary(codecs):
    tokens = sorted(token.removesuffix("</w>") for token in codecs[1].get_vocab())
    for text in (
        "a" * 100_001,
        "".join(random.Random(2).choices("etaoinshr", k=30_000)),
        " ".join(tokens),
    ):
        assert_matches_reference(codecs, text)


def test_edge_case_rows_round_trip_through_spark(spark):
    path = get_vocabulary_path("byte_bpe_50k.json")
    rows = [
        (1, None),
        (2, ""),
        (3, " Twice\n"),
        (3, " Twice\n"),
        (None, "".join(EDGE_CASE_FRAGMENTS) * 3000),
    ]
    docs_df = create_local_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).selectExpr("*", "1 AS ids", "2 AS decoded")
    malformed_df = spark.sql("SELECT 4L, string(X'61FF'), 1, 2")
    encoded_df = encode_texts(
        docs_df.union(malformed_df).coalesce(1), path, keep=["doc_id", "ids"]
    )
    assert collect_sorted_tuples(decode_ids(encoded_df, path)) == [
        rows[4],
        (1, ""),
        *rows[1:4],
        (4, "a\ufffd"),
    ]
    assert (
        collect_sorted_tuples(encode_texts(docs_df.limit(0), path, decode=True)) == []
    )


def test_decode_skips_unknown_ids(codecs):
    assert codecs[0].decode(np.array([10**6, 0], ID_TYPE).tobytes()) == "!"


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(
        Path(get_vocabulary_path("word_bpe_49k.json")).read_text("utf-8")
    )
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        Codec(json.dumps(config))
