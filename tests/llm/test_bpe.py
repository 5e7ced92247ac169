"""Test BPE against the ``tokenizers`` library. ``TOKENIZER_DIR`` must point to the vocabulary directory."""

import os
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stationlake.llm.batches import flatten_binary_array
from stationlake.llm.bpe import Vocabulary, decode, encode
from stationlake.llm.queries import load_default_vocabulary, token_round_trip
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, sha256_hex

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85 　'stdmSé1²!\x00🙂",
    "  ",
    "re",
    "ve",
    "ll",
    "aa",
    "<|endoftext|>",
    "<|",
    "the",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def reference_token_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def test_sample_corpus_matches_reference_tokenizer(spark, data_dir, sample, library):
    expected = [
        (
            row.doc_id,
            len(ids),
            sha256_hex(struct.pack(f"<{len(ids)}I", *ids)),
            sha256_hex(row.text),
        )
        for row, ids in zip(
            sample, reference_token_ids(library, [row.text for row in sample])
        )
    ]
    assert sorted(map(tuple, token_round_trip(spark, data_dir).collect())) == sorted(
        expected
    )


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_arbitrary_texts_match_reference_tokenizer(vocabulary, library, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == reference_token_ids(library, texts)
    assert vocabulary.decode(ids).to_pylist() == texts


def test_encodes_multiple_unicode_planes_and_very_long_words(vocabulary, library):
    rng = random.Random(10)
    characters = [
        chr(code_point)
        for code_point in range(0, 0x40000, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"{character}'s 1" for character in characters),
        "a" * 100_001,
        "=" * 9999,
        " " * 5000 + "x",
    ]
    texts.append("".join(rng.choices("etaoinshrdlu", k=200_000)))
    assert vocabulary.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


def test_compatibility_check_accepts_exactly_the_correct_tokenizations(
    vocabulary, library, sample
):
    words = sorted(
        {
            f" {word}"
            for row in sample[:50]
            for word in row.text.split()
            if word.isalpha()
        }
    )
    word_indices, tokens = vocabulary.words.propose(
        *flatten_binary_array(pa.array(words))
    )
    candidates = np.split(tokens, np.flatnonzero(np.diff(word_indices)) + 1)
    is_correct = [
        candidate.tolist() == ids
        for candidate, ids in zip(candidates, reference_token_ids(library, words))
    ]
    assert [
        vocabulary.words.rules.compatible(ids[:-1], ids[1:]).all() for ids in candidates
    ] == is_correct
    assert 0 < sum(is_correct) < len(words)


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    rows = decode(
        encode(
            make_corpus(spark, [*EDGE_CASE_ROWS, (1, "very long " * 400_000)]),
            vocabulary,
        ),
        vocabulary,
    ).collect()
    assert [row.token_ids for row in rows] == reference_token_ids(
        library, [row.text for row in rows]
    )
    assert [row.decoded for row in rows] == [row.text or "" for row in rows]


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, vocabulary, library):
    rng = random.Random(11)
    id_lists = [
        [],
        [50256, 99_999],
        *(
            rng.choices(range(limit), k=30)
            for limit in (256, 50_257)
            for _ in range(50)
        ),
    ]
    df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [None, -1]]], "token_ids array<int>"
    )
    expected = [*library.decode_batch(id_lists, skip_special_tokens=False), "", ""]
    assert [row.decoded for row in decode(df, vocabulary).collect()] == expected


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
