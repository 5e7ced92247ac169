"""Byte-level BPE encoding and decoding that matches the output of the ``tokenizers`` library."""

import json
import re
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import Regex, normalizers

from stationlake.llm.batches import (
    to_binary_array,
    flatten_binary_array,
    to_list_array,
    lengths_to_offsets,
    chunk_by_weight,
    concat_ranges,
)
from stationlake.llm.bpe_words import MergeRules, WordEncoder
from stationlake.llm.documents import with_struct_fields
from stationlake.llm.expressions import text_or_empty

BYTES_PER_CHUNK = 2 << 20
OTHER, LETTER, NUMBER, SPACE = range(4)
# Contraction suffixes that byte-level BPE splits off together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@dataclass(frozen=True)
class Vocabulary:
    """An array-backed byte-level BPE vocabulary. Its size does not depend on the corpus."""

    words: WordEncoder
    spellings: pa.Array
    special_tokens: dict[str, int]
    character_kinds: np.ndarray

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a vocabulary from a ``tokenizers`` JSON file. Only the driver needs access to the file."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_spec(spec)
        token_to_id = spec["model"]["vocab"]
        alphabet = _byte_alphabet()
        char_to_byte = {character: byte for byte, character in enumerate(alphabet)}
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in token_to_id.items()
            if token not in special_tokens
        }
        id_to_bytes |= {
            token_id: content.encode() for content, token_id in special_tokens.items()
        }
        token_bytes = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        merges = [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ]
        rules = MergeRules.of(
            [token_to_id[character] for character in alphabet], merges, len(token_bytes)
        )
        return cls(
            WordEncoder.of(rules, token_bytes),
            pa.array(token_bytes),
            special_tokens,
            _build_character_classes(),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each string as a list of token ids. Each distinct word in the batch is encoded only once."""
        special_pattern = (
            "|".join(map(re.escape, sorted(self.special_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        split_texts = [
            re.split(f"({special_pattern})", text) for text in texts.to_pylist()
        ]
        words, part_offsets = _pretokenize(
            [part for parts in split_texts for part in parts[::2]], self.character_kinds
        )
        tokens, offsets = self.words.encode(*flatten_binary_array(words.dictionary))
        word_ids = words.indices.to_numpy()
        lengths = np.diff(offsets)[word_ids]
        ids = tokens.astype(np.int32)[concat_ranges(offsets[word_ids], lengths)]
        part_starts = lengths_to_offsets(lengths)[part_offsets]

        text_offsets = lengths_to_offsets(
            [len(parts) // 2 + 1 for parts in split_texts]
        )
        special_ids = [
            self.special_tokens[content]
            for parts in split_texts
            for content in parts[1::2]
        ]
        ids = np.insert(ids, np.delete(part_starts, text_offsets), special_ids)
        return to_list_array(
            ids, part_starts[text_offsets] + text_offsets - np.arange(len(text_offsets))
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to a string. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = token_ids.flatten()
        in_vocabulary = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(self.spellings))
        )
        data, offsets = flatten_binary_array(
            self.spellings.take(pc.if_else(in_vocabulary, ids, None)).fill_null(b"")
        )
        texts = to_binary_array(data, offsets[lengths_to_offsets(_sizes(token_ids))])
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, empty for null text. Special tokens found in the text are encoded, but none are added."""
    return docs.withColumn(
        "token_ids",
        _make_chunked_udf(docs, vocabulary, Vocabulary.encode, "array<int>")(
            _valid_utf8_text()
        ),
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, keeping special tokens. Null decodes to an empty string."""
    return df.withColumn(
        "decoded",
        _make_chunked_udf(df, vocabulary, Vocabulary.decode, "string")("token_ids"),
    )


def encode_for_training(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one pass, so the round trip can be checked before storing only ids.

    Adds ``n_tokens``, ``packed_ids`` (little-endian uint32, the layout data loaders memory-map) and ``decoded``.
    """
    schema = "n_tokens bigint, packed_ids binary, decoded string"
    return with_struct_fields(
        docs,
        _make_chunked_udf(docs, vocabulary, _round_trip, schema)(_valid_utf8_text()),
    )


def _round_trip(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    token_ids = vocabulary.encode(texts)
    lengths = _sizes(token_ids).astype(np.int64)
    packed_ids = to_binary_array(
        token_ids.flatten().to_numpy().astype("<u4").view(np.uint8),
        4 * lengths_to_offsets(lengths),
    )
    fields = {
        "n_tokens": pa.array(lengths),
        "packed_ids": packed_ids,
        "decoded": vocabulary.decode(token_ids),
    }
    return pa.StructArray.from_arrays(fields.values(), fields)


def _valid_utf8_text() -> Column:
    return make_valid_utf8(text_or_empty())


def _sizes(values: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def _make_chunked_udf(
    df: DataFrame,
    vocabulary: Vocabulary,
    convert: Callable[[Vocabulary, pa.Array], pa.Array],
    schema: str,
) -> Callable[[Column | str], Column]:
    """Wrap ``convert`` in an Arrow UDF that processes each batch in chunks of about ``BYTES_PER_CHUNK``."""
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(vocabulary)
    )

    @arrow_udf(schema)
    def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_vocab = cloudpickle.loads(broadcast_vocab.value)
        for batch in batches:
            yield from (
                convert(local_vocab, batch[chunk])
                for chunk in chunk_by_weight(_sizes(batch), BYTES_PER_CHUNK)
            )

    return convert_batches


def _pretokenize(
    texts: list[str], character_classes: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split ``texts`` into independently encoded words. Return the words as bytes and each text's offsets into them.

    A word is a run of one character class. The last whitespace character before another class is its own word,
    unless it is a plain space, which joins the next word. An apostrophe that starts a word is grouped with a
    following suffix from ``CONTRACTIONS``.
    """
    joined = "".join(texts)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    code_points = np.frombuffer(f"{joined}\0\0".encode("utf-32-le"), "<u4")
    classes = character_classes[code_points]
    is_text_start = np.zeros(len(code_points), bool)
    is_text_start[text_offsets] = True
    is_word_start = is_text_start | (classes != np.roll(classes, 1))

    last_spaces = np.flatnonzero(
        (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_text_start[1:]
    )
    is_word_start[last_spaces] = True
    is_word_start[last_spaces + 1] = code_points[last_spaces] != ord(" ")

    apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        suffix_idx = apostrophes[:, None] + 1 + np.arange(len(suffix))
        matches = apostrophes[
            (
                (code_points[suffix_idx] == list(map(ord, suffix)))
                & ~is_text_start[suffix_idx]
            ).all(axis=1)
        ]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    data = np.frombuffer(f"{joined}\0".encode(), np.uint8)
    word_offsets = np.flatnonzero(is_word_start[: len(joined) + 1])
    words = to_binary_array(data, np.flatnonzero(data & 0xC0 != 0x80)[word_offsets])
    return words.dictionary_encode(), np.searchsorted(word_offsets, text_offsets)


def _build_character_classes() -> np.ndarray:
    """Classify every code point. Use the Unicode tables of ``tokenizers``, since each Unicode version adds letters."""
    characters = (
        np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        classes[
            list(
                map(
                    ord,
                    normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
                        characters
                    ),
                )
            )
        ] = char_class
    return classes


def _byte_alphabet() -> list[str]:
    """Return the vocabulary file's byte-to-character map: visible bytes map to themselves, others to U+0100 onward."""
    replacements = map(chr, range(256, 512))
    return [
        (
            chr(byte)
            if chr(byte).isprintable() and byte != ord(" ")
            else next(replacements)
        )
        for byte in range(256)
    ]


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = chain(
        [
            spec["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
        ],
        map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        (
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    )
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or "merges" not in model
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only byte-level BPE without normalisation, affixes or other options is supported."
        )
