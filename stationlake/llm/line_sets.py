"""Per-line word sets and the signatures used by the filters of a set-similarity join.

This is the only step of line deduplication that processes every word. Spark interprets the lambdas of higher-order
functions element by element, so they are kept few and short.
"""

import math
from collections import Counter
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    array_remove,
    call_function,
    coalesce,
    col,
    concat,
    explode_outer,
    floor,
    get,
    inline_outer,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from stationlake.functions.common import some
from stationlake.llm.documents import DOC_KEY, doc_key_columns
from stationlake.llm.expressions import WHITE_SPACE, split_into_lines, array_literal

BITMAP_COLUMNS = ("rare_bits", "common_bits")
RARE_SHARE = 0.4
HASH_BITS = 56


def normalize_case_and_whitespace(text: Column) -> Column:
    """Lowercase ``text`` and replace ASCII whitespace other than newlines with spaces.

    Splitting on a literal space takes a third of the time of a regex split.
    """
    other_whitespace = WHITE_SPACE.translate(None, b" \n").decode()
    has_other_whitespace = some(text.contains(char) for char in other_whitespace)
    return lower(
        when(
            has_other_whitespace, regexp_replace(text, f"[{other_whitespace}]", " ")
        ).otherwise(text)
    )


def hash_line_words(texts: DataFrame) -> DataFrame:
    """Return one row per line, keyed by ``DOC_KEY`` and ``line_no``, with 64-bit ``hashes`` of its distinct words."""
    numbered_lines = posexplode_outer(
        split_into_lines(normalize_case_and_whitespace(col("text")))
    ).alias("line_no", "line")
    hashes = array_distinct(transform(split("line", " "), lambda word: xxhash64(word)))
    lines = texts.select(*doc_key_columns(), "text").select(*DOC_KEY, numbered_lines)
    return lines.select(
        *DOC_KEY, "line_no", array_remove(hashes, xxhash64(lit(""))).alias("hashes")
    )


@dataclass(frozen=True)
class RarityOrder:
    """A global word ordering: by the frequency ``levels`` of their hash buckets (the top ``bits``), then by hash."""

    bits: int
    levels: list[int]
    rare_levels: int

    @classmethod
    def of(cls, lines: DataFrame, bits: int) -> "RarityOrder":
        """Build the ordering from the ``hashes`` in ``lines``. Rare levels cover ``RARE_SHARE`` of all occurrences."""
        words = lines.select(explode_outer("hashes").alias("word"))
        levels = [0] * (1 << bits)
        level_counts = Counter()
        for bucket, count in (
            words.groupBy(shiftrightunsigned("word", 64 - bits))
            .count()
            .dropna()
            .collect()
        ):
            levels[bucket] = int(2 * math.log2(count))
            level_counts[levels[bucket]] += count
        cumulative_counts = accumulate(
            (level_counts[level] for level in range(max(levels))), initial=0
        )
        return cls(
            bits,
            levels,
            sum(
                n_words < RARE_SHARE * level_counts.total()
                for n_words in cumulative_counts
            ),
        )

    def described(self, lines: DataFrame, prefix_fraction: Fraction) -> DataFrame:
        """Compute ``set_hash``, ``size``, ``BITMAP_COLUMNS`` and ``prefix`` for each non-blank line.

        Each rare word flips a bit in one bitmap, and each common word flips a bit in the other. The prefix holds the
        first ``floor(size * prefix_fraction) + 1`` tokens in sort order.
        """

        def flip_bit(bitmap: Column, token: Column) -> Column:
            return bitmap.bitwiseXOR(
                call_function("shiftleft", lit(1).cast("bigint"), token.bitwiseAND(63))
            )

        # Sorting a sentinel with the tokens separates rare from common ones without an extra pass.
        sentinel = (self.rare_levels << HASH_BITS) - 1
        tokens = col("tokens")
        size = F.size("tokens") - 1
        sorted_tokens = sort_array(
            concat(self._tokens(col("hashes")), array(lit(sentinel)))
        )
        sentinel_pos = array_position(tokens, sentinel).cast("int")
        token_slices = F.slice(tokens, 1, sentinel_pos - 1), F.slice(
            tokens, sentinel_pos + 1, size
        )
        prefix_length = (
            floor(
                size.cast("bigint")
                * prefix_fraction.numerator
                / prefix_fraction.denominator
            ).cast("int")
            + 1
        )
        prefix = F.slice(
            array_remove(F.slice(tokens, 1, prefix_length + 1), sentinel),
            1,
            prefix_length,
        )
        fields = {
            "set_hash": xxhash64(tokens),
            "size": size,
            **dict(zip(BITMAP_COLUMNS, token_slices)),
            "prefix": prefix,
        }
        # Inputs to a higher-order function are interpreted along with it. A generator keeps the slicing in codegen.
        inlined_fields = inline_outer(
            array(struct(*(field.alias(name) for name, field in fields.items())))
        )
        return (
            lines.filter("size(hashes) > 0")
            .withColumn("tokens", sorted_tokens)
            .select(*DOC_KEY, "line_no", inlined_fields)
            .withColumns(
                {
                    name: aggregate(name, lit(0).cast("bigint"), flip_bit)
                    for name in BITMAP_COLUMNS
                }
            )
            # 32-bit tokens shrink the largest shuffle by a tenth, and collisions only add candidates.
            .withColumn("prefix", transform("prefix", lambda token: F.hash(token)))
        )

    def _tokens(self, hashes: Column) -> Column:
        """Encode each word with its frequency level in the high bits, followed by ``HASH_BITS`` bits of its hash."""
        levels = array_literal(self.levels)

        def encode_token(word_hash: Column) -> Column:
            level = shiftleft(
                get(levels, shiftrightunsigned(word_hash, 64 - self.bits).cast("int")),
                HASH_BITS,
            )
            # A non-nullable element type lets Spark sort the array as primitives.
            return coalesce(
                level.bitwiseOR(shiftrightunsigned(word_hash, 64 - HASH_BITS)), lit(0)
            )

        return transform(hashes, encode_token)
