"""Removal of the lines that nearly repeat an earlier line of the corpus, by an exact set-similarity join.

The prefix, length and positional filters are those of Xiao, Wang, Lin and Yu (2008), and the bitmap filter is that of
Sandes, Teodoro and Melo (2020). None of them can lose a match.

1. Words are ordered from rare to frequent (see ``line_sets``). Two similar sets share a word in their short prefixes.
2. Lines with equal sets are reduced to their first, so that copies cost nothing from here on.
3. A semi join of the prefixes finds the *suspects*: the few sets that have any partner within all filters. The holders
   of a crowded word are suspects without it, since it would need all of them in one task.
4. Only the suspects' lines are fetched and compared. One earlier match is enough to remove a line, so each suspect
   first tries the earliest holder of each of its prefix words. That settles most of a large group of near copies
   without listing its pairs. Where a stranger came first, the holders are parted by ``LIKENESSES`` and try again.
5. Those still open meet all earlier holders in waves that grow ``WAVE_GROWTH``-fold, and leave after the first wave
   with a match. So a set lists about as many partners as it takes to find one, however large its group; only a set
   without a match meets them all. These are inner joins, whose crowded partitions adaptive execution splits.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_remove,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    inline,
    least,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from stationlake.functions.common import all_of, total
from stationlake.llm.documents import (
    DOC_KEY,
    corpus_sort_key,
    stored,
    unique_column_name,
    with_struct_fields,
    join_results,
)
from stationlake.llm.expressions import (
    has_word,
    join_lines_excluding,
    let,
    split_into_lines,
    array_literal,
)
from stationlake.llm.line_sets import (
    BITMAP_COLUMNS,
    RarityOrder,
    hash_line_words,
    normalize_case_and_whitespace,
)
from stationlake.operators.skew import compute_salt_counts

MAX_FILTER_WORDS = 1 << 18
LARGE_GROUP = 500
FIRST_ROUND_SIZE = 32
ROUND_GROWTH_FACTOR = 6
SIMILARITY_KEYS = (("position", "size"), *((bits,) for bits in BITMAP_COLUMNS))
_PLAIN_ENCODING_OPTIONS = {"parquet.enable.dictionary": "false"}


@dataclass(frozen=True)
class JaccardBounds:
    """What a Jaccard similarity of at least ``threshold`` demands of two sets, in whole numbers."""

    threshold: Fraction

    def is_enough(self, overlap: Column, sizes: Column) -> Column:
        """Whether two sets of ``sizes`` words together are similar if they have ``overlap`` in common."""
        top, bottom = self.threshold.as_integer_ratio()
        return overlap.cast("bigint") * (top + bottom) >= sizes.cast("bigint") * top

    def is_early(self) -> Column:
        """Whether a prefix entry may be the first common word of its set and a similar one that is no smaller.

        Of two similar sets, one has that word early. So late entries need never meet each other, and a word that
        many lines have from one template, without being similar, is late in all of them.
        """
        return self.is_enough(col("size") - col("position"), 2 * col("size"))

    def may_match(self) -> Column:
        """The filters on two prefix entries ``a`` and ``b``, which similar sets pass at their first common word.

        The overlap cannot exceed the words from there on in either set, which is the length filter at position 0
        and the positional filter further on. And each bit in which the bitmaps differ takes a word of only one set.
        """
        top, bottom = self.threshold.as_integer_ratio()
        sizes = (col("a.size") + col("b.size")).cast("bigint")
        ahead = least(
            col("a.size") - col("a.position"), col("b.size") - col("b.position")
        )
        return (
            (col("a.token") == col("b.token"))
            & (
                _bitmap_hamming_distance().cast("bigint") * (bottom + top)
                <= sizes * (bottom - top)
            )
            & self.is_enough(ahead, sizes)
        )


def remove_similar_lines(
    docs: DataFrame, threshold: float = 0.8, rarity_bits: int = 17
) -> DataFrame:
    """Remove from ``text`` each line that is similar to an earlier one, and add ``n_kept_lines``, ``removed_lines``.

    Lines are similar if their sets of lower-cased words, the runs between ASCII white space, have a Jaccard similarity
    of ``threshold`` or more. They are ordered by ``doc_id``, null last, then by a hash of the text, then by their place
    in it. The earlier line may be in the same document, and may itself be removed. ``removed_lines`` counts from 0.

    Blank lines stay and are not counted; a null or empty text is returned as it is. Every task gets a table of word
    counts with two to the ``rarity_bits`` entries. That never changes the result; 20 is faster beyond some gigabytes.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}."
        )
    bounds = JaccardBounds(Fraction(threshold).limit_denominator(1_000_000))
    texts = docs.select("doc_id", "text")
    sets = _build_distinct_word_sets(texts, bounds, rarity_bits)
    suspects = stored(
        _with_line_text(
            stored(_find_candidates(sets, bounds), **_PLAIN_ENCODING_OPTIONS), texts
        ),
        **_PLAIN_ENCODING_OPTIONS,
    )
    matched = suspects.join(_find_duplicate_set_ids(suspects, bounds), "set_id", "semi")
    kept = (
        sets.select("place.*")
        .unionByName(
            matched.select("place.*").withColumnRenamed("line_no", "matched_no"),
            allowMissingColumns=True,
        )
        .repartition(*DOC_KEY)
        .groupBy(*DOC_KEY)
        .agg(
            array_except(collect_list("line_no"), collect_list("matched_no")).alias(
                "lines"
            )
        )
    )

    name = unique_column_name(docs, "kept_lines")
    marked = join_results(
        docs, kept, lambda survivors: {name: coalesce(survivors["lines"], array())}
    )
    return with_struct_fields(
        marked,
        let(
            split_into_lines(col("text")),
            lambda lines: _build_dedup_result(lines, col(name)),
        ),
    ).drop(name)


def _bitmap_hamming_distance() -> Column:
    return total(
        bit_count(col(f"a.{bits}").bitwiseXOR(col(f"b.{bits}")))
        for bits in BITMAP_COLUMNS
    )


def _build_dedup_result(lines: Column, kept: Column) -> Column:
    def fields(removed: Column) -> Column:
        text = when(size(removed) > 0, join_lines_excluding(lines, removed)).otherwise(
            col("text")
        )
        n_kept = size(kept).cast("bigint")
        return struct(
            text.alias("text"),
            n_kept.alias("n_kept_lines"),
            removed.alias("removed_lines"),
        )

    others = array_except(transform(lines, lambda _, number: number), kept)
    return let(
        coalesce(
            F.filter(others, lambda number: has_word(get(lines, number))), array()
        ),
        fields,
    )


def _build_distinct_word_sets(
    texts: DataFrame, bounds: JaccardBounds, rarity_bits: int
) -> DataFrame:
    """Each distinct set of words with a ``set_id``, its ``size``, ``BITMAPS``, ``prefix`` and first ``place``.

    The hashes are as large as the texts. They are only cached for their two uses; what is lost is hashed again.
    """
    lines = hash_line_words(texts).persist(StorageLevel.DISK_ONLY)
    try:
        described = RarityOrder.of(lines, rarity_bits).described(
            lines, 1 - bounds.threshold
        )
        first = F.min(
            struct(corpus_sort_key("line_no").alias("place"), "prefix")
        ).alias("first")
        firsts = described.groupBy("set_hash", "size", *BITMAP_COLUMNS).agg(first)
        set_id = monotonically_increasing_id().alias("set_id")
        return stored(
            firsts.select(set_id, "size", *BITMAP_COLUMNS, "first.*"),
            **_PLAIN_ENCODING_OPTIONS,
        )
    finally:
        lines.unpersist(blocking=True)


def _find_candidates(sets: DataFrame, bounds: JaccardBounds) -> DataFrame:
    """The sets that pass all filters with any other, and the prefix ``entries`` at which they do.

    A semi join stops at the first partner and emits no pairs. The entries of a crowded word pass untested.
    The new ``set_id`` follows the order of the places.
    """

    def partnered(entries: DataFrame, others: DataFrame) -> DataFrame:
        partner = bounds.may_match() & (col("a.set_id") != col("b.set_id"))
        return entries.alias("a").join(others.alias("b"), partner, "semi")

    entries = sets.select(
        "set_id",
        "size",
        *BITMAP_COLUMNS,
        posexplode("prefix").alias("position", "token"),
    )
    is_crowded = xxhash64("token").isin(
        *compute_salt_counts(entries.filter(bounds.is_early()), ["token"])
    )
    crowded, entries = entries.filter(is_crowded), entries.filter(~is_crowded)
    early = entries.filter(bounds.is_early())
    # No column can be pruned from this exchange, so both of its uses share it and the join before it.
    late = partnered(entries.filter(~bounds.is_early()), early).repartition(
        *entries.columns
    )
    found = (
        late.union(partnered(early, early))
        .union(partnered(early, late.hint("shuffle_hash")))
        .union(crowded)
        .repartition("set_id")
        .groupBy("set_id", "size", *BITMAP_COLUMNS)
        .agg(collect_list(struct("position", "token")).alias("entries"))
    )
    placed = stored(
        found.hint("shuffle_hash").join(sets.select("set_id", "place"), "set_id"),
        **_PLAIN_ENCODING_OPTIONS,
    )
    return placed.orderBy("place").withColumn("set_id", monotonically_increasing_id())


def _with_line_text(sets: DataFrame, texts: DataFrame) -> DataFrame:
    """``sets`` with the ``line`` at their ``place``, read from the text again."""
    wanted = sets.groupBy("place.doc_id", "place.content_hash").agg(
        collect_list(struct("*")).alias("sets")
    )
    texts = texts.filter(
        _bloom_might_contain(xxhash64("text"), sets.select("place.content_hash"))
    )
    holders = join_results(texts, wanted, lambda found: {"sets": found["sets"]}).filter(
        "sets is not null"
    )
    each = holders.select("sets", split_into_lines(col("text")).alias("lines")).select(
        "lines", inline("sets")
    )
    return each.select(
        *sets.columns,
        normalize_case_and_whitespace(get("lines", col("place.line_no"))).alias("line"),
    ).distinct()


def _bloom_might_contain(value: Column, hashes: DataFrame) -> Column:
    """A Bloom filter of at most ``MAX_FILTER_WORDS``. Beyond some millions of ``hashes`` it lets everything pass."""
    n_words = min(hashes.count() // 8 + 1, MAX_FILTER_WORDS)
    member = col(hashes.columns[0])

    def word_and_bit(number: Column) -> tuple[Column, Column]:
        bit = call_function(
            "shiftleft", lit(1).cast("bigint"), shiftrightunsigned(number, 58)
        )
        return pmod(number, n_words).cast("int"), bit

    word, bit = word_and_bit(member)
    words = dict(hashes.groupBy(word).agg(bit_or(bit)).collect())
    word, bit = word_and_bit(value)
    return (
        get(
            array_literal([words.get(number, 0) for number in range(n_words)]), word
        ).bitwiseAND(bit)
        != 0
    )


def _find_duplicate_set_ids(suspects: DataFrame, bounds: JaccardBounds) -> DataFrame:
    """The ``set_id`` of each suspect that is similar to an earlier one."""

    def entries_of(sets: DataFrame) -> DataFrame:
        return sets.select("set_id", "size", *BITMAP_COLUMNS, inline("entries"))

    def candidates(probes: DataFrame, partners: DataFrame, *alike: str) -> DataFrame:
        equal = (col(f"a.{name}") == col(f"b.{name}") for name in alike)
        earlier = all_of(
            [bounds.may_match(), *equal, col("b.set_id") < col("a.set_id")]
        )
        joined = probes.alias("a").join(partners.alias("b"), earlier)
        return joined.select("a.set_id", "b.set_id", _bitmap_hamming_distance()).toDF(
            "set_id", "partner_id", "apart"
        )

    def verified(pairs: DataFrame) -> DataFrame:
        lines = suspects.select("set_id", "size", "line")
        compared = pairs.join(lines, "set_id").join(
            lines.toDF("partner_id", "partner_size", "partner"), "partner_id"
        )
        overlap = size(
            array_remove(array_intersect(split("line", " "), split("partner", " ")), "")
        )
        return stored(
            compared.filter(
                bounds.is_enough(overlap, col("size") + col("partner_size"))
            ).select("set_id")
        )

    def closest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("set_id").agg(
            min_by("partner_id", "apart").alias("partner_id")
        )

    def by_earliest(entries: DataFrame, *alike: str) -> DataFrame:
        fields = (
            min_by(name, "set_id").alias(name)
            for name in entries.columns
            if name not in ("token", *alike)
        )
        return verified(
            closest(
                candidates(
                    entries,
                    stored(entries.groupBy("token", *alike).agg(*fields)),
                    *alike,
                )
            )
        )

    def open_entries(matched: DataFrame) -> DataFrame:
        return entries_of(suspects.join(matched, "set_id", "anti"))

    matched = by_earliest(entries_of(suspects))
    for alike in SIMILARITY_KEYS:
        if (
            open_entries(matched)
            .groupBy("token")
            .count()
            .filter(col("count") > LARGE_GROUP)
            .isEmpty()
        ):
            break
        matched = matched.union(by_earliest(open_entries(matched), *alike))

    # An early entry looks for early and late partners, a late one only for early ones.
    wanted = explode(when(bounds.is_early(), lit([True, False])).otherwise(lit([True])))
    partners = stored(_assign_rounds(entries_of(suspects))).withColumn(
        "early", bounds.is_early()
    )
    for (wave,) in sorted(partners.select("wave").distinct().collect()):
        probes = open_entries(matched).withColumn("early", wanted)
        pairs = candidates(probes, partners.filter(col("wave") == wave), "early").drop(
            "apart"
        )
        matched = matched.union(verified(stored(pairs.distinct())))
    return matched


def _assign_rounds(entries: DataFrame) -> DataFrame:
    """``entries``, each in one ``wave``. Of a word's holders, about ``FIRST_WAVE`` are in the first."""
    common = stored(
        entries.groupBy("token").count().filter(col("count") > FIRST_ROUND_SIZE)
    )
    turn = pmod(xxhash64("set_id", "token"), col("count"))
    wave = when(
        turn >= FIRST_ROUND_SIZE,
        floor(log(float(ROUND_GROWTH_FACTOR), turn / FIRST_ROUND_SIZE)) + 1,
    ).otherwise(0)
    return entries.join(common, "token", "left").select(
        *entries.columns, wave.alias("wave")
    )
