"""Quality rules: per-document text statistics and per-host boilerplate removal."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stationlake.llm.documents import (
    DOC_KEY,
    doc_key_columns,
    stored,
    with_struct_fields,
    join_results,
)
from stationlake.llm.expressions import (
    array_sum,
    has_word,
    let,
    split_into_lines,
    text_or_empty,
    remove_lines,
    split_into_words,
)
from stationlake.operators.skew import skew_join

SYMBOLS = "[#*$%&|<>]"


def with_text_statistics(
    docs: DataFrame,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    repeat_window: int = 8,
) -> DataFrame:
    """Add per-document text statistics without a shuffle. Words are split on ASCII whitespace.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols``: characters matching ``SYMBOLS``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by any n-gram of ``repeat_window`` words that occurs more than once;
    - ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` of them in repeated n-grams.

    Null or empty text gets zero for every count and fails the check.
    """
    text = text_or_empty()
    non_blank_lines = F.filter(split_into_lines(text), has_word)

    def compute_statistics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOLS)),
            "n_dup_lines": let(
                non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            "n_repeat_words": let(
                _window_hashes(words, repeat_window),
                lambda ngrams: _count_repeated_window_words(ngrams, repeat_window),
            ),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    n_words = col("n_words")
    failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    return with_struct_fields(
        docs, let(split_into_words(text), compute_statistics)
    ).withColumn("base_failed", failed)


def _window_hashes(words: Column, window_size: int) -> Column:
    """Compute a 64-bit hash of every n-gram of ``window_size`` words by recursively doubling the n-gram length."""

    def extend_ngrams(ngrams: Column, offset: int) -> Column:
        count = greatest(size(ngrams) - offset, lit(0))
        return zip_with(
            F.slice(ngrams, 1, count),
            F.slice(ngrams, offset + 1, count),
            lambda a, b: xxhash64(a, b),
        )

    if window_size == 1:
        return words
    return let(
        _window_hashes(words, (window_size + 1) // 2),
        lambda ngrams: extend_ngrams(ngrams, window_size // 2),
    )


def _count_repeated_window_words(ngrams: Column, window_size: int) -> Column:
    """Count the words covered by n-grams that occur more than once."""

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_ngrams, i - 1)["window"], get(sorted_ngrams, i + 1)["window"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return array_sum(
            transform(
                starts,
                lambda start, i: least(get(starts, i + 1) - start, lit(window_size)),
            )
        )

    indexed_ngrams = transform(
        ngrams, lambda ngram, start: struct(ngram.alias("window"), start.alias("start"))
    )
    has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
    return when(
        has_duplicates,
        let(let(sort_array(indexed_ngrams), find_repeated_starts), count_covered_words),
    ).otherwise(0)


def remove_frequent_lines(
    docs: DataFrame,
    host: str = "source",
    max_documents: int = 5,
    max_share: float | None = None,
    min_words_left: int = 20,
    min_share_left: float = 0.25,
) -> DataFrame:
    """Remove each ``host``'s boilerplate lines from ``text``, and add ``n_removed_lines`` and ``depleted``.

    Lines are compared after lowercasing, collapsing whitespace and masking numbers. A line is boilerplate if it occurs
    in more than ``max_documents`` of the host's documents, regardless of host size. If ``max_share`` is given, the
    line must also occur in more than that fraction of them.
    Exact duplicate texts count once; otherwise every copy would be emptied, leaving none for deduplication to keep.
    A document is ``depleted`` if lines were removed and it retains fewer than ``min_words_left`` words or less than
    ``min_share_left`` of its original words.

    Documents with a null host are grouped as one host. Blank lines are kept. Null or blank text is returned unchanged,
    is not marked as depleted and does not count towards its host's size.
    """
    content_cols = ("text", host)
    lines = stored(_hash_lines(docs, host, content_cols))
    frequent_lines = stored(_find_frequent_lines(lines, max_documents, max_share))
    removals = (
        skew_join(lines, frequent_lines, ["host", "line_hash"], "semi")
        .groupBy(*DOC_KEY, "doc_words")
        .agg(collect_set(struct("line_no", "line_words")).alias("lines"))
    )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        words_left = removal["doc_words"] - array_sum(removal["lines"]["line_words"])
        is_depleted = (words_left < min_words_left) | (
            words_left < min_share_left * removal["doc_words"]
        )
        return {
            "text": remove_lines(col("text"), removal["lines"]["line_no"]),
            "n_removed_lines": coalesce(array_size(removal["lines"]), lit(0)).cast(
                "bigint"
            ),
            "depleted": coalesce(is_depleted, lit(False)),
        }

    return join_results(docs, removals, build_output_columns, content_cols)


def _hash_lines(docs: DataFrame, host: str, content_cols: tuple[str, ...]) -> DataFrame:
    """Return one narrow row per non-blank line, with the hash and word count of its normalized text."""

    def summarize_line(words: Column) -> Column:
        return struct(
            xxhash64(array_join(words, " ")).alias("line_hash"),
            size(words).alias("line_words"),
        )

    normalized_text = regexp_replace(lower("text"), r"\d+", "0")
    documents = docs.select(
        *doc_key_columns(content_cols),
        xxhash64(host).alias("host"),
        transform(
            split_into_lines(normalized_text),
            lambda line: let(split_into_words(line), summarize_line),
        ).alias("lines"),
    ).withColumn("doc_words", array_sum(col("lines.line_words")))
    return (
        documents.select(
            *DOC_KEY,
            "host",
            "doc_words",
            posexplode_outer("lines").alias("line_no", "line"),
        )
        .select(*DOC_KEY, "host", "doc_words", "line_no", "line.*")
        .filter("line_words > 0")
    )


def _find_frequent_lines(
    lines: DataFrame, max_documents: int, max_share: float | None
) -> DataFrame:
    """Return the lines whose per-host document frequency exceeds the thresholds.

    The distinct count shuffles by document first, which avoids skew from large hosts or frequent lines.
    """
    doc_count = count_distinct("content_hash")
    frequent_lines = (
        lines.groupBy("host", "line_hash")
        .agg(doc_count.alias("texts"))
        .filter(col("texts") > max_documents)
    )
    if max_share is None:
        return frequent_lines.select("host", "line_hash")
    host_counts = stored(lines.groupBy("host").agg(doc_count.alias("host_texts")))
    joined = skew_join(frequent_lines, host_counts, ["host"])
    return joined.filter(col("texts") > max_share * col("host_texts")).select(
        "host", "line_hash"
    )
