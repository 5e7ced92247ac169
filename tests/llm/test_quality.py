"""Test the quality rules against a pure Python reference and hand-computed per-host examples."""

import random
from collections import Counter

from stationlake.llm.quality import remove_frequent_lines, with_text_statistics
from stationlake.llm.queries import quality_report
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    sorted_tuples,
    generate_text,
    split_on_whitespace,
)


def statistics(doc_id, text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def repeat_word(word, count):
    return " ".join([word] * count)


def test_edge_case_statistics_match_reference(spark):
    rng = random.Random(4)
    phrase = "a b c d e f g h i"
    boundary_texts = [
        f"{phrase} {' '.join(map(str, range(n)))} {phrase}" for n in (41, 42)
    ]
    texts = [
        *boundary_texts,
        "x " * 7,
        "x " * 8,
        "x " * 9,
        "#*$%&|<>\n \n \n#*$%&|<>",
        generate_text(rng, 200_000, 4),
    ]
    texts += [generate_text(rng, rng.randrange(90), 3) for _ in range(60)]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    assert [statistics(*row)[-1] for row in rows[:2]] == [True, False]
    result = with_text_statistics(make_corpus(spark, rows)).drop("text").collect()
    assert sorted_tuples(result) == sorted_tuples(statistics(*row) for row in rows)


def test_sample_report_matches_reference_and_keeps_most_documents(
    spark, data_dir, sample
):
    report = quality_report(spark, data_dir).collect()
    assert sorted_tuples(row[:7] for row in report) == sorted_tuples(
        statistics(*row[:2]) for row in sample
    )
    assert all(row.kept == (not row.base_failed and not row.depleted) for row in report)
    assert any(row.n_removed_lines for row in report)
    assert sum(row.kept for row in report) > 0.99 * sum(
        not row.base_failed for row in report
    )


def test_line_frequency_counts_distinct_texts_per_host(spark, no_broadcasts):
    footer = "Made up for the test: page {} of  OUR site"
    rows = [
        (1, f"{repeat_word('a', 20)}\n{footer.format(1)}\n", "big"),
        (2, f"{footer.format(22).lower()}\n{repeat_word('b', 19)}", "big"),
        (3, "\n".join([repeat_word("c", 20), *[footer.format(3)] * 7]), "big"),
        (4, f"{repeat_word('d', 20)}\n{footer.format(4)}", "other"),
        *((doc_id, "one text\ncopied often", "big") for doc_id in (5, 6, 7, 7)),
        *((8, f"{repeat_word(word, 20)}\nno host", None) for word in "efg"),
        (None, None, "big"),
    ]
    docs = make_corpus(spark, rows, ", source string")
    result = remove_frequent_lines(docs, max_documents=2).select(
        "doc_id", "text", "n_removed_lines", "depleted"
    )
    assert sorted_tuples(result.collect()) == sorted_tuples(
        [
            (1, f"{repeat_word('a', 20)}\n", 1, False),
            (2, repeat_word("b", 19), 1, True),
            (3, repeat_word("c", 20), 7, True),
            *((doc_id, text, 0, False) for doc_id, text, _ in [*rows[3:8], rows[-1]]),
            *((8, repeat_word(word, 20), 1, False) for word in "efg"),
        ]
    )
    max_share_result = remove_frequent_lines(
        docs, max_documents=2, max_share=0.75
    ).filter("n_removed_lines > 0")
    assert {row.doc_id for row in max_share_result.collect()} == {8}


def test_document_count_limit_applies_to_large_hosts(spark):
    """A line in 6 of 1,000 texts exceeds the limit and a line in 5 does not, though both are under 1% of the host."""
    shared_lines = (
        [repeat_word("over", 20)] * 6 + [repeat_word("within", 20)] * 5 + [""] * 989
    )
    titles = [
        "".join(chr(ord("a") + int(digit)) for digit in str(doc_id))
        for doc_id in range(1000)
    ]
    rows = [
        (doc_id, f"{title}\n{line}", "big")
        for doc_id, (title, line) in enumerate(zip(titles, shared_lines))
    ]
    result = remove_frequent_lines(make_corpus(spark, rows, ", source string")).filter(
        "n_removed_lines > 0"
    )
    expected = [(doc_id, titles[doc_id], True) for doc_id in range(6)]
    assert sorted_tuples(
        result.select("doc_id", "text", "depleted").collect()
    ) == sorted_tuples(expected)
