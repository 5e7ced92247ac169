"""Test license detection against a brute-force search and on manually edited notices."""

import pytest

from stationlake.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from stationlake.llm.licenses import scan_licenses
from stationlake.llm.queries import license_report
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, sorted_tuples, tokenize_words

PHRASES = {
    ("cc", "by"): "cc-by",
    ("general", "public", "license"): "gpl",
    ("all", "rights", "reserved"): "reserved",
}


def brute_force(doc_id, text):
    words = tokenize_words(text)
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if tuple(words[start : start + len(phrase)]) == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def scan_license_scores(spark, texts, **options):
    rows = (
        scan_licenses(make_corpus(spark, list(enumerate(texts))), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [{match.label: match.score for match in row.licenses} for row in rows]


def test_family_phrases_match_brute_force(spark, sample, tmp_path):
    edge_cases = ["CC-BY", "cc cc by by cc", "écc by", "rights reserved all"]
    edge_cases.append("ALL\nrights_reserved; general public licenses")
    rows = [
        *(row[:2] for row in sample),
        *EDGE_CASE_ROWS,
        *enumerate(edge_cases, 5000),
        (6000, "cc by the " * 60_000),
    ]
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report = license_report(spark, str(tmp_path)).collect()
    assert sorted_tuples(row[:6] for row in report) == sorted_tuples(
        brute_force(*row) for row in rows
    )
    for row in report:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_every_template_matches_its_own_text(spark):
    scores = scan_license_scores(
        spark, [f"Some words first. {template.text}" for template in DEFAULT_TEMPLATES]
    )
    assert all(
        template.label in labels for template, labels in zip(DEFAULT_TEMPLATES, scores)
    )


def test_fuzzy_matching_allows_edits_but_requires_key_phrases(spark):
    exact, reworded, other_version, gap_too_large, lgpl = scan_license_scores(
        spark,
        [
            "Licensed under the Apache License, Version 2.0.",
            "Licensed here under the Apache License (in its edition 2.0)",
            "Licensed under the Apache License, Version 1.1.",
            "Licensed under the Apache License, which we liked far more than 2.0",
            "It is licensed under the GNU Lesser General Public License, version 3.",
        ],
    )
    assert exact == {"apache-2.0": 1.0}
    assert 0.5 < reworded["apache-2.0"] < 1
    assert other_version == gap_too_large == {}
    assert set(lgpl) == {"gpl", "lgpl-3.0"}


def test_rare_words_have_higher_weight_than_common_words(spark):
    templates = [LicenseTemplate("own", "common rare key phrase", ("key phrase",))]
    texts = ["rare key phrase", "common key phrase", *["common"] * 9]
    missing_common, missing_rare, *_ = scan_license_scores(
        spark, texts, templates=templates
    )
    assert missing_rare["own"] < missing_common["own"] < 1


def test_scan_plan_has_no_shuffle_or_python_udf(spark, data_dir):
    plan = (
        license_report(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    )
    assert not any(node in plan for node in ("Exchange", "Python", "from_json"))


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="no part"):
        scan_license_scores(
            spark,
            ["text"],
            templates=[LicenseTemplate("own", "some notice", ("other words",))],
        )
