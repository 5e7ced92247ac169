"""Test held-out language identification accuracy on the sample corpus and on similar synthetic languages."""

import random
import zlib

from stationlake.llm.language_id import LanguageModel
from stationlake.llm.queries import predicted_languages
from tests.llm.support import EDGE_CASE_ROWS, make_corpus

SYLLABLES = {
    "north": "ka ro mi tu sen lo ba".split(),
    "south": "vey zul ix oph dra qui yn".split(),
}
DIALECTS = {
    "n1": ("north", "ek"),
    "n2": ("north", "øs"),
    "n3": ("north", "ul"),
    "s1": ("south", "ão"),
    "s2": ("south", "ez"),
}


def generate_dialect_text(rng, lang, n_words=40):
    family, suffix = DIALECTS[lang]
    return " ".join(
        "".join(rng.choices(SYLLABLES[family], k=3)) + suffix * (n % 5 == 0)
        for n in range(n_words)
    )


def test_held_out_accuracy_on_sample_corpus(spark, data_dir, sample):
    labels = {row.doc_id: row.lang for row in sample}
    rows = predicted_languages(spark, data_dir).collect()
    held_out = [row for row in rows if row.held_out]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert len(rows) == len(sample) and all(0 <= row.score <= 1 for row in rows)
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )


def test_distinguishes_similar_languages_with_capped_training_examples(spark):
    rng = random.Random(9)
    rows = [
        (doc_id, generate_dialect_text(rng, lang), lang)
        for doc_id, lang in enumerate(list(DIALECTS) * 150)
    ]
    families = {lang: family for lang, (family, _) in DIALECTS.items()}
    model = LanguageModel.fit(
        make_corpus(spark, rows[:600], ", lang string"), families, max_examples=30
    )
    assert model.families == [["n1", "n2", "n3"], ["s1", "s2"]]
    # The last text starts in another language, so it can only be classified correctly from its long second part.
    test_rows = [
        *rows[600:],
        (
            -1,
            generate_dialect_text(rng, "n1", 2000)
            + " "
            + generate_dialect_text(rng, "s2", 100_000),
            "s2",
        ),
    ]
    assert (
        model.predict(make_corpus(spark, test_rows, ", lang string"))
        .filter("lang_pred != lang")
        .isEmpty()
    )


def test_handles_non_alphabetic_text_and_single_language_or_empty_models(spark):
    docs = make_corpus(spark, [*EDGE_CASE_ROWS, (1, "12 + 3 = 15 🙂")])
    no_letters_mask = [
        not any(map(str.isalpha, row.text or "")) for row in docs.collect()
    ]
    train_rows = [
        (1, "words", "en"),
        (2, "Wörter", None),
        (3, None, "de"),
        (4, "42", "fr"),
    ]
    train_docs = make_corpus(spark, train_rows, ", lang string")
    rows = LanguageModel.fit(train_docs).predict(docs).collect()
    assert [row[-2:] for row in rows] == [
        ("und", 0) if no_letters else ("en", 1) for no_letters in no_letters_mask
    ]
    assert {
        row.lang_pred
        for row in LanguageModel.fit(train_docs.limit(0)).predict(docs).collect()
    } == {"und"}
