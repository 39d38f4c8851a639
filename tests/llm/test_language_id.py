import math
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import regex

from riskloom.llm.language_id import fit_language_model, identify_languages
from riskloom.llm.queries import document_languages

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
TRAINING_ROWS = [
    (1, "The cat and the other cat, thinking of things.", "en"),
    (1, "The cat and the other cat, thinking of things.", "en"),
    (2, "Die Größe der Katze und die Übung", "de"),
    (None, "猫が好きです。", "ja"),
    (4, "words without a label teach nothing", None),
    (5, None, "fr"),
]


def extract_words(text):
    return regex.findall(r"[\pL\pM]+", (text or "").lower())


def extract_ngrams(word, order):
    return (
        [f" {word} "[i : i + order] for i in range(len(word) + 3 - order)]
        if order
        else [word]
    )


def reference_backoff_prediction(text, unseen_prob):
    counts = defaultdict(Counter)
    for _, sample, lang in TRAINING_ROWS:
        for word in extract_words(sample) if lang else []:
            for order in range(4):
                counts[lang, order].update(extract_ngrams(word, order))
    scores = {lang: 0.0 for lang, _ in counts}
    for word in extract_words(text):
        for order in (0, 3, 2, 1):
            known_ngrams = [
                g
                for g in extract_ngrams(word, order)
                if any(counts[x, order][g] for x in scores)
            ]
            for lang in scores if known_ngrams else []:
                ngram_counts = counts[lang, order]
                log_probs = [
                    math.log(ngram_counts[g] / ngram_counts.total() or unseen_prob)
                    for g in known_ngrams
                ]
                scores[lang] += sum(log_probs) / len(log_probs)
            if known_ngrams:
                break
    best_lang = max(scores, key=scores.get)
    return best_lang, 1 / sum(
        math.exp(score - scores[best_lang]) for score in scores.values()
    )


def test_scores_match_reference_backoff_model(corpus):
    model = fit_language_model(
        corpus(TRAINING_ROWS, LABELLED_SCHEMA), max_order=3, min_share=0.003
    )
    texts_with_words = [
        "the",
        "DIE cat",
        "thing",
        "größte",
        "好き",
        "ß",
        "жук",
        "und-the 12",
    ]
    texts_with_words.append("ung" * 50_000)
    texts_without_words = [None, "", " 12 + 3! ", "\N{COMBINING ACUTE ACCENT}"]
    rows = identify_languages(
        corpus([(1, text) for text in texts_with_words + texts_without_words]), model
    ).collect()
    for row in rows[: len(texts_with_words)]:
        lang, score = reference_backoff_prediction(row.text, 0.001)
        assert tuple(row.language) == (lang, pytest.approx(score, abs=1e-4)), row.text[
            :20
        ]
    assert [tuple(row.language) for row in rows[len(texts_with_words) :]] == [
        ("und", 0.0)
    ] * len(texts_without_words)


def test_model_fit_on_empty_corpus_predicts_undetermined(corpus):
    model = fit_language_model(corpus([], LABELLED_SCHEMA))
    assert tuple(identify_languages(corpus([(1, "text")]), model).first().language) == (
        "und",
        0.0,
    )
    assert identify_languages(corpus([]), model).collect() == []


def test_held_out_accuracy_meets_threshold(spark, small_data):
    documents = pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    true_labels = {document["doc_id"]: document["lang"] for document in documents}
    rows = document_languages(spark, small_data).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
