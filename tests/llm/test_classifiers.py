"""Quality, toxicity and language classifiers: held-out accuracy and edge cases. The insults are synthetic test data."""

import itertools
import random
import zlib
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from reeltrace.errors import ConfigurationError
from reeltrace.llm import toxicity
from reeltrace.llm.corpus import in_fold, read_table
from reeltrace.llm.language import (
    identify_languages,
    language_predictions,
    train_language_model,
)
from reeltrace.llm.quality import Gaussian, quality_scores, score_quality
from reeltrace.llm.toxicity import (
    STARTER_LEXICON,
    Lexicon,
    learn_lexicon,
    score_toxicity,
    toxicity_scores,
)
from tests.llm.corpora import SYLLABLES, create_test_df, generate_words
from tests.support import assert_same_rows, read_rows

LABELS = "doc_id long, label int"
LANGUAGES = "text string, lang string"


def held_out(rows, num_folds: int, fold: int):
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % num_folds == fold)
        and 0 <= row.score <= 1
        for row in rows
    )
    return [row for row in rows if row.held_out]


@pytest.mark.parametrize(
    ("query", "label", "fold", "least_recall"),
    [
        (quality_scores, "quality", (5, 0), {0: 0.9, 1: 0.98}),
        (toxicity_scores, "toxic", (3, 1), {0: 0.98, 1: 0.8}),
    ],
)
def test_recall_of_both_classes_on_held_out_labels(
    spark, medium_data, query, label, fold, least_recall
):
    ground_truth = {
        row["doc_id"]: row[label] for row in read_rows(medium_data, "labels")
    }
    rows = held_out(query(spark, medium_data).collect(), *fold)
    for class_id, min_recall in least_recall.items():
        assert (
            mean(
                row.predicted == class_id
                for row in rows
                if ground_truth.get(row.doc_id) == class_id
            )
            >= min_recall
        )


def test_language_accuracy_on_held_out_documents(spark, medium_data):
    ground_truth = {
        row["doc_id"]: row["lang"] for row in read_rows(medium_data, "documents")
    }
    rows = held_out(language_predictions(spark, medium_data).collect(), 4, 2)
    assert mean(row.lang_pred == ground_truth[row.doc_id] for row in rows) >= 0.99


@pytest.mark.parametrize(
    ("query", "fold"),
    [
        (quality_scores, (5, 0)),
        (toxicity_scores, (3, 1)),
        (language_predictions, (4, 2)),
    ],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, small_data, tmp_path, query, fold
):
    label_overrides = {
        "documents": {"lang": F.lit("de")},
        "labels": {name: 1 - F.col(name) for name in ("quality", "toxic")},
    }
    for table, columns in label_overrides.items():
        flipped = {
            name: F.when(in_fold(*fold), value).otherwise(F.col(name))
            for name, value in columns.items()
        }
        read_table(spark, small_data, table).withColumns(flipped).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert_same_rows(query(spark, str(tmp_path)), query(spark, small_data))


def test_log_density_from_cached_factor_matches_closed_form():
    samples = np.random.default_rng(0).normal(size=(30, 4))
    mu = samples.mean(axis=0)
    covariance = np.cov(samples.T)
    squared_distances = np.einsum(
        "ni,ij,nj->n", samples - mu, np.linalg.inv(covariance), samples - mu
    )
    expected = (
        np.log(0.25) - (squared_distances + np.log(np.linalg.det(covariance))) / 2
    )
    assert Gaussian.of(mu, covariance, 0.25).log_density(samples) == pytest.approx(
        expected
    )


def test_quality_handles_edge_cases(spark):
    rng = random.Random(0)
    docs = [
        (
            doc_id,
            ("!!! " if doc_id % 2 else " ").join(
                generate_words(rng, rng.randint(50, 900))
            ),
        )
        for doc_id in range(40)
    ]
    labels = [
        *((doc_id, 1 - doc_id % 2) for doc_id in range(40)),
        (0, 0),
        (2, None),
        (None, 0),
        (99, 1),
    ]
    edge_cases = [
        (50, None),
        (51, ""),
        (None, docs[0][1]),
        docs[1],
        (52, "junk!!! " * 200_000),
    ]
    scores_df = score_quality(
        create_test_df(spark, docs + edge_cases), create_test_df(spark, labels, LABELS)
    )
    expected = [
        *((doc_id, doc_id % 2 == 0) for doc_id in range(40)),
        (None, True),
        *((doc_id, False) for doc_id in (1, 50, 51, 52)),
    ]
    assert_same_rows(scores_df.selectExpr("doc_id", "score > 0.5"), expected)


@pytest.mark.parametrize(
    ("docs", "labels", "scores"),
    [([], [], []), ([(1, "a b")], [], [0.5]), ([(1, "a b")], [(1, 1)], [2 / 3])],
)
def test_quality_with_fewer_than_two_classes(spark, docs, labels, scores):
    scores_df = score_quality(
        create_test_df(spark, docs), create_test_df(spark, labels, LABELS)
    )
    assert [row.score for row in scores_df.collect()] == pytest.approx(scores)


def test_toxicity_handles_obfuscation_allowed_phrases_and_length(spark):
    lexicon = Lexicon(
        {"idiot": 2, "go away": 1, "loss": 1}, ["idiot savant", "an idiot proof"]
    )
    terms_by_text = {
        "you 1D10T!!": ["idiot"],
        "\N{GREEK SMALL LETTER IOTA}d\N{ZERO WIDTH SPACE}i\N{CYRILLIC SMALL LETTER O}t": [
            "idiot"
        ],
        "ｉｄ!ｏｔ$$$ go,\n@way": ["go away", "idiot"],
        "an idiot savant, an idiot-proof idiotic plan of 1055": [],
        "idiot savant idiot": ["idiot"],
        "word " * 200_000 + "idiot": ["idiot"],
        "": [],
        None: [],
    }
    rows = sorted(
        score_toxicity(
            create_test_df(spark, enumerate(terms_by_text)), lexicon
        ).collect()
    )
    assert [row.terms for row in rows] == list(terms_by_text.values())
    assert (
        rows[2].score
        > rows[0].score
        > 0.7
        > rows[5].score
        > rows[3].score
        == rows[7].score
        == 0
    )


def test_lexicon_learns_insult_but_not_other_words_of_duplicated_text(spark):
    rng = random.Random(0)
    texts = [
        " ".join([*generate_words(rng, 30), "zork" if doc_id < 20 else "trash"])
        for doc_id in range(100)
    ]
    texts += ["one rant with zork about bicycles"] * 30
    labels = [
        *((doc_id, int("zork" in text)) for doc_id, text in enumerate(texts)),
        (0, 0),
        (50, None),
        (None, 1),
        (500, 1),
    ]
    docs_df = create_test_df(
        spark, [*enumerate(texts), (500, None), (None, "zork"), (0, texts[0])]
    )
    lexicon = learn_lexicon(docs_df, create_test_df(spark, labels, LABELS))
    assert lexicon.weights["zork"] > 1.5
    assert not {"trash", "bicycles", "rant"} & set(lexicon.weights)
    assert score_toxicity(docs_df, lexicon).where("score >= 0.7").count() == 52


def test_lexicon_learns_thousands_of_terms_and_enforces_size_limit(spark, monkeypatch):
    insults = [
        "zx" + "".join(letters)
        for letters in itertools.product("bcdfghjkmnpqrstv", repeat=3)
    ][:3000]
    prefixes = ("you are a", "what a real", "go home now")
    texts = [
        f"{prefix} {word}"
        for word in [*insults, *["friend"] * 3500]
        for prefix in prefixes
    ]
    docs_df = create_test_df(spark, enumerate(texts))
    labels_df = create_test_df(
        spark,
        [(doc_id, int("zx" in text)) for doc_id, text in enumerate(texts)],
        LABELS,
    )
    lexicon = learn_lexicon(docs_df, labels_df)
    assert set(insults) <= set(lexicon.weights)
    assert_same_rows(
        score_toxicity(docs_df, lexicon).where("score >= 0.7").select("doc_id"),
        zip(range(9000)),
    )
    monkeypatch.setattr(toxicity, "MAX_LEXICON_TERMS", 2999)
    with pytest.raises(ConfigurationError, match="over 2999 words"):
        learn_lexicon(docs_df, labels_df)


def test_leading_symbol_is_treated_as_letter_or_ignored(spark):
    terms_by_text = {
        "hey @idiot": ["idiot"],
        "@sshole": ["asshole"],
        "$moron $cum": ["moron", "scum"],
        "a@idiot @ann": [],
    }
    assert [
        row.terms
        for row in sorted(
            score_toxicity(create_test_df(spark, enumerate(terms_by_text))).collect()
        )
    ] == [*terms_by_text.values()]


def test_toxicity_handles_empty_inputs(spark):
    assert (
        learn_lexicon(create_test_df(spark, []), create_test_df(spark, [], LABELS))
        == STARTER_LEXICON
    )
    assert score_toxicity(create_test_df(spark, [])).isEmpty()
    assert (
        score_toxicity(create_test_df(spark, [(1, "idiot")]), Lexicon({})).first().score
        == 0
    )


def test_language_identification_handles_edge_cases(spark):
    rng = random.Random(0)
    examples = [
        (" ".join(generate_words(rng, 30, language)), language)
        for language in SYLLABLES
        for _ in range(30)
    ]
    examples += [
        ("これは日本語です", "ja"),
        (None, "xx"),
        ("12", "yy"),
        ("unlabelled", None),
    ]
    model = train_language_model(
        create_test_df(spark, examples, LANGUAGES), documents_per_language=20
    )
    assert [classifier.classes for classifier in model.within] == [
        ["de", "en"],
        ["es", "fr"],
        ["ja"],
    ]

    mostly_french = " ".join(
        generate_words(rng, 5000, "de") + generate_words(rng, 100_000, "fr")
    )
    spanish = " ".join(generate_words(rng, 20, "es")).upper()
    docs = [
        (1, None),
        (2, ""),
        (3, "1 + 2 \N{COMBINING ACUTE ACCENT}"),
        (4, mostly_french),
        *[(None, spanish)] * 2,
    ]
    assert_same_rows(
        identify_languages(
            create_test_df(spark, [*docs, (5, "日本語です")]), model
        ).selectExpr("doc_id", "lang_pred", "score > 0"),
        [
            (1, "und", False),
            (2, "und", False),
            (3, "und", False),
            (4, "fr", True),
            (5, "ja", True),
        ]
        + [(None, "es", True)] * 2,
    )
    assert identify_languages(create_test_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("examples", "expected"), [([], ("und", 0)), ([("abc", "en")], ("en", 1))]
)
def test_fewer_than_two_languages(spark, examples, expected):
    model = train_language_model(create_test_df(spark, examples, LANGUAGES))
    assert (
        identify_languages(create_test_df(spark, [(1, "text")]), model).first()[1:]
        == expected
    )
