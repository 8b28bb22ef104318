"""Hierarchical language identification: predict the language family, then the language within that family.

Both stages use one-vs-one linear SVMs on hashed character n-grams. Pairwise classifiers can focus on the few features
that distinguish closely related languages, such as Spanish and Portuguese.
"""

import itertools
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltrace.errors import ConfigurationError
from reeltrace.llm.batches import (
    sizes_to_bounds,
    decode_texts,
    map_characters,
    bounds_to_parent_indices,
    pieces,
)
from reeltrace.llm.corpus import (
    typed_literal,
    create_literal_table,
    in_fold,
    read_table,
    unit_hash,
)
from reeltrace.operators.rows import spread

UNDETERMINED = "und"

# ISO 639-1 codes of closely related languages. Each unlisted language is treated as its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "finnic": ("et", "fi"),
    "malayic": ("id", "ms"),
}

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 13
DOCUMENTS_PER_LANGUAGE = 1000

# Each classifier has one weight per feature, so this caps the model size at 64 MB.
MAX_CLASSIFIERS = 2000

# A prediction on the decision boundary in both stages scores 0.25.
MIN_SCORE = 0.3

_NUM_FEATURES = 1 << FEATURE_BITS
_VECTOR_BATCH_SIZE = 32
_SVM_COST = 10.0
_MAX_EPOCHS = 50
_CONVERGENCE_TOLERANCE = 0.01
_CONFIDENCE_PER_MARGIN = 4.0


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One linear SVM per pair of ``classes``.

    Each SVM is a column of ``weights``, with the bias last. A positive margin favours the first class of the pair.
    """

    classes: list[str]
    weights: np.ndarray

    def decide(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's top-voted class index and a confidence based on that class's smallest margin.

        Ties are broken by the largest sum of margins, then by class order.
        """
        first, second = np.triu_indices(len(self.classes), 1)
        margins = np.zeros((len(vectors), len(self.classes), len(self.classes)))
        margins[:, first, second] = vectors @ self.weights[:-1] + self.weights[-1]
        margins[:, second, first] = -margins[:, first, second]
        predictions = np.argmax(
            (margins > 0).sum(axis=2) + np.arctan(margins.sum(axis=2)) / 4, axis=1
        )
        predicted_margins = margins[np.arange(len(vectors)), predictions]
        predicted_margins[np.arange(len(vectors)), predictions] = np.inf
        return predictions, 0.5 + 0.5 * np.tanh(
            _CONFIDENCE_PER_MARGIN * predicted_margins.min(axis=1) / 2
        )


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier (``between``) and one language classifier per family (``within``).

    Both are empty if there was no usable training data.
    """

    between: OneVsOneClassifier
    within: list[OneVsOneClassifier]

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and ``score`` (0 to 1). Null or letterless text gets ``und`` and 0."""

        def predict_batch(texts: pa.Array) -> pa.Array:
            languages = np.full(len(texts), UNDETERMINED, object)
            scores = np.zeros(len(texts))
            for chunk in (
                pieces(texts, max_rows=_VECTOR_BATCH_SIZE) if self.within else ()
            ):
                vectors = _vectorize(texts[chunk])
                families, family_confidence = self.between.decide(vectors)
                families[~vectors.any(axis=1)] = -1
                for family, classifier in enumerate(self.within):
                    rows = np.flatnonzero(families == family)
                    predictions, language_confidence = classifier.decide(vectors[rows])
                    languages[chunk][rows] = np.array(classifier.classes, object)[
                        predictions
                    ]
                    scores[chunk][rows] = (
                        family_confidence[rows] * language_confidence
                    ).round(9)
            return pa.StructArray.from_arrays(
                [pa.array(languages, pa.string()), scores], ["lang_pred", "score"]
            )

        return F.arrow_udf(predict_batch, "lang_pred string, score double")(text)


def has_letter(text: Column) -> Column:
    """Return whether ``text`` contains a letter in any script."""
    return text.rlike(r"\p{L}")


def train_language_model(
    labelled_docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
) -> LanguageModel:
    """Train on at most ``documents_per_language`` distinct texts per language from ``labelled_docs(text, lang)``.

    Texts are sampled by hash and are not truncated. Rows without a language or without letters are ignored. Each
    pairwise classifier is trained in its own task.
    """
    valid_df = labelled_docs.select("text", "lang").where(
        (F.col("lang") != UNDETERMINED) & has_letter(F.col("text"))
    )
    valid_df = valid_df.withColumn("draw", unit_hash("text"))
    counts = dict(
        valid_df.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .limit(MAX_CLASSIFIERS + 1)
        .collect()
    )
    family_by_language = {
        language: name for name, languages in families.items() for language in languages
    }
    members: dict[str, list[str]] = {}
    for language in sorted(counts):
        members.setdefault(
            family_by_language.get(language, f"isolate {language}"), []
        ).append(language)

    class_groups = [
        members,
        *(
            {language: [language] for language in languages}
            for languages in members.values()
        ),
    ]
    if (
        sum(len(classes) * (len(classes) - 1) // 2 for classes in class_groups)
        > MAX_CLASSIFIERS
    ):
        raise ConfigurationError(
            f"these languages need over {MAX_CLASSIFIERS} machines; group them into families"
        )
    class_pairs = [
        pair
        for classes in class_groups
        for pair in itertools.combinations(classes.values(), 2)
    ]
    weights = iter(
        _train_classifiers(
            _sample_per_language(valid_df, counts, documents_per_language),
            class_pairs,
            documents_per_language,
        )
    )

    def build_classifier(classes: Mapping[str, list[str]]) -> OneVsOneClassifier:
        columns = [next(weights) for _ in itertools.combinations(classes, 2)]
        return OneVsOneClassifier(
            list(classes),
            np.array(columns, np.float32).reshape(-1, _NUM_FEATURES + 1).T,
        )

    family_classifier, *language_classifiers = map(build_classifier, class_groups)
    return LanguageModel(family_classifier, language_classifiers)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict ``lang_pred`` and ``score`` for each row of ``docs(doc_id, text)``, using only its full text.

    Null texts and texts without letters get ``und``, as do all texts if the model is empty. Rows are classified
    independently, regardless of id. Other columns are ignored, and empty input produces empty output.
    """
    return docs.select("doc_id", model.predict(F.col("text")).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows of ``docs(text, lang, ...)`` whose language is identified with a score of at least ``min_score``.

    A null ``lang`` is filled with the prediction. If the model is empty, only texts without letters are dropped.
    """
    if not model.within:
        return docs.where(has_letter(F.col("text")))
    # F.inline keeps Spark from copying the prediction into the filter, which would compute it twice.
    scored_df = docs.select(
        F.struct("*").alias("record"), F.inline(F.array(model.predict(F.col("text"))))
    )
    filtered_df = scored_df.where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )
    filled_record = F.col("record").withField(
        "lang", F.coalesce("record.lang", "lang_pred")
    )
    return filtered_df.select(filled_record.alias("record")).select("record.*")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. A quarter of the documents are ``held_out`` from training."""
    held_out = in_fold(4, 2)
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _sample_per_language(
    docs: DataFrame, counts: dict[str, int], limit: int
) -> DataFrame:
    """Return the ``limit`` distinct texts with the lowest hashes per language, with their ``rank``.

    Pre-filtering by hash limits the shuffle to about twice that many distinct texts.
    """
    cutoffs = typed_literal(
        {language: 2 * limit / count for language, count in counts.items()},
        "map<string, double>",
    )
    candidates = docs.where(
        F.col("draw") < F.try_element_at(cutoffs, "lang")
    ).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    return candidates.withColumn("rank", rank).where(F.col("rank") <= limit)


def _train_classifiers(
    sample: DataFrame, class_pairs: list[tuple[list[str], list[str]]], limit: int
) -> list[np.ndarray]:
    """Fit SVM weights for each class pair. A class's ``limit`` of documents is split evenly among its languages."""
    assignments = [
        {
            "machine": classifier_id,
            "sign": sign,
            "lang": language,
            "quota": max(1, limit // len(languages)),
        }
        for classifier_id, pair in enumerate(class_pairs)
        for sign, languages in zip((1, -1), pair, strict=True)
        for language in languages
    ]
    assignments = create_literal_table(
        sample.sparkSession,
        assignments,
        "machine: int, sign: int, lang: string, quota: int",
    )
    schema = "lang string, rank int, features array<int>, values array<float>"
    vectors = (
        spread(sample, "lang", "rank")
        .select("lang", "rank", "text")
        .mapInArrow(_sparse_vectors, schema)
    )
    examples = vectors.join(F.broadcast(assignments), "lang").where("rank <= quota")
    weights_df = (
        spread(examples, "machine")
        .groupBy("machine")
        .applyInArrow(_fit_linear_svm, "machine int, weights binary")
    )
    return [
        np.frombuffer(row.weights, np.float32) for row in sorted(weights_df.collect())
    ]


def _encode_character(character: str) -> int:
    """Return a letter's lowercase code point, a combining mark's negated code point, or 0 for a word separator."""
    if character.isalpha():
        return ord(character.lower()[0])
    return -ord(character) if unicodedata.category(character).startswith("M") else 0


def _vectorize(texts: pa.Array) -> np.ndarray:
    """Return unit-norm vectors of square-rooted hashed n-gram frequencies. Texts without letters get a zero vector."""
    padding = " " * (MAX_NGRAM_LENGTH - 1)
    char_codes, bounds = map_characters(
        [text + padding for text in decode_texts(texts)], _encode_character
    )
    contains_letters = np.maximum.reduceat(char_codes, bounds[:-1]) > 0
    char_codes = char_codes.astype(np.uint32)
    row_offsets = bounds_to_parent_indices(bounds) << FEATURE_BITS
    counts = np.zeros(len(texts) << FEATURE_BITS, np.int64)
    ngram_hashes = np.zeros(len(char_codes), np.uint32)
    for _ in range(MAX_NGRAM_LENGTH):
        ngram_hashes = (
            np.roll(ngram_hashes ^ (ngram_hashes >> 15), 1) + char_codes
        ) * np.uint32(0x9E3779B1)
        counts += np.bincount(
            row_offsets + (ngram_hashes >> (32 - FEATURE_BITS)), minlength=len(counts)
        )
    counts = counts.reshape(len(texts), _NUM_FEATURES)
    # N-grams containing only word separators hash to feature 0.
    counts[:, 0] = 0
    return np.sqrt(
        counts * (contains_letters / np.maximum(counts.sum(axis=1), 1))[:, None]
    )


def _sparse_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in pieces(batch["text"], max_rows=_VECTOR_BATCH_SIZE):
            vectors = _vectorize(batch["text"][chunk])
            vectors = np.column_stack([vectors, np.ones(len(vectors))]).astype(
                np.float32
            )
            rows, features = np.nonzero(vectors)
            bounds = sizes_to_bounds(np.bincount(rows)).astype(np.int32)
            yield pa.record_batch(
                {
                    "lang": batch["lang"][chunk],
                    "rank": batch["rank"][chunk],
                    "features": pa.ListArray.from_arrays(
                        bounds, features.astype(np.int32)
                    ),
                    "values": pa.ListArray.from_arrays(bounds, vectors[rows, features]),
                }
            )


def _fit_linear_svm(examples: pa.Table) -> pa.Table:
    """Fit a linear SVM with hinge loss using dual coordinate descent (Hsieh et al., 2008)."""
    examples = examples.sort_by([("lang", "ascending"), ("rank", "ascending")])
    split_indices = np.cumsum(pc.list_value_length(examples["features"]).to_numpy())[
        :-1
    ]
    features = np.split(
        pc.list_flatten(examples["features"]).to_numpy().astype(np.intp), split_indices
    )
    values = np.split(
        pc.list_flatten(examples["values"]).to_numpy().astype(float), split_indices
    )
    labels = examples["sign"].to_pylist()
    weights = np.zeros(_NUM_FEATURES + 1)
    duals = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for row in rng.permutation(len(labels)):
            negative_gradient = 1 - labels[row] * (weights[features[row]] @ values[row])
            dual = min(
                max(duals[row] + negative_gradient / (values[row] @ values[row]), 0.0),
                _SVM_COST,
            )
            if dual != duals[row]:
                weights[features[row]] += (
                    (dual - duals[row]) * labels[row] * values[row]
                )
                max_step, duals[row] = max(max_step, abs(dual - duals[row])), dual
        if max_step < _CONVERGENCE_TOLERANCE:
            break
    return pa.table(
        {
            "machine": examples["machine"][:1],
            "weights": [weights.astype(np.float32).tobytes()],
        }
    )
