"""Language identification from character n-grams.

Texts are encoded as TF-IDF vectors of hashed n-grams. A multinomial logistic regression is trained
on them with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013),
whose elastic-net penalty keeps the weights sparse. Probabilities are calibrated by temperature
scaling on held-out examples.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit

from hourloom.llm.samples import hash_to_unit_interval, fit_in_task
from hourloom.llm.texts import (
    make_batch_udf,
    make_text_udf,
    text_or_empty,
    limit_arrow_batch_size,
)

UNDETERMINED = "und"
_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 18
_FEATURES = 1 << _FEATURE_BITS
_CHARACTERS_AT_ONCE = 1 << 18
# Non-letter ASCII characters carry little language signal, so they are mapped to spaces.
_NON_ALPHA_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
# Each example is augmented with excerpts of these lengths so the model also learns short texts.
_EXCERPT_LENGTHS = (16, 64)

SparseVector = tuple[np.ndarray, np.ndarray]


def _hash_ngrams(codepoints: np.ndarray, n_starts: int) -> np.ndarray:
    hashes = np.ones(len(codepoints) + 1, np.uint32)
    ngrams = []
    for offset in range(min(_MAX_NGRAM_LENGTH, len(codepoints))):
        hashes = (hashes[:-1] + codepoints[offset:]) * np.uint32(0x9E3779B1)
        ngrams.append(hashes[:n_starts])
    return (np.concatenate(ngrams) >> np.uint32(32 - _FEATURE_BITS)).view(np.int32)


def count_grams(text: str) -> SparseVector:
    """Return a text's n-gram feature indices and counts, both empty if it has no letters."""
    if not any(map(str.isalpha, text)):
        return np.zeros(0, np.int32), np.zeros(0, np.int32)
    normalized = f" {text.lower()} ".encode().translate(_NON_ALPHA_TO_SPACE).decode()
    codepoints = np.frombuffer(normalized.encode("utf-32-le"), np.uint32)
    codepoints = codepoints[
        np.append(True, (codepoints[1:] != 32) | (codepoints[:-1] != 32))
    ]
    if len(codepoints) <= _CHARACTERS_AT_ONCE:
        features, counts = np.unique(
            _hash_ngrams(codepoints, len(codepoints)), return_counts=True
        )
        return features, counts.astype(np.int32)
    counts = np.zeros(_FEATURES, np.int32)
    for start in range(0, len(codepoints), _CHARACTERS_AT_ONCE):
        chunk = codepoints[start : start + _CHARACTERS_AT_ONCE + _MAX_NGRAM_LENGTH - 1]
        counts += np.bincount(
            _hash_ngrams(chunk, _CHARACTERS_AT_ONCE), minlength=_FEATURES
        )
    return np.flatnonzero(counts).astype(np.int32), counts[counts > 0]


def _tf_idf(features: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> SparseVector:
    values = (1 + np.log(counts.astype(np.float32))) * idf.take(features)
    return features, values / (np.linalg.norm(values) or 1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. `slots` maps each feature to a row of `weights`; row 0 is all zeros."""

    languages: list[str]
    idf: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    temperature: float

    def _logits(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        return (values @ self.weights.take(self.slots.take(features), axis=0)).astype(
            float
        )

    def _identify(self, texts: pa.Array) -> list[tuple[str, float]]:
        predictions = []
        for features, counts in map(count_grams, texts.to_pylist()):
            if len(features) and self.languages:
                logits = self._logits(*_tf_idf(features, counts, self.idf))
                probs = _softmax(logits / self.temperature)
                predictions.append((self.languages[probs.argmax()], probs.max()))
            else:
                predictions.append((UNDETERMINED, 0.0))
        return predictions

    def predict(self, text: Column | str) -> Column:
        """Return a struct with the full text's most likely `lang` and its probability `score`.

        Ties go to the language that sorts first. Returns 'und' with score 0 if the text is null or
        has no letters, or if the model has no languages.
        """
        predict_udf = make_batch_udf(
            lambda: self._identify, "struct<lang: string, score: double>"
        )
        return predict_udf(text_or_empty(text))


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters: learning rate, its smoothing term, L1/L2 penalties and epochs."""

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 2

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + sqrt_n) / self.alpha + self.l2
        )

    def fit(
        self, examples: list[tuple[int, SparseVector]], n_classes: int
    ) -> np.ndarray:
        """Fit a feature-by-class weight matrix on (label, sparse vector) examples."""
        z, n = np.zeros((2, _FEATURES, n_classes), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for index in rng.permutation(len(examples)):
                label, (features, values) = examples[index]
                z_before = z.take(features, axis=0)
                n_before = n.take(features, axis=0)
                weights = self._weights(z_before, np.sqrt(n_before))
                errors = _softmax(values @ weights)
                errors[label] -= 1
                gradient = np.outer(values, errors)
                n[features] = n_after = n_before + gradient**2
                sigma = (np.sqrt(n_after) - np.sqrt(n_before)) / self.alpha
                z[features] = z_before + gradient - sigma * weights
        return self._weights(z, np.sqrt(n))


def _compute_idf(labelled: DataFrame, n_docs: int) -> np.ndarray:
    def count_doc_freq(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freq = np.zeros(_FEATURES, np.int64)
        for batch in batches:
            for features, _ in map(count_grams, batch["text"].to_pylist()):
                doc_freq[features] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freq), "n": doc_freq[doc_freq > 0]}
        )

    limit_arrow_batch_size(labelled.sparkSession)
    partial_counts = labelled.select("text").mapInArrow(
        count_doc_freq, "feature long, n long"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    doc_freq = np.bincount(
        totals["feature"].to_numpy(), totals["n"].to_numpy(), _FEATURES
    )
    return (1 + np.log((1 + n_docs) / (1 + doc_freq))).astype(np.float32)


def _vectorize_with_excerpts(text: str) -> list[SparseVector]:
    middle = len(text) // 2
    excerpts = [
        text[middle : middle + length] for length in _EXCERPT_LENGTHS if length < middle
    ]
    return [vector for vector in map(count_grams, [text, *excerpts]) if len(vector[0])]


def _sample_balanced_examples(
    labelled: DataFrame, class_sizes: dict[str, int], limit: int
) -> DataFrame:
    """Sample roughly the same number of distinct texts per language and count their n-grams."""
    class_size = create_map(*map(lit, chain.from_iterable(class_sizes.items())))[
        col("lang")
    ]
    vectorize_udf = make_text_udf(
        _vectorize_with_excerpts,
        "array<struct<features: array<int>, counts: array<int>>>",
    )
    return (
        labelled.withColumn("turn", hash_to_unit_interval("text") * class_size)
        .filter(col("turn") < limit / len(class_sizes))
        .distinct()
        .select("turn", "lang", vectorize_udf("text").alias("views"))
        .orderBy("turn", "lang")
        .limit(limit)
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes cross-entropy.

    Label smoothing allows for one more error than was observed, so a perfectly classified
    calibration set does not drive the temperature to zero.
    """
    smoothing = 1 / (len(labels) + 2)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - smoothing) + smoothing / logits.shape[1]
    )

    def cross_entropy(temperature: float) -> float:
        return -(targets * np.log(_softmax(logits / temperature) + 1e-300)).sum()

    return float(min(np.geomspace(0.02, 50, 160), key=cross_entropy))


def _fit(
    sample: pa.Table, languages: list[str], idf: np.ndarray, ftrl: FtrlConfig
) -> tuple:
    """Fit and return the slots, weights and temperature of a `LanguageModel`."""
    training = []
    calibration = []
    doc_counts = Counter()
    for language, vectors in zip(sample["lang"].to_pylist(), sample["views"]):
        doc_counts[language] += bool(len(vectors))
        for vector in vectors:
            ngram_counts = (
                vector[name].values.to_numpy() for name in ("features", "counts")
            )
            example = languages.index(language), _tf_idf(*ngram_counts, idf)
            (training if doc_counts[language] % 5 else calibration).append(example)
    weights = ftrl.fit(training, len(languages))
    logits = np.array(
        [values @ weights[features] for _, (features, values) in calibration], float
    )
    labels = np.array([label for label, _ in calibration])
    temperature = fit_temperature(logits, labels) if calibration else 1.0
    is_nonzero = weights.any(axis=1)
    slots = (np.cumsum(is_nonzero) * is_nonzero).astype(np.int32)
    return slots, np.pad(weights[is_nonzero], ((1, 0), (0, 0))), temperature


def fit_languages(
    docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    max_examples: int = 2000,
    ftrl: FtrlConfig = FtrlConfig(),
) -> LanguageModel:
    """Train a language classifier on the documents with a non-null label and text.

    Document frequencies are computed over all such documents. The weights and temperature are
    fitted on a class-balanced sample of at most `max_examples`, with every fifth example held out
    for calibration. Duplicate texts are sampled once. Other columns are ignored. Empty input
    returns a model with no languages.
    """
    labelled = docs.filter(
        col(label_column).isNotNull() & col(text_column).isNotNull()
    ).select(
        col(label_column).cast("string").alias("lang"),
        text_or_empty(text_column).alias("text"),
    )
    class_sizes = dict(
        labelled.groupBy("lang").count().limit(max_examples + 1).collect()
    )
    if len(class_sizes) > max_examples:
        raise ValueError(
            f"{label_column} has more values than max_examples allows examples"
        )
    languages = sorted(class_sizes)
    idf = _compute_idf(labelled, sum(class_sizes.values()))
    if not languages:
        return LanguageModel(
            [], idf, np.zeros(_FEATURES, np.int32), np.zeros((1, 0)), 1.0
        )
    fit = partial(_fit, languages=languages, idf=idf, ftrl=ftrl)
    return LanguageModel(
        languages,
        idf,
        *fit_in_task(
            _sample_balanced_examples(labelled, class_sizes, max_examples), fit
        ),
    )
