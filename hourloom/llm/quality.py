"""Score text quality with a sparse rule ensemble over text statistics.

Follows RuleFit: Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008). Each path in
a boosted forest is a candidate rule. Lasso logistic regression selects a small subset, which is
compiled into one Spark column expression. `str(model)` lists the rules in human-readable form.
"""

import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, pairwise
from operator import add, and_, eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, exp, lit, when

from hourloom.llm.boosting import Condition, fit_forest, prior_log_odds, sigmoid
from hourloom.llm.samples import hash_to_unit_interval, fit_in_task, sample_bottom_k
from hourloom.llm.texts import make_text_udf, text_or_empty
from hourloom.session import workspace

# Common prose punctuation, the remaining ASCII symbols, and sentence terminators.
_PUNCTUATION = ".,;:'\"()-"
_SYMBOLS = "".join(char for char in string.punctuation if char not in _PUNCTUATION)
_SENTENCE_ENDS = (".", "!", "?", '"', "。")
_CLASSES = np.array(
    [
        [chr(byte) in char_class for byte in range(256)]
        for char_class in (
            string.ascii_uppercase,
            string.digits,
            _PUNCTUATION,
            _SYMBOLS,
        )
    ],
    np.float64,
)
# Count distinct words and bigrams per segment; otherwise every long text would look repetitive.
_WORDS_PER_SEGMENT = 128


class TextStatistics(NamedTuple):
    """Text features used by the rules. Shares are ratios over characters, words or non-blank lines."""

    n_words: float
    word_length: float
    line_length: float
    capital_share: float
    digit_share: float
    punctuation_share: float
    symbol_share: float
    plain_word_share: float
    top_word_share: float
    distinct_word_share: float
    distinct_pair_share: float
    doubled_word_share: float
    distinct_line_share: float
    finished_line_share: float


def measure(text: str) -> TextStatistics:
    """Compute statistics over the full text. All values are zero for blank text."""
    words = text.split()
    if not words:
        return TextStatistics(*[0.0] * len(TextStatistics._fields))
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    segments = list(batched(words, _WORDS_PER_SEGMENT))
    byte_counts = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    return TextStatistics(
        len(words),
        sum(map(len, words)) / len(words),
        len(words) / len(lines),
        *(_CLASSES @ byte_counts / len(text)).tolist(),
        sum(map(str.isalpha, words)) / len(words),
        max(Counter(words).values()) / len(words),
        sum(len(set(segment)) for segment in segments) / len(words),
        sum(len(set(pairwise(segment))) + 1 for segment in segments) / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        len(set(lines)) / len(lines),
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) / len(lines),
    )


def text_statistics(text: Column | str) -> Column:
    """Return the `TextStatistics` of a text column as a struct. Null is treated as empty."""
    fields = ", ".join(f"{name}: double" for name in TextStatistics._fields)
    return make_text_udf(measure, f"struct<{fields}>")(text_or_empty(text))


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as the intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[tuple[Condition, ...], float]

    def compile(self, statistics: Column) -> Column:
        """Build a native Spark expression for P(label = 1) from a statistics struct."""

        def build_predicate(feature: int, above: bool, threshold: float) -> Column:
            value = statistics[TextStatistics._fields[feature]]
            return value > threshold if above else value <= threshold

        terms = (
            when(
                reduce(and_, (build_predicate(*cond) for cond in rule)), weight
            ).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-reduce(add, terms, lit(self.intercept))))

    def score(self, text: Column | str) -> Column:
        """Return the probability, from 0 to 1, that a text has label 1.

        The score depends only on the full text, so identical texts get identical scores. Null,
        empty and blank texts are scored with all-zero statistics.
        """
        return self.compile(text_statistics(text))

    def __str__(self) -> str:
        lines = [f"{self.intercept:+.3f} always"]
        for rule, weight in self.weights.items():
            conditions = (
                f"{TextStatistics._fields[feature]} {'>' if above else '<='} {threshold:.4g}"
                for feature, above, threshold in rule
            )
            lines.append(f"{weight:+.3f} if {' and '.join(conditions)}")
        return "\n".join(lines)


def _evaluate_rule(rule: Sequence[Condition], samples: np.ndarray) -> np.ndarray:
    masks = (
        (samples[:, feature] > threshold) == above for feature, above, threshold in rule
    )
    return reduce(and_, masks, np.ones(len(samples), bool))


def _path_to_centred_rule(
    path: Sequence[Condition], samples: np.ndarray
) -> tuple[Condition, ...]:
    """Convert a tree path to a rule that matches the same samples, with centred thresholds.

    Each threshold moves to the midpoint of the nearest values it separates. Conditions that do not
    affect any sample are dropped.
    """
    rule = []
    for position, (feature, above, threshold) in enumerate(path):
        values = samples[
            _evaluate_rule([*rule, *path[position + 1 :]], samples), feature
        ]
        lower = values[values <= threshold]
        higher = values[values > threshold]
        if len(lower) and len(higher):
            rule.append((feature, above, float(lower.max() + higher.min()) / 2))
    return tuple(rule)


def _generate_candidate_rules(
    samples: np.ndarray, labels: np.ndarray
) -> dict[tuple, np.ndarray]:
    """Map candidate rules to their sample masks, keeping the shortest rule per distinct split."""
    forest = fit_forest(samples, labels, n_trees=50, depth=3, rate=0.15)
    rules = [
        _path_to_centred_rule(path, samples)
        for tree in forest.trees
        for path in tree.paths()
    ]
    rules_by_split = {}
    for rule in sorted(rules, key=len):
        mask = _evaluate_rule(rule, samples)
        rules_by_split.setdefault(np.packbits(mask ^ mask[0]).tobytes(), (rule, mask))
    return dict(rules_by_split.values())


def fit_lasso_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise the mean logistic loss plus `penalty` times the L1 norm of the weights.

    The first column is the intercept and is not penalised. Each Newton step is solved by greedy
    coordinate descent, then halved until it lowers the objective (backtracking line search).
    """
    weights, penalties = np.zeros(features.shape[1]), np.full(
        features.shape[1], penalty
    )
    weights[0], penalties[0] = prior_log_odds(labels), 0

    def log_odds(weights: np.ndarray) -> np.ndarray:
        return features[:, weights != 0] @ weights[weights != 0]

    def objective(weights: np.ndarray) -> float:
        losses = np.logaddexp(0, np.where(labels, -1, 1) * log_odds(weights))
        return losses.mean() + penalties @ np.abs(weights)

    for _ in range(30):
        probs = sigmoid(log_odds(weights)).astype(features.dtype)
        gradient = ((probs - labels) @ features / len(features)).astype(float)
        hessian = features.T * (probs * (1 - probs) + 1e-5) @ features / len(features)
        hess_diag, target = hessian.diagonal(), weights.copy()
        for _ in range(1000):
            unpenalised = target - gradient / hess_diag
            best = np.sign(unpenalised) * np.maximum(
                np.abs(unpenalised) - penalties / hess_diag, 0
            )
            coord = np.argmax(hess_diag * (best - target) ** 2)
            gradient += hessian[coord] * (best[coord] - target[coord])
            target[coord] = best[coord]
        max_objective = objective(weights) - 1e-7
        trials = (weights + (target - weights) / 2**halvings for halvings in range(10))
        accepted = next(
            (trial for trial in trials if objective(trial) < max_objective), None
        )
        if accepted is None:
            break
        weights = accepted
    return weights


def _fit(examples: pa.Table, penalty: float) -> tuple[float, dict]:
    """Fit and return the intercept and rule weights for a `RuleEnsemble`."""
    labels = examples["label"].to_numpy() == 1
    samples = np.column_stack(
        [examples[name].to_numpy() for name in TextStatistics._fields]
    )
    if not (rules := _generate_candidate_rules(samples, labels)):
        return prior_log_odds(labels), {}
    features = np.column_stack([np.ones(len(samples), bool), *rules.values()]).astype(
        np.float32
    )
    intercept, *weights = fit_lasso_logistic(features, labels, penalty).tolist()
    return intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_examples: int = 20_000,
    penalty: float = 3e-4,
) -> RuleEnsemble:
    """Fit a rule ensemble on at most `max_examples` labelled documents, sampled by id.

    Labels other than 0 and 1, null ids and ids with conflicting labels are excluded, and rows are
    deduplicated. Unless both classes are present, the model has no rules and scores every text with
    the smoothed rate of label 1, which is 0.5 if there are no examples. Other columns are ignored.
    """
    labelled = (
        labels.select(
            col(id_column).alias("id"), col(label_column).cast("int").alias("label")
        )
        .filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    with workspace(docs.sparkSession) as store:
        labelled = store(
            labelled.join(texts.select("id").distinct(), "id", "left_semi")
        )
        sampled = sample_bottom_k(
            labelled, hash_to_unit_interval("id"), labelled.count(), max_examples
        )
        examples = (
            texts.join(broadcast(sampled), "id")
            .select("id", "label", text_statistics("text").alias("statistics"))
            .distinct()
            .orderBy(hash_to_unit_interval("id"), "statistics")
            .limit(max_examples)
            .select("label", "statistics.*")
        )
        return RuleEnsemble(*fit_in_task(examples, partial(_fit, penalty=penalty)))
