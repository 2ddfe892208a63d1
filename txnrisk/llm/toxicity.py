"""Toxicity scoring by compression distance to toxic and non-toxic zstandard dictionaries.

Abuse is usually a few words in otherwise ordinary prose, so compressing whole texts dilutes the
signal. Each word is therefore compressed as a separate token, and the toxic dictionary is trained
contrastively: it holds the most discriminative tokens, not the most frequent ones. A token is a
*hit* when its compressed size with the toxic dictionary is both small and clearly smaller than
with the non-toxic one. Hits are counted over a grid of such thresholds, and a logistic regression
on out-of-fold features learns the weight of each threshold.

An insult has many inflected forms, and a small labelled set contains each at most once. The first
bytes of each word, its *stem*, are therefore a second token type with its own dictionary pair.
"""

import heapq
import itertools
import math
import zlib
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, octet_length

from txnrisk.llm.compression import CompressedSizeCalculator, split_normalized_words
from txnrisk.llm.corpus import text_or_empty
from txnrisk.llm.workers import TransientCacheMixin, BoundedCache, make_broadcast_udf
from txnrisk.operators.frames import create_literal_df
from txnrisk.operators.sampling import bounded_sample
from txnrisk.session import checkpoint

THRESHOLD = 0.3

# Hit thresholds: (max compressed bytes with the toxic dictionary, min bytes saved).
_THRESHOLD_GRID = list(itertools.product((2, 3, 4, 5, 6, 8), (1, 2, 3, 4, 5)))
# Lookup table from a token's size and saving, packed into one byte, to the thresholds it meets.
_MEETS_THRESHOLDS = np.array(
    [
        [
            code >> 4 <= max_size and code & 15 >= min_saving
            for max_size, min_saving in _THRESHOLD_GRID
        ]
        for code in range(256)
    ],
    dtype=float,
)
_FOLDS = 3
_MIN_LIFT = 8
_MIN_WORD_EVIDENCE = 8.0
_MIN_STEM_EVIDENCE = 6.0
_STEM_BYTES = 5
# Cap a stem's count per text so no single text dominates. It must also occur in two toxic texts.
_MAX_PER_TEXT = 3
_RIDGE_PENALTY = 0.3
_MODEL_SCHEMA = {
    "of_words": "array<binary>",
    "of_stems": "array<binary>",
    "weights": "array<double>",
}


class _Example(NamedTuple):
    words: tuple[bytes, ...]
    toxic: int
    fold: int


@dataclass
class Dictionaries(TransientCacheMixin):
    """The raw content of the toxic and non-toxic compression dictionaries."""

    toxic: bytes
    ordinary: bytes

    @cached_property
    def _cells(self) -> BoundedCache:
        toxic = CompressedSizeCalculator(self.toxic)
        ordinary = CompressedSizeCalculator(self.ordinary)
        overhead = toxic.length(b" ")

        def pack_size_and_saving(token: bytes) -> int:
            padded = b" %b " % token
            size = toxic.length(padded)
            saving = ordinary.length(padded) - size
            return min(max(size - overhead, 0), 15) << 4 | min(max(saving, 0), 15)

        return BoundedCache(pack_size_and_saving, 600_000)

    def hits(self, tokens: Iterable[bytes]) -> np.ndarray:
        """Count the tokens that are hits at each threshold."""
        codes = np.frombuffer(bytes(map(self._cells.__getitem__, tokens)), np.uint8)
        return np.bincount(codes, minlength=256) @ _MEETS_THRESHOLDS


def _extract_stems(words: Iterable[bytes]) -> list[bytes]:
    return [word[:_STEM_BYTES] for word in words if len(word) >= _STEM_BYTES]


class Lexicon(NamedTuple):
    """The dictionary pairs for words and for stems."""

    of_words: Dictionaries
    of_stems: Dictionaries

    def evidence(self, words: Collection[bytes]) -> np.ndarray:
        """Build features from distinct words: hit counts, hit densities, word count and bias."""
        hits = np.concatenate(
            [self.of_words.hits(words), self.of_stems.hits(_extract_stems(words))]
        )
        density = 10 * np.sqrt(hits / (len(words) + 20))
        return np.concatenate(
            [np.log1p(hits), density, [math.log1p(len(words)) / 3, 5]]
        )


@dataclass
class ToxicityModel:
    """A lexicon and the calibrated logistic regression weights for its features."""

    lexicon: Lexicon
    weights: np.ndarray

    def __call__(self, text: str) -> float:
        """Return the probability that a text is toxic."""
        words = set(split_normalized_words(text))
        return (
            float(_sigmoid(self.lexicon.evidence(words) @ self.weights))
            if words
            else 0.0
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a Parquet table. The path must not already exist."""
        contents = ([pair.toxic, pair.ordinary] for pair in self.lexicon)
        create_literal_df(
            spark, [(*contents, self.weights)], _MODEL_SCHEMA
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by ``save``."""
        *contents, weights = spark.read.parquet(path).select(*_MODEL_SCHEMA).first()
        return cls(
            Lexicon(*itertools.starmap(Dictionaries, contents)), np.array(weights)
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _build_dictionary_content(ranked_tokens: Iterable[bytes], max_bytes: int) -> bytes:
    """Join the top-ranked tokens that fit, padded so every match offset costs the same."""
    return (
        b" ".join(reversed(list(ranked_tokens)))[-max_bytes:]
        + b" "
        + b"\xff" * 2 ** max_bytes.bit_length()
    )


def _train_dictionaries(
    examples: Sequence[_Example],
    extract_tokens: Callable[[Iterable[bytes]], list[bytes]],
    min_score: float,
    dictionary_bytes: int,
) -> Dictionaries:
    ordinary_counts, toxic_counts = counts_by_label = Counter(), Counter()
    n_words, toxic_doc_freq = [0, 0], Counter()
    for words, toxic, _ in examples:
        token_counts = Counter(extract_tokens(words))
        counts_by_label[toxic].update(
            {token: min(n, _MAX_PER_TEXT) for token, n in token_counts.items()}
        )
        n_words[toxic] += len(words)
        if toxic:
            toxic_doc_freq.update(token_counts.keys())

    def log_likelihood_ratio(token: bytes) -> float:
        """Score a token against label independence; 0 if its toxic support or lift is too low."""
        counts = ordinary_counts[token], toxic_counts[token]
        if (
            toxic_doc_freq[token] < 2
            or counts[1] * n_words[0] < _MIN_LIFT * counts[0] * n_words[1]
        ):
            return 0.0
        pooled_rate = sum(counts) / sum(n_words)
        return sum(
            n * math.log(n / (total * pooled_rate))
            for n, total in zip(counts, n_words)
            if n
        )

    toxic_scores = {
        token: score
        for token in toxic_counts
        if (score := log_likelihood_ratio(token)) >= min_score
    }
    common_tokens = (
        token for token, _ in ordinary_counts.most_common() if token not in toxic_scores
    )
    return Dictionaries(
        _build_dictionary_content(
            sorted(toxic_scores, key=toxic_scores.get, reverse=True), dictionary_bytes
        ),
        _build_dictionary_content(common_tokens, dictionary_bytes),
    )


def _train_lexicon(examples: Sequence[_Example], dictionary_bytes: int) -> Lexicon:
    return Lexicon(
        _train_dictionaries(examples, list, _MIN_WORD_EVIDENCE, dictionary_bytes),
        _train_dictionaries(
            examples, _extract_stems, _MIN_STEM_EVIDENCE, dictionary_bytes
        ),
    )


def _calibrate(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularized logistic regression by Newton's method and return its weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(20):
        probs = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (probs - labels)) + _RIDGE_PENALTY * weights
        )
        hessian = (features.T * (sample_weights * probs * (1 - probs))) @ features
        weights -= np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
    return weights


def _find_size_cutoff(sizes: Iterable[int], sample_bytes: int) -> float:
    """Return the first text size that overflows the byte budget, taking texts shortest first."""
    sorted_sizes = sorted(sizes)
    running_totals = zip(sorted_sizes, itertools.accumulate(sorted_sizes))
    return next(
        (size for size, total in running_totals if total > sample_bytes), math.inf
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, sample_size: int, sample_bytes: int
) -> list[_Example]:
    sampled_labels = broadcast(bounded_sample(labels, sample_size, by=["toxic"]))
    labelled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    size = octet_length("text")
    sample_df = checkpoint(
        labelled_docs.groupBy("doc_id", "toxic")
        .agg(F.max(text_or_empty()).alias("text"))
        .filter(size > 0)
    )
    cutoff = _find_size_cutoff(
        (row[0] for row in sample_df.select(size).collect()), sample_bytes
    )
    return _drop_near_duplicates(
        sample_df.filter(size < cutoff).select("text", "toxic").collect()
    )


def _drop_near_duplicates(texts: Iterable[tuple[str, int]]) -> list[_Example]:
    """Drop near-duplicates, which would make every rare word in a toxic text look predictive."""
    vocabulary: dict[bytes, bytes] = {}
    examples, seen_hashes = [], set()
    for text, toxic in sorted(texts):
        words = split_normalized_words(text)
        sketch = heapq.nsmallest(
            8, {zlib.crc32(a + b) for a, b in itertools.pairwise(words)}
        )
        if 2 * len(seen_hashes.intersection(sketch)) <= len(sketch):
            distinct_words = (
                vocabulary.setdefault(word, word) for word in dict.fromkeys(words)
            )
            examples.append(
                _Example(tuple(distinct_words), toxic, len(examples) % _FOLDS)
            )
        seen_hashes.update(sketch)
    return sorted(examples, key=lambda example: example.fold)


def _fit(
    examples: Sequence[_Example], toxic_rate: float, dictionary_bytes: int
) -> ToxicityModel:
    features = []
    for fold, held_out in itertools.groupby(examples, lambda example: example.fold):
        fold_lexicon = _train_lexicon(
            [example for example in examples if example.fold != fold], dictionary_bytes
        )
        features += [fold_lexicon.evidence(example.words) for example in held_out]

    labels = np.array([example.toxic for example in examples])
    sample_weights = (
        np.where(labels, toxic_rate, 1 - toxic_rate) / np.bincount(labels)[labels]
    )
    weights = _calibrate(np.array(features), labels, sample_weights * len(examples))
    return ToxicityModel(_train_lexicon(examples, dictionary_bytes), weights)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 6000,
    sample_bytes: int = 24 << 20,
    dictionary_bytes: int = 60_000,
) -> ToxicityModel:
    """Train a model on ``labels`` (``doc_id``, ``toxic``) and the texts of those documents.

    Samples at most ``sample_size`` documents per label. Whole texts are taken, shortest first,
    up to ``sample_bytes``; scores are calibrated to the toxic rate across all labels. Labels
    other than 0 or 1, null ids and empty texts are ignored, and near-duplicates count once.
    With no training examples, every text scores 0.
    """
    labels = labels.select("doc_id", col("toxic").cast("int"))
    labels = labels.filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
    examples = _sample_examples(docs, labels, sample_size, sample_bytes)
    if not examples:
        zero_score_weights = np.append(np.zeros(4 * len(_THRESHOLD_GRID) + 1), -np.inf)
        return ToxicityModel(_train_lexicon([], dictionary_bytes), zero_score_weights)
    return _fit(examples, labels.agg(avg("toxic")).first()[0], dictionary_bytes)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 when ``score >= threshold``.

    Scores depend only on the full text and need no shuffle. A text without words, such as a
    null or empty one, scores 0. Duplicate rows get the same score, empty input gives empty
    output, and existing ``score`` and ``predicted`` columns are overwritten.
    """
    score_udf = make_broadcast_udf(docs.sparkSession, model, "double")
    scored_df = docs.withColumn("score", score_udf(text_or_empty()))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
