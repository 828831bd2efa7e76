"""A text classifier based on averaged subword embeddings (Joulin et al., "Bag of Tricks for Efficient Text
Classification", 2017).

Each text is represented by the mean embedding of its hashed words, word bigrams and character n-grams, which a
softmax layer maps to class probabilities. The model is trained on a bounded sample, then scores the full text of
every document without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.llm.arrays import GOLDEN_RATIO_64
from gridload.llm.runtime import (
    Columns,
    select_keyed_texts,
    with_text_metrics,
    workspace,
)
from gridload.llm.words import WHITESPACE_TABLE, SPACE, TokenizedTexts

_MAX_BUCKET_BITS = 24


@dataclass(frozen=True)
class TrainingConfig:
    """Classifier hyperparameters and sampling limits.

    The model has `2 ** bucket_bits` embeddings of size `dimensions`, regardless of corpus size. It is trained on a
    pseudo-random sample of at most `max_examples` untruncated labelled documents, totalling at most `max_bytes` of
    text. The sample and the model depend on the seed, not on the partitioning.
    """

    classes: int = 2
    dimensions: int = 16
    bucket_bits: int = 19
    longest_ngram: int = 5
    epochs: int = 3
    learning_rate: float = 0.3
    max_examples: int = 4_000
    max_bytes: int = 16 << 20
    seed: int = 1

    def __post_init__(self) -> None:
        if self.classes < 2 or not 0 < self.bucket_bits <= _MAX_BUCKET_BITS:
            raise ValueError(
                f"There must be two classes or more, and 1 to {_MAX_BUCKET_BITS} bucket bits."
            )


@dataclass(frozen=True)
class Model:
    training: TrainingConfig
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train_classifier(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> Model:
    """Train a model on `text` from `docs` and the zero-based `label` from `labels`, joined on `doc_id`.

    Null ids and null or out-of-range labels are ignored, and rows are deduplicated. Null text is treated as empty.
    With no training examples, the model predicts a uniform distribution.
    """
    return fit(*_sample_examples(docs, labels, training), training)


def classify(docs: DataFrame, model: Model) -> DataFrame:
    """Add or replace the `probabilities` column, with one value per class. Does not shuffle.

    Only `text` is used. For null or blank text, the probabilities come from the model's bias alone.
    """
    # Averaging and the output layer are both linear, so only the per-bucket logits need to be broadcast.
    shares = docs.sparkSession.sparkContext.broadcast(model.output @ model.embeddings.T)
    predict = partial(
        _predict_probabilities, shares=shares, bias=model.bias, training=model.training
    )
    return with_text_metrics(docs, "text", predict, "probabilities array<double>")


def _sample_examples(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> tuple[list[bytes], list[int]]:
    texts = select_keyed_texts(docs)
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        F.col("label").between(0, training.classes - 1)
    )
    matched_labels = valid_labels.join(texts, "doc_id", "left_semi").distinct()
    with_sample_key = matched_labels.withColumn(
        "lot", F.xxhash64("doc_id", F.lit(training.seed))
    )
    with workspace(docs.sparkSession) as work:
        sampled_labels = F.broadcast(
            with_sample_key.orderBy("lot", "label").limit(training.max_examples)
        )
        examples = texts.join(sampled_labels, "doc_id").selectExpr(
            "xxhash64(lot, label, variant) AS lot", "label", "text"
        )
        examples = work.stage(examples.distinct())
        sizes = (
            examples.select("lot", F.length("text"))
            .orderBy("lot")
            .limit(training.max_examples)
            .collect()
        )
        selected_keys, remaining_bytes = [], training.max_bytes
        for sample_key, size in sizes:
            if size <= remaining_bytes:
                selected_keys.append(sample_key)
                remaining_bytes -= size
        sample = (
            examples.filter(f"lot IN ({', '.join(map(str, selected_keys)) or 'NULL'})")
            .toArrow()
            .sort_by("lot")
        )
    return sample["text"].to_pylist(), sample["label"].to_pylist()


def fit(
    texts: Sequence[bytes],
    labels: Sequence[int],
    training: TrainingConfig = TrainingConfig(),
) -> Model:
    """Minimize log loss with per-example SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros((1 << training.bucket_bits, training.dimensions), np.float32)
    output = rng.normal(
        0, training.dimensions**-0.5, (training.classes, training.dimensions)
    ).astype(np.float32)
    bias = np.zeros(training.classes, np.float32)
    feature_bags = [_bag_of_features(text, training) for text in texts]

    example_order = np.concatenate(
        [rng.permutation(len(feature_bags)) for _ in range(training.epochs)]
    )
    for step, example_idx in enumerate(example_order.tolist()):
        learning_rate = training.learning_rate * (1 - step / len(example_order))
        buckets, weights = feature_bags[example_idx]
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = weights @ vectors
        error = _softmax(output @ mean_embedding + bias)
        error[labels[example_idx]] -= 1
        if len(buckets):
            # Scale the update so that its effect on the mean embedding is independent of text length.
            vectors -= np.outer(
                weights / (weights @ weights), learning_rate * error @ output
            )
            embeddings[buckets] = vectors
        output -= (
            learning_rate
            / (1 + mean_embedding @ mean_embedding)
            * np.outer(error, mean_embedding)
        )
        bias -= learning_rate / training.dimensions * error
    return Model(training, embeddings, output, bias)


def _bag_of_features(
    text: bytes, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct feature buckets and their relative frequencies."""
    buckets, counts = np.unique(
        np.concatenate([ids for ids, _ in _extract_features([text], training)]),
        return_counts=True,
    )
    return buckets.astype(np.int32), (counts / counts.sum()).astype(np.float32)


def _extract_features(
    texts: Sequence[bytes], training: TrainingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature type, yield the bucket ids in text order and the offsets delimiting each text."""

    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - training.bucket_bits)).view(np.int64)

    words = TokenizedTexts(texts, WHITESPACE_TABLE)
    yield to_buckets(words.hashes), words.bounds
    bigram_starts, bigram_hashes = words.ngrams(2)
    # All repeated-word bigrams share one embedding, so repetition is detected even for words unseen in training.
    bigram_hashes[words.hashes[bigram_starts] == words.hashes[bigram_starts + 1]] = 0
    yield to_buckets(bigram_hashes), np.searchsorted(bigram_starts, words.bounds)

    # Character n-grams never cross words. The surrounding spaces act as word boundary markers.
    decoded = [
        text.translate(WHITESPACE_TABLE).decode(errors="replace") for text in texts
    ]
    code_points = np.frombuffer(" ".join(["", *decoded, ""]).encode("utf-32-le"), "<u4")
    offsets = np.cumsum([0, *(len(text) + 1 for text in decoded)])
    in_word = code_points != SPACE
    hashes, is_valid = (
        code_points[:-1] * GOLDEN_RATIO_64 + code_points[1:]
    ) * GOLDEN_RATIO_64, np.ones(len(code_points) - 1, bool)
    for length in range(3, training.longest_ngram + 1):
        hashes, is_valid = (
            hashes[:-1] + code_points[length - 1 :]
        ) * GOLDEN_RATIO_64, is_valid[:-1] & in_word[length - 2 : -1]
        starts = np.flatnonzero(is_valid)
        yield to_buckets(hashes[starts]), np.searchsorted(starts, offsets)


def _predict_probabilities(
    texts: Sequence[bytes],
    shares: Broadcast,
    bias: np.ndarray,
    training: TrainingConfig,
) -> Columns:
    logit_sums = np.zeros((len(texts), training.classes))
    feature_counts = np.zeros(len(texts))
    for buckets, bounds in _extract_features(texts, training):
        feature_counts += np.diff(bounds)
        nonempty_idx = np.flatnonzero(np.diff(bounds))
        for label, bucket_logits in enumerate(shares.value):
            logit_sums[nonempty_idx, label] += np.add.reduceat(
                bucket_logits[buckets], bounds[nonempty_idx], dtype=np.float64
            )
    return {
        "probabilities": _softmax(
            logit_sums / np.maximum(feature_counts, 1)[:, None] + bias
        ).tolist()
    }


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
