"""A quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader.

A document's features are the relative frequencies of its word n-grams and word *shape* n-grams. A shape encodes a
word's character classes and whether it repeats the previous word. Shapes let patterns such as navigation menus,
all-caps text and repeated words generalise to words and languages absent from the labelled data.

Training uses FTRL-Proximal (McMahan et al., 2013) with iterative parameter mixing: in each pass, every learner
starts from the shared state and trains on its own partition, and Spark averages the updates.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewatch.llm.arrays import sum_segments, mix64
from gradewatch.llm.columns import iter_text_chunks, make_text_udf, with_struct_fields
from gradewatch.llm.examples import sample_labelled_examples
from gradewatch.llm.staging import shuffle_cleanup, staging
from gradewatch.llm.words import Words, iter_ngram_hashes, split_words

THRESHOLD = 0.5
# The training state has two doubles per slot, so no broadcast exceeds 64 MB.
MAX_FEATURE_BITS = 22

# Character classes used in word shapes, one bit each. Any other ASCII character counts as a symbol.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
)
_SYMBOL = 1 << len(_CHAR_CLASSES)
_BEYOND_ASCII = 2 << len(_CHAR_CLASSES)


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters of the quality classifier."""

    max_training_rows: int = 20_000
    """Maximum number of labelled documents used for training. Larger inputs are downsampled using ``seed``."""
    order: int = 2
    feature_bits: int = 18
    rows_per_learner: int = 2_500
    passes: int = 3
    alpha: float = 1.0
    """The learning rate of a weight is alpha / (beta + the L2 norm of its past gradients)."""
    beta: float = 0.05
    l1: float = 0.001
    l2: float = 0.001
    seed: int = 42

    def __post_init__(self) -> None:
        if not 1 <= self.feature_bits <= MAX_FEATURE_BITS:
            raise ValueError(f"feature_bits must be between 1 and {MAX_FEATURE_BITS}")


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier. ``weights`` holds one weight per feature slot, followed by the intercept."""

    weights: np.ndarray
    settings: QualitySettings


def fit_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train the classifier on labelled documents. ``labels`` has ``doc_id`` and ``label`` (1 for high quality).

    Null labels are ignored and duplicate ids count once. With no training examples, every score is 0.5.
    Partitioning and example order are derived from the ids, so the model does not depend on cluster size.
    """
    # Row 0 is FTRL's z, the adjusted sum of gradients; row 1 is its n, the sum of squared gradients.
    state = np.zeros((2, (1 << settings.feature_bits) + 1))
    with staging(docs.sparkSession, "quality") as stage:
        examples = stage(
            sample_labelled_examples(
                docs, labels, settings.max_training_rows, settings.seed
            )
        )
        n_learners = math.ceil(examples.count() / settings.rows_per_learner)
        for epoch in range(settings.passes if n_learners else 0):
            state += _compute_mean_update(examples, state, n_learners, epoch, settings)
    return QualityModel(_compute_ftrl_weights(state, settings), settings)


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the whole text is high quality, and ``predicted``, 1 if ``score`` >= 0.5.

    Rows are scored independently, without a shuffle. Null or empty text is scored from the intercept alone.
    """
    scored = with_struct_fields(docs, _score(docs, model))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_good_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that ``with_quality`` would classify as high quality, unchanged."""
    return docs.filter(_score(docs, model)["score"] >= THRESHOLD)


def _score(docs: DataFrame, model: QualityModel) -> Column:
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    settings = model.settings

    def predict_probabilities(texts: pa.Array) -> list[np.ndarray]:
        words = split_words(texts)
        weights = broadcast_weights.value
        sums = sum_segments(
            weights[hash_features(words, settings)].sum(axis=0), words.offsets
        )
        return [_logistic(weights[-1] + sums / np.maximum(words.counts, 1))]

    return make_text_udf(predict_probabilities, "score double")("text")


def hash_features(words: Words, settings: QualitySettings) -> np.ndarray:
    """Return the feature slots of the n-grams ending at each word: one row per n-gram type, one column per word."""
    hashes = words.hashes()
    return np.array(
        [
            (ngram_hashes >> (64 - settings.feature_bits)).view(np.int64)
            for tokens in (hashes, _shape_hashes(words, hashes))
            for ngram_hashes in iter_ngram_hashes(tokens, words.offsets, settings.order)
        ]
    )


def _classify_byte(value: int) -> int:
    if chr(value) in string.whitespace:
        return 0
    matching_masks = (
        1 << bit for bit, chars in enumerate(_CHAR_CLASSES) if chr(value) in chars
    )
    return next(matching_masks, _SYMBOL if value < 128 else _BEYOND_ASCII)


_CHAR_CLASS_TABLE = bytes(map(_classify_byte, range(256)))


def _shape_hashes(words: Words, hashes: np.ndarray) -> np.ndarray:
    char_classes = np.frombuffer(words.data.translate(_CHAR_CLASS_TABLE), np.uint8)
    word_class_masks = np.bitwise_or.reduceat(char_classes, words.starts).astype(
        np.int64
    )
    is_repeat = hashes == np.roll(hashes, 1)
    is_repeat[words.offsets[words.offsets < len(hashes)]] = False
    return mix64(
        (word_class_masks << 8 | char_classes[words.ends - 1]) << 1 | is_repeat
    )


def _compute_mean_update(
    examples: DataFrame,
    state: np.ndarray,
    n_learners: int,
    epoch: int,
    settings: QualitySettings,
) -> np.ndarray:
    """Reshuffle the examples, train one learner per partition from ``state``, and return the mean update."""
    spark = examples.sparkSession
    broadcast_state = spark.sparkContext.broadcast(state)

    def train_partition(batches):
        local_state = broadcast_state.value.copy()
        for batch in batches:
            for rows in iter_text_chunks(batch["text"]):
                apply_ftrl_updates(
                    local_state,
                    batch["text"][rows],
                    batch["label"][rows].to_pylist(),
                    settings,
                )
        local_state -= broadcast_state.value
        slots = np.flatnonzero(local_state.any(axis=0))
        yield pa.record_batch(
            {"slot": slots, "z": local_state[0, slots], "n": local_state[1, slots]}
        )

    shuffle_key = F.hash(F.lit(settings.seed), F.lit(epoch), "doc_id")
    shuffled = examples.repartitionById(n_learners, shuffle_key).sortWithinPartitions(
        shuffle_key, "doc_id"
    )
    updates = shuffled.mapInArrow(train_partition, "slot long, z double, n double")
    with shuffle_cleanup(spark):
        summed = (
            updates.groupBy("slot")
            .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
            .toArrow()
        )
    broadcast_state.destroy()
    total_update = np.zeros_like(state)
    total_update[:, summed["slot"].to_numpy()] = (
        summed["z"].to_numpy(),
        summed["n"].to_numpy(),
    )
    return total_update / n_learners


def apply_ftrl_updates(
    state: np.ndarray, texts: pa.Array, labels: list[int], settings: QualitySettings
) -> None:
    """Update ``state`` in place, one example at a time."""
    words = split_words(texts)
    all_slots = hash_features(words, settings)
    intercept_slot = state.shape[1] - 1
    for start, end, label in zip(
        words.offsets[:-1], words.offsets[1:], labels, strict=True
    ):
        slots, counts = np.unique(all_slots[:, start:end], return_counts=True)
        slots = np.append(slots, intercept_slot)
        values = np.append(counts / max(end - start, 1), 1.0)
        z, n = active_state = state[:, slots]
        weights = _compute_ftrl_weights(active_state, settings)
        gradient = (_logistic((weights * values).sum()) - label) * values
        sigma = (np.sqrt(n + gradient**2) - np.sqrt(n)) / settings.alpha
        state[:, slots] = z + gradient - sigma * weights, n + gradient**2


def _compute_ftrl_weights(state: np.ndarray, settings: QualitySettings) -> np.ndarray:
    """Compute the closed-form FTRL-Proximal weights. L1 regularisation makes a weight exactly 0 when |z| <= l1."""
    z, n = state
    thresholded_z = np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0)
    return -thresholded_z / (
        (settings.beta + np.sqrt(n)) / settings.alpha + settings.l2
    )


def _logistic(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
