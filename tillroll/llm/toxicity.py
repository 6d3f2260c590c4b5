"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., 2013). Per-coordinate learning rates let it learn a rare
insult from a few examples, and L1 regularisation leaves nearly all weights at exactly zero. The nonzero weights are
broadcast, and scoring is one pass over the corpus without a shuffle.

Each feature is scaled by its log-count ratio between the two classes (Wang and Manning, 2012). Otherwise the weight
would be spread over the hundreds of ordinary words in a toxic text instead of its few insults.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, octet_length, struct, xxhash64

from tillroll.llm.batches import map_batches, map_column, sanitize_text
from tillroll.llm.characters import SPACE, normalize_chars
from tillroll.operators.frames import filter_not_null, union_all
from tillroll.sources.scratch import materialize

THRESHOLD = 0.5
# Words and stems hash into the first block of slots and word pairs into the second. The last slot is the intercept.
SLOT_BITS = 21
FIRST_PAIR_SLOT = 1 << SLOT_BITS
INTERCEPT_SLOT = 2 * FIRST_PAIR_SLOT
# Prefix lengths used as stem features, so that the model generalises to word forms unseen in training.
STEM_CHARS = (4, 5, 6, 7)
# Distances between the words of a pair: 1 gives bigrams, the others skip-grams.
PAIR_DISTANCES = (1, 2, 3)
# Most pairs occur in only one document, so they are downweighted to prevent overfitting.
PAIR_VALUE = 0.2
PIECE_CHARS = 1 << 20
WHITE_SPACE = re.compile(r"\s")


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. A weight's learning rate is ``alpha / (beta + sqrt(sum of its squared gradients))``.

    Each feature's class ratio is smoothed with a class-neutral pseudocount of ``prior_count``. Features that favour
    clean texts are scaled by ``clean_evidence``, since polite words do little to offset an insult.
    """

    alpha: float = 2.0
    beta: float = 0.2
    l1: float = 0.5
    l2: float = 0.01
    epochs: int = 4
    prior_count: float = 20.0
    clean_evidence: float = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model that stores the nonzero weights. Even a fully dense one would take only 48 MiB."""

    slots: np.ndarray
    weights: np.ndarray
    offset: float


def fit(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_example_bytes: int = 64 << 20,
    config: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Train on the texts of ``documents`` whose ``doc_id`` has a ``toxic`` label (0 or 1) in ``labels``.

    Training is sequential, so it uses a sample of at most ``max_examples`` full texts and ``max_example_bytes``, with
    half of each limit per class. The model's odds are corrected for this sampling. The result is independent of row
    order and partitioning. Null ids and labels are ignored, and an id with conflicting labels is treated as toxic.
    If either class has no examples, the model scores every text 0.
    """
    texts = documents.select("doc_id", sanitize_text("text").alias("text"))
    sizes = texts.groupBy("doc_id").agg(
        F.sum(octet_length("text")).alias("bytes"), count("*").alias("rows")
    )
    doc_labels = (
        filter_not_null(labels, "toxic")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    )
    labelled = materialize(sizes.join(doc_labels, "doc_id"), "labelled")
    sample = materialize(
        _sample_per_class(labelled, max_examples // 2, max_example_bytes // 2),
        "examples",
    )
    total_counts, sample_counts = (
        dict(df.groupBy("toxic").agg(F.sum("rows")).collect())
        for df in (labelled, sample)
    )
    if len(sample_counts) < 2:
        return ToxicityModel(np.zeros(0, np.int32), np.zeros(0), -math.inf)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch["text"], batch["toxic"]))
        weights = train_ftrl(
            [
                (*extract_hashed_features(text.as_py()), toxic.as_py())
                for text, toxic in rows
            ],
            config,
        )
        slots = np.flatnonzero(weights).astype(np.int32)
        yield pa.record_batch({"slot": slots, "weight": weights[slots]})

    # Safe to broadcast: the sample has at most max_examples rows.
    examples = texts.join(broadcast(sample.select("doc_id", "toxic")), "doc_id")
    shuffled = examples.repartition(1).sortWithinPartitions(xxhash64("text", "doc_id"))
    weight_table = map_batches(
        shuffled, train_partition, "slot int, weight double"
    ).toArrow()
    oversampling = (sample_counts[True] / total_counts[True]) / (
        sample_counts[False] / total_counts[False]
    )
    return ToxicityModel(
        weight_table["slot"].to_numpy(),
        weight_table["weight"].to_numpy(),
        -math.log(oversampling),
    )


def with_scores(
    documents: DataFrame, model: ToxicityModel, output: str = "score"
) -> DataFrame:
    """Add the probability that each full ``text`` is toxic. A text without words is scored by the intercept alone."""
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(
        (model.slots, model.weights, model.offset)
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        active_slots, active_weights, offset = broadcast_model.value
        weights = np.zeros(INTERCEPT_SLOT + 1)
        weights[active_slots] = active_weights
        features = (extract_hashed_features(text.as_py()) for text in texts)
        margins = np.fromiter(
            (
                weights[slots] @ _feature_values(slots, word_count)
                for slots, word_count in features
            ),
            float,
        )
        return pa.array(_logistic(margins + offset))

    return documents.withColumn(
        output, map_column(spark, sanitize_text("text"), score_batch, "double")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    packed = documents.select("text", struct("*").alias("row"))
    return with_scores(packed, model).filter(col("score") < threshold).select("row.*")


def extract_hashed_features(text: str) -> tuple[np.ndarray, int]:
    """Return the sorted, unique feature slots (words, stems, word pairs, intercept) and word count of ``text``."""
    hashes = np.concatenate(
        [_word_hashes(chunk) for chunk in _iter_text_chunks(text)], axis=1
    )
    words = hashes[0]
    pairs = np.concatenate(
        [
            _mix_hash(_mix_hash(words[:-gap] + np.uint64(gap)) + words[gap:])
            for gap in PAIR_DISTANCES
        ]
    )
    unigram_slots = _slots(_mix_hash(hashes.ravel()))
    slots = np.concatenate(
        [unigram_slots, _slots(pairs) + FIRST_PAIR_SLOT, [INTERCEPT_SLOT]],
        dtype=np.int32,
    )
    slots.sort()
    return slots[np.append(slots[1:] != slots[:-1], True)], len(words)


def train_ftrl(
    examples: list[tuple[np.ndarray, int, bool]], config: FtrlConfig
) -> np.ndarray:
    """Run FTRL-proximal on (slots, word count, label) ``examples`` and return the dense weight vector."""
    scales = _class_log_ratios(examples, config)
    linear_accum, squared_accum = np.zeros((2, INTERCEPT_SLOT + 1))

    def compute_weights(linear: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        return (linear.clip(-config.l1, config.l1) - linear) / (
            (config.beta + grad_norm) / config.alpha + config.l2
        )

    for slots, word_count, toxic in examples * config.epochs:
        values, linear, squared = (
            _feature_values(slots, word_count) * scales[slots],
            linear_accum[slots],
            squared_accum[slots],
        )
        grad_norm = np.sqrt(squared)
        weights = compute_weights(linear, grad_norm)
        gradient = (_logistic(weights @ values) - toxic) * values
        squared += gradient**2
        linear_accum[slots] = (
            linear + gradient - (np.sqrt(squared) - grad_norm) / config.alpha * weights
        )
        squared_accum[slots] = squared
    active = np.flatnonzero(np.abs(linear_accum) > config.l1)
    final_weights = np.zeros(len(linear_accum))
    final_weights[active] = (
        compute_weights(linear_accum[active], np.sqrt(squared_accum[active]))
        * scales[active]
    )
    return final_weights


def _class_log_ratios(
    examples: list[tuple[np.ndarray, int, bool]], config: FtrlConfig
) -> np.ndarray:
    """Return each slot's absolute toxic-to-clean log-count ratio, downweighting slots that favour clean texts."""
    counts = np.zeros((2, INTERCEPT_SLOT + 1), np.float32)
    for slots, _, toxic in examples:
        counts[int(toxic)][slots] += 1
    totals = counts.sum(axis=1, keepdims=True, dtype=np.float64) + 1
    counts *= totals.sum() / totals
    counts += config.prior_count
    ratios = np.log(counts[1] / counts[0])
    ratios[ratios < 0] *= -config.clean_evidence
    ratios[INTERCEPT_SLOT] = 1
    return ratios


def _sample_per_class(labelled: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Sample ids from each class in deterministic pseudo-random order, up to the row and byte limits."""
    order = [xxhash64("doc_id"), "doc_id"]
    eligible = labelled.filter((col("rows") <= max_rows) & (col("bytes") <= max_bytes))
    candidates = union_all(
        eligible.filter(col("toxic") == toxic).orderBy(order).limit(max_rows)
        for toxic in (False, True)
    )
    running_window = Window.partitionBy("toxic").orderBy(order)
    within_limits = (F.sum("rows").over(running_window) <= max_rows) & (
        F.sum("bytes").over(running_window) <= max_bytes
    )
    return candidates.withColumn("fits", within_limits).filter("fits")


def _feature_values(slots: np.ndarray, words: int) -> np.ndarray:
    """Return feature values scaled by length: 1 at 100 words, less in longer texts where each is less informative."""
    scale = math.sqrt(100 / max(words, 20))
    values = np.where(slots < FIRST_PAIR_SLOT, scale, scale * PAIR_VALUE)
    values[-1] = 1
    return values


def _iter_text_chunks(text: str) -> Iterator[str]:
    start = 0
    while space := WHITE_SPACE.search(text, start + PIECE_CHARS):
        yield text[start : space.start()]
        start = space.start()
    yield text[start:]


def _word_hashes(text: str) -> np.ndarray:
    """Return a matrix with one row of full-word hashes, followed by one row of stem hashes per stem length."""
    codes = normalize_chars(f" {text} ")
    in_word = codes > SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    lengths = boundaries[1::2] - boundaries[::2]
    starts = np.cumsum(lengths) - lengths
    letters = codes[in_word]
    positions = np.arange(len(letters)) - np.repeat(starts, lengths)
    prefix_sums = np.cumulative_sum(
        _mix_hash((positions << 32 | letters).view(np.uint64)), include_initial=True
    )
    return (
        prefix_sums[starts + np.minimum.outer((len(letters), *STEM_CHARS), lengths)]
        - prefix_sums[starts]
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


def _logistic(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
