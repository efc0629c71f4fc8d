"""A toxicity classifier: logistic regression on hashed unigrams, bigrams and skip-grams.

Training uses FTRL-proximal (McMahan et al., 2013), with per-feature learning rates and an L1
penalty that keeps most weights at exactly zero. In each epoch, every shard starts from the same
state, and the resulting states are averaged per coordinate. Features are scaled by their log-count
ratio (Wang and Manning, 2012), so a rare insult can be learned from a few examples. The result is
a sparse model of a few thousand weights, and scoring requires no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    make_valid_utf8,
    xxhash64,
)

from pagemill.llm.batches import (
    GOLDEN_RATIO_64,
    Words,
    to_list_array,
    mix64,
    parent_indices,
    slice_texts,
)
from pagemill.llm.documents import (
    prepare_for_arrow_udf,
    select_texts,
    select_texts_with_unique_ids,
)
from pagemill.operators.relational import JOIN_ROW_BYTES, draw, with_join_hint
from pagemill.runtime import checkpoint, cache_per_worker
from pagemill.sources import storage

THRESHOLD = 0.7

# Word offsets used for pair features: 1 for bigrams, 2 for skip-grams that skip one word.
PAIR_GAPS = (1, 2)

# Pair features are numerous and individually weak, so they are weighted lower than unigrams.
_PAIR_VALUE = 0.4
_BIAS_VALUE = 3.0
_RATIO_SMOOTHING = 4.0

# Letters, digits and all non-ASCII bytes count as word characters.
_IS_WORD_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
_PREFILTER_MASK = (1 << 22) - 1


@dataclass(frozen=True)
class FtrlSettings:
    """Training hyperparameters. The defaults suit a few hundred to many thousands of examples.

    `max_examples` caps the training set; larger inputs are reduced to a reproducible random sample.
    `max_features` caps the model size: candidates are the features with the highest document
    frequency among toxic examples (minimum 2). `toxic_weight` is the weight of the toxic class.
    """

    max_examples: int = 50_000
    max_features: int = 1 << 18
    shard_examples: int = 5_000
    passes: int = 4
    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.1
    toxic_weight: float = 4.0

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the adjusted gradient sums `z` and squared gradient sums `n`."""
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A sparse linear model: feature hashes in ascending order, nonzero weights and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that a text is toxic, using only the bias if no word is known."""
        get_model = cache_per_worker(
            spark,
            (self.features, self.weights),
            lambda pair: (_Vocabulary(pair[0]), pair[1]),
        )
        bias = self.bias

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            vocabulary, weights = get_model()
            margins = np.full(len(texts), bias)
            for rows in slice_texts(texts):
                doc, index, value = vocabulary.vectors(texts[rows])
                margins[rows] += np.bincount(
                    doc, weights[index] * value, rows.stop - rows.start
                )
            return pa.array(_sigmoid(margins))

        return toxicity(_sanitize_text(text))

    def save(self, spark: SparkSession, location: str) -> None:
        """Write the model as a new JSON file."""
        weights = {"features": self.features.tolist(), "weights": self.weights.tolist()}
        storage.commit_json(spark, location, {**weights, "bias": self.bias})

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "ToxicityModel":
        saved = storage.read_json(spark, location)
        return cls(
            np.array(saved["features"], np.int64),
            np.array(saved["weights"]),
            saved["bias"],
        )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: FtrlSettings = FtrlSettings()
) -> ToxicityModel:
    """Train a model on the texts in `docs` that have a `toxic` value of 1 or 0 in `labels`.

    Null labels are ignored, and conflicting labels resolve to toxic. Null and duplicate ids are
    handled as in `deduplicate_by_id`. With no training examples, the model scores every text 0.5.
    """
    spark = docs.sparkSession
    examples = _sample_examples(
        select_texts_with_unique_ids(docs), labels, settings.max_examples
    )
    n_examples, n_toxic = examples.agg(count("*"), count_if("toxic")).first()
    features = _select_candidate_features(
        examples.filter("toxic"), settings.max_features
    )
    n_shards = max(1, math.ceil(n_examples / settings.shard_examples))
    shards = _vectorize(examples, features, n_shards)
    scales = np.append(
        _log_count_ratios(shards, features, n_toxic, n_examples), _BIAS_VALUE
    )
    z, n = np.zeros((2, len(scales)))
    for _ in range(settings.passes):
        updates = _train_epoch(spark, shards, scales, z, n, settings)
        index = updates["index"].to_numpy()
        z[index], n[index] = updates["z"].to_numpy(), updates["n"].to_numpy()
    weights = settings.weights(z, n) * scales
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(features[nonzero], weights[nonzero], float(weights[-1]))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id, score` for every row, regardless of id. Null text is scored as empty."""
    score = model.score(docs.sparkSession, col("text"))
    return prepare_for_arrow_udf(select_texts(docs)).select(
        "doc_id", score.alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, preserving all columns."""
    return prepare_for_arrow_udf(docs).filter(
        model.score(docs.sparkSession, col("text")) < threshold
    )


def _sanitize_text(text: Column) -> Column:
    return make_valid_utf8(coalesce(text, lit("")))


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    labelled = labels.filter(col("toxic").isNotNull()).groupBy("doc_id")
    labelled = labelled.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    labelled = checkpoint(labelled.join(texts.select("doc_id"), "doc_id", "left_semi"))
    sampled = draw(labelled, labelled.count(), max_examples)
    examples = texts.join(
        with_join_hint(sampled, max_examples * JOIN_ROW_BYTES), "doc_id"
    )
    return prepare_for_arrow_udf(
        checkpoint(examples.withColumn("text", _sanitize_text(col("text"))))
    )


def _select_candidate_features(
    toxic_examples: DataFrame, max_features: int
) -> np.ndarray:
    def count_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_texts(batch["text"]):
                doc, feature, _ = _extract_hashed_features(batch["text"][rows])
                grouped = pa.table({"doc": doc, "feature": feature}).group_by(
                    "feature", False
                )
                counts = grouped.aggregate([("doc", "count_distinct")])
                yield from counts.rename_columns(
                    {"doc_count_distinct": "n"}
                ).to_batches()

    counts = toxic_examples.mapInArrow(count_docs, "feature long, n long").groupBy(
        "feature"
    )
    frequent = (
        counts.agg(F.sum("n").alias("n")).filter("n > 1").orderBy(desc("n"), "feature")
    )
    return np.sort(frequent.limit(max_features).toArrow()["feature"].to_numpy())


def _vectorize(examples: DataFrame, features: np.ndarray, n_shards: int) -> DataFrame:
    """Return checkpointed sparse vectors, one partition per shard, in deterministic order."""
    get_vocabulary = cache_per_worker(examples.sparkSession, features, _Vocabulary)

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_texts(batch["text"]):
                doc, index, value = get_vocabulary().vectors(batch["text"][rows])
                counts = np.bincount(doc, minlength=rows.stop - rows.start)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "toxic": batch["toxic"][rows],
                        "indices": to_list_array(index.astype(np.int32), counts),
                        "values": to_list_array(value.astype(np.float32), counts),
                    }
                )

    schema = "doc_id long, toxic boolean, indices array<int>, values array<float>"
    shards = examples.mapInArrow(vectorize, schema).repartitionById(
        n_shards, F.hash("doc_id")
    )
    return checkpoint(shards.sortWithinPartitions(xxhash64("doc_id"), "doc_id"))


def _log_count_ratios(
    shards: DataFrame, features: np.ndarray, n_toxic: int, n_examples: int
) -> np.ndarray:
    """Return each feature's absolute smoothed log-count ratio, with pair features downweighted."""
    grouped = shards.select("toxic", explode("indices").alias("index")).groupBy("index")
    counts = grouped.agg(
        count_if("toxic").alias("toxic"), count("*").alias("all")
    ).toArrow()
    prior = (n_toxic + 1) / (n_examples + 2)
    toxic_counts = counts["toxic"].to_numpy()
    total_counts = counts["all"].to_numpy()
    p_toxic = (toxic_counts + _RATIO_SMOOTHING * prior) / (
        total_counts + _RATIO_SMOOTHING
    )
    ratios = np.zeros(len(features))
    ratios[counts["index"].to_numpy()] = np.log(
        p_toxic / (1 - p_toxic) * (1 - prior) / prior
    )
    return np.abs(ratios) * np.where(features < 0, _PAIR_VALUE, 1.0)


def _train_epoch(
    spark: SparkSession,
    shards: DataFrame,
    scales: np.ndarray,
    z: np.ndarray,
    n: np.ndarray,
    settings: FtrlSettings,
) -> pa.Table:
    """Run one epoch and return `index, z, n`, averaged over the shards that updated each index."""
    broadcast_state = spark.sparkContext.broadcast(np.stack((scales, z, n)))

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scales, z, n = broadcast_state.value.copy()
        for batch in batches:
            examples = zip(
                batch["toxic"].to_pylist(), batch["indices"], batch["values"]
            )
            for toxic, indices, values in examples:
                idx = np.append(indices.values.to_numpy(), len(z) - 1)
                x = np.append(values.values.to_numpy(), 1.0) * scales[idx]
                prev_n = n[idx]
                w = settings.weights(z[idx], prev_n)
                gradient = (
                    (_sigmoid(w @ x) - toxic)
                    * (settings.toxic_weight if toxic else 1)
                    * x
                )
                n[idx] = prev_n + gradient**2
                z[idx] += (
                    gradient - (np.sqrt(n[idx]) - np.sqrt(prev_n)) / settings.alpha * w
                )
        updated = np.flatnonzero(z != broadcast_state.value[1])
        yield pa.record_batch({"index": updated, "z": z[updated], "n": n[updated]})

    states = shards.mapInArrow(train_shard, "index long, z double, n double").groupBy(
        "index"
    )
    try:
        return states.agg(avg("z").alias("z"), avg("n").alias("n")).toArrow()
    finally:
        broadcast_state.unpersist()


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


def _extract_hashed_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each feature's document index and hash (negative for pairs), plus word counts."""
    words = Words.of(pc.utf8_lower(texts), _IS_WORD_BYTE.take)
    hashes = words.hashes()
    doc = parent_indices(words.counts)
    docs, features = [doc], [hashes >> np.uint64(1)]
    for gap in PAIR_GAPS:
        same_doc = doc[gap:] == doc[:-gap]
        pairs = mix64(hashes[:-gap] * GOLDEN_RATIO_64 + hashes[gap:] + np.uint64(gap))
        docs.append(doc[gap:][same_doc])
        features.append(pairs[same_doc] | np.uint64(1 << 63))
    return np.concatenate(docs), np.concatenate(features).view(np.int64), words.counts


class _Vocabulary:
    """Feature lookup. A prefilter on the low bits skips binary search for most unknown hashes."""

    def __init__(self, features: np.ndarray):
        self._features = features
        self._sieve = np.zeros(_PREFILTER_MASK + 1, bool)
        self._sieve[features & _PREFILTER_MASK] = True

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document index, feature index and value of known features, in document order.

        Values scale with the square root of the feature count and decay slowly with text length,
        so a long non-toxic text does not accumulate a toxic score.
        """
        doc, feature, n_words = _extract_hashed_features(texts)
        candidates = np.flatnonzero(self._sieve.take(feature & _PREFILTER_MASK))
        doc = doc[candidates]
        feature = feature[candidates]
        index = np.searchsorted(self._features, feature, "right") - 1
        in_vocab = self._features[index] == feature
        packed_keys, counts = np.unique(
            doc[in_vocab] << 32 | index[in_vocab], return_counts=True
        )
        doc = packed_keys >> 32
        return (
            doc,
            packed_keys & 0xFFFFFFFF,
            np.sqrt(counts) * (100 / (n_words[doc] + 50)) ** 0.25,
        )
