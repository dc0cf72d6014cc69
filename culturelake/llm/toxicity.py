"""Toxicity scores from averaged subword embeddings.

A word is the mean of the embeddings of its character n-grams, a text the mean of its
words, and a linear softmax over that mean gives the score.  Embeddings and softmax are
trained jointly, so an unseen spelling inherits the vectors of the n-grams it shares with
known words.  Training sees a bounded sample of labelled rows; scoring sees every text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from culturelake.llm.text import SLICE_BYTES, append_columns, mix, powers

#: Hash buckets of the embedding table and its width.
BUCKETS, WIDTH = 1 << 18, 4
#: Character n-grams of a word, counted with its boundary marks.
NGRAMS = (3, 4, 5)
#: Neutral words added to every text's mean.
PADDING = 10
#: Labelled rows that training uses at most.
TRAINING_ROWS = 5000
#: Texts that an n-gram must occur in to be learned.
LEAST_TEXTS = 4
#: Passes over the training rows, learning rate, and the scale of the averaged vectors.
EPOCHS, RATE, SCALE = 6, 1.0, 10.0

_BASE = 0xA24BAED4963EE407


def subwords(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, bucket and weight of the n-grams of each text's distinct words.

    A word's n-grams share its weight equally.  The mean is taken over the words and
    ``PADDING`` neutral ones, so that one odd word doesn't decide a short text.
    """
    data = np.frombuffer(" ".join(["", *texts, ""]).lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter((len(t.lower()) for t in texts), np.int64, len(texts)) + 1
    letter = (data >= 0x80) | ((data >= 97) & (data <= 122))
    edges = np.flatnonzero(np.diff(letter, prepend=False, append=False))
    starts, ends = edges[0::2] - 1, edges[1::2] + 1  # with one boundary mark on each side
    of_text = np.searchsorted(np.cumsum(lengths), starts, side="right")
    values = np.where(letter, data, 1).astype(np.uint64)
    up, down = powers(_BASE, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], dtype=np.uint64, out=sums[1:])
    whole = mix((sums[ends] - sums[starts]) * down[starts]) ^ (of_text.astype(np.uint64) << np.uint64(40))
    once = np.unique(whole, return_index=True)[1]
    starts, ends, of_text = starts[once], ends[once], of_text[once]
    words = np.bincount(of_text, minlength=len(texts)) + PADDING
    size = ends - starts
    grams = sum(np.maximum(size - n + 1, 0) for n in NGRAMS)
    out = []
    for n in NGRAMS:
        count = np.maximum(size - n + 1, 0)
        word = np.repeat(np.arange(len(starts)), count)
        at = starts[word] + np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count)
        hashes = mix((sums[at + n] - sums[at]) * down[at] + np.uint64(n))
        out.append((of_text[word], (hashes % np.uint64(BUCKETS)).astype(np.int64), 1.0 / (grams[word] * words[of_text[word]])))
    return tuple(np.concatenate(parts) for parts in zip(*out))


def train(buckets: np.ndarray, weights: np.ndarray, sizes: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS, rate: float = RATE) -> np.ndarray:
    """Fit embeddings and softmax together; returns the logit that each bucket adds, and a bias at the end.

    ``buckets`` and ``weights`` hold the n-grams of all texts, ``sizes`` how many each text has.
    N-grams of fewer than ``LEAST_TEXTS`` texts are left out, as they would only memorise those.
    """
    random = np.random.default_rng(7)
    texts = np.bincount(buckets, minlength=BUCKETS)
    kept = texts[buckets] >= LEAST_TEXTS
    bounds = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], np.cumsum(sizes)])]
    all_buckets, all_weights = buckets[kept], weights[kept] * np.float32(SCALE)
    vectors = random.normal(0, 0.01, (BUCKETS, WIDTH)).astype(np.float32)
    softmax = random.normal(0, 0.5, (WIDTH, 2)).astype(np.float32)
    bias = np.log(np.bincount(labels, minlength=2) + 1.0)
    seen = np.full(BUCKETS, 1e-6, np.float32)
    for epoch in range(epochs):
        for some in np.array_split(random.permutation(len(labels)), max(1, len(labels) // 32)):
            buckets = np.concatenate([all_buckets[bounds[i] : bounds[i + 1]] for i in some])
            weights = np.concatenate([all_weights[bounds[i] : bounds[i + 1]] for i in some])
            starts = np.cumsum([0, *(bounds[some + 1] - bounds[some])])
            full = np.diff(starts) > 0
            mean = np.zeros((len(some), WIDTH), np.float32)
            if len(buckets):
                mean[full] = np.add.reduceat(vectors[buckets] * weights[:, None], starts[:-1][full])
            logits = mean @ softmax + bias
            chance = np.exp(logits - logits.max(1, keepdims=True))
            wrong = chance / chance.sum(1, keepdims=True)
            wrong[np.arange(len(some)), labels[some]] -= 1
            change = np.repeat((wrong @ softmax.T).astype(np.float32), np.diff(starts), axis=0) * weights[:, None]
            step = rate * (1 - epoch / epochs)
            order = np.argsort(buckets, kind="stable")
            first = np.flatnonzero(np.diff(buckets[order], prepend=-1))
            if len(first):
                touched = buckets[order[first]]
                slope = np.add.reduceat(change[order], first)
                seen[touched] += (slope**2).mean(1)
                vectors[touched] -= step * slope / np.sqrt(seen[touched])[:, None]
            softmax -= 0.05 * step * (mean.T @ wrong) / len(some)
            bias -= 0.05 * step * wrong.mean(0)
    logit = np.where(texts >= LEAST_TEXTS, vectors @ (softmax[:, 1] - softmax[:, 0]) * SCALE, 0)
    return np.append(logit, bias[1] - bias[0])


def features_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and their summed weights."""
    _, buckets, weights = subwords([text])
    distinct, place = np.unique(buckets, return_inverse=True)
    return distinct, np.bincount(place, weights).astype(np.float32)


def score(texts: Sequence[str], logit: np.ndarray) -> np.ndarray:
    """Chance of label 1 for each text."""
    of_text, buckets, weights = subwords(texts)
    total = np.bincount(of_text, weights * logit[buckets], len(texts)) + logit[-1]
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", rows: int = TRAINING_ROWS) -> np.ndarray:
    """Train on at most ``rows`` labelled documents, those of smallest hashed key.

    Rows without a label or key are left out.  Without labelled rows every score is 0.5.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).cast("int").alias("_label"))
    sample = known.orderBy(F.xxhash64(key), key).limit(rows)
    chosen = docs.select(key, F.coalesce(text, F.lit("")).alias("_text")).join(F.broadcast(sample), key)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [features_of(t) for t in batch.column("_text").to_pylist()]
            found = [pa.array([x[i].astype(t).tobytes() for x in pairs], pa.binary()) for i, t in ((0, np.int32), (1, np.float32))]
            yield pa.RecordBatch.from_arrays([batch.column("_order"), batch.column("_label"), *found], names=["order", "label", "buckets", "weights"])

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := [*batches]) else None
        if rows is not None:
            buckets, weights = (np.frombuffer(b"".join(rows[c].to_pylist()), t) for c, t in (("buckets", np.int32), ("weights", np.float32)))
            sizes = pc.binary_length(rows["buckets"]).to_numpy() // 4
            model = train(buckets, weights, sizes, rows["label"].to_numpy()).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([model.tobytes()], pa.binary())], names=["model"])

    # The bounded sample is described in parallel and trained on in one task, off the driver.
    described = chosen.withColumn("_order", F.xxhash64(key, "_text")).select("_order", "_label", "_text")
    described = described.mapInArrow(describe, "order long, label int, buckets binary, weights binary")
    model = described.repartition(1).sortWithinPartitions("order").mapInArrow(fit, "model binary").first()
    return np.frombuffer(model.model, np.float32) if model else np.zeros(BUCKETS + 1, np.float32)


def score_toxicity(docs: DataFrame, logit: np.ndarray, text: str = "text", out: str = "toxicity") -> DataFrame:
    """Append the toxicity (0 to 1) of every whole text; null and empty texts get the model's prior.

    All rows and other columns stay; a column named ``out`` is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(logit.astype(np.float32))

    def start() -> Callable[[list[bytes]], list[pa.Array]]:
        def compute(texts: list[bytes]) -> list[pa.Array]:
            decoded, scores, first, size = [t.decode("utf-8", "replace") for t in texts], [], 0, 0
            for i, t in enumerate(decoded):
                size += len(t)
                if size > SLICE_BYTES // 8 or i + 1 == len(decoded):
                    scores.append(score(decoded[first : i + 1], model.value))
                    first, size = i + 1, 0
            return [pa.array(np.concatenate(scores), pa.float64())]

        return compute

    return append_columns(docs, text, [StructField(out, DoubleType())], start)


def drop_toxic(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.3, text: str = "text", key: str = "doc_id", labelled: DataFrame | None = None
) -> DataFrame:
    """Documents that score below the threshold, with their own columns.

    The model is trained on ``labelled`` documents, by default ``docs`` themselves.
    """
    model = fit_toxicity(docs if labelled is None else labelled, labels, key, text)
    scored = score_toxicity(docs, model, text, "_toxicity")
    return scored.where(F.col("_toxicity") < threshold).select(*docs.columns)


def toxicity_scores(spark: SparkSession, sf_dir: str, folds: int = 4, held_out_fold: int = 2, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document under a model that never saw the held-out fold's labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held_out_fold, F.lit(False))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    scored = score_toxicity(docs, fit_toxicity(docs, labels), out="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
