"""Quality scores from compression.

Two zstandard dictionaries are built from labelled text, one from good and one from bad
documents.  A text is compressed with each; text like the good sample comes out smaller
with the good dictionary.  The difference, normalised by the compressed size, and the
compression rate (text that repeats itself shrinks far more than prose) are turned into a
probability by a logistic curve fitted on labelled texts that are in neither dictionary.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from culturelake.llm.text import append_columns

#: Labelled rows of each class that the model uses at most; half build the dictionary, half calibrate.
TRAINING_ROWS = 1500
#: Bytes of a dictionary, and of the pieces in which a text is compressed so that its own content never outweighs the dictionary.
DICTIONARY_BYTES, PIECE_BYTES = 1 << 16, 1 << 10


class QualityModel(NamedTuple):
    """Dictionaries of good and bad text, and the weights of the calibration curve."""

    good: bytes
    bad: bytes
    weights: np.ndarray


def pieces(text: bytes) -> list[bytes]:
    """A text in pieces of equal size, up to ``PIECE_BYTES`` each."""
    count = max(1, -(-len(text) // PIECE_BYTES))
    size = max(1, -(-len(text) // count))
    return [text[at : at + size] for at in range(0, len(text), size)]


def compressor(dictionary: bytes):
    """A compressor that prefers speed and finds matches of three bytes."""
    import zstandard

    parameters = zstandard.ZstdCompressionParameters.from_level(
        3,
        dict_size=len(dictionary),
        source_size=PIECE_BYTES,
        min_match=3,
        strategy=zstandard.STRATEGY_GREEDY,
        write_checksum=False,
        write_content_size=False,
        write_dict_id=False,
    )
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=parameters)


def measure(texts: Sequence[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """Per text how much larger it is with the bad dictionary (percent of both sizes), the log of its compression rate, and 1."""
    with_good, with_bad = compressor(good), compressor(bad)
    out = np.tile([0.0, 0.0, 1.0], (len(texts), 1))
    for i, text in enumerate(texts):
        if text:
            parts = pieces(text)
            a = sum(len(with_good.compress(p)) for p in parts)
            b = sum(len(with_bad.compress(p)) for p in parts)
            out[i, :2] = 100 * (b - a) / (a + b), np.log(min(1, (a + b) / 2 / len(text)) + 1e-3)
    return out


def chances(measures: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The calibration curve."""
    return 1 / (1 + np.exp(-np.clip(measures @ weights, -30, 30)))


def build_dictionary(parts: Sequence[bytes]) -> bytes:
    """Dictionary content from parts of texts, as far as they fit."""
    return b"\n".join(parts)[:DICTIONARY_BYTES]


def fit_curve(measures: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of the curve, by Newton's method with a slight pull to zero."""
    weights = np.zeros(measures.shape[1])
    for _ in range(50):
        chance = chances(measures, weights)
        slope = measures.T @ (chance - labels) + 0.01 * weights
        bend = (measures * (chance * (1 - chance))[:, None]).T @ measures + 0.01 * np.eye(len(weights))
        weights -= np.linalg.solve(bend, slope)
    return weights


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", rows: int = TRAINING_ROWS) -> QualityModel:
    """Build the model from at most ``rows`` labelled documents of each class, those of smallest hashed key.

    Every other document of a class gives a part of its text to the dictionary, from its
    middle.  The rest are measured whole, inside tasks, to fit the curve.  Without texts of
    both classes the model knows only how frequent label 1 is.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).cast("int").alias("_label"))
    counts = {0: 0, 1: 0} | {row._label: row["count"] for row in known.groupBy("_label").count().collect()}
    share = counts[1] / sum(counts.values()) if any(counts.values()) else 0.5
    base = float(np.log(share + 1e-3) - np.log(1 - share + 1e-3))
    order = [F.xxhash64(key), F.col(key)]
    sample = reduce(DataFrame.unionByName, [known.where(F.col("_label") == kind).orderBy(*order).limit(rows) for kind in (0, 1)])
    place = F.row_number().over(Window.partitionBy("_label").orderBy(*order))  # over the sample only
    texts = docs.select(key, F.coalesce(text, F.lit("")).alias("text")).join(F.broadcast(sample.withColumn("_half", place % 2)), key)
    sizes = {kind: max(64, 2 * DICTIONARY_BYTES // max(1, min(rows, counts[kind]))) for kind in (0, 1)}
    size = F.when(F.col("_label") == 1, sizes[1]).otherwise(sizes[0])
    part = F.encode(F.substring("text", F.floor(F.char_length("text") / 3).cast("int") + 1, size), "UTF-8")
    content: dict[int, list[bytes]] = {0: [], 1: []}
    for row in texts.where("_half = 1").orderBy(*order, "text").select("_label", part.alias("part")).collect():
        content[row._label].append(bytes(row.part)[: sizes[row._label]])
    bad, good = (build_dictionary(content[kind]) for kind in (0, 1))

    def start() -> Callable[[list[bytes]], list[pa.Array]]:
        return lambda texts: [pa.array(list(measure(texts, good, bad)), pa.list_(pa.float64()))]

    measured = append_columns(texts.where("_half = 0"), "text", [StructField("_measures", ArrayType(DoubleType()))], start)
    rest = measured.orderBy(*order, "_measures").select("_label", "_measures").collect() if good and bad else []
    marks = np.array([row._label for row in rest], float)
    if len(set(marks)) < 2:
        return QualityModel(b"", b"", np.array([0.0, 0.0, base]))
    weights = fit_curve(np.array([row._measures for row in rest]), marks)
    weights[-1] += base - np.log(marks.sum() / (1 - marks).sum())  # from the classes' share in the sample to their share in all labels
    return QualityModel(good, bad, weights)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", out: str = "quality") -> DataFrame:
    """Append the chance (0 to 1) that each whole text is good.

    Null and empty texts get the curve's value at no difference and no compression.  All rows and other columns
    stay; a column named ``out`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start() -> Callable[[list[bytes]], list[pa.Array]]:
        def compute(texts: list[bytes]) -> list[pa.Array]:
            model = shared.value
            measures = measure(texts, model.good, model.bad) if model.good else np.tile([0.0, 0.0, 1.0], (len(texts), 1))
            return [pa.array(chances(measures, model.weights), pa.float64())]

        return compute

    return append_columns(docs, text, [StructField(out, DoubleType())], start)


def quality_scores(spark: SparkSession, sf_dir: str, folds: int = 5, held_out_fold: int = 0, threshold: float = 0.3) -> DataFrame:
    """Quality of every document under a model that never saw the held-out fold's labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held_out_fold, F.lit(False))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    scored = score_quality(docs, fit_quality(docs, labels), out="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
