"""Token ids of a corpus in compressed files with access to single documents.

A token table is a folder with two Parquet tables.  ``dictionary`` holds one zstandard
dictionary, trained on id arrays.  ``shards`` holds runs of documents in ascending key
order: their keys, the ids before each of them in the shard, the ids that the same task wrote
before the shard, the byte offset of each document's frame, and the frames.  Every document is compressed alone, with the shared dictionary, so
a short document can be read without its neighbours; each shard names the dictionary's hash.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from culturelake.llm.encoding import load_encoder
from culturelake.llm.text import text_slices
from culturelake.session import fresh_dir

#: Documents and leading characters of each that the dictionary is trained on at most, and its size.
SAMPLE_ROWS, SAMPLE_CHARACTERS, DICTIONARY_BYTES = 1000, 1 << 14, 1 << 15
LEVEL = 3


def serialized(ids: np.ndarray) -> bytes:
    """Ids as bytes, all low bytes of a document first, which compresses better."""
    return ids.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def deserialized(data: bytes) -> np.ndarray:
    """The ids of :func:`serialized`."""
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def train_dictionary(docs: DataFrame, tokenizer: bytes, key: str, text: str) -> bytes:
    """A dictionary from a bounded sample: the documents of smallest hashed key."""
    import zstandard

    encode = load_encoder(tokenizer)
    # Only hashes are sorted; the texts are looked up for the chosen ones.
    chosen = docs.select(F.xxhash64(key).alias("_order")).distinct().orderBy("_order").limit(SAMPLE_ROWS)
    texts = docs.select(F.xxhash64(key).alias("_order"), F.substring(text, 1, SAMPLE_CHARACTERS).alias("_text")).where("_text <> ''")
    sample = texts.join(F.broadcast(chosen), "_order").groupBy("_order").agg(F.min("_text").alias("_text")).orderBy("_order")
    arrays = [serialized(encode(row._text)) for row in sample.collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few or too small samples to train on
        return b"".join(arrays)[:DICTIONARY_BYTES] or b"\0" * 8


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every document, append ``end_id`` and write the token table to a new folder.

    Null texts are empty.  Null keys come first; rows that share a key are ordered by text.
    """
    import zstandard

    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        tokenizer = file.read()
    dictionary = train_dictionary(docs, tokenizer, key, text)
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, bytearray(dictionary))], "name string, content binary").write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast((tokenizer, dictionary))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(shared.value[0])
        compress = zstandard.ZstdCompressor(LEVEL, dict_data=zstandard.ZstdCompressionDict(shared.value[1])).compress
        task, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part, texts in text_slices(batch, text):
                lengths, frames = [], []
                for one in texts:
                    ids = np.append(encode(one.decode("utf-8", "replace")), np.uint32(end_id))
                    lengths.append(len(ids))
                    frames.append(compress(serialized(ids)))
                starts, offsets = (np.cumsum([0, *sizes]) for sizes in (lengths, map(len, frames)))
                lists = [pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values) for values in (part.column(key), pa.array(starts), pa.array(offsets))]
                columns = [pa.array([task]), pa.array([before]), pa.array([name]), *lists, pa.array([b"".join(frames)], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["task", "before", "dictionary", "keys", "starts", "offsets", "frames"])
                before += int(starts[-1])

    schema = StructType().add("task", "long").add("before", "long").add("dictionary", "string")
    schema = schema.add(StructField("keys", ArrayType(docs.schema[key].dataType)))
    for column in ("starts", "offsets"):
        schema = schema.add(column, ArrayType(LongType()))
    ordered = docs.select(key, text).repartitionByRange(F.col(key), F.xxhash64(text)).sortWithinPartitions(key, F.xxhash64(text))
    ordered.mapInArrow(run, schema.add("frames", "binary")).write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id", only: list | None = None) -> DataFrame:
    """Documents of a token table: key, ``start`` (ids of all documents before it) and ``ids`` as 32-bit little-endian bytes.

    With ``only``, a list of keys, just their frames are decompressed.
    """
    import zstandard

    shards = spark.read.parquet(f"{path}/shards")
    stored = spark.read.parquet(f"{path}/dictionary").first()
    if hashlib.sha256(stored.content).hexdigest() != stored.name:
        raise ValueError("the dictionary of the token table is damaged")
    # Shards know their place among those of their task; only one sum for each task is spread.
    sizes = shards.groupBy("task").agg(F.max(F.col("before") + F.element_at("starts", -1)).alias("size"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = sizes.select("task", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("task_start"))
    if only is not None:
        shards = shards.where(F.arrays_overlap("keys", F.array(*map(F.lit, only))))
    dictionary, name = bytes(stored.content), stored.name

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress
        for batch in batches:
            for at in range(batch.num_rows):
                if batch.column("dictionary")[at].as_py() != name:
                    raise ValueError("a shard was written with another dictionary")
                keys, starts, offsets = (batch.column(c)[at].values for c in ("keys", "starts", "offsets"))
                frames, base = batch.column("frames")[at].as_buffer(), batch.column("base")[at].as_py()
                chosen = [i for i, k in enumerate(keys.to_pylist()) if only is None or k in only]
                edges = offsets.to_pylist()
                ids = [deserialized(decompress(frames[edges[i] : edges[i + 1]])).tobytes() for i in chosen]
                begin = np.asarray(starts)[chosen] + base
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(chosen, pa.int64())), pa.array(begin, pa.int64()), pa.array(ids, pa.binary())], names=[key, "start", "ids"])

    schema = StructType([StructField(key, shards.schema["keys"].dataType.elementType)]).add("start", "long").add("ids", "binary")
    placed = shards.join(F.broadcast(tasks), "task").withColumn("base", F.col("task_start") + F.col("before"))
    return placed.mapInArrow(run, schema)


def token_file_round_trip(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents to a new token table and return place, length and checksum of each as read back.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = fresh_dir(spark, "llm", "tokens")
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, tokenizer_path, end_id)
    read = read_token_files(spark, path)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
