"""Pack tokenized documents into as few fixed-length sequences as possible.

Only the histogram of piece lengths matters for the packing, and it has at most as many
entries as a sequence has tokens, whatever the corpus.  A configuration (the lengths that
share a sequence) is bought as often as a linear program says.  The program is solved by
multiplicative weights: lengths that lag behind their demand get dearer, and a knapsack
dynamic program finds the most valuable configurations.  The fractional solution is rounded
and what is left is packed best-fit.  Pieces are then numbered per length, in parallel, and
look up their place.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from culturelake.llm.encoding import load_encoder
from culturelake.llm.storage import materialize
from culturelake.llm.text import text_slices

#: Tokens of a sequence.
CAPACITY = 1024
#: Times that the whole demand is gone through, and price updates each time.
ROUNDS, UPDATES = 12, 24
#: How strongly the price of a length follows its lag.
PRICE_RATE = 0.3
#: Extra value of long pieces, so that short ones are left to fill the last gaps.
LONG_FIRST = 0.1
#: Pieces that are numbered in one window.
NUMBERED_ROWS = 100_000

Configuration = tuple[int, ...]


def best_fill(value: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack: for every capacity the best total value, and one length of a best choice (0: none)."""
    best, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    lengths = np.flatnonzero(value > 0)
    for room in range(1, capacity + 1):
        fits = lengths[: np.searchsorted(lengths, room, side="right")]
        best[room], choice[room] = best[room - 1], -1
        if len(fits):
            totals = value[fits] + best[room - fits]
            at = totals.argmax()
            if totals[at] > best[room]:
                best[room], choice[room] = totals[at], fits[at]
    return best, choice


def filled(length: int, choice: np.ndarray, capacity: int) -> Configuration:
    """The best configuration that holds ``length``."""
    found, room = [length], capacity - length
    while room > 0:
        if choice[room] > 0:
            found.append(int(choice[room]))
            room -= int(choice[room])
        else:
            room -= 1
    return tuple(sorted(found, reverse=True))


def fractional_configurations(counts: np.ndarray, capacity: int) -> dict[Configuration, float]:
    """How often to use each configuration so that every length's count is covered."""
    lengths = np.flatnonzero(counts)
    bought, covered = defaultdict(float), np.zeros(capacity + 1)
    for turn in range(1, ROUNDS + 1):
        for some in np.array_split(lengths[::-1], UPDATES):
            lag = np.zeros(capacity + 1)
            lag[lengths] = turn / ROUNDS - covered[lengths] / counts[lengths]
            size = np.arange(capacity + 1)
            value = np.where(counts > 0, size * (1 + LONG_FIRST * size / capacity) * np.exp(PRICE_RATE * np.clip(lag, -4, 4)), 0)
            value[lag <= 0] = 0
            _, choice = best_fill(value, capacity)
            for length in some.tolist():
                need = turn / ROUNDS * counts[length] - covered[length]
                if need > 0:
                    chosen = filled(length, choice, capacity)
                    amount = need / chosen.count(length)
                    bought[chosen] += amount
                    for other in chosen:
                        covered[other] += amount
    return bought


def best_fit(counts: np.ndarray, capacity: int) -> Counter[Configuration]:
    """Longest first, each piece into the fullest sequence that has room; equal sequences are handled together."""
    by_room: dict[int, Counter[Configuration]] = defaultdict(Counter)
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        for room in range(length, capacity + 1):
            if not left:
                break
            each = room // length
            for chosen, times in [*by_room[room].items()] if room < capacity else [((), left)]:
                full, rest = divmod(left, each)
                use = [(min(times, full), each), (1 if times > full and rest else 0, rest)]
                for number, pieces in use:
                    if number:
                        by_room[room][chosen] -= number
                        by_room[room - pieces * length][chosen + (length,) * pieces] += number
                        left -= number * pieces
                if not left:
                    break
            by_room[room] = +by_room[room] if room < capacity else Counter()
    return sum(by_room.values(), Counter())


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY) -> Counter[Configuration]:
    """Whole configurations that hold exactly ``counts[length]`` pieces of each length."""
    left, plan = counts.astype(np.int64).copy(), Counter()
    plan[(capacity,)] += int(left[capacity])
    left[capacity] = 0
    wanted = fractional_configurations(left, capacity)
    for chosen, amount in sorted(wanted.items(), key=lambda x: (-x[1], x[0])):
        parts = Counter(chosen)
        times = min(int(amount), *(left[p] // n for p, n in parts.items()))
        if times > 0 and sum(chosen) == capacity:
            plan[chosen] += int(times)
            for length, number in parts.items():
                left[length] -= times * number
    return +(plan + best_fit(left, capacity))


def places(plan: Counter[Configuration]) -> Iterator[tuple[int, int, int, int, int, int]]:
    """For runs of equal pieces: length, first and end number, first sequence, pieces per sequence, offset."""
    numbered, sequence = Counter(), 0
    for chosen, times in sorted(plan.items(), reverse=True):
        offset = 0
        for length, each in sorted(Counter(chosen).items(), reverse=True):
            first = numbered[length]
            numbered[length] += each * times
            yield length, first, numbered[length], sequence, each, offset
            offset += each * length
        sequence += times


def cut_pieces(size: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces; only the first may be shorter than the capacity."""
    first = size % capacity or min(size, capacity)
    return [(0, first), *[(at, capacity) for at in range(first, size, capacity)]] if size else []


def document_pieces(docs: DataFrame, tokenizer: bytes, end_id: int, key: str, text: str, capacity: int) -> DataFrame:
    """Pieces of every document with the checksum of their ids."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(shared.value)
        for batch in batches:
            for part, texts in text_slices(batch, text):
                row, found = [], []
                for i, one in enumerate(texts):
                    ids = np.append(encode(one.decode("utf-8", "replace")), np.uint32(end_id)).astype("<u4")
                    for piece, (start, length) in enumerate(cut_pieces(len(ids), capacity)):
                        row.append(i)
                        found.append((piece, start, length, zlib.crc32(ids[start : start + length].tobytes())))
                columns = [pa.array(x, t) for x, t in zip(zip(*found), (pa.int32(), *[pa.int64()] * 3))]
                yield pa.RecordBatch.from_arrays([part.column(key).take(pa.array(row)), *columns], names=["key", "piece", "start", "length", "ids_crc32"])

    schema = StructType([StructField("key", docs.schema[key].dataType)]).add("piece", "integer")
    return docs.select(key, text).mapInArrow(run, schema.add("start", "long").add("length", "long").add("ids_crc32", "long"))


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY
) -> DataFrame:
    """One row per piece: its document, place in the document, sequence and offset there.

    Each document is its ids followed by ``end_id``; null texts are empty.  Documents longer
    than ``capacity`` are cut into full pieces, of which the first may be shorter; others stay
    whole.  Sequences are filled without gaps from offset 0.  Repeated rows are packed each.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        pieces = document_pieces(docs, file.read(), end_id, key, text, capacity)
    pieces = materialize(pieces, "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row for each length up to the capacity
        counts[row.length] = row["count"]
    chunks = int(counts.sum()) // NUMBERED_ROWS + 1
    chunked = pieces.withColumn("_chunk", F.pmod(F.xxhash64("key", "piece", "ids_crc32"), F.lit(chunks)))
    before = Window.partitionBy("length").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = chunked.groupBy("length", "_chunk").count().withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    inside = Window.partitionBy("length", "_chunk").orderBy("key", "piece", "ids_crc32")
    numbered = chunked.withColumn("_number", F.row_number().over(inside) - 1).join(sizes, ["length", "_chunk"])
    columns = "length long, first long, end long, sequence long, each long, offset long"
    found = spark.createDataFrame([*places(plan_sequences(counts, capacity))], columns)
    found = found.groupBy("length").agg(F.collect_list(F.struct("first", "end", "sequence", "each", "offset")).alias("_places"))
    number = F.col("_number") + F.col("_before")
    placed = numbered.join(F.broadcast(found), "length").withColumn("_number", number)
    place = F.filter("_places", lambda p: (p.first <= F.col("_number")) & (F.col("_number") < p.end))[0]
    placed = placed.withColumn("_place", place).withColumn("_in_run", F.col("_number") - F.col("_place.first"))
    return placed.select(
        F.col("key").alias(key),
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("_place.sequence") + F.floor(F.col("_in_run") / F.col("_place.each"))).alias("sequence_id"),
        (F.col("_place.offset") + F.col("_in_run") % F.col("_place.each") * F.col("length")).alias("offset"),
    )


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_path, end_id)
