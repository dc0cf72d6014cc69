"""Find and remove benchmark passages in training documents.

The benchmark is cut into windows of consecutive words.  Their hashes are broadcast
in blocks of bounded size; each document is scanned once per block with all its
windows, and every hash that hits is verified against the window's words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from culturelake.llm.storage import materialize
from culturelake.llm.text import FOLD, append_columns, hash_words, text_slices, window_hashes

#: Consecutive benchmark words that count as a leak.
WINDOW = 10
#: Benchmark words that one broadcast holds.
BLOCK_WORDS = 1_000_000

RUNS = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))


class BenchmarkWindows:
    """Hashed windows of benchmark items, with their words and the items they occur in."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.items = [name for name, _ in items]
        found: dict[int, dict[bytes, list[int]]] = defaultdict(lambda: defaultdict(list))
        words = hash_words([text for _, text in items], FOLD)
        for item, (first, last) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
            size = min(window, int(last - first))
            for at in range(first, last - size + 1) if size else ():
                owners = found[size][words.joined(at, at + size)]
                if not owners or owners[-1] != item:
                    owners.append(item)
        self.windows = {size: dict(texts) for size, texts in found.items()}
        self.hashes = {size: np.unique(window_hashes(hash_words([*texts], FOLD), size)[1]) for size, texts in found.items()}

    def scan(self, texts: list[bytes]) -> tuple[list[int], list[list[tuple[int, int]]], list[list[str]]]:
        """For each text its words, the runs of words hit, and the items found."""
        words = hash_words(texts, FOLD)
        of_text = words.of_text()
        hits: dict[int, list[tuple[int, int]]] = defaultdict(list)
        owners: dict[int, set[int]] = defaultdict(set)
        for size, known in self.hashes.items():
            first, hashes = window_hashes(words, size)
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            for start in first[known[at] == hashes].tolist():
                items = self.windows[size].get(words.joined(start, start + size))
                if items:
                    text = int(of_text[start])
                    begin = start - int(words.bounds[text])
                    hits[text].append((begin, begin + size))
                    owners[text].update(items)
        return (
            np.diff(words.bounds).tolist(),
            [merge_runs(hits.get(i, ())) for i in range(len(texts))],
            [sorted({self.items[k] for k in owners.get(i, ()) if self.items[k] is not None}) for i in range(len(texts))],
        )


def merge_runs(runs: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join runs that touch or overlap."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def benchmark_blocks(benchmark: DataFrame, item: str, text: str, block_words: int) -> Iterator[list[tuple[str | None, bytes]]]:
    """Benchmark items on the driver, at most about ``block_words`` words at once."""
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.coalesce(text, F.lit("")).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // (4 * block_words)))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        yield [(row.item, row.text.encode()) for row in part.collect()]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Append ``n_words``, ``hit_runs`` (word ranges) and ``hit_items`` to every document.

    A word is hit if it lies in an occurrence of ``window`` consecutive words of an item;
    an item of fewer words, but not none, counts whole.  Null texts have no words; items
    without an id hit words but aren't listed.  All rows and other columns stay; columns
    with the new names are replaced.  A benchmark beyond ``block_words`` is matched in
    several passes, each with a broadcast of that size.
    """
    spark = docs.sparkSession
    fields = [StructField("n_words", LongType()), StructField("hit_runs", RUNS), StructField("hit_items", ArrayType(StringType()))]
    found = docs
    for number, block in enumerate(benchmark_blocks(benchmark, item, item_text, block_words)):
        known = spark.sparkContext.broadcast(BenchmarkWindows(block, window))

        def start(known=known) -> Callable[[list[bytes]], list[pa.Array]]:
            def compute(texts: list[bytes]) -> list[pa.Array]:
                n_words, runs, items = known.value.scan(texts)
                pairs = [[{"start": a, "end": b} for a, b in found] for found in runs]
                run = pa.struct([("start", pa.int64()), ("end", pa.int64())])
                return [pa.array(n_words, pa.int64()), pa.array(pairs, pa.list_(run)), pa.array(items, pa.list_(pa.string()))]

            return compute

        if not number:
            found = append_columns(found, text, fields, start)
            continue
        earlier = materialize(found.withColumnsRenamed({"hit_runs": "_runs", "hit_items": "_items"}), "contamination")
        found = append_columns(earlier, text, fields, start)
        found = found.withColumns(
            {"hit_runs": F.concat("_runs", "hit_runs"), "hit_items": F.array_union("_items", "hit_items")}
        ).drop("_runs", "_items")
    return found


def hit_words(runs: str = "hit_runs") -> Column:
    """Number of words covered by runs that may overlap."""
    return F.aggregate(
        F.array_sort(runs),
        F.struct(F.lit(0).cast("long").alias("covered"), F.lit(0).cast("long").alias("reached")),
        lambda acc, run: F.struct(
            (acc.covered + F.greatest(run.end - F.greatest(run.start, acc.reached), F.lit(0))).alias("covered"),
            F.greatest(acc.reached, run.end).alias("reached"),
        ),
        lambda acc: acc.covered,
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """Documents without any benchmark passage, with their own columns."""
    own = {name: f"_own_{i}" for i, name in enumerate(docs.columns)}
    found = find_contamination(docs.withColumnsRenamed(own), benchmark, own[text], **options)
    return found.where(F.size("hit_runs") == 0).select(*[F.col(new).alias(name) for name, new in own.items()])


def cut_passages(docs: DataFrame, text: str = "text", runs: str = "hit_runs") -> DataFrame:
    """Cut hit words out of the texts found by :func:`find_contamination`; other text stays as it was."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, text):
                words, cut, begin = hash_words(texts, FOLD), [], 0
                for i, found in enumerate(part.column(runs).to_pylist()):
                    kept, at, first = [], begin, int(words.bounds[i])
                    for start, end in merge_runs((r["start"], r["end"]) for r in found):
                        kept.append(texts[i][at - begin : int(words.starts[first + start]) - begin])
                        at = int(words.ends[first + end - 1])
                    cut.append(b"".join([*kept, texts[i][at - begin :]]).decode("utf-8", "replace"))
                    begin += len(texts[i]) + 1
                columns = [pa.array(cut, pa.string()) if name == text else part.column(name) for name in part.schema.names]
                yield pa.RecordBatch.from_arrays(columns, names=part.schema.names)

    return docs.mapInArrow(run, docs.schema)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document the words inside benchmark windows and a digest of the items they belong to."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        hit_words().alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("hit_items"), ","), 256).alias("items_sha256"),
        (F.size("hit_runs") > 0).alias("contaminated"),
    )
