"""Remove passages that already occurred, word for word, in an earlier place.

Every run of ``window`` words is an edge of the de Bruijn graph of the corpus.  An edge
that was seen before is repeated, and consecutive repeated edges of a document form one
path, which is cut out as one span.

Most edges occur once, so they are filtered first: each edge contains the smallest hashed
k-mer of its words, and equal edges contain equal ones.  Only edges around a k-mer that
occurs elsewhere are compared.  Tasks settle repeats among the documents they hold
themselves, so a passage that is in every document sends one row per slice of documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from culturelake.llm.storage import materialize
from culturelake.llm.text import PLAIN, Words, hash_words, text_slices, window_hashes

#: Consecutive words that count as a repeated passage.
WINDOW = 20
#: Words of the k-mers that select the edges worth comparing.
KMER = 8


def smallest_kmers(words: Words, window: int, kmer: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of each edge, first word of the smallest k-mer in it, and all k-mer hashes by first word."""
    edges, _ = window_hashes(words, window)
    hashes = np.full(len(words.hashes), np.iinfo(np.uint64).max, np.uint64)
    first, found = window_hashes(words, kmer)
    hashes[first] = found
    smallest = np.zeros(len(edges), np.int64)
    for at in range(0, len(edges), 1 << 16):
        some = edges[at : at + (1 << 16)]
        smallest[at : at + (1 << 16)] = some + hashes[some[:, None] + np.arange(window - kmer + 1)].argmin(1)
    return edges, smallest, hashes


def repeated_kmers(docs: DataFrame, key: str, text: str, window: int, kmer: int) -> DataFrame:
    """Per document the selected k-mers that also occur elsewhere, as 64-bit hashes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, text):
                words = hash_words(texts, PLAIN)
                _, smallest, hashes = smallest_kmers(words, window, kmer)
                at = np.unique(smallest)
                row = words.of_text()[at]
                order = np.lexsort((row, hashes[at]))
                found, row = hashes[at][order], row[order]
                new = np.append(True, found[1:] != found[:-1])[: len(found)]
                group = np.cumsum(new) - 1
                several = (np.bincount(group, minlength=1) > 1)[group] if len(group) else new
                # A k-mer repeated in this slice is known for all its documents; one row asks for the others.
                once = np.append(True, (group[1:] != group[:-1]) | (row[1:] != row[:-1]))[: len(found)]
                columns = [part.column(key).take(pa.array(row[once])), pa.array(found[once].view(np.int64)), pa.array(several[once]), pa.array(new[once])]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "kmer", "known", "asks"])

    schema = StructType([StructField("key", docs.schema[key].dataType), StructField("kmer", LongType())])
    rows = docs.mapInArrow(run, schema.add("known", "boolean").add("asks", "boolean"))
    # Rows that needn't meet others of their k-mer are dealt out by document.
    dealt = rows.withColumn("deal", F.when(F.col("asks"), F.lit(0)).otherwise(F.xxhash64("key")))
    same = Window.partitionBy("kmer", "deal")
    found = dealt.withColumn("known", F.col("known") | (F.count(F.lit(1)).over(same) > 1)).where("known")
    return found.groupBy("key").agg(F.collect_set("kmer").alias("kmers"))


def later_edges(docs: DataFrame, key: str, text: str, kmers: DataFrame, window: int, kmer: int) -> DataFrame:
    """Runs of edges (first word and count) of each document that also start earlier."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, text):
                words = hash_words(texts, PLAIN)
                edges, smallest, hashes = smallest_kmers(words, window, kmer)
                repeated = np.unique(pc.list_flatten(part.column("kmers")).to_numpy(zero_copy_only=False).astype(np.int64))
                compare = np.isin(hashes[smallest].view(np.int64), repeated)
                one = window_hashes(words, window)[1][compare].view(np.int64)
                two = window_hashes(words, window, salt=1)[1][compare].view(np.int64)
                row = words.of_text()[edges[compare]]
                begin = edges[compare] - words.bounds[row]
                keys = part.column(key)
                rank = pc.rank(keys, null_placement="at_start", tiebreaker="min").to_numpy().astype(np.int64)[row]
                order = np.lexsort((begin, rank, two, one))
                one, two, row, begin, rank = (x[order] for x in (one, two, row, begin, rank))
                new = np.append(True, (one[1:] != one[:-1]) | (two[1:] != two[:-1]))[: len(one)]
                first = np.flatnonzero(new)[np.cumsum(new) - 1] if len(one) else new.astype(np.int64)
                later = (rank > rank[first]) | (begin > begin[first])
                yield edge_rows(keys, one[new], two[new], row[new], begin[new], np.ones(new.sum(), np.int64), False)
                tied = ~new & ~later  # another row with the same key
                yield edge_rows(keys, one[tied], two[tied], row[tied], begin[tied], np.ones(tied.sum(), np.int64), False)
                order = np.lexsort((begin[later], row[later]))
                row, begin = row[later][order], begin[later][order]
                new = np.append(True, (row[1:] != row[:-1]) | (begin[1:] != begin[:-1] + 1))[: len(row)]
                count = np.diff(np.append(np.flatnonzero(new), len(row)))
                spread = np.arange(new.sum())
                yield edge_rows(keys, spread, spread, row[new], begin[new], count, True)

    schema = StructType([StructField("key", docs.schema[key].dataType)])
    for name in ("one", "two", "start", "count"):
        schema = schema.add(name, "long")
    asked = docs.join(kmers, docs[key].eqNullSafe(kmers["key"])).select(docs[key], docs[text], "kmers")
    rows = asked.mapInArrow(run, schema.add("known", "boolean"))
    order = Window.partitionBy("known", "one", "two").orderBy("key", "start")
    return rows.withColumn("place", F.rank().over(order)).where("known or place > 1").select("key", "start", "count")


def edge_rows(keys: pa.Array, one, two, row, start, count, known: bool) -> pa.RecordBatch:
    """Rows of edges for the exchange by hash."""
    columns = [keys.take(pa.array(row)), *[pa.array(x, pa.int64()) for x in (one, two, start, count)], pa.array(np.full(len(row), known))]
    return pa.RecordBatch.from_arrays(columns, names=["key", "one", "two", "start", "count", "known"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW, kmer: int = KMER) -> DataFrame:
    """Cut every word that lies in a passage which also starts earlier.

    A passage is ``window`` consecutive words (bytes between white space); earlier means in
    a document with a smaller key, or further up in the same one.  Passages are judged on
    the given texts, so one copy of each always stays.  Adds ``n_words`` and ``n_removed``;
    white space before kept words stays, and untouched texts are unchanged.  Null keys are
    the smallest.  Rows that share a key count as one document and don't remove each other's
    words at the same place.  Null texts have no words and stay null.  All other columns
    stay; columns with the new names are replaced.
    """
    slim = docs.select(F.col(key), F.col(text))
    kmers = materialize(repeated_kmers(slim, key, text, window, kmer), "kmers")
    edges = later_edges(slim, key, text, kmers, window, kmer)
    spans = edges.groupBy("key").agg(F.collect_list(F.struct("start", "count")).alias("_spans"))
    spans = materialize(spans.withColumnRenamed("key", "_key"), "repeats")
    kept = docs.drop("n_words", "n_removed")
    names = kept.columns
    joined = kept.join(spans, kept[key].eqNullSafe(spans["_key"]), "left").drop("_key")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, text):
                words, begin, out, removed = hash_words(texts, PLAIN), 0, part.column(text).to_pylist(), []
                for i, spans in enumerate(part.column("_spans").to_pylist()):
                    first, last = int(words.bounds[i]), int(words.bounds[i + 1])
                    gone = np.zeros(last - first + 1, np.int64)
                    for span in spans or ():
                        if span["start"] + span["count"] + window - 1 < len(gone):
                            gone[span["start"]] += 1
                            gone[span["start"] + span["count"] + window - 1] -= 1
                    gone = np.cumsum(gone)[:-1] > 0
                    removed.append(int(gone.sum()))
                    if removed[-1]:
                        edge = np.flatnonzero(np.diff(gone, prepend=False, append=False)) + first
                        cuts = [begin, *np.append(words.starts, begin + len(texts[i]))[np.where(edge < last, edge, len(words.starts))].tolist(), begin + len(texts[i])]
                        out[i] = b"".join(texts[i][a - begin : b - begin] for a, b in zip(cuts[::2], cuts[1::2])).decode("utf-8", "replace")
                    begin += len(texts[i]) + 1
                columns = [pa.array(out, pa.string()) if name == text else part.column(name) for name in names]
                counts = [pa.array(np.diff(words.bounds), pa.int64()), pa.array(removed, pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, *counts], names=[*names, "n_words", "n_removed"])

    return joined.mapInArrow(run, StructType(kept.schema.fields).add("n_words", "long").add("n_removed", "long"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document its words, how many repeat an earlier passage, and a digest of the kept words."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
