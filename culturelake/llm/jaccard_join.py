"""Join documents whose word n-gram sets are similar (Jaccard), by chosen paths.

Each set samples a few of its own n-grams with a shared hash; sets that sampled the same one
meet in a bucket.  Independent runs repeat this until a pair at the threshold meets with the
wanted probability.  Large buckets are split again by further sampled n-grams, leaving out
those that most of the bucket holds, since they would not split it.  Sets made of little else
also stay together in a bucket of their own: these are copies of each other, or nearly so.

All sets of a bucket are compared by their minhashes, and those with a likely partner on their
full n-gram sets.  A pair counts only in the first bucket that both are in.  A large bucket
is cut into parts, and each two parts are compared as one tile.  A tile returns only enough
links to connect its similar sets, and counts instead of pairs.

Documents with equal n-gram sets form a class from the start and are compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from culturelake.llm.graphs import components
from culturelake.llm.storage import materialize
from culturelake.llm.text import FOLD, Words, hash_words, mix, text_slices, window_hashes

#: Words of an n-gram and the least similarity.
NGRAM, SIMILARITY = 5, 0.8
#: Probability with which a pair at the threshold is found.
RECALL = 0.9999
#: Sets above which a bucket is split, since comparing them all would take longer, and how often.
#: Buckets that are still larger then are compared as they are.
LARGE, SPLITS = 4096, 4
#: N-grams that a set keeps for splits, on average, and the sets of a bucket that show which n-grams are common there.
SKETCH, SHOWN = 128, 64
#: Buckets of sets that a split leaves together come first.
TOGETHER = -(1 << 63) + (1 << 32)
#: Sets and bytes of n-grams in a part of a large bucket.
PART_SETS, PART_BYTES = 512, 1 << 22
#: Minhashes kept of each set.
MINHASHES = 64
#: Sets from which an n-gram counts as common: its pairs are counted by a matrix product.
COMMON = 32

_FACTORS = mix(np.arange(1, MINHASHES + 1, dtype=np.uint64)) | np.uint64(1)


def runs_needed(recall: float) -> int:
    """Runs until a pair at the threshold meets, but for a third of the pairs that ``recall`` lets go.

    The pair shares at least ``similarity`` of the larger set, so in each run both sample
    the same n-gram once on average and miss each other with probability 1/e at most.
    """
    return math.ceil(-math.log((1 - recall) / 3))


@cache
def least_agreeing(draws: int, similarity: float, miss: float) -> int:
    """In how many of ``draws`` a pair at the threshold agrees at least, but for a share ``miss`` of such pairs."""
    below = 0.0
    for count in range(draws):
        below += math.comb(draws, count) * similarity**count * (1 - similarity) ** (draws - count)
        if below > miss:
            return count
    return draws


def ngram_sets(words: Words, size: int) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; a text of fewer words is one n-gram."""
    first, hashes = window_hashes(words, size)
    cuts = np.searchsorted(first, words.bounds)
    out = []
    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        own = hashes[a:b]
        count = int(words.bounds[i + 1] - words.bounds[i])
        if 0 < count < size:
            own = mix(np.bitwise_xor.reduce(mix(words.hashes[words.bounds[i] : words.bounds[i + 1]] + np.arange(count, dtype=np.uint64)), keepdims=True))
        out.append(np.unique(own))
    return out


def class_of(grams: np.ndarray) -> bytes:
    """128 bits that stand for a set of n-grams."""
    return b"".join(mix(grams ^ np.uint64(salt)).sum(dtype=np.uint64).tobytes() for salt in (0x51ED, 0xC0DE))


def minhashes(grams: np.ndarray) -> bytes:
    """Low bits of the smallest value of each of ``MINHASHES`` permutations."""
    least = np.full(MINHASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(grams), 1 << 12):
        np.minimum(least, (grams[at : at + (1 << 12)] * _FACTORS[:, None]).min(1), out=least)
    return (least & np.uint64(0xFFFF)).astype(np.uint16).tobytes()


def sampled(grams: np.ndarray, runs: int, similarity: float) -> np.ndarray:
    """First step of the paths: in each run every n-gram is taken with probability 1 / (similarity * size)."""
    limit = np.uint64(min(2**64 - 1, int(2**64 / (similarity * len(grams)))))
    found = [mix(grams ^ np.uint64(0x9E37 * (run + 1))) for run in range(runs)]
    return np.unique(np.concatenate([mix(v[v <= limit] + np.uint64(run)) for run, v in enumerate(found)])).view(np.int64)


def sketched(grams: np.ndarray) -> np.ndarray:
    """About ``SKETCH`` n-grams of a set, as 32 bits each; sets that share an n-gram tend to keep the same ones."""
    found = mix(grams ^ np.uint64(0x5CE7C4))
    if len(found) > SKETCH:
        found = found[found <= np.uint64(int(2**64 * SKETCH / len(found)))]
    return np.unique(found.astype(np.uint32)).view(np.int32)


def surely_shared(size: int, kept: int, similarity: float, miss: float) -> int:
    """How many of the ``kept`` n-grams of a set's sketch are at least in that of a similar set."""
    if size <= similarity * SKETCH:
        return math.ceil(similarity * kept)
    return max(1, least_agreeing(kept, similarity, miss))


def document_sets(docs: DataFrame, key: str, text: str, ngram: int, similarity: float, recall: float) -> DataFrame:
    """Per document its class, minhashes, first buckets and sketch; documents without words have no class."""
    runs, miss = runs_needed(recall), (1 - recall) / 3 / SPLITS

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, text):
                sets = ngram_sets(hash_words(texts, FOLD), ngram)
                sketches = [sketched(s) for s in sets]
                columns = [
                    pa.array([class_of(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array([minhashes(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array([sampled(s, runs, similarity) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    pa.array(sketches, pa.list_(pa.int32())),
                    pa.array([surely_shared(len(s), len(k), similarity, miss) for s, k in zip(sets, sketches)], pa.int32()),
                ]
                yield pa.RecordBatch.from_arrays([part.column(key), *columns], names=["key", "class", "minhashes", "paths", "sketch", "least"])

    schema = StructType([StructField("key", docs.schema[key].dataType)]).add("class", "binary").add("minhashes", "binary")
    return docs.mapInArrow(run, schema.add("paths", ArrayType(LongType())).add("sketch", ArrayType(IntegerType())).add("least", "integer"))


def split_further(large: DataFrame, classes: DataFrame, level: int, wanted: int) -> DataFrame:
    """The next buckets of the sets in ``large`` buckets; similar sets share ``wanted`` of them on average, or more.

    Any choice of common n-grams keeps similar sets together, as long as all sets of a
    bucket use the same one: a set with fewer of them than it surely shares with a similar
    set shares another n-gram with it, and sets with more stay together.
    """
    sets = materialize(large.join(classes.select("class", "sketch", "least"), "class"), "large_buckets")
    shown = sets.where(F.pmod(F.xxhash64("class"), F.ceil(F.col("size") / SHOWN)) == 0)
    held = shown.select("path", F.explode("sketch").alias("gram")).groupBy("path", "gram").agg(F.count("*").alias("holders"))
    common = held.where(F.col("holders") * 2 >= SHOWN).groupBy("path").agg(F.collect_list("gram").alias("common"))
    cut = sets.join(common, "path", "left").withColumn("common", F.coalesce("common", F.array().cast("array<int>")))
    cut = cut.withColumn("rest", F.array_except("sketch", "common"))
    cut = cut.withColumn("shared", F.col("least") - F.size("sketch") + F.size("rest"))
    paths = F.transform("rest", lambda gram: F.shiftrightunsigned(F.xxhash64(gram, F.lit(level)), 1))
    taken = F.filter(paths, lambda path: path.cast("double") * F.col("shared") <= F.lit(wanted * 2.0**63))
    apart = cut.select(F.explode(F.when(F.col("shared") > 0, taken).otherwise(paths)).alias("path"), "class")
    together = cut.where("shared <= 0")
    first = F.array_min("common").cast("long") + F.lit(TOGETHER - (1 << 31))
    return apart.unionByName(together.select(first.alias("path"), "class")).distinct()


def buckets(classes: DataFrame, recall: float) -> DataFrame:
    """Per class its minhashes and the buckets (``path``, ``size``) in which it meets others."""
    rows, done = classes.select(F.explode("paths").alias("path"), "class"), []
    for level in range(SPLITS + 1):
        sizes = rows.groupBy("path").agg(F.count("*").alias("size")).where("size > 1")
        rows = materialize(rows.join(sizes, "path"), "buckets")
        large = (F.col("size") > LARGE) & (F.col("path") >= TOGETHER) & F.lit(level < SPLITS)
        done.append(rows.where(~large))
        if rows.where(large).isEmpty():
            break
        rows = split_further(rows.where(large), classes, level, runs_needed(recall) + SPLITS)
    places = reduce(DataFrame.unionByName, done).groupBy("class").agg(F.collect_list(F.struct("path", "size")).alias("places"))
    return places.join(classes.select("class", "minhashes", "copies"), "class")


def tiles(rows: DataFrame, group: str, parts: Column) -> DataFrame:
    """Rows dealt out so that each two of a group's ``parts`` meet in one tile, whose rows follow each other."""
    cut = rows.withColumn("_parts", parts.cast("int")).withColumn("part", F.pmod(F.xxhash64("class"), "_parts").cast("int"))
    cut = cut.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    keys = [F.col(group).alias("group"), F.least("part", "_other").alias("low"), F.greatest("part", "_other").alias("high")]
    dealt = cut.select(*keys, "part", *[c for c in rows.columns if c != group])
    return dealt.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high")


def each_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Each tile's rows and the two sides to compare; in a tile of one part both sides are all rows."""

    def sides(held: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        tile = pa.Table.from_batches(held)
        low, part = tile["low"][0].as_py(), tile["part"].to_numpy()
        if low == tile["high"][0].as_py():
            return tile, np.arange(len(part)), np.arange(len(part))
        return tile, np.flatnonzero(part == low), np.flatnonzero(part != low)

    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = [batch.column(name).to_numpy(zero_copy_only=False) for name in ("group", "low", "high")]
        new = np.any([k[1:] != k[:-1] for k in keys], axis=0)
        cuts = [0, *(np.flatnonzero(new) + 1).tolist(), batch.num_rows]
        if held and last != [k[0] for k in keys]:
            yield sides(held)
            held = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a:
                yield sides(held)
                held = []
            held.append(batch.slice(a, b - a))
        last = [k[-1] for k in keys]
    if held:
        yield sides(held)


def agreeing(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """In how many minhashes each set of one side agrees with each of the other."""
    if len(one) * len(two) <= 256:
        return (one[:, None] == two).sum(2)
    found = np.zeros((len(one), len(two)), np.uint8)
    for x, y in zip(np.ascontiguousarray(one.T), np.ascontiguousarray(two.T)):
        found += x[:, None] == y
    return found


def shared_ngrams(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two sets share."""
    n = len(sets)
    grams, owner = np.concatenate(sets), np.repeat(np.arange(n), [len(s) for s in sets])
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    holders = np.diff(first, append=len(grams))
    number, held_by = np.repeat(np.arange(len(first)), holders), np.repeat(holders, holders)
    found = np.zeros((n, n), np.int64)
    rare = (held_by > 1) & (held_by < COMMON)
    of, who = number[rare], owner[rare]
    for step in range(1, int(held_by[rare].max(initial=1))):
        same = of[step:] == of[:-step]
        np.add.at(found, (who[:-step][same], who[step:][same]), 1)
    found += found.T
    _, of = np.unique(number[held_by >= COMMON], return_inverse=True)
    who = owner[held_by >= COMMON]
    for at in range(0, int(of.max(initial=-1)) + 1, 1 << 12):
        a, b = np.searchsorted(of, [at, at + (1 << 12)])
        holds = np.zeros((n, 1 << 12), np.float32)
        holds[who[a:b], of[a:b] - at] = 1
        found += (holds @ holds.T).astype(np.int64)
    return found


def first_meetings(linked: np.ndarray, tile: pa.Table, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """``linked`` without pairs that also meet in an earlier bucket, and without each set's link to itself."""
    if tile["low"][0] == tile["high"][0]:
        np.fill_diagonal(linked, False)
    if not linked.any():
        return linked
    here, paths = tile["group"][0].as_py(), tile["paths"].combine_chunks()
    ends, found = paths.offsets.to_numpy(), paths.values.to_numpy()
    earlier = [found[a:b][found[a:b] < here] for a, b in zip(ends[:-1], ends[1:])]
    if len(earlier) <= 8:
        held = [set(e.tolist()) for e in earlier]
        for x, y in zip(*np.nonzero(linked)):
            linked[x, y] = held[one[x]].isdisjoint(held[two[y]])
    elif any(map(len, earlier)):
        linked &= shared_ngrams(earlier)[np.ix_(one, two)] == 0
    return linked


def spanning_links(linked: np.ndarray, one: np.ndarray, two: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all that is connected by ``linked``, a matrix of side ``one`` by side ``two``."""
    if not linked.any():
        return []
    n = max(one[-1], two[-1]) + 1
    whole = np.zeros((n, n), bool)
    whole[np.ix_(one, two)] = linked
    whole |= whole.T
    left, links = whole.any(1), []
    while left.any():
        reached = [int(left.argmax())]
        left[reached] = False
        while reached:
            x = reached.pop()
            new = np.flatnonzero(whole[x] & left).tolist()
            left[new] = False
            links += [(x, y) for y in new]
            reached += new
    return links


def likely_similar(places: DataFrame, similarity: float, recall: float) -> DataFrame:
    """The classes (``class``) of each bucket (``path``) that first meet a likely partner there."""
    least = least_agreeing(MINHASHES, similarity, (1 - recall) / 3)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, classes = [], []
        for tile, one, two in each_tile(batches):
            found = np.frombuffer(b"".join(tile["minhashes"].to_pylist()), np.uint16).reshape(-1, MINHASHES)
            linked = first_meetings(agreeing(found[one], found[two]) >= least, tile, one, two)
            if linked.any():
                wanted = np.union1d(one[linked.any(1)], two[linked.any(0)])
                paths += [tile["group"][0].as_py()] * len(wanted)
                classes += tile["class"].take(pa.array(wanted)).to_pylist()
            if len(paths) >= 1 << 14:
                yield pa.RecordBatch.from_arrays([pa.array(paths, pa.int64()), pa.array(classes, pa.binary())], names=["path", "class"])
                paths, classes = [], []
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.int64()), pa.array(classes, pa.binary())], names=["path", "class"])

    rows = places.select("class", "minhashes", F.col("places.path").alias("paths"), F.explode("places").alias("place"))
    rows = rows.select("place.path", "place.size", "class", "minhashes", "paths")
    return tiles(rows, "path", F.ceil(F.col("size") / PART_SETS)).drop("size").mapInArrow(run, "path bigint, class binary").distinct()


def full_sets(wanted: DataFrame, classes: DataFrame, docs: DataFrame, key: str, text: str, ngram: int) -> DataFrame:
    """The n-grams of each wanted class."""
    ends = wanted.select("class").distinct().join(classes.select("class", "key"), "class")
    texts = docs.select(key, text).join(ends, docs[key].eqNullSafe(ends["key"])).select("class", text)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, own in text_slices(batch, text):
                found = ngram_sets(hash_words(own, FOLD), ngram)
                kept = [(c, s.tobytes()) for c, s in zip(part.column("class").to_pylist(), found) if len(s) and class_of(s) == c]
                yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in kept], pa.binary()) for i in (0, 1)], names=["class", "grams"])

    return texts.mapInArrow(run, "class binary, grams binary").dropDuplicates(["class"])


def verified(wanted: DataFrame, grams: DataFrame, places: DataFrame, similarity: float) -> DataFrame:
    """Links that connect all similar classes (``b`` set), and how many documents of other classes each is similar to (``b`` null)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile, one, two in each_tile(batches):
            names, copies = tile["class"].to_pylist(), tile["copies"].to_numpy()
            grams = [np.frombuffer(g, np.uint64) for g in tile["grams"].to_pylist()]
            size, both = np.array([len(g) for g in grams]), shared_ngrams(grams)
            linked = (both / (size[:, None] + size - both) >= similarity)[np.ix_(one, two)]
            linked = first_meetings(linked, tile, one, two)
            if tile["low"][0] == tile["high"][0]:
                counts = linked @ copies
            else:
                counts = np.zeros(len(names), np.int64)
                counts[one], counts[two] = linked @ copies[two], copies[one] @ linked
            rows = [(names[x], None, int(counts[x])) for x in np.flatnonzero(counts)]
            rows += [(names[x], names[y], None) for x, y in spanning_links(linked, one, two)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.binary(), pa.int64()))], names=["a", "b", "links"])

    sized = wanted.join(grams.select("class", F.octet_length("grams").alias("length")), "class")
    sizes = sized.groupBy("path").agg(F.count("*").alias("size"), F.sum("length").alias("bytes")).where("size > 1")
    known = grams.join(places.select("class", "copies", F.col("places.path").alias("paths")), "class")
    parts = F.least("size", F.greatest(F.ceil(F.col("size") / PART_SETS), F.ceil(F.col("bytes") / PART_BYTES)))
    dealt = tiles(wanted.join(sizes, "path").join(known, "class"), "path", parts).drop("size", "bytes")
    return dealt.mapInArrow(run, "a binary, b binary, links bigint")


def similar_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", ngram: int = NGRAM, similarity: float = SIMILARITY, recall: float = RECALL
) -> DataFrame:
    """One row per document: its key, ``class_id`` and ``n_links``.

    ``class_id`` is the smallest key among the documents that are linked, directly or through
    others, by a Jaccard similarity of at least ``similarity`` between their sets of ``ngram``
    lower-cased words.  ``n_links`` counts all other documents that are that similar to the
    document itself, those with the same set among them.
    A document of fewer words is one n-gram.  Null, empty and wordless texts are linked to
    nothing.  Repeated rows are copies of each other; null keys are kept.
    """
    sets = materialize(document_sets(docs.select(key, text), key, text, ngram, similarity, recall), "documents")
    same = sets.where("class is not null").groupBy("class")
    classes = same.agg(F.min(F.struct("key", "minhashes", "paths", "sketch", "least")).alias("one"), F.count("*").alias("copies"))
    classes = materialize(classes.select("class", "one.*", "copies"), "classes")
    places = materialize(buckets(classes, recall), "places")
    wanted = materialize(likely_similar(places, similarity, recall), "likely")
    grams = materialize(full_sets(wanted, classes, docs, key, text, ngram), "sets")
    compared = materialize(verified(wanted, grams, places, similarity), "links")
    links = compared.where("b is not null")
    degree = compared.where("b is null").groupBy(F.col("a").alias("class")).agg(F.sum("links").alias("links"))
    joined = classes.join(components(links).withColumnRenamed("node", "class"), "class", "left").join(degree, "class", "left")
    joined = joined.select("class", "key", "copies", F.coalesce("root", "class").alias("root"), F.coalesce("links", F.lit(0)).alias("links"))
    lowest = joined.groupBy("root").agg(F.min(F.struct("key")).alias("lowest"))
    member = joined.join(lowest, "root").select("class", F.col("lowest.key").alias("class_id"), (F.col("copies") - 1 + F.col("links")).alias("n_links"))
    found = sets.select("key", "class").join(member, "class", "left")
    return found.select(
        F.col("key").alias(key),
        F.when(F.col("class").isNull(), F.col("key")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Documents without those similar to one with a smaller key; of rows repeated unchanged one stays."""
    kept = similar_documents(docs, key, text, **options).where(F.col("class_id").eqNullSafe(F.col(key)))
    kept = kept.select(F.col(key).alias("_kept")).distinct()
    joined = docs.join(kept, docs[key].eqNullSafe(kept["_kept"])).withColumn("_same", F.xxhash64(text))
    return joined.dropDuplicates([key, "_same"]).select(*docs.columns)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document its class of near duplicates and its number of links."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
