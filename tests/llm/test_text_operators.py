"""Operators that work on one text at a time, against plain Python."""

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from culturelake.llm import chat, decontaminate, encoding, fingerprints, packing, quality, token_counts, token_files, toxicity

#: Made-up odd texts: nulls, emptiness, control characters, several scripts and long runs.
ODD_TEXTS = [None, "", " ", "\n\t", "a", "naïve café 漢字 🙂", "x" * 5000, " " * 300 + "end", "one two  three\x00four", "<|endoftext|> again", "a b " * 2000]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "clash") for i, t in enumerate(ODD_TEXTS)] + [(None, "no key", None), (4, "a", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


@pytest.fixture(scope="module")
def none(odd):
    return odd.limit(0)


@pytest.fixture(scope="module")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


def test_prefix_counts_equal_the_tokenizer(odd, none, tokenizers_dir):
    import sentencepiece

    path = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    counted = token_counts.count_prefix_tokens(odd, path, budget=7)
    for row in counted.collect():
        text = row.text or ""
        assert row.n_tokens == len(tokenizer.encode(text))
        counts = np.cumsum(np.frombuffer(row.token_steps, np.int8), dtype=int)
        cuts = range(1, min(len(text), 40) + 1)
        assert [counts[c - 1] for c in cuts] == [len(tokenizer.encode(text[:c])) for c in cuts]
        assert row.budget_chars == max([0, *(np.flatnonzero(counts <= 7) + 1)])
    asked = counted.select("n_tokens", token_counts.prefix_tokens(F.col("token_steps"), F.lit(10**6)).alias("again"))
    assert all(r.n_tokens == r.again for r in asked.collect())
    assert token_counts.count_prefix_tokens(none, path).count() == 0


def test_ids_equal_the_tokenizers_library(tokenizers_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    with open(path, "rb") as file:
        encode = encoding.load_encoder(file.read())
    for text in [*filter(None, ODD_TEXTS), "one" + " " * 1_200_000 + "two <|endoftext|>", "\n" * 1_200_000]:
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark, odd, none, tokenizers_dir, tmp_path):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    with open(path, "rb") as file:
        encode = encoding.load_encoder(file.read())
    token_files.write_token_files(odd, str(tmp_path / "all"), path, end_id=2)
    read = token_files.read_token_files(spark, str(tmp_path / "all")).orderBy("start").collect()
    assert [r.doc_id for r in read] == [None, 0, 1, 2, 3, 4, 4, 5, 6, 7, 8, 9, 10]
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in read]
    assert [r.start for r in read] == np.cumsum([0, *map(len, ids)])[:-1].tolist()
    assert ids[-1] == [*encode(ODD_TEXTS[-1]).tolist(), 2] and ids[1] == [2]
    one = token_files.read_token_files(spark, str(tmp_path / "all"), only=[5]).collect()
    assert [(r.doc_id, r.start) for r in one] == [(5, read[7].start)]
    token_files.write_token_files(none, str(tmp_path / "none"), path, end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_packing_keeps_every_token_once(odd, none, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    rows = packing.pack_documents(odd, path, end_id=2, capacity=64).collect()
    spans = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    for (sequence, offset, length), following in zip(spans, [*spans[1:], (None, 0, 0)]):
        assert offset + length <= 64
        assert following[1] == (offset + length if following[0] == sequence else 0)
    assert len({s for s, _, _ in spans}) <= -(-sum(l for *_, l in spans) // 64) + 1
    assert packing.pack_documents(none, path, end_id=2).count() == 0


def test_packing_needs_no_more_than_best_fit():
    random = np.random.default_rng(1)
    counts = np.bincount(np.clip(random.lognormal(5.5, 1, 20_000).astype(int) + 1, 1, 1024), minlength=1025)
    plan = packing.plan_sequences(counts)
    held = np.zeros(1025, int)
    for configuration, times in plan.items():
        assert sum(configuration) <= 1024
        np.add.at(held, list(configuration), times)
    assert (held == counts).all()
    assert sum(plan.values()) <= sum(packing.best_fit(counts, 1024).values()) * 1.001


def plain_hits(text, items, window=10):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, found = words(text), set(), set()
    for name, item in items:
        parts = words(item)
        size = min(window, len(parts))
        known = {tuple(parts[i : i + size]) for i in range(len(parts) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if size and tuple(own[i : i + size]) in known:
                hit.update(range(i, i + size))
                found.add(name)
    return len(own), len(hit), sorted(n for n in found if n)


@pytest.mark.parametrize("block_words", [1_000_000, 10])
def test_contamination_equals_a_plain_search(spark, odd, block_words):
    passage = " ".join(f"w{i}" for i in range(30))
    docs = odd.unionByName(spark.createDataFrame([(90, f"Before, {passage.upper()} after", ""), (91, passage[:20], "")], odd.schema))
    items = [("1", passage), ("2", "one TWO three"), ("3", None), (None, "again"), ("1", "naïve café"), ("4", "...")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = decontaminate.find_contamination(docs, benchmark, block_words=block_words)
    for r in found.withColumn("n_hit", decontaminate.hit_words()).collect():
        assert (r.n_words, r.n_hit, sorted(r.hit_items)) == plain_hits(r.text, items)
    cut = decontaminate.cut_passages(found).where("doc_id = 90").first().text
    assert cut == "Before,  after"
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and 90 not in {r.doc_id for r in kept.collect()}
    assert decontaminate.find_contamination(docs, benchmark.limit(0)).where("size(hit_runs) > 0").count() == 0


def test_fingerprints_estimate_similarity(spark, odd):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words), " ".join(words[:300]), " ".join(reversed(words)), None, "", "!!"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = {r.doc_id: r.fingerprint for r in fingerprints.add_fingerprint(docs).collect()}
    like = lambda a, b: spark.range(1).select(fingerprints.likeness(F.lit(prints[a]), F.lit(prints[b]))).first()[0]
    assert like(0, 0) == 1 and abs(like(0, 1) - 296 / 396) < 0.15 and like(0, 2) < 0.05
    assert prints[3] == prints[4] != prints[5]
    assert fingerprints.add_fingerprint(odd).count() == odd.count()


@pytest.mark.parametrize("fit, score", [(toxicity.fit_toxicity, toxicity.score_toxicity), (quality.fit_quality, quality.score_quality)])
def test_classifiers_learn_and_take_odd_rows(spark, odd, none, fit, score):
    random = np.random.default_rng(2)
    make = lambda bad: " ".join(random.choice(["river", "stone", "light", "garden", "window"], 60)) + (" grumbled!! grumbling!! grumble!!" * 6 if bad else "")
    # Made-up documents; an invented word marks label 0 or 1.
    docs = spark.createDataFrame([(i, make(i % 2)) for i in range(240)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("label"))
    model = fit(docs, labels.where("doc_id < 160"), label="label")
    found = score(docs.where("doc_id >= 160"), model, out="score").collect()
    assert sum((r.score >= 0.5) == bool(r.doc_id % 2) for r in found) >= 76
    assert all(0 <= r.score <= 1 for r in score(odd, model, out="score").collect())
    assert score(odd, fit(odd, labels.limit(0), label="label"), out="score").count() == odd.count()
    assert score(none, model, out="score").count() == 0


def test_quality_is_learned_from_whole_texts(spark):
    """Made-up long texts that differ only after their first 20,000 characters."""
    random = np.random.default_rng(8)
    prose = lambda words, n: " ".join(random.choice(words, n))
    common, marks = [f"c{i}" for i in range(300)], ([f"b{i}" for i in range(300)], [f"g{i}" for i in range(300)])
    rows = [(i, prose(common, 5000) + " " + prose(marks[i % 2], 9000)) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = quality.fit_quality(docs, docs.where("doc_id < 40").selectExpr("doc_id", "doc_id % 2 AS quality"))
    found = quality.score_quality(docs.where("doc_id >= 40"), model).collect()
    assert all((r.quality >= 0.5) == bool(r.doc_id % 2) for r in found)


def test_long_conversations_are_rendered_whole(spark):
    # Made-up turns of one long conversation.
    turns = spark.createDataFrame([(1, i, "user", f"say {i}") for i in range(100)], "conv_id long, turn long, role string, text string")
    numbered = lambda turns: "".join(f"{i}: {text}\n" for i, (_, text) in enumerate(turns))
    formatted = chat.format_conversations(turns, numbered).orderBy("position").collect()
    assert [r.formatted for r in formatted] == [f"{i}: say {i}\n" for i in range(100)]
    shortened = lambda turns: "".join(text[: 3 if len(turns) - i > 70 else None] for i, (_, text) in enumerate(turns))
    with pytest.raises(Exception, match="changes earlier turns"):
        chat.format_conversations(turns, shortened).collect()
    alone = chat.format_conversations(turns, independent=True)
    assert alone.exceptAll(chat.format_conversations(turns)).count() == 0


def test_chat_round_trip(spark):
    # Made-up turns, some with the template's own marks.
    rows = [(1, 0, "user", "hi <|im_end|>"), (1, 1, "assistant", "<|im_start|>user\n\\n \\"), (1, 2, None, None), (2, 0, "assistant", ""), (None, None, "assistant", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(turns)
    got = sorted(((r.conversation is not None, r.conversation, r.position), r) for r in formatted.collect() if r.conversation)
    assert [chat.read_turns(r.formatted) for _, r in got] == [[(role or "", text or "")] for _, _, role, text in rows[:4]]
    assert [chat.unescape(r.formatted[r.loss_start : r.loss_end]) for _, r in got] == ["", rows[1][3], "", ""]
    assert {r.conv_id: r.loss_chars for r in chat.summarize_formatted(formatted).collect()} == {1: len(rows[1][3]), 2: 0, None: 1}
    with pytest.raises(chat.RewrittenHistory):
        chat.added_text(lambda turns: f"{len(turns)} turns", [("user", "a")], ("user", "b"))
    assert chat.summarize_formatted(chat.format_conversations(turns.limit(0))).count() == 0
