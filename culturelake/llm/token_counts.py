"""Exact token counts at every prefix of a text.

A byte-pair encoding has a property that makes counting incremental: the encoding
of a prefix is the encoding of a shorter prefix plus one last token, and that token
is the only one that can follow.  Dynamic programming over prefixes therefore needs
one step per character.  The counts are kept as one signed step per character, from
which truncation and budget questions are answered without encoding again.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Sequence
from operator import sub

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField

from culturelake.llm.text import append_columns

SPACE = "▁"
#: Characters of distinct words whose steps a task remembers before it starts anew.
REMEMBERED_CHARACTERS = 6_000_000


class PrefixCounter:
    """Token counts of prefixes under a sentencepiece byte-pair model."""

    def __init__(self, model: bytes):
        import sentencepiece

        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(tokenizer.get_piece_size())
        self.scores = {
            tokenizer.id_to_piece(i): tokenizer.get_score(i)
            for i in ids
            if not (tokenizer.is_byte(i) or tokenizer.is_control(i) or tokenizer.is_unknown(i) or tokenizer.is_unused(i))
        }
        if any(SPACE in piece.lstrip(SPACE) for piece in self.scores):
            raise ValueError("the model has pieces that span words; words can't be counted one by one")
        lengths: dict[str, set[int]] = {}
        for piece in self.scores:
            lengths.setdefault(piece[-1], set()).add(len(piece))
        self.lengths = {end: tuple(sorted(found, reverse=True)) for end, found in lengths.items()}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}
        self.remembered = 0

    def _merged(self, text: str) -> list[str]:
        """Merge the best-scored pair, leftmost first, until none is left."""
        parts = list(text)
        while True:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores, default=-np.inf)
            if best == -np.inf:
                return parts
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _follows(self, last: str, token: str) -> bool:
        """Whether ``token`` can stand after ``last`` in an encoding."""
        known = self.pairs.get((last, token))
        if known is None:
            known = self._merged(last + token) == ([last, token] if last else [token])
            self.pairs[last, token] = known
        return known

    def _last_token(self, word: str, end: int, last: list[str]) -> str:
        """The one token that can end the encoding of ``word[:end]``."""
        scores, pairs = self.scores, self.pairs
        grown = last[end - 1] + word[end - 1]  # most often the last token grows
        if grown in scores and (pairs.get((last[end - len(grown)], grown)) or self._follows(last[end - len(grown)], grown)):
            return grown
        single = word[end - 1]
        if self._follows(last[end - 1], single):
            return single
        for length in self.lengths.get(single, ()):
            if length <= end:
                token = word[end - length : end]
                if token in scores and self._follows(last[end - length], token):
                    return token
        return single

    def learn(self, words: Iterable[str]) -> None:
        """Work out the steps of new words; sorted, each goes on from the prefix shared with the one before."""
        before, last, counts = "", [""], [0]
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], counts[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                token = self._last_token(word, end, last)
                cost = 1 if token in self.scores else len(token.encode())
                last.append(token)
                counts.append(counts[end - len(token)] + cost)
            self.words[word] = array("b", map(sub, counts[1:], counts)).tobytes()
            self.remembered += len(word)
            before = word

    def steps(self, texts: Sequence[str]) -> list[np.ndarray]:
        """For each text the change of its token count at each character."""
        split = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+").findall
        found = [split(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if self.remembered > REMEMBERED_CHARACTERS:
            self.words.clear()
            self.pairs.clear()
            self.remembered = 0
        self.learn(set().union(*found).difference(self.words))
        joined = [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int8) for words in found]
        # The leading space that the model adds isn't a character of the text.
        return [np.concatenate([s[:1] + s[1:2], s[2:]]) if len(s) else s for s in joined]


def count_prefix_tokens(
    docs: DataFrame, model_path: str, text: str = "text", budget: int | None = None, keep_steps: bool = True
) -> DataFrame:
    """Append ``n_tokens``, the length of each text in tokens, and its prefix counts.

    ``token_steps`` holds one signed byte per character; the running sum is the exact
    token count of the prefix.  With ``budget``, ``budget_chars`` is the longest prefix
    of at most that many tokens.  Null and empty texts have no tokens.  All rows and all
    other columns stay; columns with the new names are replaced.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    fields = [StructField("n_tokens", LongType())]
    fields += [StructField("budget_chars", LongType())] if budget is not None else []
    fields += [StructField("token_steps", BinaryType())] if keep_steps else []

    def start() -> Callable[[list[bytes]], list[pa.Array]]:
        counter = PrefixCounter(model.value)

        def compute(texts: list[bytes]) -> list[pa.Array]:
            steps = counter.steps([t.decode("utf-8", "replace") for t in texts])
            out = [pa.array([int(s.sum(dtype=np.int64)) for s in steps], pa.int64())]
            if budget is not None:
                out.append(pa.array([longest_prefix(s, budget) for s in steps], pa.int64()))
            if keep_steps:
                out.append(pa.array([s.tobytes() for s in steps], pa.binary()))
            return out

        return compute

    return append_columns(docs, text, fields, start)


def longest_prefix(steps: np.ndarray, budget: int) -> int:
    """Characters of the longest prefix of at most ``budget`` tokens."""
    if budget < 0:
        return 0
    fits = np.flatnonzero(np.cumsum(steps, dtype=np.int64) <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


def prefix_tokens(steps: Column, chars: Column) -> Column:
    """Tokens of the first ``chars`` characters, from stored steps."""

    @F.pandas_udf("long")
    def count(stored: pd.Series, cut: pd.Series) -> pd.Series:
        return pd.Series([int(np.frombuffer(s, np.int8)[: int(c)].sum(dtype=np.int64)) for s, c in zip(stored, cut)])

    return count(steps, chars)


def prefix_within(steps: Column, budget: Column) -> Column:
    """Characters of the longest prefix within a token budget, from stored steps."""

    @F.pandas_udf("long")
    def cut(stored: pd.Series, budgets: pd.Series) -> pd.Series:
        return pd.Series([longest_prefix(np.frombuffer(s, np.int8), int(b)) for s, b in zip(stored, budgets)])

    return cut(steps, budget)


def token_counts(spark: SparkSession, sf_dir: str, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, whether it exceeds a limit, and where to cut it.

    The model defaults to ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = count_prefix_tokens(docs, model_path, budget=limit, keep_steps=False)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "budget_chars")
