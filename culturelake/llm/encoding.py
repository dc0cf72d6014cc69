"""Token ids of a byte-level BPE tokenizer file, fast enough for whole corpora.

The vocabulary of a ``tokenizers`` JSON file is loaded into ``tiktoken``, which gives the
same ids several times faster.  Only plain byte-level BPE files without normalizer are
accepted; special tokens inside a text are encoded as their ids, as ``tokenizers`` does.
Texts that ``tiktoken`` can't split, such as those with a million spaces in a row, are left
to ``tokenizers`` itself.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable

import numpy as np

#: How a byte-level tokenizer splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else the next from 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def load_encoder(tokenizer_json: bytes) -> Callable[[str], np.ndarray]:
    """The function from a text to its ids (32-bit unsigned)."""
    import tiktoken

    spec = json.loads(tokenizer_json)
    before, model = spec["pre_tokenizer"] or {}, spec["model"]
    plain = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
    if model["type"] != "BPE" or not plain or spec["normalizer"] or spec["truncation"] or spec["padding"]:
        raise ValueError("only a plain byte-level BPE tokenizer is supported")
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in token): rank for token, rank in model["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    @functools.cache
    def tokenizer():
        from tokenizers import Tokenizer

        return Tokenizer.from_str(tokenizer_json.decode())

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)
        except ValueError:  # the split pattern ran out of stack
            return np.array(tokenizer().encode(text, add_special_tokens=False).ids, "<u4")

    return encode
