"""Format conversations with a chat template and mark the text to learn from.

The template is a black box: a function from a list of turns to one string.  To find what
each turn adds, successive prefixes of a conversation are rendered and each is compared with
the one before.  A template that changes earlier text when a turn is added is detected and
refused, as its spans would be wrong.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

START, END = "<|im_start|>", "<|im_end|>"
#: Turns rendered before the newest one at most, if the template is declared to render each turn on its own.
HISTORY = 64

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

_ESCAPES = {"\\": "\\\\", "<|": "<\\|", "\n": "\\n"}


class RewrittenHistory(ValueError):
    """A template changed text it had already rendered."""


def escape(text: str) -> str:
    """Text without control strings; :func:`unescape` gives it back."""
    return text.replace("\\", _ESCAPES["\\"]).replace("<|", _ESCAPES["<|"])


def unescape(text: str) -> str:
    """The text that was escaped."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text)


def marked_turns(turns: Sequence[Turn]) -> str:
    """A template that marks each turn's role and end."""
    return "".join(f"{START}{escape(role).replace(chr(10), _ESCAPES[chr(10)])}\n{escape(text)}{END}\n" for role, text in turns)


def added_text(template: Template, before: Sequence[Turn], turn: Turn) -> str:
    """What a turn adds to the rendered conversation."""
    earlier, now = template(before) if before else "", template([*before, turn])
    if not now.startswith(earlier):
        raise RewrittenHistory("the template changes earlier turns when one is added")
    return now[len(earlier) :]


def format_conversations(
    turns: DataFrame,
    template: Template = marked_turns,
    learn_from: Sequence[str] = ("assistant",),
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    independent: bool = False,
) -> DataFrame:
    """One row per turn, in order: the formatted text it adds and where its learned text lies.

    ``position`` counts a conversation's turns from 0, ``start`` is the place of ``formatted`` in
    the conversation's whole text, and ``loss_start`` and ``loss_end`` bound the text under the
    loss mask inside ``formatted`` (equal for roles not learned from).  Null texts and roles are
    empty.  Rows that share a turn number are ordered by role and text; null conversations and
    turns come first.  Raises :class:`RewrittenHistory` if the template isn't incremental.

    Each turn is rendered with all turns before it, which costs the square of a conversation's
    length.  ``independent`` declares that the template renders each turn without regard to the
    others; then a few turns before it are enough.
    """
    values = turns.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
    learned = frozenset(learn_from)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, before, position, start = object(), [], 0, 0
        for batch in batches:
            rows = []
            for key, who, said in zip(*(batch.column(c).to_pylist() for c in ("conversation", "role", "text"))):
                if key != current:
                    current, before, position, start = key, [], 0, 0
                added = added_text(template, before, (who, said))
                begin = end = 0
                if who in learned and escape(said):
                    # The text is what changes when the turn is rendered without it.
                    empty = added_text(template, before, (who, ""))
                    end = len(added)
                    while begin < len(empty) and added[begin] == empty[begin]:
                        begin += 1
                    begin = min(begin, added.rindex(escape(said)))
                    end = begin + len(escape(said))
                rows.append((key, position, who, added, start, begin, end))
                before.append((who, said))
                if independent:
                    del before[:-HISTORY]
                position, start = position + 1, start + len(added)
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (batch.column("conversation").type, pa.int64(), pa.string(), pa.string(), *[pa.int64()] * 3))]
            if rows:
                yield pa.RecordBatch.from_arrays(columns, names=["conversation", "position", "role", "formatted", "start", "loss_start", "loss_end"])

    schema = StructType([StructField("conversation", turns.schema[conversation].dataType)]).add("position", "long").add("role", "string")
    schema = schema.add("formatted", "string").add("start", "long").add("loss_start", "long").add("loss_end", "long")
    ordered = values.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text")
    return ordered.mapInArrow(run, schema)


def read_turns(formatted: str) -> list[Turn]:
    """Roles and texts of text made by :func:`marked_turns`."""
    found = re.findall(f"{re.escape(START)}(.*?)\n(.*?){re.escape(END)}\n", formatted, re.DOTALL)
    return [(unescape(role), unescape(text)) for role, text in found]


def summarize_formatted(formatted: DataFrame) -> DataFrame:
    """Per conversation digests of the turns and of the learned text, read back from marked text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types, state = None, None

        def close(done: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names=names)

        def result() -> tuple:
            key, count, turns, chars, loss, size = state
            return key, count, turns.hexdigest(), chars, loss.hexdigest(), size

        for batch in batches:
            types = (batch.column("conversation").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            done = []
            for key, position, text, begin, end in zip(*(batch.column(c).to_pylist() for c in ("conversation", "position", "formatted", "loss_start", "loss_end"))):
                if position == 0:
                    done += [result()] if state else []
                    state = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in read_turns(text):
                    state[1] += 1
                    state[2].update(f"{role}\n{said}\n".encode())
                learned = unescape(text[begin:end])
                state[3] += len(learned)
                state[4].update(learned.encode())
                state[5] += len(text)
            if done:
                yield close(done)
        if state:
            yield close([result()])

    schema = StructType([StructField("conv_id", formatted.schema["conversation"].dataType)]).add("n_turns", "long").add("turns_sha256", "string")
    schema = schema.add("loss_chars", "long").add("loss_sha256", "string").add("formatted_chars", "long")
    return formatted.repartition("conversation").sortWithinPartitions("conversation", "position").mapInArrow(run, schema)
