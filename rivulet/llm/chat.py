"""Formatting conversations for training, with a loss mask that follows the text exactly."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, processors

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
MARKERS = (ROLE, TEXT, END)


def escaped(text: str) -> str:
    r"""Keep control strings in texts from being read as markers: ``<|`` becomes ``<\|``.

    What already looks escaped gets one more backslash, so :func:`unescaped` restores any text.
    """
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class Rendered(NamedTuple):
    """A conversation as one string, and the span of each turn's text in it."""

    text: str
    starts: list[int]
    ends: list[int]


def render(turns: list[tuple[str, str]]) -> Rendered:
    parts, starts, ends, at = [], [], [], 0
    for role, text in turns:
        head, body = ROLE + escaped(role) + TEXT, escaped(text)
        parts += [head, body, END]
        starts.append(at + len(head))
        ends.append(at + len(head) + len(body))
        at += len(head) + len(body) + len(END)
    return Rendered("".join(parts), starts, ends)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a rendered conversation."""
    turns = (turn.removeprefix(ROLE).partition(TEXT) for turn in formatted.split(END)[:-1])
    return [(unescaped(role), unescaped(text)) for role, _, text in turns]


@cache
def load_tokenizer(path: str) -> Tokenizer:
    """A byte-level tokenizer with the markers as tokens of their own.

    Tokens never cross a marker, and their offsets keep leading spaces, so the tokens of a turn
    cover its text and nothing else.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    tokenizer.add_special_tokens([AddedToken(marker, normalized=False) for marker in MARKERS])
    return tokenizer


def loss_mask(rendered: Rendered, learned: np.ndarray, token_starts: np.ndarray) -> np.ndarray:
    """True for the tokens inside the texts of the ``learned`` turns.

    Tokens and turns are both in order, so a binary search finds each turn's tokens.
    """
    first = np.searchsorted(token_starts, np.array(rendered.starts, np.int64)[learned], "left")
    last = np.searchsorted(token_starts, np.array(rendered.ends, np.int64)[learned], "left")
    change = np.bincount(first, minlength=len(token_starts) + 1) - np.bincount(last, minlength=len(token_starts) + 1)
    return np.cumsum(change)[: len(token_starts)] > 0


def masked_text(formatted: str, token_starts: np.ndarray, token_ends: np.ndarray, mask: np.ndarray) -> str:
    """The text under the mask. Tokens that share a character count it once."""
    bounds = np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]])))
    return "".join(
        unescaped(formatted[token_starts[a] : token_ends[b - 1]]) for a, b in zip(bounds[::2], bounds[1::2])
    )


def format_conversations(
    turns: DataFrame,
    tokenizer_file: str,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    learned_role: str = "assistant",
) -> DataFrame:
    """One row per conversation, ready for training.

    Returns the conversation column, ``formatted`` (the whole conversation as one string),
    ``token_ids``, ``token_starts`` and ``token_ends`` (code points of ``formatted``) and
    ``loss_mask`` (true for the tokens of the texts of ``learned_role``). Turns are in order of the
    turn column, nulls first, then of role and text; repeated rows are repeated turns. A null
    role or text is empty. Other columns are ignored. The rows of a conversation are sorted by
    Spark and read as a stream; memory holds one conversation at a time, as its text is one
    training example. ``tokenizer_file`` is sent to the executors.
    """
    session = turns.sparkSession
    session.sparkContext.addFile(tokenizer_file)
    file_name = tokenizer_file.rsplit("/", 1)[-1]
    rows = turns.select(
        F.col(conversation_column).alias("conversation"),
        F.col(turn_column).alias("turn"),
        F.coalesce(F.col(role_column), F.lit("")).alias("role"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    kind = rows.schema["conversation"].dataType.simpleString()

    def example(conversation: object, spoken: list[tuple[str, str]]) -> dict:
        rendered = render(spoken)
        encoding = load_tokenizer(SparkFiles.get(file_name)).encode(rendered.text, add_special_tokens=False)
        offsets = np.array(encoding.offsets, np.int32).reshape(-1, 2)
        learned = np.array([role == learned_role for role, _ in spoken], bool)
        return {
            "conversation": conversation,
            "formatted": rendered.text,
            "token_ids": encoding.ids,
            "token_starts": offsets[:, 0],
            "token_ends": offsets[:, 1],
            "loss_mask": loss_mask(rendered, learned, offsets[:, 0]),
        }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, spoken, done, held = None, [], [], 0
        for batch in batches:
            schema = pa.schema(
                [
                    ("conversation", batch.schema.field("conversation").type),
                    ("formatted", pa.string()),
                    ("token_ids", pa.list_(pa.int32())),
                    ("token_starts", pa.list_(pa.int32())),
                    ("token_ends", pa.list_(pa.int32())),
                    ("loss_mask", pa.list_(pa.bool_())),
                ]
            )
            columns = (batch.column(name).to_pylist() for name in ("conversation", "role", "text"))
            for conversation, role, text in zip(*columns, strict=True):
                if spoken and conversation != current:
                    done.append(example(current, spoken))
                    held, spoken = held + len(done[-1]["formatted"]), []
                    if held > 1 << 22:
                        yield pa.RecordBatch.from_pylist(done, schema)
                        done, held = [], 0
                current = conversation
                spoken.append((role, text))
        if spoken:
            yield pa.RecordBatch.from_pylist([*done, example(current, spoken)], schema)

    formatted = (
        rows.repartition("conversation")
        .sortWithinPartitions("conversation", F.asc_nulls_first("turn"), "role", "text")
        .mapInArrow(
            run,
            f"conversation {kind}, formatted string, token_ids array<int>, token_starts array<int>, "
            "token_ends array<int>, loss_mask array<boolean>",
        )
    )
    return formatted.withColumnRenamed("conversation", conversation_column)


def digests(formatted: DataFrame, conversation_column: str = "conv_id") -> DataFrame:
    """What :func:`format_conversations` kept, read back from its output.

    Returns the conversation column, ``n_turns``, ``turns_sha256`` (of role, line feed, text and
    line feed per turn), ``loss_chars`` and ``loss_sha256`` (of all text under the loss mask) and
    ``formatted_chars``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in range(len(batch)):
                text = batch.column("formatted")[row].as_py()
                starts, ends, mask = (
                    batch.column(name)[row].values.to_numpy(zero_copy_only=False)
                    for name in ("token_starts", "token_ends", "loss_mask")
                )
                turns, learned = parse(text), masked_text(text, starts, ends, mask)
                rows.append((len(turns), _sha256("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), _sha256(learned), len(text)))
            columns = zip(*rows, strict=True) if rows else [()] * 5
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
            )

    source = formatted.withColumnRenamed(conversation_column, "id").drop("token_ids")
    kind = source.schema["id"].dataType.simpleString()
    read = source.mapInArrow(
        run,
        f"id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
    return read.withColumnRenamed("id", conversation_column)


def _sha256(text: str) -> str:
    return sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
