"""Chat training text: whole conversations with a token mask for the loss.

A conversation is rendered at once and encoded once.  Turns are kept as sorted
spans of characters; a binary search of the tokens' offsets in these spans gives
the mask.  Control strings inside texts are escaped, so that rendering can be
undone whatever people write.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import AddedToken, Tokenizer

#: A turn is TURN role TEXT text END.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: All control strings begin with "<|"; inside a text, backslashes keep the two apart.
ESCAPED, WRITTEN = re.compile(r"<\\(\\*)\|"), re.compile(r"<(\\*)\|")


def escape(text: str) -> str:
    return WRITTEN.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The text of (role, text) turns, and where each turn's text lies in it."""
    out, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        spans.append((at + len(head), at + len(head) + len(body)))
        out += [head, body, END]
        at = spans[-1][1] + len(END)
    return "".join(out), np.array(spans, np.int64).reshape(-1, 2)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``render`` was given."""
    return [tuple(map(unescape, turn.removesuffix(END).split(TEXT))) for turn in formatted.split(TURN)[1:]]


def loss_mask(offsets: np.ndarray, spans: np.ndarray, trained: np.ndarray) -> np.ndarray:
    """Marks the tokens that begin in a span for which ``trained`` holds."""
    if not len(spans):
        return np.zeros(len(offsets), bool)
    turn = np.searchsorted(spans[:, 0], offsets[:, 0], "right") - 1
    return (turn >= 0) & (offsets[:, 0] < spans[turn, 1]) & trained[turn] & (offsets[:, 1] > offsets[:, 0])


def masked_texts(formatted: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> str:
    """The text under a loss mask as people wrote it: runs of masked tokens, each unescaped."""
    runs = np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]]))).reshape(-1, 2)
    return "".join(unescape(formatted[starts[a] : ends[b - 1]]) for a, b in runs.tolist())


def chat_tokenizer(path: str) -> Tokenizer:
    """The tokenizer at ``path``, with a token for each control string."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([AddedToken(mark, normalized=False) for mark in (TURN, TEXT, END)])
    tokenizer.post_processor = None  # one that trims offsets would leave spaces out of the mask
    return tokenizer


def format_conversations(turns: DataFrame, tokenizer: str, trained_roles: tuple[str, ...] = ("assistant",), id_col: str = "conv_id", order_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each conversation: ``id_col``, n_turns, formatted, ids, starts,
    ends (the characters of each token) and loss (whether it is trained on).

    ``turns`` has a row for each turn.  Turns with the same number are ordered by
    role and text, and repeated rows are turns of their own.  Null roles and texts
    count as empty; rows without an id are one conversation.  Spark sorts the
    turns, so a task holds one conversation at a time besides a batch.
    """
    kind = turns.schema[id_col].dataType.simpleString()
    schema = StructType.fromDDL(f"`{id_col}` {kind}, n_turns long, formatted string, ids array<int>, starts array<int>, ends array<int>, loss array<boolean>")
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    ordered = turns.select(id_col, F.col(order_col).alias("_turn"), text(role_col).alias("_role"), text(text_col).alias("_text")).repartition(id_col).sortWithinPartitions(id_col, "_turn", "_role", "_text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer_ = chat_tokenizer(tokenizer)

        def formatted(id_: object, own: list[tuple[str, str]]) -> pa.RecordBatch:
            text, spans = render(own)
            encoded = tokenizer_.encode(text, add_special_tokens=False)
            offsets = np.array(encoded.offsets, np.int64).reshape(-1, 2)
            mask = loss_mask(offsets, spans, np.array([role in trained_roles for role, _ in own]))
            lists = (encoded.ids, offsets[:, 0], offsets[:, 1], mask)
            kinds = (pa.int32(), pa.int32(), pa.int32(), pa.bool_())
            arrays = [pa.array([x], t) for x, t in zip((id_, len(own), text), (id_type, pa.int64(), pa.string()), strict=True)]
            return pa.RecordBatch.from_arrays(arrays + [pa.array([x], pa.list_(t)) for x, t in zip(lists, kinds, strict=True)], names=schema.names)

        own, at, id_type = [], None, None
        for batch in batches:
            id_type = batch.schema.field(0).type
            for id_, role, text_ in zip(*(batch.column(k).to_pylist() for k in (0, 2, 3)), strict=True):
                if own and id_ != at:
                    yield formatted(at, own)
                    own = []
                at = id_
                own.append((role, text_))
        if own:
            yield formatted(at, own)

    return ordered.mapInArrow(run, schema)
