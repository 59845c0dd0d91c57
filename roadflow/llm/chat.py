"""Formatting conversations for training, with a mask over the tokens to learn.

A whole conversation is rendered and encoded once; which tokens count in the
loss follows from the character offsets of tokens and turns.

A turn is ``<s>`` role ``[INST]`` text ``</s>``; for the roles to learn from,
``[/INST]`` stands in place of ``[INST]``. Inside roles and texts a backslash
before the last character of such a control string makes it ordinary text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CONTROLS = ["<s>", "</s>", "[INST]", "[/INST]"]
_OPENING = r"(</?s|\[/?INST|<\|endoftext\|)"
_ESCAPE = re.compile(_OPENING + r"(\\*)([>\]])")
_UNESCAPE = re.compile(_OPENING + r"(\\*)\\([>\]])")
_TURN = re.compile(r"<s>(.*?)(\[/?INST\])(.*?)</s>", re.DOTALL)

FORMATTED = "conv_id bigint, formatted string, ids array<int>, in_loss array<boolean>, loss_spans array<array<int>>"


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2\3", text)


def render(turns: list[tuple[str, str]], learned: tuple[str, ...]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and where the texts to learn from lie in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        text = escape(text)
        head = f"<s>{escape(role)}{'[/INST]' if role in learned else '[INST]'}"
        parts += [head, text, "</s>"]
        if role in learned and text:
            spans.append((at + len(head), at + len(head) + len(text)))
        at += len(head) + len(text) + len("</s>")
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, _, text in _TURN.findall(formatted)]


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens(CONTROLS)
    return tokenizer


def tokens_in_spans(offsets: np.ndarray, spans: list[tuple[int, int]]) -> tuple[np.ndarray, list[list[int]]]:
    """Mask of the tokens that overlap a span, and the characters that they cover.

    Tokens and spans are both in order, so binary search finds the first and
    last token of each span.
    """
    mask = np.zeros(len(offsets), bool)
    covered = []
    if spans:
        bounds = np.array(spans)
        first = np.searchsorted(offsets[:, 1], bounds[:, 0], side="right")
        last = np.searchsorted(offsets[:, 0], bounds[:, 1], side="left")
        for low, high in zip(first, last):
            mask[low:high] = True
            covered.append([int(offsets[low, 0]), int(offsets[high - 1, 1])])
    return mask, covered


def format_conversations(turns: DataFrame, tokenizer: str, learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id``, ``formatted``, token ``ids``, ``in_loss`` for each
    token and ``loss_spans``, the character ranges of the tokens in the loss.
    Turns go by ``turn`` (null first), then by role and text; a null role or
    text is empty; repeated rows are turns of their own; rows with a null
    conv_id form one conversation. Other columns are left out. ``tokenizer``
    is the path of a tokenizer file; the control strings become ids of their
    own behind its vocabulary, so no token straddles the edge of a text.
    """
    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizer(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                rows = batch.slice(at, 64).to_pylist()
                texts, spans = zip(*(render([(t["role"], t["text"]) for t in r["turns"]], learned) for r in rows))
                ids, masks, covered = [], [], []
                for text, wanted in zip(texts, spans):
                    code = encoder.encode(text, add_special_tokens=False)
                    mask, ranges = tokens_in_spans(np.array(code.offsets).reshape(-1, 2), wanted)
                    ids.append(np.array(code.ids, np.int32))
                    masks.append(mask)
                    covered.append(ranges)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["conv_id"] for r in rows], pa.int64()), pa.array(texts, pa.string()),
                     pa.array(ids, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_())),
                     pa.array(covered, pa.list_(pa.list_(pa.int32())))],
                    names=["conv_id", "formatted", "ids", "in_loss", "loss_spans"])

    blank = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    whole = turns.groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(
        F.sort_array(F.collect_list(F.struct("turn", *blank))).alias("turns"))
    return whole.mapInArrow(formatted, FORMATTED)
