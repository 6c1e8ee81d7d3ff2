"""Conversations as training text, with a loss mask over the tokens of the assistant's words.

A conversation is rendered whole.  The renderer notes the character span of
each text; the string is then tokenized once, with offsets, and a token is in
the loss when its span meets an assistant's text, found by binary search in the
sorted spans.  The template's markers are tokens of their own, so no token
reaches across the border of a text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmanet.llm.memo import Memo

TOKENIZER_FILE = "byte_bpe_50k.json"
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

FORMATTED = "conv_id long, text string, token_ids array<int>, loss_mask array<boolean>"
DIGEST = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    """Breaks up every ``<|`` with a backslash, so no text can spell a marker; ``unescape`` undoes it."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(turns: list[dict]) -> tuple[str, np.ndarray, np.ndarray]:
    """The conversation's text, and where the assistant's texts start and end in it."""
    parts, spans, at = [], [], 0
    for turn in turns:
        head, text = f"{TURN}{escape(turn['role'] or '')}{TEXT}", escape(turn["text"] or "")
        if turn["role"] == "assistant" and text:
            spans.append((at + len(head), at + len(head) + len(text)))
        parts += [head, text, END]
        at += len(head) + len(text) + len(END)
    starts, ends = np.array(spans, dtype=np.int64).reshape(-1, 2).T
    return "".join(parts), starts, ends


def parse(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a rendered conversation."""
    turns = (turn.removesuffix(END).split(TEXT) for turn in text.split(TURN)[1:])
    return [(unescape(role), unescape(said)) for role, said in turns]


def loss_mask(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which token spans (rows of start, end) meet one of the sorted text spans."""
    span = np.searchsorted(ends, offsets[:, 0], side="right")
    inside = span < len(starts)
    inside[inside] = starts[span[inside]] < offsets[inside, 1]
    return inside


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@Memo
def chat_tokenizer(path: str):
    """The byte-level tokenizer with the template's markers as tokens of their own."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import AddedToken, Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([AddedToken(marker, normalized=False) for marker in (TURN, TEXT, END)])
    return tokenizer


def format_conversations(turns: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): text, token ids and loss mask.

    Turns stand in the order of ``turn`` (then role and text, if a turn number
    repeats; repeated rows stay).  A null role or text is empty.  Other columns
    are not read.  A conversation is one training example and meets in one task.
    """
    path = tokenizer or tokenizer_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat = chat_tokenizer(path)
        for batch in batches:
            for at in range(0, len(batch), 200):
                rows = batch.slice(at, 200).to_pydict()
                rendered = [render(turns) for turns in rows["turns"]]
                encoded = chat.encode_batch([text for text, _, _ in rendered], add_special_tokens=False)
                masks = [loss_mask(np.array(e.offsets, dtype=np.int64).reshape(-1, 2), starts, ends) for e, (_, starts, ends) in zip(encoded, rendered)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows["conv_id"], pa.int64()), pa.array([text for text, _, _ in rendered]),
                     pa.array([e.ids for e in encoded], pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_()))],
                    ["conv_id", "text", "token_ids", "loss_mask"])

    whole = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return whole.mapInArrow(run, FORMATTED)


def loss_texts(tokenizer, ids: np.ndarray, mask: np.ndarray) -> list[str]:
    """The texts under the mask, decoded from their tokens: one for each unbroken run."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    return [unescape(tokenizer.decode(ids[a:b].tolist(), skip_special_tokens=False)) for a, b in edges.reshape(-1, 2)]


def read_back(formatted: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Digests of what formatted conversations say, to check them against their source.

    The turns come from the text; the loss text is decoded from the masked
    tokens.  ``turns_sha256`` covers role, newline, text, newline of each turn,
    ``loss_sha256`` the assistant's texts with nothing between.
    """
    path = tokenizer or tokenizer_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat = chat_tokenizer(path)
        for batch in batches:
            rows = []
            for conv_id, text, ids, mask in zip(*(batch[name] for name in ("conv_id", "text", "token_ids", "loss_mask"))):
                text, turns = text.as_py(), parse(text.as_py())
                loss = "".join(loss_texts(chat, ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)))
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((conv_id.as_py(), len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            if rows:
                names = [field.split()[0] for field in DIGEST.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names)

    return formatted.mapInArrow(run, DIGEST)
