"""Chat formatting with loss masks that follow token offsets.

A conversation is rendered whole: each turn is an opening mark, its role, a text mark, its text and a closing
mark. Control strings inside roles and texts are escaped reversibly. The rendering is encoded once with offsets,
and a binary search in the sorted spans of the assistant's texts tells which tokens count for the loss.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKENIZER_FILE = "byte_bpe_50k.json"
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings that chat formats and tokenizers read as control marks; a backslash after the first character disarms them.
_CONTROL = r"(?:\||/?s>|/?INST\]|</?SYS>>)"
_ESCAPE = re.compile(rf"([<\[])(\\*)(?={_CONTROL})")
_UNESCAPE = re.compile(rf"([<\[])\\(\\*)(?={_CONTROL})")


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The formatted conversation and the sorted spans (start, end) of the assistant's texts in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    turns = [turn.split(TEXT, 1) for turn in formatted.split(END)[:-1]]
    return [(unescape(role[len(TURN):]), unescape(text)) for role, text in turns]


def loss_mask(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Whether each token starts inside one of the sorted spans. No token crosses a mark, so none is cut."""
    at = np.searchsorted(spans[:, 0], offsets[:, 0], side="right") - 1
    inside = at >= 0
    inside[inside] = offsets[inside, 1] <= spans[at[inside], 1]
    return inside & (offsets[:, 1] > offsets[:, 0])


def masked_text(formatted: str, offsets: np.ndarray, mask: np.ndarray) -> str:
    """The text under the mask, unescaped; tokens that share a character count once."""
    own = offsets[mask]
    if not len(own):
        return ""
    reach = np.maximum.accumulate(own[:, 1])
    first = np.flatnonzero(np.r_[True, own[1:, 0] > reach[:-1]])
    ends = np.r_[reach[first[1:] - 1], reach[-1]]
    return "".join(unescape(formatted[a:b]) for a, b in zip(own[first, 0], ends))


@lru_cache(maxsize=2)
def chat_tokenizer(path: str):
    """The tokenizer of a file, with the three marks as tokens of their own."""
    from tokenizers import AddedToken, Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([AddedToken(mark, normalized=False) for mark in (TURN, TEXT, END)])
    return tokenizer


def format_chats(turns: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """One formatted, encoded and masked row per conversation.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored. Rows go by turn (null first), then role
    and text. Null texts and roles are empty. Returns conv_id, formatted, ids (tokens), mask (one boolean per token) and
    offsets (start of each token in characters, and its end). A conversation's rows are sorted on disk
    and read as a stream. An empty table gives no rows.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(path)

        def rows(chats: list[tuple[int | None, list[tuple[str, str]]]]) -> pa.RecordBatch:
            rendered = [render(turns) for _, turns in chats]
            codes = tokenizer.encode_batch([r[0] for r in rendered], add_special_tokens=False)
            places = [np.array(c.offsets, np.int32).reshape(-1, 2) for c in codes]
            return pa.record_batch({
                "conv_id": pa.array([c[0] for c in chats], pa.int64()), "formatted": pa.array([r[0] for r in rendered], pa.string()),
                "ids": pa.array([c.ids for c in codes], pa.list_(pa.int32())), "mask": pa.array([loss_mask(p, r[1]) for p, r in zip(places, rendered)], pa.list_(pa.bool_())),
                "starts": pa.array([p[:, 0] for p in places], pa.list_(pa.int32())), "ends": pa.array([p[:, 1] for p in places], pa.list_(pa.int32())),
            })

        chats, size = [], 0
        for batch in batches:
            for conv, role, text in zip(*(batch[k].to_pylist() for k in ("conv_id", "role", "text"))):
                if not chats or chats[-1][0] != conv:
                    if size > 1 << 20:
                        yield rows(chats)
                        chats, size = [], 0
                    chats.append((conv, []))
                chats[-1][1].append((role or "", text or ""))
                size += len(text or "") + 16
        if chats:
            yield rows(chats)

    ordered = (turns.select(F.col("conv_id").cast("long"), "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(encoded, "conv_id long, formatted string, ids array<int>, mask array<boolean>, starts array<int>, ends array<int>")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for formatted, mask, starts, ends in zip(batch["formatted"].to_pylist(), *(batch[k] for k in ("mask", "starts", "ends"))):
            turns = parse(formatted)
            offsets = np.stack([starts.values.to_numpy(), ends.values.to_numpy()], 1)
            loss = masked_text(formatted, offsets, mask.values.to_numpy(zero_copy_only=False))
            whole = "".join(f"{role}\n{text}\n" for role, text in turns)
            out.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(formatted)))
        columns = list(zip(*out)) or [[]] * 5
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        yield pa.record_batch({"conv_id": batch["conv_id"], **{n: pa.array(c, k) for n, c, k in zip(names, columns, kinds)}, "n_tokens": pa.array([len(x) for x in batch["ids"]], pa.int64())})


def chat_digests(turns: DataFrame) -> DataFrame:
    """What each formatted conversation holds, read back from the formatted text, tokens and mask."""
    return format_chats(turns).mapInArrow(_digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_tokens long")
