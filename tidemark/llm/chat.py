"""Chat formatting with loss masks that line up with tokens.

A conversation is rendered whole, with marks around each turn::

    <s>role[INST]text[/INST]</s>

and a line break, which no token crosses, behind each turn.  The marks are control strings.  Where a role or text holds one, a backslash after
its first character breaks it; reading back removes it again.

The rendered text is encoded once.  The assistant's texts are sorted spans of
characters, tokens are too, and a binary search finds the tokens of each span.
The loss mask is kept as the characters that both share, so a token that reaches
over the edge of a text counts only with its inner part.

Turns are streamed in order.  A conversation longer than ``PART_CHARS`` is
rendered in parts that are cut between turns, so memory stays bounded and tokens
are those of the whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_CHARS = 1 << 20
END = "[/INST]</s>\n"
BROKEN = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]))")
MENDED = re.compile(r"([<\[])\\(\\*)(/?(?:s>|INST\]))")
TURN = re.compile(r"<s>(.*?)\[INST\](.*?)\[/INST\]</s>", re.DOTALL)
_SCHEMA = pa.schema([("conversation", pa.int64()), ("part", pa.int32()), ("formatted", pa.string()), ("tokens", pa.list_(pa.int32())),
                     ("loss", pa.list_(pa.struct([("token", pa.int32()), ("first", pa.int32()), ("last", pa.int32())])))])
FORMATTED = "conversation long, part int, formatted string, tokens array<int>, loss array<struct<token:int,first:int,last:int>>"


def escape(text: str) -> str:
    """``text`` without control strings, reversibly."""
    return BROKEN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return MENDED.sub(r"\1\2\3", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The marked-up turns, and the spans of the assistant's texts."""
    parts, spans, size = [], [], 0
    for role, text in turns:
        head, body = f"<s>{escape(role)}[INST]", escape(text)
        if role == "assistant" and body:
            spans.append((size + len(head), size + len(head) + len(body)))
        parts += [head, body, END]
        size += len(head) + len(body) + len(END)
    return "".join(parts), spans


def shared_spans(ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Rows (token, first, last): what tokens share with the sorted spans; ``ends`` holds where tokens end, in order."""
    if not spans or not len(ends):
        return np.zeros((0, 3), np.int32)
    begins = np.concatenate([[0], ends[:-1]])
    first, last = np.array(spans).T
    a, b = np.searchsorted(ends, first, "right"), np.searchsorted(begins, last, "left")
    count = np.maximum(b - a, 0)
    token = np.arange(count.sum()) + np.repeat(a - np.cumsum(count) + count, count)
    left, right = np.maximum(begins[token], np.repeat(first, count)), np.minimum(ends[token], np.repeat(last, count))
    return np.column_stack([token, left, right])[right > left].astype(np.int32)


def _lists(values: pa.Array, sizes: list[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), values)


def format_conversations(turns: DataFrame, tokenizer: str, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Columns (conversation, part, formatted, tokens, loss), in order within each partition.

    ``tokenizer`` is a tokenizer file's JSON text.  Turns follow their number;
    turns without one come first, and turns of equal number are ordered by role
    and text.  A null role or text counts as empty.  Rows without a conversation
    form one of their own.
    """
    shared = turns.sparkSession.sparkContext.broadcast(tokenizer)

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        encoder = Tokenizer.from_str(shared.value)
        encoder.encode_special_tokens = True
        now, part, held, size = None, 0, [], 0
        done, chars = [], 0

        def whole() -> tuple:
            formatted, spans = render(held)
            encoded = encoder.encode(formatted, add_special_tokens=False)
            # Pieces of one character all end where it ends; only the first shares it.
            ends = np.maximum.accumulate(np.array([last for _, last in encoded.offsets], np.int64))
            return now, part, formatted, np.array(encoded.ids, np.int32), shared_spans(ends, spans)

        def packed() -> pa.RecordBatch:
            names, parts, texts, ids, loss = zip(*done, strict=True)
            shares = pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(loss).T], fields=[*_SCHEMA.field("loss").type.value_type])
            return pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(parts, pa.int32()), pa.array(texts, pa.string()),
                                               _lists(pa.array(np.concatenate(ids)), [*map(len, ids)]), _lists(shares, [*map(len, loss)])], schema=_SCHEMA)

        for batch in batches:
            for name, speaker, said in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and (name != now or size > PART_CHARS):
                    done.append(whole())
                    chars += len(done[-1][2])
                    part, held, size = part + 1 if name == now else 0, [], 0
                    if chars > PART_CHARS:
                        yield packed()
                        done, chars = [], 0
                now = name
                held.append((speaker or "", said or ""))
                size += len(held[-1][1])
        if held:
            done.append(whole())
            yield packed()

    ordered = turns.select(F.col(conversation).cast("long").alias("c"), F.col(turn).alias("n"), F.col(role).alias("r"), F.col(text).alias("t"))
    ordered = ordered.repartition("c").sortWithinPartitions("c", "n", "r", "t")
    return ordered.select("c", "r", "t").mapInArrow(form, FORMATTED)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """What ``format_conversations`` wrote, read back: counts and digests per conversation."""
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None

        def row() -> dict:
            return {"conv_id": now, "n_turns": state[0], "turns_sha256": state[1].hexdigest(), "loss_chars": state[2], "loss_sha256": state[3].hexdigest(), "formatted_chars": state[4]}

        for batch in batches:
            out = []
            names, parts, texts, loss = batch.columns
            edges, shares = loss.offsets.to_numpy(), loss.values
            begins, ends = shares.field("first").to_numpy(), shares.field("last").to_numpy()
            for i, (name, part, text) in enumerate(zip(names.to_pylist(), parts.to_pylist(), texts, strict=True)):
                if state is None or part == 0:
                    if state:
                        out.append(row())
                    now, state = name, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                text = text.as_py()
                state[4] += len(text)
                for role, said in TURN.findall(text):
                    state[0] += 1
                    state[1].update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                # Shares that touch are one stretch of text.
                first, last = begins[edges[i] : edges[i + 1]], ends[edges[i] : edges[i + 1]]
                apart = first[1:] != last[:-1]
                for first, last in zip(first[np.insert(apart, 0, True)[: len(first)]].tolist(), last[np.append(apart, True)[: len(last)]].tolist(), strict=True):
                    said = unescape(text[first:last])
                    state[2] += len(said)
                    state[3].update(said.encode())
            if out:
                yield pa.RecordBatch.from_pylist(out, _DIGESTS)
        if state:
            yield pa.RecordBatch.from_pylist([row()], _DIGESTS)

    return formatted.select("conversation", "part", "formatted", "loss").mapInArrow(read, schema)


_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
