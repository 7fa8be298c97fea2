"""Conversations as marked-up text with a loss mask, assembled column by column.

Lengths of headers, texts and end marks give the place of every byte of a
batch; all bytes are then copied into one preallocated Arrow buffer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from vireo.llm.textscan import text_bytes

TURN_START, TURN_END = "<|turn|>", "<|end|>"

#: Strings that steer a model or its templates. Inside a text each gets a
#: backslash after its first character, and every backslash is doubled.
CONTROL_STRINGS = (
    TURN_START, TURN_END, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "<unk>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
)

_TURN = re.compile(re.escape(TURN_START) + r"((?:[^\\\n]|\\.)*)\n(.*?)" + re.escape(TURN_END), re.DOTALL)


def escape(texts: pa.Array) -> pa.Array:
    """Texts in which no control string is left; ``unescape`` restores them."""
    texts = pc.replace_substring(texts, "\\", "\\\\")
    for mark in CONTROL_STRINGS:
        texts = pc.replace_substring(texts, mark, f"{mark[0]}\\{mark[1:]}")
    return texts


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def under_mask(formatted: str, spans: list) -> list[str]:
    """The texts under the loss mask, one for each of its spans of characters."""
    return [unescape(formatted[s["start"] : s["start"] + s["length"]]) for s in spans]


def _assemble(turns: pa.RecordBatch) -> pa.RecordBatch:
    """Format complete conversations, given as turns in order."""
    conversations = turns.column("conv_id")
    roles, texts = (turns.column(i).fill_null("") for i in ("role", "text"))
    n = len(turns)
    role = pc.replace_substring(escape(roles), "\n", "\\\n")
    marks = lambda s: pa.array([s]).take(pa.array(np.zeros(n, dtype=np.int64)))
    parts = [marks(TURN_START), role, marks("\n"), escape(texts), marks(TURN_END)]
    sources = [text_bytes(p) for p in parts]
    lengths = np.stack([np.diff(offsets) for _, offsets in sources], axis=1)
    places = np.concatenate(([0], np.cumsum(lengths)))
    buffer = np.empty(places[-1], dtype=np.uint8)
    for i, (data, offsets) in enumerate(sources):
        buffer[np.arange(len(data)) + np.repeat(places[i:-1:5] - offsets[:-1], lengths[:, i])] = data

    same = pc.fill_null(pc.equal(conversations[1:], conversations[:-1]), False).to_numpy(zero_copy_only=False)
    both_null = pc.and_(pc.is_null(conversations[1:]), pc.is_null(conversations[:-1])).to_numpy(zero_copy_only=False)
    first = np.flatnonzero(np.concatenate(([True], ~(same | both_null))))
    # The mask counts characters, as the reader of a string column does.
    chars = np.stack([pc.utf8_length(p).to_numpy() for p in parts], axis=1).astype(np.int64)
    char_places = np.concatenate(([0], np.cumsum(chars)))
    conversation = np.cumsum(np.bincount(first, minlength=n)) - 1
    learned = np.flatnonzero(pc.equal(roles, "assistant").to_numpy(zero_copy_only=False))
    start = char_places[learned * 5 + 3] - char_places[first * 5][conversation[learned]]
    spans = pa.StructArray.from_arrays([pa.array(start), pa.array(chars[learned, 3])], ["start", "length"])
    bounds = np.searchsorted(conversation[learned], np.arange(len(first) + 1)).astype(np.int32)
    ends = np.append(places[first * 5], places[-1])
    formatted = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(buffer)])
    return pa.RecordBatch.from_arrays(
        [conversations.take(pa.array(first)), formatted.cast(pa.string()), pa.ListArray.from_arrays(pa.array(bounds), spans)],
        ["conv_id", "formatted", "loss"],
    )


def _whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Format conversations as they become complete; one may run over several batches."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        ids = batch.column("conv_id")
        last = ids[-1].as_py()
        mine = pc.is_null(ids) if last is None else pc.fill_null(pc.equal(ids, last), False)
        cut = pc.index(mine, True).as_py()
        if cut or (waiting and waiting[-1].column("conv_id")[-1].as_py() != last):
            done = [b for b in (*waiting, batch.slice(0, cut)) if len(b)]
            yield _assemble(pa.concat_batches(done))
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield _assemble(pa.concat_batches(waiting))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``formatted`` and ``loss``, the character spans
    (``start``, ``length``) of assistant texts, which a model learns from.
    Control strings inside texts and roles are escaped so that ``read_back``
    and ``under_mask`` restore what went in.

    Turns follow ``turn``; repeated turns are all kept, ordered by role and
    text. A null text or role is empty, and rows with a null ``conv_id`` are
    one conversation.
    """
    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        _whole_conversations, "conv_id long, formatted string, loss array<struct<start: long, length: long>>"
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest what they hold.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text,
    line feed for each turn), ``loss_chars`` and ``loss_sha256`` (the texts
    under the loss mask) and ``formatted_chars``.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                turns = read_back(text)
                learned = "".join(under_mask(text, spans))
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((conv_id, len(turns), sha256(whole.encode()).hexdigest(), len(learned), sha256(learned.encode()).hexdigest(), len(text)))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    return formatted.select("conv_id", "formatted", "loss").mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
