"""Format conversations as training text with a loss mask over the assistant's words.

Each turn becomes ``<|im_start|>role``, a newline, the text and ``<|im_end|>`` with a newline.
Inside roles and texts ``<|`` gets a backslash (``<\\|``, and one more where some stand there
already), so no text can open or close a turn, and the original can be read back exactly.

Whole batches of turns are assembled at once: segment lengths give offsets by a running
sum, and headers and contents are scattered into one preallocated buffer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.llm.tokens import text_buffers

OPEN, MIDDLE, CLOSE = b"<|im_start|>", b"\n", b"<|im_end|>\n"
BLOCK_TURNS = 4096  # a longer conversation continues in further parts, formatted by other tasks
PART_BYTES = 16 << 20
COPY_BYTES = 1 << 20

FORMATTED = "conv_id bigint, block bigint, part bigint, formatted string, loss array<struct<start:bigint,end:bigint>>"


def escape(column: pa.Array, role: bool = False) -> pa.Array:
    """Control strings as text; in a role, also backslashes and newlines."""
    if role:
        column = pc.replace_substring(pc.replace_substring(column, "\\", "\\\\"), "\n", "\\n")
    return pc.replace_substring_regex(column, r"<(\\*)\|", r"<\\\1|")


def unescape(text: str, role: bool = False) -> str:
    """The original of an escaped text or role."""
    text = re.sub(r"<\\(\\*)\|", r"<\1|", text)
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text) if role else text


def _scatter(out: np.ndarray, to: np.ndarray, offsets: np.ndarray, data: np.ndarray) -> None:
    """Copy every segment of ``data`` to its place in ``out``, about ``COPY_BYTES`` at a time."""
    low, n = 0, len(to)
    while low < n:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + COPY_BYTES, side="right")) - 1)
        if high == low + 1:
            out[to[low] : to[low] + offsets[high] - offsets[low]] = data[offsets[low] : offsets[high]]
        else:
            lengths = np.diff(offsets[low : high + 1])
            place = np.repeat(to[low:high] - offsets[low:high], lengths) + np.arange(offsets[low], offsets[high])
            out[place] = data[offsets[low] : offsets[high]]
        low = high


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buffer of all formatted turns, offset of each turn, and byte range of each content."""
    role_at, role_data = text_buffers(escape(pc.fill_null(roles, ""), role=True))
    text_at, text_data = text_buffers(escape(pc.fill_null(texts, "")))
    n = len(roles)
    lengths = np.empty((n, 5), np.int64)
    lengths[:, 0], lengths[:, 2], lengths[:, 4] = len(OPEN), len(MIDDLE), len(CLOSE)
    lengths[:, 1], lengths[:, 3] = np.diff(role_at), np.diff(text_at)
    ends = np.cumsum(lengths.ravel()).reshape(n, 5)
    starts = ends - lengths
    out = np.empty(int(ends[-1, -1]) if n else 0, np.uint8)
    for column, fixed in ((0, OPEN), (2, MIDDLE), (4, CLOSE)):
        out[starts[:, column, None] + np.arange(len(fixed))] = np.frombuffer(fixed, np.uint8)
    _scatter(out, starts[:, 1], role_at, role_data)
    _scatter(out, starts[:, 3], text_at, text_data)
    return out, np.append(starts[:, 0], len(out)), starts[:, 3], ends[:, 3]


def _part(turns: pa.Table, part: np.ndarray) -> pa.RecordBatch:
    """One formatted row for every run of equal (conv_id, block)."""
    turns = turns.combine_chunks()
    conv, block = (turns[c].to_numpy() for c in ("conv_id", "block"))
    role, text = (turns[c].chunk(0) if turns[c].num_chunks else pa.array([], pa.string()) for c in ("role", "text"))
    out, at, content, end = assemble(role, text)
    first = np.flatnonzero(np.r_[True, (conv[1:] != conv[:-1]) | (block[1:] != block[:-1])])
    offsets = at[np.r_[first, len(conv)]]
    formatted = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(out))
    # character positions: first bytes of characters before each byte
    chars = np.zeros(len(out) + 1, np.int64)
    np.cumsum((out & 0xC0) != 0x80, out=chars[1:])
    said = np.flatnonzero(np.asarray(pc.fill_null(pc.equal(role, "assistant"), False)))
    group = np.searchsorted(first, said, side="right") - 1
    base = chars[offsets[group]]
    spans = pa.StructArray.from_arrays([pa.array(chars[content[said]] - base), pa.array(chars[end[said]] - base)], names=["start", "end"])
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(group, np.arange(len(first) + 1)).astype(np.int32)), spans)
    return pa.RecordBatch.from_arrays(
        [pa.array(conv[first]), pa.array(block[first]), pa.array(part[: len(first)]), formatted.cast(pa.string()), lists],
        names=["conv_id", "block", "part", "formatted", "loss"])


def _format(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Format sorted turns; a conversation is held back until its last turn, or ``PART_BYTES``, are there."""
    held: list[pa.RecordBatch] = []
    number = 0  # of the next part of the conversation held back
    for batch in batches:
        held.append(batch)
        turns = pa.Table.from_batches(held)
        conv, block = (turns[c].to_numpy() for c in ("conv_id", "block"))
        last = np.flatnonzero((conv != conv[-1]) | (block != block[-1])) if len(conv) else conv
        cut = int(last[-1]) + 1 if len(last) else 0
        if cut:
            parts = np.zeros(cut, np.int64)
            parts[0] = number
            yield _part(turns.slice(0, cut), parts)
            number = 0
        rest = turns.slice(cut)
        if rest.nbytes > PART_BYTES:
            yield _part(rest, np.array([number]))
            number, rest = number + 1, rest.slice(0, 0)
        held = rest.to_batches()
    if any(b.num_rows for b in held):
        turns = pa.Table.from_batches(held)
        yield _part(turns, np.array([number] + [0] * turns.num_rows))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, block, part, formatted text and loss spans in characters.

    Turns are taken in order of turn (null first), role and text.  A null role or text is
    empty, a repeated turn is formatted again, and an empty table gives an empty result.
    A conversation of more than ``BLOCK_TURNS`` turns or ``PART_BYTES`` bytes continues in
    further rows, in order of block and part.
    """
    rows = turns.select(
        F.coalesce(F.col("conv_id").cast("long"), F.lit(-(1 << 63))).alias("conv_id"),
        F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(1 << 62))).cast("long").alias("block"), "turn", "role", "text")
    ordered = rows.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "turn", "role", "text")
    return ordered.drop("turn").mapInArrow(_format, FORMATTED)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation, as they were before escaping."""
    turns = []
    for turn in formatted.split(OPEN.decode())[1:]:
        role, _, text = turn.partition("\n")
        turns.append((unescape(role, role=True), unescape(text.removesuffix(CLOSE.decode()))))
    return turns


def _read_back(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of each conversation from its formatted parts, which arrive in order."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    done: list[tuple] = []
    conv, turns, loss, counts = None, None, None, [0, 0, 0]
    finish = lambda: done.append((conv, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]))
    for batch in batches:
        for row in range(batch.num_rows):
            if turns is None or batch["conv_id"][row].as_py() != conv:
                if turns is not None:
                    finish()
                conv, turns, loss, counts = batch["conv_id"][row].as_py(), hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
            formatted = batch["formatted"][row].as_py()
            for role, text in parse(formatted):
                turns.update(f"{role}\n{text}\n".encode())
                counts[0] += 1
            for span in batch["loss"][row].as_py():
                said = unescape(formatted[span["start"] : span["end"]])
                loss.update(said.encode())
                counts[1] += len(said)
            counts[2] += len(formatted)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names=names)
            done.clear()
    if turns is not None:
        finish()
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names=names)


def read_back(formatted: DataFrame) -> DataFrame:
    """What a trainer reads from formatted conversations, as counts and digests to compare with the source.

    Per conversation: turns, the digest of all roles and texts, characters and digest of the
    text under the loss mask, and the length of the formatted text.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "block", "part")
    return ordered.mapInArrow(
        _read_back, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
