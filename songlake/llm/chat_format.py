r"""Format conversations as training text with a mask of what the model should learn.

A user turn reads ``[INST] text [/INST]``, an assistant turn `` text</s>``,
and any other role ``<<role>>\ntext\n<</>>``. These control strings never
occur inside a turn: a backslash is doubled, and a control string gets a
backslash after its first character. Taking one backslash off every pair
restores the text, so the format loses nothing.

A batch of turns is assembled column by column: lengths of headers, texts and
footers give their offsets in the output, and gathers of bounded size copy all
bytes into the buffer of the result. Batches are cut by the bytes of their
texts, so memory follows the longest turn, not the number of long ones. A conversation's turns stand in order of turn
number (null first), then role and text. Each result row is a part of a
conversation, whole turns long; parts in order make up the conversation, so
even one with a large share of all turns is formatted in bounded memory.

Null texts and roles are empty. Repeated rows are turns of their own. Extra
columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FRAMES = {"user": ("[INST] ", " [/INST]"), "assistant": (" ", "</s>")}
OTHER = ("<<", ">>\n", "\n<</>>")
CONTROL = r"([\[<>])(/?INST\]|/?s>|<|>)"
#: One turn of the formatted text: user, assistant, or another role and its text.
TURN = re.compile(r"\[INST\] (?P<user>.*?) \[/INST\]|<<(?P<role>.*?)>>\n(?P<other>.*?)\n<</>>| (?P<assistant>.*?)</s>", re.S)

#: Bytes of text that are formatted at once (a longer turn alone), and bytes that one gather copies.
SLICE_BYTES = 8 << 20
GATHER_BYTES = 1 << 20

PART = "conv_id long, text string, loss array<struct<start:int,end:int>>"


def escaped(texts: pa.Array) -> pa.Array:
    doubled = pc.replace_substring(pc.fill_null(texts, ""), "\\", "\\\\")
    # Twice: two control strings may share a character.
    once = pc.replace_substring_regex(doubled, CONTROL, r"\1\\\2")
    return pc.replace_substring_regex(once, CONTROL, r"\1\\\2")


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def by_bytes(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut between rows, so that several texts together never exceed ``limit`` bytes."""
    for batch in batches:
        end = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = end[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(end, before + limit, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def gathered(source: np.ndarray, start: np.ndarray, size: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The segments of ``source`` at ``start``, one after the other; ``end`` is where each ends in the result."""
    output = np.empty(end[-1], np.uint8)
    for low in range(0, len(output), GATHER_BYTES):
        high = min(low + GATHER_BYTES, len(output))
        part = slice(np.searchsorted(end, low, "right"), np.searchsorted(end, high, "left") + 1)
        inside = np.minimum(end[part], high) - np.maximum(end[part] - size[part], low)
        np.take(source, np.repeat((start - end + size)[part], inside) + np.arange(low, high), out=output[low:high])
    return output


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_bytes(batches):
        roles = escaped(batch["role"]).to_pylist()
        texts = escaped(batch["text"]).cast(pa.large_string())
        frames = [FRAMES.get(role) or (OTHER[0] + role + OTHER[1], OTHER[2]) for role in roles]
        heads, feet = (pa.array([f[k] for f in frames], pa.large_string()) for k in (0, 1))
        # All segments in output order (head, text, foot, head, ...): where their bytes lie, and how many.
        sources, lengths, chars, at = [], [], [], 0
        for column in (heads, texts, feet):
            offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
            sources.append(np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]])
            lengths.append((offsets[:-1] - offsets[0] + at, np.diff(offsets)))
            chars.append(pc.utf8_length(column).to_numpy())
            at += len(sources[-1])
        start = np.stack([s for s, _ in lengths], 1).ravel()
        size = np.stack([n for _, n in lengths], 1).ravel()
        end = np.cumsum(size)
        output = gathered(np.concatenate(sources), start, size, end)

        conv = batch["conv_id"].to_numpy()
        first = np.flatnonzero(np.concatenate([[True], conv[1:] != conv[:-1]]))
        bounds = np.concatenate([[0], end[2::3]])[np.concatenate([first, [len(conv)]])]
        text = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(output))
        # Loss spans count code points from the start of the part.
        done = np.cumsum(np.stack(chars, 1).ravel())
        origin = np.repeat(np.concatenate([[0], done[2::3]])[first], np.diff(np.concatenate([first, [len(conv)]])))
        spans = np.stack([done[0::3] - origin, done[1::3] - origin], 1)
        learnt = np.array([role == "assistant" for role in roles])
        counts = np.add.reduceat(learnt, first, dtype=np.int32)
        loss = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()),
            pa.StructArray.from_arrays([pa.array(spans[learnt, k], pa.int32()) for k in (0, 1)], ["start", "end"]),
        )
        yield pa.RecordBatch.from_arrays([pa.array(conv[first]), text.cast(pa.string()), loss], ["conv_id", "text", "loss"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """Parts of formatted conversations: conv_id, text and the code point spans under the loss mask.

    The parts of a conversation follow each other within one partition.
    """
    rows = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(_format, PART)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    conv, state = None, None

    def result(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    def closed() -> list[tuple]:
        return [] if state is None else [(conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])]

    for batch in batches:
        done = []
        for part in batch.to_pylist():
            if state is None or part["conv_id"] != conv:
                done += closed()
                conv, state = part["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            text = part["text"]
            for turn in TURN.finditer(text):
                role = turn["role"] if turn["role"] is not None else turn.lastgroup
                content = turn["other"] if turn["role"] is not None else turn[turn.lastgroup]
                state[0] += 1
                state[1].update(f"{unescaped(role)}\n{unescaped(content)}\n".encode())
            for span in part["loss"]:
                learnt = unescaped(text[span["start"] : span["end"]])
                state[2] += len(learnt)
                state[3].update(learnt.encode())
            state[4] += len(text)
        yield result(done)
    yield result(closed())


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Turns and learnt text of every conversation, read back from its formatted text.

    One row per conversation: conv_id, n_turns, turns_sha256 (role and text of
    every turn, each closed by a line feed), loss_chars and loss_sha256 (the
    text under the loss mask), and formatted_chars.
    """
    columns = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return format_conversations(turns).mapInArrow(_digest, columns)
