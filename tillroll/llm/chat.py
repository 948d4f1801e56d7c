r"""Formatting conversations for chat training.

Each turn becomes ``<|im_start|>role\ntext<|im_end|>\n``. Control strings inside a text cannot be
mistaken for the template's: between ``<`` and ``|`` a text always carries one backslash more than
it had, which reading back removes.

Texts are assembled by column: segment lengths give cumulative offsets, and headers and contents are
scattered into one buffer that becomes the Arrow column of results as it is.
"""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import whole_groups

START, END = b"<|im_start|>", b"<|im_end|>\n"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
PART_BYTES = 64 << 20
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def escape(texts: pa.Array) -> pa.Array:
    """Texts without any ``<|``; nulls become empty."""
    return pc.replace_substring_regex(pc.fill_null(texts, ""), r"<(\\*)\|", r"<\\\1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(roles: pa.Array) -> pa.Array:
    plain = pc.replace_substring(pc.fill_null(roles, ""), "\\", "\\\\")
    return escape(pc.replace_substring(plain, "\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def _content(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string array without nulls."""
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return ends - ends[0], np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]]


def assemble(roles: pa.Array, texts: pa.Array, first: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Formatted conversations and their loss spans (code points of each assistant text).

    ``first`` holds the position of each conversation's first turn.
    """
    trained = pc.fill_null(pc.equal(roles, "assistant"), False).to_numpy(zero_copy_only=False)
    (role_at, role_bytes), (text_at, text_bytes) = _content(_escape_role(roles)), _content(escape(texts))
    role_size, text_size = np.diff(role_at), np.diff(text_at)
    ends = np.cumsum(len(START) + role_size + 1 + text_size + len(END))
    begins = np.concatenate([[0], ends[:-1]])
    role_to = begins + len(START)
    text_to = role_to + role_size + 1
    out = np.empty(ends[-1], np.uint8)
    out[begins[:, None] + np.arange(len(START))] = np.frombuffer(START, np.uint8)
    out[text_to - 1] = ord("\n")
    out[(ends - len(END))[:, None] + np.arange(len(END))] = np.frombuffer(END, np.uint8)
    for to, at, size, content in ((role_to, role_at, role_size, role_bytes), (text_to, text_at, text_size, text_bytes)):
        out[np.repeat(to - at[:-1], size) + np.arange(len(content))] = content

    offsets = np.append(begins[first], ends[-1])
    formatted = pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(out))
    points = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])  # code points before each byte
    turns = np.append(first, len(begins))
    origin = np.repeat(points[begins[first]], np.diff(turns))
    spans = pa.StructArray.from_arrays(
        [
            pa.array((points[text_to] - origin)[trained].astype(np.int32)),
            pa.array((points[text_to + text_size] - origin)[trained].astype(np.int32)),
        ],
        ["start", "end"],
    )
    counts = np.concatenate([[0], np.cumsum(trained)])[turns]
    return formatted, pa.ListArray.from_arrays(pa.array(counts.astype(np.int32)), spans)


def format_conversations(turns: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``id``, ``part``, ``formatted`` and ``loss`` (spans of assistant texts) of each conversation.

    Turns go by number, null first, and turns of one number by role and text. Null texts and roles
    are empty; rows with a null id form one conversation. A conversation has one part unless it
    exceeds 64 MB; its parts then follow each other in one partition and concatenate to the
    whole. Further columns are left out.
    """
    rows = turns.select(F.col(id).alias("id"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def parts(batches):
        last, part = None, 0
        for table in whole_groups(batches, ["id"], PART_BYTES):
            ids = table.column("id").combine_chunks()
            codes = ids.dictionary_encode(null_encoding="encode").indices.to_numpy()
            first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
            keys = ids.take(pa.array(first))
            part = part + 1 if last is not None and last.equals(keys[0]) else 0
            numbers = np.zeros(len(first), np.int32)
            numbers[0] = part
            part = part if len(first) == 1 else 0
            last = keys[-1]
            formatted, loss = assemble(table.column("role").combine_chunks(), table.column("text").combine_chunks(), first)
            yield pa.RecordBatch.from_arrays([keys, pa.array(numbers), formatted, loss.cast(SPANS)], ["id", "part", "formatted", "loss"])

    return (
        rows.repartition("id")
        .sortWithinPartitions("id", "turn", "role", "text")
        .mapInArrow(parts, f"id {kind}, part int, formatted string, loss array<struct<start: int, end: int>>")
        .withColumnRenamed("id", id)
    )


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(_unescape_role(m[1]), unescape(m[2])) for m in TURN.finditer(formatted)]


def digests(conversations: DataFrame, id: str = "conv_id") -> DataFrame:
    """Check sums of :func:`format_conversations`' output, read back from the formatted texts.

    ``turns_sha256`` covers role, line feed, text, line feed of each turn; ``loss_sha256`` all text
    under the loss spans. Parts of a conversation are digested one after the other.
    """
    kind = conversations.schema[id].dataType.simpleString()

    def read(batches):
        row = None
        for batch in batches:
            done = []
            for key, part, formatted, loss in zip(*[batch.column(k).to_pylist() for k in (id, "part", "formatted", "loss")]):
                if not part:
                    done += [row] if row else []
                    row = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(formatted):
                    row[1] += 1
                    row[2].update(f"{role}\n{text}\n".encode())
                for span in loss:
                    text = unescape(formatted[span["start"] : span["end"]])
                    row[3] += len(text)
                    row[4].update(text.encode())
                row[5] += len(formatted)
            yield _batch(done, batch.schema.field(id).type)
        if row:
            yield _batch([row], batch.schema.field(id).type)

    return conversations.mapInArrow(
        read, f"{id} {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def _batch(rows: list[list], kind: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*[[r[0], r[1], r[2].hexdigest(), r[3], r[4].hexdigest(), r[5]] for r in rows])) or [()] * 6
    types = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
