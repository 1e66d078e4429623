"""Turn conversations into token ids with a loss mask, and read them back.

Roles and texts are encoded apart from each other, so no token crosses a
border, and reserved ids from beyond the vocabulary mark where a turn begins,
where its role ends and where the turn ends.  A mask, one over the tokens of
assistant texts, comes from a prefix sum over the marks at their borders.

Inside a text, a control string gets a backslash after its first character
("<\\\\/s>"), one more if it already had some, which reading back takes away.  So
no text can pretend to be a marker, and every text survives.

Defined results: null roles and texts count as empty; an empty text has no
token under the mask.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType,
)

from .._shipping import ship_by_value
from .bpe import BytePairCodec, codec_for, read_tokenizer

ship_by_value(__name__)

TURN, ROLE_END, TURN_END = "[INST]", "[/INST]", "</s>"
LEARNED_ROLE = "assistant"
TURNS_AT_ONCE = 1000


class Template:
    """Encodes turns with one tokenizer; its reserved ids follow the vocabulary's."""

    def __init__(self, codec: BytePairCodec):
        self.codec = codec
        size = len(codec.token_bytes)
        self.turn, self.role_end, self.turn_end = size, size + 1, size + 2
        special = [s for s in codec.fixed if s]
        controls = [TURN, ROLE_END, TURN_END, *special]
        self.control = re.compile(
            "|".join(rf"(?<={re.escape(c[0])})\\*(?={re.escape(c[1:])})" for c in controls)
        )

    def escape(self, text: str) -> str:
        return self.control.sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self.control.sub(lambda m: m[0][1:], text)

    def encode(self, roles: list[str], texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Token ids and loss mask of every turn."""
        parts = self.codec.encode_batch([self.escape(s) for s in [*roles, *texts]])
        roles_ids, text_ids = parts[: len(roles)], parts[len(roles) :]
        turn, role_end, turn_end = (np.array([i], np.int32) for i in (self.turn, self.role_end, self.turn_end))
        ids = [np.concatenate([turn, r, role_end, t, turn_end]) for r, t in zip(roles_ids, text_ids)]
        sizes = np.array([len(i) for i in ids], np.int64)
        ends = np.cumsum(sizes)
        learned = np.array([r == LEARNED_ROLE for r in roles], bool)
        marks = np.zeros(int(sizes.sum()) + 1, np.int64)
        np.add.at(marks, (ends - 1)[learned], -1)
        np.add.at(marks, (ends - 1 - [len(t) for t in text_ids])[learned], 1)
        mask = np.cumsum(marks[:-1]).astype(bool)
        return ids, np.split(mask, ends[:-1]) if ids else []

    def read(self, ids: np.ndarray, mask: np.ndarray) -> tuple[str, str, str, int]:
        """Role, text, text under the mask and number of formatted characters of a turn."""
        (border,) = np.flatnonzero(ids == self.role_end)
        if ids[0] != self.turn or ids[-1] != self.turn_end:
            raise ValueError("not a formatted turn")
        role, text = self.codec.decode(ids[1:border]), self.codec.decode(ids[border + 1 : -1])
        learned = self.unescape(self.codec.decode(ids[mask]))
        chars = len(TURN) + len(role) + len(ROLE_END) + len(text) + len(TURN_END)
        return self.unescape(role), self.unescape(text), learned, chars


def format_turns(
    spark: SparkSession, turns: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """``(conv_id, turn, token_ids, loss_mask)`` for every turn.

    A conversation's tokens are those of its turns, one after another.  They
    stay apart so that a conversation of any length fits.
    """
    shared = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    schema = StructType([
        turns.schema["conv_id"], turns.schema["turn"],
        StructField("token_ids", ArrayType(IntegerType(), False), False),
        StructField("loss_mask", ArrayType(BooleanType(), False), False),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = Template(codec_for(shared.value))
        for batch in batches:
            for begin in range(0, batch.num_rows, TURNS_AT_ONCE):
                part = batch.slice(begin, TURNS_AT_ONCE)
                roles, texts = ([s or "" for s in part.column(i).to_pylist()] for i in (2, 3))
                ids, masks = template.encode(roles, texts)
                offsets = pa.array(np.cumsum([0, *map(len, ids)]).astype(np.int32))
                arrays = [pa.array(np.concatenate(x)) for x in (ids, masks)]
                lists = [pa.ListArray.from_arrays(offsets, a) for a in arrays]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *lists], names=schema.names)

    return turns.select("conv_id", "turn", "role", "text").mapInArrow(run, schema)


DIGEST_SCHEMA = [
    StructField("n_turns", LongType(), False), StructField("turns_sha256", StringType(), False),
    StructField("loss_chars", LongType(), False), StructField("loss_sha256", StringType(), False),
    StructField("formatted_chars", LongType(), False),
]


def read_back_digests(
    spark: SparkSession, formatted: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """One row per conversation with digests of what its tokens say.

    ``turns_sha256`` covers role, line break, text and line break of each turn,
    ``loss_sha256`` all text under the loss mask.  Turns of a conversation are
    read in order, one at a time; equal turn numbers are ordered by their tokens.
    """
    shared = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    schema = StructType([formatted.schema["conv_id"], *DIGEST_SCHEMA])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = Template(codec_for(shared.value))
        current: list | None = None

        def finished() -> list:
            conv, n, turns, chars, loss, formatted_chars = current
            return [conv, n, turns.hexdigest(), chars, loss.hexdigest(), formatted_chars]

        for batch in batches:
            rows = []
            for i, conv in enumerate(batch.column(0).to_pylist()):
                if current is None or current[0] != conv:
                    if current is not None:
                        rows.append(finished())
                    current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids = batch.column(1)[i].values.to_numpy()
                mask = batch.column(2)[i].values.to_numpy(zero_copy_only=False)
                role, text, learned, chars = template.read(ids, mask)
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
                current[3] += len(learned)
                current[4].update(learned.encode())
                current[5] += chars
            yield as_batch(rows, schema.names, batch.schema.field(0).type)
        if current is not None:
            yield as_batch([finished()], schema.names, batch.schema.field(0).type)

    def as_batch(rows: list, names: list[str], id_type: pa.DataType) -> pa.RecordBatch:
        types = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names
        )

    return (
        formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "token_ids")
        .select("conv_id", "token_ids", "loss_mask").mapInArrow(run, schema)
    )
