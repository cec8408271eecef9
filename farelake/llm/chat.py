"""Format conversations into training text, loss spans and attachments."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.llm.chat_template import (
    ATTACHMENT_TYPE,
    TURN_END,
    MediaCosts,
    PartVisitor,
    parse_turns,
    format_turn_header,
    unescape,
)
from farelake.llm.tasks import SLICE_BYTES, Columns, columns_of, map_slices
from farelake.operators.joins import broadcast_if_small, join_null_safe

FORMATTED_COLUMNS = f"""
    stretch bigint, piece int, text string, loss_spans array<struct<start bigint, stop bigint>>,
    attachments array<{ATTACHMENT_TYPE}>, attachment_tokens bigint
"""
DIGEST_COLUMNS = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"

# Consecutive turn numbers per conversation segment (the `stretch` column). Each segment is assembled by one task.
TURNS_PER_SEGMENT = 1024

_DIGEST_BATCH_SIZE = 4096


def text_parts(text_column: str = "text") -> Column:
    """Build the parts array for a plain-text turn. Null is treated as empty text, and malformed bytes become U+FFFD."""
    text = F.make_valid_utf8(F.col(text_column).cast("string"))
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text")))


def format_conversations(
    turns: DataFrame,
    parts: Column | str = "parts",
    *,
    costs: MediaCosts = MediaCosts(),
    trained_roles: Collection[str] = ("assistant",),
    piece_chars: int = 1 << 20,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
) -> DataFrame:
    """Return the id and `FORMATTED_COLUMNS` of each conversation, given one input row per turn.

    `parts` is an array of structs with some or all fields of `PART_TYPE`. `loss_spans` cover the content of turns
    whose role is in `trained_roles`, and `attachments` are in placeholder order. Both use code point offsets in `text`.

    A typical conversation produces one row. A very long one is split at turn boundaries into rows ordered by `stretch`
    (segment index) and `piece` (chunk index). Each segment is assembled independently by a single task, which starts a
    new chunk whenever the text exceeds `piece_chars`. Turns with a null turn number form a separate segment.

    Turns are sorted by turn number (nulls last), then by role and content. Duplicate rows are preserved. Null roles
    and null parts are treated as empty, and rows with a null id form one conversation. Other columns are ignored, and
    empty input produces an empty result.
    """
    input_df = turns.select(
        F.col(id_column).alias("id"),
        F.col(turn_column).alias("turn"),
        F.coalesce(
            F.make_valid_utf8(F.col(role_column).cast("string")), F.lit("")
        ).alias("role"),
        (F.col(parts) if isinstance(parts, str) else parts).alias("parts"),
    )
    flat_fields = StructType.fromDDL(
        f"content string, attachments array<{ATTACHMENT_TYPE}>"
    )
    flat_df = map_slices(
        input_df,
        partial(_flatten_turns, costs),
        StructType([*input_df.schema.fields[:3], *flat_fields]),
    )
    segmented_df = flat_df.withColumn("stretch", _segment_index("turn")).repartition(
        "id", "stretch"
    )
    sorted_df = segmented_df.sortWithinPartitions("id", "stretch", *flat_df.columns[1:])
    assemble = partial(_assemble_chunks, frozenset(trained_roles), piece_chars)
    return map_slices(
        sorted_df, assemble, _schema_with_id(input_df, FORMATTED_COLUMNS)
    ).withColumnRenamed("id", id_column)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and return each one's id and `DIGEST_COLUMNS` for validation against a source.

    `turns_sha256` hashes the role and content of every parsed turn, each followed by a newline. `loss_chars` and
    `loss_sha256` cover the unescaped text within the loss spans. SHA-256 cannot be computed in parallel, so all chunks
    of a conversation are streamed through a single task, one at a time.
    """
    id_column = formatted.columns[0]
    return _digest_sorted_chunks(
        formatted.repartition(id_column).sortWithinPartitions(
            id_column, "stretch", "piece"
        )
    )


def compute_round_trip_digests(
    turns: DataFrame, parts: Column | str = "parts"
) -> DataFrame:
    """Format conversations and compute their digests. Only multi-segment conversations need a second shuffle."""
    is_split = (F.min(_segment_index("turn")) < F.max(_segment_index("turn"))).alias(
        "is_split"
    )
    split_ids = broadcast_if_small(
        turns.groupBy("conv_id").agg(is_split).filter("is_split").select("conv_id")
    )
    single_segment_df, multi_segment_df = (
        format_conversations(join_null_safe(turns, split_ids, ["conv_id"], how), parts)
        for how in ("anti", "semi")
    )
    return _digest_sorted_chunks(single_segment_df).unionByName(
        digest_conversations(multi_segment_df)
    )


@dataclass
class _ConversationChunk:
    """Buffer of consecutive formatted turns from one conversation."""

    length: int = 0
    texts: list[str] = field(default_factory=list)
    loss_spans: list[tuple[int, int]] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def add(self, turn: dict, include_in_loss: bool) -> None:
        header = format_turn_header(turn["role"])
        content = turn["content"]
        start = self.length + len(header)
        if include_in_loss and content:
            self.loss_spans.append((start, start + len(content)))
        self.attachments += [
            item | {"position": start + item["position"]}
            for item in turn["attachments"]
        ]
        self.texts += [header, content, TURN_END]
        self.length = start + len(content) + len(TURN_END)

    def columns(self) -> tuple:
        return (
            "".join(self.texts),
            self.loss_spans,
            self.attachments,
            sum(item["tokens"] for item in self.attachments),
        )


def _schema_with_id(df: DataFrame, ddl: str) -> StructType:
    return StructType([df.schema["id"], *StructType.fromDDL(ddl)])


def _segment_index(turn_column: str) -> Column:
    return F.coalesce(F.floor(F.col(turn_column) / TURNS_PER_SEGMENT), F.lit(2**63 - 1))


def _group_consecutive_rows(
    slices: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[tuple[object, Iterator[dict]]]:
    return groupby(
        (row for batch in slices for row in batch.to_pylist()), key=itemgetter(*keys)
    )


def _flatten_turns(
    costs: MediaCosts, slices: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    def flatten_parts(parts: list[dict] | None) -> tuple:
        visitor = PartVisitor(costs)
        visitor.visit(parts or ())
        return visitor.content, visitor.attachments

    for batch in slices:
        yield [
            *batch.columns[:3],
            *columns_of(map(flatten_parts, batch["parts"].to_pylist())),
        ]


def _pieces(
    turns: Iterable[dict], trained_roles: Collection[str], piece_chars: int
) -> Iterator[_ConversationChunk]:
    chunk = _ConversationChunk()
    for turn in turns:
        if chunk.length > piece_chars:
            yield chunk
            chunk = _ConversationChunk()
        chunk.add(turn, turn["role"] in trained_roles)
    yield chunk


def _assemble_chunks(
    trained_roles: Collection[str], piece_chars: int, slices: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    rows, buffered_chars = [], 0
    for group_key, turns in _group_consecutive_rows(slices, "id", "stretch"):
        for chunk_index, chunk in enumerate(_pieces(turns, trained_roles, piece_chars)):
            rows.append((*group_key, chunk_index, *chunk.columns()))
            buffered_chars += chunk.length
            if buffered_chars > SLICE_BYTES:
                yield columns_of(rows)
                rows, buffered_chars = [], 0
    yield columns_of(rows)


def _digest_sorted_chunks(formatted: DataFrame) -> DataFrame:
    """Compute each conversation's digest. Its chunks must be contiguous and in order within a single partition."""

    def digest_batches(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        digests = (
            (conv_id, *_compute_digest(rows))
            for conv_id, rows in _group_consecutive_rows(slices, "id")
        )
        return map(columns_of, batched(digests, _DIGEST_BATCH_SIZE))

    id_column = formatted.columns[0]
    chunks = formatted.select(F.col(id_column).alias("id"), "text", "loss_spans")
    return map_slices(
        chunks, digest_batches, _schema_with_id(chunks, DIGEST_COLUMNS)
    ).withColumnRenamed("id", id_column)


def _compute_digest(chunks: Iterable[dict]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for chunk in chunks:
        for role, content in parse_turns(chunk["text"]):
            turns_hash.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        for span in chunk["loss_spans"]:
            loss_text = unescape(chunk["text"][span["start"] : span["stop"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        formatted_chars += len(chunk["text"])
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
