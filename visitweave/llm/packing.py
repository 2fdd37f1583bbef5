"""Pack tokenized documents into fixed-length sequences with online bounded-space best fit."""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, count, pairwise
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    floor,
    lit,
    rpad,
    shiftright,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from visitweave.llm.arrays import split_text_batches
from visitweave.llm.encoding import CachingEncoder, get_token_byte_lengths
from visitweave.llm.frames import select_id_and_text
from visitweave.llm.ranks import extract_merge_ranks
from visitweave.storage import materialize_to_parquet

ID_BYTES = 4
PARTITIONS_PER_MERGE = 16
_SEQUENCES_PER_RECORD_BATCH = 512
_PACKED_PIECE_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("doc_id", "start", "doc_tokens")),
        ("ids", pa.binary()),
        *((name, pa.int64()) for name in ("length", "sequence_id", "offset")),
        ("leftover", pa.bool_()),
    ]
)


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    Increasing `open_windows` gives better fits, so fewer documents are split. A window evicted with
    more than `max_padding` free slots is first filled with the leading tokens of a document.
    """

    sequence_length: int = 1024
    open_windows: int = 64
    max_padding: int = 8
    end_id: int = 0

    def __post_init__(self) -> None:
        if self.sequence_length < 1 or self.open_windows < 1 or self.max_padding < 0:
            raise ValueError(
                "Length and open windows must be positive, and padding not negative."
            )


class Piece(NamedTuple):
    """A contiguous slice of one document's token IDs, encoded as little-endian uint32."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, end: int) -> "Piece":
        ids = self.ids[start * ID_BYTES : end * ID_BYTES]
        return Piece(self.doc_id, self.start + start, self.doc_tokens, ids)


@dataclass
class Window:
    """A sequence being packed, with `room` free token slots."""

    room: int
    pieces: list[Piece] = field(default_factory=list)

    def take(self, piece: Piece) -> Piece:
        """Append as much of `piece` as fits and return the remainder."""
        n_tokens = min(self.room, piece.length)
        self.pieces.append(piece.part(0, n_tokens))
        self.room -= n_tokens
        return piece.part(n_tokens, piece.length)


class BestFitPacker:
    """Online best-fit bin packer that holds at most `open_windows` windows, sorted fullest first."""

    def __init__(self, rules: PackingConfig):
        self.rules = rules
        self.windows: list[Window] = []

    def place(self, piece: Piece) -> Iterator[Window]:
        """Pack a piece of any length and yield any windows closed as a result."""
        sequence_length = self.rules.sequence_length
        aligned_length = piece.length - piece.length % sequence_length
        for start in range(0, aligned_length, sequence_length):
            yield Window(0, [piece.part(start, start + sequence_length)])
        piece = piece.part(aligned_length, piece.length)
        while piece.ids:
            best_index = bisect_left(self.windows, piece.length, key=attrgetter("room"))
            if best_index == self.rules.open_windows:
                fullest = self.windows.pop(0)
                if fullest.room > self.rules.max_padding:
                    piece = fullest.take(piece)
                yield fullest
                continue
            window = (
                self.windows.pop(best_index)
                if best_index < len(self.windows)
                else Window(sequence_length)
            )
            piece = window.take(piece)
            if window.room:
                insort(self.windows, window, key=attrgetter("room"))
            else:
                yield window

    def drain(self) -> Iterator[Window]:
        """Flush all windows, filling the fullest from the emptiest.

        Only the last window can have more than `max_padding` free slots.
        """
        while self.windows:
            fullest = self.windows.pop(0)
            while self.windows and fullest.room > self.rules.max_padding:
                emptiest = self.windows[-1]
                piece = emptiest.pieces.pop()
                emptiest.room += piece.length
                if (remainder := fullest.take(piece)).ids:
                    emptiest.take(remainder)
                if not emptiest.pieces:
                    self.windows.pop()
            yield fullest


def pack_documents(
    docs: DataFrame, tokenizer_path: str | Path, rules: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and pack every token into exactly one sequence.

    Each partition is packed in a single pass. Its underfilled windows are then merged with those
    of adjacent partitions, so only those windows are shuffled, and at most one sequence per
    `PARTITIONS_PER_MERGE` partitions has more than `max_padding` free slots. The packing is
    materialized, so recomputation after an executor loss can't change it.

    Returns one row per piece: `doc_id`, `start` (token offset within the document), `length`,
    `doc_tokens`, `sequence_id` (unique, not consecutive), `offset` within that sequence, and `ids`
    (little-endian uint32).

    A null or empty text produces only `end_id`, and a long text spans multiple sequences. Duplicate
    rows and rows with a null ID are packed like any other. Ties between windows that fit equally
    well are broken in FIFO order. Empty input returns no rows. Other columns are ignored.
    """
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoder_args = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, get_token_byte_lengths(tokenizer), extract_merge_ranks(tokenizer))
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(rules)
        sequence_ids = count(TaskContext.get().partitionId() << 33)
        documents = _tokenize_batches(
            batches, CachingEncoder(*encoder_args.value), rules.end_id
        )
        yield from _windows_to_record_batches(
            (window for doc in documents for window in packer.place(doc)), sequence_ids
        )
        n_filled = sum(window.room <= rules.max_padding for window in packer.windows)
        yield from _windows_to_record_batches(packer.windows[:n_filled], sequence_ids)
        yield from _windows_to_record_batches(
            packer.windows[n_filled:], sequence_ids, leftover=True
        )

    def merge_leftovers(key: tuple[pa.Scalar, ...], leftovers: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("sequence_id", "ascending"),
            ("offset", "ascending"),
        ]
        pieces = map(
            Piece,
            *leftovers.sort_by(sort_keys).select(Piece._fields).to_pydict().values(),
        )
        packer = BestFitPacker(rules)
        windows = [window for piece in pieces for window in packer.place(piece)]
        sequence_ids = count(key[0].as_py() << 33 | 1 << 32)
        return pa.Table.from_batches(
            _windows_to_record_batches([*windows, *packer.drain()], sequence_ids),
            _PACKED_PIECE_SCHEMA,
        )

    schema = from_arrow_schema(_PACKED_PIECE_SCHEMA)
    packed = materialize_to_parquet(
        select_id_and_text(docs).mapInArrow(pack_partition, schema), "pieces"
    )
    merge_group = floor(shiftright("sequence_id", 33) / PARTITIONS_PER_MERGE)
    leftovers = packed.where("leftover").withColumn("neighbourhood", merge_group)
    merged = leftovers.groupBy("neighbourhood").applyInArrow(merge_leftovers, schema)
    pieces = packed.where("NOT leftover").unionByName(merged)
    return pieces.select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"
    )


def assemble_sequences(
    pieces: DataFrame, rules: PackingConfig = PackingConfig(), pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with padded `ids`, `n_tokens` and the pieces' start `offsets`.

    Each sequence is padded to `sequence_length`, unless its unpadded length is a power of two. The
    offsets let a trainer mask attention across document boundaries.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    n_tokens = col("n_tokens")
    padded_length = when(bit_count(n_tokens) == 1, n_tokens).otherwise(
        rules.sequence_length
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        rpad(ids, (padded_length * ID_BYTES).cast("int"), padding).alias("ids"),
    )


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encoder: CachingEncoder, end_id: int
) -> Iterator[Piece]:
    end_id_bytes = end_id.to_bytes(ID_BYTES, "little")
    for batch in split_text_batches(batches):
        ids, offsets = encoder.encode(batch["text"])
        for doc_id, (start, end) in zip(
            batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
        ):
            yield Piece(
                doc_id, 0, end - start + 1, ids[start:end].tobytes() + end_id_bytes
            )


def _windows_to_record_batches(
    windows: Iterable[Window], sequence_ids: Iterator[int], leftover: bool = False
) -> Iterator[pa.RecordBatch]:
    for window_batch in batched(windows, _SEQUENCES_PER_RECORD_BATCH):
        rows = []
        for window, sequence_id in zip(window_batch, sequence_ids):
            offset = 0
            for piece in window.pieces:
                rows.append((*piece, piece.length, sequence_id, offset, leftover))
                offset += piece.length
        yield pa.record_batch(list(map(list, zip(*rows))), schema=_PACKED_PIECE_SCHEMA)
