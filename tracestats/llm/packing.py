"""Packing of tokenized documents into training sequences of equal cost.

A training step waits for its slowest sequence.  A sequence costs time in
proportion to its tokens plus, through attention, to the square of each
document's share in it, so sequences with the same number of tokens can differ
widely.  Documents are therefore placed longest first, each into the sequence
that is cheapest so far and still has room.
"""

from __future__ import annotations

import base64
import heapq
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracestats.llm.texts import read_texts

RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
END_OF_TEXT_ID = 50256
# Contractions, letters, digits, other signs (each with one leading space), white space.
SPLIT_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)
SEPARATOR_ID = 1
SEQUENCE_TOKENS = 2048
BLOCK_TOKENS = 4_000_000
SEQUENCES_PER_TASK = 1 << 32


@lru_cache(maxsize=2)
def load_encoding(ranks_path: str) -> tiktoken.Encoding:
    """The byte-level BPE whose ranks the file lists, one ``base64 rank`` a line."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        os.path.basename(ranks_path),
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={END_OF_TEXT: END_OF_TEXT_ID},
    )


def balance(
    lengths: np.ndarray, capacity: int, quadratic: float
) -> Iterator[tuple[int, int, int, int, int]]:
    """Places documents of the given token counts into sequences of ``capacity``.

    Yields (document, start, length, sequence, offset).  A document over the
    capacity first fills whole sequences.  The rest go longest first into the
    cheapest sequence with room; a piece that fits nowhere whole is cut to fill
    the emptiest one.  All sequences together leave less than one capacity
    empty.  ``quadratic`` is the cost of a squared token in units of a token."""
    sequence = 0
    waiting: list[tuple[int, int, int]] = []
    for document, length in enumerate(lengths.tolist()):
        full = length // capacity
        for k in range(full):
            yield document, k * capacity, capacity, sequence, 0
            sequence += 1
        if length % capacity:
            waiting.append((-(length % capacity), document, full * capacity))
    heapq.heapify(waiting)
    n_open = -(sum(piece[0] for piece in waiting) // capacity)
    room = np.full(n_open, capacity)
    cost = np.zeros(n_open)
    while waiting:
        length, document, start = heapq.heappop(waiting)
        length = -length
        fits = np.where(room >= length, cost, np.inf)
        k = int(fits.argmin())
        if fits[k] == np.inf:
            k = int(room.argmax())
            heapq.heappush(waiting, (int(room[k]) - length, document, start + int(room[k])))
            length = int(room[k])
        yield document, start, length, sequence + k, capacity - int(room[k])
        room[k] -= length
        cost[k] += length + quadratic * length * length


def _pack_block(block: list[np.ndarray], capacity: int, quadratic: float, first: int) -> dict[str, list]:
    out: dict[str, list] = {k: [] for k in ("row", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")}
    lengths = np.array([len(tokens) for tokens in block])
    for document, start, length, sequence, offset in balance(lengths, capacity, quadratic):
        piece = block[document][start : start + length]
        values = (document, start, length, zlib.crc32(piece.tobytes()), len(block[document]), first + sequence, offset)
        for column, value in zip(out.values(), values):
            column.append(value)
    return out


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
    quadratic: float = 1 / SEQUENCE_TOKENS,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Packs every document into sequences of at most ``sequence_tokens``.

    Returns one row per piece: the id, ``start`` (tokens of its document before
    it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence.  Each
    document ends with a separator token, so a null or empty text is one token.
    Repeated rows are packed once each.  Other columns are not read; an empty
    table gives no rows.

    Each task packs its own documents in blocks of about ``block_tokens``, so
    no text is shuffled, memory is bounded by a block and the longest document,
    and fewer than ``sequence_tokens`` places per block stay empty."""
    ranks_path = os.path.join(tokenizer_dir, RANKS_FILE)
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        sequence = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
        ids: list[pa.Array] = []
        block: list[np.ndarray] = []
        held = 0

        def flush() -> pa.RecordBatch:
            nonlocal ids, block, held, sequence
            out = _pack_block(block, sequence_tokens, quadratic, sequence)
            sequence = max(out["sequence_id"]) + 1
            names = pa.concat_arrays(ids).take(pa.array(out.pop("row")))
            columns = [pa.array(values, pa.int64()) for values in out.values()]
            ids, block, held = [], [], 0
            return pa.RecordBatch.from_arrays([names, *columns], ["doc_id", *out])

        for batch in batches:
            begun = 0
            for row, text in enumerate(batch["text"]):
                tokens = encoding.encode(text.as_py() or "", allowed_special="all")
                tokens.append(SEPARATOR_ID)
                block.append(np.array(tokens, "<u4"))
                held += len(tokens)
                if held >= block_tokens:
                    ids.append(batch["doc_id"].slice(begun, row + 1 - begun))
                    begun = row + 1
                    yield flush()
            ids.append(batch["doc_id"].slice(begun))
        if block:
            yield flush()

    schema = (
        f"doc_id {id_type}, start bigint, length bigint, ids_crc32 bigint, "
        "doc_tokens bigint, sequence_id bigint, offset bigint"
    )
    packed = source.mapInArrow(pack, schema)
    return packed.withColumnRenamed("doc_id", id_col)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of the whole ``documents`` table."""
    docs = read_texts(spark, tables_dir, "documents", ("doc_id", "text"))
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])
