"""Pack tokenized documents into training sequences of equal attention cost.

Training time of a sequence grows with its tokens, and with the square of each
document's piece in it, because tokens attend within their own document. Pieces are
placed longest first, each into the sequence of lowest cost so far that has room. A
piece for which no sequence has room is cut to fill the cheapest ones.

Every task packs the documents it reads, block by block, so nothing is shuffled and
memory holds one block. What does not fill a sequence is carried to the next block.
The rest at a task's end is cut into sequences whose lengths are powers of two, which
need no padding.
"""

from __future__ import annotations

import os
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

SEQUENCE_TOKENS = 4096
# Sequences that one block fills.
BLOCK_SEQUENCES = 256
# Cost of one token's attention to one other token, relative to all else done per token.
ATTENTION_COST = 1 / 8192

PIECES = (
    "doc_id long, start long, length long, tokens binary, doc_tokens long, "
    "sequence_id long, offset long"
)
_CACHED_WORDS = 1_000_000


class WordTokens:
    """Encodes texts through a table of the words met so far.

    The tokenizer must drop white space and never join text across it, so that a
    text's ids are those of its words in turn.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit numbers."""
        if len(self.known) > _CACHED_WORDS:
            self.known.clear()
        words = [(text or "").replace("\n", " ").split(" ") for text in texts]
        new = list(set().union(*words) - self.known.keys())
        for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            ids = array("I", found.ids)
            if sys.byteorder == "big":
                ids.byteswap()
            self.known[word] = ids.tobytes()
        encoded = [b"".join(map(self.known.__getitem__, own)) for own in words]
        for word in new:
            if len(word) > 64:
                del self.known[word]
        return encoded


@lru_cache(maxsize=1)
def word_tokens(tokenizer_json: str) -> WordTokens:
    """The encoder of this process, whose table serves all tasks that run in it."""
    return WordTokens(tokenizer_json)


def place(lengths: np.ndarray, sequences: int, size: int) -> list[tuple[int, int, int, int, int]]:
    """Fill ``sequences`` of ``size`` tokens exactly with pieces of the given lengths.

    The lengths must add up to ``sequences * size``. Returns per placed piece: its
    index, start within it, length, sequence, and offset in the sequence.
    """
    room = np.full(sequences, size)
    cost = np.zeros(sequences)
    placed = []

    def put(piece: int, start: int, length: int, at: int) -> None:
        placed.append((piece, start, length, at, size - int(room[at])))
        room[at] -= length
        cost[at] += length + ATTENTION_COST * length * length

    for piece in np.argsort(-lengths, kind="stable").tolist():
        start, left = 0, int(lengths[piece])
        while left:
            at = int(np.where(room >= left, cost, np.inf).argmin())
            if room[at] < left:
                at = int(np.where(room > 0, cost, np.inf).argmin())
            length = min(left, int(room[at]))
            put(piece, start, length, at)
            start, left = start + length, left - length
    return placed


def _pack(pending: list[tuple], size: int, last: bool) -> tuple[list[tuple], list[tuple]]:
    """Pack pending ``(doc_id, start, tokens, doc_tokens)`` and return ``(placed, rest)``.

    Placed rows carry the number of their sequence within this call. The rest are the
    trailing tokens that fill no sequence; there is none when ``last``.
    """
    total = sum(len(x[2]) // 4 for x in pending)
    over, rest = total % size, []
    while over:
        doc_id, start, tokens, whole = pending.pop()
        cut = max(0, len(tokens) // 4 - over)
        rest.append((doc_id, start + cut, tokens[4 * cut :], whole))
        if cut:
            pending.append((doc_id, start, tokens[: 4 * cut], whole))
        over -= len(rest[-1][2]) // 4
    rest.reverse()
    placed, sequences = [], total // size
    if sequences:
        lengths = np.array([len(x[2]) // 4 for x in pending])
        for piece, start, length, at, offset in place(lengths, sequences, size):
            doc_id, before, tokens, whole = pending[piece]
            placed.append(
                (doc_id, before + start, length, tokens[4 * start : 4 * (start + length)], whole, at, offset)
            )
    if last:
        left = total % size
        while left:
            part = 1 << (left.bit_length() - 1)
            offset = 0
            while offset < part:
                doc_id, start, tokens, whole = rest.pop(0)
                length = min(len(tokens) // 4, part - offset)
                placed.append((doc_id, start, length, tokens[: 4 * length], whole, sequences, offset))
                if 4 * length < len(tokens):
                    rest.insert(0, (doc_id, start + length, tokens[4 * length :], whole))
                offset += length
            sequences += 1
            left -= part
    return placed, rest


def pack(documents: DataFrame, tokenizer_json: str, end_id: int, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut the documents' tokens into pieces and assign each piece a place in a sequence.

    ``documents`` needs ``doc_id`` and ``text``. ``tokenizer_json`` is the content of a
    tokenizer file (see :class:`WordTokens`); ``end_id`` follows every document, so a
    null or empty text is one token. ``size`` must be a power of two.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document before
    it), ``length``, ``tokens`` (little-endian 32-bit ids), ``doc_tokens``,
    ``sequence_id`` and ``offset``. Repeated rows are packed as often as they come.
    Sequence ids follow the input's partitions, so read the input from a table
    rather than from a shuffle if lost tasks may have to be repeated.
    """
    if size & (size - 1):
        raise ValueError("the sequence size must be a power of two")
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    schema = pa.schema(
        [(name, pa.binary() if name == "tokens" else pa.int64())
         for name in ("doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset")]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(shared.value)
        end = np.array([end_id], "<u4").tobytes()
        first = TaskContext.get().partitionId() << 33
        pending, held = [], 0

        def rows(placed: list[tuple]) -> Iterator[pa.RecordBatch]:
            nonlocal first
            for i in range(0, len(placed), 20_000):
                columns = list(zip(*placed[i : i + 20_000]))
                columns[5] = [first + x for x in columns[5]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema
                )
            first += 1 + max((x[5] for x in placed), default=-1)

        parts = (batch.slice(at, 256) for batch in batches for at in range(0, batch.num_rows, 256))
        for part in parts:
            encoded = words.encode(part.column("text").to_pylist())
            for doc_id, tokens in zip(part.column("doc_id").to_pylist(), encoded):
                tokens += end
                pending.append((doc_id, 0, tokens, len(tokens) // 4))
                held += len(tokens) // 4
                if held >= BLOCK_SEQUENCES * size:
                    placed, pending = _pack(pending, size, last=False)
                    held %= size
                    yield from rows(placed)
        yield from rows(_pack(pending, size, last=True)[0])

    return documents.select("doc_id", "text").mapInArrow(run, PIECES)
