"""Pack token streams into windows with little padding, keeping the documents' order.

Tokens of consecutive documents form one stream. Windows may end after a
document, after a sentence, or, inside sentences, at regular steps.
A dynamic program picks the ends that cost least: padding plus a penalty for
each document or sentence that is cut. A window's cost depends on its start
only through the start's own cost and position, so the best start among those
in reach is the head of a monotone queue and the program runs in linear time.
"""

from __future__ import annotations

import re
from array import array
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickloom.llm.arrow import utf8_rows

#: Penalties in tokens of padding for a window that ends inside a document, and inside a sentence.
SENTENCE_END_PENALTY = 4
INSIDE_SENTENCE_PENALTY = 16
#: Tokens between the places where a sentence may be cut.
STEP = 32
#: Windows that are packed at a time, which bounds a task's memory.
WINDOWS_AT_ONCE = 512
#: Entries of the word cache.
CACHE_WORDS = 200_000

#: A space that starts a word: byte-level vocabularies always split before it.
_WORD_START = re.compile(r" (?=\S)")
#: The vocabulary's pre-tokeniser.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """A byte-level vocabulary's tokens as bytes, with their ids.

    Such vocabularies write printable bytes as themselves and the others as
    the code points from 256 on. Tokens written otherwise are special ones.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(other)}
    return {bytes(map(byte_of.__getitem__, t)): n for t, n in vocabulary.items() if all(c in byte_of for c in t)}


class CachedEncoder(dict):
    """Token ids of texts, with those of words remembered.

    The vocabulary's pre-tokeniser starts a new piece at every space before a
    word, so the ids of a text are those of its words, one after the other.
    New words are merged by the faster of two libraries with the same result;
    texts that hold a special token's name go through the tokenizer itself.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.tokenizer = tokenizer
        special = {token.content: number for number, token in tokenizer.get_added_tokens_decoder().items()}
        vocabulary = {t: n for t, n in tokenizer.get_vocab().items() if t not in special}
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.words = tiktoken.Encoding("words", pat_str=_PIECES, mergeable_ranks=byte_ranks(vocabulary), special_tokens={})

    def __missing__(self, word: str) -> bytes:
        ids = self._merge(" " + word)
        if len(word) <= 64:
            if len(self) >= CACHE_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def _merge(self, text: str) -> bytes:
        return array("I", self.words.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as unsigned 32-bit integers."""
        if self.special.search(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        first, *words = _WORD_START.split(text)
        return self._merge(first) + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def worker_encoder(tokenizer: str) -> CachedEncoder:
    """One encoder for all tasks of a worker process, so that later tasks find their words known."""
    return CachedEncoder(Tokenizer.from_str(tokenizer))


def sentence_end_ids(tokenizer: Tokenizer) -> np.ndarray:
    """For every id, whether its token closes a sentence or a line."""
    ends = np.zeros(max(tokenizer.get_vocab().values()) + 1, bool)
    for token, number in tokenizer.get_vocab().items():
        ends[number] = token.endswith((".", "!", "?")) or "Ċ" in token  # Ċ stands for a line feed
    return ends


def cut_points(ids: np.ndarray, doc_ends: np.ndarray, sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a window may end, in order, and their penalties."""
    costs = np.full(len(ids) + 1, -1, np.int16)
    costs[STEP::STEP] = INSIDE_SENTENCE_PENALTY
    costs[1:][sentence_ends[ids]] = SENTENCE_END_PENALTY
    costs[0] = costs[-1] = costs[doc_ends] = 0
    positions = np.flatnonzero(costs >= 0)
    return positions, costs[positions]


def best_windows(positions: np.ndarray, penalties: np.ndarray, window: int) -> list[int]:
    """Ends of the windows with the least padding and penalties, from the first position to the last."""
    places, costs = positions.tolist(), penalties.tolist()
    best, back = [0] * len(places), [0] * len(places)
    queue = deque([0])  # starts in reach, by rising cost plus position
    for j in range(1, len(places)):
        while places[queue[0]] < places[j] - window:
            queue.popleft()
        i = queue[0]
        best[j], back[j] = best[i] + places[i] + window - places[j] + costs[j], i
        key = best[j] + places[j]
        while queue and best[queue[-1]] + places[queue[-1]] >= key:
            queue.pop()
        queue.append(j)
    ends, j = [], len(places) - 1
    while j:
        ends.append(places[j])
        j = back[j]
    return ends[::-1]


def powers_of_two(tokens: int) -> list[int]:
    """Sizes that are powers of two and sum to ``tokens``, largest first."""
    return [1 << k for k in reversed(range(tokens.bit_length())) if tokens >> k & 1]


class _Packer:
    """The part of the stream that waits for its windows."""

    def __init__(self, window: int, sentence_ends: np.ndarray, first_sequence: int) -> None:
        self.window, self.sentence_ends, self.sequence = window, sentence_ends, first_sequence
        self.docs: list[list] = []  # id, tokens in all, tokens already packed
        self.ids: list[bytes] = []
        self.tokens = 0

    def add(self, doc_id: object, ids: bytes) -> None:
        self.docs.append([doc_id, len(ids) // 4, 0])
        self.ids.append(ids)
        self.tokens += len(ids) // 4

    def pack(self, last: bool) -> list[tuple]:
        """Pieces of all windows but the unfinished one; at the end, of that too."""
        raw = b"".join(self.ids)
        ids = np.frombuffer(raw, "<u4")
        doc_ends = np.cumsum([total - done for _, total, done in self.docs])
        ends = best_windows(*cut_points(ids, doc_ends, self.sentence_ends), self.window)
        tail = ends[-1] - (ends[-2] if len(ends) > 1 else 0)
        ends.pop()
        if last:  # what is left fills shorter sequences whose size is a power of two
            begin = ends[-1] if ends else 0
            ends += (begin + np.cumsum(powers_of_two(tail))).tolist()
        pieces, at, doc = [], 0, 0
        for begin, end in zip([0, *ends], ends, strict=False):
            while at < end:
                doc_id, total, done = self.docs[doc]
                length = min(end - at, total - done)
                pieces.append((doc_id, done, length, raw[4 * at : 4 * (at + length)], total, self.sequence, at - begin))
                self.docs[doc][2] += length
                at += length
                doc += self.docs[doc][2] == total
            self.sequence += 1
        self.docs, self.ids, self.tokens = self.docs[doc:], [raw[4 * at :]], len(ids) - at
        return pieces


def pack_documents(
    docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", window: int = 2048, end_id: int = 1
) -> DataFrame:
    """Tokenise all texts and pack them into sequences of at most ``window`` tokens.

    ``tokenizer`` is the content of a byte-level tokenizer's JSON file. Every
    document ends with ``end_id``. Documents keep their order; each input
    partition is packed by itself. Sequences fall short of ``window`` by a few
    tokens of padding; only those at a partition's end are shorter, and their
    sizes are powers of two, which need none.

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (within the sequence). A
    null text counts as empty and gives ``end_id`` alone; rows that repeat an
    id are packed separately; other columns are ignored; an empty table gives
    an empty result.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value)
        packer = _Packer(window, sentence_end_ids(encoder.tokenizer), TaskContext.get().partitionId() << 33)
        kind = None

        def packed(last: bool) -> pa.RecordBatch:
            columns = list(zip(*packer.pack(last), strict=True)) or [()] * len(names)
            types = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for batch in batches:
            kind = batch.column(0).type
            for key, content in zip(batch.column(0).to_pylist(), utf8_rows(batch.column(1)), strict=True):
                packer.add(key, encoder.encode(content.decode()) + end)
                if packer.tokens >= window * WINDOWS_AT_ONCE:
                    yield packed(last=False)
        if packer.tokens:
            yield packed(last=True)

    schema = f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return rows.mapInArrow(pack, schema)
