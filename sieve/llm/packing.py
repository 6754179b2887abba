"""Packing tokenized documents into training sequences, in their order.

The documents of a partition form one stream of tokens. Dynamic programming
chooses where to cut it so that padding plus penalties for cuts inside a
document are least. Cuts may fall at the end of a document or of a sentence.
The best start of a window that ends at a cut is the smallest value among the
cuts at most one sequence back, which a monotone queue gives in constant time.
"""

from __future__ import annotations

import os
import unicodedata
from array import array
from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm.store import keep
from sieve.session import ship_package
from sieve.sources.tables import read_table

LENGTH = 4096
END_ID = 2
#: What a cut costs, in tokens of padding: after a sentence, within one.
SENTENCE_COST, BROKEN_COST = 8, 64
#: Tokens over which cuts are chosen together.
CHUNK_TOKENS = 1 << 19
#: Words whose ids a worker remembers.
KNOWN_WORDS = 500_000

#: Marks that end a sentence, and marks that the tokenizer splits from a word.
SENTENCE_ENDS = [".", "!", "?", '."', '.)']
MARKS = ".,;:!?"

#: Byte-level vocabularies write a byte that has no visible Latin-1 sign as the
#: next free character from 256 on.
HIDDEN_BYTES = [*range(33), *range(127, 161), 173]
BYTE_SIGNS = {byte: 256 + i for i, byte in enumerate(HIDDEN_BYTES)}


@lru_cache(maxsize=2)
def word_encoder(path: str) -> Callable[[bytes], tuple[bytes, np.ndarray]]:
    """A function from UTF-8 text to (ids, sentence ends).

    For tokenizers that lower the case, drop white space and split letters
    from punctuation: the ids of a text are those of its words, and most words
    come up again. They are remembered for all tasks of a worker. Ids are
    little-endian 32-bit; sentence ends are counted in tokens.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    model = tokenizer.model
    known: dict[bytes, bytes] = {}
    stops = np.array([tokenizer.encode(mark, add_special_tokens=False).ids[-1] for mark in SENTENCE_ENDS])

    def ids_of(part: str) -> bytes:
        stem = part[:-1] if part[-1] in MARKS else part
        if stem.isalpha() and stem == unicodedata.normalize("NFC", stem).lower():
            # Letters in their final form go straight to the merges.
            if stem != part:
                return learn(stem.encode()) + learn(part[-1].encode())
            ids = [t.id for t in model.tokenize(part.encode().decode("latin-1").translate(BYTE_SIGNS))]
        else:
            ids = tokenizer.encode(part, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def learn(part: bytes) -> bytes:
        if part not in known:
            known[part] = ids_of(part.decode("utf-8", "replace"))
        return known[part]

    def encode(text: bytes) -> tuple[bytes, np.ndarray]:
        # Special tokens are matched as written, so their case stays.
        words = (text if b"<|" in text else text.lower()).split()
        new = set(words).difference(known)
        if new:
            if len(known) > KNOWN_WORDS:
                for word in list(known)[KNOWN_WORDS // 2 :]:  # frequent words came first
                    del known[word]
                new = set(words)
            for word in new:
                learn(word)
        ids = b"".join(map(known.__getitem__, words))
        return ids, np.flatnonzero(np.isin(np.frombuffer(ids, dtype="<u4"), stops)) + 1

    return encode


def choose_cuts(places: np.ndarray, costs: np.ndarray, length: int = LENGTH) -> list[int]:
    """Indexes of the cheapest cuts of a stream, the last place included.

    ``places`` rise by at most ``length`` from 0 (not in the list) to the end
    of the stream. A window from place p to q costs ``length - (q - p)`` for
    padding, and ``costs`` of its end.
    """
    places, costs = places.tolist(), costs.tolist()
    came = [0] * len(places)
    queue = deque([(0, 0, -1)])  # (least cost + place, place, index)
    for i, (place, cost) in enumerate(zip(places, costs, strict=True)):
        while place - queue[0][1] > length:
            queue.popleft()
        best, _, before = queue[0]
        came[i] = before
        worth = best + length + cost  # total cost up to here, plus the place
        while queue and queue[-1][0] >= worth:
            queue.pop()
        queue.append((worth, place, i))
    cuts, at = [], len(places) - 1
    while at >= 0:
        cuts.append(at)
        at = came[at]
    return cuts[::-1]


def _places(documents: list[tuple], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the stream of ``documents`` may be cut, and what each cut costs."""
    places, costs, base = [], [], 0
    for _, ids, sentences, used in documents:
        total = len(ids) // 4
        inner = sentences[(sentences > used) & (sentences < total)]
        stops = np.concatenate(([used], inner, [total]))
        gaps = np.flatnonzero(np.diff(stops) > length // 8)
        broken = [np.arange(stops[g] + length // 8, stops[g + 1], length // 8) for g in gaps]
        broken = np.concatenate(broken) if broken else stops[:0]
        own = np.concatenate((inner, broken, [total]))
        cost = np.repeat([SENTENCE_COST, BROKEN_COST, 0], [len(inner), len(broken), 1])
        order = np.argsort(own, kind="stable")
        places.append(own[order] - used + base)
        costs.append(cost[order])
        base += total - used
    return np.concatenate(places), np.concatenate(costs)


def _powers(size: int) -> list[int]:
    """``size`` as falling powers of two."""
    return [1 << bit for bit in range(size.bit_length() - 1, -1, -1) if size >> bit & 1]


def pack_stream(
    documents: Iterator[tuple[object, bytes, np.ndarray]], length: int = LENGTH, first_id: int = 0
) -> Iterator[tuple]:
    """Pieces (doc_id, start, length, ids, doc_tokens, sequence_id, offset) of a stream.

    ``length`` is a power of two. What is left over at the end of the stream
    becomes sequences whose lengths are powers of two, which need no padding.
    """
    waiting: list[tuple] = []
    size, number = 0, first_id

    def emit(sizes: list[int]) -> Iterator[tuple]:
        nonlocal number, size
        at = 0
        for whole in sizes:
            offset = 0
            while offset < whole:
                doc_id, ids, sentences, used = waiting[at]
                total = len(ids) // 4
                n = min(whole - offset, total - used)
                yield doc_id, used, n, ids[4 * used : 4 * (used + n)], total, number, offset
                offset += n
                waiting[at] = (doc_id, ids, sentences, used + n)
                at += used + n == total
            number += 1
            size -= whole
        del waiting[:at]

    def windows() -> list[int]:
        places, costs = _places(waiting, length)
        return np.diff(places[choose_cuts(places, costs, length)], prepend=0).tolist()

    for doc_id, ids, sentences in documents:
        waiting.append((doc_id, ids, sentences, 0))
        size += len(ids) // 4
        if size >= CHUNK_TOKENS:
            yield from emit(windows()[:-1])  # the last window goes on with what follows
    if waiting:
        sizes = windows()
        yield from emit(sizes[:-1] + _powers(sizes[-1]))


PIECES = (
    "doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


def pack(
    docs: DataFrame,
    tokenizer: str,
    text: str = "text",
    doc_id: str = "doc_id",
    length: int = LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """``docs`` as pieces of sequences of at most ``length`` tokens.

    ``tokenizer`` is the path of a word-wise tokenizer file that every worker
    can read. Each document is its ids followed by ``end_id``, so a null or
    empty text is that id alone. Every id lies in exactly one piece; a piece
    carries its ids as little-endian unsigned 32-bit numbers. Documents keep
    the order they have in their partition, rows that repeat are packed again,
    and an empty table gives no piece. Only the id and the text are read.
    """
    ship_package(docs.sparkSession)
    end = np.array([end_id], dtype="<u4").tobytes()
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = word_encoder(tokenizer)

        def documents() -> Iterator[tuple]:
            for batch in batches:
                for key, body in zip(batch["doc_id"].tolist(), batch["text"], strict=True):
                    ids, sentences = encode(body)
                    yield key, ids + end, sentences

        rows = []
        for piece in pack_stream(documents(), length, TaskContext.get().partitionId() << 32):
            rows.append(piece)
            if len(rows) == 2000:
                yield pd.DataFrame(rows, columns=names)
                rows = []
        yield pd.DataFrame(rows, columns=names)

    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    slim = docs.select(F.col(doc_id).alias("doc_id"), body.alias("text"))
    return slim.mapInPandas(run, PIECES.format(id_type=slim.schema["doc_id"].dataType.simpleString()))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pieces with a checksum of their ids, by the tokenizer in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(docs, path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 4096 tokens."""
    return keep(pack_documents(read_table(spark, folder, "documents")), "packing")
