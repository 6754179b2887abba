"""Scoring texts with a trie of word sequences in Elias-Fano coded levels.

The model knows every sequence of one to three words of its training texts.

* Frequent words have small numbers; the vocabulary is limited to WORDS of
  them, so every task can hold it. All other words share one number within
  sequences, and their own counts settle how likely each of them is.
* Only sequences of three are counted, as one long each. What a pair of words
  was followed by is summed up from them.
* The trie is cut into parts by its pairs. A part holds the pairs in rising order
  and, for each, the words seen after it. Elias-Fano coding splits a follower
  into its pair's place, which becomes the pointer from pair to followers, and
  its word, which is searched for among the followers of that pair alone.
* Probabilities are stored in two bytes each.

Texts are scored where the model lies: their sequences are dealt out by part, a
task opens one part, and only what it does not know goes on to the part of the
shorter sequence.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm.archives import _storage
from sieve.llm.store import keep
from sieve.session import scratch_dir, ship_package
from sieve.sources.tables import read_table

#: A word's number has BITS bits, so at most WORDS words have one of their own.
BITS = 16
WORDS = (1 << BITS) - 5
MASK = np.uint64((1 << BITS) - 1)
#: Numbers of a text's end, of the two places before its first word, and of all words without a number.
END, BEFORE, START, OTHER, FIRST_WORD = range(5)
END_HASH = xxhash.xxh3_64_intdigest(b"\n")  # no word holds a line feed
#: What each sequence gives up to words not seen after its first ones.
DISCOUNT = 0.75
#: Steps in which the logarithm of a probability is stored, per power of ten.
STEPS = 4096
#: Bytes of text that are worked on together.
CHUNK_BYTES = 4 << 20
#: Least and most words of training text per part of the model; between them, each shuffle partition has one part.
PART_WORDS = 1 << 20, 1 << 24
#: Sequences of a part that are gathered before equal ones are added up.
MERGE = 1 << 22

QUERY = "chunk long, place int, part int, length int, rows binary, keys binary, chunks binary, sums binary"


def tokens(text: bytes) -> np.ndarray:
    """64-bit hashes of a text's words, lower-cased in A-Z, and of its end."""
    words = text.lower().split()
    words.append(b"\n")
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def _signed(keys: np.ndarray) -> np.ndarray:
    """Longs in the order of the unsigned ``keys``."""
    return (keys ^ np.uint64(1 << 63)).view(np.int64)


def _unsigned(keys: np.ndarray) -> np.ndarray:
    return keys.view(np.uint64) ^ np.uint64(1 << 63)


def _pack(numbers: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on, which compresses well."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(packed, dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _pack_rising(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_rising(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack(packed, np.uint64), dtype=np.uint64)


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in pieces of about CHUNK_BYTES of text, none empty."""
    for batch in batches:
        if len(batch):
            piece = batch["text"].str.len().cumsum() // CHUNK_BYTES
            yield from (rows.reset_index(drop=True) for _, rows in batch.groupby(piece, sort=False))


def _runs(groups: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each run of equal ``groups``, as value and place."""
    edges = np.r_[0, np.flatnonzero(np.diff(groups)) + 1, len(groups)]
    return ((int(groups[a]), slice(a, b)) for a, b in zip(edges, edges[1:], strict=False) if a < b)


class EliasFano:
    """A strictly rising sequence of unsigned 64-bit keys.

    The lower bits are stored as they are. The upper bits name a bucket; a row of
    bits has a one for each key and a zero after each bucket.
    """

    @staticmethod
    def parts(keys: np.ndarray, low: int | None = None) -> dict[str, np.ndarray]:
        """The arrays that make up the code of ``keys`` with ``low`` lower bits."""
        n = len(keys)
        if low is None:
            low = max(0, (int(keys[-1] - keys[0]) // n).bit_length() - 1)
        first = keys[0] >> np.uint64(low) << np.uint64(low)
        upper = ((keys - first) >> np.uint64(low)).astype(np.int64)
        bits = np.zeros(n + int(upper[-1]) + 1, dtype=np.uint8)
        bits[upper + np.arange(n)] = 1
        rest = (keys - first) & np.uint64((1 << low) - 1)
        return {
            "head": np.array([first, low], dtype=np.uint64),
            "upper": np.packbits(bits, bitorder="little"),
            "lower": rest.astype(np.min_scalar_type((1 << low) - 1)),
        }

    def __init__(self, parts: dict[str, np.ndarray]):
        self.first, self.low = parts["head"]
        self.lower = parts["lower"]
        ends = np.flatnonzero(np.unpackbits(parts["upper"], bitorder="little") == 0)
        self.pointers = np.r_[0, ends - np.arange(len(ends))]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        found = np.full(len(keys), -1)
        which = np.flatnonzero(keys >= self.first)
        bucket = (keys[which] - self.first) >> self.low
        inside = bucket < len(self.pointers) - 1
        which, bucket = which[inside], bucket[inside].astype(np.int64)
        rest = ((keys[which] - self.first) & ((np.uint64(1) << self.low) - np.uint64(1))).astype(self.lower.dtype)
        at, last = self.pointers[bucket], self.pointers[bucket + 1]
        stop = last.copy()
        # The followers of a frequent pair crowd one bucket, so it is halved.
        active = np.flatnonzero(at < stop)
        while len(active):
            middle = (at[active] + stop[active]) // 2
            less = self.lower[middle] < rest[active]
            at[active[less]] = middle[less] + 1
            stop[active[~less]] = middle[~less]
            active = active[at[active] < stop[active]]
        inside = np.flatnonzero(at < last)
        same = inside[self.lower[at[inside]] == rest[inside]]
        found[which[same]] = at[same]
        return found


class Vocabulary:
    """The numbered words, what is known of each, and which part of the model a pair belongs to."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, ends: int, total: int, distinct: int, once: int, parts: int):
        often = np.lexsort((hashes, -counts))
        order = np.argsort(hashes[often])
        self.hashes, self.numbers = hashes[often][order], order + FIRST_WORD
        # Every training text has one end and one place before its first word.
        self.counts = np.r_[ends, ends, ends, total - ends - counts.sum(), counts[often]].astype(np.int64)
        self.unseen = max(once, 1) / max(total + 1, 2)
        self.seen = (1 - self.unseen) / max(total, 1)
        self.size = total + distinct + 1
        chance = self.counts * self.seen
        chance[OTHER] += self.unseen
        self.chance = np.log10(np.where(chance > 0, chance, self.unseen))
        self.base = np.log10((self.counts + 1) / self.size)
        self.base[OTHER] = -np.log10(self.size)
        self.left = np.zeros(len(self.counts))
        self.parts = parts
        self.share = (self.counts + 1) / (self.counts + 1).sum()
        self.start = np.cumsum(self.share) - self.share

    def number(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), OTHER)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.numbers[at], OTHER)

    def part(self, pairs: np.ndarray) -> np.ndarray:
        """The part of each pair. Were words independent, all parts would have equally many places."""
        first, second = pairs >> np.uint64(BITS), pairs & MASK
        spot = self.start[first] + self.share[first] * self.start[second]
        return np.minimum((spot * self.parts).astype(np.int64), self.parts - 1)

    def rare_part(self, hashes: np.ndarray) -> np.ndarray:
        """The part that counts a word without a number."""
        return ((hashes >> np.uint64(32)) * np.uint64(self.parts) >> np.uint64(32)).astype(np.int64)

    def sequences(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(row, hash, number, key) of every word and end; the key joins it to the two words before."""
        found = [tokens(text) for text in texts]
        sizes = np.array([len(t) for t in found])
        starts = np.cumsum(sizes) - sizes
        hashes = np.concatenate(found)
        last = self.number(hashes).astype(np.uint64)
        last[starts + sizes - 1] = END
        middle = np.roll(last, 1)
        middle[starts] = START
        first = np.roll(middle, 1)
        first[starts] = BEFORE
        key = (first << np.uint64(BITS) | middle) << np.uint64(BITS) | last
        return np.repeat(np.arange(len(found)), sizes), hashes, last, key


def _save(path: str, arrays: dict[str, np.ndarray]) -> None:
    for name, array in arrays.items():
        storage, root = _storage(f"{path}-{name}.npy")
        storage.create_dir(os.path.dirname(root), recursive=True)
        with storage.open_output_stream(root) as out:
            np.save(out, array)


def _load(path: str, name: str) -> np.ndarray:
    from pyarrow import fs

    storage, root = _storage(f"{path}-{name}.npy")
    if isinstance(storage, fs.LocalFileSystem):
        return np.load(root, mmap_mode="r")
    with storage.open_input_file(root) as file:
        return np.load(file)


def _code(chance: np.ndarray) -> np.ndarray:
    return np.minimum(np.rint(-np.log10(chance) * STEPS), 65535).astype(np.uint16)


def write_part(path: str, keys: np.ndarray, n: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Write the pairs and followers of rising ``keys``, seen ``n`` times each; return the pairs.

    ``counts`` tells how often each numbered word occurs.
    """
    pairs, first, own = np.unique(keys >> np.uint64(BITS), return_index=True, return_inverse=True)
    places, followers = np.add.reduceat(n, first), np.diff(np.r_[first, len(keys)])
    under = own.astype(np.uint64) << np.uint64(BITS) | keys & MASK
    _save(f"{path}-pairs", EliasFano.parts(pairs))
    _save(f"{path}-followers", EliasFano.parts(under, BITS))
    values = {
        "third": _code((n - DISCOUNT) / places[own]),
        "second": _code((places - DISCOUNT) / counts[pairs >> np.uint64(BITS)]),
        "left": _code(DISCOUNT * followers / places),
    }
    _save(path, values)
    return pairs


class Part:
    """One part of the trie, opened in place."""

    def __init__(self, path: str):
        self.pairs, self.followers = _sequence(f"{path}-pairs"), _sequence(f"{path}-followers")
        self.third, self.second, self.left = (_load(path, name) for name in ("third", "second", "left"))

    def after_two(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which sequences are known, and the logarithm of their chance or of what their pair leaves to others."""
        pair = self.pairs.find(keys >> np.uint64(BITS))
        at = np.full(len(keys), -1)
        known = np.flatnonzero(pair >= 0)
        at[known] = self.followers.find(pair[known].astype(np.uint64) << np.uint64(BITS) | keys[known] & MASK)
        value = np.zeros(len(keys))
        value[known] = self.left[pair[known]]
        value[at >= 0] = self.third[at[at >= 0]]
        return at >= 0, value / -STEPS

    def after_one(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which pairs are known, and the logarithm of their chance."""
        at = self.pairs.find(pairs)
        return at >= 0, np.where(at >= 0, self.second[at], 0) / -STEPS


def _sequence(path: str) -> EliasFano:
    return EliasFano({name: _load(path, name) for name in ("head", "upper", "lower")})


@lru_cache(maxsize=2)
def _part(path: str) -> Part:
    return Part(path)


@lru_cache(maxsize=2)
def _rare_words(path: str) -> tuple[EliasFano, np.ndarray]:
    return _sequence(path), _load(path, "n")


def count_words(docs: DataFrame) -> DataFrame:
    """(key, n): how often each word, and the end of a text, occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _chunks(batches):
            keys, n = np.unique(np.concatenate([tokens(text) for text in batch["text"]]), return_counts=True)
            yield pd.DataFrame({"key": _signed(keys), "n": n})

    return docs.select("text").mapInPandas(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def number_words(words: DataFrame, parts: int | None = None, limit: int = WORDS) -> tuple[Vocabulary, DataFrame]:
    """The vocabulary of at most ``limit`` frequent words, and the counts of all others.

    Words are taken by powers of two of their count, so those as frequent as each other stay together.
    """
    end = F.col("key") == int(_signed(np.array([END_HASH], dtype=np.uint64))[0])
    one = words.groupBy(end.alias("end"), F.length(F.bin("n")).alias("power"))
    sizes = one.agg(F.count("*").alias("words"), F.sum("n").alias("n"), F.count_if(F.col("n") == 1).alias("once")).toPandas()
    held = sizes[~sizes["end"]].sort_values("power", ascending=False)
    fits = held["power"][held["words"].cumsum() <= limit]
    least = 1 << int(fits.min() - 1) if len(fits) else 1 << 62
    frequent = words.where(~end & (F.col("n") >= least)).toPandas()
    total = int(sizes["n"].sum())
    least_words, most_words = PART_WORDS
    partitions = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = parts or min(max(partitions, total // most_words), total // least_words + 1)
    vocabulary = Vocabulary(
        _unsigned(frequent["key"].to_numpy(np.int64)),
        frequent["n"].to_numpy(np.int64),
        int(sizes["n"][sizes["end"]].sum()),
        total,
        int(sizes["words"].sum()),
        int(sizes["once"].sum()),
        parts,
    )
    return vocabulary, words.where(~end & (F.col("n") < least))


def build_trie(docs: DataFrame, shared, folder: str) -> DataFrame:
    """Write the trie of all texts; return (part, path, n) of its parts and (word, followers) within each.

    ``shared`` is the broadcast vocabulary. A task adds up the sequences of one
    part as they come, so it holds different ones only.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = shared.value
        for batch in _chunks(batches):
            row, _, last, keys = vocabulary.sequences(batch["text"])
            # The end follows itself once, so the last pair of a text is counted like all others.
            after_end = (keys[last == END] & MASK << np.uint64(BITS) | np.uint64(END)) << np.uint64(BITS) | np.uint64(END)
            keys, n = np.unique(np.r_[keys, after_end], return_counts=True)
            n = n.astype(np.uint32)
            runs = _runs(vocabulary.part(keys >> np.uint64(BITS)))
            blocks = [(p, _pack_rising(keys[at]), _pack(n[at])) for p, at in runs]
            yield pd.DataFrame(blocks, columns=["part", "keys", "n"])

    def merge(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, n = (np.concatenate(arrays) for arrays in zip(*found, strict=True))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        return keys[first], np.add.reduceat(n[order], first)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, waiting, part = [], 0, None
        for batch in batches:
            for block in batch.itertuples():
                part = block.part
                found.append((_unpack_rising(block.keys), _unpack(block.n, np.uint32).astype(np.int64)))
                waiting += len(found[-1][0])
                if waiting > max(MERGE, len(found[0][0])):
                    found, waiting = [merge(found)], 0
        if found:
            keys, n = merge(found)
            path = f"{folder}/{part:06d}-{TaskContext.get().taskAttemptId()}"
            word, followers = np.unique(write_part(path, keys, n, shared.value.counts) >> np.uint64(BITS), return_counts=True)
            yield pd.DataFrame({"part": [part], "path": [path], "n": [n.sum()], "word": [None], "followers": [None]})
            yield pd.DataFrame({"part": part, "path": None, "n": None, "word": word.astype(np.int64), "followers": followers})

    return (
        docs.select("text")
        .mapInPandas(count, "part int, keys binary, n binary")
        .repartitionById(shared.value.parts, "part")
        .mapInPandas(write, "part int, path string, n long, word long, followers long")
    )


def write_rare(rare: DataFrame, shared, folder: str) -> DataFrame:
    """Write how often each word without a number occurs; return (part, path) of each part."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(part=shared.value.rare_part(_unsigned(batch["key"].to_numpy(np.int64))))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [batch for batch in batches if len(batch)]
        if found:
            rows = pd.concat(found).sort_values("key")
            path = f"{folder}/rare-{rows['part'].iloc[0]:06d}-{TaskContext.get().taskAttemptId()}"
            _save(path, EliasFano.parts(_unsigned(rows["key"].to_numpy(np.int64))) | {"n": rows["n"].to_numpy(np.int64)})
            yield pd.DataFrame({"part": [rows["part"].iloc[0]], "path": [path]})

    placed = rare.select("key", "n").mapInPandas(place, "key long, n long, part int")
    return placed.repartitionById(shared.value.parts, "part").mapInPandas(write, "part int, path string")


class Scorer:
    """Deals texts out to the parts of the model and answers for each part."""

    def __init__(self, shared, parts: dict[int, tuple[str, int]], rare: dict[int, str]):
        self.shared, self.rare = shared, rare
        self.paths = {part: path for part, (path, _) in parts.items()}
        every = sum(n for _, n in parts.values())
        # A part with many places, such as that of a very frequent pair, is shared by several tasks.
        count = shared.value.parts
        self.shares = np.array([max(1, -(-parts[p][1] * count // every)) if p in parts else 1 for p in range(count)])
        self.first = np.cumsum(self.shares) - self.shares
        self.places = int(self.shares.sum())

    def _blocks(self, turn: int, length: int, row: np.ndarray, keys: np.ndarray, chunks: dict[int, int]) -> list[tuple]:
        """The keys by part: words' hashes, pairs, or sequences of three.

        ``chunks`` has the number of texts of each chunk; ``row`` counts through all of them.
        """
        order = np.argsort(keys)
        row, keys = row[order].astype(np.uint32), keys[order]
        vocabulary = self.shared.value
        part = vocabulary.rare_part(keys) if length == 1 else vocabulary.part(keys >> np.uint64(BITS * (length - 2)))
        sizes = np.array(list(chunks.items()), dtype=np.int64).tobytes()
        return [
            (None, int(self.first[p] + turn % self.shares[p]), p, length, _pack(row[at]), _pack_rising(keys[at]), sizes, None)
            for p, at in _runs(part)
        ]

    def deal(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each chunk's ids with what the vocabulary tells, and its sequences by part."""
        vocabulary, columns = self.shared.value, [c.split()[0] for c in QUERY.split(", ")]
        unseen = np.log10(vocabulary.unseen) - vocabulary.chance[OTHER]
        for number, batch in enumerate(_chunks(batches)):
            task = TaskContext.get().partitionId()
            chunk, turn, size = (task << 32) + number, task + number, len(batch)
            row, hashes, last, keys = vocabulary.sequences(batch["text"])
            other = last == OTHER
            known = ~other & (vocabulary.counts[last] > 0)
            weights = (None, known, vocabulary.base[last], other * unseen)
            sums = np.concatenate([np.bincount(row, w, size).astype(np.float64) for w in weights])
            blocks = self._blocks(turn, 3, row, keys, {chunk: size})
            if self.rare:
                blocks += self._blocks(turn, 1, row[other], hashes[other], {chunk: size})
            home = pd.DataFrame([(chunk, turn % self.places, 0, 0, None, None, None, sums.tobytes())], columns=columns)
            home["ids"] = [batch["doc_id"].tolist()]
            yield home
            yield pd.DataFrame(blocks, columns=columns).assign(ids=None)

    def answer(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Sums per text of each chunk, and blocks of shorter sequences where longer ones are unknown."""
        task = TaskContext.get().partitionId()
        for batch in batches:
            done = batch["length"] == 0
            yield batch[done]
            blocks = batch[~done]
            if blocks.empty:
                continue
            owners = [np.frombuffer(b, dtype=np.int64).reshape(-1, 2) for b in blocks["chunks"]]
            chunks = dict(np.unique(np.concatenate(owners), axis=0).tolist())
            ends = np.cumsum(list(chunks.values()))
            start = {chunk: end - chunks[chunk] for chunk, end in zip(chunks, ends.tolist(), strict=True)}
            sums = np.zeros((3, ends[-1]))
            missed = []
            for block, own in zip(blocks.itertuples(), owners, strict=True):
                # From places among the block's texts to places among those of the whole batch.
                row, every = _unpack(block.rows, np.uint32).astype(np.int64), _unpack_rising(block.keys)
                own_ends = np.cumsum(own[:, 1])
                moved = np.array([start[chunk] for chunk in own[:, 0].tolist()]) - own_ends + own[:, 1]
                text = row + moved[np.searchsorted(own_ends, row, side="right")]
                new = np.r_[True, every[1:] != every[:-1]]
                keys, back = every[new], np.cumsum(new) - 1
                known, values = self._look_up(block.length, block.part, keys)
                for total, value in zip(sums[-len(values) :], values, strict=True):
                    np.add.at(total, text, value[back])
                if block.length == 3:
                    lost = ~known[back]
                    missed.append((text[lost], every[lost] & np.uint64((1 << 2 * BITS) - 1)))
            rows = [
                (chunk, (task + number) % self.places, 0, 0, None, None, None, sums[:, start[chunk] : end].astype(np.float32).tobytes())
                for number, (chunk, end) in enumerate(zip(chunks, ends.tolist(), strict=True))
            ]
            if missed:
                rows += self._blocks(task, 2, *(np.concatenate(found) for found in zip(*missed, strict=True)), chunks)
            yield pd.DataFrame(rows, columns=[c for c in batch.columns if c != "ids"]).assign(ids=None)

    def _look_up(self, length: int, part: int, keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Which keys the part has, and what each key adds to the last sums of a text."""
        if length == 1:
            return keys, self._rare(part, keys)
        trie = _part(self.paths[part]) if part in self.paths else None
        if length == 3:
            known, value = trie.after_two(keys) if trie else _nothing(keys)
            return known, [value]
        known, value = trie.after_one(keys) if trie else _nothing(keys)
        vocabulary = self.shared.value
        return known, [np.where(known, value, vocabulary.left[keys >> np.uint64(BITS)] + vocabulary.chance[keys & MASK])]

    def _rare(self, part: int, keys: np.ndarray) -> list[np.ndarray]:
        """What to add for words without a number that training texts have: known words, base score and score."""
        if part not in self.rare:
            return [np.zeros(len(keys))] * 3
        words, counts = _rare_words(self.rare[part])
        at = words.find(keys)
        n = np.where(at >= 0, counts[at], 0)
        score = np.log10(np.maximum(n, 1) * self.shared.value.seen / self.shared.value.unseen)
        return [n > 0, np.log10(n + 1), np.where(n > 0, score, 0)]


def _nothing(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.zeros(len(keys), dtype=bool), np.zeros(len(keys))


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """The sums of one chunk's texts from all parts."""
    home = rows[rows["ids"].notna()].iloc[0]
    size = len(home["ids"])
    sums = np.frombuffer(home["sums"], dtype=np.float64).reshape(4, size).copy()
    for found in rows["sums"][rows["ids"].isna()]:
        found = np.frombuffer(found, dtype=np.float32).reshape(-1, size)
        sums[1:] += found
    whole = np.rint(sums[:2]).astype(np.int64)
    return pd.DataFrame(
        {"doc_id": home["ids"], "n_tokens": whole[0], "n_known": whole[1], "base_score": sums[2], "score": sums[3]}
    )


def score_texts(docs: DataFrame, training: Column, text: str = "text", doc_id: str = "doc_id", limit: int = WORDS) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every text.

    The model learns from the rows where ``training`` holds. ``base_score`` is
    the log10 probability under single words with one added to each count.
    ``score`` is that of the whole model: a word has its discounted share after
    the two words before it; if it was never seen there, what these leave to
    others times its chance after one word, and so on. Chances after a sequence
    add up to one at most. All words never seen count as one, with the share that
    words seen once have. ``limit`` words at most have numbers of their own.

    A null text is empty and has its end as its only token; without training
    rows the model knows no word. Rows that repeat an id each have their result.
    ``docs`` must come in the same order when a lost task is run again, as rows
    read from files do.
    """
    spark = docs.sparkSession
    ship_package(spark)
    body = F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text")
    learnt = docs.where(training).select(body)
    vocabulary, rare = number_words(keep(count_words(learnt), "word-counts"), limit=limit)
    folder = scratch_dir(spark, "model")
    counts = spark.sparkContext.broadcast(vocabulary)
    made = keep(build_trie(learnt, counts, folder), "model-parts")
    parts = {r.part: (r.path, r.n) for r in made.where("path IS NOT NULL").collect()}
    # One row per numbered word at most.
    followed = made.where("word IS NOT NULL").groupBy("word").agg(F.sum("followers").alias("n")).toPandas()
    word = followed["word"].to_numpy(np.int64)
    vocabulary.left[word] = np.log10(DISCOUNT * followed["n"].to_numpy(np.int64) / vocabulary.counts[word])
    rare_parts = {r.part: r.path for r in keep(write_rare(rare, counts, folder), "rare-words").collect()}
    scorer = Scorer(spark.sparkContext.broadcast(vocabulary), parts, rare_parts)

    kind = docs.select(F.col(doc_id)).schema[0].dataType.simpleString()
    query = f"{QUERY}, ids array<{kind}>"
    dealt = docs.select(F.col(doc_id).alias("doc_id"), body).mapInPandas(scorer.deal, query)
    for _ in ("three words", "two words"):
        dealt = dealt.repartitionById(scorer.places, "place").mapInPandas(scorer.answer, query)
    result = f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double"
    scores = dealt.select("chunk", "sums", "ids").groupBy("chunk").applyInPandas(_add_up, result)
    train_tokens = F.lit(int(vocabulary.counts[[END, *range(OTHER, len(vocabulary.counts))]].sum())).cast("long")
    return scores.select("doc_id", "n_tokens", "n_known", train_tokens.alias("train_tokens"), "base_score", "score")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learnt from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scores.withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
