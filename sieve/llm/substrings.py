"""Removing passages that an earlier document already has, byte by byte.

Sorting every suffix of a corpus is not needed to find long repeats. As in
induced sorting, a sample of places is brought into order and decides for all
others: each window of LENGTH bytes is filed under the smallest hash of its
SEED-byte strings, so equal windows are filed alike, and neighbouring windows
under the same seed form a run.

* Runs travel as arrays, one row for each bucket of seeds and chunk of texts.
  Buckets grow in number with the corpus, not in size. Within a chunk, copies
  of a run are settled at once, so that a passage found everywhere does not
  fill one bucket.
* Equal runs are settled as a whole: the smallest document keeps the bytes.
* Where a seed has runs that differ, as at the edges of repeats, one copy of
  each run is sent with its text and cut into parts of up to PART windows. The
  CORE bytes that all windows of a part have in common are compared first, and
  single windows only where those are found in two documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm.store import keep
from sieve.session import ship_package
from sieve.sources.tables import read_table

LENGTH, SEED, PART = 50, 16, 7
CORE = LENGTH - PART + 1
#: Bytes of text read at once, joined for hashing, and filed in one bucket, about.
CHUNK, JOINED, BUCKET = 1 << 23, 1 << 16, 1 << 23
FACTORS = np.random.default_rng(50).integers(1, 2**63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * FACTORS[7]
    return x ^ (x >> np.uint64(29))


def _pieces(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each place of a text: its two bytes, the hash of its eight, and the hash of its SEED bytes."""
    two = np.frombuffer(text, dtype=np.uint8).astype(np.uint64)
    two = two[:-1] | two[1:] << np.uint64(8)
    four = two[:-2] | two[2:] << np.uint64(16)
    eight = _mixed(four[:-4] | four[4:] << np.uint64(32))
    return two, eight, _mixed(eight[:-8] * FACTORS[0] + eight[8:] * FACTORS[1])


def _windows(two: np.ndarray, eight: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The hashes of the LENGTH bytes from each place of ``at``."""
    windows = two[at + 48] * FACTORS[6]
    for i in range(6):
        windows = windows + eight[at + 8 * i] * FACTORS[i]
    return _mixed(windows)


def runs(text: bytes, ends: Sequence[int] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(seed, run, begin, end) of a text: windows begin..end-1 are filed under the seed.

    ``run`` is a hash of all bytes of the run's windows. Runs are shorter than
    a window, so their first and last window hold all of them. ``ends`` tells
    where each text ends if ``text`` is several, joined; no window is in two.
    """
    if len(text) < LENGTH:
        return (np.array([], np.uint64),) * 2 + (np.array([], np.int64),) * 2
    two, eight, seeds = _pieces(text)
    least = seeds
    for step in (1, 2, 4, 8, 16, LENGTH - SEED + 1 - 32):
        least = np.minimum(least[:-step], least[step:])
    ends = np.array(ends if len(ends) else [len(text)])
    starts = np.r_[0, ends[:-1]]
    after = np.maximum(ends - LENGTH + 1, starts)  # the first place of each text where no window begins
    new = np.r_[True, least[1:] != least[:-1]]
    new[starts[starts < len(new)]] = new[after[after < len(new)]] = True
    first = np.flatnonzero(new)
    size = np.diff(np.r_[first, len(least)])
    pieces = -(-size // LENGTH)  # long runs are cut every LENGTH windows
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = np.repeat(first, pieces) + nth * LENGTH
    end = np.r_[begin[1:], len(least)]
    whole = begin < after[np.searchsorted(starts, begin, "right") - 1]
    begin, end = begin[whole], end[whole]
    sides = _windows(two, eight, begin) * FACTORS[2] + _windows(two, eight, end - 1) * FACTORS[3]
    return least[begin], _mixed(sides + (end - begin).astype(np.uint64)), begin, end


def _ranges(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """begin, begin + 1, ... of each range, one range after another."""
    return np.arange(size.sum()) + np.repeat(begin - (np.cumsum(size) - size), size)


def parts(text: bytes, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(core, begin, end) of the windows in ``spans``: windows begin..end-1 all hold the core's bytes.

    Parts are cut by how far a window begins before its smallest seed, so equal
    windows are in parts with equal cores, whatever surrounds them.
    """
    _, eight, seeds = _pieces(text)
    at = _ranges(spans[:, 0], spans[:, 1] - spans[:, 0])
    # All windows of a span have the same smallest seed: find it from the last one, then where it comes earlier.
    last = spans[:, 1].astype(np.int64) - 1
    place = last + seeds[last[:, None] + np.arange(LENGTH - SEED + 1)].argmin(axis=1)
    span = np.repeat(np.arange(len(spans)), spans[:, 1] - spans[:, 0])
    found = np.where(seeds[at] == seeds[place][span], at, place[span]) + span * len(text)
    ahead = np.minimum.accumulate(found[::-1])[::-1] - span * len(text) - at
    part = ahead // PART
    start = at + ahead - part * PART
    first = np.flatnonzero(np.r_[True, (np.diff(start) != 0) | (np.diff(part) != 0) | (np.diff(at) != 1)])
    start, core = start[first], part[first].astype(np.uint64)
    for i, offset in enumerate((*range(0, CORE - 8, 8), CORE - 8)):
        core = core + eight[start + offset] * FACTORS[i]
    return _mixed(core), at[first], at[np.r_[first[1:], len(at)] - 1] + 1


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches``, about CHUNK bytes of text at a time."""
    for batch in batches:
        yield from (rows for _, rows in batch.groupby(batch["text"].str.len().cumsum().to_numpy() // CHUNK))


def _filed(bucket: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
    """One row for each bucket, with arrays of what belongs there."""
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    cut = {name: np.split(values[order], first[1:])[: len(found)] for name, values in columns.items()}
    return pd.DataFrame({"bucket": found, **cut})


def _extremes(key: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the smallest and the largest rank that its key has anywhere."""
    if not len(key):
        return rank, rank
    order = np.argsort(key)
    first = np.flatnonzero(np.r_[True, np.diff(key[order]) != 0])
    size, low, high = np.diff(np.r_[first, len(key)]), np.empty_like(rank), np.empty_like(rank)
    low[order] = np.repeat(np.minimum.reduceat(rank[order], first), size)
    high[order] = np.repeat(np.maximum.reduceat(rank[order], first), size)
    return low, high


def _ranks(ids: np.ndarray) -> np.ndarray:
    return pd.factorize(ids, sort=True)[0]


def _runs_of(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """(seed, run, begin, size, text number) of all runs, hashing about JOINED bytes at a time."""
    ends = np.cumsum([len(text) for text in texts])
    found = []
    for numbers in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends // JOINED)) + 1):
        before = ends[numbers[0]] - len(texts[numbers[0]])
        seed, run, begin, end = runs(b"".join(texts[i] for i in numbers), ends[numbers] - before)
        number = numbers[np.searchsorted(ends[numbers] - before, begin, "right")]
        start = ends[number] - before - np.array([len(texts[i]) for i in numbers])[number - numbers[0]]
        found.append((seed, run, begin - start, end - begin, number))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _file_runs(buckets: int):
    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _chunks(batches):
            seed, run, begin, size, number = _runs_of(rows["text"].tolist())
            ids = rows["doc_id"].to_numpy()
            rank = _ranks(ids)[number]
            settled = rank > _extremes(run, rank)[0]
            places = {"ids": ids[number], "begins": begin.astype(np.int32), "sizes": size.astype(np.int8)}
            hashes = {"seeds": (seed >> np.uint64(32)).astype(np.uint32).view(np.int32), "runs": run.view(np.int64)}
            bucket = (seed % np.uint64(buckets)).astype(np.int32)
            new = _filed(bucket[~settled], **{name: values[~settled] for name, values in (places | hashes).items()})
            # What is settled may go anywhere, so it is spread evenly.
            spread = (np.arange(settled.sum()) * buckets // max(1, settled.sum())).astype(np.int32)
            old = _filed(spread, **{name: values[settled] for name, values in places.items()})
            yield from (filed for filed in (new, old.assign(seeds=None, runs=None)) if len(filed))

    return file


def _spans(ids: np.ndarray, begin: np.ndarray, size: np.ndarray, bucket: int | None) -> pd.DataFrame:
    """Rows of (doc_id, span, bucket); a span is begin * 64 + size."""
    bucket = pd.array([bucket], dtype="Int32").repeat(len(ids))
    return pd.DataFrame({"doc_id": ids, "span": begin.astype(np.int64) * 64 + size, "bucket": bucket})


def _settle_runs(rows: pd.DataFrame) -> pd.DataFrame:
    """The spans of one bucket that a smaller document has too, and with their bucket those that need a closer look."""
    settled = rows["runs"].isna()
    done = [_spans(row.ids, row.begins, row.sizes, None) for row in rows[settled].itertuples()]
    rows = rows[~settled]
    if len(rows):
        ids, begin, size, seed, run = (np.concatenate(rows[c].tolist()) for c in ("ids", "begins", "sizes", "seeds", "runs"))
        rank = _ranks(ids)
        gone = rank > _extremes(run, rank)[0]
        done.append(_spans(ids[gone], begin[gone], size[gone], None))
        left = np.flatnonzero(~gone)
        low, high = _extremes(seed[left], rank[left])
        edge = left[low < high]
        done.append(_spans(ids[edge], begin[edge], size[edge], int(rows["bucket"].iloc[0])))
    return pd.concat(done)


def _file_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sends the bytes of each span to the span's bucket."""
    for rows in _chunks(batches):
        count, length = rows["spans"].str.len().to_numpy(), rows["text"].str.len().to_numpy()
        span, bucket = np.concatenate(rows["spans"].tolist()), np.concatenate(rows["buckets"].tolist())
        order = np.argsort(bucket, kind="stable")
        begin, size = span[order] // 64, span[order] % 64
        number = np.repeat(np.arange(len(rows)), count)[order]
        filed = _filed(
            bucket[order], ids=rows["doc_id"].to_numpy()[number], begins=begin.astype(np.int32), sizes=size.astype(np.int8)
        )
        text = np.frombuffer(b"".join(rows["text"]), dtype=np.uint8)
        text = text[_ranges((np.cumsum(length) - length)[number] + begin, size + LENGTH - 1)]
        ends = np.cumsum([sizes.sum(dtype=np.int64) + (LENGTH - 1) * len(sizes) for sizes in filed["sizes"]])
        yield filed.assign(text=[part.tobytes() for part in np.split(text, ends[:-1])])


def _settle_edges(rows: pd.DataFrame) -> pd.DataFrame:
    """The windows of one bucket that a smaller document has too, as spans."""
    ids, begins, sizes = (np.concatenate(rows[column].tolist()) for column in ("ids", "begins", "sizes"))
    text, rank, sizes = b"".join(rows["text"]), _ranks(ids), sizes.astype(np.int64)
    start = np.cumsum(sizes + LENGTH - 1) - (sizes + LENGTH - 1)
    core, begin, end = parts(text, np.stack([start, start + sizes], axis=1))
    low, high = _extremes(core, rank[np.searchsorted(start, begin, "right") - 1])
    at = _ranges(begin[low < high], (end - begin)[low < high])
    two, eight, _ = _pieces(text)
    owner = np.searchsorted(start, at, "right") - 1
    gone = rank[owner] > _extremes(_windows(two, eight, at), rank[owner])[0]
    at, owner = at[gone], owner[gone]
    first = np.flatnonzero(np.r_[True, np.diff(at) != 1][: len(at)])
    size, owner = np.diff(np.r_[first, len(at)]), owner[first]
    return _spans(ids[owner], begins[owner] + at[first] - start[owner], size, None)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): the windows of (doc_id, text) that a smaller document has too; a span is begin * 64 + count."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    places = f"bucket int, ids array<{kind}>, begins array<int>, sizes array<tinyint>"
    spans = f"doc_id {kind}, span long, bucket int"
    docs = docs.where("doc_id IS NOT NULL")
    buckets = (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // BUCKET + 1
    filed = docs.mapInPandas(_file_runs(buckets), f"{places}, seeds array<int>, runs array<long>")
    found = keep(filed.groupBy("bucket").applyInPandas(_settle_runs, spans), "spans")
    edges = found.where("bucket IS NOT NULL").groupBy("doc_id")
    edges = edges.agg(F.collect_list("span").alias("spans"), F.collect_list("bucket").alias("buckets"))
    filed = docs.join(edges.hint("merge"), "doc_id").mapInPandas(_file_edges, f"{places}, text binary")
    edges = keep(filed.groupBy("bucket").applyInPandas(_settle_edges, spans), "edges")
    return found.where("bucket IS NULL").union(edges).groupBy("doc_id").agg(F.collect_list("span").alias("spans"))


def drop_repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, n_bytes, removed, kept) of every document.

    ``removed`` lists the (begin, end) of each run of bytes that is covered by
    strings of LENGTH bytes which also start in a document with a smaller id;
    ``kept`` is what remains, as bytes, since a cut may split a character. A
    null text is empty. Rows that repeat an id never take bytes from each
    other. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    slim = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, body, spans in batch[["doc_id", "text", "spans"]].itertuples(index=False):
                steps = np.zeros(len(body) + 1, dtype=np.int32)
                if spans is not None:
                    np.add.at(steps, spans // 64, 1)
                    np.add.at(steps, np.minimum(spans // 64 + spans % 64 - 1 + LENGTH, len(body)), -1)
                gone = np.cumsum(steps[:-1]) > 0
                edges = np.flatnonzero(np.diff(np.r_[False, gone, False])).reshape(-1, 2)
                rest = np.frombuffer(body, dtype=np.uint8)[~gone].tobytes()
                rows.append((key, len(body), edges.tolist(), rest))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "removed", "kept"])

    kinds = f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, n_bytes long, removed array<array<long>>, kept binary"
    return slim.join(repeated_spans(slim).hint("merge"), "doc_id", "left").mapInPandas(cut, kinds)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document earlier documents already have."""
    cut = drop_repeated_passages(read_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span[1] - span[0])
    return cut.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
