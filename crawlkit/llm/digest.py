"""Fingerprints of whole documents from their improbable byte windows.

Every window of ``WINDOW`` bytes gets the entropy of its bytes; how rare that entropy is over the
corpus ranks the windows, and a window that is the rarest of its neighbourhood is a feature of the
text. Features go into a chain of Bloom filters of fixed size. The overlap of two chains beyond
what chance gives says how much of the texts is the same. The choice of features only depends on
the bytes around them, so a passage has the same features wherever it stands.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.sources.tables import read_table

#: Bytes in a window, and windows on either side that a feature must outrank.
WINDOW, REACH = 16, 8
#: Bits and features of one Bloom filter, and bits that a feature sets.
FILTER_BITS, FILTER_FEATURES, HASHES = 2048, 160, 5
#: Entropy is counted in cells of this part of a bit.
CELLS = 32
#: Windows under this entropy (bits a byte), such as ruled lines, are no features.
LEAST_ENTROPY = 2.0
#: Bytes of text worked on at once, but for longer texts.
CHUNK = 1 << 18

# n log2 n in whole numbers, so that sums over sliding windows stay exact.
_N_LOG_N = np.array([round(1024 * n * np.log2(n)) if n else 0 for n in range(WINDOW + 1)], np.int32)


def _cells(data: np.ndarray) -> np.ndarray:
    """The entropy cell of every window of ``data`` (uint8)."""
    n = len(data) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.int32)
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, WINDOW):  # equal bytes of the windows that end and start at each byte
        same = (data[lag:] == data[:-lag]).view(np.uint8)
        before[lag:] += same
        after[:-lag] += same
    gain = np.diff(_N_LOG_N)
    total = np.empty(n, np.int32)
    total[0] = _N_LOG_N[np.bincount(data[:WINDOW])].sum()
    np.cumsum(gain[before[WINDOW:]] - gain[after[: n - 1]], out=total[1:])
    total[1:] += total[0]
    entropy = np.log2(WINDOW) - total / (1024 * WINDOW)
    return np.rint(entropy * CELLS).astype(np.int32)


N_CELLS = int(np.log2(WINDOW)) * CELLS + 1


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts end to end, where each starts, and which windows lie within one text."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    whole = np.ones(max(0, len(data) - WINDOW + 1), bool)
    for end in starts[1:-1]:
        whole[max(0, end - WINDOW + 1) : end] = False
    return data, starts, whole


def entropy_counts(docs: DataFrame) -> np.ndarray:
    """How many windows of all texts of ``docs`` fall in each entropy cell."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_CELLS, np.int64)
        for batch in batches:
            for texts in _chunks(t.as_py() or "" for t in batch.column(0)):
                data, _, whole = _joined([t.encode() for t in texts])
                counts += np.bincount(_cells(data)[whole], minlength=N_CELLS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(N_CELLS)), pa.array(counts)], names=["cell", "n"])

    out = np.zeros(N_CELLS, np.int64)
    for cell, n in docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        out[cell] = n
    return out


def _chunks(texts: Iterator[str]) -> Iterator[list[str]]:
    held, size = [], 0
    for t in texts:
        held.append(t)
        size += len(t)
        if size >= CHUNK:
            yield held
            held, size = [], 0
    if held:
        yield held


def fingerprints(texts: list[str], counts: np.ndarray) -> list[np.ndarray]:
    """For each text its chain of Bloom filters, rows of FILTER_BITS / 8 bytes.

    A text with no feature, such as one shorter than a window, has itself as its only one; an
    empty text has one empty filter."""
    raw = [t.encode() for t in texts]
    data, starts, whole = _joined(raw)
    found, owner = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if whole.any():
        rarity = np.argsort(np.argsort(counts, kind="stable")).astype(np.int32)  # 0: the rarest
        cells = _cells(data)
        wide = data.astype(np.int32)
        mixed = wide[: len(cells)] * 40503 + wide[WINDOW // 2 :][: len(cells)] * 30011 + wide[WINDOW - 1 :] * 10007
        none = np.iinfo(np.int32).max
        key = np.where(whole & (cells >= LEAST_ENTROPY * CELLS), (rarity[cells] << 16) | (mixed & 0xFFFF), none)
        padded = np.concatenate([np.full(REACH, none, np.int32), key.astype(np.int32), np.full(REACH + 1, none, np.int32)])
        lowest, width = padded, 1
        while width < REACH:  # lowest[i]: of the next REACH keys
            lowest = np.minimum(lowest[:-width], lowest[width:])
            width *= 2
        n = len(key)
        found = np.flatnonzero((key < none) & (key < lowest[:n]) & (key <= lowest[REACH + 1 :][:n]))
        owner = np.searchsorted(starts, found, "right") - 1
    hashes = np.zeros(len(found), np.uint64)
    for word in range(WINDOW // 8):
        part = np.zeros(len(found), np.uint64)
        for b in range(8):
            part |= data[found + 8 * word + b].astype(np.uint64) << np.uint64(8 * b)
        hashes = (hashes ^ part) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    per_text = np.bincount(owner, minlength=len(texts))
    alone = [i for i, t in enumerate(raw) if t and not per_text[i]]
    if alone:
        whole_text = [int.from_bytes(hashlib.blake2b(raw[i], digest_size=8).digest(), "little") for i in alone]
        owner, hashes = np.concatenate([owner, alone]), np.concatenate([hashes, np.array(whole_text, np.uint64)])
        order = np.argsort(owner, kind="stable")
        owner, hashes, per_text = owner[order], hashes[order], np.bincount(owner, minlength=len(texts))
    n_filters = np.maximum(1, -(-per_text // FILTER_FEATURES))
    first = np.concatenate([[0], np.cumsum(n_filters)])
    place = np.arange(len(owner)) - (np.cumsum(per_text) - per_text)[owner]
    bits = np.zeros((first[-1], FILTER_BITS), bool)
    for k in range(HASHES):
        bits[first[owner] + place // FILTER_FEATURES, (hashes >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)] = True
    packed = np.packbits(bits, axis=1)
    return [packed[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """0 to 1: the share of the shorter chain's bits found in the other's filters, beyond what
    chance gives; 1 for equal chains."""
    if a.shape == b.shape and (a == b).all():
        return 1.0
    if len(a) > len(b):
        a, b = b, a
    total = weight = 0.0
    for at in range(0, len(a), 256):
        x = np.unpackbits(a[at : at + 256], axis=1).astype(np.float32)
        nx, best = x.sum(1), np.zeros(len(x))
        for to in range(0, len(b), 256):
            y = np.unpackbits(b[to : to + 256], axis=1).astype(np.float32)
            ny = y.sum(1)
            chance = np.outer(nx, ny) / FILTER_BITS
            room = np.minimum.outer(nx, ny) - chance
            score = np.where(room > 0, (x @ y.T - chance) / np.maximum(room, 1e-9), 0.0)
            best = np.maximum(best, score.max(1))
        total += float((best.clip(0, 1) * nx).sum())
        weight += float(nx.sum())
    return min(1.0, total / weight) if weight else 0.0


def _text(chain: np.ndarray) -> str:
    return base64.b64encode(chain.tobytes()).decode()


OUT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
    "edited_fingerprint string, near_edited double, near_next double"
)


def compare_with_next(docs: DataFrame, counts: np.ndarray | None = None) -> DataFrame:
    """Fingerprint each document and the same text with its latter half taken from the next one.

    The next document is that of the next smaller doc_id (null: after all others; ties by
    hash of the text), after the last the first. A null text is an empty one. ``counts``, as
    ``entropy_counts`` gives them, keeps fingerprints comparable with those of another corpus;
    by default they are taken from all of ``docs``. Texts are shuffled once, into ranges of
    doc_id, and the first document of each range also goes to the range before it."""
    spark = docs.sparkSession
    counts = entropy_counts(docs) if counts is None else counts
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("_at"), "text")
    found, last = ids.agg(
        F.percentile_approx("_at", [i / ranges for i in range(ranges + 1)], 100_000), F.max("_at")
    ).first()
    tops = np.unique(np.array([*(found or []), last or 0], np.int64))  # ascending; each is some document's id

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("_at").to_numpy(zero_copy_only=False)
            own = np.searchsorted(tops, at)  # tops[own - 1] < at <= tops[own]
            top = np.flatnonzero(tops[own] == at)
            after = (own[top] + 1) % len(tops)  # larger ids come earlier
            rows = np.concatenate([np.arange(len(at)), top])
            ahead = np.arange(len(rows)) >= len(at)
            yield pa.RecordBatch.from_arrays(
                [*batch.take(pa.array(rows)).columns, pa.array(np.concatenate([own, after]).astype(np.int64)), pa.array(ahead.astype(np.int64))],
                names=[*batch.schema.names, "_range", "_ahead"],
            )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int | None, str]] = []
        size = 0
        for batch in batches:
            for doc, text, ahead in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "_ahead")), strict=True):
                text = text or ""
                if held and (ahead or size >= CHUNK):
                    yield _rows(held, text, counts)
                    held, size = [], 0
                if not ahead:
                    held.append((doc, text))
                    size += len(text)

    dealt = ids.mapInArrow(deal, "doc_id long, _at long, text string, _range long, _ahead long")
    order = ["_range", "_ahead", F.desc("_at"), F.xxhash64("text"), "text"]
    return dealt.repartition(ranges // 4, "_range").sortWithinPartitions(*order).mapInArrow(digest, OUT)


def _rows(held: list[tuple[int | None, str]], following: str, counts: np.ndarray) -> pa.RecordBatch:
    texts = [t for _, t in held]
    nexts = [*texts[1:], following]
    edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, nexts, strict=True)]
    own, other = fingerprints([*texts, following], counts), fingerprints(edited, counts)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([d for d, _ in held], pa.int64()),
            pa.array([len(t) for t in texts], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
            pa.array([_text(x) for x in own[:-1]]),
            pa.array([_text(x) for x in other]),
            pa.array([likeness(a, b) for a, b in zip(own[:-1], other, strict=True)]),
            pa.array([likeness(a, b) for a, b in zip(own[:-1], own[1:], strict=True)]),
        ],
        names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
    )


def fingerprint_query(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents of ``folder`` and their likeness to an edited text and to
    the next document."""
    return compare_with_next(read_table(spark, folder, "documents"))
