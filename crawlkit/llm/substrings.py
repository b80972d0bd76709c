"""Removal of word passages that an earlier document already has.

Every word starts a suffix of its document. Suffixes are split into groups of bounded size by
their first words: a suffix that starts with common words is told apart by more of them. Within a
group the suffixes are ordered by their path, the hash of their first ``window`` words, which is
the suffix tree cut at that depth: a node there with several documents is a repeat, and runs of
such nodes along a document are its maximal repeats. All but the smallest doc_id lose the words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.sources.tables import read_table

WINDOW_WORDS = 13
#: Suffixes in a group, about: what one task holds at once.
GROUP_SUFFIXES = 2_000_000
#: Words of documents that a task works on at once.
CHUNK_WORDS = 1_000_000
#: A word is common if it holds over this share of a group's size.
COMMON_SHARE = 1 / 8

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LAST = (1 << 63) - 1


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Chunk:
    """Word hashes of some documents, end to end."""

    def __init__(self, docs: list[tuple[int, bytes]]):
        from xxhash import xxh3_64_intdigest as digest

        split = [text.split() for _, text in docs]
        self.sizes = np.array([len(w) for w in split], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.ids = np.array([d for d, _ in docs], np.int64)
        self.twins = np.array([digest(t) & 0xFFFFFFFF for _, t in docs], np.uint32)
        self.words = np.array([digest(w) for words in split for w in words], np.uint64)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Chunk]:
    held, size = [], 0
    for batch in batches:
        for doc, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
            raw = (text.as_py() or "").encode()
            doc_id = doc.as_py()
            held.append((_LAST if doc_id is None else doc_id, raw))
            size += len(raw)
            if size > 6 * CHUNK_WORDS:
                yield _Chunk(held)
                held, size = [], 0
    if held:
        yield _Chunk(held)


def _pack(*arrays: np.ndarray) -> bytes:
    import zstandard

    return zstandard.compress(b"".join(np.ascontiguousarray(a).tobytes() for a in arrays), 1)


def _common_words(docs: DataFrame) -> tuple[int, np.ndarray]:
    """The number of groups for all words of ``docs``, and a table that is true at the last 16
    bits of common words' hashes. A few other words share those bits, which only makes their
    prefixes longer."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << 16, np.int64)
        for chunk in _chunks(batches):
            counts += np.bincount((chunk.words & np.uint64(0xFFFF)).astype(np.int64), minlength=1 << 16)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(1 << 16)), pa.array(counts)], names=["cell", "n"])

    counts = np.zeros(1 << 16, np.int64)
    for cell, n in docs.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        counts[cell] = n
    groups = max(1, -(-int(counts.sum()) // GROUP_SUFFIXES))
    return groups, counts > COMMON_SHARE * counts.sum() / groups


def _paths(words: np.ndarray, common: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For every run of ``window`` words its hash, and that of its prefix: up to the first word
    that isn't common."""
    n = len(words) - window + 1
    path, prefix = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
    is_open = np.ones(n, bool)
    for j in range(window):
        word = words[j : j + n]
        path = (path ^ word) * _MULTIPLIER
        path ^= path >> np.uint64(31)
        np.copyto(prefix, path, where=is_open)
        is_open &= common[(word & np.uint64(0xFFFF)).astype(np.int64)]
    return _mix(path), _mix(prefix)


def _pack_places(doc: np.ndarray, ids: np.ndarray, twins: np.ndarray, at: np.ndarray) -> tuple[int, int, bytes]:
    """Places in documents as (documents, places, bytes). ``doc`` numbers the documents from 0 in
    the order of rows; ``ids`` and ``twins`` are those of each row."""
    first = np.flatnonzero(np.diff(doc, prepend=-1))
    step = np.diff(at, prepend=0)
    step[first] = at[first]
    each = np.diff(np.append(first, len(doc)))
    return len(first), len(at), _pack(ids[first], twins[first], each.astype(np.uint32), step.astype(np.uint32))


def _unpack_places(docs: int, n: int, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """ids, twins and places of each row again."""
    import zstandard

    raw = zstandard.decompress(data) if data else b""
    ids = np.frombuffer(raw, np.int64, docs)
    twins = np.frombuffer(raw, np.uint32, docs, 8 * docs)
    each = np.frombuffer(raw, np.uint32, docs, 12 * docs).astype(np.int64)
    step = np.frombuffer(raw, np.uint32, n, 16 * docs).astype(np.int64)
    total = np.cumsum(step)
    first = np.cumsum(each) - each
    return np.repeat(ids, each), np.repeat(twins, each), total - np.repeat(total[first] - step[first], each)


def _bucket(ids: np.ndarray, buckets: int) -> np.ndarray:
    return (_mix(ids.astype(np.int64).view(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def repeated_words(docs: DataFrame, window: int = WINDOW_WORDS) -> tuple[DataFrame, int]:
    """Where runs of ``window`` words start that also start in a document of smaller doc_id.

    Returns packed places by bucket of documents, and the number of buckets. A document is known by
    doc_id (null: the largest long) and a hash of its text, as ids may repeat. Of a run repeated
    within the documents a task has at hand only one is sent on, so a passage that very many
    documents share stays small."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    groups, common = _common_words(docs)
    tasks = max(groups, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for c in _chunks(batches):
            if len(c.words) < window:
                continue
            path, prefix = _paths(c.words, common, window)
            doc = np.repeat(np.arange(len(c.sizes)), c.sizes)[: len(path)]
            place = np.arange(len(path)) - c.starts[doc]
            whole = np.flatnonzero(place + window <= c.sizes[doc])
            path, doc, place = path[whole], doc[whole], place[whole]
            group = (prefix[whole] % np.uint64(groups)).astype(np.int64)
            # Decided here: a smaller document of the chunk has the same path.
            order = np.lexsort((c.ids[doc], path))
            new = np.diff(path[order], prepend=~path[order[:1]]) != 0
            lowest = c.ids[doc[order]][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
            decided = np.zeros(len(path), bool)
            decided[order] = c.ids[doc[order]] > lowest
            order = np.argsort(group, kind="stable")
            edges = np.flatnonzero(np.diff(group[order], prepend=-1))
            rows = []
            for a, b in zip(edges, np.append(edges[1:], len(order)), strict=True):
                own = order[a:b]
                cells = []
                for part in (own[~decided[own]], own[decided[own]]):
                    cells += _pack_places(doc[part], c.ids[doc[part]], c.twins[doc[part]], place[part])
                tails = path[own[~decided[own]]].view(np.uint8).reshape(-1, 8)[:, :7]
                rows.append((int(group[own[0]]), np.ascontiguousarray(tails).tobytes(), *cells))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    names = ["group", "paths", "docs", "n", "open", "decided_docs", "decided_n", "decided"]
    types = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.binary()]
    packed = docs.mapInArrow(suffixes, "group long, paths binary, docs long, n long, open binary, decided_docs long, decided_n long, decided binary")

    def decide(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        """Repeats of one group, a row for each bucket of documents."""
        opened = [_unpack_places(r["docs"], r["n"], r["open"]) for r in rows]
        ids, twins, place = (np.concatenate(x) for x in zip(*opened, strict=True))
        path = np.zeros((len(ids), 8), np.uint8)
        path[:, :7] = np.frombuffer(b"".join(r["paths"] for r in rows), np.uint8).reshape(-1, 7)
        path = path.view(np.uint64).ravel()
        order = np.lexsort((ids, path))
        new = np.diff(path[order], prepend=~path[order[:1]]) != 0
        lowest = ids[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        later = order[ids[order] > lowest]
        found = [(ids[later], twins[later], place[later])]
        found += [_unpack_places(r["decided_docs"], r["decided_n"], r["decided"]) for r in rows]
        ids, twins, place = (np.concatenate(x) for x in zip(*found, strict=True))
        bucket = _bucket(ids, tasks)
        order = np.lexsort((place, twins, ids, bucket))
        ids, twins, place, bucket = ids[order], twins[order], place[order], bucket[order]
        new = np.ones(len(ids), bool)
        new[1:] = (ids[1:] != ids[:-1]) | (twins[1:] != twins[:-1])
        doc = np.cumsum(new) - 1
        first = np.flatnonzero(np.diff(bucket, prepend=-1))
        out = [
            (int(bucket[a]), *_pack_places(doc[a:b] - doc[a], ids[a:b], twins[a:b], place[a:b]))
            for a, b in zip(first, np.append(first[1:], len(ids)), strict=False)
        ]
        if out:
            columns = zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in columns], names=["bucket", "docs", "n", "data"])

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for at in range(batch.num_rows):
                row = {c: batch.column(c)[at].as_py() for c in names}
                if held and row["group"] != held[0]["group"]:
                    yield from decide(held)
                    held = []
                held.append(row)
        if held:
            yield from decide(held)

    found = packed.repartition(tasks, "group").sortWithinPartitions("group")
    return found.mapInArrow(repeats, "bucket long, docs long, n long, data binary"), tasks


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) without the words that repeat an earlier document.

    A word goes if it lies in a run of ``window`` words that also starts in a document of smaller
    doc_id; repeats are judged on the input. Returns doc_id, n_words, n_removed and kept, the
    remaining words joined by single spaces. A null text has no words. A null doc_id counts as
    later than all others; rows with equal ids take nothing from each other."""
    found, buckets = repeated_words(docs, window)

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        from xxhash import xxh3_64_intdigest as digest

        for batch in batches:
            ids = batch.column("doc_id").fill_null(_LAST).to_numpy(zero_copy_only=False)
            texts = [(t.as_py() or "").encode() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(_bucket(ids, buckets)), batch.column("doc_id"), pa.array([digest(t) & 0xFFFFFFFF for t in texts], pa.int64()),
                 pa.array([zstandard.compress(t, 1) for t in texts], pa.binary())],
                names=["bucket", "doc_id", "twin", "data"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(shrink, "bucket long, doc_id long, twin long, data binary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of each bucket first all places, then the texts."""
        import zstandard

        bucket, packed, places = None, [], {}
        for batch in batches:
            rows = []
            for own, docs_, n, doc, twin, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own != bucket:
                    bucket, packed, places = own, [], {}
                if docs_ is not None:
                    packed.append(_unpack_places(docs_, n, data))
                    continue
                if packed:
                    places, packed = _by_document(packed), []
                words = zstandard.decompress(data).split()
                n_words, n_removed = len(words), 0
                starts = places.get((_LAST if doc is None else doc, twin))
                if starts is not None:
                    edge = np.zeros(n_words + 1, np.int64)
                    edge[starts] += 1
                    edge[starts + window] -= 1
                    kept = np.flatnonzero(np.cumsum(edge[:-1]) == 0)
                    n_removed, words = n_words - len(kept), [words[i] for i in kept]
                rows.append((doc, n_words, n_removed, b" ".join(words).decode()))
            if rows:
                columns = zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.string()), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in columns], names=["doc_id", "n_words", "n_removed", "kept"])

    return (
        texts.unionByName(found, allowMissingColumns=True).repartition(buckets, "bucket")
        .sortWithinPartitions("bucket", F.desc_nulls_last("docs")).select("bucket", "docs", "n", "doc_id", "twin", "data")
        .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
    )


def _by_document(packed: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> dict[tuple[int, int], np.ndarray]:
    """Places of each document (id, twin)."""
    ids, twins, place = (np.concatenate(x) for x in zip(*packed, strict=True))
    order = np.lexsort((place, twins, ids))
    ids, twins, place = ids[order], twins[order], place[order]
    first = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (twins[1:] != twins[:-1])))
    keys = zip(ids[first].tolist(), twins[first].tolist(), strict=True)
    return dict(zip(keys, np.split(place, first[1:]), strict=True))


def remove_repeats_query(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents of ``folder``, as a checksum."""
    left = remove_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
