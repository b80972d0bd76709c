"""Packing tokenised documents into fixed-length training sequences.

The histogram of piece lengths decides the packing, so the plan has the same size for any
corpus: combinations of up to three lengths that fill a sequence are enumerated on a coarse
grid, non-negative least squares finds how often to repeat each, the counts are rounded down
and what is left is packed greedily, first as whole pieces and at last by cutting a piece
where a sequence is full. Documents find their sequence by their length and their rank among
pieces of that length; no task ever holds all pieces of a length.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlkit.llm.tables import save
from crawlkit.sources.tables import read_table

WINDOW = 4096
#: Cuts inside a piece fall on multiples of this many tokens.
CUT_STEP = 32
#: Combinations of lengths are enumerated on a grid of this many tokens.
GRID = 16
#: A sequence of whole pieces may leave this share of it empty; beyond that, pieces are cut.
MAX_GAP = 1 / 64
#: Words whose ids a Python worker keeps.
CACHED_WORDS = 500_000

PIECES = "doc_id long, doc_tokens long, start long, length long, marks binary"


# Tokens --------------------------------------------------------------------------------

class _WordIds(dict):
    """Little-endian 32-bit token ids of words, as bytes.

    White space always ends a token, so a text's ids are those of its words in turn. Words of Latin
    letters and ASCII signs, nearly all there are, go straight to the merge ranks, where a byte
    that UTF-8 lacks stands for the end of a word; any other word, and one that holds
    a special token, takes the tokenizer."""

    END = b"\xff"
    PLAIN = re.compile(r"[!-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017e]+")
    # How the vocabulary splits words before merging.
    SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            layout = json.load(f)
        if layout["model"].get("end_of_word_suffix") != "</w>":
            raise ValueError(f"{path} is no BPE vocabulary with word ends")
        # Printable stand-ins for bytes: the rest are counted on from 256.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}
        self.special = special = {t["content"] for t in layout["added_tokens"]}
        ranks = {
            bytes(byte[c] for c in token.removesuffix("</w>")) + self.END * token.endswith("</w>"): i
            for token, i in layout["model"]["vocab"].items() if token not in special
        }
        encoding = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
        self.encode = encoding._core_bpe.encode_single_piece

    def _ids(self, word: str) -> bytes:
        if self.PLAIN.fullmatch(word) and not any(token in word for token in self.special):
            ids = [i for part in self.SPLIT.findall(word.lower()) for i in self.encode(part.encode() + self.END)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        ids = self._ids(word)
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids

    def text(self, text: str) -> bytes:
        return b"".join([self[w] for w in text.replace("\n", " ").split(" ")])


def tokenized_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int = 2, window: int = WINDOW
) -> DataFrame:
    """Token pieces of at most ``window`` tokens for every row of ``docs`` (doc_id, text).

    Each document is tokenised once, ended by ``end_id`` and cut at multiples of ``window``;
    a null text is an empty one, whose only token is ``end_id``. ``marks`` holds the running
    CRC-32 of the piece's ids after every ``CUT_STEP`` tokens and at its end, from which the
    checksum of any later cut follows without the ids."""
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WordIds(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = []
                for doc, text in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    ids = words.text(text or "") + end
                    n = len(ids) // 4
                    for start in range(0, n, window):
                        piece = memoryview(ids)[4 * start : 4 * (start + window)]
                        crc, marks = 0, []
                        for i in range(0, len(piece), 4 * CUT_STEP):
                            crc = zlib.crc32(piece[i : i + 4 * CUT_STEP], crc)
                            marks.append(crc)
                        rows.append((doc, n, start, len(piece) // 4, np.array(marks, "<u4").tobytes()))
                yield pa.RecordBatch.from_pandas(
                    pd.DataFrame(rows, columns=["doc_id", "doc_tokens", "start", "length", "marks"]),
                    schema=pa.schema(
                        [("doc_id", pa.int64()), ("doc_tokens", pa.int64()), ("start", pa.int64()),
                         ("length", pa.int64()), ("marks", pa.binary())]
                    ),
                    preserve_index=False,
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES)


def _shifted(crc: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """CRC-32 registers after ``n_bytes`` more zero bytes, by repeated squaring of the
    matrix over GF(2) that advances a register by one byte."""
    table = np.array([zlib.crc32(bytes([i])) ^ zlib.crc32(b"\0") for i in range(256)], np.uint32)
    columns = np.uint32(1) << np.arange(32, dtype=np.uint32)
    step = (columns >> np.uint32(8)) ^ table[columns & np.uint32(255)]

    def apply(matrix: np.ndarray, v: np.ndarray) -> np.ndarray:
        out = np.zeros_like(v)
        for bit in range(32):
            out ^= np.where((v >> np.uint32(bit)) & np.uint32(1), matrix[bit], np.uint32(0))
        return out

    out, left = crc.astype(np.uint32), n_bytes.copy()
    while left.any():
        out = np.where(left & 1, apply(step, out), out)
        step, left = apply(step, step), left >> 1
    return out


def with_checksum(packed: DataFrame) -> DataFrame:
    """Add ids_crc32, the CRC-32 of each packed part's ids, from the marks of its piece."""

    @F.pandas_udf("long")
    def checksum(marks: pd.Series, begin: pd.Series, length: pd.Series) -> pd.Series:
        ends = begin + length
        last = np.array([np.frombuffer(m, "<u4")[-(-e // CUT_STEP) - 1] for m, e in zip(marks, ends, strict=True)], np.uint32)
        before = np.array([np.frombuffer(m, "<u4")[b // CUT_STEP - 1] if b else 0 for m, b in zip(marks, begin, strict=True)], np.uint32)
        n = np.where(begin > 0, 4 * length, 0).astype(np.int64)
        return pd.Series((last ^ _shifted(before, n)).astype(np.int64))

    return packed.withColumn("ids_crc32", checksum("marks", "begin", "part_length"))


# The plan ------------------------------------------------------------------------------

def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by Lawson and Hanson's active-set method."""
    n = a.shape[1]
    x, free = np.zeros(n), np.zeros(n, bool)
    tolerance = 1e-9 * max(1.0, np.abs(b).max(initial=0)) * a.shape[0]
    for _ in range(3 * n):
        gain = a.T @ (b - a @ x)
        gain[free] = -np.inf
        if gain.max(initial=-np.inf) <= tolerance:
            break
        free[gain.argmax()] = True
        while True:
            at = np.flatnonzero(free)
            s = np.linalg.lstsq(a[:, at], b, rcond=None)[0]
            if (s > 0).all():
                break
            low = s <= 0
            step = (x[at][low] / np.maximum(x[at][low] - s[low], 1e-300)).min()
            x[at] += step * (s - x[at])
            stuck = at[low & (x[at] <= 1e-12)]
            x[stuck], free[stuck] = 0, False
        x[:] = 0
        x[at] = s
    return x


def _combinations(cells: int) -> list[tuple[int, ...]]:
    """All ways to write ``cells`` as a sum of one to three positive lengths, longest first."""
    out: list[tuple[int, ...]] = [(cells,)]
    for a in range(cells - 1, 0, -1):
        for b in range(min(a, cells - a), 0, -1):
            c = cells - a - b
            if c == 0:
                out.append((a, b))
            elif 0 < c <= b:
                out.append((a, b, c))
    return out


class Plan:
    """Where the pieces of each length go.

    Rows of ``segments``: length, first rank, end rank, first slot, pieces a sequence,
    first sequence. The piece of that length and rank lies in sequence
    ``first sequence + (rank - first rank + first slot) // pieces a sequence``.
    Ranks from ``cut_from[length]`` on are laid end to end from ``cut_at[length]`` in the
    sequences from ``cut_sequence`` on, and cut where a sequence ends."""

    def __init__(self, counts: np.ndarray, window: int = WINDOW):
        self.window = window
        left, used = counts.astype(np.int64).copy(), np.zeros(len(counts), np.int64)
        self.sequences, rows = 0, []

        def take(length: int, n: int, slot: int, each: int, sequence: int) -> None:
            rows.append((length, used[length], used[length] + n, slot, each, sequence))
            used[length] += n
            left[length] -= n

        cells = window // GRID
        classes = np.zeros(cells + 1)
        np.add.at(classes, -(-np.arange(len(counts)) // GRID), left)
        combos = _combinations(cells)
        a = np.zeros((cells, len(combos)))
        for k, combo in enumerate(combos):
            for c in combo:
                a[c - 1, k] += 1
        scale = max(1.0, classes.max())
        repeats = np.floor(nonnegative_least_squares(a, classes[1:] / scale) * scale + 1e-6).astype(np.int64)
        for k in np.argsort(-repeats, kind="stable"):
            each = {c: combos[k].count(c) for c in combos[k]}
            n = int(min(repeats[k], *(classes[c] // m for c, m in each.items())))
            if n <= 0:
                continue
            for c, m in each.items():
                classes[c] -= n * m
                slot = 0
                for length in range(GRID * c, GRID * (c - 1), -1):
                    if (t := int(min(left[length], n * m - slot))) > 0:
                        take(length, t, slot, m, self.sequences)
                        slot += t
            self.sequences += n

        # Whole pieces, longest first, while they fill a sequence well.
        while left.any():
            room, chosen, length = window, [], window
            while room and len(at := np.flatnonzero(left[1 : min(length, room) + 1])):
                length = int(at[-1]) + 1
                t = int(min(room // length, left[length]))
                chosen.append((length, t))
                room -= t * length
                length -= 1
            if room > window * MAX_GAP:
                break
            n = int(min(left[length] // t for length, t in chosen))
            for length, t in chosen:
                take(length, n * t, 0, t, self.sequences)
            self.sequences += n

        self.cut_from, self.cut_sequence = used, self.sequences
        stride = -(-np.arange(len(counts)) // CUT_STEP) * CUT_STEP
        self.cut_at = np.concatenate([[0], np.cumsum((left * stride)[::-1])[:-1]])[::-1].copy()
        self.segments = np.array(sorted(rows), np.int64).reshape(-1, 6)

    def parts(self, length: np.ndarray, rank: np.ndarray) -> pd.DataFrame:
        """Rows (row, begin, part_length, sequence_id) for pieces of these lengths and ranks."""
        whole = rank < self.cut_from[length]
        out = []
        if whole.any():
            at = np.flatnonzero(whole)
            span = max(int(self.cut_from.max()), 1)
            key = self.segments[:, 0] * span + self.segments[:, 1]
            s = self.segments[np.searchsorted(key, length[at] * span + rank[at], "right") - 1]
            sequence = s[:, 5] + (rank[at] - s[:, 1] + s[:, 3]) // s[:, 4]
            out.append(pd.DataFrame({"row": at, "begin": 0, "part_length": length[at], "sequence_id": sequence}))
        if not whole.all():
            at = np.flatnonzero(~whole)
            n = length[at]
            begin = self.cut_at[n] + (rank[at] - self.cut_from[n]) * (-(-n // CUT_STEP) * CUT_STEP)
            first = begin // self.window
            head = np.minimum(n, (first + 1) * self.window - begin)
            out.append(pd.DataFrame({"row": at, "begin": 0, "part_length": head, "sequence_id": self.cut_sequence + first}))
            cut = head < n
            out.append(pd.DataFrame({"row": at[cut], "begin": head[cut], "part_length": (n - head)[cut], "sequence_id": self.cut_sequence + first[cut] + 1}))
        return pd.concat(out, ignore_index=True).astype(np.int64)


# The operator --------------------------------------------------------------------------

def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Assign pieces (column ``length``, 1 to ``window`` tokens) to sequences.

    Returns the pieces with begin (the part's first token within its piece), part_length,
    sequence_id and offset (the part's place in its sequence, without gaps from 0). A piece
    that is cut gives one row for each part; nothing is lost or repeated. An empty input
    gives an empty result."""
    spark = pieces.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = [c for c in pieces.columns if c not in ("begin", "part_length", "sequence_id", "offset")]
    rows = save(pieces.select(*names, F.xxhash64(*names).alias("_tie")), "pieces")
    # Sorted by length, a row's id says its partition and its place there.
    ordered = save(
        rows.repartitionByRange(n, "length", "_tie").sortWithinPartitions("length", "_tie")
        .drop("_tie").withColumn("_id", F.monotonically_increasing_id()),
        "pieces-by-length",
    )
    part = F.shiftright("_id", 33)
    runs = ordered.groupBy(part.alias("_part"), "length").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    # At most one run for each length and one for each partition border.
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = save(
        runs.withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")), "length-runs"
    )
    counts = np.zeros(window + 1, np.int64)
    for length, total in runs.groupBy("length").agg(F.sum("_n")).collect():
        counts[length] = total
    plan = Plan(counts, window)
    ranked = (
        ordered.withColumn("_part", part)
        .join(F.broadcast(runs.select("_part", "length", "_base")), ["_part", "length"])
        .select(*names, (F.col("_id") + F.col("_base")).alias("_rank"))
    )

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False)
            parts = plan.parts(length, batch.column("_rank").to_numpy(zero_copy_only=False))
            out = batch.drop_columns(["_rank"]).take(pa.array(parts["row"]))
            columns = ["begin", "part_length", "sequence_id"]
            yield pa.RecordBatch.from_arrays(
                [*out.columns, *(pa.array(parts[c]) for c in columns)], names=[*out.schema.names, *columns]
            )

    schema = ranked.drop("_rank").schema
    for c in ("begin", "part_length", "sequence_id"):
        schema = schema.add(c, "long")
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("part_length"), *[c for c in names if c != "marks"], "begin")
    offset = F.sum("part_length").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ranked.mapInArrow(assign, schema).withColumn("offset", offset - F.col("part_length"))


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = 2) -> DataFrame:
    """Pack documents (doc_id, text) into sequences of at most ``window`` tokens.

    Returns one row per part of a document: doc_id, start (its first token within the
    document), length, ids_crc32, doc_tokens, sequence_id, offset."""
    packed = with_checksum(pack(tokenized_pieces(docs, tokenizer_path, end_id, window), window))
    return packed.select(
        "doc_id", (F.col("start") + F.col("begin")).alias("start"), F.col("part_length").alias("length"),
        "ids_crc32", "doc_tokens", "sequence_id", "offset",
    )


def packing_query(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents of ``folder``; the tokenizer lies in $TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, folder, "documents"), path)
