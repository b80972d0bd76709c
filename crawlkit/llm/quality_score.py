"""Quality scores of documents by Bradley-Terry ranking.

From pairs of a better and a worse document the model learns weights by the logistic loss of their
feature differences, so that a document's score says how likely it wins. The threshold is the
score quantile at the share of worse documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType

from crawlkit.llm.tables import save
from crawlkit.sources.tables import read_table

#: Labelled rows used, at most (those of the smallest hash), and better documents for each worse.
LABELLED_ROWS = 20_000
RIVALS = 20
#: The score at the threshold.
THRESHOLD = 0.3

FEATURES = ["length", "word_length", "capitals", "symbols", "marks", "stops", "digits", "echoes", "distinct", "same_lines", "bars"]


def features(text: str | None) -> list[float]:
    """Numbers that describe a whole text, by the names in FEATURES."""
    text = text or ""
    words = text.split()
    n = max(1, len(words))
    raw = text.encode()
    letters = max(1, len(raw))
    lines = [x for x in text.split("\n") if x.strip()]
    capitals = len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    symbols = len(raw) - len(raw.translate(None, b"#*$%&<>=+~^@{}[]\\/_"))
    digits = len(raw) - len(raw.translate(None, b"0123456789"))
    echoes = sum(map(str.__eq__, words[1:], words))
    return [
        np.log1p(len(words)),
        min(len(text) / n, 20.0),
        capitals / letters,
        min(symbols / n, 3.0),
        min((raw.count(b"!") + raw.count(b"?")) / n, 3.0),
        min((raw.count(b".") + raw.count(b",")) / n, 1.0),
        digits / letters,
        echoes / n,
        # The share of distinct words falls with the length of any text.
        len(set(words)) / n * np.log1p(len(words)) / 5,
        1 - len(set(lines)) / max(1, len(lines)),
        min(raw.count(b"|") / n, 1.0),
    ]


class Ranking:
    """Weights for standardised features and the threshold on their sum."""

    def __init__(self, x: np.ndarray, better: np.ndarray, seed: int = 7):
        self.mean = x.mean(0) if len(x) else np.zeros(len(FEATURES))
        self.scale = np.maximum(x.std(0), 1e-6) if len(x) else np.ones(len(FEATURES))
        self.weights, self.threshold = np.zeros(len(FEATURES)), 0.0
        if better.all() or not better.any():  # nothing to compare
            self.threshold = -10.0 if better.any() else 0.0
            return
        z = self._standard(x)
        draw = np.random.default_rng(seed)
        worse = np.repeat(np.flatnonzero(~better), RIVALS)
        gap = z[draw.choice(np.flatnonzero(better), len(worse))] - z[worse]
        for _ in range(60):  # Newton steps on the logistic loss with a small ridge
            lose = 1 / (1 + np.exp((gap @ self.weights).clip(-30, 30)))
            slope = gap.T @ lose / len(gap) - 0.01 * self.weights
            curve = (gap * (lose * (1 - lose))[:, None]).T @ gap / len(gap) + 0.01 * np.eye(len(FEATURES))
            step = np.linalg.solve(curve, slope)
            self.weights += step / max(1.0, np.abs(step).max())
            if np.abs(step).max() < 1e-6:
                break
        self.threshold = float(np.quantile(z @ self.weights, 1 - better.mean()))

    def _standard(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.mean) / self.scale).clip(-6, 6)

    def score(self, x: np.ndarray) -> np.ndarray:
        """0 to 1, THRESHOLD at the threshold."""
        above = self._standard(x) @ self.weights - self.threshold + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-above.clip(-30, 30)))


def _with(docs: DataFrame, name: str, kind: DataType, of: Callable[[np.ndarray], pa.Array]) -> DataFrame:
    """``docs`` without text but with ``of`` of its features as column ``name``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.drop_columns(["text"])
            x = np.array([features(t.as_py()) for t in batch.column("text")]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([*kept.columns, of(x)], names=[*kept.schema.names, name])

    return docs.mapInArrow(add, docs.drop("text").schema.add(name, kind))


def learn_ranking(docs: DataFrame, labels: DataFrame, most_rows: int = LABELLED_ROWS) -> Ranking:
    """Learn from the documents that ``labels`` (doc_id, quality: 1 better, 0 worse) covers,
    ``most_rows`` at most."""
    some = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    known = docs.select("doc_id", "text").join(F.broadcast(save(some, "ranking-labels")), "doc_id")
    rows = _with(known, "x", ArrayType(DoubleType()), lambda x: pa.array(list(x), pa.list_(pa.float64()))).orderBy("doc_id", "quality").collect()
    return Ranking(np.array([r.x for r in rows]).reshape(-1, len(FEATURES)), np.array([r.quality == 1 for r in rows], bool))


def score_documents(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """``docs`` without text but with score (0 to 1, higher is better) and predicted (1 from
    THRESHOLD on). A null text counts as an empty one."""
    scored = _with(docs, "score", DoubleType(), lambda x: pa.array(ranking.score(x)))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def quality_score_query(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents of ``folder``, learned from the labels of four fifths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out)
    labels = read_table(spark, folder, "labels").where(~held_out)
    return score_documents(docs.select("doc_id", "held_out", "text"), learn_ranking(docs, labels))
