"""Language of a text from unigram piece probabilities, summed over all segmentations.

The pieces are those of a fixed public vocabulary; each language only has its own probability for
each piece, counted on labelled texts. A word's probability in a language is the sum over all ways
to build it from pieces, which the forward algorithm gives in one pass over its characters.
"""

from __future__ import annotations

import os
import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.sources.tables import read_table

#: Distinct labelled texts that are counted of each language, about, at most.
LABELLED_TEXTS = 20_000
#: Added to every count, and the probability of a character that no piece covers.
SMOOTHING, UNKNOWN = 0.1, 1e-7
#: Characters of the words that are scored side by side, at most; longer ones are scored one by one.
#: With the probability above their product stays in the range of a double.
LONGEST = 40
#: Characters after which the sums of a longer word are scaled up again.
SCALE_EVERY = 16
#: Words whose scores a Python worker keeps, different words scored side by side, and words of
#: texts that are held before they are scored.
CACHED_WORDS, SIDE_BY_SIDE, WORDS_HELD = 400_000, 20_000, 500_000
UNDETERMINED = "und"

LETTERS = re.compile(r"[^\W\d_]+")


def letter_runs(text: str) -> list[str]:
    """Runs of letters in ``text``. Python's words also hold signs such as ½, ² and Ⅳ, which end a run."""
    runs: list[str] = []
    for word in LETTERS.findall(text):
        runs += (word,) if word.isalpha() else "".join(c if c.isalpha() else " " for c in word).split()
    return runs


def read_pieces(path: str) -> dict[str, int]:
    """Lower-case pieces of letters of a SentencePiece model, a leading blank as the word start."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower().replace("▁", " ") for i in range(model.get_piece_size())}
    return {p: i for i, p in enumerate(sorted(p for p in pieces if re.fullmatch(r" ?[^\W\d_]+| ", p)))}


class Model:
    """languages, pieces and the probability of each piece (rows) in each language (columns)."""

    def __init__(self, languages: list[str], pieces: dict[str, int], counts: np.ndarray):
        self.languages, self.pieces = languages, pieces
        smooth = counts + SMOOTHING
        self.chances = smooth / smooth.sum(0)


class Scorer:
    """Scores texts, and keeps the scores of words it has seen."""

    def __init__(self, model: Model):
        self.model = model
        self.finder = ahocorasick.Automaton()
        for piece, row in model.pieces.items():
            self.finder.add_word(piece, row)
        self.sizes = np.fromiter(map(len, model.pieces), np.int64, len(model.pieces))
        self.finder.make_automaton()
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(model.languages)))

    def words(self, words: list[str]) -> np.ndarray:
        """Log probability of each word (rows) in each language: the forward algorithm for all of
        them side by side, one character of every word at a time."""
        parts = [f" {word}" for word in words]
        total = np.zeros((len(words), len(self.model.languages)))
        short = np.fromiter(map(len, parts), np.int64, len(parts)) <= LONGEST
        for i in np.flatnonzero(~short):
            total[i] = self.long_word(parts[i])
        parts = [part for part, fits in zip(parts, short, strict=True) if fits]
        if not parts:
            return total
        # A line break stands before each word; no piece holds one.
        joined = "\n" + "\n".join(parts)
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        starts = np.concatenate([[0], np.cumsum(lengths[:-1] + 1)])
        found = np.fromiter(chain.from_iterable(self.finder.iter(joined)), np.int64).reshape(-1, 2)
        depth = (found[:, 0] - np.repeat(starts, lengths + 1)[found[:, 0]]).astype(np.int8)
        order = np.argsort(depth, kind="stable")
        ends, rows = found[order].T
        bounds = np.searchsorted(depth[order], np.arange(LONGEST + 2))
        forward = np.ones((len(joined), len(self.model.languages)))
        for d in range(1, int(lengths.max()) + 1):
            here = starts[lengths >= d] + d
            forward[here] = forward[here - 1] * UNKNOWN
            end, row = ends[bounds[d] : bounds[d + 1]], rows[bounds[d] : bounds[d + 1]]
            if len(end):
                first = np.flatnonzero(np.diff(end, prepend=-1))
                forward[end[first]] += np.add.reduceat(forward[end - self.sizes[row]] * self.model.chances[row], first)
        total[short] = np.log(forward[starts + lengths])
        return total

    def long_word(self, text: str) -> np.ndarray:
        """Log probability of ``text`` in each language: the forward algorithm along one word of any
        length, which only keeps the sums that the longest piece can reach back to."""
        found = self.finder.iter(text)
        end, row = next(found, (len(text), 0))
        reach = int(self.sizes.max(initial=1))
        sums = deque([np.ones(len(self.model.languages))], maxlen=reach)
        scaled = np.zeros(len(self.model.languages))
        for at in range(len(text)):
            here = sums[-1] * UNKNOWN
            while end == at:
                here = here + sums[-self.sizes[row]] * self.model.chances[row]
                end, row = next(found, (len(text), 0))
            sums.append(here)
            if at % SCALE_EVERY == 0:
                scaled += np.log(here)
                sums = deque((s / here for s in sums), maxlen=reach)
        return scaled + np.log(sums[-1])

    def _learn(self, texts: list[list[str]]) -> None:
        new = set().union(*texts).difference(self.known)
        if self.known and len(self.known) + len(new) > CACHED_WORDS:
            self.known, self.scores = {}, self.scores[:0]
            new = set().union(*texts)
        words = sorted(new)
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        blocks = [self.words(words[i : i + SIDE_BY_SIDE]) for i in range(0, len(words), SIDE_BY_SIDE)]
        self.scores = np.concatenate([self.scores, *blocks])

    def _judge(self, texts: list[list[str]]) -> Iterator[tuple[str, float]]:
        self._learn(texts)
        for words in texts:
            if not words:
                yield UNDETERMINED, 0.0
                continue
            rows = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
            total = self.scores[rows].sum(0)
            best = int(total.argmax())
            yield self.model.languages[best], float(1 / np.exp(total - total[best]).sum())

    def texts(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float]]:
        """Language and score of each text."""
        held, n = [], 0
        for text in texts:
            held.append(letter_runs((text or "").lower()) if self.model.languages else [])
            n += len(held[-1])
            if n >= WORDS_HELD:
                yield from self._judge(held)
                held, n = [], 0
        yield from self._judge(held)


def learn_languages(labelled: DataFrame, pieces_path: str, most_texts: int = LABELLED_TEXTS) -> Model:
    """Count pieces by language in texts (text, lang): of each language about ``most_texts`` distinct
    ones at most, those of the smallest hash, so that rare languages are learned from all they have.
    A word counts for every piece it holds, longer pieces for more."""
    pieces = read_pieces(pieces_path)
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    shares = known.groupBy("lang").agg((F.lit(most_texts) / F.greatest(F.approx_count_distinct("text"), F.lit(1))).alias("share"))
    place = F.xxhash64("text").bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))  # from 0 to 1
    # The share of a language with fewer texts is above 1: it gives all of them.
    some = known.join(F.broadcast(shares), "lang").where(place < F.col("share")).select("lang", "text").distinct()
    longest = max(map(len, pieces))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words.setdefault(lang, Counter()).update(letter_runs(text.lower()))
        rows = Counter()
        for lang, counts in words.items():
            for word, n in counts.items():
                text, at = f" {word}", 0
                while at < len(text):  # the longest piece that fits, in turn
                    end = next((e for e in range(min(len(text), at + longest), at, -1) if text[at:e] in pieces), at + 1)
                    if text[at:end] in pieces:
                        rows[lang, pieces[text[at:end]]] += n
                    at = end
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in rows], pa.string()), pa.array([k[1] for k in rows], pa.int64()), pa.array(list(rows.values()), pa.int64())],
            names=["lang", "piece", "n"],
        )

    found = some.mapInArrow(count, "lang string, piece long, n long").groupBy("lang", "piece").agg(F.sum("n")).collect()
    languages = sorted({lang for lang, _, _ in found})
    counts = np.zeros((len(pieces), len(languages)))
    for lang, piece, n in found:
        counts[piece, languages.index(lang)] = n
    return Model(languages, pieces, counts)


def predict_language(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` without text but with lang_pred and score (0 to 1: the share of the best language
    in the probability of the text). A text that is null or has no letters is ``und`` with score 0."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            found = list(scorer.texts(t.as_py() for t in batch.column("text")))
            kept = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                names=[*kept.schema.names, "lang_pred", "score"],
            )

    return docs.mapInArrow(predict, docs.drop("text").schema.add("lang_pred", "string").add("score", "double"))


def language_query(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all documents of ``folder``, learned from three quarters of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out)
    model = learn_languages(docs.where(~F.col("held_out")), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return predict_language(docs.select("doc_id", "held_out", "text"), model)
