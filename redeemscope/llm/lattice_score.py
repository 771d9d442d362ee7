"""Language-model scores from a subword lattice.

A text's probability is summed over all ways to split it into pieces of an
existing subword vocabulary. Pieces never cross white space, so the sum is a
product over words, and each word's sum comes from a forward recursion in log
space over its lattice of pieces. The vocabulary stays as it is; the pieces'
probabilities start from their rank in it and are re-estimated on the training
words by expectation-maximisation. A word seen in training has one more arc, the
whole word by its frequency; the share of words seen only once says how often a
text needs the pieces instead.

Word counts are kept as a table. The most frequent words are sent to every task,
the others are joined by a hash, so that common words never meet in one task and
no word is left out.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemscope.llm import bpe
from redeemscope.llm.quality import split_words
from redeemscope.session import job_dir
from redeemscope.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

ROUNDS = 2
#: Words sent to every task, and their greatest length; all others are joined.
FREQUENT_WORDS, FREQUENT_LENGTH = 200_000, 64
#: Bytes from which a word is scored by itself instead of with others of its length.
LONG_WORD = 256
#: Added to each piece's expected count.
SMOOTHING = 0.01
FOLDS, HELD_OUT_FOLD = 7, 2
HASH = np.uint64(0x100000001B3)


class Lattice:
    """Pieces of a vocabulary, found by a rolling hash of their bytes. Only the
    lengths that pieces have are looked up."""

    def __init__(self, pieces: Sequence[bytes]):
        self.pieces = [piece for piece in dict.fromkeys(pieces) if piece]
        keys = np.array([self._hash(piece) for piece in self.pieces], np.uint64)
        lengths = np.array([len(piece) for piece in self.pieces])
        #: For each length: its factor in the hash, the sorted keys and their pieces.
        self.by_length = {}
        for length in np.unique(lengths).tolist():
            own = np.flatnonzero(lengths == length)
            own = own[np.argsort(keys[own])]
            self.by_length[length] = np.uint64(pow(int(HASH), length, 2**64)), keys[own], own

    @staticmethod
    def _hash(piece: bytes) -> int:
        value = 0
        for byte in piece:
            value = (value * int(HASH) + byte + 1) & 0xFFFFFFFFFFFFFFFF
        return value

    def _arcs(self, letters: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
        """For words of one length, the piece between each start and end, or -1,
        in the order of the ends."""
        arcs = {}
        rows, width = letters.shape
        prefixes = np.zeros((width + 1, rows), np.uint64)
        for end in range(1, width + 1):
            prefixes[end] = prefixes[end - 1] * HASH + letters[:, end - 1]
            for length, (factor, keys, pieces) in self.by_length.items():
                if length > end:
                    break
                value = prefixes[end] - prefixes[end - length] * factor
                found = np.minimum(np.searchsorted(keys, value), len(keys) - 1)
                known = keys[found] == value
                if known.any():
                    arcs[end - length, end] = np.where(known, pieces[found], -1)
        return arcs

    def _groups(self, words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions and bytes (plus one) of the words of each length. Every
        word begins with the space before it."""
        raw = [b" " + word.encode("utf-8", "surrogatepass") for word in words]
        lengths = np.array([len(word) for word in raw])
        for length in np.unique(lengths):
            for at in np.array_split(chosen := np.flatnonzero(lengths == length), -(-len(chosen) * int(length) // 400_000)):
                data = np.frombuffer(b"".join(raw[i] for i in at), np.uint8).reshape(len(at), length)
                yield at, data.astype(np.uint64) + np.uint64(1)

    @staticmethod
    def _forward(arcs: dict[tuple[int, int], np.ndarray], scores: np.ndarray, rows: int, width: int) -> np.ndarray:
        """Log probability of each prefix over all its segmentations."""
        reached = np.full((width + 1, rows), -np.inf)
        reached[0] = 0
        for (start, end), piece in arcs.items():
            reached[end] = np.logaddexp(reached[end], reached[start] + scores[piece])
        return reached

    def score(self, words: Sequence[str], scores: np.ndarray) -> np.ndarray:
        """Log probability of each word; ``scores`` ends with -inf for "no piece"."""
        out = np.zeros(len(words))
        for at, letters in self._groups(words):
            if letters.shape[1] >= LONG_WORD:
                out[at] = [self._score_long(word, scores) for word in letters]
            else:
                out[at] = self._forward(self._arcs(letters), scores, *letters.shape)[-1]
        return out

    def _score_long(self, letters: np.ndarray, scores: np.ndarray) -> float:
        """The same for one long word, such as a text in a script without spaces.

        The pieces at all places are looked up at once; only the sums go letter by
        letter."""
        width = len(letters)
        prefixes = [0]
        for letter in letters.tolist():
            prefixes.append((prefixes[-1] * int(HASH) + letter) & 0xFFFFFFFFFFFFFFFF)
        prefixes = np.array(prefixes, np.uint64)
        starts, ends, chances = [], [], []
        for length, (factor, keys, pieces) in self.by_length.items():
            value = prefixes[length:] - prefixes[: max(width + 1 - length, 0)] * factor
            found = np.minimum(np.searchsorted(keys, value), len(keys) - 1)
            at = np.flatnonzero(keys[found] == value)
            starts.append(at)
            ends.append(at + length)
            chances.append(scores[pieces[found[at]]])
        starts, ends, chances = map(np.concatenate, (starts, ends, chances))
        order = np.argsort(ends, kind="stable")
        first = np.searchsorted(ends[order], np.arange(width + 2)).tolist()
        starts, chances = starts[order].tolist(), chances[order].tolist()
        reached = [0.0]
        for end in range(1, width + 1):
            ways = [reached[starts[i]] + chances[i] for i in range(first[end], first[end + 1])]
            most = max(ways, default=-math.inf)
            reached.append(most + math.log(sum(math.exp(way - most) for way in ways)) if most > -math.inf else most)
        return reached[-1]

    def expected_counts(self, words: Sequence[str], weights: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """How often each piece is used in the words, over all segmentations. Words
        too long to be scored with others are read in parts, as words of their own."""
        total = np.zeros(len(self.pieces) + 1)
        if any(len(word) > LONG_WORD for word in words):
            parts = [[word[i : i + LONG_WORD] for i in range(0, len(word), LONG_WORD)] for word in words]
            words, weights = list(chain(*parts)), np.repeat(weights, list(map(len, parts)))
        for at, letters in self._groups(words):
            rows, width = letters.shape
            arcs = self._arcs(letters)
            reached = self._forward(arcs, scores, rows, width)
            left = np.full((width + 1, rows), -np.inf)
            left[width] = 0
            for (start, end), piece in reversed(arcs.items()):
                through = scores[piece] + left[end]
                left[start] = np.logaddexp(left[start], through)
                share = np.exp(reached[start] + through - reached[width]) * weights[at]
                total += np.bincount(np.where(piece < 0, len(self.pieces), piece), share, len(total))
        return total[:-1]


@lru_cache(maxsize=1)
def _task_lattice(name: str) -> Lattice:
    return Lattice(bpe.task_encoder(name).bytes_of)


def _normalised(counts: np.ndarray, ends: float) -> np.ndarray:
    """Log probabilities of the pieces, then of the end of a text, then of no piece."""
    return np.append(np.log(np.append(counts + SMOOTHING, ends + SMOOTHING)), -np.inf) - math.log(
        counts.sum() + ends + SMOOTHING * (len(counts) + 1)
    )


def _ranked_start(pieces: int) -> np.ndarray:
    return _normalised(1e6 / (np.arange(pieces) + 10.0), 1e3)


def count_words(df: DataFrame, text: str, learns: Column) -> DataFrame:
    """``word`` and its count in the rows that the model learns from; words of
    other rows only are there with 0."""
    words = split_words(F.translate(F.col(text), UPPER, LOWER))
    return (
        df.select(F.coalesce(learns, F.lit(False)).alias("learns"), F.explode(words).alias("word"))
        .groupBy("word").agg(F.count_if("learns").alias("count"))
    )


def fit_pieces(words: DataFrame, ends: int, name: str, pieces: int) -> np.ndarray:
    """Piece scores after ``ROUNDS`` of expectation-maximisation over all words
    with a count. Each word counts once, because the pieces are there for words
    that training has not seen. A round sends one row per piece and task."""
    scores = _ranked_start(pieces)
    for _ in range(ROUNDS):
        shared = words.sparkSession.sparkContext.broadcast(scores)

        def expect(frames: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            lattice, total = _task_lattice(name), np.zeros(pieces)
            for frame in frames:
                total += lattice.expected_counts(frame["word"].tolist(), np.ones(len(frame)), shared.value)
            used = np.flatnonzero(total)
            yield pd.DataFrame({"piece": used, "uses": total[used]})

        found = words.where("count > 0").mapInPandas(expect, "piece long, uses double")
        counts = np.zeros(pieces)
        for row in found.groupBy("piece").agg(F.sum("uses").alias("uses")).collect():
            counts[row["piece"]] = row["uses"]
        scores = _normalised(counts, ends)
    return scores


def score_texts(df: DataFrame, key: str, text: str, learns: Column, tokenizer_dir: str | None = None) -> DataFrame:
    """Per row: ``key``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``
    (add-one word unigram) and ``score`` (subword lattice), both as log10
    probabilities of the whole text with its end.

    A null text is empty and scores its end alone. Repeated rows are scored
    alike and all kept. Without rows to learn from, pieces keep the scores of
    their rank in the vocabulary.
    """
    spark = df.sparkSession
    name = bpe.ship_vocabulary(spark, tokenizer_dir)
    pieces = len(Lattice(bpe.task_encoder(name).bytes_of).pieces)
    folder = job_dir(spark, "word-counts")
    count_words(df, text, learns).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    ends = df.where(learns).count()
    totals = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0), F.count_if(F.col("count") == 1)
    ).first()
    tokens, kinds = totals[0] + ends, totals[1] + (ends > 0)
    spelled = (totals[2] + 1) / (tokens + 1)  # chance that a word comes from pieces
    scores = fit_pieces(counts, ends, name, pieces)
    shared_scores = spark.sparkContext.broadcast(scores)
    unseen = math.log10(tokens + kinds + 1)

    def mix(pieces_score: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Add the arc of the whole word; natural to decimal logarithm."""
        whole = (1 - spelled) * np.asarray(count, float) / max(tokens, 1)
        with np.errstate(divide="ignore"):
            return np.logaddexp(math.log(spelled) + pieces_score, np.log(whole)) / math.log(10)

    def score_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = _task_lattice(name)
        for frame in frames:
            yield frame.assign(score=mix(lattice.score(frame["word"].tolist(), shared_scores.value), frame["count"]))

    counts.mapInPandas(score_words, "word string, count long, score double").write.parquet(f"{folder}/scores")
    scored = spark.read.parquet(f"{folder}/scores")
    frequent = scored.where(F.length("word") <= FREQUENT_LENGTH).orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS)
    rows = [(row["word"].encode("utf-8", "surrogatepass"), row["count"], row["score"]) for row in frequent.toLocalIterator()]
    used = np.array([count for _, count, _ in rows], float)
    shared_table = spark.sparkContext.broadcast((
        {word: i for i, (word, _, _) in enumerate(rows)}, used > 0, np.log10(used + 1) - unseen, np.array([score for _, _, score in rows]),
    ))
    end_score, end_base = float(mix(scores[-2], ends)), math.log10(ends + 1) - unseen

    def per_text(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row of sums over frequent words for each text, and one row for each
        other word in it, with the times it is there."""
        index, is_known, bases, word_scores = shared_table.value
        for frame in frames:
            for first, last in bpe.text_batches(frame["text"].tolist()):
                part = frame.iloc[first:last]
                # In bytes, only A to Z have a lower case and only ASCII spaces divide words.
                split = [(text or "").encode("utf-8", "surrogatepass").lower().split() for text in part["text"]]
                lengths = np.fromiter(map(len, split), np.int64, len(split))
                words = list(chain.from_iterable(split))
                text_of = np.repeat(np.arange(len(split)), lengths)
                at = np.fromiter(map(index.get, words, repeat(-1)), np.int64, len(words))
                here, found = text_of[at >= 0], at[at >= 0]
                others = np.flatnonzero(at < 0)
                rest = Counter(zip(text_of[others].tolist(), map(words.__getitem__, others.tolist()), strict=True))
                rows = np.append(np.arange(len(split)), np.fromiter((text for text, _ in rest), np.int64, len(rest)))

                def sums(values: np.ndarray, start: float) -> np.ndarray:
                    return np.append(np.bincount(here, values[found], len(split)) + start, np.zeros(len(rest)))

                yield pd.DataFrame({
                    "key": part["key"].to_numpy()[rows], "digest": part["digest"].to_numpy()[rows],
                    "word": [None] * len(split) + [word for _, word in rest],
                    "times": np.append(lengths + 1, np.fromiter(rest.values(), np.int64, len(rest))),
                    "n_known": sums(is_known, ends > 0).astype(np.int64), "base_score": sums(bases, end_base),
                    "score": sums(word_scores, end_score),
                })

    kind = df.schema[key].dataType.simpleString()
    sums = df.select(df[key].alias("key"), F.coalesce(F.xxhash64(text), F.lit(0)).alias("digest"), df[text].alias("text")).mapInPandas(
        per_text, f"key {kind}, digest long, word binary, times long, n_known long, base_score double, score double"
    ).withColumn("word", F.col("word").cast("string"))
    # Rows without a word get a key of their own, so that they don't meet in one task.
    joined = sums.withColumn("place", F.coalesce("word", F.concat(F.lit(" "), F.col("digest").cast("string")))).join(
        scored.select(F.col("word").alias("place"), F.col("count"), F.col("score").alias("word_score")), "place", "left"
    )
    is_text = F.col("word").isNull()
    times, found = F.when(is_text, 0).otherwise(F.col("times")), F.coalesce("count", F.lit(0))
    summed = joined.groupBy("key", "digest").agg(
        F.count_if(is_text).alias("copies"),
        F.sum(F.when(is_text, F.col("times"))).alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(found > 0, times).otherwise(0)).alias("n_known"),
        F.sum(F.col("base_score") + times * (F.log10(found + 1) - unseen)).alias("base_score"),
        F.sum(F.col("score") + times * F.coalesce("word_score", F.lit(0.0))).alias("score"),
    )
    return summed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        F.col("key").alias(key),
        (F.col("n_tokens") / F.col("copies")).cast("long").alias("n_tokens"),
        (F.col("n_known") / F.col("copies")).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") / F.col("copies")).alias("base_score"),
        (F.col("score") / F.col("copies")).alias("score"),
    )


def fold(key: Column) -> Column:
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % FOLDS


def score_documents(spark: SparkSession, base: str) -> DataFrame:
    """Scores of all documents; one in seven is held out of training."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    scored = score_texts(docs, "doc_id", "text", fold(F.col("doc_id")) != HELD_OUT_FOLD)
    return scored.select(
        "doc_id", (fold(F.col("doc_id")) == HELD_OUT_FOLD).alias("held_out"),
        "n_tokens", "n_known", "train_tokens", "base_score", "score",
    )
