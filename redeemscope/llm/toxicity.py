"""Toxicity of texts by a weighted finite-state grammar of clauses.

A lexicon of word stems turns words into symbols: insults and threats, each with a
weight, and the words that change their meaning: whom they are aimed at, negation,
and verbs that report another's speech. Small transducers read these symbols, one
for negation, one for reported speech and one for the target, and are composed into
a single machine. It reads each clause with an insult or a threat and says what kind
of clause it is, so "they said he is not an idiot" counts for less than "you idiot".
The weights of the kinds are fitted to labelled texts, starting from what one would
expect of each.

The lexicon starts from a few common words. Stems that labelled texts show to be toxic
join it, which also covers languages and inflections that nobody listed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemscope.session import job_dir
from redeemscope.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
CLAUSE_END = re.compile(r"[.!?;:\n]")

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = "insult threat target negation report other".split()
# Common insults and threats, in English, German, French and Spanish.
INSULTS = (
    "asshole bastard clown coward disgusting filth idiot imbecile loser moron pathetic scum stupid trash vermin worthless "
    "abschaum arschloch trottel versager widerlich connard débile imbécile minable salaud "
    "asqueroso basura estúpid idiota imbécil"
).split()
THREATS = "kill murder strangle slaughter umbringen töten erschlagen tuer égorger matar asesinar".split()
# Words that say who is meant, that negate, and that report what others say.
WORDS = {
    TARGET: "you your yours he she him they them du dich dir ihr euch sie tu toi vous ils elles tú te usted ustedes ellos",
    NEGATION: "not no never isn't aren't don't nicht kein keine nie ne pas jamais nunca",
    REPORT: "said says say called calls wrote quoted claimed sagte sagt nannte schrieb dit disait appelé écrit dijo dice llamó escribió",
}
MEANINGS = {word: symbol for symbol, words in WORDS.items() for word in words.split()}

#: Texts of each label that train the model, about; labels of all others only count.
SAMPLE_PER_LABEL = 5_000
STEM_LENGTHS = range(3, 11)
#: A learned stem is at least so many times as common in toxic texts as in others.
LEAST_RATIO = 8.0
#: Chance that any learned stem is there by accident.
ACCIDENT = 0.01
#: Toxic and other texts that a listed word is taken to have been seen in already.
LISTED_BEFORE = (3.0, 0.1)
FOLDS = 5


# Each transducer: its states, and for a state and symbol the next state. The first
# state is where a clause starts. Negation reaches over the next two words.
NEGATING = (("plain", "near", "next"), lambda state, symbol: (
    "next" if symbol == NEGATION else {"next": "near"}.get(state, "plain")
))
REPORTING = (("own", "told"), lambda state, symbol: "told" if symbol == REPORT else state)
AIMING = (("free", "aimed"), lambda state, symbol: "aimed" if symbol == TARGET else state)


def compose(*machines) -> dict:
    """One table of transitions for machines that read the same symbols side by side."""
    symbols = (INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER)
    return {
        (states, symbol): tuple(step(state, symbol) for (_, step), state in zip(machines, states, strict=True))
        for states in product(*(states for states, _ in machines))
        for symbol in symbols
    }


MACHINES = NEGATING, REPORTING, AIMING
GRAMMAR = compose(*MACHINES)
START = tuple(states[0] for states, _ in MACHINES)
#: Kinds of clauses: what is said, whether it is meant, and whether it is aimed at someone.
KINDS = list(product((INSULT, THREAT), ("meant", "told", "negated"), ("free", "aimed")))
# What one would expect each kind to add to the score, for each unit of its words' weights.
EXPECTED = {"meant": 4.0, "told": 1.2, "negated": 1.0}
AIMED_MORE = 1.3


def read_clause(symbols: Iterable[tuple[str, float]]) -> dict[int, float]:
    """Weights of the clause's insults and threats by the kind of clause they make."""
    states, found = START, []
    for symbol, weight in symbols:
        if weight:
            negation, report, _ = states
            found.append((symbol, "negated" if negation != "plain" else "told" if report == "told" else "meant", weight))
        states = GRAMMAR[states, symbol]
    total: dict[int, float] = {}
    for symbol, sense, weight in found:
        kind = KINDS.index((symbol, sense, states[2]))
        total[kind] = total.get(kind, 0.0) + weight
    return total


class Lexicon:
    """Finds the clauses that hold a word with one of the weighted stems."""

    def __init__(self, stems: dict[str, tuple[str, float]]):
        self.stems = ahocorasick.Automaton()
        for stem, (symbol, weight) in stems.items():
            if weight > 0:
                self.stems.add_word(stem, (len(stem), symbol, weight))
        self.stems.make_automaton()

    def clauses(self, text: str | None) -> Iterator[list[tuple[str, float]]]:
        """Symbols and weights of each such clause, which is read once however many
        hits it has."""
        text = (text or "").lower()
        starts: dict[int, tuple[str, float]] = {}
        for end, (length, symbol, weight) in self.stems.iter(text) if len(self.stems) else ():
            start = end + 1 - length
            if not (start and text[start - 1].isalpha()) and weight > starts.get(start, ("", 0.0))[1]:
                starts[start] = symbol, weight
        done = 0
        for start in sorted(starts):
            if start < done:
                continue
            first = max(done, *(text.rfind(mark, done, start) + 1 for mark in ".!?;:\n"))
            end = CLAUSE_END.search(text, start)
            done = end.start() if end else len(text)
            yield [
                starts.get(word.start()) or (MEANINGS.get(word[0], OTHER), 0.0)
                for word in WORD.finditer(text, first, done)
            ]

    def features(self, text: str | None) -> np.ndarray:
        """For each kind of clause, how much of it the text has."""
        total = np.zeros(len(KINDS))
        for clause in self.clauses(text):
            for kind, weight in read_clause(clause).items():
                total[kind] += weight
        return np.log1p(total)


@dataclass(frozen=True)
class ToxicityModel:
    stems: dict[str, tuple[str, float]]
    weights: np.ndarray  # of each kind, then the bias

    def score(self, lexicon: Lexicon, text: str | None) -> float:
        return float(1 / (1 + np.exp(-(lexicon.features(text) @ self.weights[:-1] + self.weights[-1]))))


def label_sample(
    docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, per_label: int = SAMPLE_PER_LABEL
) -> tuple[DataFrame, dict[int, float]]:
    """Different texts with ``label`` 0 or 1, about ``per_label`` of each chosen by their
    hash, and how many texts each chosen one stands for.

    Only keys and hashes of the labelled texts are joined and shuffled; the texts
    themselves are read once more for the chosen keys.
    """
    folder = job_dir(docs.sparkSession, "labelled-sample")
    read = docs.sparkSession.read.parquet
    texts = docs.where(F.col(text).isNotNull()).select(
        F.col(key).alias("key"), F.pmod(F.xxhash64(text), F.lit(2**30)).alias("place"), F.col(text).alias("text")
    )
    marks = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("label IN (0, 1)")
    known = texts.select("key", "place").join(marks, "key")
    sizes = {row["label"]: row["texts"] for row in known.groupBy("label").agg(F.count_distinct("place").alias("texts")).collect()}
    stands_for = {value: max(1.0, size / per_label) for value, size in sizes.items()}
    chosen = F.lit(False)
    for value, times in stands_for.items():
        chosen = chosen | ((F.col("label") == value) & (F.col("place") < int(2**30 / times)))
    known.where(chosen).groupBy("place", "label").agg(F.min("key").alias("key")).write.parquet(f"{folder}/keys")
    texts.join(read(f"{folder}/keys"), ["key", "place"]).select("text", "label").distinct().write.parquet(f"{folder}/texts")
    return read(f"{folder}/texts"), stands_for


def count_stems(sample: DataFrame) -> DataFrame:
    """``stem`` with the number of toxic and other texts that have a word beginning so."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            tally = Counter(), Counter()
            for text, label in zip(frame["text"], frame["label"], strict=True):
                words = set(WORD.findall(text.lower()))
                tally[label].update({word[:length] for word in words for length in STEM_LENGTHS if length <= len(word)})
            stems = list(tally[0] | tally[1])
            if stems:
                yield pd.DataFrame({"stem": stems, "toxic": [tally[1][s] for s in stems], "other": [tally[0][s] for s in stems]})

    counted = sample.mapInPandas(count, "stem string, toxic long, other long")
    return counted.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def learn_stems(sample: DataFrame) -> dict[str, tuple[str, float]]:
    """Listed words and learned stems with their weights, the logarithm of how many
    times as common they are in toxic texts.

    A stem is learned if its share of toxic texts is too high for an accident, given
    how many stems there are. Of stems that begin alike, the one with the strongest
    evidence is taken.
    """
    texts = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    toxic, other = texts.get(1, 0), texts.get(0, 0)
    listed = dict.fromkeys(INSULTS, INSULT) | dict.fromkeys(THREATS, THREAT)

    def weight(seen_toxic: float, seen_other: float, before: tuple[float, float] = (0.5, 0.5)) -> float:
        shares = (seen_toxic + before[0]) / (toxic + before[0] + 1), (seen_other + before[1]) / (other + before[0] + 1)
        return float(np.log(shares[0] / shares[1]))

    if not toxic or not other:
        return {word: (symbol, 3.0) for word, symbol in listed.items()}
    counts = count_stems(sample).persist()
    stems = counts.count()
    seen, rate = F.col("toxic") + F.col("other"), toxic / (toxic + other)
    share = F.col("toxic") / seen
    # The evidence is the log-likelihood ratio against the overall rate of toxic texts.
    evidence = F.col("toxic") * F.log(share / rate) + F.when(F.col("other") > 0, F.col("other") * F.log((1 - share) / (1 - rate))).otherwise(0)
    often = F.col("toxic") * other >= LEAST_RATIO * F.col("other") * toxic
    strong = counts.where((F.col("toxic") > 0) & often).withColumn("evidence", evidence)
    strong = strong.where(F.col("evidence") > float(np.log(max(stems, 1) / ACCIDENT)))
    found = strong.orderBy(F.desc("evidence"), F.desc(F.length("stem")), "stem").collect()
    known = {row["stem"]: (row["toxic"], row["other"]) for row in counts.where(F.col("stem").isin(*listed)).collect()}
    counts.unpersist()
    chosen = {word: (symbol, weight(*known.get(word, (0, 0)), LISTED_BEFORE)) for word, symbol in listed.items()}
    for row in found:
        if not any(row["stem"].startswith(stem) or stem.startswith(row["stem"]) for stem in chosen):
            chosen[row["stem"]] = INSULT, weight(row["toxic"], row["other"])
    return chosen


def fit_weights(features: np.ndarray, labels: np.ndarray, times: np.ndarray, pull: float = 1.0, steps: int = 50) -> np.ndarray:
    """Logistic regression by Newton's method, drawn towards the expected weights."""
    expected = np.array([EXPECTED[sense] * (AIMED_MORE if aim == "aimed" else 1.0) for _, sense, aim in KINDS] + [-3.0])
    inputs = np.column_stack([features, np.ones(len(features))])
    weights = expected.copy()
    for _ in range(steps):
        chances = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (times * (chances - labels)) + pull * (weights - expected)
        bend = (inputs * (times * chances * (1 - chances))[:, None]).T @ inputs + pull * np.eye(len(weights))
        change = np.linalg.solve(bend, slope)
        weights = weights - np.clip(change, -1, 1)
        if np.abs(change).max() < 1e-8:
            break
    return weights


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic"
) -> ToxicityModel:
    """Learn from the texts whose key ``labels`` gives a label of 0 or 1.

    Without toxic and other texts to learn from, the listed words and expected
    weights stand. Copies of a text count once.
    """
    sample, stands_for = label_sample(docs, labels, key, text, label)
    stems = learn_stems(sample)

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = Lexicon(stems)
        for frame in frames:
            yield pd.DataFrame({"label": frame["label"], "features": [lexicon.features(text).tolist() for text in frame["text"]]})

    measured = sample.mapInPandas(measure, "label int, features array<double>")
    rows = measured.groupBy("label", "features").count().orderBy("label", "features").collect()
    times = [row["count"] * stands_for[row["label"]] for row in rows]
    features = np.array([row["features"] for row in rows]).reshape(len(rows), len(KINDS))
    return ToxicityModel(stems, fit_weights(features, np.array([row["label"] for row in rows], float), np.array(times, float)))


def score_toxicity(df: DataFrame, text: str, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, the probability from 0 to 1 that the text is toxic.

    Every row is scored by its whole text. A null text is scored like an empty one,
    by the share of toxic texts among those without a match. Other columns pass
    through; one named ``toxicity`` is replaced.
    """

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(model.stems)
        for batch in batches:
            yield pd.Series([model.score(lexicon, text) for text in batch], dtype=float)

    return df.withColumn("toxicity", F.pandas_udf(score, "double")(F.col(text)))


def held_out(key: Column) -> Column:
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


def score_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; the labels of one in five are held out of training."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    labels = read_table(spark, base, "labels").select("doc_id", "toxic")
    model = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, "text", model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
