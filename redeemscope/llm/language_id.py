"""Language identification by a sparse linear model of character n-grams.

Texts become TF-IDF weights of hashed character n-grams of one to three
letters. A multinomial logistic regression is trained on them with the
follow-the-regularised-leader update, whose elastic-net penalty leaves most
weights at exactly zero, and a temperature fitted on rows kept back from
training turns its scores into probabilities. Document frequencies are counted
over all training rows; only the regression sees a bounded sample of their
distinct texts.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemscope.sources.tables import read_table

UNKNOWN = "und"
BUCKETS = 32_768
#: At most so many different texts of each language train the regression.
SAMPLE_PER_LANGUAGE = 500
#: Every fifth of them fits the temperature instead.
CALIBRATION_STEP = 5
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.01
TEMPERATURES = np.geomspace(0.05, 20, 60)
#: One part in so many is held out of training.
FOLDS = 5


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(code).isalpha() for code in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def ngram_buckets(text: str | None) -> np.ndarray:
    """Bucket of every n-gram of the whole text, case and signs aside; empty
    for a text without a letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.zeros(0, np.int64)
    codes = np.where(letter, codes, 32).astype(np.uint32)
    pairs = codes[:-1] * np.uint32(0x01000193) + codes[1:]
    triples = pairs[:-1] * np.uint32(0x01000193) + codes[2:]
    grams = np.concatenate((codes, pairs + np.uint32(0x51ED270B), triples + np.uint32(0x2F0B4C47)))
    return ((grams * np.uint32(0x9E3779B1)) >> np.uint32(17)).astype(np.int64)


def document_frequencies(df: DataFrame, text: str) -> np.ndarray:
    """Rows that hold each bucket, with the number of rows at the end. Every
    task sends one row per bucket at most."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for frame in frames:
            for value in frame["text"]:
                seen = np.zeros(BUCKETS, bool)
                seen[ngram_buckets(value)] = True
                total[:-1] += seen
            total[-1] += len(frame)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "rows": total[used]})

    counted = df.select(df[text].alias("text")).mapInPandas(count, "bucket long, rows long")
    found = np.zeros(BUCKETS + 1, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("rows").alias("rows")).collect():
        found[row["bucket"]] = row["rows"]
    return found


def labelled_sample(df: DataFrame, text: str, label: str, per_label: int = SAMPLE_PER_LANGUAGE) -> pd.DataFrame:
    """``per_label`` different texts of each label, or all if there are fewer: those
    with the smallest hashes, so that copies don't count and a rerun takes the same."""
    place = F.xxhash64(text)
    found = df.groupBy(F.col(label).alias("label")).agg(F.count_distinct(place).alias("texts")).collect()
    if not found:
        return pd.DataFrame({"text": [], "label": []})
    # Somewhat more than wanted pass the bound on the hash; the rest is cut exactly.
    enough = per_label + 6 * math.sqrt(per_label)
    chosen = F.lit(False)
    for row in found:
        bound = min(int(2**64 * min(enough / row["texts"], 1)) - 2**63, 2**63 - 1)
        chosen = chosen | ((F.col(label) == row["label"]) & (place <= bound))
    rows = df.where(chosen).select(F.col(text).alias("text"), F.col(label).alias("label"), place.alias("place"))
    sample = rows.distinct().toPandas().sort_values(["place", "text"]).groupby("label").head(per_label)[["text", "label"]]
    return sample.sort_values(["text", "label"], ignore_index=True).sample(frac=1, random_state=0, ignore_index=True)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Buckets of the text and their TF-IDF weights, of length 1 together."""
        counts = np.bincount(ngram_buckets(text), minlength=BUCKETS)
        at = np.flatnonzero(counts)
        values = np.log1p(counts[at]) * self.idf[at]
        return at, values / max(np.sqrt(values @ values), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        at, values = self.features(text)
        if not len(at) or not self.languages:
            return UNKNOWN, 0.0
        chances = softmax(values @ self.weights[at] / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max())
    return powers / powers.sum()


def train(sample: pd.DataFrame, frequencies: np.ndarray) -> LanguageModel:
    """Fit weights and temperature. Without labelled rows the model knows no
    language and answers ``und``."""
    languages = sorted(sample["label"].unique())
    idf = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1
    blank = LanguageModel(languages, idf, np.zeros((BUCKETS, len(languages))))
    rows = [(*blank.features(text), languages.index(label)) for text, label in zip(sample["text"], sample["label"], strict=True)]
    rows = [row for row in rows if len(row[0])]
    kept_back, rows = rows[::CALIBRATION_STEP], [row for i, row in enumerate(rows) if i % CALIBRATION_STEP]
    leader = np.zeros((BUCKETS, len(languages)))
    squares = np.zeros_like(leader)

    def weights_at(at: np.ndarray) -> np.ndarray:
        z, n = leader[at], squares[at]
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    for _ in range(EPOCHS):
        for at, values, label in rows:
            now = weights_at(at)
            error = softmax(values @ now)
            error[label] -= 1
            gradient = values[:, None] * error
            grown = squares[at] + gradient**2
            leader[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / ALPHA * now
            squares[at] = grown
    weights = weights_at(np.arange(BUCKETS))

    def loss(temperature: float) -> float:
        return -sum(
            np.log(max(softmax(values @ weights[at] / temperature)[label], 1e-12)) for at, values, label in kept_back
        )

    return LanguageModel(languages, idf, weights, float(min(TEMPERATURES, key=loss)) if kept_back else 1.0)


def fit_language_model(df: DataFrame, text: str, label: str) -> LanguageModel:
    """Learn from the rows that have a text and a label."""
    known = df.where(F.col(text).isNotNull() & F.col(label).isNotNull())
    return train(labelled_sample(known, text, label), document_frequencies(known, text))


def predict_language(df: DataFrame, text: str, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``.

    A null text or one without a letter gets ``und`` with score 0. Rows are
    judged one by one by their whole text; other columns pass through, and
    columns of these two names are replaced.
    """

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([model.predict(text) for text in batch], columns=["lang", "score"])

    guess = F.pandas_udf(predict, "lang string, score double")
    return (
        df.withColumn("_guess", guess(F.col(text)))
        .withColumns({"lang_pred": F.col("_guess.lang"), "lang_score": F.col("_guess.score")})
        .drop("_guess")
    )


def held_out(key: Column) -> Column:
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


def identify_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document; one document in five is held out of training."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    model = fit_language_model(docs.where(~held_out(F.col("doc_id"))), "text", "lang")
    return predict_language(docs, "text", model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )
