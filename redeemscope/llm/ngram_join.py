"""Similarity self-join of texts on the Jaccard similarity of their word n-grams.

Texts with equal words are one text from the start. MinHash signatures are cut
into bands, their number and height chosen for the wanted recall, and shuffled on
the band hashes: texts that share one are candidates. Candidate groups then meet
with their full n-gram sets, in blocks of bounded size, and every pair in them is
verified exactly through an index of the n-grams. A task returns no pairs, only
each text's number of links and a spanning forest of the links, so that a group
of n near copies costs n rows, not n squared.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemscope.operators.components import connected_components
from redeemscope.session import job_dir
from redeemscope.sources.tables import read_table

GRAM_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
MOST_HASHES = 128
#: Texts in one block of a candidate group.
BLOCK_TEXTS = 1000
#: Bits of the bitmap that keeps other texts out of the shuffle (8 MB).
BITMAP_BITS = 2**26
MIX = np.uint64(0x9E3779B97F4A7C15)


@lru_cache
def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, hashes: int = MOST_HASHES) -> tuple[int, int]:
    """Number and height of bands: the highest bands, and so the fewest chance
    candidates, with which a pair of this similarity shares a band with
    probability ``recall``."""
    for rows in range(hashes, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)) if similarity < 1 else 1
        if bands * rows <= hashes:
            return bands, rows
    return hashes, 1


def _scramble(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX
    return (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def words_of(text: str | None) -> list[str]:
    """The words that texts are compared by."""
    return (text or "").lower().split()


def text_key(text: str | None) -> bytes | None:
    """A digest that texts with equal words share; null without words."""
    words = " ".join(words_of(text))
    return hashlib.md5(words.encode("utf-8", "surrogatepass")).digest() if words else None


def name_texts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts with their keys."""
    for frame in frames:
        yield pd.DataFrame({"text_key": [text_key(value) for value in frame["text"]], "text": frame["text"]})


class Grams:
    """N-gram hashes of texts; remembers the hashes of words it has seen."""

    def __init__(self, size: int = GRAM_WORDS, remembered: int = 500_000):
        self.size, self.remembered, self.known = size, remembered, {}

    def __call__(self, text: str | None) -> np.ndarray:
        """The text's set of n-grams, sorted. A shorter text is one n-gram, a
        text without words has none."""
        words = words_of(text)
        if not words:
            return np.zeros(0, np.uint64)
        if len(self.known) > self.remembered:
            self.known.clear()
        for word in set(words).difference(self.known):
            raw = word.encode("utf-8", "surrogatepass")
            self.known[word] = zlib.crc32(raw) << 32 | zlib.crc32(raw, 0x5BD1E995)
        hashes = _scramble(np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words)))
        size = min(self.size, len(words))
        grams = np.zeros(len(words) - size + 1, np.uint64)
        for i in range(size):
            grams = _scramble(grams + hashes[i : len(words) - size + 1 + i])
        return np.unique(grams)


def band_hashes(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band of the MinHash signature."""
    seeds = _scramble(np.arange(1, bands * rows + 1, dtype=np.uint64) * MIX)
    least = np.full(bands * rows, np.iinfo(np.uint64).max)
    for part in np.array_split(grams, -(-len(grams) // 2048)):
        mixed = (part[:, None] ^ seeds) * MIX
        least = np.minimum(least, (mixed ^ (mixed >> np.uint64(31))).min(axis=0))
    out = np.arange(bands, dtype=np.uint64)
    for column in least.reshape(bands, rows).T:
        out = _scramble(out + column)
    return out.astype(np.int64)


def link_texts(
    sets: list[np.ndarray], side: np.ndarray, copies: np.ndarray, similarity: float, across: bool
) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Verify all pairs of texts: the documents each text is linked to, and a
    spanning forest of the links. With ``across``, only pairs of two sides count."""
    sizes = np.array([len(grams) for grams in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, gram = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(gram, kind="stable")
    holders = owner[order]
    bounds = np.append(np.searchsorted(gram[order], np.arange(gram.max() + 1)), len(gram))
    starts = np.append(0, np.cumsum(sizes))
    links, forest, parent = np.zeros(len(sets), np.int64), [], list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(len(sets)):
        own = gram[starts[i] : starts[i + 1]]
        first, lengths = bounds[own], bounds[own + 1] - bounds[own]
        shared = lengths > 1
        first, lengths = first[shared], lengths[shared]
        if not len(first):
            continue
        at = np.arange(lengths.sum()) + np.repeat(first - np.cumsum(lengths) + lengths, lengths)
        common = np.bincount(holders[at], minlength=len(sets))
        linked = common >= similarity * (sizes + sizes[i] - common) - 1e-9
        linked[i] = False
        if across:
            linked &= side != side[i]
        partners = np.flatnonzero(linked)
        links[i] = copies[partners].sum()
        for j in partners[partners > i].tolist():
            a, b = root(i), root(j)
            if a != b:
                parent[b] = a
                forest.append((i, j))
    return links, forest


def similar_texts(df: DataFrame, key: str, text: str, similarity: float = SIMILARITY, size: int = GRAM_WORDS) -> DataFrame:
    """One row per input row: ``key``, ``class_id`` (the smallest key among the
    rows linked with it, directly or through others) and ``n_links`` (other rows
    with equal words or a similar text).

    Words are compared in lower case. A null text or one without words is a
    class of its own. Repeated rows are copies; other columns are left out. An
    empty table gives an empty result.
    """
    spark = df.sparkSession
    folder = job_dir(spark, "similar-texts")
    bands, rows = choose_bands(similarity)
    keyed = df.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams = Grams(size)
        for frame in frames:
            found = [grams(value) for value in frame["text"]]
            hashes = [band_hashes(own, bands, rows) if len(own) else None for own in found]
            names = [text_key(value) for value in frame["text"]]
            yield pd.DataFrame({"key": frame["key"], "text_key": names, "bands": hashes})

    kind = df.schema[key].dataType.simpleString()
    keyed.mapInPandas(sign, f"key {kind}, text_key binary, bands array<long>").write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    texts = signed.where("text_key IS NOT NULL").groupBy("text_key").agg(
        F.count("*").alias("copies"), F.first("bands").alias("bands"), F.min("key").alias("first_key")
    )
    banded = texts.select("text_key", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("text_key").alias("leader"), F.count("*").alias("texts")).where("texts > 1")
    candidates = connected_components(banded.join(leaders, "band"), "text_key", "leader")
    _place_candidates(candidates, texts).write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")

    def verify(frame: pd.DataFrame) -> pd.DataFrame:
        grams = Grams(size)
        sets = [grams(value) for value in frame["text"]]
        keys, side = frame["text_key"].tolist(), frame["side"].to_numpy()
        first, second = frame["pair"].iloc[0].split("-")
        links, forest = link_texts(sets, side, frame["copies"].to_numpy(), similarity, first != second)
        out = [(keys[i], None, int(count)) for i, count in enumerate(links.tolist()) if count]
        return pd.DataFrame(out + [(keys[i], keys[j], 0) for i, j in forest], columns=["text_key", "other", "links"])

    wanted = places.select("text_key").distinct()
    named = keyed.select("text").mapInPandas(name_texts, "text_key binary, text string")
    # The join with the places is exact. A semi-join here would be moved below the bitmap and shuffle every text.
    whole = _probably_in(named, wanted).groupBy("text_key").agg(F.first("text").alias("text"))
    whole.join(places, "text_key").groupBy("bin", "pair").applyInPandas(
        verify, "text_key binary, other binary, links long"
    ).write.parquet(f"{folder}/links")
    found = spark.read.parquet(f"{folder}/links")
    classes = connected_components(found.where("other IS NOT NULL"), "text_key", "other")
    links = found.groupBy("text_key").agg(F.sum("links").alias("links"))
    described = (
        texts.select("text_key", "copies", "first_key").join(links, "text_key", "left")
        .join(classes.withColumnRenamed("node", "text_key"), "text_key", "left")
        .select(
            "text_key", F.coalesce("component", "text_key").alias("class_key"), "first_key",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    # Classes are settled among the different texts. Both tables are read from storage before they are joined, so that
    # adaptive execution can split a text with very many copies and a class with very many texts.
    described.write.parquet(f"{folder}/texts")
    described = spark.read.parquet(f"{folder}/texts")
    described.groupBy("class_key").agg(F.min("first_key").alias("class_id")).write.parquet(f"{folder}/classes")
    described.join(spark.read.parquet(f"{folder}/classes"), "class_key").select("text_key", "class_id", "n_links").write.parquet(
        f"{folder}/labels"
    )
    return signed.select("key", "text_key").join(spark.read.parquet(f"{folder}/labels"), "text_key", "left").select(
        F.col("key").alias(key),
        F.coalesce("class_id", "key").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )


def _probably_in(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``texts`` whose key's bit is set in a bitmap of the wanted keys.
    All wanted rows pass, and few others, so that an exact join after it hardly
    shuffles texts in vain. The bitmap's size is fixed, so it can be broadcast."""
    bit = F.pmod(F.xxhash64("text_key"), F.lit(BITMAP_BITS))
    bitmaps = (
        wanted.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bitmap"))
    )
    marked = texts.withColumn("bit", bit).withColumn("bucket", F.bitmap_bucket_number("bit"))
    is_set = """getbit(
        cast(conv(hex(substring(bitmap, cast(bitmap_bit_position(bit) div 8 as int) + 1, 1)), 16, 10) as int),
        cast(bitmap_bit_position(bit) % 8 as int)) = 1"""
    return marked.join(F.broadcast(bitmaps), "bucket").where(is_set).select(*texts.columns)


def _place_candidates(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Deal candidate groups out to tasks. Small groups share a bin; a group
    over the block size is cut into blocks, and each pair of blocks is a task."""
    sizes = candidates.groupBy("component").agg(F.count("*").alias("texts"))
    bins = max(1, candidates.count() // BLOCK_TEXTS)
    placed = (
        candidates.join(sizes, "component")
        .withColumn("blocks", F.ceil(F.col("texts") / BLOCK_TEXTS))
        .withColumn("side", F.pmod(F.xxhash64("node"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    )
    pair = F.concat_ws("-", F.least("side", "other"), F.greatest("side", "other"))
    shared = F.concat(F.lit("bin "), F.pmod(F.xxhash64("component"), F.lit(bins)))
    return placed.select(
        F.col("node").alias("text_key"), "side",
        F.when(F.col("blocks") == 1, shared).otherwise(F.hex("component")).alias("bin"), pair.alias("pair"),
    ).join(texts.select("text_key", "copies"), "text_key")


def join_documents(spark: SparkSession, base: str) -> DataFrame:
    """Classes of similar documents and each document's number of links."""
    return similar_texts(read_table(spark, base, "documents"), "doc_id", "text")
