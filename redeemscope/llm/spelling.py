"""Spelling variants: rare words one edit away from a much more frequent one.

Two words are near if one inserted, deleted or replaced letter turns one into the
other, which is so exactly if their common prefix and suffix together reach the
longer length minus one. To find all such pairs without comparing all words, each
word is cut into four parts, and words that agree outside one part form a block:
a single edit damages one part only. Blocks are compared as dense tiles, padded
matrices of code points read from the left for prefixes and from the right for
suffixes. A block with very many words is cut into chunks whose pairs are tiles of
their own, so no task holds a whole block.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemscope.session import job_dir

#: Runs of Latin letters, as Latin-1 bytes after lower-casing A to Z.
LEAST_LETTERS = 7
LEAST_USES = 2
#: A word is a variant of a near word that is at least so many times as frequent.
RATIO = 10
PARTS = 4
#: Words in one chunk of a large block.
CHUNK = 512
#: Code points in one padded matrix.
CELLS = 20_000_000
#: Words counted in a task before they are handed on.
TALLY = 500_000


def count_words(df: DataFrame, text: str, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``word`` and its uses ``n`` over all texts: runs of the letters A to Z and
    U+00C0 to U+00FF, with A to Z in lower case. A null text has no words."""
    run = re.compile(rb"[a-z\xc0-\xff]{%d,}+" % least_letters)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> pd.DataFrame:
            return pd.DataFrame({"word": [word.decode("latin-1") for word in tally], "n": list(tally.values())})

        tally = Counter()
        for frame in frames:
            for value in frame["text"]:
                if value:
                    # Other letters become "?", and only A to Z have a lower case in bytes.
                    tally.update(run.findall(value.encode("latin-1", "replace").lower()))
                if len(tally) > TALLY:
                    yield rows()
                    tally.clear()
        if tally:
            yield rows()

    counted = df.select(F.col(text).alias("text")).mapInPandas(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _blocks(words: DataFrame) -> DataFrame:
    """Each word in its blocks: ``size`` is the length of the shorter words of a
    block, ``gap`` the part that may differ."""
    choice = F.explode(F.sequence(F.lit(0), F.lit(2 * PARTS - 1))).alias("choice")
    cut = words.select("word", "n", F.length("word").alias("letters"), choice).selectExpr(
        "word", "n", "letters", f"letters - choice div {PARTS} AS size", f"choice % {PARTS} AS gap"
    )
    return cut.selectExpr(
        "word", "n", "size", "gap",
        f"""xxhash64(size, gap, substring(word, 1, int(size * gap div {PARTS})),
                     substring(word, int(letters - size + size * (gap + 1) div {PARTS} + 1))) AS block""",
    )


def _whole_tiles(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut sorted batches anew, so that none ends inside a tile or holds too many
    code points."""
    waiting = None
    for frame in frames:
        frame = frame if waiting is None else pd.concat([waiting, frame], ignore_index=True)
        tile = frame[["block", "low", "high"]].to_numpy()
        starts = np.flatnonzero(np.append(True, (tile[1:] != tile[:-1]).any(axis=1)))
        first = 0
        for start, end in zip(starts, starts[1:], strict=False):
            if (end - first) * (frame["size"].iloc[first:end].max() + 1) > CELLS and start > first:
                yield frame.iloc[first:start]
                first = start
        if starts[-1] > first:
            yield frame.iloc[first : starts[-1]]
        waiting = frame.iloc[starts[-1] :]
    if waiting is not None:
        yield waiting


def _code_points(words: list[str]) -> np.ndarray:
    return np.array(words).view(np.uint32).reshape(len(words), -1)


def _near_in_tiles(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all near pairs of whole tiles, each pair once over all blocks."""
    words = frame["word"].tolist()
    ahead, back = _code_points(words), _code_points([word[::-1] for word in words])
    letters = np.fromiter(map(len, words), np.int64, len(words))
    size, gap = frame["size"].to_numpy(), frame["gap"].to_numpy()
    first, last = size * gap // PARTS, size * (gap + 1) // PARTS + (gap == PARTS - 1)
    tile = frame[["block", "low", "high"]].to_numpy()
    tile = np.cumsum(np.append(0, (tile[1:] != tile[:-1]).any(axis=1)))
    chunk, crosses = frame["chunk"].to_numpy(), frame["low"].to_numpy() != frame["high"].to_numpy()
    found = []
    # Compare all rows with the one so many places on, as long as a tile has both.
    left, shift = np.arange(len(words)), 0
    while len(left):
        shift += 1
        left = left[left + shift < len(words)]
        left = left[tile[left] == tile[left + shift]]
        a = left[(np.minimum(letters[left], letters[left + shift]) == size[left])
                 & (~crosses[left] | (chunk[left] != chunk[left + shift]))]
        b = a + shift
        prefix, suffix = (ahead[a] != ahead[b]).argmax(axis=1), (back[a] != back[b]).argmax(axis=1)
        near = prefix + suffix >= np.maximum(letters[a], letters[b]) - 1
        # The block whose gap has the first difference counts the pair.
        near &= (first[a] <= prefix) & (prefix < last[a])
        found.append((a[near], b[near]))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in _whole_tiles(frames):
        a, b = _near_in_tiles(frame)
        words, uses = frame["word"].to_numpy(), frame["n"].to_numpy()
        here, there = np.append(a, b), np.append(b, a)
        if len(here):
            yield pd.DataFrame({"word": words[here], "near": words[there], "near_n": uses[there]})


def near_words(words: DataFrame, folder: str) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of different words one edit
    apart, in both directions. ``words`` holds each ``word`` once, with its ``n``."""
    spark = words.sparkSession
    blocks = _blocks(words)
    sizes = blocks.groupBy("block").count()
    sizes.where(F.col("count") > CHUNK).write.parquet(f"{folder}/large")
    large = spark.read.parquet(f"{folder}/large")
    chunks = F.coalesce(F.ceil(F.col("count") / CHUNK), F.lit(1))
    other = F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1))
    tiles = (
        blocks.join(large, "block", "left")
        .withColumn("chunk", F.pmod(F.xxhash64("word", F.lit(1)), chunks)).withColumn("other", other)
        .select("block", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"),
                "chunk", "size", "gap", "word", "n")
    )
    keys = ["block", "low", "high"]
    dealt = tiles.repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInPandas(_compare, "word string, near string, near_n long")


def follow_forms(linked: DataFrame, ratio: int) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for words with a form.

    A form is at least ``ratio`` times as frequent as its word, so the counts bound
    the length of all chains."""
    links = linked.where("form IS NOT NULL").select("word", "form")
    least, most = linked.agg(F.min("n"), F.max("form_n")).first()
    roots = links.select("word", F.col("form").alias("root"))
    following = links.select(F.col("word").alias("from"), F.col("form").alias("to"))
    reached = (least or 1) * ratio**2
    while most and reached <= most:
        roots = roots.join(following, F.col("root") == F.col("from"), "left").select(
            "word", F.coalesce("to", "root").alias("root")
        )
        reached *= ratio
    return roots


def group_spellings(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every word.

    ``form`` is the most frequent near word if that is at least ``ratio`` (over 1)
    times as frequent, else null; of equally frequent ones it is the first in
    code-point order. ``root`` is where the chain of forms ends, the word itself if it
    has none.

    Repeated words are added up; a null word is left out, and other columns as well.
    An empty table gives an empty result.
    """
    folder = job_dir(words.sparkSession, "spellings")
    read = words.sparkSession.read.parquet
    words.where("word IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/words")
    known = read(f"{folder}/words")
    best = near_words(known, folder).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    known.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.rank")).alias("form_n"),
    ).write.parquet(f"{folder}/linked")
    linked = read(f"{folder}/linked")
    return linked.join(follow_forms(linked, ratio), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def corpus_spellings(df: DataFrame, text: str) -> DataFrame:
    """Spelling variants among the words of at least ``LEAST_LETTERS`` letters that
    the texts use at least ``LEAST_USES`` times."""
    return group_spellings(count_words(df, text).where(F.col("n") >= LEAST_USES))
