"""Packing documents into training windows by multiway number partitioning.

A document is cut at binary sizes: whole windows first, then blocks of 1024,
512 and 256 tokens, then what is left. Whole windows need no packing. The other
pieces are packed in groups by the Karmarkar-Karp differencing method: every
piece starts as a partial partition of the group's windows, and the two partial
partitions with the largest imbalance are merged again and again, the fullest
window of one with the emptiest of the other. The windows come out nearly equal,
so a group that holds barely less than its windows' capacity fits. If a window
would exceed the capacity, the group gets one window more.
"""

from __future__ import annotations

import heapq
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemscope.llm import bpe
from redeemscope.sources.tables import read_table

WINDOW = 2048
#: The smallest block that is cut off a document; shorter rests stay whole.
SMALLEST_BLOCK = 256
#: Windows packed together, and tokens left free in each on average. Blocks fill
#: windows exactly; the rests of any length need a little room to balance.
GROUP_WINDOWS = 16
ROOM = 4
END_OF_DOCUMENT = 1
#: The fast library fails on about a million white-space characters in a row; texts with
#: so many take the slower encoder.
LONG_SPACE = re.compile(r"\s{100000}")
#: Sequences that one partition can number.
NUMBERS = 2**33


def cut(tokens: int, window: int = WINDOW, smallest: int = SMALLEST_BLOCK) -> list[tuple[int, int]]:
    """Start and length of each piece of a document of so many tokens."""
    pieces = [(start, window) for start in range(0, tokens - window + 1, window)]
    start, block = len(pieces) * window, window // 2
    while start < tokens:
        if block < smallest:
            pieces.append((start, tokens - start))
            break
        if tokens - start >= block:
            pieces.append((start, block))
            start += block
        block //= 2
    return pieces


def balance(lengths: Sequence[int], windows: int) -> list[list[int]]:
    """Positions of the pieces in each window, by multiway differencing."""
    heap = []
    for i, length in enumerate(lengths):
        sums, members = [length] + [0] * (windows - 1), [[i]] + [[] for _ in range(windows - 1)]
        heap.append((-length if windows > 1 else 0, i, sums, members))
    heapq.heapify(heap)
    number = len(heap)
    while len(heap) > 1:
        _, _, sums, members = heapq.heappop(heap)
        _, _, other_sums, other_members = heapq.heappop(heap)
        merged = [
            (a + b, x + y)
            for a, b, x, y in zip(sums, reversed(other_sums), members, reversed(other_members), strict=True)
        ]
        merged.sort(key=lambda pair: -pair[0])
        least, number = merged[-1][0], number + 1
        heapq.heappush(
            heap, (least - merged[0][0], number, [total - least for total, _ in merged], [x for _, x in merged])
        )
    return heap[0][3] if heap else []


def fit(lengths: Sequence[int], window: int = WINDOW) -> list[list[int]]:
    """Pack pieces into as few windows as balancing allows."""
    windows = max(1, -(-sum(lengths) // window))
    while True:
        packed = balance(lengths, windows)
        if all(sum(lengths[i] for i in members) <= window for members in packed):
            return [members for members in packed if members]
        windows += 1


def group_pieces(lengths: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Bounds of runs of pieces that hold at most ``capacity`` tokens together."""
    start = total = end = 0
    for length in lengths:
        if total + length > capacity and end > start:
            yield start, end
            start, total = end, 0
        total, end = total + length, end + 1
    if end > start:
        yield start, end


@lru_cache(maxsize=1)
def _fast_encoding(name: str) -> tiktoken.Encoding:
    """The vocabulary in the library that encodes fastest; it gives the same ids."""
    encoder = bpe.task_encoder(name)
    special = set(encoder.special.values())
    ranks = {text: token for token, text in enumerate(encoder.bytes_of) if token not in special}
    return tiktoken.Encoding(name, pat_str=bpe.WORD.pattern, mergeable_ranks=ranks, special_tokens=encoder.special)


def encode_text(name: str, text: str) -> np.ndarray:
    """Ids of one text of any length."""
    if len(text) >= 100_000 and LONG_SPACE.search(text):
        return np.array(next(bpe.task_encoder(name).encode_batch([text])))
    return _fast_encoding(name).encode_to_numpy(text, allowed_special="all")


def document_pieces(df: DataFrame, id_column: str, text: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Cut each text's ids, with the end-of-document id after them, into pieces:
    the row's id, ``start``, ``length``, ``ids_crc32`` and ``doc_tokens``."""
    name = bpe.ship_vocabulary(df.sparkSession, tokenizer_dir)

    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for key, value in zip(frame["id"].tolist(), frame["text"], strict=True):
                ids = np.append(encode_text(name, value or ""), END_OF_DOCUMENT).astype("<u4")
                rows += [
                    (key, start, length, zlib.crc32(ids[start : start + length]), len(ids))
                    for start, length in cut(len(ids))
                ]
            yield pd.DataFrame(rows, columns=["id", "start", "length", "ids_crc32", "doc_tokens"])

    kind = df.schema[id_column].dataType.simpleString()
    return df.select(df[id_column].alias("id"), df[text].alias("text")).mapInPandas(
        pieces, f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long"
    )


def pack_pieces(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of at most ``window``.

    Pieces are dealt out by a hash of the whole row and sorted, so that a task
    that runs again packs them alike. A task holds one batch of pieces and one
    open group, never a partition.
    """
    kind = (
        F.when(F.col("length") == window, 0).when(F.col("length") % SMALLEST_BLOCK == 0, 1).otherwise(2)
    )
    dealt = (
        pieces.repartition(F.xxhash64(*pieces.columns))
        .withColumn("kind", kind).sortWithinPartitions("kind", *pieces.columns)
    )

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() * NUMBERS
        waiting = None
        for frame in frames:
            frame = frame if waiting is None else pd.concat([waiting, frame], ignore_index=True)
            done, number, packed = _pack_groups(frame, number, window, False)
            waiting = frame.iloc[done:]
            yield packed
        if waiting is not None and len(waiting):
            yield _pack_groups(waiting, number, window, True)[2]

    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in pieces.schema.fields)
    return dealt.mapInPandas(pack, f"{fields}, sequence_id long, offset long")


def _pack_groups(frame: pd.DataFrame, number: int, window: int, last: bool) -> tuple[int, int, pd.DataFrame]:
    """Pack the complete groups of sorted pieces; also the open one if ``last``.
    Returns the number of rows used, the next sequence number and the rows."""
    kinds, lengths = frame["kind"].to_numpy(), frame["length"].tolist()
    sequence, offset = np.zeros(len(frame), np.int64), np.zeros(len(frame), np.int64)
    done = int(np.searchsorted(kinds, 0, side="right"))
    sequence[:done] = number + np.arange(done)
    number += done
    for kind, room in ((1, 0), (2, ROOM)):
        first, end = int(np.searchsorted(kinds, kind)), int(np.searchsorted(kinds, kind, side="right"))
        for a, b in group_pieces(lengths[first:end], GROUP_WINDOWS * (window - room)):
            if first + b == len(frame) and not last:
                break
            for members in fit(lengths[first + a : first + b], window):
                at = 0
                for i in members:
                    sequence[first + a + i], offset[first + a + i] = number, at
                    at += lengths[first + a + i]
                number += 1
            done = first + b
    out = frame.iloc[:done].drop(columns="kind")
    return done, number, out.assign(sequence_id=sequence[:done], offset=offset[:done])


def pack_documents(df: DataFrame, id_column: str = "doc_id", text: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """Place every token of every document in one window.

    A null or empty text is the end-of-document id alone. Repeated rows are
    packed one by one, a null id stays null, other columns are left out, and an
    empty table gives an empty result.
    """
    packed = pack_pieces(document_pieces(df, id_column, text, tokenizer_dir))
    return packed.withColumnRenamed("id", id_column)


def pack_document_table(spark: SparkSession, base: str) -> DataFrame:
    """Windows of 2048 tokens over all documents."""
    return pack_documents(read_table(spark, base, "documents"))
