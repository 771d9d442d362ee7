"""Byte-level BPE encoding and decoding with a pair occurrence index.

The usual encoder searches each word again and again for its best pair. This
one works on many words at once: all of them lie in one array of symbols, and
an index maps each pair of neighbours to every position where it occurs. The
pairs' merge ranks are applied in ascending order, each to all its positions in
one step, and only the lists of the pairs that arise there are extended.
Because a merged symbol can only take part in merges learned after it, one
ascending pass gives the same ids as encoding word by word.

The vocabulary is the public tokenizer's JSON file; it is read, never trained.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from redeemscope.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"

#: Split into words: contractions, letters, numbers, other signs, white space.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same split for texts of Latin letters, where the faster standard module agrees.
LATIN_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
NOT_LATIN = re.compile("[^\x00-\x1b\x20-\x84\x86-\xb1\xb4-\xb8\xba\xbb\xbf-ɏ]")

#: Words whose ids are remembered between batches, before the memory starts anew.
REMEMBERED_WORDS = 400_000
#: Characters of text encoded at a time.
BATCH_CHARS = 4_000_000


def _byte_symbols() -> dict[str, int]:
    """The vocabulary file's character for each byte: printable Latin-1 bytes
    stand for themselves, the others follow from U+0100 in order."""
    kept = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [byte for byte in range(256) if byte not in set(kept)]
    return {chr(b): b for b in kept} | {chr(256 + i): b for i, b in enumerate(moved)}


class PairIndexEncoder:
    """Encoder and decoder of one vocabulary, for use inside a task."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        symbols = _byte_symbols()
        vocabulary = spec["model"]["vocab"]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        size = max([*vocabulary.values(), *self.special.values()]) + 1
        self.bytes_of: list[bytes] = [b""] * size
        for text, token in vocabulary.items():
            self.bytes_of[token] = bytes(symbols[sign] for sign in text)
        for text, token in self.special.items():
            self.bytes_of[token] = text.encode()
        self.byte_ids = np.zeros(256, np.int64)
        for sign, byte in symbols.items():
            self.byte_ids[byte] = vocabulary[sign]
        self.size = size
        self.decimal = [str(token) for token in range(size)]
        pairs = [tuple(merge) if isinstance(merge, list) else tuple(merge.split(" ")) for merge in spec["model"]["merges"]]
        #: pair of ids as one number -> merge rank, and the merged id by rank
        self.keys = np.array([vocabulary[a] * size + vocabulary[b] for a, b in pairs], np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.order = np.argsort(self.keys, kind="stable")
        self.sorted_keys = self.keys[self.order]
        specials = sorted(self.special, key=len, reverse=True)
        self.split_special = re.compile("(" + "|".join(map(re.escape, specials)) + ")") if specials else None
        self.known: dict[str, tuple[int, ...]] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, or -1."""
        key = left * self.size + right
        found = np.minimum(np.searchsorted(self.sorted_keys, key), len(self.sorted_keys) - 1)
        return np.where(self.sorted_keys[found] == key, self.order[found], -1)

    def encode_words(self, words: Sequence[str]) -> list[tuple[int, ...]]:
        """Ids of each word, all words merged together."""
        raw = [word.encode("utf-8", "surrogatepass") for word in words]
        ends = np.cumsum([len(word) + 1 for word in raw])
        # One gap symbol (-1) after each word keeps words from merging.
        data = np.frombuffer(b"\0".join(raw) + b"\0", np.uint8)
        symbol = self.byte_ids[data]
        symbol[ends - 1] = -1
        after = np.arange(1, len(symbol) + 1)
        before = np.arange(-1, len(symbol) - 1)
        merged_now = np.zeros(len(symbol), bool)
        index: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def file_pairs(at: np.ndarray) -> None:
            """Add the pairs that start at these positions to the index."""
            left, right = symbol[at], symbol[after[at]]
            at = at[(left >= 0) & (right >= 0)]
            ranks = self._ranks(symbol[at], symbol[after[at]])
            at, ranks = at[ranks >= 0], ranks[ranks >= 0]
            if not len(at):
                return
            by_rank = np.argsort(ranks, kind="stable")
            at, ranks = at[by_rank], ranks[by_rank]
            starts = np.flatnonzero(np.r_[True, ranks[1:] != ranks[:-1]])
            for rank, places in zip(ranks[starts].tolist(), np.split(at, starts[1:]), strict=True):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(waiting, rank)
                index[rank].append(places)

        if len(symbol) > 1:
            file_pairs(np.arange(len(symbol) - 1))
        while waiting:
            rank = heapq.heappop(waiting)
            lists = index.pop(rank)
            at = lists[0] if len(lists) == 1 else np.concatenate(lists)
            first, second = divmod(int(self.keys[rank]), self.size)
            at = at[(symbol[at] == first) & (symbol[after[at]] == second)]
            if first == second and len(at) > 1:
                at = self._every_other(np.sort(at), after)
            if not len(at):
                continue
            gone = after[at]
            symbol[at] = self.merged[rank]
            symbol[gone] = -2
            follower = after[gone]
            after[at] = follower
            inside = follower < len(symbol)
            before[follower[inside]] = at[inside]
            previous = before[at]
            merged_now[at] = True
            previous = previous[(previous >= 0) & ~merged_now[previous]]
            merged_now[at] = False
            file_pairs(np.concatenate((previous, at)))
        left = symbol != -2
        ids = symbol[left]
        bounds = np.flatnonzero(ids == -1).tolist()
        flat = ids.tolist()
        return [tuple(flat[a:b]) for a, b in zip([0, *[x + 1 for x in bounds[:-1]]], bounds, strict=True)] if bounds else []

    @staticmethod
    def _every_other(at: np.ndarray, after: np.ndarray) -> np.ndarray:
        """In runs of overlapping pairs (``aaa``), the first, third, ... of each run."""
        linked = np.r_[False, after[at[:-1]] == at[1:]]
        run_start = np.maximum.accumulate(np.where(linked, 0, np.arange(len(at))))
        return at[(np.arange(len(at)) - run_start) % 2 == 0]

    def words(self, text: str) -> list[str]:
        return (WORD if NOT_LATIN.search(text) else LATIN_WORD).findall(text)

    def encode_batch(self, texts: Iterable[str]) -> Iterator[list[int]]:
        """The ids of each text. A special token's string in a text is that
        token, as the tokenizer's own library has it."""
        split: list[list[str]] = []
        for text in texts:
            if self.split_special is None or not any(token in text for token in self.special):
                split.append(self.words(text))
            else:
                parts = self.split_special.split(text)
                split.append([w for i, part in enumerate(parts) for w in ([part] if i % 2 else self.words(part))])
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        known = self.known
        known |= {token: (number,) for token, number in self.special.items()}
        unseen: set[str] = set()
        for words in split:
            unseen.update(set(words).difference(known))
        listed = list(unseen)
        known |= zip(listed, self.encode_words(listed), strict=True)
        for words in split:
            yield list(chain.from_iterable(map(known.__getitem__, words)))

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def load_encoder(path: str) -> PairIndexEncoder:
    return PairIndexEncoder(path)


def ship_vocabulary(spark: SparkSession, tokenizer_dir: str | None = None) -> str:
    """Send the vocabulary file to the executors; returns the name to load it
    by inside a task. The folder defaults to the TOKENIZER_DIR variable."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    spark.sparkContext.addFile(os.path.join(folder, VOCABULARY_FILE))
    return VOCABULARY_FILE


def task_encoder(name: str) -> PairIndexEncoder:
    return load_encoder(SparkFiles.get(name))


def text_batches(texts: Sequence[str | None], most: int = BATCH_CHARS) -> Iterator[tuple[int, int]]:
    """Bounds of runs of texts of about ``most`` characters together, so that
    memory follows the longest text, not the number of rows."""
    start = total = 0
    for i, text in enumerate(texts):
        total += len(text or "")
        if total >= most:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def bpe_round_trip(df: DataFrame, id_column: str, text: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode each whole text, decode the ids again and return, per row, the
    number of ids and the digests of ids and decoded text.

    Null texts count as empty. Rows stay as they are, repeated ones too; other
    columns are left out, so their names cannot clash. An empty table gives an
    empty result.
    """
    name = ship_vocabulary(df.sparkSession, tokenizer_dir)

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = task_encoder(name)
        for frame in frames:
            texts = [text or "" for text in frame["text"]]
            for start, end in text_batches(texts):
                rows = []
                for ids in encoder.encode_batch(texts[start:end]):
                    listed = ",".join(map(encoder.decimal.__getitem__, ids)).encode()
                    decoded = encoder.decode(ids).encode("utf-8")
                    rows.append((len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(decoded).hexdigest()))
                out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
                out.insert(0, "id", frame["id"].iloc[start:end].to_numpy())
                yield out

    kind = df.schema[id_column].dataType.simpleString()
    source = df.select(df[id_column].alias("id"), df[text].alias("text"))
    return source.mapInPandas(
        digest, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    ).withColumnRenamed("id", id_column)


def encode_documents(spark: SparkSession, base: str) -> DataFrame:
    """BPE ids of every document, as digests that another tokenizer run can be
    compared with."""
    return bpe_round_trip(read_table(spark, base, "documents"), "doc_id", "text")
