"""Pack tokenised documents into training sequences by best-fit decreasing.

Best-fit decreasing treats equal lengths alike, so the packing is decided over the number
of pieces of each length, a table no longer than the sequence length, with a segment tree
that finds the tightest open sequence in logarithmic time.  Tasks then look up the place of
every piece by its length and its rank among pieces of that length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.llm.groups import stored

#: Distinct words after which a worker lets go of the token ids of those that it has not met since the last time.
CACHE = 250_000
#: Parts of the pieces of each length that are ranked apart.
PARTS = 256
#: Words that are tokenised in one text, and texts that are tokenised at once.
JOINED, AT_ONCE = 64, 64
_UNSAFE = re.compile(r"\s\s")
_PLAIN = re.compile(r" ?\S+")


class WordTokenizer:
    """Token ids of whole texts as little-endian unsigned 32-bit integers, with a cache of words.

    Byte-level tokenizers split a text before every space that follows other characters, and around
    single line breaks, so a text is the sequence of its space-led words and line breaks.  Texts with
    white space in a row are not cut.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.words, self.earlier = Tokenizer.from_file(path), {}, {}
        self.line_break = self.encode(["\n"])[0]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text.  A few texts at a time, because the tokenizer's own results take many times their room."""
        return [np.array(x.ids, "<u4").tobytes() for k in range(0, len(texts), AT_ONCE)
                for x in self.tokenizer.encode_batch_fast(texts[k:k + AT_ONCE], add_special_tokens=False)]

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Token ids of each word.  Many are tokenised as the lines of one text, which costs far less than one at a time."""
        plain = [*filter(_PLAIN.fullmatch, words)] if len(self.line_break) == 4 else []
        groups = [plain[k:k + JOINED] for k in range(0, len(plain), JOINED)]
        found = {}
        for group, ids in zip(groups, self.encode(["\n".join(g) for g in groups])):
            breaks = (4 * np.flatnonzero(np.frombuffer(ids, "<u4") == np.frombuffer(self.line_break, "<u4"))).tolist()
            if len(breaks) == len(group) - 1:
                found.update(zip(group, [ids[a:b] for a, b in zip([0, *(x + 4 for x in breaks)], [*breaks, len(ids)])]))
        rest = [w for w in words if w not in found]
        found.update(zip(rest, self.encode(rest)))
        return found

    def __call__(self, texts: list[str]) -> list[bytes]:
        cut = [[t] if _UNSAFE.search(t) or "\0" in t else t.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0") for t in texts]
        whole = {words[0] for words in cut if len(words) == 1}
        if len(self.words) > CACHE:
            self.words, self.earlier = {}, self.words
        new = set().union(*cut).difference(self.words)
        self.words.update((w, self.earlier[w]) for w in new.intersection(self.earlier))
        self.words.update(self.encode_words([*new.difference(self.earlier)]))
        ids = [b"".join(map(self.words.__getitem__, words)) for words in cut]
        for text in whole:
            del self.words[text]
        return ids


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this worker; its cache serves all tasks that the worker runs."""
    return WordTokenizer(path)


def _pieces(tokenizer_path: str, capacity: int, end: int):
    def over(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, stop = word_tokenizer(tokenizer_path), np.array([end], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 512):
                some, rows = batch.iloc[at:at + 512], []
                for i, ids in zip(some["id"], tokenizer([t or "" for t in some["text"]])):
                    ids += stop
                    total = len(ids) // 4
                    cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                    rows += [(i, k, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])
    return over


class OpenSequences:
    """Segment tree over remaining capacities; each leaf holds runs of open sequences."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.size)
        self.runs: dict[int, list[tuple[int, int]]] = {}

    def _mark(self, room: int) -> None:
        node = self.size + room
        self.open[node] = bool(self.runs.get(room))
        while node := node // 2:
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        """Open ``count`` sequences from number ``first`` on, with ``room`` tokens left in each."""
        if room and count:
            self.runs.setdefault(room, []).append((first, count))
            self._mark(room)

    def tightest(self, length: int) -> int | None:
        """Least remaining capacity of at least ``length`` among open sequences."""
        node = self.size + length
        while not self.open[node]:
            while node % 2:  # a right child: nothing larger below the same parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.size

    def take(self, room: int) -> tuple[int, int]:
        run = self.runs[room].pop()
        self._mark(room)
        return run


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Places for ``counts[length]`` pieces of each length, longest first.

    Each row places ``pieces`` pieces of a length, from ``rank`` on, ``each`` in a row per
    sequence, from sequence ``first`` and offset ``offset`` on.  A piece goes to the sequence with the
    least sufficient room, which then is the tightest for the next one too.
    """
    tree, made, rows = OpenSequences(capacity), 0, []
    for length in sorted(counts, reverse=True):
        rank = 0
        while rank < counts[length]:
            room = tree.tightest(length)
            left = counts[length] - rank
            if room is None:
                room, first, count = capacity, made, -(-left // (capacity // length))
                made += count
            else:
                first, count = tree.take(room)
            each = room // length
            full, rest = min(count, left // each), left % each if left < count * each else 0
            pieces = full * each + rest
            rows.append((length, rank, pieces, each, first, capacity - room))
            tree.add(room - each * length, first, full)
            if rest:
                tree.add(room - rest * length, first + full, 1)
            used = full + bool(rest)
            tree.add(room, first + used, count - used)
            rank += pieces
    return pd.DataFrame(rows, columns=["length", "rank", "pieces", "each", "first", "offset"])


def _placed(places: pd.DataFrame):
    table = places.sort_values(["length", "rank"]).to_numpy(np.int64)
    order = table[:, 0] << 48 | table[:, 1]

    def over(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch.pop("rank").to_numpy()
            row = table[np.searchsorted(order, length << 48 | rank, side="right") - 1]
            nth = rank - row[:, 1]
            yield batch.assign(sequence_id=row[:, 4] + nth // row[:, 3], offset=row[:, 5] + nth % row[:, 3] * length)
    return over


def pack(documents: DataFrame, tokenizer_path: str, capacity: int = 1024, end_token: int = 2,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place every document, each closed by ``end_token``, in sequences of ``capacity`` tokens.

    Returns a row per piece: the id, ``piece`` from 0, ``start`` (tokens of the document before
    it), ``length``, ``ids_crc32`` of its little-endian 32-bit ids, ``sequence_id`` and ``offset``.  Only
    longer documents are cut; their first piece takes the odd length.  Null texts count as
    empty and hold the end token alone.  ``tokenizer_path`` must exist on every executor.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    pieces = stored(texts.mapInPandas(_pieces(tokenizer_path, capacity, end_token),
                                      "id long, piece int, start long, length long, ids_crc32 long"), "pieces")
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece"), F.lit(PARTS)).cast("int"))
    parts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("rows").over(before), F.lit(0))).drop("rows")
    counts = {r.length: r.rows for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("rows")).collect()}
    within = Window.partitionBy("length", "part").orderBy("id", "piece", "ids_crc32")
    ranked = (pieces.withColumn("nth", F.row_number().over(within)).join(parts, ["length", "part"])
              .withColumn("rank", F.col("before") + F.col("nth") - 1))
    kept = ["id", "piece", "start", "length", "ids_crc32"]
    types = "id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return (ranked.select(*kept, "rank").mapInPandas(_placed(best_fit_decreasing(counts, capacity)), types)
            .withColumnRenamed("id", id_column))


def packing_report(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Places of all documents in sequences of 1,024 tokens; the tokenizer folder defaults to ``TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(spark.read.parquet(f"{root}/documents.parquet"), path)
