"""Token files compressed by pair grammars.

Documents are encoded in ascending id order, each followed by an end id, and cut
into blocks of whole documents. In a block, frequent neighbouring ids are replaced
by new symbols again and again. A block stores

* ``rules``: for each new symbol, the two symbols it stands for (uint32 pairs);
* ``expansions``: how many ids each new symbol stands for (uint32), so a reader can
  find any document by running sums and decode that stretch alone;
* ``symbols``: what is left of the sequence (uint32);
* ``doc_ids`` and ``lengths``: its documents and their numbers of ids;
* ``shard_start``: how many ids its shard holds before it.

Blocks are rows of a Parquet table, ordered by ``shard`` and ``block``, so any store
that Spark writes to can hold them.

Defined results: null and blank texts give the end id alone; rows with equal ids
stay neighbours in text order; null ids come first; an empty table gives no blocks.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

END_ID = 1
BLOCK_IDS = 1 << 20
MOST_KNOWN_PIECES = 800_000
SLICE_BYTES = 4_000_000
BLOCK_SCHEMA = ("shard int, block int, shard_start long, first_symbol long, rules binary, expansions binary, symbols binary, "
                "doc_ids array<long>, lengths array<long>")


SPACE, LETTER, DIGIT, SIGN, WHOLE = range(5)
#: The split of words under which letters, single digits and other signs are encoded on their own.
RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class WordEncoder:
    """Encodes texts piece by piece and remembers the ids of pieces already seen.

    The tokenizer must treat white space as a border, so that a text's ids are those of
    its words in turn. If it also lower-cases and splits words by ``RUNS``, words of ASCII
    and Western European letters, digits and signs are cut further, which leaves far fewer
    different pieces. Words with anything else (apostrophes, other scripts, joined marks,
    what may be an added token) stay whole. Memory is bounded: a full store is emptied.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.vocabulary = self.tokenizer.get_vocab_size()
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        # The character that stands for each byte in the vocabulary, as far as cut pieces have them.
        self.signs = np.arange(256, dtype="<u2")
        self.signs[0x80:0xC0] = [ord(byte_level.pre_tokenize_str(chr(code))[0][0][1]) for code in range(0xC0, 0x100)]
        with open(tokenizer_file, encoding="utf-8") as file:
            rules = json.load(file)
        self.kinds, self.lower = np.full(256, WHOLE, np.uint8), np.arange(256, dtype=np.uint8)
        self.cuts = _splits_by_runs(rules)
        if self.cuts:
            self.kinds[33:127], self.kinds[48:58], self.kinds[0xC3] = SIGN, DIGIT, LETTER
            self.kinds[65:91] = self.kinds[97:123] = LETTER
            self.lower[65:91] += 32
            self.kinds[[ord("'"), *(token["content"].encode()[0] for token in rules["added_tokens"])]] = WHOLE
        self.kinds[list(b" \t\n\r\x0b\x0c")], self.lower[list(b" \t\n\r\x0b\x0c")] = SPACE, ord(" ")
        self.clear()

    def clear(self):
        self.places: dict[bytes, int] = {}
        self.flat, self.starts, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text. Pieces new to all of them are encoded together."""
        encoded = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
        if not encoded:
            return []
        text_ends = np.cumsum([len(text) + 1 for text in encoded]) - 1
        starts, kinds, data = self._pieces(np.frombuffer(b"\n".join([*encoded, b""]), np.uint8), text_ends)
        offsets = pa.py_buffer(np.append(starts, len(data)))
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, offsets, pa.py_buffer(data)]).dictionary_encode()
        which, names = pieces.indices.to_numpy(), pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.places) > MOST_KNOWN_PIECES:
            self.clear()
        places = np.fromiter(map(self.places.get, names, repeat(-1)), np.int64, len(names))
        new = np.flatnonzero(places < 0)
        if len(new):
            kind_of = np.zeros(len(names), np.uint8)
            kind_of[which] = kinds
            places[new] = len(self.places) + np.arange(len(new))
            self.learn([names[i] for i in new.tolist()], kind_of[new].tolist())
        at = places[which]
        lengths = self.lengths[at]
        ends = np.cumsum(lengths)
        ids = self.flat[np.repeat(self.starts[at] - ends + lengths, lengths) + np.arange(ends[-1])]
        return np.split(ids, ends[kinds == SPACE][:-1])

    def _pieces(self, data: np.ndarray, text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the pieces of UTF-8 bytes start, their kinds, and the bytes, in lower case where pieces are cut.

        Of the white space, only one space at each text's end is left.
        """
        kinds, lower = self.kinds[data], self.lower[data]
        if self.cuts:
            second = np.flatnonzero(data[:-1] == 0xC3) + 1  # U+00C0 to U+00FF: letters but for two signs
            second = second[(data[second] != 0x97) & (data[second] != 0xB7)]
            kinds[second] = LETTER
            lower[second[data[second] <= 0x9E]] += 32
            if (kinds == WHOLE).any():
                word = np.cumsum(np.diff(kinds == SPACE, prepend=False))
                whole = np.zeros(word[-1] + 1, bool)
                whole[word[kinds == WHOLE]] = True
                whole = whole[word]
                kinds[whole], lower[whole] = WHOLE, data[whole]
        borders = np.append(True, (kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT))
        left = kinds != SPACE
        borders[text_ends] = left[text_ends] = True
        starts = np.flatnonzero(borders[left])
        return starts, kinds[left][starts], lower[left]

    def learn(self, names: list[bytes], kinds: list[int]):
        words = [name for name, kind in zip(names, kinds) if kind == WHOLE]
        found = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in words], add_special_tokens=False)
        whole, tokenize = dict(zip(words, found)), self.tokenizer.model.tokenize
        cut = b"\n".join(name for name, kind in zip(names, kinds) if kind not in (SPACE, WHOLE))
        cut = iter(self.signs[np.frombuffer(cut, np.uint8)].tobytes().decode("utf-16-le").split("\n"))
        ids, ends = [], [0]
        for name, kind in zip(names, kinds):
            if kind == WHOLE:
                ids += whole[name].ids
            elif kind != SPACE:
                ids += [token.id for token in tokenize(next(cut))]
            ends.append(len(ids))
        lengths = np.diff(ends)
        starts = len(self.flat) + np.cumsum(lengths) - lengths
        self.places.update(zip(names, range(len(self.places), len(self.places) + len(names))))
        self.flat = np.concatenate([self.flat, np.array(ids, np.uint32)])
        self.starts, self.lengths = np.concatenate([self.starts, starts]), np.concatenate([self.lengths, lengths])


def _splits_by_runs(rules: dict) -> bool:
    """Whether a tokenizer file lower-cases texts and splits them by ``RUNS`` before a byte-level pair encoding."""
    normalizers = (rules["normalizer"] or {}).get("normalizers", [])
    splits = (rules["pre_tokenizer"] or {}).get("pretokenizers", [])
    return ([n["type"] for n in normalizers] == ["NFC", "Replace", "Lowercase"] and normalizers[1]["pattern"] == {"Regex": "\\s+"}
            and normalizers[1]["content"] == " " and [p["type"] for p in splits] == ["Split", "ByteLevel"]
            and splits[0]["pattern"] == {"Regex": RUNS} and (splits[0]["behavior"], splits[0]["invert"]) == ("Removed", True)
            and not splits[1]["add_prefix_space"] and not splits[1]["use_regex"] and rules["model"]["type"] == "BPE")


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str, changed: int) -> WordEncoder:
    """Kept for later tasks of the same Python worker, with the pieces it knows."""
    return WordEncoder(tokenizer_file)


def compress(ids: np.ndarray, first_symbol: int, least_gain: float = 0.01) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replaces frequent neighbouring symbols until a round shortens the sequence by less than ``least_gain``.

    Each round counts all pairs and gives a new symbol to those well above the cost of
    a rule, the most frequent first. Returns rules, expansion lengths and what is left.
    """
    sequence = ids.astype(np.uint64)
    rules, expansions = [np.zeros((0, 2), np.uint32)], np.zeros(0, np.int64)
    while len(sequence) > 2:
        neighbours = sequence[:-1] << np.uint64(32) | sequence[1:]
        # Counts by short hashes are never below those of their pairs, so they leave out most positions before the exact count.
        hashes = (neighbours * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(46)).view(np.int64)
        sizes = np.bincount(hashes, minlength=1 << 18)
        most = np.unique(neighbours[hashes == sizes.argmax()], return_counts=True)[1].max()
        at = np.flatnonzero((sizes >= max(8, most // 8))[hashes])
        found = pa.array(neighbours[at]).dictionary_encode()
        pairs, which = found.dictionary.to_numpy(), found.indices.to_numpy()
        counts = np.bincount(which, minlength=1)
        frequent = np.flatnonzero(counts >= max(8, counts.max() // 8))
        if not len(frequent):
            break
        frequent = frequent[np.argsort(pairs[frequent])]
        chosen, rank = pairs[frequent], np.full(len(counts), -1)
        rank[frequent] = np.arange(len(frequent))
        which = rank[which]
        at, which = at[which >= 0], which[which >= 0]
        # Of overlapping pairs, every second one in a run of neighbours is replaced.
        fresh = np.concatenate(([True], np.diff(at) > 1))
        run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
        second = (np.arange(len(at)) - run_start) % 2 == 0
        at, which = at[second], which[second]
        parts = np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], 1)
        known = np.concatenate([np.ones(first_symbol, np.int64), expansions])
        sequence[at] = which.astype(np.uint64) + np.uint64(first_symbol + len(expansions))
        expansions = np.concatenate([expansions, known[parts.astype(np.int64)].sum(1)])
        rules.append(parts.astype(np.uint32))
        before = len(sequence)
        left = np.ones(before, bool)
        left[at + 1] = False
        sequence = sequence[left]
        if before - len(sequence) < least_gain * before:
            break
    return np.concatenate(rules), expansions.astype(np.uint32), sequence.astype(np.uint32)


def expand(symbols: np.ndarray, rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """The ids that a stretch of symbols stands for."""
    while True:
        large = symbols >= first_symbol
        if not large.any():
            return symbols
        width = large + 1
        out = np.repeat(symbols, width)
        at = (np.cumsum(width) - width)[large]
        pairs = rules[symbols[large].astype(np.int64) - first_symbol]
        out[at], out[at + 1] = pairs[:, 0], pairs[:, 1]
        symbols = out


def decode_range(block: dict, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` of a block, expanding only the symbols that reach into them."""
    first = block["first_symbol"]
    symbols = np.frombuffer(block["symbols"], np.uint32)
    expansions = np.frombuffer(block["expansions"], np.uint32).astype(np.int64)
    large = symbols >= first
    lengths = np.ones(len(symbols), np.int64)
    lengths[large] = expansions[symbols[large].astype(np.int64) - first]
    ends = np.cumsum(lengths)
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, end, "left") + 1
    ids = expand(symbols[low:high], np.frombuffer(block["rules"], np.uint32).reshape(-1, 2), first)
    skip = start - int(ends[low] - lengths[low]) if low < len(ends) else 0
    return ids[skip:skip + end - start]


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch, each slice with about ``SLICE_BYTES`` of text or a single row."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
    starts = np.flatnonzero(np.diff(sizes // SLICE_BYTES, prepend=-1))
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(batch)]):
        yield batch.slice(start, end - start)


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, id_column: str = "doc_id",
                      text_column: str = "text", end_id: int = END_ID, block_ids: int = BLOCK_IDS) -> None:
    """Encodes ``documents`` into a new token table at ``path``."""

    def write(batches):
        encoder = _encoder(tokenizer_file, os.stat(tokenizer_file).st_mtime_ns)
        shard, number, before, held, names, size = TaskContext.get().partitionId(), 0, 0, [], [], 0

        def block():
            ids = np.concatenate(held)
            rules, expansions, symbols = compress(ids, encoder.vocabulary)
            row = [[shard], [number], [before], [encoder.vocabulary], [rules.tobytes()], [expansions.tobytes()], [symbols.tobytes()],
                   [names], [[len(part) for part in held]]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * 3, *[pa.list_(pa.int64())] * 2]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(row, kinds)],
                                              names=[f.split()[0] for f in BLOCK_SCHEMA.split(", ")])

        for batch in batches:
            for part in _slices(batch):
                for name, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist())):
                    held.append(np.append(ids, np.uint32(end_id)))
                    names.append(name)
                    size += len(held[-1])
                    if size >= block_ids:
                        yield block()
                        number, before, held, names, size = number + 1, before + size, [], [], 0
        if held:
            yield block()

    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
               .repartitionByRange(parts, "id").sortWithinPartitions("id", "text"))
    ordered.mapInArrow(write, BLOCK_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """One row per stored document: id, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32`` and
    ``ids`` (little-endian uint32).

    Blocks stay where they are read: only the shards' places are sent to them, one row for each task that wrote.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum(F.expr("aggregate(lengths, 0L, (a, b) -> a + b)")).alias("n"))
    before = shards.select("shard", F.coalesce(F.sum("n").over(
        Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier_shards"))
    placed = blocks.join(F.broadcast(before), "shard").withColumn("start", F.col("earlier_shards") + F.col("shard_start"))

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = expand(np.frombuffer(row["symbols"], np.uint32), np.frombuffer(row["rules"], np.uint32).reshape(-1, 2),
                             row["first_symbol"])
                ends = np.cumsum(row["lengths"])
                parts = [ids[e - n:e].astype("<u4").tobytes() for e, n in zip(ends.tolist(), row["lengths"])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - row["lengths"], pa.int64()),
                     pa.array(row["lengths"], pa.int64()), pa.array(map(zlib.crc32, parts), pa.int64()), pa.array(parts, pa.binary())],
                    names=["id", "start", "n_tokens", "ids_crc32", "ids"])

    return (placed.select("start", "first_symbol", "rules", "symbols", "doc_ids", "lengths")
            .mapInArrow(decode, "id long, start long, n_tokens long, ids_crc32 long, ids binary").withColumnRenamed("id", id_column))
