"""Near-duplicate detection by SimHash fingerprints and BK-trees.

A document's fingerprint has a bit set where more than half of the hashes of its
word shingles do. Two fingerprints are linked when they differ in at most
``max_bits`` bits; linked documents, directly or through others, form a group.

Fingerprints are compared once each, however many documents share them. Two
64-bit values that differ in at most three bits agree in one of four 16-bit
blocks, and what remains, again cut into four blocks, agrees in one of those. The
pair of agreeing blocks names a shard. Each shard holds its fingerprints in a
BK-tree, whose edges are labelled with the distance to the parent; a search
follows only the edges within the radius.

Defined results: a text without words (null included) has fingerprint zero and is
linked like any other; repeated rows share a fingerprint and a group; null ids
never name a group unless it has no other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.llm.columns import per_text
from dosewise.llm.components import connected_components
from dosewise.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
MOST_FILTER_BITS = 28
_LOW_BITS = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a text's word shingles."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = ends - np.fromiter(map(len, words), np.int64, len(words)) - 1
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in
                       zip(starts[:len(words) - size + 1].tolist(), (ends[size - 1:] - 1).tolist())], np.uint64)
    # Bits are counted eight at a time: byte lanes of a 64-bit sum hold up to 255 hashes each.
    counts = np.zeros((8, 8), np.int64)
    full = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
    full[:len(hashes)] = hashes
    for bit in range(8):
        lanes = ((full >> np.uint64(bit)) & _LOW_BITS).reshape(-1, 255).sum(1, dtype=np.uint64)
        counts[:, bit] = lanes.view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts.ravel() > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(shingle: int = SHINGLE_WORDS):
    """Column function: the fingerprint of a text as a signed long, in a struct with field ``fp``."""
    return per_text(lambda text: (np.uint64(fingerprint(text, shingle)).astype(np.int64).item(),), {"fp": "long"})


class BKTree:
    """Distinct 64-bit values; each child hangs on an edge labelled with its distance to the parent."""

    def __init__(self):
        self.values: list[int] = []
        self.edges: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        self.values.append(value)
        self.edges.append({})
        at, new = 0, len(self.values) - 1
        while at != new:
            at = self.edges[at].setdefault((self.values[at] ^ value).bit_count(), new)

    def near(self, value: int, radius: int) -> list[int]:
        """Positions of the values at most ``radius`` bits away."""
        found, open_nodes = [], [0] if self.values else []
        while open_nodes:
            at = open_nodes.pop()
            distance = (self.values[at] ^ value).bit_count()
            if distance <= radius:
                found.append(at)
            edges = self.edges[at]
            if len(edges) > 2 * radius:
                open_nodes += [edges[d] for d in range(distance - radius, distance + radius + 1) if d in edges]
            else:
                open_nodes += [child for d, child in edges.items() if abs(d - distance) <= radius]
        return found


def shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect what lies within ``radius`` in one shard: at most one for each value."""
    tree, parent, links = BKTree(), list(range(len(values))), []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, value in enumerate(values):
        for j in tree.near(value, radius):
            a, b = root(i), root(j)
            if a != b:
                parent[a] = b
                links.append((value, values[j]))
        tree.add(value)
    return links


def shard_keys(fp: str = "fp") -> str:
    """SQL: the sixteen shard keys of a fingerprint, each from one of four 16-bit blocks and one of four
    12-bit blocks of the rest."""
    keys = []
    for i in range(4):
        rest = f"((shiftrightunsigned({fp}, {16 * (i + 1)}) << {16 * i}) | ({fp} & {(1 << 16 * i) - 1}L))" if i < 3 \
            else f"({fp} & {(1 << 48) - 1}L)"
        for j in range(4):
            keys.append(f"({4 * i + j}L << 28) | ((shiftrightunsigned({fp}, {16 * i}) & 65535L) << 12) "
                        f"| (shiftrightunsigned({rest}, {12 * j}) & 4095L)")
    return f"array({', '.join(keys)})"


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_bits`` apart. ``distinct`` holds each ``fp`` once."""
    if not 0 <= max_bits <= 3:
        raise ValueError("shards find all links up to three differing bits")

    def search(batches):
        held_key, held = None, []
        for batch in batches:
            keys, values = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            cuts = np.flatnonzero(np.diff(keys)) + 1
            links = []
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)]):
                if start == end:
                    continue
                if keys[start] != held_key:
                    if len(held) > 1:
                        links += shard_links(held, max_bits)
                    held_key, held = keys[start], []
                held += values[start:end].view(np.uint64).tolist()
            yield _pairs(links)
        if len(held) > 1:
            yield _pairs(shard_links(held, max_bits))

    shards = distinct.select(F.explode(F.expr(shard_keys())).alias("shard"), "fp")
    return shards.repartition("shard").sortWithinPartitions("shard", "fp").mapInArrow(search, "a long, b long")


def _pairs(links: list[tuple[int, int]]) -> pa.RecordBatch:
    both = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], names=["a", "b"])


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: id, ``fp`` and ``component_id``, the smallest id its group holds."""
    marked = materialize(documents.select(F.col(id_column).alias("id"), fingerprints(shingle)(F.col(text_column)).fp.alias("fp")),
                         "fingerprints")
    return marked.join(_components(marked, max_bits), "fp").select(F.col("id").alias(id_column), "fp", "component_id")


def _components(marked: DataFrame, max_bits: int) -> DataFrame:
    """Rows (fp, component_id) for the stored fingerprints (id, fp)."""
    distinct = materialize(marked.groupBy("fp").agg(F.min("id").alias("least")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct.select("fp"), max_bits))
    named = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root"))
    lowest = named.groupBy("root").agg(F.min("least").alias("component_id"))
    return materialize(named.join(lowest, "root").select("fp", "component_id"), "components")


def _slots(keys: DataFrame, rows: int) -> np.ndarray:
    """A bit for the hash ``key`` of every row of ``keys``, in a table of at least sixteen times as many bits.

    The table stops growing at 2^MOST_FILTER_BITS bits. Then more rows share a bit, but none is missed.
    """
    bits = min(MOST_FILTER_BITS, max(10, (16 * rows).bit_length()))
    slot = F.col("key").bitwiseAND(F.lit((1 << bits) - 1))
    words = (keys.select(F.shiftright(slot, 6).alias("word"), F.expr("shiftleft(1L, int(key & 63L))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    table = np.zeros(1 << bits - 6, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table


def keep_one_of_each_group(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest id stays, once.

    Columns are kept as they are. A row is known by its id and its text's checksum, so rows that share an id, or
    have none, are told apart; rows without an id come last in their group.

    Groups are settled on ids and checksums alone. A filter of the rows to look at again then parts the documents: most
    stay where they are read, and only the others are shuffled to be compared with the list of leaving rows.
    """
    spark = documents.sparkSession

    def row(id_value: Column, text: Column) -> Column:
        return F.struct(id_value.isNull().alias("unnamed"), id_value.alias("id"), F.md5(text).alias("checksum"))

    marked = materialize(documents.select(row(F.col(id_column), F.col(text_column)).alias("id"),
                                          fingerprints(shingle)(F.col(text_column)).fp.alias("fp")), "fingerprints")
    leaving = materialize(marked.join(_components(marked, max_bits), "fp").groupBy("id")
                          .agg(F.max(F.col("id") == F.col("component_id")).alias("stays"), F.count("*").alias("n_rows"))
                          .where("NOT stays OR n_rows > 1").select("id", "stays"), "leaving-documents")
    n_rows = leaving.count()
    if not n_rows:
        return documents
    table = spark.sparkContext.broadcast(_slots(leaving.select(F.xxhash64("id").alias("key")), n_rows))

    def listed(keys: pa.Array) -> pa.Array:
        slots = keys.to_numpy() & (64 * len(table.value) - 1)
        return pa.array((table.value[slots >> 6] >> (slots & 63) & 1).astype(bool))

    known = documents.select(F.struct("*").alias("document")).withColumn(
        "id", row(F.col(f"document.{id_column}"), F.col(f"document.{text_column}")))
    known = known.withColumn("listed", F.arrow_udf(listed, "boolean")(F.xxhash64("id")))
    looked_at = known.where("listed").join(leaving, "id", "left")
    once = looked_at.where("stays IS NULL").select("document")
    repeated = looked_at.where("stays").dropDuplicates(["id"]).select("document")
    return known.where("NOT listed").select("document").union(once).union(repeated).select("document.*")
