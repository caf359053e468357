"""Benchmark decontamination by winnowed word fingerprints.

Both sides are cut into words. Every window of ``window`` consecutive item words
is a leak when a document holds it too. A window's fingerprint is the smallest
hash of the short word runs inside it, so equal windows always have equal
fingerprints: sampling by fingerprint loses no shared window.

1. Item fingerprints set bits in a filter of fixed size, which documents are
   scanned against. The filter never grows with either side.
2. Document windows whose fingerprint passes are joined with the item windows on
   fingerprint and window hash. Spark picks the join by measured size.
3. Hits are merged per document into the covered words and the leaked items.

Items shorter than a window are compared as one window of their own length.
Null texts have no words; repeated ids are separate documents and items; an
empty benchmark leaves every document clean.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.session import materialize

WINDOW = 10
GRAM = 5
FILTER_BITS = 22

# Lower-case A-Z; every other ASCII character but digits and a-z separates words.
_TABLE = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3, 0x1D8E4E27C47D124F, 0xEB44ACCAB455D165],
                np.uint64)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_TABLE).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total += (hashes[i:i + count] ^ (hashes[i:i + count] >> np.uint64(29))) * (_ODD[i % 10] + np.uint64(2 * (i // 10)))
    return total ^ (total >> np.uint64(32))


def windows(hashes: np.ndarray, size: int, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint (smallest run hash) and hash of each window of ``size`` words."""
    gram = min(gram, size)
    grams = run_hashes(hashes, gram)
    count = max(0, len(hashes) - size + 1)
    smallest = grams[:count].copy()
    for i in range(1, size - gram + 1):
        np.minimum(smallest, grams[i:i + count], out=smallest)
    return smallest, run_hashes(hashes, size)


def _item_windows(items: DataFrame, id_column: str, text_column: str, size: int) -> DataFrame:
    def cut(batches):
        for batch in batches:
            out = [[], [], [], []]
            for item, text in zip(batch.column(0), batch.column(1)):
                hashes = word_hashes(split_words(text.as_py()))
                if not len(hashes):
                    continue
                length = min(size, len(hashes))
                for mark, window in set(zip(*(x.view(np.int64).tolist() for x in windows(hashes, length)))):
                    for column, value in zip(out, (item.as_py(), length, mark, window)):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(out[0], pa.string()), pa.array(out[1], pa.int32()),
                                              pa.array(out[2], pa.int64()), pa.array(out[3], pa.int64())],
                                             names=["item", "length", "mark", "window"])

    return items.select(F.col(id_column).cast("string"), F.col(text_column)).mapInArrow(
        cut, "item string, length int, mark long, window long")


def _filter(marks: DataFrame) -> dict[int, np.ndarray]:
    """Per window length, a bit table of the fingerprints present. At most 2^FILTER_BITS slots a length come back."""
    slots = marks.select("length", F.col("mark").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)).cast("int").alias("slot")).distinct()
    table = slots.toArrow()
    lengths, places = table["length"].to_numpy(), table["slot"].to_numpy()
    held = {}
    for length in np.unique(lengths).tolist():
        bits = np.zeros(1 << FILTER_BITS, bool)
        bits[places[lengths == length]] = True
        held[length] = np.packbits(bits)
    return held


def find_leaks(documents: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_id: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: ``row`` (its place in the input), id, ``n_words``, ``spans`` (start and end words of
    leaked runs, end exclusive) and ``items`` (ids of leaked items, as sorted distinct strings)."""
    spark = documents.sparkSession
    item_windows = materialize(_item_windows(items, item_id, item_text, window), "benchmark-windows")
    held = spark.sparkContext.broadcast(_filter(item_windows))

    def scan(batches):
        for batch in batches:
            counts, hits = [], []
            for text in batch.column(1):
                hashes = word_hashes(split_words(text.as_py()))
                counts.append(len(hashes))
                found = []
                for length, packed in held.value.items():
                    if len(hashes) < length:
                        continue
                    marks, names = windows(hashes, length)
                    slots = (marks & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
                    at = np.flatnonzero((packed[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8)) & 1)
                    found += [{"length": length, "mark": m, "window": w, "start": s} for m, w, s in
                              zip(marks[at].view(np.int64).tolist(), names[at].view(np.int64).tolist(), at.tolist())]
                hits.append(found)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.struct(
                [("length", pa.int32()), ("mark", pa.int64()), ("window", pa.int64()), ("start", pa.int64())])))],
                names=["id", "n_words", "candidates"])

    kind = documents.schema[id_column].dataType.simpleString()
    scanned = documents.select(F.col(id_column), F.col(text_column)).mapInArrow(
        scan, f"id {kind}, n_words long, candidates array<struct<length: int, mark: long, window: long, start: long>>")
    scanned = materialize(scanned.withColumn("row", F.monotonically_increasing_id()), "document-windows")
    candidates = (scanned.where(F.size("candidates") > 0).select("row", F.explode("candidates").alias("c"))
                  .select("row", "c.*"))
    shared = candidates.join(item_windows, ["length", "mark", "window"])
    leaks = shared.groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("spans"),
        F.array_sort(F.collect_set("item")).alias("items"))
    return (scanned.select("row", F.col("id").alias(id_column), "n_words").join(leaks, "row", "left")
            .withColumn("spans", merged_spans("spans"))
            .withColumn("items", F.coalesce("items", F.array().cast("array<string>"))))


def drop_leaking(documents: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 item_id: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """The documents that hold no window of any item, with their columns as they are.

    Leaks are matched back by id and a hash of the text, so that a repeated id only
    loses the texts that leak.
    """
    key = F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"))
    leaks = find_leaks(documents.select(key.alias("key"), F.col(text_column).alias("text")), items, "key", "text",
                       item_id, item_text, window)
    leaking = materialize(leaks.where(F.size("spans") > 0).select("key.*").distinct(), "leaking-documents")
    whole = documents.select(F.struct("*").alias("document"))
    mine = F.xxhash64(F.col(f"document.{text_column}"))
    return whole.join(leaking, F.col(f"document.{id_column}").eqNullSafe(F.col("id")) & (mine == F.col("text_hash")),
                      "left_anti").select("document.*")


def merged_spans(column: str):
    """Sorted start-end pairs with touching and overlapping neighbours joined."""
    pair = "struct<start: bigint, end: bigint>"
    return F.expr(f"""aggregate(coalesce({column}, cast(array() as array<{pair}>)), cast(array() as array<{pair}>),
        (kept, next) -> if(size(kept) > 0 and try_element_at(kept, -1).end >= next.start,
            concat(slice(kept, 1, size(kept) - 1), array(named_struct('start', try_element_at(kept, -1).start,
                'end', greatest(try_element_at(kept, -1).end, next.end)))),
            concat(kept, array(next))))""")


def covered(column: str = "spans"):
    """Number of words inside merged spans."""
    return F.expr(f"aggregate({column}, 0L, (total, span) -> total + span.end - span.start)")
