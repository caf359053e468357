"""Removal of passages that occurred before, byte by byte.

A byte goes when a string of ``LENGTH`` bytes over it also starts earlier: in a
document with a smaller id, or further up in the same one. All strings are judged on
the input. The first occurrence of everything stays.

Sorting every suffix of a corpus would cost many times its size. Most suffixes need
no sorting, because nothing else begins like them, or because all around them is a
plain copy:

1. Every string has an anchor, the smallest hash of the short runs of bytes inside
   it. Equal strings have equal anchors, so a string whose anchor occurs once in the
   corpus is unique. Repeated anchors go into a filter of fixed size.
2. Neighbouring strings with one anchor form a segment. A segment seen before, byte
   for byte, is a copy as a whole. Only a minimum per segment is shuffled.
3. What is left are segments that share their core but not their edges. They meet
   by core, and a difference-cover suffix array over them puts equal prefixes next
   to each other; in each run of equals all but the earliest are repeats.
4. A core in more than ``CROWDED_ROWS`` different segments would fill one task. The strings
   around it are grouped one by one instead, by hash, with the same result.

Defined results: null is an empty text; texts shorter than ``LENGTH`` lose nothing;
rows with equal id and text count as one document; rows with equal id and different
texts are ordered by a hash of the text; null ids come first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.llm.suffixes import equal_prefixes, suffix_array
from dosewise.session import materialize

LENGTH = 100
GRAM = 32
STARTS = 23
CORE = LENGTH - STARTS + 1
FILTER_BITS = 26
CROWDED_ROWS = 10_000
STRETCH_BYTES = 1 << 16
SORTED_SYMBOLS = 500_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_OFFSET = np.uint64(127)


def stretches(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Binary texts joined in stretches of about ``STRETCH_BYTES``, as many short texts cost more calls than work: row of
    the first text, borders of the texts from 0 on, and their bytes. A text is never split."""
    if not len(texts):
        return
    _, borders, data = texts.buffers()
    borders = np.frombuffer(borders, np.int64 if pa.types.is_large_binary(texts.type) else np.int32)
    borders = borders[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(borders, borders[row] + STRETCH_BYTES, "right")) - 1)
        yield row, borders[row:end + 1] - borders[row], np.frombuffer(data, np.uint8)[borders[row]:borders[end]]
        row = end


def gram_hashes(raw: np.ndarray) -> np.ndarray:
    """Hashes of all runs of ``GRAM`` bytes, from the hashes of their eight-byte words."""
    values = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,)) * _FACTOR
    values ^= values >> np.uint64(32)
    for width in (8, 16):
        values = (values[:-width] ^ values[:-width] >> np.uint64(29)) * _FACTOR + values[width:]
    values ^= values >> np.uint64(29)
    values *= _FACTOR
    values ^= values >> np.uint64(32)
    return values


def anchors(grams: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors in order: the first start of a string of ``LENGTH`` bytes that has it, the number of such starts, its
    place and its hash. Strings over a border between texts are left out.

    The low bits of a hash make room for its distance from the start, so that a plain
    minimum finds the leftmost of the smallest.
    """
    best, width, goal = grams & ~_OFFSET, 1, LENGTH - GRAM + 1
    while width < goal:
        step = min(width, goal - width)
        best = np.minimum(best[:-step], best[step:] + np.uint64(step))
        width += step
    inside = np.ones(len(best), bool)
    inside[(borders[1:-1, None] - np.arange(1, LENGTH)).ravel()] = False
    starts = np.flatnonzero(inside)
    places = (best[starts] & _OFFSET).astype(np.int64) + starts
    change = np.concatenate(([0], np.flatnonzero(places[1:] != places[:-1]) + 1))
    first = starts[change]
    return first, np.diff(change, append=len(starts)), places[change], best[first] >> np.uint64(7)


def _mixed(*parts: np.ndarray) -> np.ndarray:
    values = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        values = (values ^ part.astype(np.uint64)) * _FACTOR
        values ^= values >> np.uint64(32)
    return values


def segments(grams: np.ndarray, borders: np.ndarray, passes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Segments among the anchors that pass a filter: first start, number of starts, core's place, core's hash."""
    first, count, places, hashes = anchors(grams, borders)
    kept = holds(passes, hashes)
    first, places, end = first[kept], places[kept], (first + count)[kept]
    # Starts further than STARTS before their anchor use a core that lies nearer to them.
    shifts = (places - first) // STARTS
    parts = shifts - (places - end + 1) // STARTS + 1
    row = np.repeat(np.arange(len(first)), parts)
    shift = shifts[row] - (np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts))
    core = places[row] - STARTS * shift
    start = np.maximum(first[row], core - STARTS + 1)
    return start, np.minimum(end[row], core + 1) - start, core, _mixed(grams[core], grams[core + STARTS], grams[core + CORE - GRAM])


def string_hashes(grams: np.ndarray, start: np.ndarray, count: np.ndarray | int = 1) -> np.ndarray:
    """Hashes of the bytes under ``count`` neighbouring strings, at most ``STARTS``."""
    return _mixed(grams[start], grams[start + GRAM], grams[start + 2 * GRAM], grams[start + count - 1 + LENGTH - GRAM])


def holds(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = (hashes & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
    return (bits[slots >> 6] >> (slots & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


def _filter(hashes: DataFrame) -> np.ndarray:
    """Bits of the hashes' slots. However many hashes there are, at most 2^FILTER_BITS bits come back."""
    slot = F.col("hash").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    words = (hashes.select(F.shiftright(slot, 6).alias("word"), F.expr("shiftleft(1L, int(hash & 63L))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    table = np.zeros(1 << FILTER_BITS - 6, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint64)


def _place() -> Column:
    """Order of rows (id, tie, start) as one number, which Spark can take the minimum of without sorting."""
    return F.expr("cast(id as decimal(38,0)) * 10000000000000000000BD + tie * 10000000000BD + start").cast("decimal(38,0)")


def _firsts(found: DataFrame, purpose: str) -> DataFrame:
    """For each ``segment`` in several rows of ``found``: the first row's place, the core and the number of later rows."""
    return materialize(found.groupBy("segment").agg(F.min(_place()).alias("first"), F.min("core").alias("core"),
                                                    (F.count("*") - 1).alias("later")).where("later > 0"), purpose)


def _later(found: DataFrame, firsts: DataFrame) -> DataFrame:
    """Rows (id, tie, start, n) of ``found`` whose ``segment`` an earlier row holds."""
    return found.join(firsts.select("segment", "first"), "segment").where(_place() > F.col("first")).select("id", "tie", "start", "n")


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Rows (id, tie, start, n): runs of starts in ``documents`` (id, tie, text) whose string occurred before."""
    spark = documents.sparkSession
    texts = documents.where(F.octet_length("text") >= LENGTH).select("id", "tie", F.col("text").cast("binary").alias("text"))

    def find_anchors(batches):
        for batch in batches:
            found = [anchors(gram_hashes(raw), borders)[3] for _, borders, raw in stretches(batch.column(0))]
            hashes, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts, pa.int64())], names=["hash", "n"])

    counted = texts.select("text").mapInArrow(find_anchors, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    repeated = spark.sparkContext.broadcast(_filter(counted.where("n > 1")))

    def find_segments(batches):
        for batch in batches:
            for row, borders, raw in stretches(batch.column(2)):
                grams = gram_hashes(raw)
                start, count, place, core = segments(grams, borders, repeated.value)
                segment = _mixed(string_hashes(grams, start, count), count * LENGTH + place - start)
                text = np.searchsorted(borders, start, "right") - 1
                names = batch.select([0, 1]).take(pa.array(row + text))
                yield pa.RecordBatch.from_arrays(
                    [*names.columns, pa.array((start - borders[text]).astype(np.int32)), pa.array(count.astype(np.int32)),
                     pa.array(core.view(np.int64)), pa.array(segment.view(np.int64))],
                    names=["id", "tie", "start", "n", "core", "segment"])

    found = materialize(texts.mapInArrow(find_segments, "id long, tie long, start int, n int, core long, segment long"), "segments")
    firsts = _firsts(found, "first-segments")

    cores = materialize(found.groupBy("core").agg(F.min("segment").alias("a"), F.max("segment").alias("b"), F.count("*").alias("rows"))
                        .where("a <> b").select(F.col("core").alias("hash"), "rows"), "shared-cores")
    shared = spark.sparkContext.broadcast(_filter(cores))
    # Copies of a segment are sorted once, so only different segments make a core crowded.
    copies = firsts.groupBy(F.col("core").alias("hash")).agg(F.sum("later").alias("copies"))
    different = F.col("rows") - F.coalesce("copies", F.lit(0))
    frequent = cores.where(F.col("rows") > CROWDED_ROWS).join(copies, "hash", "left")
    crowded = spark.sparkContext.broadcast(_filter(frequent.where(different > CROWDED_ROWS)))

    def cut_edges(batches):
        """Segments of shared cores as the bytes around the core; those of crowded cores string by string, as hashes."""
        for batch in batches:
            best: dict[tuple, tuple] = {}
            strings = []
            names, ties = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for row, borders, raw in stretches(batch.column(2)):
                grams, joined = gram_hashes(raw), raw.tobytes()
                start, count, place, core = segments(grams, borders, repeated.value)
                text = np.searchsorted(borders, start, "right") - 1
                single = holds(crowded.value, core)
                edged = holds(shared.value, core) & ~single
                for first, n, at, key, i, border in zip(*(a[edged].tolist() for a in (start, count, place, core, row + text, borders[text]))):
                    key = key, at - first, joined[first:at] + joined[at + CORE:first + n - 1 + LENGTH]
                    place_of = names[i], ties[i], first - border
                    best[key] = min(place_of, best.get(key, place_of))
                for first, n, i, border in zip(*(a[single].tolist() for a in (start, count, row + text, borders[text]))):
                    hashes = string_hashes(grams, np.arange(first, first + n)).tolist()
                    strings += [(key, None, None, names[i], ties[i], first - border + k) for k, key in enumerate(hashes)]
            rows = list(zip(*[key + row for key, row in best.items()], *strings)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(rows[0], np.uint64).view(np.int64)),
                 *(pa.array(values, kind) for values, kind in zip(rows[1:], (pa.int32(), pa.binary(), pa.int64(), pa.int64(), pa.int32())))],
                names=["core", "before", "edges", "id", "tie", "start"])

    cut = materialize(texts.mapInArrow(cut_edges, "core long, before int, edges binary, id long, tie long, start int"), "edges")
    strings = cut.where("edges IS NULL").select("id", "tie", "start", F.lit(1).alias("n"), "core", F.col("core").alias("segment"))
    sorted_rows = cut.where("edges IS NOT NULL").repartition("core").sortWithinPartitions("core")
    later = _later(found, firsts).unionByName(_later(strings, _firsts(strings, "first-strings")))
    return later.unionByName(sorted_rows.mapInArrow(_compare, "id long, tie long, start int, n int"))


def _compare(batches):
    """Whole cores at a time: the starts whose string an earlier row of the same core holds."""
    held: dict[tuple, tuple] = {}
    size, core = 0, None
    for batch in batches:
        for key, before, edges, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if size > SORTED_SYMBOLS and key != core:
                yield _later_equals(held)
                held, size = {}, 0
            core, known, row = key, (key, before, edges), tuple(row)
            if known not in held:
                size += len(edges) + 2
            held[known] = min(row, held.get(known, row))
    if held:
        yield _later_equals(held)


def _later_equals(segment_rows: dict[tuple, tuple]) -> pa.RecordBatch:
    """Equal strings hold the core at the same place, so one symbol stands for its bytes."""
    rows = sorted(segment_rows.items(), key=lambda item: item[1])
    lengths = np.array([len(edges) + 2 for (_, _, edges), _ in rows])
    ends = np.cumsum(lengths)
    text = np.frombuffer(b"".join(edges[:before] + b"\0" + edges[before:] + b"\0" for (_, before, edges), _ in rows),
                         np.uint8).astype(np.int64)
    cores = np.unique(np.array([core for (core, _, _), _ in rows]), return_inverse=True)[1]
    text[ends - lengths + np.array([before for (_, before, _), _ in rows])] = 257 + cores
    text[ends - 1] = 256
    # A string never reaches past its row: a border differs from every byte, and those that hold one are left out.
    order = suffix_array(text)
    row_of, inside = np.repeat(np.arange(len(rows)), lengths), np.arange(len(text)) - np.repeat(ends - lengths, lengths)
    order = order[inside[order] + STARTS < lengths[row_of[order]]]
    run = equal_prefixes(text, order, STARTS)
    earliest = np.full(run.max(initial=-1) + 1, len(text))
    np.minimum.at(earliest, run, order)
    # Rows are in order of place, so the earliest of a run is its smallest position.
    later = np.sort(order[order > earliest[run]])
    names = [rows[i][1] for i in row_of[later].tolist()]
    return pa.RecordBatch.from_arrays(
        [pa.array([name for name, _, _ in names], pa.int64()), pa.array([tie for _, tie, _ in names], pa.int64()),
         pa.array([start + i for (_, _, start), i in zip(names, inside[later].tolist())], pa.int32()),
         pa.array([1] * len(names), pa.int32())], names=["id", "tie", "start", "n"])


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs), ``kept`` (the bytes left) and
    ``kept_sha256``."""
    rows = documents.select(F.col(id_column).alias("name"), F.coalesce(F.col(id_column).cast("long"), F.lit(-2**63)).alias("id"),
                            F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    rows = rows.withColumn("tie", F.pmod(F.xxhash64("text"), F.lit(1_000_000_000)))
    spans = repeated_spans(rows.select("id", "tie", "text")).groupBy("id", "tie").agg(
        F.collect_list("start").alias("starts"), F.collect_list("n").alias("counts"))

    def cut(batches):
        for batch in batches:
            out = [[], [], [], [], []]
            for text, starts, counts in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
                edges = np.zeros(len(raw) + 1, np.int64)
                if starts:
                    starts = np.array(starts)
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + np.array(counts) - 1 + LENGTH, -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept = raw[~gone].tobytes()
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                for column, value in zip(out, (len(raw), int(gone.sum()), runs, kept, hashlib.sha256(kept).hexdigest())):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(
                out, (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())))],
                names=["name", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    kind = documents.schema[id_column].dataType.simpleString()
    return (rows.join(spans, ["id", "tie"], "left").select("name", "text", "starts", "counts")
            .mapInArrow(cut, f"name {kind}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
            .withColumnRenamed("name", id_column))
