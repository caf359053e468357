"""Ranked word search by the Best Position Algorithm.

A document's impact for a term grows with the term's occurrences and shrinks with the
document's length; its score adds up the impacts for an item's terms, times the terms'
weights. All of it is whole-number arithmetic, so every run gives the same ranking.

Documents are read once into an index that keeps only the items' terms. Each task then
takes its part of the index shard by shard. In a shard, every term has an impact list,
strongest first. For an item, its terms' lists are read from the top side by side. Each
document met is looked up directly in all of them, which tells its whole score and its
place in each list. The best position of a list is the end of its unbroken run of seen
places: an unseen document can't have more than the impacts there add up to. Once that
sum is below the score of the k-th document found so far, the shard holds nothing better.

Items are taken in blocks of bounded size, so what is broadcast doesn't grow with them.

Defined results: equal scores are ordered by id, nulls last; null and empty texts match
nothing and don't count as documents; rows with one id are documents of their own, while
items with one id are one item; very long texts are read whole; empty tables give no
rows; other columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosewise.session import materialize

SHARD_DOCUMENTS = 8192
BLOCK_BYTES = 4_000_000
BLOCK_ITEMS = 10_000
NO_ID = np.iinfo(np.int64).max
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode("utf-8").translate(_TERM_BYTES).split()


def term_index(documents: DataFrame, places: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document with terms: ``id``, its number of terms, and places and counts of those in ``places``."""
    known = documents.sparkSession.sparkContext.broadcast(places)

    def read(batches):
        place = known.value.get
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                sizes, ends, terms, counts, kept = [], [0], [], [], []
                for i, text in enumerate(part.column(1).to_pylist()):
                    words = terms_of(text)
                    if words:
                        found = Counter(map(place, words))
                        found.pop(None, None)
                        terms += found.keys()
                        counts += found.values()
                        kept.append(i)
                        sizes.append(len(words))
                        ends.append(len(terms))
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int32())) for v in (terms, counts)]
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(kept, pa.int64())), pa.array(sizes, pa.int64()), *lists],
                                                 names=["id", "size", "terms", "counts"])

    rows = documents.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(read, "id long, size long, terms array<int>, counts array<int>")


class Shard:
    """Impact lists of some documents: per term, documents by falling impact."""

    def __init__(self, documents: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_documents: int):
        order = np.lexsort((documents, -impacts, terms))
        self.documents, self.impacts, self.size = documents[order], impacts[order], n_documents
        self.terms, self.starts = np.unique(terms[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(order))

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, earlier: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores that hold all of the shard's part of the top ``k``, given the ``earlier`` scores found
        elsewhere. More may come along."""
        at = np.searchsorted(self.terms, terms)
        here = (at < len(self.terms)) & (self.terms[np.minimum(at, len(self.terms) - 1)] == terms)
        at, weights = at[here], weights[here]
        if not len(at):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        starts, lengths = self.starts[at], self.ends[at] - self.starts[at]
        longest = int(lengths.max())
        impact = np.zeros((len(at), self.size), np.int64)
        place = np.full((len(at), self.size), longest, np.int64)
        for i, (start, length) in enumerate(zip(starts.tolist(), lengths.tolist())):
            held = self.documents[start:start + length]
            impact[i, held] = self.impacts[start:start + length] * weights[i]
            place[i, held] = np.arange(length)
        # The last column stands for "not in this list" and for the end of the longest list.
        seen = np.arange(longest + 1) >= lengths[:, None]
        rows = np.arange(len(at))
        score = np.full(self.size, -1, np.int64)
        depth, step = 0, 16
        while depth < longest:
            met = np.concatenate([self.documents[s + depth:s + min(depth + step, n)] for s, n in zip(starts.tolist(), lengths.tolist()) if n > depth])
            met = np.unique(met[score[met] < 0])
            score[met] = impact[:, met].sum(0)
            seen[rows[:, None], place[:, met]] = True
            seen[:, longest] = False
            unseen = seen.argmin(1)
            left = unseen < lengths
            bound = int((self.impacts[starts[left] + np.maximum(unseen[left] - 1, 0)] * weights[left]).sum())
            scores = np.concatenate([earlier, score[score > 0]])
            if len(scores) >= k and np.partition(scores, len(scores) - k)[len(scores) - k] > bound:
                break
            depth, step = depth + step, step * 2
        found = np.flatnonzero(score > 0)
        return found, score[found]


def _top(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search(index: DataFrame, items: list[tuple[np.ndarray, np.ndarray]], k: int) -> DataFrame:
    """Each task's best documents for every item (terms, weights): rows (item, id, score)."""
    wanted = index.sparkSession.sparkContext.broadcast(items)

    def run(batches):
        nothing = np.zeros(0, np.int64)
        best = [(nothing, nothing)] * len(wanted.value)
        for ids, lengths, terms, counts, widths in _shards(batches):
            document = np.repeat(np.arange(len(ids)), widths)
            shard = Shard(document, terms, 1_000_000_000 * counts // (1000 * counts + 20 * lengths[document]), len(ids))
            if len(terms):
                for i, (its_terms, weights) in enumerate(wanted.value):
                    found, scores = shard.best(its_terms, weights, k, best[i][1])
                    best[i] = _top(np.concatenate([best[i][0], ids[found]]), np.concatenate([best[i][1], scores]), k)
        columns = [np.repeat(np.arange(len(best)), np.array([len(ids) for ids, _ in best], np.int64)),
                   *(np.concatenate([nothing, *(b[c] for b in best)]) for c in (0, 1))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item", "id", "score"])

    return index.mapInArrow(run, "item long, id long, score long")


def _shards(batches):
    """Ids, length factors, terms, counts and numbers of terms of up to ``SHARD_DOCUMENTS`` documents at a time."""
    held, size = [], 0
    for batch in batches:
        for start in range(0, len(batch), SHARD_DOCUMENTS):
            part = batch.slice(start, SHARD_DOCUMENTS)
            if size + len(part) > SHARD_DOCUMENTS:
                yield tuple(np.concatenate(c) for c in zip(*held))
                held, size = [], 0
            terms, counts = part.column(2), part.column(3)
            held.append((part.column(0).to_numpy(), part.column(1).to_numpy(), terms.flatten().to_numpy().astype(np.int64),
                         counts.flatten().to_numpy().astype(np.int64), terms.value_lengths().to_numpy()))
            size += len(part)
    if held:
        yield tuple(np.concatenate(c) for c in zip(*held))


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 50, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The ``k`` best documents for every item: item id, ``rank`` from 1, document id and ``score`` above 0."""
    questions = items.groupBy(F.col(item_column).alias("item_id")).agg(F.concat_ws(" ", F.collect_list(item_text_column)).alias("text"))
    size = questions.agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes")).first()
    blocks = max(1, math.ceil(size.n / BLOCK_ITEMS), math.ceil((size.bytes or 0) / BLOCK_BYTES))
    found = [_rank_block(documents, questions.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), k, id_column, text_column)
             for block in range(blocks)]
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(F.col("item_id").alias(item_column), "rank", F.nullif("id", F.lit(NO_ID)).alias(id_column), "score")


def _rank_block(documents: DataFrame, questions: DataFrame, k: int, id_column: str, text_column: str) -> DataFrame:
    spark = documents.sparkSession
    rows = [(row.item_id, sorted(set(terms_of(row.text)))) for row in questions.collect()]
    vocabulary = sorted(set().union(*(terms for _, terms in rows)))
    places = {term: i for i, term in enumerate(vocabulary)}
    index = materialize(term_index(documents, places, id_column, text_column), "term-index")
    total = index.agg(F.count("*").alias("n"), F.sum("size").alias("terms")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row.term] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * total.n + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    wanted = [np.array([places[term] for term in terms], np.int64) for _, terms in rows]
    # Half of the length factor is fixed, half grows with the document's length over the mean length.
    factor = F.expr(f"50 + cast((cast(50 as decimal(38, 0)) * size * {total.n}) div {total.terms or 1} as long)")
    found = _search(index.select("id", factor.alias("size"), "terms", "counts"), [(terms, weights[terms]) for terms in wanted], k)
    names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(rows)],
                                  f"item long, item_id {questions.schema['item_id'].dataType.simpleString()}")
    return found.join(names, "item").select("item_id", "id", "score")
