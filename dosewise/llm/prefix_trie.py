"""The tree of shared conversation prefixes.

A node stands for one sequence of first turns; its members are the conversations that
start with it. The root holds them all. A cache that serves every node once saves the
bytes of its last turn for each further member.

1. Every prefix gets a 128-bit checksum of its turns and their places.
2. Turns are packed into blocks of fixed length, and conversations are grouped by whole
   blocks: equal blocks after equal prefixes are one row from then on.
3. Turn boundaries are refined only where several different blocks follow one prefix.
   Elsewhere every turn of the block is a node as it is.
4. A node belongs to its smallest member, so the tree falls into chains, one for each
   member that owns nodes. What lies under a node is the rest of its chain, plus the
   chains that leave the tree below it; each of them reports to the nodes above itself.

No step walks the tree level by level, and a prefix that many conversations share is
combined before it is shuffled.

Defined results: turns are ordered by number, nulls first, then by role and a checksum of
the text; a null role or text counts as empty; repeated rows are repeated turns; rows without a conversation id
are left out; conversations without turns are members of the root alone; without any
conversation there is no node; other columns are ignored.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosewise.session import materialize

BLOCK_TURNS = 4
IDS_IN_PART = 1 << 16
NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256")


def conversation_blocks(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Rows (id, block, turns): each turn with its place, its prefix's checksum (a, b), that of the prefix before it,
    its text's length and whether the conversation ends there."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("id"), "turn", F.octet_length(text).cast("long").alias("size"),
        F.xxhash64(F.lit(1), role, text).alias("x"), F.xxhash64(F.lit(2), role, text).alias("y"), role.alias("role"))
    order = Window.partitionBy("id").orderBy(F.asc_nulls_first("turn"), "role", "x", "y")
    placed = rows.select("id", "size", "x", "y", F.row_number().over(order).alias("place"),
                         F.lead("id").over(order).isNull().alias("ends"))
    placed = placed.withColumns({"x": F.xxhash64("place", "x", "y"), "y": F.xxhash64("y", "x", "place")})
    so_far = Window.partitionBy("id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    chained = placed.withColumns({"a": F.bit_xor("x").over(so_far), "b": F.bit_xor("y").over(so_far)})
    turn = F.struct("place", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("before_a"),
                    F.col("b").bitwiseXOR(F.col("y")).alias("before_b"), "size", "ends")
    return (chained.groupBy("id", F.expr(f"(place - 1) div {block_turns}").alias("block"))
            .agg(F.sort_array(F.collect_list(turn)).alias("turns")))


def trie_nodes(blocks: DataFrame) -> DataFrame:
    """One row per prefix of at least one turn: checksum (a, b), that of its parent, ``place`` (depth), ``size``,
    members, those that end there, and the smallest member."""
    last, first = F.element_at("turns", -1), F.element_at("turns", 1)
    different = materialize(
        blocks.groupBy(last.a.alias("a"), last.b.alias("b"))
        .agg(F.count("*").alias("members"), F.count_if(last.ends).alias("ending"), F.min("id").alias("least"),
             F.min(first.before_a).alias("from_a"), F.min(first.before_b).alias("from_b"), F.first("turns").alias("turns")),
        "different-blocks")
    followed = different.groupBy("from_a", "from_b").agg((F.count("*") > 1).alias("divided"))
    rows = different.join(followed, ["from_a", "from_b"]).select(
        "divided", "members", "ending", "least", F.size("turns").alias("length"), F.posexplode("turns").alias("at", "t"))
    rows = rows.select("divided", "t.a", "t.b", "t.before_a", "t.before_b", "t.place", "t.size", "members",
                       F.when(F.col("at") == F.col("length") - 1, F.col("ending")).otherwise(0).alias("ending"), "least")
    refined = rows.where("divided").groupBy("a", "b").agg(
        *[F.min(c).alias(c) for c in ("before_a", "before_b", "place", "size")],
        F.sum("members").alias("members"), F.sum("ending").alias("ending"), F.min("least").alias("least"))
    return rows.where("NOT divided").drop("divided").unionByName(refined)


def ends_checksums(ends: DataFrame) -> DataFrame:
    """Per prefix (a, b), the SHA-256 of the ids of ``ends`` (a, b, id), ascending and comma-joined.

    Ids are joined in parts of bounded length, so a prefix with very many ids is only a few rows when it is hashed.
    """

    def digest(batches):
        key, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if (a, b) == key:
                    state.update(b",")
                else:
                    if key is not None:
                        done.append((*key, state.hexdigest()))
                    key, state = (a, b), hashlib.sha256()
                state.update(ids.encode())
            yield _checksum_rows(done)
        if key is not None:
            yield _checksum_rows([(*key, state.hexdigest())])

    parts = ends.groupBy("a", "b", F.expr(f"id div {IDS_IN_PART}").alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("id")).cast("array<string>"), ",").alias("ids"))
    return (parts.repartition("a", "b").sortWithinPartitions("a", "b", "part").select("a", "b", "ids")
            .mapInArrow(digest, "a long, b long, ends_sha256 string"))


def _checksum_rows(rows: list[tuple]) -> pa.RecordBatch:
    a, b, text = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(text, pa.string())],
                                      names=["a", "b", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per node of the prefix tree of ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) may name conversations that have no turns. Nodes carry their smallest member
    (``conv_id``), ``depth``, the parent's smallest member, the numbers of members, children and leaves below, the
    bytes saved below (further members times text length, summed) and a checksum of the members that end there.
    """
    spark = turns.sparkSession
    blocks = materialize(conversation_blocks(turns, block_turns), "conversation-blocks")
    below = Window.partitionBy("least").orderBy(F.desc("place"))
    chains = materialize(trie_nodes(blocks).select(
        "*", F.sum((F.col("members") - 1) * F.col("size")).over(below).alias("saved"),
        F.first(F.col("members") == F.col("ending")).over(below).cast("long").alias("leaves"),
        F.lag("place").over(below).isNotNull().cast("long").alias("children"),
        F.lead("place").over(below).isNull().alias("top")), "trie-chains")
    tops = chains.where("top")

    above = (blocks.join(tops.select(F.col("least").alias("id"), F.col("place").alias("top_place"), "saved", "leaves"), "id")
             .where(F.col("block") * block_turns < F.col("top_place") - 1)
             .select("top_place", "saved", "leaves", F.explode("turns").alias("t")).where("t.place < top_place")
             .groupBy("t.a", "t.b").agg(F.sum("saved").alias("more_saved"), F.sum("leaves").alias("more_leaves"),
                                        F.count_if(F.col("t.place") == F.col("top_place") - 1).alias("more_children")))
    last = F.element_at("turns", -1)
    ends = ends_checksums(blocks.where(last.ends).select(last.a.alias("a"), last.b.alias("b"), "id"))

    with_turns = blocks.where("block = 0").select("id")
    silent = spark.createDataFrame([], "id long") if conversations is None else (
        conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("id")).distinct()
        .join(with_turns, "id", "left_anti"))
    silent = materialize(silent, "silent-conversations")
    everyone = with_turns.union(silent).agg(F.count("*").alias("n"), F.min("id").alias("least")).first()
    under_root = tops.agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"),
                          F.count_if(F.col("place") == 1).alias("children")).first()
    nothing = hashlib.sha256().hexdigest()
    root = spark.createDataFrame(
        [(everyone.least, 0, None, everyone.n, under_root.children, under_root.leaves or 1, under_root.saved or 0)] if everyone.n else [],
        "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long")
    root_ends = ends_checksums(silent.select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), "id"))
    root = root.join(root_ends.select("ends_sha256"), how="left") if not silent.isEmpty() else root.withColumn("ends_sha256", F.lit(nothing))

    owners = chains.select(F.col("a").alias("before_a"), F.col("b").alias("before_b"), F.col("least").alias("parent"))
    columns = ["a", "b", "least", "place", "members", "children", "leaves", "saved", "parent"]
    parented = (chains.where("NOT top").withColumn("parent", F.col("least")).select(columns)
                .union(tops.where("place = 1").withColumn("parent", F.lit(everyone.least).cast("long")).select(columns))
                .union(tops.where("place > 1").join(owners, ["before_a", "before_b"]).select(columns)))
    more = lambda name: F.coalesce(F.col(f"more_{name}"), F.lit(0))
    nodes = parented.join(above, ["a", "b"], "left").join(ends, ["a", "b"], "left").select(
        F.col("least").alias("conv_id"), F.col("place").cast("long").alias("depth"), F.col("parent").alias("parent_conv_id"),
        F.col("members").alias("n_convs"), (F.col("children") + more("children")).alias("n_children"),
        (F.col("leaves") + more("leaves")).alias("n_leaves"), (F.col("saved") + more("saved")).alias("saved_bytes"),
        F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"))
    return root.select(*NODE_COLUMNS).union(nodes.select(*NODE_COLUMNS))
