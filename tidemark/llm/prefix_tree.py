"""The trie of conversation prefixes, with totals of every subtree.

Conversations that begin with the same turns share those nodes, so the trie shows
how much work a model saves by reading shared beginnings once.

1. Turns are numbered in order, and each prefix gets a 128-bit name: two sums
   (exclusive or) of hashes of its turns and their places.  Sums over blocks of
   turns are added up, so one long conversation is spread over many tasks.
2. Equal names are one node.
3. Subtree totals come from parallel tree contraction.  Each round compresses every
   chain of nodes with a single child into one link, by doubling the links, and then
   rakes all leaves into their parents.  At least half of the nodes go per round, so
   a deep trie takes few rounds.  Going back over the rounds gives every compressed
   node its total from the node that its chain led to.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..operators.ids import row_index
from .components import stored

BLOCK_TURNS = 10_000
BLOCK_IDS = 8192
ID = "struct<a:bigint,b:bigint>"
TOTALS = ["n_leaves", "saved_tokens"]


def in_order(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Columns (conv, place, role, text): turns with their place, from 0, in their conversation.

    Turns follow their number; turns without one come first, and turns of equal
    number are ordered by role and text.  A null role or text counts as empty.
    """
    rows = turns.select(F.col(conversation).cast("long").alias("conv"), F.col(turn).alias("turn"),
                        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = row_index(rows, ["conv", "turn", "role", "text"], "row")
    first = rows.groupBy(F.col("conv").alias("_conv")).agg(F.min("row").alias("_first"))
    return rows.join(first, F.col("conv").eqNullSafe(F.col("_conv"))).select("conv", (F.col("row") - F.col("_first")).alias("place"), "role", "text")


def _id(a: Column, b: Column) -> Column:
    return F.struct(a.alias("a"), b.alias("b"))


def prefixes(turns: DataFrame) -> DataFrame:
    """Columns (conv, depth, id, parent, words): the prefix that ends with each turn of ``in_order``."""
    hashed = turns.select("conv", "place", F.floor(F.col("place") / BLOCK_TURNS).alias("block"), F.xxhash64("place", "role", "text").alias("a"),
                          F.xxhash64("text", "role", F.lit(1), "place").alias("b"), F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    earlier = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = hashed.groupBy("conv", "block").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")).where("block is not null")
    blocks = blocks.select(F.col("conv").alias("_conv"), F.col("block").alias("_block"), *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in "ab"])
    rows = hashed.join(blocks, F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("block") == F.col("_block")))
    so_far = Window.partitionBy("conv", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    a, b = (F.col(f"before_{c}").bitwiseXOR(F.bit_xor(c).over(so_far)) for c in "ab")
    rows = rows.select("conv", (F.col("place") + 1).alias("depth"), "words", F.col("a").alias("own_a"), F.col("b").alias("own_b"), a.alias("a"), b.alias("b"))
    return rows.select("conv", "depth", _id(F.col("a"), F.col("b")).alias("id"),
                       _id(F.col("a").bitwiseXOR(F.col("own_a")), F.col("b").bitwiseXOR(F.col("own_b"))).alias("parent"), "words")


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """Columns (id, *values): every node's values summed over its subtree, itself included.

    ``nodes`` has columns id, parent (null for roots) and ``values``.
    """
    live = stored(nodes.select("id", "parent", *values), "tree")
    rounds, leaves = [], []
    while not live.isEmpty():
        # Compress: each node with a single child points to it, then to where that one points, and so on.
        single = live.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("n"), F.min("id").alias("to")).where("n = 1")
        chain = stored(live.join(single.select("id", "to"), "id").withColumn("steps", F.lit(1).cast("long")).withColumn("open", F.lit(True)), "chain")
        while not chain.where("open").isEmpty():
            onward = chain.select(F.col("id").alias("to"), F.col("to").alias("_to"), F.col("steps").alias("_steps"), *[F.col(v).alias(f"_{v}") for v in values])
            chain = stored(chain.join(onward, "to", "left").select(
                "id", "parent", *[(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values],
                F.coalesce("_to", "to").alias("to"), (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"), F.col("_to").isNotNull().alias("open")), "chain")
        rounds.append(chain)
        # The end of a chain moves up to the parent of its top, which takes over the chain's values.
        tops = chain.groupBy(F.col("to").alias("id")).agg(F.max_by(F.struct("parent", *values), "steps").alias("top"))
        kept = live.join(chain.select("id"), "id", "left_anti").join(tops, "id", "left")
        kept = stored(kept.select("id", F.when(F.col("top").isNull(), F.col("parent")).otherwise(F.col("top.parent")).alias("parent"), *values, "top"), "tree")
        # Rake: nodes without children are done; their parents take over their values.
        parents = kept.where("parent is not null").select(F.col("parent").alias("id")).distinct()
        done = stored(kept.join(parents, "id", "left_anti").select("id", "parent", *values), "leaves")
        leaves.append(done.select("id", *values))
        gained = kept.where("top is not null").select("top.*").union(done.select("parent", *values)).where("parent is not null")
        gained = gained.groupBy(F.col("parent").alias("id")).agg(*[F.sum(v).alias(f"_{v}") for v in values])
        live = stored(kept.join(done.select("id"), "id", "left_anti").join(gained, "id", "left").select(
            "id", "parent", *[(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values]), "tree")
    totals = None
    for chain, done in zip(reversed(rounds), reversed(leaves), strict=True):
        totals = done if totals is None else totals.union(done)
        ends = totals.select(F.col("id").alias("to"), *[F.col(v).alias(f"_{v}") for v in values])
        totals = stored(totals.union(chain.join(ends, "to").select("id", *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values])), "totals")
    return nodes.select("id", *values) if totals is None else totals


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the node at which each conversation ends.

    ``turns`` has columns conv_id, turn, role and text; ``conversations`` may name
    (conv_id) more conversations that have no turns.  A node is a distinct sequence of
    first turns; the root (depth 0) is the empty one.  Nodes have columns

    * id, parent (null for the root), depth;
    * conv_id: its smallest member, and parent_conv_id, its parent's;
    * n_convs: its members, the conversations that begin with it;
    * n_children, and n_leaves: nodes without children in its subtree;
    * saved_tokens: words that need not be read again, which are each node's last
      turn's words times its members but one, summed over the subtree.

    The second table has columns conv and id.  Turns are ordered as by ``in_order``;
    repeated rows are turns of their own.  Rows without a conversation form one of
    their own, whose conv_id is null.  Without any conversation both tables are empty.
    """
    found = prefixes(in_order(turns))
    names = turns.select(F.col("conv_id").cast("long").alias("conv"))
    names = names if conversations is None else names.union(conversations.select(F.col("conv_id").cast("long")))
    root = names.distinct().select("conv", F.lit(0).cast("long").alias("depth"), _id(F.lit(0).cast("long"), F.lit(0).cast("long")).alias("id"),
                                   F.lit(None).cast(ID).alias("parent"), F.lit(0).cast("long").alias("words"))
    found = stored(found.union(root), "prefixes")
    nodes = stored(found.groupBy("id").agg(F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv").alias("conv_id"),
                                           F.count("*").alias("n_convs"), F.min("words").alias("words")), "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "id", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "nodes")
    own = nodes.select("id", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    above = nodes.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    placed = stored(nodes.drop("words").join(above, "parent", "left"), "nodes")
    ends = found.groupBy("conv").agg(F.max_by("id", "depth").alias("id"))
    columns = ["id", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *TOTALS]
    return placed.join(subtree_totals(own, TOTALS), "id").select(columns), ends


def digest_ends(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """Add ``ends_sha256`` to nodes: a digest of the ids of the conversations that end there, ascending, comma-joined."""
    block = F.floor(F.col("conv") / BLOCK_IDS)
    lists = ends.where("conv is not null").groupBy("id", block.alias("block")).agg(F.array_join(F.array_sort(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            out = []
            for a, b, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now == (a, b):
                    digest.update(b",")
                else:
                    if now:
                        out.append({"a": now[0], "b": now[1], "ends_sha256": digest.hexdigest()})
                    now, digest = (a, b), hashlib.sha256()
                digest.update(ids.encode())
            if out:
                yield pa.RecordBatch.from_pylist(out, schema)
        if now:
            yield pa.RecordBatch.from_pylist([{"a": now[0], "b": now[1], "ends_sha256": digest.hexdigest()}], schema)

    # A block holds so many ids at most; the digest of a node reads its blocks one after the other.
    ordered = lists.repartition("id").sortWithinPartitions("id", "block").select("id.a", "id.b", "ids")
    digests = ordered.mapInArrow(run, "a long, b long, ends_sha256 string").select(_id(F.col("a"), F.col("b")).alias("id"), "ends_sha256")
    return nodes.join(digests, "id", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)))
