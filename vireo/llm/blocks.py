"""Connect similar sets that share a key, block by block.

Sets that look up the same key are a block, which one task searches at a
time. How sets are compared is up to the caller.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vireo.llm.components import connected_components
from vireo.llm.repeats import maybe_repeated, repeat_filter
from vireo.llm.textscan import text_bytes
from vireo.session import cut_lineage

#: Items of the sets that one task holds for a search; larger blocks are cut into pairs of shards.
BLOCK_ITEMS = 2_000_000

#: Takes the bodies of the sets of a block and a label for each, equal where sets are known to be
#: connected. Returns new labels, equal also where links connect sets.
Link = Callable[[list[pa.Buffer], np.ndarray], np.ndarray]


def set_key(items: np.ndarray) -> bytes:
    """The key of a set, given its sorted items."""
    return hashlib.blake2b(items, digest_size=16).digest()


def _key_hashes(keys: pa.Array) -> np.ndarray:
    """The first half of each key as a number."""
    return text_bytes(keys)[0].view(np.uint64)[::2]


def _links(table: pa.Table, link: Link) -> pa.Table:
    keys = table.column("set_key").to_pylist()
    pairs = []
    if len(keys) > 1:
        bodies = [s.as_buffer() for s in table.column("body")]
        known = table.column("component").combine_chunks().dictionary_encode().indices.to_numpy()
        first: dict[int, bytes] = {}
        for key, label in zip(keys, link(bodies, known).tolist()):
            if first.setdefault(label, key) != key:
                pairs.append((key, first[label]))
    return pa.table({n: pa.array([p[i] for p in pairs], pa.binary()) for i, n in enumerate("ab")})


def _search(members: DataFrame, sets: DataFrame, link: Link) -> DataFrame:
    """Links within blocks: pairs ``a``, ``b`` that connect what similar sets connect.

    ``members`` has ``block``, ``set_key``, ``n_items`` and ``component``. A
    block too large for one task is searched as pairs of shards.
    """
    shards = members.groupBy("block").agg(F.ceil(F.sum("n_items") / BLOCK_ITEMS).cast("int").alias("shards"))
    cells = (
        members.join(shards.where("shards > 1").hint("rebalance"), "block", "left")
        .fillna(1, "shards")
        .withColumn("own", F.pmod(F.xxhash64("set_key"), "shards").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
        .select("block", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "set_key", "component")
    )
    return (
        cells.join(sets.select("set_key", "body"), "set_key")
        .dropDuplicates(["set_key", "block", "i", "j"])
        .groupBy("block", "i", "j")
        .applyInArrow(lambda table: _links(table, link), "a binary, b binary")
    )


def block_members(sets: DataFrame) -> DataFrame:
    """The blocks of each set: ``block``, ``set_key`` and ``n_items``.

    ``sets`` has ``set_key``, ``n_items`` and ``shared``, the keys to look up,
    which may be null in all but one row of a set. A block is named by one of
    its members, and keys that lead to the same one share a block. Sets of which
    fewer than ``least`` keys lead to others, 1 if there is no such column, are in no block.
    """
    if "least" not in sets.columns:
        sets = sets.withColumn("least", F.lit(1))
    # There may be a fifth as many postings as words, so they hold nothing but two numbers.
    sets = sets.where("shared is not null").withColumn("set", F.xxhash64("set_key"))
    postings = sets.select("set", F.explode("shared").alias("key"))
    blocks = (
        postings.groupBy("key")
        .agg(F.min("set").alias("block"), F.max("set").alias("last"))
        .where("block <> last")
        .drop("last")
    )
    # Dealt out on their own, the small sides of joins let Spark split a very
    # common key or a very large group over several tasks.
    found = postings.join(blocks.hint("rebalance"), "key").groupBy("block", "set").agg(F.count(F.lit(1)).alias("keys"))
    found = found.withColumn("keys", F.sum("keys").over(Window.partitionBy("set")))
    named = sets.select("set", "set_key", "n_items", "least").distinct()
    return cut_lineage(found.join(named, "set").where("keys >= least").select("block", "set_key", "n_items"), "members")


def member_bodies(
    docs: DataFrame,
    members: DataFrame,
    sets: Callable[[pa.Array], Iterator[np.ndarray]],
    bodies: Callable[[list[np.ndarray]], list[bytes]],
    log2_bits: int,
) -> DataFrame:
    """``set_key`` and ``body`` of the sets that are in a block.

    Most keys of most sets only seem to repeat. Whole sets are stored just for
    those that do share one, so ``text`` is read once more: ``sets`` gives the
    set of each text, and ``bodies`` what is compared. A few other sets may
    come along.
    """
    # Few enough for a smaller filter; 16 bits are the least it can have.
    bits = max(16, log2_bits - 3)
    meeting = repeat_filter(members.select("set_key"), lambda batch: iter([_key_hashes(batch.column(0))]), bits, (1,))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = set()
        for batch in batches:
            found = {}
            for items in sets(batch.column(0)):
                key = set_key(items)
                # A task sends a set once, however many copies it reads.
                if len(items) and key not in sent and maybe_repeated(meeting.value, _key_hashes(pa.array([key])))[0]:
                    sent.add(key)
                    found[key] = items
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(found)), pa.array(bodies(list(found.values())), pa.binary())], ["set_key", "body"]
                )

    stored = cut_lineage(docs.select("text").mapInArrow(compared, "set_key binary, body binary"), "sets")
    meeting.destroy()
    return stored


def set_components(members: DataFrame, sets: DataFrame, link: Link) -> DataFrame:
    """Connect similar sets: ``node`` and ``component`` for each set that has a link.

    ``sets`` has ``set_key`` and ``body``, what ``link`` compares. Each set is first searched in one block
    only; that connects most groups, and blocks whose members are all
    connected need no more searching.
    """
    primary = members.groupBy("set_key", "n_items").agg(F.min("block").alias("block"))
    links = cut_lineage(_search(primary.withColumn("component", F.col("set_key")), sets, link), "links")
    known = connected_components(links)
    labelled = (
        members.join(known, F.col("set_key") == F.col("node"), "left")
        .select("block", "set_key", "n_items", F.coalesce("component", "set_key").alias("component"))
    )
    open_blocks = labelled.groupBy("block").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    more = _search(labelled.join(open_blocks.select("block").hint("rebalance"), "block"), sets, link)
    return connected_components(links.union(more))


def documents_with_components(described: DataFrame, component: DataFrame) -> DataFrame:
    """``doc_id``, ``n_items``, ``component_id``, ``text_key`` and ``stays`` of every document.

    ``described`` has ``doc_id``, ``n_items``, ``text_key`` and ``set_key``,
    null for documents without a possible partner. Equal sets are one group.
    ``component_id`` is the smallest ``doc_id`` of a group; the document with
    the smallest ``doc_id``, then ``text_key``, ``stays``.
    """
    grouped = described.where("set_key is not null").join(component, F.col("set_key") == F.col("node"), "left")
    grouped = grouped.select("doc_id", "n_items", "text_key", F.coalesce("component", "set_key").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min(F.struct("doc_id", "text_key")).alias("least"))
    alone = described.where("set_key is null").select(
        "doc_id", "n_items", F.col("doc_id").alias("component_id"), "text_key", F.lit(True).alias("stays")
    )
    return alone.unionByName(
        grouped.join(smallest.hint("rebalance"), "component").select(
            "doc_id",
            "n_items",
            F.col("least.doc_id").alias("component_id"),
            "text_key",
            F.struct("doc_id", "text_key").eqNullSafe(F.col("least")).alias("stays"),
        )
    )
