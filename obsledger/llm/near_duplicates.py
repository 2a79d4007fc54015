"""Near-duplicate documents by min-max hashing.

A document is the set of its word shingles. Each hash permutation of the shingles yields two
values of a signature, the least and the greatest, so half the permutations do. Rows of the
signature are grouped to bands, and documents that agree in a band are compared.

A band may be shared by any number of documents, so its members aren't paired with each
other. Texts with the same set of shingles are one node. Each band has a centre: the member
with most company in all its bands, as a rule the text that the others are copied from. A node
is first compared with the centre that has most company of all it meets, then with the centres
that this has not linked it to. Only members that are still apart from the rest after that are
compared with the others.

A passage that very many texts share can bring them together in a band without making them
alike. Members of such crowded bands are compared only if they share one of their rarest
shingles, as all near duplicates do. So neither a task's memory nor the number of pairs grows
with the band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsledger.llm.components import connected_components
from obsledger.llm.scratch import Scratch
from obsledger.llm.text import RollingHash, mixed, row_identity, text_blocks, text_bytes, word_bounds

#: Bands of ROWS values each. Sets that share 80 % of their shingles meet in one but for 7 cases in a million.
BANDS, ROWS = 30, 5
#: Members that make a band crowded, if there are more. Those of others are compared in one task.
CROWD = 2048

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_hashes(data: np.ndarray, starts: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``words`` words of each text, and where each text's hashes begin.

    Words are parted by ASCII white space, A to Z count as a to z. A text with fewer words is
    one run.
    """
    first, stop, at = word_bounds(data, starts)
    word = RollingHash(_LOWER[data])(first, stop)
    count = np.diff(at)
    n = np.where(count >= words, count - words + 1, np.minimum(count, 1))
    offsets = np.concatenate([[0], np.cumsum(n)])
    place = np.repeat(at[:-1] - offsets[:-1], n) + np.arange(offsets[-1])
    length = np.repeat(np.minimum(count, words), n)
    out = np.zeros(len(place), np.uint64)
    for k in range(words):
        has = k < length
        out[has] = mixed(out[has] + word[place[has] + k] + np.uint64(k + 1))
    return out, offsets


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in ascending order, and where each text's begin."""
    hashes, offsets = shingle_hashes(*text_bytes(texts), words)
    sets = [np.unique(hashes[a:b]) for a, b in zip(offsets, offsets[1:])]
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.concatenate([[0], np.cumsum([*map(len, sets)])]).astype(np.int64)


def min_max_bands(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A row per set and a column per band; half the bands hold least values, half greatest."""
    seeds = mixed(np.arange(1, BANDS * ROWS // 2 + 1, dtype=np.uint64))
    bands = np.zeros((len(starts), BANDS), np.uint64)
    for n, seed in enumerate(seeds):
        permuted = (hashes ^ seed) * (seed | np.uint64(1))
        band = n // ROWS
        for column, value in ((band, np.minimum), (band + BANDS // 2, np.maximum)):
            bands[:, column] = mixed(bands[:, column] + value.reduceat(permuted, starts))
    return mixed(bands + np.arange(BANDS, dtype=np.uint64))


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def pairs_by_rare_shingles(members: DataFrame, percent: int) -> DataFrame:
    """Pairs a, b of members, ``a`` apart and ``b`` of another root, that share one of their rarest shingles.

    ``members`` has node, root, apart and shingles (binary). Put in one order, two sets that
    share ``percent`` of all their shingles have one in common among the first of each: those
    that are left when all but one of the shingles they must share are taken off the end. With
    rare shingles first, a passage that many share brings no pair about.
    """
    def one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, own in zip(batch.column("node"), batch.column("shingles")):
                shingles = np.frombuffer(own.as_buffer(), np.uint64)
                yield pa.RecordBatch.from_arrays([pa.array([node.as_py()] * len(shingles), pa.binary()), _signed(shingles)],
                                                 names=["node", "shingle"])

    single = members.select("node", "shingles").mapInArrow(one_by_one, "node binary, shingle long")
    # Counted by another key, so that the counts are shuffled for the join: only then does Spark split frequent shingles.
    times = single.groupBy(F.bitwise_not("shingle").alias("key")).agg(F.count("*").alias("times")) \
        .select(F.bitwise_not("key").alias("shingle"), "times")
    ordered = single.join(times, "shingle").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("times", "shingle"))).alias("own"))
    rare = ordered.selectExpr("node", "size(own) AS size", f"explode(slice(own, 1, size(own) - int((size(own) * {percent}L + 99) div 100) + 1)) AS rare") \
        .select("node", "size", F.col("rare.shingle").alias("shingle")).join(members.select("node", "root", "apart"), "node").checkpoint()
    a, b = rare.filter("apart").alias("a"), rare.alias("b")
    alike = f"a.shingle = b.shingle AND a.root <> b.root AND 100 * least(a.size, b.size) >= {percent} * greatest(a.size, b.size)"
    return a.join(b, F.expr(alike)).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def link_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, keys: bool = False) -> DataFrame:
    """doc_id, n_shingles (distinct), component_id and kept for every document.

    With ``keys``, the row identity and ``component`` instead of the last two: null for texts
    without words, and else equal for the rows of a group.

    Two documents are linked if they share at least ``percent`` of all shingles that either
    has, which is confirmed on their full sets; ``component_id`` is the smallest doc_id
    reachable over links, and ``kept`` marks the row that bears it.

    Texts without words, null among them, have no shingles and no links. Rows with a null
    doc_id are linked like others but never name a component that has an id. Of several rows
    with the doc_id of a component, all are kept.
    """
    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            hashes, offsets = shingle_sets(block.column("text"), shingle_words)
            size = np.diff(offsets)
            full = size > 0
            starts = offsets[:-1][full]
            nodes, bands = np.zeros((len(size), 2), np.uint64), np.zeros((len(size), BANDS), np.uint64)
            if len(starts):
                nodes[full] = np.stack([np.add.reduceat(mixed(hashes), starts),
                                        np.add.reduceat(mixed(hashes ^ np.uint64(0x5851F42D4C957F2D)), starts)], axis=1)
                bands[full] = min_max_bands(hashes, starts)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").cast(pa.int64()), block.column("_id"), block.column("_hash"), pa.array(size),
                 pa.array([n.tobytes() for n in nodes], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(size) + 1, dtype=np.int32) * BANDS), _signed(bands.ravel()))],
                names=["doc_id", "_id", "_hash", "n_shingles", "node", "bands"])

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            hashes, offsets = shingle_sets(block.column("text"), shingle_words)
            yield pa.RecordBatch.from_arrays(
                [block.column("node"), pa.array([hashes[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary())],
                names=["node", "shingles"])

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("a_set"), batch.column("b_set")):
                x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                common = 0
                if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def linked_rest(apart: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        """One link from each member that is still apart to each other component it belongs to."""
        held = [np.frombuffer(s, np.uint64) for s in members["shingles"]]
        size = np.array([*map(len, held)], np.int64)
        shingles, owner = np.concatenate([*held, np.zeros(0, np.uint64)]), np.repeat(np.arange(len(held)), size)
        order = shingles.argsort()
        shingles, owner = shingles[order], owner[order]
        root, node, links = members["root"].to_numpy(), members["node"].to_numpy(), []
        for a, own, text in zip(apart["node"], apart["root"], apart["shingles"]):
            own_set = np.frombuffer(text, np.uint64)
            low, high = np.searchsorted(shingles, own_set), np.searchsorted(shingles, own_set, "right")
            n = high - low
            places = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            common = np.bincount(owner[places], minlength=len(held))
            hits = np.flatnonzero(100 * common >= percent * (len(own_set) + size - common))
            links += [(a, node[h]) for h in {root[h]: h for h in hits if root[h] != own}.values()]
        return pd.DataFrame(links, columns=["a", "b"])

    scratch = Scratch(docs.sparkSession, "near-duplicates")
    signed = scratch.write(docs.select("doc_id", "text", *row_identity()).mapInArrow(
        signatures, "doc_id long, _id string, _hash long, n_shingles long, node binary, bands array<long>"))
    nodes = signed.filter("n_shingles > 0").groupBy("node").agg(F.min(F.struct("_id", "_hash", "bands")).alias("row"))
    banded = nodes.select("node", F.explode("row.bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("size"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("sum")) \
        .filter("size > 1").groupBy("size", "sum").agg(F.min("band").alias("band"))  # bands with the same members count once
    members = scratch.write(banded.join(shared.select("band", "size"), "band"))
    company = members.groupBy("node").agg(F.sum("size").alias("company"))
    # Written because several of the steps below read them, and each would plan and run all of this again.
    centres = scratch.write(members.join(company, "node").groupBy("band").agg(F.max(F.struct("company", "node")).alias("centre")))
    met = members.join(centres, "band").filter("node <> centre.node")
    nearest = scratch.write(met.groupBy("node").agg(F.max("centre")["node"].alias("b")).withColumnRenamed("node", "a"))
    rows = members.select("node").distinct().join(nodes, "node").select("node", "row._id", "row._hash")
    shingles = scratch.write(docs.select("text", *row_identity()).join(rows, ["_id", "_hash"]).select("node", "text")
                             .mapInArrow(sets, "node binary, shingles binary"))

    def links(pairs: DataFrame) -> DataFrame:
        return scratch.write(pairs.join(shingles.toDF("a", "a_set"), "a").join(shingles.toDF("b", "b_set"), "b")
                             .mapInArrow(confirmed, "a binary, b binary"))

    close = links(nearest)
    hubs = [close.toDF(node, f"{node}_hub") for node in "ab"]
    further = met.selectExpr("node AS a", "centre.node AS b").distinct().join(nearest, ["a", "b"], "left_anti") \
        .join(hubs[0], "a", "left").join(hubs[1], "b", "left").filter("coalesce(a_hub, a) <> coalesce(b_hub, b)").select("a", "b")
    first = close.union(links(scratch.write(further)))
    roots = connected_components(first, scratch)

    placed = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    split = scratch.write(placed.filter("size > 2").join(centres, "band").groupBy("band").agg(
        F.count_distinct("root").alias("roots"), F.max(F.when(F.col("node") == F.col("centre.node"), F.col("root"))).alias("main"),
        F.max("size").alias("members")).filter("roots > 1"))
    columns = ["band", "node", "root", "shingles"]
    held = placed.join(split.filter(F.col("members") <= CROWD), "band").join(shingles, "node")
    apart = held.filter("root <> main")
    rest = apart.select(*columns).toDF(*columns).groupBy("band").cogroup(held.select(*columns).toDF(*columns).groupBy("band")) \
        .applyInPandas(linked_rest, "a binary, b binary")
    crowded = split.filter(F.col("members") > CROWD)
    if not crowded.isEmpty():
        crowd = placed.join(crowded, "band").groupBy("node", "root").agg(F.max(F.expr("root <> main")).alias("apart"))
        rest = rest.union(links(pairs_by_rare_shingles(crowd.join(shingles, "node"), percent)))
    roots = connected_components(roots.toDF("a", "b").union(rest), scratch)
    scratch.delete(members, centres, nearest, shingles, split)

    member = signed.join(roots, "node", "left").withColumn(
        "root", F.when(F.col("n_shingles") > 0, F.coalesce("root", "node")))
    if keys:
        return member.select("doc_id", "_id", "_hash", "n_shingles", F.col("root").alias("component"))
    least = member.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    component = F.coalesce("least", "doc_id")
    return member.join(least, "root", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def one_of_each(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, the row with the smallest id.

    Of rows with equal ids one stays, the one whose text hashes lowest. Texts without words
    have no duplicates, so all of them stay.
    """
    linked = link_near_duplicates(docs, shingle_words, percent, keys=True)
    leader = linked.filter("n_shingles > 0").groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_hash", "_id")).alias("first"))
    first = leader.select(F.col("first._id").alias("_id"), F.col("first._hash").alias("_hash"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), *row_identity())
    shingled = linked.filter("n_shingles = 0").select("_id", "_hash").distinct()
    single = rows.join(first, ["_id", "_hash"]).groupBy("_id", "_hash").agg(F.first("doc").alias("doc"))
    return single.union(rows.join(shingled, ["_id", "_hash"]).select("_id", "_hash", "doc")).select("doc.*")
