"""Groups of near-duplicate documents: all pairs of word-shingle sets with a Jaccard similarity of 0.75 or more.

The join is exact and leaves out no pair:

1. Documents with equal shingle sets form a class; only its first document goes on.
2. A document can only have a partner if three quarters of its shingles occur in
   other documents. The hashes of a fixed share of all shingles are counted, packed
   by hash range, and documents with too many that occur nowhere else drop out.
3. The sets of the rest are ordered alike, rarest shingle first. Similar sets share a
   shingle among their first quarter; documents that do are put into one block.
4. Within a block, the sets lie in a prefix tree, commonest shingle first. Going
   down, the overlaps with all other sets are counted once for each shared path, and
   a path is left when the shingles that remain cannot bring any pair over the limit.
5. Linked documents make up the components.

Null and empty texts have no shingles and stay alone. A text of fewer than five
words is one shingle. Rows that repeat a ``doc_id`` each get their own text's result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.llm.components import connected_components
from fleetmart.llm.text import Words, documents, mix, slices
from fleetmart.session import shared_dir

SHINGLE = 5
#: Least similarity, in percent.
LEAST_PERCENT = 75
#: Bits of a shingle's hash; the rest of 64 numbers the texts of a slice.
HASH_BITS = 52
#: Of each 16 shingles, so many are counted to find documents without partners. It must be well over a quarter.
COUNTED = 7
#: Shingles in a part of a block; larger blocks are compared part by part.
PART_SHINGLES = 2_000_000
_SLICE = 1 << 19


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts in order, and where each text's begin."""
    words = Words(column, lower=True)
    starts, hashes = words.windows(SHINGLE)
    text = np.searchsorted(words.first, starts, side="right") - 1
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    if len(short):  # the whole text is one shingle
        total = np.zeros(len(short), np.uint64)
        for place in range(SHINGLE - 1):
            has = words.counts[short] > place
            total[has] = mix(total[has] * np.uint64(31) + words.hashes[words.first[short[has]] + place])
        text, hashes = np.concatenate([text, short]), np.concatenate([hashes, mix(total)])
    keys = np.unique((text.astype(np.uint64) << np.uint64(HASH_BITS)) | (hashes >> np.uint64(64 - HASH_BITS)))
    first = np.searchsorted(keys, np.arange(len(column) + 1, dtype=np.uint64) << np.uint64(HASH_BITS))
    return keys & np.uint64((1 << HASH_BITS) - 1), first


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of few enough texts to number them beside the hash, with their shingles."""
    for part in slices(batches, most=_SLICE):
        for at in range(0, part.num_rows, 1 << (63 - HASH_BITS)):
            rows = part.slice(at, 1 << (63 - HASH_BITS))
            yield rows, *shingle_sets(rows.column("text"))


def _counted(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(15)) < COUNTED


def describe_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, number of shingles, of counted ones, and a hash of the set, for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, hashes, first in _parts(batches):
            # Sums wrap around in 64 bits, which is what a set's hash needs.
            totals = [np.append(np.int64(0), np.cumsum(x)) for x in (
                _counted(hashes).astype(np.int64), mix(hashes + np.uint64(1)).view(np.int64))]
            counted, whole = (total[first[1:]] - total[first[:-1]] for total in totals)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(first)), pa.array(counted), pa.array(whole)],
                ["doc_id", "n_shingles", "counted", "set_hash"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, counted long, set_hash long")


def shared_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and how many of its counted shingles other rows have too; rows without any are left out."""
    ranges = max(64, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, hashes, first in _parts(batches):
            text = np.repeat(np.arange(part.num_rows), np.diff(first))
            used = np.flatnonzero(_counted(hashes))
            at = ((hashes[used] >> np.uint64(36)) % np.uint64(ranges)).astype(np.int64)
            order = np.argsort(at, kind="stable")
            used, at = used[order], at[order]
            cuts = np.searchsorted(at, np.arange(ranges + 1))
            ids = part.column("doc_id").fill_null(-1).to_numpy()
            rows = []
            for number in np.flatnonzero(np.diff(cuts)):
                own = used[cuts[number]:cuts[number + 1]]
                texts, sizes = np.unique(text[own], return_counts=True)
                rows.append((int(number), ((hashes[own] >> np.uint64(4)) & np.uint64(0xFFFFFFFF)).astype(np.uint32).tobytes(),
                             ids[texts].tobytes(), sizes.astype(np.uint32).tobytes()))
            columns = list(zip(*rows)) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                ["number", "hashes", "ids", "sizes"])

    def count(table: pa.Table) -> pa.Table:
        hashes, ids, sizes = (np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
                              for name, kind in (("hashes", np.uint32), ("ids", np.int64), ("sizes", np.uint32)))
        order = np.argsort(hashes, kind="stable")
        same = hashes[order][1:] == hashes[order][:-1]
        shared = np.zeros(len(hashes), np.int64)
        shared[order[1:][same]] = shared[order[:-1][same]] = 1
        total = np.concatenate([[0], np.cumsum(shared)])
        ends = np.cumsum(sizes, dtype=np.int64)
        found = total[ends] - total[ends - sizes]
        return pa.table({"doc_id": ids[found > 0], "shared": found[found > 0]})

    packed = docs.select("doc_id", "text").mapInArrow(pack, "number int, hashes binary, ids binary, sizes binary")
    return (packed.groupBy("number").applyInArrow(count, "doc_id long, shared long")
            .groupBy("doc_id").agg(F.sum("shared").alias("shared")))


def ordered_sets(docs: DataFrame) -> DataFrame:
    """``id``, ``n`` and the shingles of each document that others have too, rarest first, as (count, hash)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, hashes, first in _parts(batches):
            sizes = np.diff(first)
            ids = part.column("doc_id").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, sizes)), pa.array(np.repeat(sizes, sizes)), pa.array(hashes.view(np.int64))],
                ["id", "n", "hash"])

    shingles = docs.select("doc_id", "text").mapInArrow(run, "id long, n long, hash long")
    counts = shingles.groupBy("hash").agg(F.count("*").alias("count")).where("count > 1")
    return (shingles.join(counts, "hash").groupBy("id", "n")
            .agg(F.sort_array(F.collect_list(F.struct("count", "hash"))).alias("shingles")))


def blocks(sets: DataFrame) -> DataFrame:
    """``id`` and ``block``: documents that share a shingle among the first quarter of their sets, directly or in a chain."""
    # Shingles that no other document has come first in the order; they take up places but link nothing.
    places = F.expr(f"n - ceil(n * {LEAST_PERCENT} / 100) + 1 - (n - size(shingles))").cast("int")
    first = sets.select("id", F.explode(F.slice("shingles", F.lit(1), F.greatest(places, F.lit(0)))).alias("s")).select("id", "s.hash")
    least = first.groupBy("hash").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last").drop("last")
    links = first.join(least, "hash").select(F.col("id").alias("a"), "b")
    return connected_components(links).withColumnRenamed("component", "block")


def tree_join(ids: np.ndarray, sizes: np.ndarray, copies: np.ndarray, side: np.ndarray,
              sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each set, the least id it is linked with through this block, and how many documents it links directly.

    ``sets`` hold hashes in one common order. ``sizes`` are those of the whole sets.
    If ``side`` has two values, only pairs across them count.
    """
    order = sorted(range(len(sets)), key=lambda i: (sets[i].tolist(), ids[i]))
    ids, sizes, copies, side = ids[order], sizes[order], copies[order], side[order]
    sets = [sets[i] for i in order]
    many, across = len(sets), len(np.unique(side)) > 1
    # For each shingle, the sets that have it.
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(many), [len(s) for s in sets])
    names, flat = np.unique(flat, return_inverse=True)
    holders = owner[np.argsort(flat, kind="stable")]
    begins = np.searchsorted(np.sort(flat), np.arange(len(names) + 1))
    sets = np.split(flat, np.cumsum([len(s) for s in sets])[:-1])

    def overlap(shingles: np.ndarray) -> np.ndarray:
        """How many of ``shingles`` each set has."""
        counts = begins[shingles + 1] - begins[shingles]
        ends = np.cumsum(counts)
        at = np.repeat(begins[shingles] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)
        return np.bincount(holders[at], minlength=many)

    group, links = np.arange(many), np.zeros(many, np.int64)
    path: list[tuple[int, np.ndarray]] = [(0, np.zeros(many, np.int64))]  # depth and overlaps from the root down
    for i, own in enumerate(sets):
        before = sets[i - 1] if i else own[:0]
        shortest = min(len(before), len(own))
        differ = np.flatnonzero(before[:shortest] != own[:shortest])
        depth = int(differ[0]) if len(differ) else shortest
        while path[-1][0] > depth:
            path.pop()
        if path[-1][0] < depth:
            path.append((depth, path[-1][1] + overlap(own[path[-1][0]:depth])))
        shared, rest = path[-1][1], len(own) - depth
        union = sizes[i] + sizes
        able = 100 * (shared + rest) >= LEAST_PERCENT * (union - shared - rest)
        able &= (side != side[i]) if across else (np.arange(many) != i)
        if not able.any():
            continue
        shared = shared + overlap(own[depth:])
        linked = np.flatnonzero(able & (100 * shared >= LEAST_PERCENT * (union - shared)))
        links[i] = copies[linked].sum()
        for other in np.unique(group[linked]):
            if other != group[i]:
                low, high = sorted((int(other), int(group[i])))
                group[group == high] = low
    least = np.full(many, np.iinfo(np.int64).max)
    np.minimum.at(least, group, ids)
    back = np.argsort(order)
    return least[group][back], links[back]


def _join_block(table: pa.Table) -> pa.Table:
    """Links within each block (or pair of block parts) of ``table``."""
    table = table.combine_chunks().sort_by([("block", "ascending"), ("pair", "ascending"), ("id", "ascending")])
    block, pair, ids, sizes, copies, side = (table.column(c).to_numpy() for c in ("block", "pair", "id", "n", "copies", "part"))
    lists = table.column("hashes").combine_chunks()
    cuts, values = lists.offsets.to_numpy(), lists.flatten().to_numpy()
    cuts = cuts - cuts[0]
    edges = np.flatnonzero(np.concatenate([[True], (np.diff(block) != 0) | (np.diff(pair) != 0), [True]]))
    least, links = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
    for a, b in zip(edges, edges[1:]):
        least[a:b], links[a:b] = tree_join(ids[a:b], sizes[a:b], copies[a:b], side[a:b],
                                           [values[cuts[i]:cuts[i + 1]] for i in range(a, b)])
    return pa.table({"a": ids, "b": least, "links": links})


def link_sets(sets: DataFrame, copies: DataFrame) -> DataFrame:
    """Links (a, b) that connect all similar documents of ``sets``, and how many documents each ``a`` links directly."""
    placed = sets.join(blocks(sets), "id").join(copies, "id").withColumn(
        "hashes", F.transform(F.reverse("shingles"), lambda s: s["hash"])).drop("shingles")
    large = placed.groupBy("block").agg(F.ceil(F.sum(F.size("hashes")) / PART_SHINGLES).cast("int").alias("parts"))
    # A block in several parts is compared pair by pair of parts, each in its own group.
    split = (placed.join(large, "block").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("pair", (F.least("part", "other") * F.col("parts") + F.greatest("part", "other")).cast("long")))
    groups = max(64, int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return (split.withColumn("number", F.when(F.col("parts") > 1, F.xxhash64("block", "pair")).otherwise(
        F.pmod(F.xxhash64("block"), F.lit(groups))))
        .select("number", "block", "pair", "id", "n", "copies", "part", "hashes")
        .groupBy("number").applyInArrow(_join_block, "a long, b long, links long"))


def group_similar(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (least linked doc_id) and ``n_links`` of every row of ``docs``."""
    shared_dir(docs.sparkSession)  # names the checkpoint folder where the session does not
    described = describe_sets(docs).checkpoint()
    classes = (described.where("n_shingles > 0").groupBy("n_shingles", "set_hash")
               .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("counted").alias("counted")))
    # A partner lacks a quarter of the shingles at most, so no more of the counted ones may be a document's own.
    able = (classes.join(shared_counts(docs).withColumnRenamed("doc_id", "id"), "id", "left")
            .where(F.expr(f"counted - coalesce(shared, 0) <= n_shingles - ceil(n_shingles * {LEAST_PERCENT} / 100)")))
    chosen = docs.select("doc_id", "text").join(able.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    links = link_sets(ordered_sets(chosen).checkpoint(), classes.select("id", "copies")).checkpoint()
    found = connected_components(links)
    direct = links.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "id")
    known = classes.join(found, "id", "left").join(direct, "id", "left").select(
        "n_shingles", "set_hash", F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return described.join(known, ["n_shingles", "set_hash"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_similar(documents(spark, source_dir))


def drop_similar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``docs`` without those that are near duplicates of one with a smaller id."""
    later = group_similar(docs).where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)
