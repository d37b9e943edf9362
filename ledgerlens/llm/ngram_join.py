"""Exact Jaccard join of documents on their word n-grams.

Two sets that overlap enough must share an n-gram among the first few in any common order. With
rare n-grams first, hardly any unlike documents do, so:

1. every document becomes a set of hashed 4-word shingles; equal sets are one node from then on;
2. shingles are counted by hash range, and each node keeps those of its first few that another
   node has too; nodes that share one are candidates and form blocks;
3. the sets of a block go into a prefix tree, ordered by frequency. The tree is walked once for
   all sets of the other side: nodes below a branch share the overlap counted so far, and a branch
   is left as soon as what remains of its sets can't reach the threshold;
4. the links join nodes to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import filled, hash_words, mixed, only, slices, texts
from ledgerlens.llm.components import components
from ledgerlens.llm.storage import stored

#: Text in one chunk, and shingles in one hash range.
CHUNK_BYTES, RANGE_SHINGLES = 8 << 20, 2_000_000
#: A shingle in more than one of so many documents is common. There are at most this number times
#: the mean set size of them, so their list can be sent to every task.
COMMON = 1000
#: Nodes of a block on one side of a prefix tree; a larger block is dealt out pair by pair of parts.
PART = 256

HASH_SCHEMA = "doc_id bigint, n_shingles bigint, node bigint, shingle bigint, n bigint"


def shingle_sets(values: list[str], size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, without words none."""
    words, counts = hash_words(values)
    grams = words.copy()
    for k in range(1, min(size, len(words))):
        grams[: len(words) - k] = mixed(grams[: len(words) - k] * np.uint64(31)) + words[k:]
    grams = mixed(grams)
    sets, at = [], 0
    for n in counts.tolist():
        if n >= size:
            sets.append(np.unique(grams[at : at + n - size + 1]))
        elif n:
            whole = np.uint64(n)
            for word in words[at : at + n]:
                whole = mixed(np.array([whole]))[0] ^ word
            sets.append(mixed(np.array([whole])))
        else:
            sets.append(words[:0])
        at += n
    return sets


def node_of(shingles: np.ndarray) -> int:
    """One 64-bit hash for a whole set."""
    return int(mixed(mixed(shingles + np.uint64(7)).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _chunks(batches: Iterator[pa.RecordBatch], size: int, key: str | None = None) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Keys and shingle sets of about ``CHUNK_BYTES`` of text at a time."""
    keys, sets, held = [], [], 0
    for batch in slices(batches, "text"):
        values = texts(batch)
        keys += batch.column(key).to_pylist() if key else []
        sets += shingle_sets(values, size)
        held += sum(map(len, values))
        if held >= CHUNK_BYTES:
            yield keys, sets
            keys, sets, held = [], [], 0
    if sets:
        yield keys, sets


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _prefix(n: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles from the start of a common order must be looked at."""
    return np.where(n > 0, n - -(-percent * n // 100) + 1, 0)


def link_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``, a stored table with integer keys.

    Two documents link if the shingles they share come to ``percent`` of those that either has.
    ``component_id`` is the smallest key that links lead to, the document's own included. Null
    and wordless texts link with nothing. Rows that repeat a key stay; those without a key can
    link others, and get the component of these or null. Shingles are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(f"`{key}`").cast("bigint").alias("doc_id"), F.col(f"`{text}`").alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, sets in _chunks(batches, size, "doc_id"):
            sizes, nodes = [len(s) for s in sets], [node_of(s) for s in sets]
            found, n = np.unique(np.concatenate(sets), return_counts=True)
            often = n >= max(3, len(sets) / COMMON)
            a, b = len(sets), int(often.sum())
            yield pa.RecordBatch.from_arrays([
                pa.array([*keys, *[None] * b], pa.int64()), pa.array([*sizes, *[None] * b], pa.int64()), pa.array([*nodes, *[None] * b], pa.int64()),
                pa.concat_arrays([pa.nulls(a, pa.int64()), _signed(found[often])]), pa.concat_arrays([pa.nulls(a, pa.int64()), pa.array(n[often], pa.int64())])],
                ["doc_id", "n_shingles", "node", "shingle", "n"])

    measured = stored(source.mapInArrow(measure, HASH_SCHEMA), "shingle-counts")
    documents = measured.where(F.col("shingle").isNull()).select("doc_id", "n_shingles", "node")
    n_docs, total = documents.agg(F.count("*"), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    common = measured.where(F.col("shingle").isNotNull()).groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= max(3, n_docs / COMMON))
    common = common.orderBy("n", "shingle").select("shingle").toPandas()["shingle"].to_numpy(np.int64).view(np.uint64)
    candidates = _candidates(source, spark.sparkContext.broadcast(common), size, percent, int(total) // RANGE_SHINGLES + 1)
    linked = components(_links(source, candidates, size, percent))

    member = documents.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = member.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return member.join(least, "component", "left").select(
        F.col("doc_id").alias(key), "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def _candidates(source: DataFrame, common, size: int, percent: int, n_ranges: int) -> DataFrame:
    """``node`` and ``block`` for the nodes that share one of their first shingles with another node."""
    order = np.argsort(common.value)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        known = common.value[order]
        for chunk, (_, sets) in enumerate(_chunks(batches, size)):
            sizes = np.array([len(s) for s in sets], np.int64)
            nodes = np.array([node_of(s) for s in sets], np.int64)
            owner = np.repeat(np.arange(len(sets)), sizes)
            grams = np.concatenate(sets)
            at = np.minimum(np.searchsorted(known, grams), max(len(known) - 1, 0))
            often = known[at] == grams if len(known) else np.zeros(len(grams), bool)
            # common shingles come last in the order; few documents reach them
            n_often = np.bincount(owner[often], minlength=len(sets))
            reach = _prefix(sizes, percent) - (sizes - n_often)
            mine, rank = owner[often], order[at[often]] if len(known) else at[often]
            last = reach[mine] > 0
            mine, rank = mine[last], rank[last]
            by = np.lexsort((rank, mine))
            late = np.stack([mine[by], rank[by]]).astype(np.uint32)
            grams, owner = grams[~often], owner[~often]
            part = ((grams >> np.uint64(32)) % np.uint64(n_ranges)).astype(np.int64)
            by = np.argsort(part, kind="stable")
            part, grams, owner = part[by], grams[by].astype(np.uint32), owner[by]
            # a range hears only of the documents that have shingles in it
            first = np.flatnonzero(np.diff(part * len(sets) + owner, prepend=-1))
            who = owner[first]
            docs_here = np.stack([who, np.diff(first, append=len(owner)), nodes[who] & 0xFFFFFFFF]).astype(np.uint32)
            used, cut = filled(part, always=0)
            _, cut_docs = filled(part[first], always=0)
            rest = [None] * (len(used) - 1)
            yield pa.RecordBatch.from_arrays([
                pa.array(used, pa.int32()), pa.array(np.full(len(used), task + chunk)),
                pa.array([grams[a:b].tobytes() for a, b in cut], pa.binary()), pa.array([docs_here[:, a:b].tobytes() for a, b in cut_docs], pa.binary()),
                pa.array([np.stack([nodes, sizes, n_often]).tobytes(), *rest], pa.binary()), pa.array([late.tobytes(), *rest], pa.binary())],
                ["part", "chunk", "grams", "docs", "info", "late"])

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        """Of the shingles of one hash range, those that differing sets share, with their frequency."""
        docs_here = [np.frombuffer(d, np.uint32).reshape(3, -1) for d in rows["docs"]]
        first = np.cumsum([0, *(d.shape[1] for d in docs_here)])
        who, n_grams, marks = np.concatenate(docs_here, axis=1)
        grams = np.concatenate([np.frombuffer(g, np.uint32) for g in rows["grams"]])
        owner = np.repeat(np.arange(first[-1], dtype=np.uint32), n_grams)
        by = np.argsort(grams)
        grams = grams[by]
        twin = np.zeros(len(grams) + 1, bool)
        twin[1:-1] = grams[1:] == grams[:-1]
        some = twin[1:] | twin[:-1]
        grams, owner = grams[some], owner[by][some]
        pair = (grams.astype(np.uint64) << np.uint64(32)) | marks[owner]
        sets = np.unique(pair) >> np.uint64(32)
        values, n = np.unique(sets, return_counts=True)
        often = n[np.searchsorted(values, grams)].astype(np.uint32) if len(grams) else np.zeros(0, np.uint32)
        keep = often > 1
        grams, owner, often = grams[keep], owner[keep], often[keep]
        by = np.argsort(owner, kind="stable")
        edges = np.searchsorted(owner[by], first)
        found = [np.stack([who[owner[b]], often[b], grams[b]]).tobytes() for b in (by[x:y] for x, y in zip(edges, edges[1:]))]
        return pd.DataFrame({"part": rows["part"], "chunk": rows["chunk"], "found": found, "info": rows["info"], "late": rows["late"]})

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        """The first shingles of each document of a chunk, as far as others have them."""
        head = rows[rows["info"].notna()].iloc[0]
        nodes, sizes, n_often = np.frombuffer(head["info"], np.int64).reshape(3, -1)
        found = [np.frombuffer(f, np.uint32).reshape(3, -1) for f in rows["found"]]
        owner, often, grams = np.concatenate(found, axis=1).astype(np.int64)
        grams |= np.repeat(rows["part"].to_numpy(np.int64) + 1, [f.shape[1] for f in found]) << 32
        by = np.lexsort((grams, often, owner))
        owner, grams = owner[by], grams[by]
        n_shared = np.bincount(owner, minlength=len(nodes))
        want = _prefix(sizes, percent) - (sizes - n_often - n_shared)  # those that no one else has come first
        rank = np.arange(len(owner)) - (np.cumsum(n_shared) - n_shared)[owner]
        keep = rank < want[owner]
        late_owner, late_rank = np.frombuffer(head["late"], np.uint32).reshape(2, -1).astype(np.int64)
        n_late = np.bincount(late_owner, minlength=len(nodes))
        late = np.arange(len(late_owner)) - (np.cumsum(n_late) - n_late)[late_owner] < (want - n_shared)[late_owner]
        return pd.DataFrame({"gram": np.concatenate([grams[keep], late_rank[late]]), "node": nodes[np.concatenate([owner[keep], late_owner[late]])]})

    dealt = only(source, "text").mapInArrow(deal, "part int, chunk bigint, grams binary, docs binary, info binary, late binary")
    counted = dealt.groupBy("part").applyInPandas(count, "part int, chunk bigint, found binary, info binary, late binary")
    shared = stored(counted.groupBy("chunk").applyInPandas(choose, "gram bigint, node bigint").distinct(), "shared-shingles")
    heads = shared.groupBy("gram").agg(F.min("node").alias("head"), F.count("*").alias("n")).where("n > 1")
    stars = shared.join(heads, "gram").where("node != head").select(F.col("node").alias("a"), F.col("head").alias("b"))
    return components(stars).withColumnRenamed("component", "block")


def _links(source: DataFrame, candidates: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a`` - ``b`` between nodes: as many as hold each component together."""

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(texts(batch), size)
            yield pa.RecordBatch.from_arrays([pa.array([node_of(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "grams"])

    parts = candidates.groupBy("block").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    placed = candidates.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    sets = only(source, "text").mapInArrow(sets_of, "node bigint, grams binary")
    # candidates grow with the corpus, so they are never sent to every task, however few they are
    sets = stored(sets.join(placed.hint("merge"), "node").dropDuplicates(["node"]), "candidate-sets")
    cells = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "block", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part", "node", "grams")

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        i, j = int(rows["i"].iloc[0]), int(rows["j"].iloc[0])
        grams = [np.frombuffer(g, np.uint64) for g in rows["grams"]]
        nodes = rows["node"].to_numpy()
        left, right = np.flatnonzero(rows["part"] == i), np.flatnonzero(rows["part"] == j)
        return pd.DataFrame(_forest((nodes[a], nodes[b]) for a, b in similar_pairs(grams, left, right, percent)), columns=["a", "b"], dtype=np.int64)

    return cells.groupBy("block", "i", "j").applyInPandas(join, "a bigint, b bigint")


def similar_pairs(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Pairs (one of ``left``, one of ``right``) of similar sets, found in a prefix tree over ``right``."""
    sizes = np.array([len(s) for s in sets], np.int64)
    values, at, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.lexsort((values, -n))  # common shingles first, so that branches are long
    order = order[n[order] > 1]
    rank = np.full(len(values), -1)
    rank[order] = np.arange(len(order))
    ranked = [np.sort(r[r >= 0]) for r in np.split(rank[at], np.cumsum(sizes)[:-1])]
    holds = np.zeros((len(order), len(left)), np.uint8)  # which left sets hold a shingle
    for column, s in enumerate(left):
        holds[ranked[s], column] = 1
    rows = sorted(right.tolist(), key=lambda s: ranked[s].astype(">u4").tobytes())
    own = sizes[left]
    branches = [(0, len(rows), 0, np.zeros(len(left), np.int64))]
    while branches:
        low, high, depth, overlap = branches.pop()
        first, last = ranked[rows[low]], ranked[rows[high - 1]]
        n = min(len(first), len(last))
        apart = np.flatnonzero(first[depth:n] != last[depth:n])
        end = depth + int(apart[0]) if len(apart) else n
        overlap = overlap + holds[first[depth:end]].sum(axis=0, dtype=np.int64)
        inside = rows[low:high]
        rest = max(len(ranked[s]) for s in inside) - end
        if not ((100 + percent) * (overlap + rest) >= percent * (own + min(sizes[s] for s in inside))).any():
            continue
        while low < high and len(ranked[rows[low]]) == end:  # sets that end here come first
            s = rows[low]
            for x in np.flatnonzero(100 * overlap >= percent * (own + sizes[s] - overlap)):
                if left[x] != s:
                    yield int(left[x]), s
            low += 1
        start = low
        for at in range(low + 1, high + 1):
            if at == high or ranked[rows[at]][end] != ranked[rows[start]][end]:
                branches.append((start, at, end, overlap))
                start = at


def _forest(pairs: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    """The pairs that first connect two groups."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    kept = []
    for a, b in pairs:
        x, y = root(a), root(b)
        if x != y:
            parent[y] = x
            kept.append((a, b))
    return kept
