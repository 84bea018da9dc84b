"""Near-duplicate texts by chosen paths through their minwise shingles.

Each of several trees sends a document down the path of its minwise shingles.
Nodes branch until they are small, and the documents of a small node are
compared by sketches. What looks alike is then confirmed on full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.groups import components, whole_groups
from streamlens.llm.shingles import mix, shingle_sets
from streamlens.session import checkpoint_root

#: Independent trees. A pair that shares 80 % of its shingles parts in all of them once in 300,000 times.
TREES = 8
#: Minwise values in a sketch, a byte of each; pairs above ALIKE of them are confirmed on full sets.
SKETCH, ALIKE = 64, 0.58
#: A node is compared exhaustively up to SMALL documents, else it branches BRANCHES ways, DEPTH times at most.
SMALL, BRANCHES, DEPTH = 256, 3, 4
#: Documents of a node, and shingles of a group, that one task may hold.
NODE_LIMIT, GROUP_LIMIT = 20_000, 4_000_000
#: Buckets in which shingles are counted to tell rare ones from common ones. Links don't depend on it.
COUNTED = 1 << 20

#: Where each tree finds the tokens that it branches by in a sketch: level by level, and in an order of its own.
BRANCH_AT = [np.random.default_rng(tree).permutation(np.arange(TREES, SKETCH))[:DEPTH * BRANCHES].tolist() for tree in range(TREES)]

_FACTORS = mix(np.arange(1, SKETCH + 1, dtype=np.uint64)) | np.uint64(1)


def _digest(shingles: np.ndarray) -> int:
    """A 64-bit name of a shingle set."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))])).view(np.int64)[0])


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, heads, bytes_ = [], [], [], []
            for s in shingle_sets(batch.column("text"), width):
                least = np.concatenate([(s[a:a + 4096, None] * _FACTORS).min(axis=0)[None] for a in range(0, len(s), 4096)]).min(axis=0) if len(s) else np.zeros(SKETCH, np.uint64)
                sizes.append(len(s))
                names.append(_digest(s))
                heads.append(mix(least[:TREES] + np.arange(TREES, dtype=np.uint64)).view(np.int64))
                bytes_.append((mix(least) & np.uint64(255)).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.array(heads, pa.list_(pa.int64())), pa.array(bytes_, pa.binary())],
                ["doc_id", "n_shingles", "name", "heads", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, "doc_id long, n_shingles long, name long, heads array<long>, sketch binary")


def _alike(sketches: np.ndarray, rows: np.ndarray, tree: int, depth: int = 0) -> Iterator[tuple[np.ndarray, int]]:
    """Sets of rows of a tree's node that hang together by similar sketches, with one row of each."""
    if len(rows) > SMALL and depth < DEPTH:
        for k in range(BRANCHES):
            tokens = sketches[rows, BRANCH_AT[tree][depth * BRANCHES + k]]
            order = np.argsort(tokens, kind="stable")
            for child in np.split(rows[order], np.flatnonzero(np.diff(tokens[order])) + 1):
                if len(child) > 1:
                    yield from _alike(sketches, child, tree, depth + 1)
        return
    while len(rows) > 1:
        first, rows, reached = rows[0], rows[1:], []
        waiting = [first]
        while waiting and len(rows):
            near = (sketches[rows] == sketches[waiting.pop()]).mean(axis=1) >= ALIKE
            if near.any():
                waiting.extend(rows[near])
                reached.append(rows[near])
                rows = rows[~near]
        if reached:
            yield np.concatenate(reached), first


def _candidate_links(texts: DataFrame, node_limit: int) -> DataFrame:
    """Links (a, b) that join all texts which may be alike; ``texts`` has name, heads and sketch."""
    nodes = texts.select("name", "sketch", F.posexplode("heads").alias("tree", "node"))
    for depth in range(DEPTH + 1):
        large = nodes.groupBy("node").count().where(F.col("count") > node_limit).checkpoint()
        if large.isEmpty():
            break
        split = nodes.join(large, "node")
        if depth < DEPTH:  # branch by the next minwise tokens of the path
            place = lambda k: F.get(F.array(*(F.lit(at[depth * BRANCHES + k] + 1) for at in BRANCH_AT)), F.col("tree"))
            token = lambda k: F.substr("sketch", place(k), F.lit(1))
            paths = F.array(*(F.xxhash64("node", F.lit(k), token(k)) for k in range(BRANCHES)))
        else:  # these are alike all through: deal them out anew in each tree, so that the trees join the parts
            paths = F.array(F.xxhash64("node", F.pmod(F.xxhash64("name", "node"), F.ceil(F.col("count") / node_limit))))
        nodes = nodes.join(large, "node", "left_anti").unionByName(split.select("name", "sketch", "tree", F.explode(paths).alias("node")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "node"):
            names, trees = table["name"].to_numpy(), table["tree"].to_numpy()
            sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH)
            a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for first, last in zip(bounds[:-1], bounds[1:]):
                if last - first > 1:
                    for reached, root in _alike(sketches, np.arange(first, last), trees[first]):
                        a.append(names[reached])
                        b.append(np.full(len(reached), names[root]))
            links = np.unique(np.stack([np.concatenate(a), np.concatenate(b)]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], ["a", "b"])

    return nodes.repartition("node").sortWithinPartitions("node").mapInArrow(link, "a long, b long")


def exact_links(sets: list[np.ndarray], percent: int, asked: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links by full sets that join exactly the sets which are connected by similar pairs.

    A set already reached isn't compared again with others reached. With ``asked``,
    only pairs in which at least one set is marked are looked at.
    """
    _, codes = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    found, rest = [], np.flatnonzero(sizes)
    own = np.zeros(codes.max(initial=0) + 1, bool)
    gather = lambda rows: (np.concatenate([codes[ends[r] - sizes[r]:ends[r]] for r in rows]), np.concatenate([[0], np.cumsum(sizes[rows])[:-1]])) if len(rows) else (codes[:0], codes[:0])
    flat, starts = gather(rest)
    waiting: list[int] = []
    while len(rest):
        if not waiting:
            waiting, rest = [int(rest[0])], rest[1:]
            flat, starts = flat[sizes[waiting[0]]:], starts[1:] - sizes[waiting[0]]
            continue
        x = waiting.pop()
        mine = codes[ends[x] - sizes[x]:ends[x]]
        own[mine] = True
        common = np.add.reduceat(own[flat].astype(np.int64), starts)
        own[mine] = False
        near = 100 * common >= percent * (sizes[rest] + sizes[x] - common)
        if asked is not None and not asked[x]:
            near &= asked[rest]
        if near.any():
            found.extend((int(r), x) for r in rest[near])
            waiting.extend(map(int, rest[near]))
            rest = rest[~near]
            flat, starts = gather(rest)
    return found


def _confirmed_links(rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Links within each ``part`` of ``rows`` (part, name, text, asked)."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "part"):
            names, asked = table["name"].to_numpy(), table["asked"].to_numpy()
            for first, last in zip(bounds[:-1], bounds[1:]):
                sets = list(shingle_sets(table["text"].slice(first, last - first), width))
                # Where an id is repeated, its other texts come along; they aren't the one named.
                sets = [s if _digest(s) == n else s[:0] for s, n in zip(sets, names[first:last])]
                links = exact_links(sets, percent, asked[first:last])
                a, b = names[first:last][np.array(links, np.int64).reshape(-1, 2)].T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return rows.select("part", "name", "text", "asked").repartition("part").sortWithinPartitions("part").mapInArrow(confirm, "a long, b long")


def _shingle_counts(texts: DataFrame, width: int) -> np.ndarray:
    """How often the shingles of each bucket occur in ``texts``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(COUNTED, np.int64)
        for batch in batches:
            for s in shingle_sets(batch.column("text"), width):
                np.add.at(seen, (s % np.uint64(COUNTED)).astype(np.int64), 1)
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(seen[held])], ["bucket", "n"])

    counts = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(COUNTED, np.int64)
    out[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return out


def _with_possible_partner(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``root`` and ``name`` of those ``texts`` (root, name, text, asks) that may be linked with an asking one, or ask and may be linked.

    With every set in one order, rare shingles first, two sets can only share
    ``percent`` of their union if one of the first shingles of the longer is among
    the even fewer first ones of the shorter. So no link is lost, and pages that
    share a template but no rare shingle drop out.
    """
    common = texts.sparkSession.sparkContext.broadcast(_shingle_counts(texts, width))

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, shingles, shorter = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
            for row, (s, name) in enumerate(zip(shingle_sets(batch.column("text"), width), batch.column("name").to_pylist())):
                if not len(s) or _digest(s) != name:
                    continue
                as_longer = len(s) + 1 + -percent * len(s) // 100
                as_shorter = len(s) + 1 + -2 * percent * len(s) // (100 + percent)
                order = np.lexsort((s, common.value[(s % np.uint64(COUNTED)).astype(np.int64)]))[:as_longer]
                rows.append(np.full(len(order), row))
                shingles.append(s[order])
                shorter.append(np.arange(len(order)) < as_shorter)
            own = batch.select(["root", "name", "asks"]).take(pa.array(np.concatenate(rows)))
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array(np.concatenate(shingles).view(np.int64)), pa.array(np.concatenate(shorter))],
                                             ["root", "name", "asks", "shingle", "shorter"])

    first = texts.select("root", "name", "asks", "text").mapInArrow(first_shingles, "root long, name long, asks boolean, shingle long, shorter boolean").checkpoint()
    shared = first.groupBy("root", "shingle").agg(F.min("name").alias("least"), F.max("name").alias("most"), F.bool_or("asks").alias("asked"), F.bool_or("shorter").alias("met"))
    return first.join(shared.where("least < most AND asked AND met"), ["root", "shingle"], "left_semi").select("root", "name").distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, node_limit: int = NODE_LIMIT, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Groups of documents (doc_id, text) whose shingle sets share ``percent`` of their union.

    Returns one row per document: doc_id, n_shingles, component_id (the smallest
    doc_id reachable by links) and kept (whether that is its own). Texts without
    words, nulls among them, are linked with nothing. Rows that share a doc_id are
    judged each by its own text; a null doc_id is never a component's smallest.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    sketched = _sketches(docs, width).checkpoint()
    texts = sketched.where("n_shingles > 0").groupBy("name").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("heads").alias("heads"), F.first("sketch").alias("sketch"))
    maybe = components(_candidate_links(texts.checkpoint(), node_limit))
    groups = maybe.unionByName(maybe.select(F.col("root").alias("node"), "root").distinct()).withColumnRenamed("node", "name")
    groups = groups.join(texts.select("name", "doc_id", "n_shingles"), "name")
    parts = groups.groupBy("root").agg(F.ceil(F.sum("n_shingles") / group_limit).alias("parts"))
    # The whole texts of all documents that may have a partner; groups beyond the limit lie in several parts.
    groups = groups.join(parts, "root").withColumn("at", F.pmod(F.xxhash64("name"), F.col("parts"))).checkpoint()
    named = groups.withColumnRenamed("doc_id", "of")
    with_text = lambda g: docs.join(g, docs.doc_id.eqNullSafe(g.of)).withColumn("text", F.coalesce("text", F.lit("")))
    part = F.xxhash64("root", "at").alias("part")
    links = _confirmed_links(with_text(named).select(part, "name", "text", F.lit(True).alias("asked")), width, percent).checkpoint()
    linked = components(links)
    if not groups.where("parts > 1").isEmpty():
        # Every text outside its group's largest component so far asks all parts of the group; a task compares one block of them with one part.
        wide = groups.where("parts > 1").join(linked.select(F.col("node").alias("name"), F.col("root").alias("own")), "name", "left").withColumn("own", F.coalesce("own", "name"))
        main = wide.groupBy("root", "own").count().groupBy("root").agg(F.max_by("own", F.struct("count", "own")).alias("main"))
        wide = wide.join(main, "root").select("root", "name", F.col("doc_id").alias("of"), "n_shingles", (F.col("own") != F.col("main")).alias("asks")).checkpoint()
        wide = wide.join(_with_possible_partner(with_text(wide), width, percent), ["root", "name"], "left_semi")
        tasks = lambda shingles: F.ceil(F.sum(shingles) / group_limit)
        sizes = wide.groupBy("root").agg(tasks("n_shingles").alias("parts"), tasks(F.when(F.col("asks"), F.col("n_shingles"))).alias("blocks"))
        wide = wide.join(sizes, "root").checkpoint()
        every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
        asking = wide.where("asks").withColumn("block", F.pmod(F.xxhash64("name", F.lit(2)), F.col("blocks"))).withColumn("at", every("parts"))
        asked = wide.withColumn("at", F.pmod(F.xxhash64("name"), F.col("parts"))).withColumn("block", every("blocks"))
        rows = with_text(asking.withColumn("asked", F.lit(True)).unionByName(asked.withColumn("asked", F.lit(False))))
        part = F.xxhash64("root", "at", "block").alias("part")
        linked = components(links.unionByName(_confirmed_links(rows.select(part, "name", "text", "asked"), width, percent)))
    named = texts.select("name", "doc_id").join(linked.withColumnRenamed("node", "name"), "name", "left").withColumn("root", F.coalesce("root", "name"))
    least = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = named.select("name", "root").join(least, "root").select("name", "component_id")
    single = F.col("n_shingles") == 0
    out = sketched.select("doc_id", "n_shingles", "name").join(found, "name", "left")
    out = out.withColumn("component_id", F.when(single, F.col("doc_id")).otherwise(F.col("component_id")))
    return out.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
