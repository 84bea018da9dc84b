"""Near-duplicate embeddings by NN-descent on a graph of nearest neighbours.

The graph starts from random-projection neighbourhoods and is refined by joins
of neighbours with their neighbours. A vector whose list is full of links may have
more, so its list is enlarged to all of its component and the nearest vectors
outside. This goes on until no component grows and brute force over a sample of
queries finds no link missed; if it still does, all vectors are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.groups import components, whole_groups
from streamlens.session import checkpoint_root

#: Neighbours kept per vector, and as many outside its component; random projections to start from, and vectors compared at once there.
NEIGHBOURS, PROJECTIONS, RUN = 8, 6, 256
#: Queries of the recall audit, as many again where they have fewer links than ENOUGH, and most of them.
QUERIES, ENOUGH, MOST_QUERIES = 256, 100, 16_384
#: The recall asked for, and rounds after which all vectors are compared if it isn't reached.
RECALL, ROUNDS = 0.999, 6
#: Vectors of a component that one task compares at once.
PART = 4096


def unit_vectors(embeddings: pa.Array | pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of ``size`` components in double precision, and which rows have one.

    Null and zero vectors, those with null or non-finite components and those of
    another length have none.
    """
    rows = embeddings.to_pylist()
    out = np.array([e if e is not None and len(e) == size else np.zeros(size) for e in rows], float).reshape(-1, size)
    fine = np.isfinite(out).all(axis=1)
    out[~fine] = 0
    out /= np.maximum(np.abs(out).max(axis=1, keepdims=True), 1e-300)
    norm = np.linalg.norm(out, axis=1)
    fine &= norm > 0
    return out / np.where(norm > 0, norm, 1)[:, None], fine


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), float).reshape(len(column), -1)


def _batch(names: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names.split())


def _nearest(v: np.ndarray, names: np.ndarray, roots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's nearest others among ``v``, and its nearest of other components, with their cosines."""
    cosines = v @ v.T
    np.fill_diagonal(cosines, -2)
    k, found = min(NEIGHBOURS, len(v) - 1), []
    for _ in range(2):
        best = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        near = np.take_along_axis(cosines, best, axis=1)
        x, y = np.nonzero(near > -2)
        found.append((names[x], names[best[x, y]], near[x, y]))
        cosines[roots[:, None] == roots] = -2
    return tuple(map(np.concatenate, zip(*found)))


def _start(vectors: DataFrame, size: int, seed: int) -> DataFrame:
    """First neighbours: those beside a vector when all are sorted by the signs of random projections."""
    planes = np.random.default_rng(seed).standard_normal((PROJECTIONS, 31, size))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch.column("v"))
            for tree, plane in enumerate(planes):
                codes = ((v @ plane.T > 0) @ (1 << np.arange(30, -1, -1))) | (tree << 31)
                yield _batch("code name root v", codes.astype(np.int64), batch.column("name"), batch.column("root"), batch.column("v"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, RUN):
                part = batch.slice(at, RUN)
                if part.num_rows > 1:
                    yield _batch("a b cosine", *_nearest(_matrix(part.column("v")), part.column("name").to_numpy(), part.column("root").to_numpy()))

    coded = vectors.select("name", "root", "v").mapInArrow(code, "code long, name long, root long, v binary")
    # The name parts vectors of one code, however many there are.
    return coded.repartitionByRange("code", "name").sortWithinPartitions("code", "name").mapInArrow(link, "a long, b long, cosine double")


def _best(links: DataFrame, found: DataFrame) -> DataFrame:
    """The NEIGHBOURS nearest neighbours of every vector, and as many outside its component in ``found``."""
    kept = links.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    outside = F.col("of_a") != F.col("of_b")
    near = lambda rows: F.slice(F.sort_array(F.collect_list(rows), asc=False), 1, NEIGHBOURS)
    pair = F.struct("cosine", "b")
    lists = _with_roots(kept, found).groupBy("a").agg(F.array_union(near(pair), near(F.when(outside, pair))).alias("near"))
    return lists.select("a", F.inline("near")).select("a", "b", "cosine")


def _with_roots(links: DataFrame, found: DataFrame) -> DataFrame:
    """``links`` with the components of both ends, ``of_a`` and ``of_b``."""
    for c in "ab":
        links = links.join(found.select(F.col("node").alias(c), F.col("root").alias(f"of_{c}")), c, "left").withColumn(f"of_{c}", F.coalesce(f"of_{c}", c))
    return links


def _refine(graph: DataFrame, vectors: DataFrame, found: DataFrame) -> DataFrame:
    """Compares every vector's neighbours, in both directions, with each other."""
    back = graph.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine")
    both = _best(back, found).unionByName(graph).select("a", "b").unionByName(graph.select("a", F.col("a").alias("b"))).distinct()

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "a"):
            v, names, roots = _matrix(table["v"]), table["b"].to_numpy(), table["root"].to_numpy()
            near = [_nearest(v[a:b], names[a:b], roots[a:b]) for a, b in zip(bounds[:-1], bounds[1:]) if b - a > 1]
            if near:
                yield _batch("a b cosine", *map(np.concatenate, zip(*near)))

    rows = both.join(vectors.select(F.col("name").alias("b"), "root", "v"), "b").select("a", "b", "root", "v")
    joined = rows.repartition("a").sortWithinPartitions("a").mapInArrow(link, "a long, b long, cosine double")
    return _best(graph.unionByName(joined), found)


def _links_between(vectors: DataFrame, least: float, part: int) -> DataFrame:
    """Links (a, b) between the components of ``vectors`` (name, root, v), by comparing all of them.

    Each task compares two blocks of about ``part`` vectors.
    """
    blocks = math.ceil(vectors.count() / part)
    own, other = F.pmod(F.xxhash64("name", F.lit(3)), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = vectors.select("root", "v", own.alias("own"), other.alias("other"))
    dealt = dealt.select((F.least("own", "other") * blocks + F.greatest("own", "other")).cast("long").alias("pair"), "own", "root", "v")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "pair"):
            v, roots, block, pair = _matrix(table["v"]), table["root"].to_numpy(), table["own"].to_numpy(), table["pair"].to_numpy()
            for a, b in zip(bounds[:-1], bounds[1:]):
                x, y = (a + np.flatnonzero(block[a:b] == k) for k in divmod(pair[a], blocks))
                for at in range(0, len(x), RUN):
                    i, j = np.nonzero((v[x[at:at + RUN]] @ v[y].T >= least) & (roots[x[at:at + RUN], None] != roots[y]))
                    yield _batch("a b", *np.unique([roots[x[at:at + RUN]][i], roots[y][j]], axis=1))

    return dealt.repartition("pair").sortWithinPartitions("pair").mapInArrow(compare, "a long, b long").distinct()


def recall(vectors: DataFrame, found: DataFrame, least: float, queries: int = QUERIES) -> float:
    """Share of the links of a sample of queries, by brute force over all vectors, that ``found`` components hold.

    The sample grows eightfold until it has ENOUGH links, or MOST_QUERIES queries, or all vectors.
    """
    rows = vectors.orderBy(F.xxhash64("name", F.lit(1))).limit(queries).select("name", "v").collect()
    if not rows:
        return 1.0
    q, names = np.array([np.frombuffer(r.v, float) for r in rows]), np.array([r.name for r in rows])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, v = batch.column("name").to_numpy(), _matrix(batch.column("v"))
            for at in range(0, len(q), 512):
                x, y = np.nonzero(v @ q[at:at + 512].T >= least)
                other = own[x] != names[at + y]
                yield _batch("a b", own[x][other], names[at + y][other])

    true = vectors.select("name", "v").mapInArrow(ask, "a long, b long")
    held, links = _with_roots(true, found).agg(F.count_if(F.col("of_a") == F.col("of_b")), F.count("*")).first()
    if links < ENOUGH and queries < MOST_QUERIES and len(rows) == queries:
        return recall(vectors, found, least, min(8 * queries, MOST_QUERIES))
    return held / links if links else 1.0


def _components(vectors: DataFrame, least: float, part: int) -> DataFrame:
    """``node`` and ``root`` of the components that links between ``vectors`` (name, v) make."""
    size = len(vectors.select("v").first().v) // 8
    found, graph = vectors.select(F.col("name").alias("node"), F.col("name").alias("root")), None
    joined = turn = missed = 0
    grouped = lambda: vectors.select("name", "v").join(found.withColumnRenamed("node", "name"), "name", "left").withColumn("root", F.coalesce("root", "name"))
    while missed < ROUNDS:
        own, new = grouped(), _start(grouped(), size, 7 + turn)
        graph = _best(new if graph is None else graph.unionByName(new), found).checkpoint()
        graph = _refine(graph, own, found).checkpoint()
        found = components(graph.where(F.col("cosine") >= least).select("a", "b").unionByName(found.toDF("a", "b")))
        before, joined, turn = joined, found.count(), turn + 1
        if joined == before:  # no list holds a link that leads out of its component
            if recall(vectors, found, least) >= RECALL:
                return found
            missed += 1
    return components(found.toDF("a", "b").unionByName(_links_between(grouped(), least, part)))


def _count_links(members: DataFrame, least: float, part: int) -> DataFrame:
    """``name`` and ``others``, its links to other texts, for ``members`` (name, root, copies, v).

    Vectors within half the allowed angle of their component's centre are all linked
    with each other, so they need only be counted. The rest are compared with every part.
    """
    limit = math.acos(least)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "root"):
            sums = np.add.reduceat(_matrix(table["v"]), bounds[:-1], axis=0)
            yield _batch("root v n", table["root"].to_numpy()[bounds[:-1]], [s.tobytes() for s in sums], np.diff(bounds))

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "root"):
            sums, n = np.add.reduceat(_matrix(table["v"]), bounds[:-1], axis=0), np.add.reduceat(table["n"].to_numpy(), bounds[:-1])
            sums /= np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-300)
            yield _batch("root centre n", table["root"].to_numpy()[bounds[:-1]], [s.tobytes() for s in sums], n)

    kinds = "root long, v binary, n long"
    centres = members.select("root", "v").sortWithinPartitions("root").mapInArrow(add, kinds)
    centres = centres.repartition("root").sortWithinPartitions("root").mapInArrow(total, "root long, centre binary, n long")

    @F.pandas_udf("boolean")
    def is_core(v, centre):
        cosines = (_matrix(pa.array(v)) * _matrix(pa.array(centre))).sum(axis=1)
        return type(v)(np.arccos(np.clip(cosines, -1, 1)) < limit / 2 - 1e-6)

    rows = members.join(centres, "root").withColumn("core", is_core("v", "centre")).drop("centre").withColumn("parts", F.ceil(F.col("n") / part)).checkpoint()
    cores = rows.where("core").groupBy("root").agg(F.sum("copies").alias("cores"))
    own = F.pmod(F.xxhash64("name"), F.col("parts"))
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    guests = rows.where("not core")
    guest_parts = guests.groupBy("root").agg(F.ceil(F.count("*") / part).alias("guest_parts"))
    rows = rows.join(guest_parts, "root")  # components without guests are counted already
    deal = lambda df, at, by, guest: df.withColumn("_x", F.explode(at)).withColumn("_y", F.explode(by)).select(F.xxhash64("root", "_x", "_y").alias("part"), "name", "copies", "v", F.lit(guest).alias("guest"))
    guest_own = F.array(F.pmod(F.xxhash64("name", F.lit(2)), F.col("guest_parts")))
    dealt = deal(rows, F.array(own), F.sequence(F.lit(0), F.col("guest_parts") - 1), False).unionByName(deal(rows.where("not core"), every, guest_own, True))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "part"):
            v, guest, copies, names = _matrix(table["v"]), table["guest"].to_numpy(), table["copies"].to_numpy(), table["name"].to_numpy()
            for a, b in zip(bounds[:-1], bounds[1:]):
                host, asks = a + np.flatnonzero(~guest[a:b]), a + np.flatnonzero(guest[a:b])
                if len(host) and len(asks):
                    near = (v[host] @ v[asks].T >= least) & (names[host][:, None] != names[asks])
                    yield _batch("name of_host of_guest", np.concatenate([names[host], names[asks]]),
                                 np.concatenate([near @ copies[asks], np.zeros(len(asks), np.int64)]), np.concatenate([np.zeros(len(host), np.int64), copies[host] @ near]))

    compared = dealt.repartition("part").sortWithinPartitions("part").mapInArrow(compare, "name long, of_host long, of_guest long").groupBy("name").agg(F.sum("of_host").alias("of_host"), F.sum("of_guest").alias("of_guest"))
    all_ = members.select("name", "root", "copies").join(guests.select("name", F.lit(True).alias("guest")), "name", "left").join(cores, "root", "left").join(compared, "name", "left")
    zero = lambda c: F.coalesce(c, F.lit(0))
    return all_.select("name", F.when(F.col("guest"), zero("of_guest")).otherwise(zero("cores") - F.col("copies") + zero("of_host")).alias("others"))


def near_vectors(vectors: DataFrame, least: float = 0.95, part: int = PART) -> DataFrame:
    """Links between ``vectors`` (vec_id, embedding) with a cosine of ``least`` or more.

    Returns one row per vector: vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id reachable) and kept (whether that is its own).
    Vectors without a direction or of another length than most (see unit_vectors) are linked with nothing. Equal
    vectors are linked with each other and looked at once.
    """
    checkpoint_root(vectors.sparkSession)
    usual = vectors.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = usual.n if usual else 1

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit, fine = unit_vectors(batch.column("embedding"), size)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array([u.tobytes() if ok else None for u, ok in zip(unit, fine)], pa.binary())], ["vec_id", "v"])

    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(scale, "vec_id long, v binary")
    rows = rows.withColumn("name", F.when(F.col("v").isNotNull(), F.xxhash64("v"))).checkpoint()
    distinct = rows.where("v is not null").groupBy("name").agg(F.first("v").alias("v"), F.count("*").alias("copies"), F.min("vec_id").alias("vec_id")).checkpoint()
    if distinct.isEmpty():
        found = distinct.select(F.col("name").alias("node"), F.col("name").alias("root"))
    else:
        found = _components(distinct, least, part)
    members = found.unionByName(found.select(F.col("root").alias("node"), "root").distinct()).distinct().withColumnRenamed("node", "name").join(distinct, "name").checkpoint()
    ids = members.groupBy("root").agg(F.min("vec_id").alias("least_id"))
    linked = members.select("name", "root").join(ids, "root").join(_count_links(members.select("name", "root", "copies", "v"), least, part), "name")
    per = distinct.select("name", "copies", "vec_id").join(linked, "name", "left")
    per = per.select("name", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("least_id", "vec_id").alias("component_id"))
    out = rows.select("vec_id", "name").join(per, "name", "left").withColumn("component_id", F.when(F.col("name").isNull(), F.col("vec_id")).otherwise(F.col("component_id")))
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
