"""Approximate nearest neighbours: a graph of near vectors, built by NN-descent, and greedy search in it.

NN-descent rests on one observation: neighbours of neighbours are likely neighbours. Starting from rough links,
each round joins every vector's links, in both directions, with their vectors, compares them with each other, and
keeps each one's nearest. A search starts at the query's own links and follows the links of the nearest
vectors found so far until none of these is left to follow.

Equal vectors share a node, so that groups of copies do not crowd out other neighbours.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationwise.llm.common import written

LINKS = 24  # kept for each node
BACK_LINKS = 24  # links from others that a round looks at for each node, drawn by hash
TABLES = 6  # groupings that the first links come from; the last one is random
GROUP = 1_000  # vectors that a grouping compares with each other
FOUND = 12  # nearest vectors that one comparison reports for each node
PART = 250  # nodes whose links are joined together
QUERY_PART = 200
FOLLOWED = 64  # vectors whose links a search follows in one round
LINK = "array<struct<distance float, node long>>"


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    cells = table[column].combine_chunks()
    return cells.flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(len(cells), -1)


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of rows, the same whichever comes first."""
    d = np.square(a - b).sum(axis=-1)
    return np.where(np.isnan(d), np.inf, d)


def _nearest(owners: np.ndarray, others: np.ndarray, distances: np.ndarray, most: int) -> pa.Table:
    """For each owner the ``most`` nearest others, as a list of links."""
    order = np.lexsort((others, distances, owners))
    owners, others, distances = owners[order], others[order], distances[order]
    new = np.ones(len(owners), bool)
    new[1:] = (owners[1:] != owners[:-1]) | (others[1:] != others[:-1])
    owners, others, distances = owners[new], others[new], distances[new]
    starts = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]]) if len(owners) else np.zeros(0, int)
    place = np.arange(len(owners)) - np.repeat(starts, np.diff(np.r_[starts, len(owners)]))
    kept = place < most
    owners, others, distances = owners[kept], others[kept], distances[kept]
    starts = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]]) if len(owners) else np.zeros(0, int)
    links = pa.StructArray.from_arrays([pa.array(distances, pa.float32()), pa.array(others, pa.int64())], ["distance", "node"])
    lists = pa.ListArray.from_arrays(pa.array(np.r_[starts, len(owners)].astype(np.int32)), links)
    return pa.table({"node": pa.array(owners[starts], pa.int64()), "links": lists})


def _merged(links: DataFrame, most: int) -> DataFrame:
    """One row per node with its nearest links out of all its rows."""
    every = F.array_sort(F.array_distinct(F.flatten(F.collect_list("links"))))
    return links.groupBy("node").agg(F.slice(every, 1, most).alias("links"))


def distinct_vectors(vectors: DataFrame, column: str, id_column: str, copies: int) -> DataFrame:
    """One node per distinct usable vector: its smallest id, the vector, and the ``copies`` smallest ids that have it."""
    usable = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(usable & F.exists(column, lambda c: c != 0) & F.col(id_column).isNotNull())
    rows = rows.select(F.col(id_column).alias("id"), F.col(column).alias("vector"))
    first = rows.withColumn("place", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("place") <= copies)
    nodes = first.groupBy("vector").agg(F.min("id").alias("node"), F.sort_array(F.collect_set("id")).alias("ids"))
    return nodes.select("node", "vector", "ids")


def _first_links(points: DataFrame, nodes: int) -> DataFrame:
    """Links within groups of vectors that lie on the same sides of random planes, and within random groups."""
    bits = max(0, math.ceil(math.log2(nodes / GROUP)))
    sample = points.orderBy(F.xxhash64("node")).limit(2_000).select("vector").toArrow()
    vectors = _matrix(sample, "vector")
    planes = np.random.default_rng(0).standard_normal((vectors.shape[1], (TABLES - 1) * bits)).astype(np.float32)
    middles = np.median(vectors @ planes, axis=0)

    def sides(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            above = (_matrix(table, "vector") @ planes > middles).reshape(len(batch), TABLES - 1, bits)
            codes = (above * (1 << np.arange(bits))).sum(axis=2).astype(np.int64)
            for t in range(TABLES - 1):
                side = pa.array(codes[:, t])
                yield pa.record_batch([pa.array(np.full(len(batch), t, np.int32)), side, *batch.columns], ["grouping", "side", *batch.schema.names])

    sided = points.select("node", "vector").mapInArrow(sides, "grouping int, side long, node long, vector array<float>")
    spread = F.pmod(F.xxhash64("node"), F.lit(1 << bits))
    sided = sided.unionByName(points.select(F.lit(TABLES - 1).alias("grouping"), spread.alias("side"), "node", "vector"))
    # Groups that came out too large are dealt into several.
    sizes = sided.groupBy("grouping", "side").agg(F.ceil(F.count("*") / (2 * GROUP)).alias("pieces"))
    pieces = sided.join(sizes, ["grouping", "side"]).withColumn("piece", F.pmod(F.xxhash64("node", F.lit(1)), F.col("pieces")))

    def compare(group: pa.Table) -> pa.Table:
        ids, x = group["node"].to_numpy(), _matrix(group, "vector")
        most = min(FOUND, len(ids) - 1)
        if most < 1:
            return _nearest(ids[:0], ids[:0], np.zeros(0), 1)
        squares = np.square(x).sum(axis=1)
        near = squares[:, None] + squares - 2 * x @ x.T
        np.fill_diagonal(near, np.inf)
        at = np.argpartition(near, most - 1, axis=1)[:, :most].ravel()
        of = np.repeat(np.arange(len(ids)), most)
        return _nearest(ids[of], ids[at], _apart(x[of], x[at]), most)

    found = pieces.select("grouping", "side", "piece", "node", "vector").groupBy("grouping", "side", "piece")
    return _merged(found.applyInArrow(compare, f"node long, links {LINK}"), LINKS)


def _with_vectors(lists: DataFrame, points: DataFrame, members: str) -> DataFrame:
    """For each part, the points that its lists name, each once."""
    wanted = lists.select(F.col("part").alias("for_part"), F.explode(members).alias("node")).distinct()
    needed = wanted.join(points, "node")
    return needed.select(*(F.col(c).alias(f"{c}_") for c in needed.columns)).toDF(*needed.columns)


def _part(key: str, rows: int, size: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(math.ceil(rows / size)))


def _joined_links(graph: DataFrame, points: DataFrame, nodes: int) -> DataFrame:
    """One round: each node's links in both directions, compared with each other."""
    pairs = graph.select("node", F.explode("links.node").alias("other"))
    drawn = F.row_number().over(Window.partitionBy("other").orderBy(F.xxhash64("node", "other")))
    back = pairs.withColumn("place", drawn).where(F.col("place") <= BACK_LINKS).select(F.col("other").alias("node"), F.col("node").alias("other"))
    lists = pairs.unionByName(back).groupBy("node").agg(F.collect_set("other").alias("members"))
    lists = lists.select(_part("node", nodes, PART).alias("part"), "members")
    farthest = graph.select("node", F.when(F.size("links") == LINKS, F.element_at("links.distance", -1)).alias("farthest"))
    needed = _with_vectors(lists, points.join(farthest, "node").select("node", "vector", "farthest"), "members")

    def compare(lists: pa.Table, needed: pa.Table) -> pa.Table:
        ids, x = needed["node"].to_numpy(), _matrix(needed, "vector")
        order = np.argsort(ids)
        ids, x = ids[order], x[order]
        limit = needed["farthest"].fill_null(np.inf).to_numpy()[order]
        squares = np.square(x).sum(axis=1)
        members = lists["members"].combine_chunks()
        at, ends = np.searchsorted(ids, members.flatten().to_numpy()), np.cumsum(members.value_lengths().to_numpy())
        width = LINKS + BACK_LINKS
        slots = np.full((len(members), width), -1)
        sizes = members.value_lengths().to_numpy()
        slots[np.repeat(np.arange(len(members)), sizes), np.arange(len(at)) - np.repeat(ends - sizes, sizes)] = at
        owners, others = [], []
        for some in np.array_split(slots, max(1, len(slots) // 256)):
            v = x[some]
            near = squares[some][:, :, None] + squares[some][:, None, :] - 2 * v @ v.transpose(0, 2, 1)
            there = some >= 0
            near[~(there[:, :, None] & there[:, None, :]) | np.eye(width, dtype=bool)] = np.inf
            best = np.argpartition(near, 3, axis=2)[:, :, :4]
            good = np.take_along_axis(near, best, 2) < limit[some][:, :, None]
            row, member, place = np.nonzero(good)
            owners.append(some[row, member])
            others.append(some[row, best[row, member, place]])
        of, to = np.concatenate(owners), np.concatenate(others)
        pair = np.unique(of.astype(np.int64) * len(ids) + to)
        of, to = pair // len(ids), pair % len(ids)
        return _nearest(ids[of], ids[to], _apart(x[of], x[to]), FOUND)

    found = lists.groupBy("part").cogroup(needed.groupBy("for_part")).applyInArrow(compare, f"node long, links {LINK}")
    return _merged(graph.unionByName(found), LINKS)


def build_graph(points: DataFrame, rounds: int = 3) -> DataFrame:
    """Links each of ``points`` (``node``, ``vector``) to near ones: a row per node with ``links``, nearest first."""
    nodes = points.count()
    if not nodes:
        return points.select("node", F.lit(None).cast(LINK).alias("links"))
    graph = written(_first_links(points, nodes))
    for _ in range(rounds if nodes > GROUP else 0):  # a single group has been compared whole
        graph = written(_joined_links(graph, points, nodes))
    return graph


def _search(graph: DataFrame, points: DataFrame, starts: DataFrame, width: int) -> DataFrame:
    """For each node of ``starts`` the ``width`` nearest nodes that a greedy search finds, itself among them."""
    queries = starts.count()
    own = F.array(F.struct(F.lit(0.0).cast("float").alias("distance"), "node"))
    beams = starts.join(points, "node").join(graph, "node").select(
        _part("node", max(1, queries), QUERY_PART).alias("part"), "node", "vector",
        F.concat(own, "links").alias("found"), F.array("node").alias("followed"),
    )
    done: DataFrame | None = None
    schema = f"part long, node long, vector array<float>, found {LINK}, followed array<long>"

    def extend(beams: pa.Table, needed: pa.Table) -> pa.Table:
        ids, x = needed["node"].to_numpy(), _matrix(needed, "vector") if len(needed) else np.zeros((0, 1), np.float32)
        order = np.argsort(ids)
        ids, x = ids[order], x[order]
        found = []
        for vector, old, new in zip(_matrix(beams, "vector"), beams["found"].to_pylist(), beams["wanted"]):
            near = {link["node"]: link["distance"] for link in old}
            at = np.searchsorted(ids, new.values.to_numpy())
            near.update(zip(ids[at].tolist(), _apart(x[at], vector).tolist()))
            best = sorted((distance, node) for node, distance in near.items())[:width]
            found.append([{"distance": distance, "node": node} for distance, node in best])
        out = beams.drop_columns(["wanted", "found"]).append_column("found", pa.array(found, pa.list_(pa.struct([("distance", pa.float32()), ("node", pa.int64())]))))
        return out.select(["part", "node", "vector", "found", "followed"])

    while True:
        left = F.array_except("found.node", "followed")
        beams = written(beams.withColumn("next", F.slice(left, 1, FOLLOWED)))
        ended = beams.where(F.size("next") == 0).select("node", "found")
        done = ended if done is None else done.unionByName(ended)
        beams = beams.where(F.size("next") > 0)
        if beams.isEmpty():
            return done
        beams = beams.withColumn("followed", F.array_intersect(F.concat("followed", "next"), F.concat("found.node", "next")))
        linked = beams.select(F.col("node").alias("query"), F.explode("next").alias("node")).join(graph, "node")
        wanted = linked.select("query", F.explode("links.node").alias("other")).groupBy("query").agg(F.collect_set("other").alias("wanted"))
        beams = beams.join(wanted.withColumnRenamed("query", "node"), "node").withColumn("wanted", F.array_except("wanted", "found.node"))
        beams = beams.select("part", "node", "vector", "found", "followed", "wanted")
        needed = _with_vectors(beams, points, "wanted")
        beams = beams.groupBy("part").cogroup(needed.groupBy("for_part")).applyInArrow(extend, schema)


def nearest_neighbours(
    vectors: DataFrame, queries: Column, k: int = 10, width: int = 256, column: str = "embedding", id_column: str = "vec_id"
) -> DataFrame:
    """The ``k`` nearest rows (by Euclidean distance) to each row for which ``queries`` holds, itself left out.

    Returns ``query_id``, ``rank`` from 1, the id, and ``score``, the distance in double precision; rows at equal
    distance come by id. A greater ``width`` finds more of the true neighbours and costs more. Vectors must have one length.
    Rows without an id, and vectors that are null, zero or hold null or non-finite numbers, take no part. Links
    are found in single precision. Runs on the same rows can differ where vectors are equally far.
    """
    nodes = written(distinct_vectors(vectors, column, id_column, k + 1))
    points = nodes.select("node", F.col("vector").cast("array<float>").alias("vector"))
    asked = vectors.where(queries).select(F.col(id_column).alias("query_id"), F.col(column).alias("vector"))
    asked = written(asked.join(nodes, "vector").select("query_id", "node"))
    found = _search(build_graph(points), points, asked.select("node").distinct(), max(width, k + 1))

    # The nearest nodes are measured again, in double precision, before ties are settled.
    near = found.select(F.col("node").alias("query"), F.explode(F.slice("found.node", 1, 2 * k + 1)).alias("node"))
    whole = nodes.select(F.col("node").alias("query"), F.col("vector").alias("from"))
    near = near.join(nodes, "node").join(whole, "query")
    square = F.zip_with("from", "vector", lambda a, b: (a.cast("double") - b.cast("double")) * (a.cast("double") - b.cast("double")))
    score = F.sqrt(F.aggregate(square, F.lit(0.0), lambda total, s: total + s))
    near = near.select("query", score.alias("score"), F.explode("ids").alias("id"))
    answers = near.groupBy("query").agg(F.slice(F.array_sort(F.collect_list(F.struct("score", "id"))), 1, k + 1).alias("answers"))
    answers = asked.join(answers.withColumnRenamed("query", "node"), "node")
    others = F.slice(F.filter("answers", lambda a: a["id"] != F.col("query_id")), 1, k)
    return answers.select("query_id", F.posexplode(others).alias("at", "row")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("row.id").alias(id_column), "row.score"
    )
