"""Approximate nearest neighbours by learned partitions.

A bounded sample of the vectors gives a neighbour graph. It is cut into
partitions of equal size that keep neighbours together, and a small classifier
learns from a vector alone where its neighbours lie. The classifier puts every
row of the table into one partition and sends each query to the most probable
ones, as many as the sample needs to find nearly all true neighbours. There
the query meets every row, and the nearest are kept.

Nearness is the inner product in double precision; ties go to the smaller id.
Rows whose id is null, or whose vector is null, all zero, of a length other
than the most common one, or holds a null or non-finite component, take no
part. Of rows that repeat an id, the one with the smallest vector counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from llm.corpus import read_table, stored

#: The graph and the classifier are fitted on about so many vectors at most, chosen by a hash of their ids.
SAMPLE_ROWS = 6_000
#: Partitions at most, and the sampled vectors that each needs at least.
MOST_PARTS, LEAST_MEMBERS = 32, 100
#: The share of true neighbours that the visited partitions hold in the sample.
COVERAGE = 0.94
GRAPH_NEIGHBOURS = 20
#: About so many rows and so many queries of a partition meet in one task; more are split by a hash of the id.
BLOCK_ROWS = 50_000
MATRIX_CELLS = 4_000_000


def nearest(queries: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the k rows with the largest inner product for each query, its own row left out."""
    out = []
    for start in range(0, len(queries), 500):
        scores = queries[start : start + 500] @ rows.T
        scores[np.arange(len(scores)), np.arange(start, start + len(scores))] = -np.inf
        out.append(np.argpartition(-scores, k - 1, axis=1)[:, :k])
    return np.concatenate(out)


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int) -> np.ndarray:
    """A partition for each node: equal sizes, few edges cut.

    Halving along the direction of largest spread gives a balanced start; then
    nodes move to the partition where most of their neighbours are, while it has room.
    """
    label = np.zeros(len(x), int)
    for part in range(1, parts):
        largest = np.bincount(label).argmax()
        own = np.flatnonzero(label == largest)
        centred = x[own] - x[own].mean(0)
        direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        label[own[np.argsort(centred @ direction, kind="stable")[len(own) // 2 :]]] = part
    room = int(1.15 * len(x) / parts) + 1
    back = np.argsort(graph.ravel(), kind="stable")  # neighbours in either direction count
    for _ in range(20):
        votes = np.zeros((len(x), parts))
        np.add.at(votes, (np.repeat(np.arange(len(x)), graph.shape[1]), label[graph.ravel()]), 1)
        np.add.at(votes, (graph.ravel()[back], label[back // graph.shape[1]]), 1)
        gain = votes.max(1) - votes[np.arange(len(x)), label]
        sizes = np.bincount(label, minlength=parts)
        for i in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            to = votes[i].argmax()
            if sizes[to] < room:
                sizes[label[i]] -= 1
                sizes[to] += 1
                label[i] = to
    return label


def fit_router(x: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Weights of a softmax regression from vectors to the shares of their neighbours per partition."""
    x1 = np.hstack([x, np.ones((len(x), 1))])
    w, mean, square = (np.zeros((x1.shape[1], target.shape[1])) for _ in range(3))
    for step in range(1, 401):
        p = np.exp(x1 @ w - (x1 @ w).max(1, keepdims=True))
        slope = x1.T @ (p / p.sum(1, keepdims=True) - target) / len(x) + 1e-5 * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w -= 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return w


@dataclass(frozen=True)
class Router:
    """Where vectors belong, and how many partitions a query has to visit."""

    scale: float
    weights: np.ndarray
    visits: int

    def ranked(self, x: np.ndarray) -> np.ndarray:
        """Partitions by falling probability."""
        return np.argsort(-(np.hstack([x / self.scale, np.ones((len(x), 1))]) @ self.weights), axis=1, kind="stable")


def fit_partitions(x: np.ndarray) -> Router:
    """Learn partitions and routing from sampled vectors."""
    parts = max(1, min(MOST_PARTS, len(x) // LEAST_MEMBERS))
    scale = float(np.sqrt((x**2).mean())) if x.size else 1.0
    if parts == 1:
        return Router(scale, np.zeros((x.shape[1] + 1, 1)), 1)
    graph = nearest(x, x, GRAPH_NEIGHBOURS)
    label = balanced_parts(x, graph, parts)
    target = np.zeros((len(x), parts))
    np.add.at(target, (np.repeat(np.arange(len(x)), GRAPH_NEIGHBOURS), label[graph.ravel()]), 1 / GRAPH_NEIGHBOURS)
    router = Router(scale, fit_router(x / scale, 0.5 * target + 0.5 * np.eye(parts)[label]), parts)
    ranked = router.ranked(x)
    place = np.argsort(ranked, axis=1)  # at which visit a partition comes
    found = place[np.arange(len(x))[:, None], ranked[:, 0][graph]]
    covered = np.cumsum(np.bincount(found.ravel(), minlength=parts)) / found.size
    return Router(scale, router.weights, int(np.searchsorted(covered, COVERAGE) + 1))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 1))


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector) of the rows that take part, each id once."""
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    rows = table.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")).where(F.col("id").isNotNull() & finite & F.exists("vector", lambda v: v != 0))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return rows.where(F.size("vector") == (lengths[0]["n"] if lengths else 0)).groupBy("id").agg(F.min("vector").alias("vector"))


def deal_blocks(members: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Rows and queries of (id, vector, part, visits), so that each query meets every row of the parts it visits once.

    They meet where part, block and query_block agree, about ``size`` rows and ``size`` queries at a time.
    """
    queries = members.where(F.col("visits").isNotNull()).select("id", "vector", F.explode("visits").alias("part"))

    def block_count(rows: DataFrame) -> Column:
        counts = {r["part"]: -(-r["count"] // size) for r in rows.groupBy("part").count().collect()}  # a row per partition
        return F.create_map(*[F.lit(x) for part in counts.items() for x in part])[F.col("part")].cast("int") if counts else F.lit(None).cast("int")

    blocks, query_blocks = block_count(members), block_count(queries)
    own = lambda seed, count: F.pmod(F.xxhash64(F.lit(seed), "id"), count).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), count - 1))  # no row where the other side has none
    left = members.select("id", "vector", "part", own(1, blocks).alias("block"), every(query_blocks).alias("query_block"))
    right = queries.select("id", "vector", "part", own(2, query_blocks).alias("query_block"), every(blocks).alias("block"))
    return left, right


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The k nearest rows found for each row of (id, vector) that ``is_query`` marks: query_id, rank, id, score."""
    spark = vectors.sparkSession
    rows = stored(vectors, "vectors")
    total = rows.count()
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 20))
    sample = rows.where(place < min(1.0, SAMPLE_ROWS / max(total, 1)) * (1 << 20)).toArrow().sort_by("id")
    router = spark.sparkContext.broadcast(fit_partitions(to_matrix(sample["vector"])))

    def route(batch: pa.Array) -> pa.Array:
        return pa.array(router.value.ranked(to_matrix(batch))[:, : router.value.visits].tolist(), pa.list_(pa.int32()))

    routed = rows.withColumn("parts", F.arrow_udf(route, "array<int>")("vector"))
    members = stored(routed.select("id", "vector", F.col("parts")[0].alias("part"), F.when(is_query, F.col("parts")).alias("visits")), "partitions")
    left, right = deal_blocks(members, BLOCK_ROWS)

    def search(base: pa.Table, asked: pa.Table) -> pa.Table:
        ids, x, query_ids, q = base["id"].to_numpy(), to_matrix(base["vector"]), asked["id"].to_numpy(), to_matrix(asked["vector"])
        query, found, score = [np.zeros(0, int)], [np.zeros(0, int)], [np.zeros(0)]
        step = max(1, MATRIX_CELLS // max(1, len(x)))
        for start in range(0, len(q) if len(x) else 0, step):
            scores = q[start : start + step] @ x.T
            scores[query_ids[start : start + step, None] == ids] = -np.inf
            bar = np.partition(scores, -min(k, len(x)), axis=1)[:, -min(k, len(x))]
            for i, least in enumerate(bar):
                # rounding differs between the cells of a product: near ties are measured again, alike for equal vectors
                near = np.flatnonzero((scores[i] >= least - 1e-9 * (1 + abs(least))) & (scores[i] > -np.inf))
                exact = (x[near] * q[start + i]).sum(1)
                best = np.lexsort((ids[near], -exact))[:k]
                query.append(np.full(len(best), query_ids[start + i]))
                found.append(ids[near][best])
                score.append(exact[best])
        return pa.table({"query_id": np.concatenate(query), "id": np.concatenate(found), "score": np.concatenate(score)})

    meeting = ("part", "block", "query_block")
    hits = left.groupBy(*meeting).cogroup(right.groupBy(*meeting)).applyInArrow(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows for every twentieth row of the embeddings."""
    vectors = usable_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return nearest_neighbours(vectors, F.col("id") % 20 == 0).withColumnRenamed("id", "vec_id")
