"""Exact top-k search by inner product: a Voronoi join that sends data only where it can matter."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from gridledger.llm.mixing import written

MATCH = "query_id long, query_hash long, vec_id long, score long"


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def top_inner_products(
    data: DataFrame, queries: DataFrame, k: int = 10, pivots: int = 64, rows_per_part: int = 20_000, seed: int = 7
) -> DataFrame:
    """For each query the ``k`` rows of ``data`` with the highest inner products, ties to the smaller id.

    Both tables have the columns vec_id and vector, an array of whole numbers (long) without nulls. Vectors of another
    width than most (of the widest, if several are as frequent) take no part. A row is not a match for a query of
    its own id. Every vector joins the cell of its nearest pivot; a row lies
    at distance r from pivot p, so its product with a query q is at most q.p + |q| r and at least q.p - |q| r. The
    smallest distances in each cell give a floor under a query's k-th score, and the query goes only to cells (and
    there to rings of distance) whose ceiling reaches the floor. Large rings are dealt to several tasks. Each
    finds its own k best, and the best of those are the answer.

    Fewer than ``k`` rows give fewer matches. Rows that repeat are matches of their own; equal queries are answered
    once, queries of one id with different vectors each. Empty tables give no rows.
    """
    size = F.size("vector")
    widths = data.groupBy(size.alias("width")).count().orderBy(F.col("count").desc(), F.col("width").desc()).first()
    if widths is None:
        return data.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    data, queries = data.where(size == widths["width"]), queries.where(size == widths["width"])
    sample = data.orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id").limit(pivots).select("vector").toPandas()["vector"]
    centres = np.unique(np.stack(sample.to_list()), axis=0).astype(float)
    width = centres.shape[1]

    def placed(batches):
        for batch in batches:
            vectors = _matrix(batch.column(1), width).astype(float)
            gap = (centres**2).sum(1) - 2 * vectors @ centres.T
            cell = gap.argmin(1)
            distance = np.sqrt(((vectors - centres[cell]) ** 2).sum(1))
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column(0), "vector": batch.column(1), "cell": pa.array(cell, pa.int32()), "distance": pa.array(distance)})

    rows = written(data.select("vec_id", "vector").mapInArrow(placed, "vec_id long, vector array<long>, cell int, distance double"))
    # rings of a cell: bounded row counts, by distance; summary rows are few (cells times rings)
    counts = rows.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("far"))
    rings = F.least(F.lit(64), F.ceil(F.col("n") / 256))
    rows = rows.join(counts, "cell").withColumn("ring", F.when(F.col("far") > 0, F.least(rings - 1, F.floor(F.col("distance") / F.col("far") * rings))).otherwise(0).cast("int"))
    rows = rows.select("vec_id", "vector", "cell", "ring", "distance")
    summary = rows.groupBy("cell", "ring").agg(F.count("*").alias("n"), F.max("distance").alias("far")).orderBy("cell", "ring").toPandas()
    cell, ring, count, far = (summary[c].to_numpy() for c in ("cell", "ring", "n", "far"))
    parts = -(-count // rows_per_part)

    def routed(batches):
        for batch in batches:
            vectors = _matrix(batch.column(1), width).astype(float)
            if not len(vectors):
                continue
            length = np.sqrt((vectors**2).sum(1))[:, None]
            middle = (vectors @ centres.T)[:, cell]
            slack = 1e-9 * (1 + np.abs(middle) + length * far)
            low, high = middle - length * far - slack, middle + length * far + slack
            order = np.argsort(-low, axis=1)
            # the query's own rows may be among the nearest
            wanted = k + batch.column(2).to_numpy()
            enough = (np.cumsum(count[order], axis=1) >= wanted[:, None]).argmax(1)
            floor = np.take_along_axis(low, order[np.arange(len(order)), enough][:, None], 1)
            floor[count.sum() < wanted] = -np.inf
            query, group = np.nonzero(high >= floor)
            copies = parts[group]
            query, group = np.repeat(query, copies), np.repeat(group, copies)
            part = np.arange(len(query)) - np.repeat(np.cumsum(copies) - copies, copies)
            yield pa.RecordBatch.from_pydict(
                {"query_id": batch.column(0).take(pa.array(query)), "query_hash": batch.column(3).take(pa.array(query)), "query": batch.column(1).take(pa.array(query)), "cell": pa.array(cell[group], pa.int32()), "ring": pa.array(ring[group], pa.int32()), "part": pa.array(part, pa.int32())}
            )

    own = data.join(queries.select("vec_id"), "vec_id", "left_semi").groupBy("vec_id").agg(F.count("*").alias("own"))
    asked = queries.select("vec_id", "vector").distinct().join(own, "vec_id", "left").select("vec_id", "vector", F.coalesce("own", F.lit(0)), F.xxhash64("vector"))
    asked = asked.mapInArrow(routed, "query_id long, query_hash long, query array<long>, cell int, ring int, part int")
    sizes = data.sparkSession.createDataFrame([(int(c), int(r), int(p)) for c, r, p in zip(cell, ring, parts, strict=True)], "cell int, ring int, parts int")
    dealt = rows.join(sizes, ["cell", "ring"]).withColumn("part", F.pmod(F.xxhash64("vec_id", "vector"), F.col("parts")).cast("int"))
    found = asked.groupBy("cell", "ring", "part").cogroup(dealt.select("cell", "ring", "part", "vec_id", "vector").groupBy("cell", "ring", "part"))
    found = found.applyInArrow(lambda q, d: _solved(q, d, k, width), MATCH)
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("low"), "vec_id"))), 1, k)
    out = found.groupBy("query_id", "query_hash").agg(best.alias("best")).select("query_id", F.posexplode("best"))
    return out.select("query_id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("col.vec_id").alias("vec_id"), (-F.col("col.low")).alias("score"))


def _solved(asked: pa.Table, data: pa.Table, k: int, width: int, at_once: int = 2_000_000) -> pa.Table:
    """The k best rows of one group for each query sent to it."""
    if not asked.num_rows or not data.num_rows:
        return pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "query_hash", "vec_id", "score")})
    ids, names = data["vec_id"].to_numpy(), asked["query_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    ids, rows, query = ids[order], _matrix(data["vector"], width)[order], _matrix(asked["query"], width)
    exact = float(np.abs(rows).max()) * float(np.abs(query).max()) * width < 2**53
    if exact:
        rows, query = rows.astype(float), query.astype(float)
    hashes = asked["query_hash"].to_numpy()
    out, step = [], max(1, at_once // len(ids))
    for a in range(0, len(names), step):
        scores = (query[a : a + step] @ rows.T).astype(np.int64)
        own = names[a : a + step, None] == ids
        scores[own] = np.iinfo(np.int64).min + 1  # its negation is the largest, so it sorts last
        best = np.argsort(-scores, axis=1, kind="stable")[:, :k] if len(ids) <= 4 * k else _best(scores, k)
        hit = ~np.take_along_axis(own, best, 1)
        which = np.nonzero(hit)[0]
        out.append(pa.table({"query_id": names[a : a + step][which], "query_hash": hashes[a : a + step][which], "vec_id": ids[best[hit]], "score": np.take_along_axis(scores, best, 1)[hit]}))
    return pa.concat_tables(out)


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k highest scores of each row; among equal scores the first columns."""
    bound = np.partition(scores, -k, axis=1)[:, -k, None]
    above, equal = scores > bound, scores == bound
    take = above | (equal & (np.cumsum(equal, axis=1) <= k - above.sum(1)[:, None]))
    return np.nonzero(take)[1].reshape(len(scores), k)


def whole_vectors(table: DataFrame, vec_id: str, vector: str, scale: int = 1024) -> DataFrame:
    """Columns vec_id and vector, with every component x as floor(scale * x); rows with a null or non-finite part go."""
    values = F.transform(F.col(vector), lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(vec_id).cast("long").alias("vec_id"), values.alias("v")).where(F.col("v").isNotNull() & F.coalesce(finite, F.lit(False)))
    rows = rows if isinstance(table.schema[vec_id].dataType, IntegralType) else rows.where("vec_id is not null")
    return rows.select("vec_id", F.transform("v", lambda x: F.floor(x * scale).cast("long")).alias("vector"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten rows of highest inner product for every hundredth embedding, over all rows."""
    rows = whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding").where("size(vector) > 0")
    return top_inner_products(rows, rows.where("vec_id % 100 = 0"))
