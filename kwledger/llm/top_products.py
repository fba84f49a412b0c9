"""Exact top-k inner products by aggregating sorted lists, without random access.

Each component of the vectors is a list sorted by value. Lists are read from the
end that adds most to a query's score, all to the same depth. What has been read gives every
vector a lower and an upper bound: an unread component lies between the list's
far end and the value read last. A query stops reading once few vectors have an
upper bound that reaches its k-th best lower bound; these get their exact scores.

Vectors are packed into blocks with their lists. The stated queries, packed the
same way, meet every block, so bounds are matrix products over two blocks.

Vectors that are null or hold null or non-finite components take no part, nor do
rows without an id. Of rows that repeat an id, the greatest vector counts. Vectors of
another length than a query's are not compared with it. Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kwledger.session import ship_package, work_dir

BLOCK_ROWS = 4096
QUERY_ROWS = 1024
DEPTHS = (0.8, 0.9, 0.95)
FEW = 0.02  # share of a block that is cheaper to score than to read on for


def _product(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products, in the fastest type that holds every sum."""
    reach = lambda m: int(np.abs(m.astype(float)).max(initial=0)) + 1
    bound = reach(queries) * reach(vectors) * max(queries.shape[1], 1)
    kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else object
    return queries.astype(kind) @ vectors.astype(kind).T


def _survivors(queries: np.ndarray, vectors: np.ndarray, order: np.ndarray, k: int) -> np.ndarray:
    """Mask, queries x vectors, of those that may be among a query's k best."""
    n, width = vectors.shape
    alive = np.ones((len(queries), n), bool)
    if n <= k or not width:
        return alive
    rising, falling = np.minimum(queries, 0), np.maximum(queries, 0)
    columns = np.arange(width)
    least, most = vectors[order[0], columns], vectors[order[-1], columns]
    # What is known of each component when its list is read downwards (d) and upwards (u).
    d_low, u_high = np.tile(least, (n, 1)), np.tile(most, (n, 1))
    d_high, u_low = u_high.copy(), d_low.copy()
    d_read, u_read = np.zeros((n, width), bool), np.zeros((n, width), bool)
    done = 0
    open_ = np.arange(len(queries))
    for depth in DEPTHS:
        upto = int(n * depth)
        for part, low, high, read, edge in (
            (order[n - upto : n - done], d_low, d_high, d_read, order[n - upto]),
            (order[done:upto], u_low, u_high, u_read, order[upto - 1]),
        ):
            values = vectors[part, columns]
            low[part, columns], high[part, columns], read[part, columns] = values, values, True
        d_high = np.where(d_read, d_high, vectors[order[n - upto], columns])
        u_low = np.where(u_read, u_low, vectors[order[upto - 1], columns])
        done = upto
        up, down = falling[open_], rising[open_]
        lower = _product(up, d_low) + _product(down, u_high)
        upper = _product(up, d_high) + _product(down, u_low)
        # One more than k, as a query's own row doesn't count.
        reach = -np.partition(-lower, k, axis=1)[:, k]
        alive[open_] = upper >= reach[:, None]
        open_ = open_[alive[open_].sum(1) > FEW * n]
        if not len(open_):
            break
    return alive


def _best_of_pairs(parts: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    for part in parts:
        for row in part[part["width"] == part["q_width"]].itertuples(index=False):
            ids, q_ids = np.frombuffer(row.ids, np.int64), np.frombuffer(row.q_ids, np.int64)
            vectors = np.frombuffer(row.codes, np.int64).reshape(len(ids), -1)
            queries = np.frombuffer(row.q_codes, np.int64).reshape(len(q_ids), -1)
            alive = _survivors(queries, vectors, np.frombuffer(row.lists, np.int16).reshape(vectors.shape), k)
            alive &= ids != q_ids[:, None]
            found = []
            for q in range(len(q_ids)):
                at = np.flatnonzero(alive[q])
                scores = _product(queries[q : q + 1], vectors[at])[0]
                best = np.lexsort((ids[at], -scores))[:k]
                found.append((np.full(len(best), q_ids[q]), ids[at[best]], scores[best].astype(np.int64)))
            yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))


def _pack(rows: int, with_lists: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def pack(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for width, same in part.groupby(part["codes"].map(len)):
                for at in range(0, len(same), rows):
                    block = same.iloc[at : at + rows]
                    codes = np.array(block["codes"].tolist(), np.int64).reshape(len(block), -1)
                    packed = {"width": width, "ids": block["vec_id"].to_numpy(np.int64).tobytes(), "codes": codes.tobytes()}
                    if with_lists:
                        packed["lists"] = np.argsort(codes, axis=0, kind="stable").astype(np.int16).tobytes()
                    yield pd.DataFrame([packed])

    return pack


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """query_id, rank, vec_id and score of each query's k highest integer inner products.

    `vectors` has vec_id and embedding; components become floor(scale * x).
    """
    spark = vectors.sparkSession
    ship_package(spark)
    work_dir(spark)
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    coded = (
        vectors.select("vec_id", "embedding")
        .where(F.col("vec_id").isNotNull() & usable)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
        .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("codes"))
        .checkpoint()
    )
    # Every part of the one side meets every part of the other, so neither has more parts than full blocks.
    dealt = lambda rows, size: rows.coalesce(rows.count() // size + 1)
    blocks = dealt(coded, BLOCK_ROWS).mapInPandas(_pack(BLOCK_ROWS, True), "width int, ids binary, codes binary, lists binary").checkpoint()
    asked = dealt(coded.where(is_query), QUERY_ROWS).mapInPandas(_pack(QUERY_ROWS, False), "width int, ids binary, codes binary")
    queries = asked.toDF("q_width", "q_ids", "q_codes").checkpoint()
    # Blocks of the stated queries meet all blocks of vectors. Lengths are compared later: as a join key,
    # the one common length would bring all blocks to one task.
    best = blocks.crossJoin(queries).mapInPandas(lambda parts: _best_of_pairs(parts, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
