"""Exact top-k search by inner product, one term at a time.

A vector is a sparse row of integer weights.  Candidates are cut into blocks;
each block holds, per term, the postings of the candidates with a weight there.
For a block of queries every term scatters its weighted postings into dense
score arrays, so all candidates are scored.  The k best of each block are
selected by partition and merged by query.

Vectors that are NULL or hold NULL or non-finite components take no part; a
query without candidates has no rows.  Ties go to the smaller id.  Repeated
rows take part as often as they occur, except that a query never meets its own
id.  An empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 8192
SCORED_AT_ONCE = 256
HITS = "query_id long, vec_id long, score long"


def _weights(column: pa.ChunkedArray) -> np.ndarray:
    """A row per vector; shorter vectors have no weight in later terms."""
    rows = column.combine_chunks()
    sizes = np.asarray(rows.value_lengths(), np.int64)
    matrix = np.zeros((len(rows), int(sizes.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = np.asarray(rows.flatten(), np.int64)
    return matrix


def _scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Scores of all candidates, accumulated term by term."""
    terms = min(queries.shape[1], candidates.shape[1])
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * terms
    kind = np.int32 if most < 2**31 else np.int64
    scores = np.zeros((len(queries), len(candidates)), kind)
    for term in range(terms):
        using = np.flatnonzero(queries[:, term])
        posted = np.flatnonzero(candidates[:, term])
        own = queries[using, term].astype(kind)
        if 2 * len(posted) > len(candidates):
            weights = candidates[:, term].astype(kind)
            for row, weight in zip(using.tolist(), own):
                scores[row] += weight * weights
        elif len(posted):
            weights = candidates[posted, term].astype(kind)
            for row, weight in zip(using.tolist(), own):
                scores[row, posted] += weight * weights
    return scores


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores; of equal ones, the first."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])


def _search_block(k: int):
    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("vec_id")
        ids, query_ids = candidates.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
        found = [(np.zeros(0, np.int64),) * 3]
        if len(ids) and len(query_ids):
            weights, asked = _weights(candidates.column("weights")), _weights(queries.column("weights"))
            for start in range(0, len(asked), SCORED_AT_ONCE):
                scores = _scores(asked[start : start + SCORED_AT_ONCE], weights)
                for query, row in zip(query_ids[start:], scores):
                    own = np.arange(*np.searchsorted(ids, [query, query + 1]))
                    best = _best(row, k + len(own))
                    best = best[~np.isin(best, own)]
                    best = best[np.lexsort((best, -row[best].astype(np.int64)))][:k]
                    found.append((np.full(len(best), query), ids[best], row[best].astype(np.int64)))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    return search


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k best rows of ``vectors`` for
    each of ``queries``.  Both hold ``vec_id`` and integer ``weights``."""
    asked, offered = (-(-t.count() // size) or 1 for t, size in ((queries, QUERY_BLOCK), (vectors, CANDIDATE_BLOCK)))

    def blocks(table: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        return table.select("vec_id", "weights", F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias(own), every)

    left = blocks(queries, "q", asked, "c", offered).groupBy("q", "c")
    right = blocks(vectors, "c", offered, "q", asked).groupBy("q", "c")
    hits = left.cogroup(right).applyInArrow(_search_block(k), HITS)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        hits.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def integer_weights(vectors: DataFrame, scale: int = 64, column: str = "embedding") -> DataFrame:
    """``vec_id, weights``: components times ``scale``, rounded down, of the
    vectors whose components are all finite."""
    wide = F.transform(column, lambda x: x.cast("double"))
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(column).isNotNull() & F.col("vec_id").isNotNull() & finite)
    return usable.select("vec_id", F.transform(wide, lambda x: F.floor(x * scale)).alias("weights"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = integer_weights(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return top_matches(vectors, vectors.where("vec_id % 20 = 0"))
