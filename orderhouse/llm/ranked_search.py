"""Find the documents that match a query's words best, exactly, with a blocked index.

Documents score by how often they use a query's terms, rare terms counting more and
long documents less (all in whole numbers, so every run ranks alike).  The index
holds, for each term, the documents with it.  Such a list is cut into blocks of similar
documents, and a block is summed up by the largest weight that any of its documents
has for each term.  No document of a block scores above the query's product with that
summary, so a block is skipped only if this bound is below the score that the query's
results have reached.  Documents without any of the terms still needed for that score
are never looked at.

Each task indexes its own documents, some millions of entries at a time, and keeps only
the best results of every query; these few are then merged.  Queries are taken in
batches of bounded size, for each of which the documents are read once.

NULL texts have no terms and are never found; neither are documents that share no term
with the query.  Rows that repeat a document are ranked one by one, rows that repeat a
query's id are one query with all their terms, and equal scores rank by ascending id,
NULL first.  Empty tables give an empty result.  Other columns are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.llm.wordarrays import SIGNS, chunks, span_hashes, words
from orderhouse.sources.store import checkpoint_root

TOP = 50
QUERIES, QUERY_CHARS = 1024, 1 << 20  # at most, in a batch of queries
ENTRIES = 3_000_000  # of an index in a task's memory
SUMMARY_CELLS = 12_000_000  # of the summaries kept at a time
BLOCK, CENTRES, SKETCH = 64, 64, 16
NO_ID = -(2**63)


def _term_counts(texts: pa.Array, terms: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of whole texts: the first row, each text's number of terms, and its
    known terms as ``row * len(terms) + index`` with their counts."""
    for chunk in chunks(texts):
        found = words(chunk, SIGNS)
        hashes = span_hashes(chunk.data, found.starts, found.ends)
        at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
        known = terms[at] == hashes
        rows = np.repeat(np.arange(len(found.rows) - 1), np.diff(found.rows))
        yield chunk.first, np.diff(found.rows), *np.unique(rows[known] * len(terms) + at[known], return_counts=True)


def count_terms(docs: DataFrame, terms: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n`` (all terms of the text), and ``terms`` and ``counts`` of those
    whose hashes are in the sorted array ``terms``."""

    def count(batches):
        for batch in batches:
            for first, n, keys, counts in _term_counts(batch.column(1), terms):
                ends = np.searchsorted(keys, np.arange(len(n) + 1) * len(terms)).astype(np.int32)
                lists = [
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32)))
                    for values in (keys % len(terms), counts)
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(n)), pa.array(n.astype(np.int64)), *lists],
                    names=["doc_id", "n", "terms", "counts"],
                )

    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        count, "doc_id long, n long, terms array<int>, counts array<int>"
    )


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, in a row."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class BlockedIndex:
    """Documents as rows of term weights, with each term's documents in blocks."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int):
        self.ids, self.sizes, self.terms, self.weights = ids, sizes, terms, weights
        self.starts = np.cumsum(sizes) - sizes
        order = np.argsort(terms, kind="stable")
        self.postings = np.repeat(np.arange(len(ids)), sizes)[order]
        self.lists = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.highest = np.zeros(n_terms, np.int64)
        np.maximum.at(self.highest, terms, weights)
        self.sketches = self._sketches(n_terms)
        self.blocks: dict[int, tuple[np.ndarray, ...]] = {}
        self.stored = 0

    def _sketches(self, n_terms: int) -> np.ndarray:
        """Short dense vectors whose products are near those of the documents."""
        signs = np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (SKETCH, n_terms))
        rows = np.repeat(np.arange(len(self.ids)), self.sizes)
        dense = [np.bincount(rows, sign[self.terms] * self.weights, len(self.ids)) for sign in signs]
        sketches = np.stack(dense, axis=1).astype(np.float32)
        return sketches / np.maximum(np.linalg.norm(sketches, axis=1, keepdims=True), 1e-9)

    def term_blocks(self, term: int) -> tuple[np.ndarray, ...]:
        """A term's documents, ordered by block; the blocks' first places; and their
        summaries, a row of largest weights each."""
        if term in self.blocks:
            self.blocks[term] = found = self.blocks.pop(term)  # now the latest used
            return found
        docs = self.postings[self.lists[term] : self.lists[term + 1]]
        firsts = np.zeros(1, np.int64)
        if len(docs) > BLOCK:
            centres = docs[:: -(-len(docs) // min(CENTRES, -(-len(docs) // BLOCK)))]
            nearest = np.argmax(self.sketches[docs] @ self.sketches[centres].T, axis=1)
            order = np.argsort(nearest, kind="stable")
            docs, nearest = docs[order], nearest[order]
            place = np.arange(len(docs)) - np.searchsorted(nearest, nearest)
            firsts = np.flatnonzero(place % BLOCK == 0)
        block = np.repeat(np.arange(len(firsts)), np.diff([*firsts, len(docs)]))
        entries = _ranges(self.starts[docs], self.sizes[docs])
        largest = np.zeros(len(firsts) * len(self.highest), np.int64)
        cells = np.repeat(block * len(self.highest), self.sizes[docs]) + self.terms[entries]
        np.maximum.at(largest, cells, self.weights[entries])
        self.stored += len(largest)
        while self.blocks and self.stored > SUMMARY_CELLS:
            self.stored -= self.blocks.pop(next(iter(self.blocks)))[2].size
        found = self.blocks[term] = docs, firsts, largest.reshape(len(firsts), -1)
        return found

    def search(self, terms: np.ndarray, top: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` highest scores and their ids, those in ``best`` included."""
        asked = np.zeros(len(self.highest), np.int64)
        asked[terms] = 1
        seen = np.zeros(len(self.ids), bool)
        terms = terms[np.argsort(-self.highest[terms], kind="stable")]
        within_reach = np.cumsum(self.highest[terms][::-1])[::-1]  # by documents with none of the terms before
        for term, reach in zip(terms.tolist(), within_reach.tolist()):
            least = best[0][-1] if len(best[0]) == top else 1
            if reach < least:
                break
            docs, firsts, largest = self.term_blocks(term)
            open_blocks = np.flatnonzero(largest[:, terms].sum(axis=1) >= least)
            sizes = np.diff([*firsts, len(docs)])
            docs = docs[_ranges(firsts[open_blocks], sizes[open_blocks])]
            docs = docs[~seen[docs]]
            if not len(docs):
                continue
            seen[docs] = True
            entries = _ranges(self.starts[docs], self.sizes[docs])
            firsts = np.cumsum(self.sizes[docs]) - self.sizes[docs]
            scores = np.add.reduceat(asked[self.terms[entries]] * self.weights[entries], firsts)
            good = scores >= least
            scores, ids = np.append(best[0], scores[good]), np.append(best[1], self.ids[docs[good]])
            order = np.lexsort((ids, -scores))[:top]
            best = scores[order], ids[order]
        return best


def _search_batch(docs: DataFrame, queries: dict[int | None, np.ndarray], top: int) -> DataFrame:
    """``query_id, doc_id, score``: every task's best documents for each query."""
    terms = np.unique(np.concatenate([np.zeros(1, np.uint64), *queries.values()]))
    asked = {query: np.searchsorted(terms, np.unique(found)) for query, found in queries.items() if len(found)}
    index = count_terms(docs, terms).where("n > 0").checkpoint()
    n_docs, n_all = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
    holding = np.zeros(len(terms), np.int64)
    for term, count in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[term] = count
    rarity = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()])

    def search(batches):
        best = {query: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for query in asked}
        for ids, n, sizes, found, counts in _parts(batches):
            length = np.repeat(50 + 50 * n * n_docs // n_all, sizes)
            weights = rarity[found] * (1_000_000_000 * counts // (1000 * counts + 20 * length))
            part = BlockedIndex(ids, sizes, found, weights, len(terms))
            for query, wanted in asked.items():
                best[query] = part.search(wanted, top, best[query])
        for query, (scores, ids) in best.items():
            missing = ids == NO_ID
            yield pa.RecordBatch.from_arrays(
                [pa.array([query] * len(ids), pa.int64()), pa.array(ids, mask=missing), pa.array(scores)],
                names=["query_id", "doc_id", "score"],
            )

    return index.where(F.size("terms") > 0).mapInArrow(search, "query_id long, doc_id long, score long")


def _parts(batches) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids, lengths, numbers of entries, terms and counts of some documents at a time."""
    held, entries = [], 0
    for batch in batches:
        lists = [batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3)]
        sizes = batch.column(2).value_lengths().to_numpy().astype(np.int64)
        ids = batch.column(0).fill_null(NO_ID).to_numpy()
        held.append((ids, batch.column(1).to_numpy(), sizes, *lists))
        entries += len(lists[0])
        if entries >= ENTRIES:
            yield tuple(map(np.concatenate, zip(*held)))
            held, entries = [], 0
    if entries:
        yield tuple(map(np.concatenate, zip(*held)))


def _query_batches(queries: DataFrame, key: str, text: str) -> Iterator[dict[int | None, np.ndarray]]:
    """Queries as hashes of their terms, some thousands at a time."""
    merged = queries.groupBy(F.col(key).cast("long").alias("id")).agg(F.concat_ws(" ", F.collect_set(text)).alias("text"))
    held, chars = {}, 0
    for row in merged.toLocalIterator():
        for chunk in chunks(pa.array([row.text])):
            found = words(chunk, SIGNS)
            held[row.id] = span_hashes(chunk.data, found.starts, found.ends)
        chars += len(row.text)
        if len(held) >= QUERIES or chars >= QUERY_CHARS:
            yield held
            held, chars = {}, 0
    if held:
        yield held


def search(
    docs: DataFrame, queries: DataFrame, top: int = TOP, query_key: str = "query_id", text: str = "text"
) -> DataFrame:
    """``query_id, rank, doc_id, score`` of each query's ``top`` best documents."""
    checkpoint_root(docs.sparkSession)
    found = [_search_batch(docs, batch, top) for batch in _query_batches(queries, query_key, text)]
    if not found:
        return docs.sparkSession.createDataFrame([], "query_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("query_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark, data_dir: str) -> DataFrame:
    """The documents closest to each benchmark item, to review what a corpus knows of it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return search(docs, items, query_key="item_id").withColumnRenamed("query_id", "item_id")
