"""Find passages that repeat across or within documents by content-defined anchors.

Every text is hashed at each byte, over the short piece that begins there; a piece
with the smallest hash of some window is an anchor.  Anchors depend on nearby
bytes of the same text only, so an insertion shifts no later one, and any two
equal stretches of the least length share an anchor.  Anchors are joined by
hash with their first occurrence, by document and position, and both texts are
compared byte by byte to where the match ends.  A match counts if it is long
enough by itself, so every passage stands whole where the result says.

NULL and empty texts have no passages.  Of repeated rows all but the first are
repeated passages whole, if long enough.  An empty table gives an empty result;
other columns are not read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.llm import wordarrays as wa
from orderhouse.sources.store import checkpoint_root

PASSAGES = "doc_id long, start int, stop int, first_doc_id long, first_start int"
MARK_BITS = 26
RUNS = "node long, start int, stop int, first_node long, first_start int"


def _slide(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


def anchors(data: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of texts in a row: at least one in every
    ``least`` bytes of a text."""
    piece = _piece(least)
    width = least - piece + 1
    if len(data) < least:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(len(data) - piece + 1)
    hashes = wa.span_hashes(data, at, at + piece)
    low = _slide(np.minimum, hashes, width)
    low[at[: len(low)] + least > np.repeat(offsets[1:], np.diff(offsets))[: len(low)]] = 0  # across texts
    edge = np.zeros(width - 1, np.uint64)
    places = np.flatnonzero(hashes == _slide(np.maximum, np.concatenate([edge, low, edge]), width))
    found = hashes[places]
    # Text that repeats itself at once has equal anchors in a row; some are enough.
    new = np.ones(len(places) + 1, bool)
    new[1:-1] = (found[1:] != found[:-1]) | (np.diff(places) > width)
    new[np.searchsorted(places, offsets)] = True
    heads = np.flatnonzero(new[:-1])
    step = (places - np.repeat(places[heads], np.diff(np.append(heads, len(places))))) // max(width // 2, 1)
    kept = new[:-1] | new[1:]
    kept[1:] |= step[1:] != step[:-1]
    return places[kept], found[kept]


def _piece(least: int) -> int:
    return max(least // 3, 1)


def _identified(docs: DataFrame, text: str) -> DataFrame:
    """``node, doc_id, text``; ``node`` is the same for repeated rows only."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.where("text <> ''").select(F.xxhash64("doc_id", "text").alias("node"), "doc_id", "text")


def _marks(hashes: DataFrame) -> np.ndarray:
    """A bitmap of the first ``MARK_BITS`` bits of hashes, at most 8 MB."""
    mark = F.shiftrightunsigned("hash", 64 - MARK_BITS)
    words = hashes.select((mark / 64).cast("int").alias("word"), (mark % 64).cast("int").alias("bit"))
    words = words.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toPandas()
    marks = np.zeros(1 << (MARK_BITS - 6), np.int64)
    marks[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return marks.view(np.uint64)


def document_anchors(rows: DataFrame, least: int, marks: np.ndarray | None = None) -> DataFrame:
    """``hash, doc_id, node, start``: byte positions of every anchor, or of those whose
    hashes may be among the marked ones."""
    shared = None if marks is None else rows.sparkSession.sparkContext.broadcast(marks)

    def find(batches):
        for batch in batches:
            for chunk in wa.chunks(batch.column(2), lower=False):
                places, hashes = anchors(chunk.data, chunk.offsets, least)
                if shared is not None:
                    mark = hashes >> np.uint64(64 - MARK_BITS)
                    seen = (shared.value[mark >> np.uint64(6)] >> (mark & np.uint64(63))) & np.uint64(1) > 0
                    places, hashes = places[seen], hashes[seen]
                row = np.searchsorted(chunk.offsets, places, "right") - 1
                owner = pa.array(row + chunk.first)
                start = (places - chunk.offsets[row]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), batch.column(1).take(owner), batch.column(0).take(owner), pa.array(start)],
                    names=["hash", "doc_id", "node", "start"],
                )

    return rows.mapInArrow(find, "hash long, doc_id long, node long, start int")


def repeated_passages(docs: DataFrame, text: str = "text", min_bytes: int = 120) -> DataFrame:
    """``doc_id, start, stop, first_doc_id, first_start``: passages of at least
    ``min_bytes`` that stand earlier already, in byte positions, and where.

    Cutting them out leaves one copy of each passage.
    """
    checkpoint_root(docs.sparkSession)
    rows = _identified(docs, text)
    found = document_anchors(rows, min_bytes)
    place = F.struct("doc_id", "node", "start")
    firsts = (
        found.groupBy("hash")
        .agg(F.count(F.lit(1)).alias("times"), F.min(place).alias("first"))
        .where("times > 1")
        .select("hash", "first")
        .checkpoint()
    )
    again = document_anchors(rows, min_bytes, _marks(firsts))
    later = again.join(firsts, "hash").where(
        (F.col("node") != F.col("first.node")) | (F.col("start") != F.col("first.start"))
    )
    parts = later.groupBy("node").agg(F.array_sort(F.collect_set(F.struct("start", "first"))).alias("parts"))
    runs = parts.mapInArrow(_join_anchors(_piece(min_bytes)), RUNS).checkpoint()
    reach = 2 * min_bytes  # further on, the next anchors have matches of their own
    texts = rows.select("node", "doc_id", F.col("text").cast("binary").alias("text"))
    begin, length = F.col("first_start"), F.col("stop") - F.col("start")
    before = F.least(begin, F.lit(reach))
    compared = runs.join(texts.toDF("first_node", "first_doc_id", "text"), "first_node").select(
        "node",
        F.struct(
            "start",
            "stop",
            "first_doc_id",
            "first_start",
            F.substring("text", begin - before + 1, before).alias("before"),
            F.substring("text", begin + length + 1, F.lit(reach)).alias("after"),
        ).alias("run"),
    )
    matches = compared.groupBy("node").agg(F.array_sort(F.collect_set("run")).alias("runs"))
    passages = matches.join(texts, "node").dropDuplicates(["node"]).select("doc_id", "text", "runs")
    repeated_rows = (
        rows.groupBy("node", "doc_id", F.octet_length("text").alias("stop"))
        .agg(F.count(F.lit(1)).alias("times"))
        .where((F.col("times") > 1) & (F.col("stop") >= min_bytes))
        .select("doc_id", "stop", F.explode(F.sequence(F.lit(2), F.col("times"))))
        .select("doc_id", F.lit(0).alias("start"), "stop", F.col("doc_id").alias("first_doc_id"), F.lit(0).alias("first_start"))
    )
    return passages.mapInArrow(_extend(min_bytes), PASSAGES).unionByName(repeated_rows)


def _join_anchors(piece: int):
    """Join anchors in a row that follow each other at their first place too."""

    def join(batches):
        for batch in batches:
            lists = batch.column(1)
            flat, sizes = lists.flatten(), np.asarray(lists.value_lengths(), np.int64)
            first = flat.field("first")
            start, node = flat.field("start").to_numpy(), first.field("node").to_numpy()
            shift = start - first.field("start").to_numpy()
            new = np.ones(len(start), bool)
            new[1:] = (node[1:] != node[:-1]) | (shift[1:] != shift[:-1])
            new[np.cumsum(sizes) - sizes] = True
            heads = np.flatnonzero(new)
            ends = start[np.append(heads[1:], len(start)) - 1] + np.int32(piece)
            owner = np.repeat(np.arange(len(sizes)), sizes)[heads]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner)), pa.array(start[heads]), pa.array(ends), pa.array(node[heads]), pa.array((start - shift)[heads])],
                names=["node", "start", "stop", "first_node", "first_start"],
            )

    return join


def _shared(one: np.ndarray, other: np.ndarray) -> int:
    """How many bytes are equal from the beginning on."""
    size = min(len(one), len(other))
    differ = one[:size] != other[:size]
    return int(differ.argmax()) if differ.any() else size


def _extend(min_bytes: int):
    """Extend the matches of each text to both sides and join those that touch at both
    places to passages; one inside another passage is left out."""

    def extend(batches):
        for batch in batches:
            rows = []
            for doc_id, text, runs in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                parts = []
                for run in runs:
                    before, after = (np.frombuffer(run[k], np.uint8) for k in ("before", "after"))
                    own = data[max(run["start"] - len(before), 0) : run["start"]]
                    left = _shared(own[::-1], before[::-1])
                    right = _shared(data[run["stop"] : run["stop"] + len(after)], after)
                    parts.append((run["start"] - left, run["stop"] + right, run["first_doc_id"], run["first_start"] - left))
                joined = []
                for first_id, shift, start, stop in sorted((p[2], p[3] - p[0], p[0], p[1]) for p in parts):
                    if joined and joined[-1][:2] == [first_id, shift] and start <= joined[-1][3]:
                        joined[-1][3] = max(joined[-1][3], stop)
                    else:
                        joined.append([first_id, shift, start, stop])
                reached = -1
                for first_id, shift, start, stop in sorted(joined, key=lambda p: (p[2], -p[3])):
                    if stop - start >= min_bytes and stop > reached:
                        rows.append([doc_id, start, stop, first_id, start + shift])
                        reached = stop
            columns = zip(*rows) if rows else [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "start", "stop", "first_doc_id", "first_start"]
            )

    return extend


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that stand in an earlier document already."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
