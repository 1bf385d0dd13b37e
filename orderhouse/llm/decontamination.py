"""Find benchmark questions in documents, also with other numbers and names.

Texts become templates: words with digits, capitalised words inside a sentence
and units of measure after a number turn into typed placeholders.  Windows of
template words are hashed and joined with those of the benchmark.  Matches of
one document and item at one alignment count if they cover enough of the item's
windows with consistent slots: equal values in the item have equal values in the
document.  Windows with a value that has several there are left out.  A capital at the beginning of an item can be that of a
name or of a sentence, so a window's first word is tried as both.

Windows of the plain words, whatever their case, are compared as well, since a
copy in other capitals has other names.  A window says enough only with some literal words.  Items without such a window,
as very short ones or mere numbers, must stand in the document whole and with
the same values.

NULL texts, and texts without words, match nothing.  Repeated rows each count
under their id.  An empty table gives an empty result; other columns are not
read.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.llm import wordarrays as wa
from orderhouse.sources.store import checkpoint_root

WIDTH = 8
LEAST_LITERALS = 5
FILTER_BITS = 22
# Units of measure that turn into a placeholder after a number.
UNITS = (
    "mm cm m km in ft mi miles kg g mg lb lbs oz l ml s sec seconds min minutes h hours days weeks "
    "months years usd eur gbp dollars euros cents percent % mph kmh degrees"
).split()
_PLAIN = np.zeros(256, bool)
_PLAIN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_DIGIT = np.zeros(256, np.int64)
_DIGIT[48:58] = 1
_STOP = np.zeros(256, bool)
_STOP[[33, 46, 58, 63]] = True
_LITERAL, _NUMBER, _NAME, _UNIT = range(4)
# Windows of template words; of plain words of items that must match whole; of other plain words.
_TEMPLATE, _WHOLE, _PLAIN_WORDS = range(3)
_PLACEHOLDER = wa.mix(np.arange(101, 105, dtype=np.uint64))


@cache
def _unit_hashes() -> np.ndarray:
    hashes = []
    for unit in UNITS:
        data = np.frombuffer(unit.encode(), np.uint8)
        hashes.append(wa.span_hashes(data, np.array([0]), np.array([len(data)]))[0])
    return np.array(hashes, np.uint64)


def _template(chunk: wa.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Value hash, template hash and kind of each word with a letter or digit,
    whether it has a capital, and where each text's words begin."""
    found, data = wa.words(chunk), chunk.data
    plain = _PLAIN[data]
    places = np.arange(len(data))
    last = np.maximum.accumulate(np.where(plain, places, -1))[found.ends - 1]
    following = np.minimum.accumulate(np.where(plain, places, len(data))[::-1])[::-1]
    kept = np.flatnonzero(last >= found.starts)
    start, end = following[found.starts[kept]], last[kept] + 1
    lower = wa.LOWER[data]
    value = wa.span_hashes(lower, start, end)
    digits = np.concatenate([[0], np.cumsum(_DIGIT[data])])
    number = digits[end] > digits[start]
    rows = np.searchsorted(kept, found.rows)
    opening = np.ones(len(kept), bool)
    opening[1:] = _STOP[data[found.ends[kept[:-1]] - 1]] | (data[found.starts[kept[1:]] - 1] == 10)
    opening[rows[:-1][rows[:-1] < len(kept)]] = True
    capital = (data[start] != lower[start]) & ~number
    name = capital & ~opening
    after_number = np.zeros(len(kept), bool)
    after_number[1:] = number[:-1]
    unit = after_number & np.isin(value, _unit_hashes()) & ~number
    kind = np.select([number, name, unit], [_NUMBER, _NAME, _UNIT], _LITERAL)
    return value, np.where(kind == _LITERAL, value, _PLACEHOLDER[kind]), kind, capital & (kind != _UNIT), rows


def template_windows(
    texts: DataFrame, widths: list[tuple[int, int]] | None = None, known: np.ndarray | None = None
) -> DataFrame:
    """``id, window, place, width, sort, slots, total``: windows of template
    words of the items ``id, text``, with the values of their placeholders, and of
    plain words, and how many places of the item have one.

    With ``width`` and ``sort`` of all items' windows and ``known``, a bitmap
    of their hashes, the texts are documents, and other windows are left out.
    """
    shared = None if known is None else texts.sparkSession.sparkContext.broadcast(np.packbits(known))
    wanted = widths or [(width, whole) for width in range(1, WIDTH + 1) for whole in range(3)]

    def scan(batches):
        bits = None if shared is None else np.unpackbits(shared.value).view(bool)
        for batch in batches:
            for chunk in wa.chunks(batch.column(1), lower=False):
                value, template, kind, capital, rows = _template(chunk)
                sizes = np.diff(rows)
                literals = np.concatenate([[0], np.cumsum(kind == _LITERAL)])
                slot = kind != _LITERAL
                for width in sorted({w for w, _ in wanted}):
                    at = np.arange(max(len(template) - width + 1, 0))
                    owner = np.searchsorted(rows, at, "right") - 1
                    inside = at + width <= rows[owner + 1]
                    if bits is None:  # items shorter than the usual window have one of their own
                        inside &= sizes[owner] == width if width < WIDTH else sizes[owner] >= WIDTH
                    found = literals[at + width] - literals[at] + (capital[at] & slot[at])
                    good = inside & (found >= LEAST_LITERALS)
                    total = np.bincount(owner[good], minlength=len(sizes))
                    parts = []
                    if (width, _TEMPLATE) in wanted:
                        parts.append((np.flatnonzero(good), wa.window_hashes(template, width)[good], _TEMPLATE, slot))
                        turned = good & capital[at]
                        if bits is None:
                            turned &= at == rows[owner]
                        turned = np.flatnonzero(turned)
                        words = template[turned[:, None] + np.arange(width)]
                        words[:, 0] = np.where(slot[turned], value[turned], _PLACEHOLDER[_NAME])
                        parts.append((turned, wa.window_hashes(words.ravel(), width)[::width], _TEMPLATE, slot ^ capital))
                    plain = wa.window_hashes(value, width)
                    for sort in (_WHOLE, _PLAIN_WORDS):
                        if (width, sort) in wanted:
                            asked = inside if bits is not None else inside & ((total[owner] == 0) == (sort == _WHOLE))
                            parts.append((np.flatnonzero(asked), plain[asked], sort, None))
                    for places, window, sort, first in parts:
                        if bits is not None:
                            seen = bits[window >> np.uint64(64 - FILTER_BITS)]
                            places, window = places[seen], window[seen]
                        slots = [
                            [] if first is None else value[p : p + width][np.append(first[p], slot[p + 1 : p + width])].view(np.int64)
                            for p in places.tolist()
                        ]
                        own = owner[places]
                        yield pa.RecordBatch.from_arrays(
                            [
                                batch.column(0).take(pa.array(own + chunk.first)),
                                pa.array(window.view(np.int64)),
                                pa.array((places - rows[own]).astype(np.int32)),
                                pa.array(np.full(len(places), width, np.int32)),
                                pa.array(np.full(len(places), sort, np.int32)),
                                pa.array(slots, pa.list_(pa.int64())),
                                pa.array((total if sort == _TEMPLATE else sizes - width + 1)[own].astype(np.int32)),
                            ],
                            names=["id", "window", "place", "width", "sort", "slots", "total"],
                        )

    return texts.mapInArrow(
        scan, "id long, window long, place int, width int, sort int, slots array<long>, total int"
    )


LEAKS = "doc_id long, item_id long, share double, changed_slots int"


def leaked_items(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.3) -> DataFrame:
    """``doc_id, item_id, share, changed_slots``: documents that hold at least
    ``least_share`` of an item's windows.  ``changed_slots`` counts
    the item's values that differ in the document; 0 is a literal copy."""
    checkpoint_root(docs.sparkSession)
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), "text")
    asked = template_windows(items).checkpoint()
    marks = asked.select(F.shiftrightunsigned("window", 64 - FILTER_BITS).alias("bit")).distinct()
    known = np.zeros(1 << FILTER_BITS, bool)
    known[marks.toPandas()["bit"].to_numpy(np.int64)] = True  # at most 2 ** FILTER_BITS
    widths = [tuple(r) for r in asked.select("width", "sort").distinct().collect()]
    if not widths:
        return docs.sparkSession.createDataFrame([], LEAKS)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    seen = template_windows(texts, widths, known).select("id", "window", "width", "sort", "place", "slots")
    both = seen.toDF("doc_id", "window", "width", "sort", "doc_place", "doc_slots").join(
        asked.withColumnRenamed("id", "item_id"), ["window", "width", "sort"]
    )
    pairs = F.arrays_zip(F.col("slots").alias("item"), F.col("doc_slots").alias("doc"))
    groups = both.groupBy("doc_id", "item_id", (F.col("doc_place") - F.col("place")).alias("shift"), "sort").agg(
        F.collect_set(F.struct("place", pairs.alias("pairs"))).alias("windows"), F.first("total").alias("total")
    )
    groups = groups.withColumn("pairs", F.array_distinct(F.flatten("windows.pairs")))
    several = F.filter("pairs", lambda p: F.exists("pairs", lambda q: (p["item"] == q["item"]) & (p["doc"] != q["doc"])))
    groups = groups.withColumn("several", F.transform(several, lambda p: p["item"]))
    clear = F.filter("windows", lambda w: ~F.exists(w["pairs"], lambda p: F.array_contains("several", p["item"])))
    groups = groups.withColumn("windows", clear)
    changed = F.size(F.array_distinct(F.filter(F.flatten("windows.pairs"), lambda p: p["item"] != p["doc"])))
    share = F.size(F.array_distinct("windows.place")) / F.col("total")
    shares = groups.select("doc_id", "item_id", "sort", share.alias("share"), changed.alias("changed"))
    return (
        shares.where((F.col("share") > 0) & ((F.col("sort") != _WHOLE) | (F.col("share") == 1)))
        .groupBy("doc_id", "item_id", "sort")
        .agg(F.sum("share").alias("share"), F.min("changed").alias("changed"))
        .groupBy("doc_id", "item_id")
        .agg(
            F.max("share").alias("share"),
            F.coalesce(F.min(F.when(F.col("sort") == _TEMPLATE, F.col("changed"))), F.lit(0)).alias("changed_slots"),
        )
        .where(F.col("share") >= least_share)
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with each item."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return leaked_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
