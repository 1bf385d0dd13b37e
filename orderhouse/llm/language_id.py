"""Language identification that allows a text to mix languages.

Each language is a table of log-probabilities of byte n-grams, counted over
every labelled text.  A text is a mixture: each of its words comes from one
language, and expectation-maximisation estimates the languages' proportions
from the words' n-gram likelihoods.  Languages are added to the text's set one
by one as long as the likelihood gained exceeds a penalty per language.

Text that is NULL or has no letter gets the language ``und``, no proportions
and score 0.  Repeated rows each get their own result; an empty table gives an
empty result; columns other than those named are not read.  Training rows
without text or label are ignored; without any training row every text is
``und``.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.llm import wordarrays as wa

BUCKETS = 1 << 15
GRAM = 3
STEPS = 8
UNDETERMINED = "und"
RESULT = "lang_pred string, score double, proportions map<string,double>, fit double"


def _grams(chunk: wa.Chunk) -> np.ndarray:
    """For every byte, the bucket of the n-gram that ends there."""
    data = chunk.data.astype(np.uint32)
    value = data.copy()
    for back in range(1, GRAM):
        value[back:] += data[:-back] << np.uint32(8 * back)
    value *= np.uint32(0x9E3779B1)
    return value >> np.uint32(32 - BUCKETS.bit_length() + 1)


def count_ngrams(labelled: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang, bucket, n``: n-gram counts over all rows with text and label."""

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), dtype=object)
            for chunk in wa.chunks(batch.column(0)):
                grams, spans = _grams(chunk), np.diff(chunk.offsets)
                own = langs[chunk.first : chunk.first + len(spans)]
                for name in set(own):
                    mine = grams[np.repeat(own == name, spans)]
                    total = totals.setdefault(name, np.zeros(BUCKETS, np.int64))
                    total += np.bincount(mine, minlength=BUCKETS)
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict(
                {"lang": [name] * len(used), "bucket": used, "n": total[used]}
            )

    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    return (
        rows.where("text is not null and lang is not null")
        .mapInArrow(count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
    )


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict:
    """The model: language names and log-probabilities by bucket.  Its size is
    ``BUCKETS`` numbers a language, whatever the number of texts."""
    counts = count_ngrams(labelled, text, lang).toPandas()
    names = sorted(counts["lang"].unique())
    table = np.full((len(names), BUCKETS), 0.5, np.float64)
    places = pd.Index(names).get_indexer(counts["lang"])
    table[places, counts["bucket"].to_numpy(np.int64)] += counts["n"].to_numpy(np.float64)
    table = np.log(table / table.sum(axis=1, keepdims=True))
    return {"names": names, "table": np.ascontiguousarray(table.T, np.float32)}


def mixture(scores: np.ndarray, penalty: float) -> tuple[np.ndarray, float]:
    """Proportions by language and the log-likelihood, from log-likelihoods of
    a text's words under each language."""
    top = scores.max(axis=1, keepdims=True)
    likelihood, base = np.exp(scores - top), float(top.sum())
    count, langs = scores.shape
    chosen = [int(scores.sum(axis=0).argmax())]
    share = np.zeros(langs)
    share[chosen] = 1.0
    best = float(scores[:, chosen[0]].sum())
    while len(chosen) < langs:
        mixed = np.maximum(likelihood[:, chosen] @ share[chosen], 1e-30)
        gain = np.log1p(np.maximum(likelihood / mixed[:, None] - 1, 0) * 0.5).sum(axis=0)
        gain[chosen] = -1
        new = int(gain.argmax())
        if gain[new] <= penalty:
            break
        wider = [*chosen, new]
        some, parts = likelihood[:, wider], np.full(len(wider), 1 / len(wider))
        for _ in range(STEPS):
            duty = some * parts
            duty /= np.maximum(duty.sum(axis=1, keepdims=True), 1e-30)
            parts = duty.sum(axis=0) / count
        total = float(np.log(np.maximum(some @ parts, 1e-30)).sum()) + base
        if total - best <= penalty:
            break
        chosen, best = wider, total
        share = np.zeros(langs)
        share[chosen] = parts
    return share, best


def identify(
    docs: DataFrame,
    model: dict,
    text: str = "text",
    keep: list[str] | None = None,
    penalty_per_word: float = 0.1,
) -> DataFrame:
    """The columns ``keep`` of ``docs`` (default: all) with ``lang_pred``,
    ``score`` (the proportion of that language), ``proportions`` of all
    languages chosen, and ``fit``: log-likelihood per byte.  Columns of these
    names are replaced.  The penalty of one more language is ``penalty_per_word`` times the
    text's words plus the logarithm of their number.
    """
    names = model["names"]
    shared = docs.sparkSession.sparkContext.broadcast(pickle.dumps(model["table"]))
    letters = r"\pL"

    def predict(batches):
        table = pickle.loads(shared.value)
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            known = pc.fill_null(pc.match_substring_regex(column, letters), False).to_pylist()
            rows = [(UNDETERMINED, 0.0, [], None)] * len(column)
            for chunk in wa.chunks(column) if names else ():
                found = wa.words(chunk)
                if not len(found.starts):
                    continue
                by_byte = table[_grams(chunk)]
                by_word = np.add.reduceat(by_byte, found.starts, axis=0)
                for i, (a, b) in enumerate(zip(found.rows[:-1].tolist(), found.rows[1:].tolist())):
                    if b > a and known[chunk.first + i]:
                        share, fit = mixture(by_word[a:b], penalty_per_word * (b - a) + np.log(b - a + 1))
                        kept = [(names[k], float(share[k])) for k in np.flatnonzero(share)]
                        lang, score = max(kept, key=lambda x: x[1])
                        size = int(chunk.offsets[i + 1] - chunk.offsets[i])
                        rows[chunk.first + i] = (lang, min(score, 1.0), kept, fit / size)
            new = [
                pa.array([r[0] for r in rows], pa.string()),
                pa.array([r[1] for r in rows], pa.float64()),
                pa.array([r[2] for r in rows], pa.map_(pa.string(), pa.float64())),
                pa.array([r[3] for r in rows], pa.float64()),
            ]
            kept = batch.columns if with_text else batch.columns[:-1]
            yield pa.RecordBatch.from_arrays([*kept, *new], names=names_out)

    new_names = ["lang_pred", "score", "proportions", "fit"]
    columns = [c for c in keep or docs.columns if c not in new_names]
    with_text = text in columns
    rest = [c for c in columns if c != text]
    given = docs.select(*[F.col(f"`{c}`") for c in rest], text)
    fields = given.schema.fields if with_text else given.schema.fields[:-1]
    names_out = [f.name for f in fields] + new_names
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in fields)
    return given.mapInArrow(predict, schema + RESULT).select(*[F.col(f"`{c}`") for c in columns], *new_names)


def held_out(doc_id: str = "doc_id", folds: int = 4, fold: int = 2) -> F.Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold


def document_languages(spark, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three folds
    out of four."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = train(docs.where(~held_out()))
    found = identify(docs, model, keep=["doc_id"])
    return found.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "proportions"
    )
