"""Score texts with a log-bilinear language model trained by noise contrast.

Words are counted over all training texts.  Those that occur often enough have
vectors of their own, as targets and as context; their number grows with the
square root of the tokens.  Every other word shares vectors with the rare words
of its ending.  Words are dealt into classes, about as many as each one's share
of words, so a word's probability is that of its class times its own within the
class, both normalised exactly by matrix products.

The context is the two words before.  Every partition trains on its own texts in
numpy by noise-contrastive estimation; each vector is then averaged over the
partitions by how often they learned from it.  A rare word has its ending's
probability times its own share of it by count, so the probabilities of all
words, with one unseen of each ending, add up to 1.

A text is its words and one end token; NULL and empty texts are the end token
alone.  Repeated rows each get their own result; an empty table gives an empty
result; other columns are not read.  Without training texts every word is
unseen.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.llm import wordarrays as wa
from orderhouse.sources.store import checkpoint_root

WORDS_PER_ROOT = 4  # words with vectors of their own, times the root of all tokens
ENDINGS = 256
SIZE = 16
BATCH = 2048
NOISE = 32
RATE = 0.04
SCORED_AT_ONCE = 1 << 15
END = np.int64(0x0DDB1A5E5BAD5E00)


def _tokens(chunk: wa.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in a row, each text followed by the end token,
    and where each text begins.  The last byte of a hash tells the word's last
    two bytes."""
    found = wa.words(chunk)
    hashes = wa.span_hashes(chunk.data, found.starts, found.ends).view(np.int64)
    last = chunk.data[found.ends - 1].astype(np.int64)
    before = np.where(found.ends - found.starts > 1, chunk.data[found.ends - 2], 0)
    hashes = (hashes & -ENDINGS) | ((last * 37 + before * 101) % ENDINGS)
    return np.insert(hashes, found.rows[1:], END), found.rows + np.arange(len(found.rows))


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n``: how often each word hash occurs in ``text``."""

    def merge(parts):
        words, counts = (np.concatenate(x) for x in zip(*parts))
        words, place = np.unique(words, return_inverse=True)
        return words, np.bincount(place, counts).astype(np.int64)

    def count(batches):
        parts, held = [], 0
        for batch in batches:
            for chunk in wa.chunks(batch.column(0)):
                parts.append(np.unique(_tokens(chunk)[0], return_counts=True))
                held += len(parts[-1][0])
                if held > 2_000_000:
                    words, counts = merge(parts)
                    parts, held = [(words, counts)], len(words)
                    if held > 1_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], names=["word", "n"])
                        parts, held = [], 0
        if parts:
            words, counts = merge(parts)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], names=["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _frequency(n: str = "n") -> Column:
    """Steps of counts, eight to each doubling."""
    return F.floor(F.log2(n) * 8)


class Vocabulary:
    """Leaves of the model, most frequent first, in classes of neighbours: the
    frequent words, and an ending for all others that have it."""

    def __init__(self, counts: DataFrame):
        steps = counts.groupBy(_frequency().alias("step")).agg(F.count("n").alias("words"), F.sum("n").alias("n"))
        steps = sorted(map(tuple, steps.collect()), reverse=True)
        self.total, self.distinct = sum(s[2] for s in steps), sum(s[1] for s in steps)
        own = np.cumsum([s[1] for s in steps]) <= WORDS_PER_ROOT * math.sqrt(self.total)
        least = steps[int(own.sum()) - 1][0] if own.any() else math.inf
        frequent = counts.where(_frequency() >= F.lit(float(least))).toPandas().sort_values("word")
        ending = F.col("word").bitwiseAND(ENDINGS - 1)
        rest = counts.where(_frequency() < F.lit(float(least))).groupBy(ending).agg(F.sum(F.col("n") + 1)).collect()
        self.words, self.counts = frequent["word"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64)
        self.rest = np.ones(ENDINGS)
        for place, mass in rest:
            self.rest[place] += mass
        mass = np.append(self.counts + 1.0, self.rest)
        order = np.argsort(-mass, kind="stable")
        self.mass, self.leaves = mass[order], np.empty(len(mass), np.int64)
        self.leaves[order] = np.arange(len(mass))
        reach = np.cumsum(np.sqrt(self.mass))
        classes = np.ceil(reach / reach[-1] * math.isqrt(len(mass)) - 1e-9).astype(np.int64)
        self.classes = np.unique(classes, return_inverse=True)[1]
        self.cuts = np.searchsorted(self.classes, np.arange(self.classes[-1] + 2))

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the tokens among the frequent words and whether they are there."""
        if not len(self.words):
            return np.zeros(len(tokens), np.int64), np.zeros(len(tokens), bool)
        place = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return place, self.words[place] == tokens

    def contexts(self, tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Leaves of the tokens, of the ones before (the number of leaves at a
        text's start) and of those before them, and the places found."""
        place, known = self.find(tokens)
        leaves = self.leaves[np.where(known, place, len(self.words) + (tokens & (ENDINGS - 1)))]
        one, two = np.roll(leaves, 1), np.roll(leaves, 2)
        one[starts[:-1]] = two[starts[:-1]] = len(self.leaves)
        second = starts[:-1] + 1
        two[second[second < len(tokens)]] = len(self.leaves)
        return leaves, one, two, np.where(known, place, -1)


class Model:
    """Vectors, each with a bias: of every leaf and a text's start as context, of
    every leaf as target, and of every class."""

    def __init__(self, vocabulary: Vocabulary):
        leaves, classes = len(vocabulary.leaves), len(vocabulary.cuts) - 1
        self.classes, self.cuts = vocabulary.classes, vocabulary.cuts
        self.targets, self.groups = leaves + 1, 2 * leaves + 1
        self.rows = np.zeros((self.groups + classes, SIZE + 1), np.float32)
        self.rows[: self.targets, :SIZE] = np.random.default_rng(7).normal(0, 0.1, (self.targets, SIZE))
        share = vocabulary.mass / vocabulary.mass.sum()
        self.rows[self.targets : self.groups, SIZE] = np.log(share)
        self.rows[self.groups :, SIZE] = np.log(np.add.reduceat(share, self.cuts[:-1]))

    def hidden(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """The context's vector, with a 1 for the bias.  The older word's
        coordinates come in reverse, which tells the two places apart."""
        result = self.rows[one]
        result[:, :SIZE] += self.rows[two][:, :SIZE][:, ::-1]
        result[:, SIZE] = 1
        return result

    def log_chances(self, leaves: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Natural logarithm of each leaf's probability after its context."""
        result = np.empty(len(leaves))
        for at in range(0, len(leaves), SCORED_AT_ONCE):
            part = slice(at, at + SCORED_AT_ONCE)
            order = np.argsort(leaves[part], kind="stable")
            leaf, hidden = leaves[part][order], self.hidden(one[part][order], two[part][order])
            group = self.classes[leaf]
            chosen = self.rows[self.targets + leaf] + self.rows[self.groups + group]
            value = np.einsum("ij,ij->i", hidden, chosen) - _log_sums(hidden @ self.rows[self.groups :].T)
            ends = np.searchsorted(group, np.arange(len(self.cuts)))
            for k in np.flatnonzero(np.diff(ends)):
                members = self.rows[self.targets + self.cuts[k] : self.targets + self.cuts[k + 1]]
                value[ends[k] : ends[k + 1]] -= _log_sums(hidden[ends[k] : ends[k + 1]] @ members.T)
            result[at + order] = value
        return result


def _log_sums(scores: np.ndarray) -> np.ndarray:
    top = scores.max(axis=1)
    scores -= top[:, None]
    return np.log(np.exp(scores, out=scores).sum(axis=1)) + top


class NoiseContrast:
    """Noise-contrastive training of one partition's model, for words and for
    classes at once."""

    def __init__(self, model: Model):
        self.model, self.random = model, np.random.default_rng(11)
        self.squares = np.ones_like(model.rows)
        self.learned = np.zeros(len(model.rows))
        self.heads = []
        for first, end in ((model.targets, model.groups), (model.groups, len(model.rows))):
            noise = model.rows[first:end, SIZE].copy()
            self.heads.append((first, noise, np.cumsum(np.exp(noise, dtype=np.float64))))

    def learn(self, leaf: np.ndarray, one: np.ndarray, two: np.ndarray) -> None:
        rows, hidden = self.model.rows, self.model.hidden(one, two)
        back, touched, slopes = np.zeros_like(hidden), [one, two], []
        for (first, noise, reach), word in zip(self.heads, (leaf, self.model.classes[leaf])):
            other = np.searchsorted(reach, self.random.random(NOISE) * reach[-1]).clip(max=len(noise) - 1)
            target, false = rows[first + word], rows[first + other]
            real = np.einsum("ij,ij->i", hidden, target) - noise[word] - math.log(NOISE)
            up = -1 / (1 + np.exp(real.clip(-30, 30)))
            down = hidden @ false.T - (noise[other] + np.float32(math.log(NOISE)))
            down = 1 / (1 + np.exp(-down.clip(-30, 30)))
            back += up[:, None] * target + down @ false
            touched += [first + word, first + other]
            slopes += [up[:, None] * hidden, down.T @ hidden]
            self.learned[first + other] += len(word) / NOISE
        back[:, SIZE] = 0
        older = back.copy()
        older[:, :SIZE] = back[:, :SIZE][:, ::-1]
        touched, slopes = np.concatenate(touched), np.concatenate([back, older, *slopes])
        order = np.argsort(touched, kind="stable")
        touched = touched[order]
        begins = np.flatnonzero(np.diff(touched, prepend=-1))
        slope, at = np.add.reduceat(slopes[order], begins), touched[begins]
        self.squares[at] += slope**2
        rows[at] -= RATE * slope / np.sqrt(self.squares[at])
        self.learned[at] += np.diff(begins, append=len(touched))


def train(texts: DataFrame, vocabulary: Vocabulary) -> Model:
    """A model trained on every row of ``text``."""
    final = Model(vocabulary)
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)
    schema = "row int, learned double, vector binary"

    def packed(learned, vectors):
        some = np.flatnonzero(learned)
        for at in range(0, len(some), BATCH):
            rows = some[at : at + BATCH]
            blobs = [v.tobytes() for v in vectors[rows].astype("<f4")]
            columns = [pa.array(rows.astype(np.int32)), pa.array(learned[rows]), pa.array(blobs, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "learned", "vector"])

    def learn(batches):
        words = shared.value
        training, kept, held = NoiseContrast(Model(words)), [], 0
        for batch in batches:
            for chunk in wa.chunks(batch.column(0)):
                kept.append(np.stack(words.contexts(*_tokens(chunk))[:3]))
                held += kept[-1].shape[1]
                if held >= BATCH:
                    events = np.concatenate(kept, axis=1)
                    full = held // BATCH * BATCH
                    for at in range(0, full, BATCH):
                        training.learn(*events[:, at : at + BATCH])
                    kept, held = [events[:, full:]], held - full
        if held:
            training.learn(*np.concatenate(kept, axis=1))
        yield from packed(training.learned, training.model.rows)

    def average(batches):
        learned, total = np.zeros(size), None
        for batch in batches:
            if batch.num_rows:
                rows, weights = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                vectors = np.frombuffer(b"".join(batch.column(2).to_pylist()), "<f4").reshape(len(rows), SIZE + 1)
                total = np.zeros((size, SIZE + 1)) if total is None else total
                np.add.at(total, rows, weights[:, None] * vectors)
                np.add.at(learned, rows, weights)
        if total is not None:
            yield from packed(learned, total / np.maximum(learned, 1e-9)[:, None])

    size = len(final.rows)
    trained = texts.select("text").mapInArrow(learn, schema).repartition("row").mapInArrow(average, schema).toArrow()
    if trained.num_rows:
        vectors = np.frombuffer(b"".join(trained.column("vector").to_pylist()), "<f4")
        final.rows[trained.column("row").to_numpy()] = vectors.reshape(-1, SIZE + 1)
    return final


def score_texts(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, model: Model) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for each row of
    ``doc_id, text``.  Words outside the frequent ones get their counts by a
    join."""
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))
    base_total = math.log10(vocabulary.total + vocabulary.distinct + 1)
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<long>"

    def score(batches):
        words, trained = shared.value
        own, rest = np.log10(words.counts + 1.0), np.log10(words.rest)
        for batch in batches:
            for chunk in wa.chunks(batch.column(1)):
                tokens, starts = _tokens(chunk)
                leaves, one, two, place = words.contexts(tokens, starts)
                value = trained.log_chances(leaves, one, two) / math.log(10)
                known = place >= 0
                count = np.zeros(len(tokens))
                count[known] = own[place[known]]
                heads, rare = starts[:-1], np.flatnonzero(~known)
                value[rare] -= rest[tokens[rare] & (ENDINGS - 1)]
                base = count - base_total
                offsets = np.searchsorted(rare, starts).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(chunk.first, len(heads)),
                        pa.array(np.diff(starts)),
                        pa.array(np.add.reduceat(known.astype(np.int64), heads)),
                        pa.array(np.add.reduceat(base, heads)),
                        pa.array(np.add.reduceat(value, heads)),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens[rare])),
                    ],
                    names=["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"],
                )

    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, schema).checkpoint()
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    rare = rows.select("row", F.explode("rare").alias("word")).join(counts, "word")
    more = F.log10(F.col("n") + 1)
    own = rare.groupBy("row").agg(F.count("n").alias("n_more"), F.sum(more).alias("more"))
    extra = F.coalesce("more", F.lit(0.0))
    return rows.join(own, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("n_more", F.lit(0))).alias("n_known"),
        (F.col("base_score") + extra).alias("base_score"),
        (F.col("score") + extra).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of every document, learned from six folds of seven."""
    checkpoint_root(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    texts = docs.where(~F.coalesce(held_out, F.lit(False))).select("text")
    counts = count_words(texts).checkpoint()
    vocabulary = Vocabulary(counts)
    scored = score_texts(docs, counts, vocabulary, train(texts, vocabulary))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
