"""Pack tokenised documents into as few fixed-length sequences as possible.

A document is its token ids and one end token.  Only longer ones are cut, into
pieces of a whole sequence each and a rest.  Packing is hierarchical best fit:
every partition packs its pieces locally, longest first, each into the fullest
sequence that still has room.  Nearly full sequences are final; underfull ones
become items of the next round, in which fewer partitions pack them together,
down to one partition if the items are few enough for one task.

NULL and empty texts are a single end token.  Repeated rows are packed once
each; an empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.sources.store import checkpoint_root

CAPACITY = 4096
END_TOKEN = 1
FAN_IN = 8
ITEMS_PER_TASK = 200_000
CACHED_WORDS = 400_000
WORD = re.compile(r"(?:[^\s]|[\x1c-\x1f])+")
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write bytes: printable Latin-1 characters
    stand for themselves, the others for characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Token ids of whole texts, looked up word by word.

    White space always ends a token in the vocabularies this serves, so a text's
    ids are its words' ids in a row.  Plain words of Latin letters go straight
    to the vocabulary's merges; all others go through the full tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.letters = self.tokenizer.model, _byte_letters()
        self.known: dict[str, bytes] = {}

    def _full(self, word: str) -> bytes:
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        core = word.rstrip(".,")
        if core.lower().isalpha() and max(core) < "ɐ" and unicodedata.is_normalized("NFC", core):
            if core is not word and len(core) < len(word):
                tail = word[len(core) :]
                return self[core.lower()] + (self.known.get(tail) or self.known.setdefault(tail, self._full(tail)))
            low = core.lower()
            if not low.isascii():
                low = low.encode().decode("latin-1").translate(self.letters)
            return np.array([t.id for t in self.model.tokenize(low)], "<u4").tobytes()
        return self._full(word)

    def __getitem__(self, word: str) -> bytes:
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            found = self.known[word] = self._word(word)
        return found

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids."""
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space to str.split() only
            return b"".join(map(self.__getitem__, WORD.findall(text)))
        return b"".join(map(self.__getitem__, text.split()))


_encoders: dict[str, WordEncoder] = {}


def tokenised_pieces(
    docs: DataFrame, vocabulary: str, text: str = "text", capacity: int = CAPACITY
) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every document's pieces."""
    end = np.array([END_TOKEN], "<u4").tobytes()

    def cut(batches):
        if vocabulary not in _encoders:
            _encoders[vocabulary] = WordEncoder(vocabulary)
        encoder = _encoders[vocabulary]
        for batch in batches:
            rows = []
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(value.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pa.RecordBatch.from_pandas(
                pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype(
                    {"doc_id": "Int64", "piece": "int32"}
                ),
                preserve_index=False,
            )

    return docs.select("doc_id", F.col(text).alias("text")).mapInArrow(cut, PIECES)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence of each item: longest first, into the fullest with room."""
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    free, bins = 0, 0  # bit r of free: some sequence has exactly r places left
    placed = np.empty(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fits = free >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            target = room[left].pop()
            if not room[left]:
                free ^= 1 << left
        else:
            left, target, bins = capacity, bins, bins + 1
        placed[item] = target
        left -= size
        if left:
            room[left].append(target)
            free |= 1 << left
    return placed


def _gather(members: pa.ListArray, order: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Members of the items in ``order``, flat, and their number by item."""
    sizes = np.diff(np.asarray(members.offsets)).astype(np.int64)
    starts = (np.cumsum(sizes) - sizes)[order]
    sizes = sizes[order]
    ends = np.cumsum(sizes)
    index = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes) + np.repeat(starts, sizes)
    return members.flatten().take(pa.array(index)), sizes


def _pack_partition(capacity: int, spare: int):
    def pack(batches):
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        items = pa.Table.from_batches(batches).combine_chunks()
        used = items.column("used").to_numpy().astype(np.int64)
        placed = best_fit(used, capacity)
        order = np.argsort(placed, kind="stable")
        flat, sizes = _gather(items.column("members").combine_chunks(), order)
        total = np.bincount(placed, used).astype(np.int32)
        count = np.bincount(placed[order], sizes).astype(np.int64)
        offsets = np.concatenate([[0], np.cumsum(count)]).astype(np.int32)
        table = pa.table(
            {
                "full": total >= capacity - spare,
                "used": total,
                "members": pa.ListArray.from_arrays(pa.array(offsets), flat),
            }
        )
        yield from table.to_batches(max_chunksize=10_000)

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, spare: int = 8) -> DataFrame:
    """One row per sequence: ``members``, its pieces in order.

    A sequence with at most ``spare`` free places is final at once.  Each round
    has an eighth of the partitions of the one before.  No task packs more than
    about ``ITEMS_PER_TASK`` items, so the last round has one partition only if
    the underfull sequences that are left fit into it; sequences that can no
    longer be combined end as they are.
    """
    checkpoint_root(pieces.sparkSession)
    items = pieces.select(
        F.col("length").cast("int").alias("used"), F.array(F.struct(*pieces.columns)).alias("members")
    ).checkpoint()
    final = [items.where(F.col("used") == capacity).select("members")]
    rest = items.where(F.col("used") < capacity)
    left = rest.count()
    parts = -(-left * FAN_IN // ITEMS_PER_TASK)
    schema = f"full boolean, used int, members {items.schema['members'].dataType.simpleString()}"
    while left:
        last = parts <= 1
        packed = (
            rest.repartition(max(parts, 1), F.xxhash64("members"))
            .mapInArrow(_pack_partition(capacity, capacity if last else spare), schema)
            .checkpoint()
        )
        final.append(packed.where("full").select("members"))
        rest = packed.where("not full").select("used", "members")
        before, left = left, rest.count()
        if left > max(ITEMS_PER_TASK, 0.98 * before):
            final.append(rest.select("members"))
            break
        parts = max(parts // FAN_IN, left // ITEMS_PER_TASK)
    return reduce(DataFrame.unionByName, final)


def pack_documents(
    docs: DataFrame, vocabulary: str | None = None, text: str = "text", capacity: int = CAPACITY
) -> DataFrame:
    """One row per piece of a document: ``doc_id, piece, start, length,
    ids_crc32``, its ``sequence_id`` and the ``offset`` there.

    ``vocabulary`` is the path of a tokenizer file that every executor can
    read; without it, ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR
    names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    bins = pack_pieces(tokenised_pieces(docs, vocabulary, text, capacity), capacity)
    numbered = bins.select(F.monotonically_increasing_id().alias("sequence_id"), "members")

    def place(batches):
        for batch in batches:
            flat, sizes = _gather(batch.column(1), np.arange(batch.num_rows))
            length = flat.field("length").to_numpy().astype(np.int64)
            before = np.cumsum(length) - length
            first = np.repeat(np.cumsum(sizes) - sizes, sizes)
            fields = {f.name: flat.field(f.name) for f in flat.type}
            fields["sequence_id"] = pa.array(np.repeat(batch.column(0).to_numpy(), sizes))
            fields["offset"] = pa.array(before - before[first])
            yield pa.RecordBatch.from_pydict(fields)

    return numbered.mapInArrow(place, f"{PIECES}, sequence_id long, offset long")


def packed_documents(spark, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
