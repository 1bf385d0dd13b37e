"""Encode texts with merge-type sentencepiece vocabularies, and decode them.

A text starts as single characters.  An agenda holds every pair of neighbours
that together form a piece of the vocabulary; the pair with the highest score,
of equal ones the leftmost, is joined, and its new neighbours enter the agenda,
until none is left.  Symbols outside the vocabulary become their bytes.

No piece goes on after a word's end, so words are encoded one by one and
remembered.  The words that are new in about a million characters are merged together,
a row of an array each.  They are also encoded by the sentencepiece library; a
difference fails the job.

NULL and empty texts have no ids and decode to the empty text.  Repeated rows are
encoded once each, an empty table gives an empty result, and other columns are not
read, whatever their names.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space in pieces
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
WORD_START = re.compile(f"(?<=[^{SPACE}]){SPACE}")
SLICE = 1 << 20  # characters that are split into words at once
SHORT = 64  # characters; longer words are not remembered
CACHED_WORDS = 500_000
MERGED_WORDS = 1 << 13  # at once
CHECKED_WORDS = 200  # in one text for the library
NO_SYMBOL = (1 << 21) - 1  # above all ids and characters


def _packed(ids: Iterable[int]) -> bytes:
    return array("i", ids).tobytes()


class PieceEncoder(dict):
    """Ids of whole texts under the model file at ``path``; as a dictionary, the
    ids of the words seen so far, as bytes of 32-bit numbers."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = model = SentencePieceProcessor(model_file=path)
        pieces = {model.id_to_piece(i): i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i))}
        self.bytes = {int(piece[1:-1], 16): i for piece, i in pieces.items() if model.is_byte(i)}
        self.ids = {piece: i for piece, i in pieces.items() if not model.is_byte(i)}
        self.cost = {piece: -model.get_score(i) for piece, i in self.ids.items()}
        self.pairs = {piece[at : at + 2] for piece in self.ids for at in range(len(piece) - 1)}
        self.fresh: list[str] = []
        joins_words = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        if joins_words or len(self.bytes) < 256 or model.normalize("a") != f"{SPACE}a":
            raise ValueError(f"{path} is no vocabulary of words that start with a space, with bytes for the rest")
        self._number_symbols()

    def _number_symbols(self) -> None:
        """Number pieces by their ids and other characters above them, and list the
        pairs of symbols that form a piece."""
        self.size = len(self.library)
        self.symbols = np.arange(self.size, self.size + 0x110000)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        joined = {NO_SYMBOL << 21 | NO_SYMBOL: NO_SYMBOL}
        for piece, i in self.ids.items():
            for at in range(1, len(piece)):
                left, right = (self.symbols[ord(s)] if len(s) == 1 else self.ids.get(s) for s in (piece[:at], piece[at:]))
                if left is not None and right is not None:
                    joined[int(left) << 21 | int(right)] = i
        self.joins = np.array(sorted(joined))
        self.joined = np.array([joined[pair] for pair in self.joins.tolist()])
        self.join_cost = np.array([-self.library.get_score(i) if i != NO_SYMBOL else np.inf for i in self.joined.tolist()], np.float32)

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where pairs of symbols are listed; the last place for those that form no piece."""
        pair = left << 21 | right
        at = self.joins.searchsorted(pair)
        return np.where(self.joins[at] == pair, at, len(self.joins) - 1)

    def _merge_rows(self, symbols: np.ndarray) -> np.ndarray:
        """The symbols of each row that are left when its agenda is empty.  Rows end
        with at least one ``NO_SYMBOL``, before and after."""
        merged = np.full_like(symbols, NO_SYMBOL)
        rows, agenda = np.arange(len(symbols)), np.full(symbols.shape, np.inf, np.float32)
        agenda[:, :-1] = self.join_cost[self._find(symbols[:, :-1], symbols[:, 1:])]
        while len(rows):
            best = agenda.argmin(1)
            more = agenda[np.arange(len(rows)), best] < np.inf
            merged[rows[~more], : symbols.shape[1]] = symbols[~more]
            rows, symbols, agenda, best = rows[more], symbols[more], agenda[more], best[more]
            row = np.arange(len(rows))
            symbols[row, best] = self.joined[self._find(symbols[row, best], symbols[row, best + 1])]
            left = np.ones(symbols.shape, bool)
            left[row, best + 1] = False
            shape = len(rows), symbols.shape[1] - 1
            symbols, agenda = symbols[left].reshape(shape), agenda[left].reshape(shape)
            for at in (best, best - 1):  # before the first symbol comes the last one, which joins nothing
                agenda[row, at] = self.join_cost[self._find(symbols[row, at], symbols[row, at + 1])]
        return merged

    def learn(self, words: Iterable[str]) -> None:
        """Encode and remember words of at most ``SHORT`` characters."""
        words = sorted(words, key=len)
        for first in range(0, len(words), MERGED_WORDS):
            some = words[first : first + MERGED_WORDS]
            width = len(some[-1]) + 1
            codes = np.frombuffer("".join([word.ljust(width) for word in some]).encode("utf-32-le"), np.uint32)
            symbols = self.symbols[codes].reshape(-1, width)
            symbols[np.arange(width) >= np.array([*map(len, some)])[:, None]] = NO_SYMBOL
            symbols = self._merge_rows(symbols)
            used = symbols != NO_SYMBOL
            ids = symbols[used].astype(np.int32).tobytes()
            ends = (4 * used.sum(1).cumsum()).tolist()
            self.update(zip(some, [ids[a:b] for a, b in zip([0, *ends], ends)]))
            for row in np.flatnonzero((used & (symbols >= self.size)).any(1)).tolist():
                self[some[row]] = _packed(chain.from_iterable(map(self._with_bytes, symbols[row, used[row]].tolist())))
        self.fresh += words

    def _with_bytes(self, symbol: int) -> Iterable[int]:
        return [symbol] if symbol < self.size else map(self.bytes.get, chr(symbol - self.size).encode())

    def __missing__(self, word: str) -> bytes:
        """Ids of a long word, cut where no piece can reach across."""
        cuts = [at for at in range(1, len(word)) if word[at - 1 : at + 1] not in self.pairs]
        symbols = chain.from_iterable(self.merge(word[a:b]) for a, b in zip([0, *cuts], [*cuts, len(word)]))
        return _packed(chain.from_iterable([self.ids[s]] if s in self.ids else map(self.bytes.get, s.encode()) for s in symbols))

    def merge(self, text: str) -> list[str]:
        """The symbols of a long run that are left when the agenda, a heap, is empty."""
        symbols, cost = list(text), self.cost
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        pairs = enumerate(map(str.__add__, symbols, symbols[1:]))
        agenda = [(cost[pair], at, pair) for at, pair in pairs if pair in cost]
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            right = after[left]
            if not symbols[left] or right == len(symbols) or symbols[left] + symbols[right] != pair:
                continue  # one of the two has been joined to another symbol
            symbols[left], symbols[right] = pair, ""
            after[left] = following = after[right]
            if following < len(symbols):
                before[following] = left
                if (joined := pair + symbols[following]) in cost:
                    heappush(agenda, (cost[joined], left, joined))
            if (previous := before[left]) >= 0 and (joined := symbols[previous] + pair) in cost:
                heappush(agenda, (cost[joined], previous, joined))
        return [symbol for symbol in symbols if symbol]

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]

    def encode_all(self, texts: Iterable[str]) -> list[np.ndarray]:
        slices, ids, waiting, size = [], [], [], 0
        for text in texts:
            slices.append(0)
            for part in _slices(self.library.normalize(text)):
                waiting.append(WORD.findall(part))
                slices[-1] += 1
                size += len(part)
                if size >= SLICE:
                    ids += self._look_up(waiting)
                    waiting, size = [], 0
        parts = iter(ids + self._look_up(waiting))
        return [np.frombuffer(b"".join(islice(parts, count)), np.int32) for count in slices]

    def _look_up(self, parts: list[list[str]]) -> list[bytes]:
        self.learn(word for word in set().union(*parts).difference(self) if len(word) <= SHORT)
        ids = [b"".join(map(self.__getitem__, words)) for words in parts]
        self.check()
        return ids

    def check(self) -> None:
        """Compare the words new since the last check with the library's ids."""
        words = [word for word in self.fresh if word[:1] == SPACE != word]
        inner = [word for word in words if word[-1] != SPACE]  # only these can stand before others
        groups = [inner[first : first + CHECKED_WORDS] for first in range(0, len(inner), CHECKED_WORDS)]
        for group in groups + [[word] for word in words if word[-1] == SPACE]:
            ids = self.library.encode("".join(group)[1:].replace(SPACE, " "))
            if b"".join([bytes(self[word]) for word in group]) != _packed(ids):
                raise ValueError(f"the agenda's ids are not the library's for one of the words {group}")
        self.fresh.clear()
        if len(self) > CACHED_WORDS:
            self.clear()


def _slices(text: str) -> Iterator[str]:
    """The text in parts of about ``SLICE`` characters that end with words."""
    at = 0
    while len(text) - at > SLICE and (cut := WORD_START.search(text, at + SLICE)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


_encoders: dict[str, PieceEncoder] = {}


def _encoder(path: str) -> PieceEncoder:
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def encode_texts(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``, the whole text's ids without begin or end ids.

    ``model`` is the path of a model file that every executor can read.
    """

    def encode(batches):
        encoder = _encoder(model)
        for batch in batches:
            ids = encoder.encode_all(value.as_py() or "" for value in batch.column(1))
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = pa.array(np.concatenate([np.zeros(0, np.int32), *ids]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), flat)], names=["doc_id", "ids"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col(text).alias("text")).mapInArrow(
        encode, "doc_id long, ids array<int>"
    )


def decode_ids(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``, the text that the library makes of the ids."""

    def decode(batches):
        library = _encoder(model).library
        for batch in batches:
            texts = [library.decode(value.values.to_pylist()) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["doc_id", "ids", "decoded"]
            )

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded string")


def encoded_documents(spark, data_dir: str) -> DataFrame:
    """Number of ids of every document, and digests of its ids and of the text
    decoded from them, to compare two runs or tokenizers without keeping either."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return decode_ids(encode_texts(docs, model), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
