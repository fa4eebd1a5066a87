"""Encoding text with a merge-type SentencePiece vocabulary, and decoding it.

A text starts as single characters. An agenda holds every adjacent pair of symbols
whose concatenation is a piece of the vocabulary; the pair with the highest score is
merged, the leftmost of equal ones, until the agenda is empty. As no piece goes on
after the end of a word, words are encoded one by one, each distinct word once: short
ones together, as rows of a matrix in which each step merges the best pair of every
row, and long ones by a heap. In each Arrow batch, the words that are new are also
encoded by the sentencepiece library, which must agree.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

_SPACE = "▁"
_NONE = np.iinfo(np.int32).max
_SHIFT = 22  # symbols are below 2 ** 22
_SEGMENT = re.compile(" +[^ ]+| +$")
_WIDTHS = (6, 9, 12, 16, 24, 64)
_REMEMBERED = 75_000
_CELLS = 300_000  # symbols merged at once
_TEXTS = 500


class MergeTable:
    """The pairs of symbols that a vocabulary merges, by the order in which it does."""

    def __init__(self, processor: sentencepiece.SentencePieceProcessor) -> None:
        size = processor.get_piece_size()
        pieces = {processor.id_to_piece(i): i for i in range(size)
                  if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))}
        if any(re.search(f"[^{_SPACE}]{_SPACE}", p) for p in pieces):
            raise ValueError("a piece goes on after the end of a word")
        self.byte_ids = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(processor.is_byte, self.byte_ids)):
            raise ValueError("the vocabulary has no bytes for unknown characters")
        # A character that is no piece is the symbol size + its code point.
        self.size, self.characters = size, np.arange(size, size + 0x110000, dtype=np.int32)
        for piece, number in pieces.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = number
        scores = {i: processor.get_score(i) for i in pieces.values()}
        order = {s: k for k, s in enumerate(sorted(set(scores.values()), reverse=True))}
        self.pairs: dict[int, tuple[int, int]] = {}
        for piece, number in pieces.items():
            for cut in range(1, len(piece)):
                left, right = (pieces.get(x, int(self.characters[ord(x)]) if len(x) == 1 else None)
                               for x in (piece[:cut], piece[cut:]))
                if left is not None and right is not None:
                    self.pairs[left << _SHIFT | right] = order[scores[number]], number
        self._keys = np.full(1 << 20, -1, np.int64)
        self._values = np.full((2, 1 << 20), _NONE, np.int32)
        for key, value in self.pairs.items():
            at = int(self._slots(np.array([key]))[0])
            while self._keys[at] >= 0:
                at = (at + 1) % len(self._keys)
            self._keys[at], self._values[:, at] = key, value

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order and merged piece of each pair; the largest integer where there is none."""
        keys = np.where((left >= 0) & (right >= 0), left.astype(np.int64) << _SHIFT | right, -2)
        slots = self._slots(keys)
        found = self._keys[slots]
        open_ = np.nonzero((found != keys) & (found >= 0))
        while len(open_[0]):
            slots[open_] = (slots[open_] + 1) % len(self._keys)
            found = self._keys[slots[open_]]
            open_ = tuple(x[(found != keys[open_]) & (found >= 0)] for x in open_)
        return tuple(np.where(self._keys[slots] == keys, self._values[:, slots], _NONE))

    def merge_rows(self, symbols: np.ndarray) -> np.ndarray:
        """Merge each row of ``symbols``, which -1 fills up at the end."""
        result = np.full_like(symbols, -1)
        rows, columns = np.arange(len(symbols)), np.arange(symbols.shape[1])
        orders = np.full(symbols.shape, _NONE, np.int32)
        orders[:, :-1] = self.look_up(symbols[:, :-1], symbols[:, 1:])[0]
        while len(rows):
            best = orders.argmin(axis=1)
            live = orders[np.arange(len(rows)), best] != _NONE
            if not live.all():
                result[rows[~live]] = symbols[~live]
                rows, symbols, orders, best = rows[live], symbols[live], orders[live], best[live]
                if not len(rows):
                    break
            at = np.arange(len(rows))
            merged = self.look_up(symbols[at, best], symbols[at, best + 1])[1]
            take = np.minimum(columns + (columns > best[:, None]), len(columns) - 1)
            symbols, orders = (np.take_along_axis(x, take, axis=1) for x in (symbols, orders))
            symbols[:, -1], orders[:, -1] = -1, _NONE
            symbols[at, best] = merged
            after = np.minimum(best + 1, len(columns) - 1)
            orders[at, best] = self.look_up(symbols[at, best], symbols[at, after])[0]
            before = np.flatnonzero(best > 0)
            left = best[before] - 1
            orders[before, left] = self.look_up(symbols[before, left], symbols[before, left + 1])[0]
        return result

    def merge_one(self, symbols: Sequence[int]) -> list[int]:
        """Merge one sequence of any length with a heap as agenda."""
        symbols = list(symbols)
        before, after = list(range(-1, len(symbols) - 1)), [*range(1, len(symbols)), -1]
        agenda: list[tuple[int, int, int, int, int]] = []

        def propose(left: int, right: int) -> None:
            if left >= 0 and right >= 0:
                found = self.pairs.get(symbols[left] << _SHIFT | symbols[right])
                if found:
                    heapq.heappush(agenda, (found[0], left, right, symbols[left], symbols[right]))

        for i in range(1, len(symbols)):
            propose(i - 1, i)
        while agenda:
            _, left, right, first, second = heapq.heappop(agenda)
            if symbols[left] != first or symbols[right] != second or after[left] != right:
                continue  # one of the two has been merged since
            symbols[left] = self.pairs[first << _SHIFT | second][1]
            symbols[right] = -1
            after[left] = after[right]
            if after[right] >= 0:
                before[after[right]] = left
            propose(before[left], left)
            propose(left, after[left])
        return [s for s in symbols if s >= 0]

    def ids(self, symbols: Sequence[int]) -> list[int]:
        """Vocabulary ids; characters that are no piece become the ids of their bytes."""
        found = []
        for s in symbols:
            found.extend([s] if s < self.size else
                         [self.byte_ids[b] for b in chr(s - self.size).encode("utf-8", "surrogatepass")])
        return found


class PieceEncoder:
    """Encodes texts with the vocabulary in ``model``, the content of a SentencePiece model file."""

    def __init__(self, model: bytes) -> None:
        self.model = model
        self._table: MergeTable | None = None

    def __getstate__(self) -> dict:
        return {"model": self.model, "_table": None}

    def _load(self) -> None:
        if self._table is None:
            self.processor = sentencepiece.SentencePieceProcessor(model_proto=self.model)
            self._table = MergeTable(self.processor)
            self._known: dict[str, bytes] = {}
            self._older: dict[str, bytes] = {}
            self._ends = [np.array([i], "<u4").tobytes() for i in (self.processor.bos_id(), self.processor.eos_id())]

    def _learn(self, words: list[str]) -> None:
        """Encode words that are not known yet, and hold them against the library."""
        table, lengths = self._table, np.fromiter(map(len, words), np.int64, len(words)) + 1
        done = np.zeros(len(words), bool)
        encoded: list[bytes] = [b""] * len(words)
        for width in _WIDTHS:
            chosen = np.flatnonzero(~done & (lengths <= width))
            done[chosen] = True
            for some in np.array_split(chosen, len(chosen) * width // _CELLS + 1):
                if not len(some):
                    continue
                text = "".join(_SPACE + words[i] for i in some).replace(" ", _SPACE)
                symbols = np.full((len(some), width), -1, np.int32)
                symbols[np.arange(width) < lengths[some, None]] = table.characters[
                    np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")]
                merged = table.merge_rows(symbols)
                sizes = (merged >= 0).sum(axis=1)
                data, ends = merged[merged >= 0].astype("<u4").tobytes(), 4 * np.cumsum(sizes)
                strange = (merged >= table.size).any(axis=1)
                for i, start, end in zip(some.tolist(), (ends - 4 * sizes).tolist(), ends.tolist()):
                    encoded[i] = data[start:end]
                for row in np.flatnonzero(strange):
                    encoded[some[row]] = np.array(table.ids(merged[row][: sizes[row]].tolist()), "<u4").tobytes()
        for i in np.flatnonzero(~done):
            text = (_SPACE + words[i]).replace(" ", _SPACE)
            symbols = table.characters[[ord(c) for c in text]].tolist()
            encoded[i] = np.array(table.ids(table.merge_one(symbols)), "<u4").tobytes()
        expected = self.processor.encode(words, num_threads=1)
        flat = np.fromiter(chain.from_iterable(expected), "<u4").tobytes()
        if flat != b"".join(e for w, e in zip(words, encoded) if w):  # the library gives an empty text no id
            wrong = next(w for w, e, x in zip(words, encoded, expected) if w and e != np.array(x, "<u4").tobytes())
            raise ValueError(f"the sentencepiece library encodes {wrong!r} differently")
        self._known.update(zip(words, encoded))

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """For each text its ids as little-endian 32-bit integers, between those of begin and end."""
        self._load()
        split = []
        for text in texts:
            text = (text or "").replace(_SPACE, " ")
            if not text:
                split.append([])
            elif "  " in text or text[0] == " ":
                split.append([s[1:] for s in _SEGMENT.findall(" " + text)])
            else:
                split.append(text.split(" "))
        if len(self._known) > _REMEMBERED:  # forget the words that have not come up since the last time
            self._known, self._older = {}, self._known
        new = set().union(*split).difference(self._known)
        again = new.intersection(self._older)
        self._known.update((w, self._older[w]) for w in again)
        new -= again
        if new:
            self._learn(list(new))
        begin, end = self._ends
        look_up = self._known.__getitem__
        return [begin + b"".join(map(look_up, words)) + end for words in split]

    def decode(self, encoded: Sequence[bytes]) -> list[str]:
        """The library's text for each sequence of ids."""
        self._load()
        return self.processor.decode([np.frombuffer(e, "<u4").tolist() for e in encoded], num_threads=1)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``token_ids`` (little-endian 32-bit integers) and ``decoded`` text, in place of such columns.

    A null text is encoded as an empty one, which has the begin and end ids only. The
    model file is read once, on the driver.
    """
    with open(model_file, "rb") as file:
        encoder = docs.sparkSession.sparkContext.broadcast(PieceEncoder(file.read()))
    kept = docs.drop("token_ids", "decoded")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _TEXTS):
                batch = whole.slice(at, _TEXTS)
                ids = encoder.value.encode(batch["text"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(ids, pa.binary()), pa.array(encoder.value.decode(ids), pa.string())],
                    names=[*batch.schema.names, "token_ids", "decoded"])

    return kept.mapInArrow(encode, StructType([*kept.schema.fields, StructField("token_ids", BinaryType()),
                                               StructField("decoded", StringType())]))


def document_pieces(spark: SparkSession, tables: str, model_file: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text for every document.

    The vocabulary is ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR`` unless a file is given.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return encode_pieces(docs, model_file).select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
