"""Packing tokenised documents into training sequences of a fixed capacity, by harmonic packing.

Class k holds the documents of which k fit a sequence but not k + 1, and a sequence of class k is made of
exactly k of them. Because a sequence only needs to know its own class and how many documents it has,
every task packs its rows alone: nothing is shuffled and nothing is searched. What the documents leave of a
sequence is filled by cutting others, first those that are longer than a sequence and are cut anyway.
"""

from __future__ import annotations

import os
import unicodedata
from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmetry.llm.textarrays import Texts, text_chunks

#: A worker that knows more words than this starts afresh, which bounds its memory (about 40 bytes each).
MAX_KNOWN_WORDS = 2_000_000

#: Documents aren't cut into pieces shorter than this part of the capacity; so much may stay padding instead.
SHORTEST_SHARE = 64

#: Ends of long documents wait to fill up sequences until they would fill so many; further ones are packed like documents.
MAX_STOCK = 64

#: How the vocabulary marks a token that ends a word.
WORD_END = "</w>"

_LETTER = np.zeros(256, bool)
_LETTER[list(b"abcdefghijklmnopqrstuvwxyz")] = True
_MARK = np.zeros(256, bool)
_MARK[list(b".,;:!?|*#$%&()\"")] = True


class WordTokenizer:
    """Token ids by word, for tokenizers that lower-case and drop white space.

    With such a vocabulary a text's ids are those of its words in a row, and a letter before a
    punctuation mark ends a token. So each different word is encoded once, and found again by its
    hash. Texts that spell out one of the tokenizer's special tokens are encoded whole.
    """

    def __init__(self, path: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith(WORD_END)]] = True
        self.end_id = end_id
        self._forget()

    def _forget(self) -> None:
        """Known words: sorted hashes, and where each word's ids lie in ``ids``."""
        self.known = np.zeros(0, np.uint64)
        self.begin, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, "<u4")

    def _encode_words(self, words: list[bytes]) -> list[list[int]]:
        """The ids of each lower-case word."""
        out: list = [None] * len(words)
        letters, others = [], []
        tokenize = self.tokenizer.model.tokenize
        for i, word in enumerate(words):
            if word.isalpha():  # for bytes: a-z alone, which nothing splits or changes
                out[i] = [t.id for t in tokenize(word.decode())]
            elif (text := word.decode()).isalpha() and text == unicodedata.normalize("NFC", text).lower():
                letters.append((i, text))
            else:
                others.append((i, text))
        # Words of letters end where a token does that ends a word, so many can share one call.
        for k in range(0, len(letters), 256):
            some = letters[k:k + 256]
            ids = np.array(self.tokenizer.encode(" ".join(t for _, t in some), add_special_tokens=False).ids)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) != len(some):  # a letter to one library that isn't to the other
                others += some
                continue
            for (i, _), found in zip(some, np.split(ids, ends[:-1])):
                out[i] = found
        for (i, _), found in zip(others, self.tokenizer.encode_batch([t for _, t in others], add_special_tokens=False)):
            out[i] = found.ids
        return out

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Add words whose hashes are sorted and not yet known."""
        ids = self._encode_words(words)
        count = np.fromiter(map(len, ids), np.int64, len(ids))
        begin = len(self.ids) + np.cumsum(count) - count
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.begin, self.count = np.insert(self.begin, at, begin), np.insert(self.count, at, count)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), "<u4", int(count.sum()))])

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each followed by the end id, and each text's offset there."""
        lower = texts.data + ((texts.data >= 65) & (texts.data <= 90)) * np.uint8(32)
        cut = np.flatnonzero(_LETTER[lower[:-1]] & _MARK[lower[1:]]) + 1
        words = Texts(np.insert(lower, cut, 32), texts.offsets + np.searchsorted(cut, texts.offsets), texts.first)
        if len(self.known) > MAX_KNOWN_WORDS:
            self._forget()
        different, where, which = np.unique(words.word_hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, different)
        new = np.ones(len(different), bool)
        new[at < len(self.known)] = self.known[at[at < len(self.known)]] != different[at < len(self.known)]
        if new.any():
            raw, (start, end) = words.data.tobytes(), words.spans
            first = where[new]
            self._learn(different[new], [raw[a:b] for a, b in zip(start[first].tolist(), end[first].tolist())])
            at = np.searchsorted(self.known, different)

        begin, count = self.begin[at][which], self.count[at][which]
        total = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(begin - total[:-1], count) + np.arange(total[-1])]
        ends = total[words.word_first]  # ids before each text, without end ids
        ids = np.insert(ids, ends[1:], self.end_id)
        return self._with_special(texts, ids, ends + np.arange(texts.n + 1))

    def _with_special(self, texts: Texts, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts again, and whole, that contain a special token's spelling."""
        raw = texts.data.tobytes()
        if not any(s in raw for s in self.special):
            return ids, offsets
        parts = []
        for i in range(texts.n):
            text = raw[texts.offsets[i]:texts.offsets[i + 1]]
            if any(s in text for s in self.special):
                whole = self.tokenizer.encode(text.decode(), add_special_tokens=False).ids
                parts.append(np.array([*whole, self.end_id], "<u4"))
            else:
                parts.append(ids[offsets[i]:offsets[i + 1]])
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


_TOKENIZERS: dict[tuple, WordTokenizer] = {}


class _Packer:
    """Fills the sequences of one task. A piece is (document id, start, ids as bytes, document tokens)."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.shortest = max(1, capacity // SHORTEST_SHARE)
        self.open: dict[int, list[tuple]] = defaultdict(list)
        self.filler: deque[tuple] = deque()
        self.stock = 0  # tokens in filler
        self.out: list[tuple] = []

    def add(self, doc_id, ids: bytes) -> None:
        tokens, start = len(ids) // 4, 0
        while tokens - start > self.capacity:
            self._close([(doc_id, start, ids[4 * start:4 * (start + self.capacity)], tokens)])
            start += self.capacity
        piece = (doc_id, start, ids[4 * start:], tokens)
        # The ends of long documents are cut already, so they fill up sequences before others are cut for it.
        if self.stock < (MAX_STOCK if start else 1) * self.capacity:
            self.filler.append(piece)
            self.stock += tokens - start
            return
        fits = self.capacity // (tokens - start)
        waiting = self.open[fits]
        waiting.append(piece)
        if len(waiting) == fits:
            self.open[fits] = []
            self._fill(waiting)

    def _fill(self, pieces: list[tuple]) -> None:
        """Fill what the pieces of a class leave of a sequence; a rest that only crumbs would fill becomes padding."""
        room = self.capacity - sum(len(p[2]) for p in pieces) // 4
        skipped = 0
        while room >= self.shortest and skipped < min(8, len(self.filler)):
            doc_id, start, ids, tokens = self.filler.popleft()
            taken = length = len(ids) // 4
            if length > room:
                taken = min(room, max(length - self.shortest, 0))
                if taken < self.shortest:  # too short to be cut
                    self.filler.append((doc_id, start, ids, tokens))
                    skipped += 1
                    continue
                self.filler.appendleft((doc_id, start + taken, ids[4 * taken:], tokens))
            pieces.append((doc_id, start, ids[:4 * taken], tokens))
            room -= taken
            self.stock -= taken
        self._close(pieces)

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, tokens in pieces:
            self.out.append((doc_id, start, len(ids) // 4, ids, tokens, self.sequence, offset))
            offset += len(ids) // 4
        self.sequence += 1

    def finish(self) -> None:
        """Pack what waits in sequences that never filled: in a row, the last ones at powers of two."""
        pieces = [*(p for fits in sorted(self.open) for p in self.open[fits]), *self.filler]
        left = sum(len(p[2]) for p in pieces) // 4
        row, room = [], 0
        for doc_id, start, ids, tokens in pieces:
            while ids:
                if not room:
                    room = min(self.capacity, 1 << (left.bit_length() - 1)) if left < self.capacity else self.capacity
                    left -= room
                taken, ids = ids[:4 * room], ids[4 * room:]
                row.append((doc_id, start, taken, tokens))
                start += len(taken) // 4
                room -= len(taken) // 4
                if not room:
                    self._close(row)
                    row = []

    def take(self, names: list[str], id_type: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*self.out)) or [()] * len(names)
        self.out = []
        kinds = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token sequences of at most ``capacity`` ids, as one row per piece of a document.

    Each document is its text's ids and then ``end_id``; a null or empty text is the end id alone.
    Returns the id, ``start`` (ids of the document before the piece), ``length``, ``ids`` (binary,
    little-endian unsigned 32-bit), ``doc_tokens`` (ids of the whole document), ``sequence_id`` and ``offset`` (the
    piece's place in the sequence, without gaps from 0). Every id of every row is in exactly one piece;
    repeated rows are packed as often as they occur, other columns are ignored. A sequence is shorter
    than the capacity by a few ids of padding, or a power of two long.

    ``tokenizer_path`` names a vocabulary of the ``tokenizers`` library, on every machine, that lower-cases and
    drops white space. Numbers of sequences depend on how the rows are split into tasks.
    """
    names = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = (tokenizer_path, end_id)
        if key not in _TOKENIZERS:
            _TOKENIZERS[key] = WordTokenizer(*key)
        packer = _Packer(capacity, TaskContext.get().partitionId() << 33)
        id_type = None
        for batch in batches:
            id_type = batch.column(0).type
            for texts in text_chunks(batch.column(1)):
                ids, offsets = _TOKENIZERS[key].encode(texts)
                flat, offsets = ids.tobytes(), (offsets * 4).tolist()
                for i, doc_id in enumerate(batch.column(0).slice(texts.first, texts.n).to_pylist()):
                    packer.add(doc_id, flat[offsets[i]:offsets[i + 1]])
                yield packer.take(names, id_type)
        packer.finish()
        if packer.out:
            yield packer.take(names, id_type)

    frame = documents.select(F.col(id_col), F.col(text_col))
    kind = documents.schema[id_col].dataType.simpleString()
    return frame.mapInArrow(of_batches, f"`{id_col}` {kind}, start long, length long, ids binary, doc_tokens long, "
                                        "sequence_id long, offset long")


def packed_documents(spark, data_dir: str) -> DataFrame:
    """Every piece of the packed documents with a checksum of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"), path)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
