"""Packing of tokenized documents into fixed-size training sequences of even cost."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from coinlake.llm.batches import release_memory
from coinlake.llm.words import words

#: Tokens that are packed together; documents of one window share sequences only with each other.
WINDOW_TOKENS = 2_000_000

#: Distinct words a task remembers the ids of.
KNOWN_WORDS = 2_000_000

#: Texts with a word of more bytes are tokenized whole, as hashes of such words aren't safe to tell them apart.
LONGEST_WORD = 500


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each worker process, so that tasks share the words it knows."""
    return WordTokenizer(path)


class WordTokenizer:
    """Token ids of texts, by way of each distinct word's ids.

    For vocabularies that fold A-Z, drop white space and never join tokens across it; then a text's
    ids are those of its words, one after another. Texts that hold one of the vocabulary's special
    tokens are tokenized whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = (token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        self.special = "|".join(map(re.escape, added)) or "$^x"
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.empty(0, np.uint64)
        self.first = np.empty(0, np.int64)
        self.count = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _encode(self, text: str, spell_out: bool = False) -> list[int]:
        """Ids of a text; `spell_out` takes special tokens for ordinary letters."""
        self.tokenizer.encode_special_tokens = spell_out
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        """Add words in order of their hashes."""
        made = [self._encode(text, spell_out=True) for text in texts]
        count = np.array([len(x) for x in made], dtype=np.int64)
        first = len(self.ids) + np.cumsum(count) - count
        self.ids = np.concatenate([self.ids, np.array([i for x in made for i in x], dtype=np.uint32)])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.first, self.count = (np.insert(old, at, new) for old, new in (
            (self.hashes, hashes), (self.first, first), (self.count, count)))

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Yield the ids of each text; a null text has none."""
        special = pc.match_substring_regex(column, self.special).fill_null(False).to_numpy(zero_copy_only=False)
        for found in words(column):
            whole = special[found.first_row:found.first_row + len(found.bounds) - 1].copy()
            whole[np.searchsorted(found.bounds, np.flatnonzero(found.ends - found.starts > LONGEST_WORD), side="right") - 1] = True
            distinct, sample, which = np.unique(found.hashes, return_index=True, return_inverse=True)
            if len(self.hashes) > KNOWN_WORDS:
                self._forget()
            at = np.searchsorted(self.hashes, distinct)
            known = np.append(self.hashes, np.uint64(0))[at] == distinct
            known &= at < len(self.hashes)
            if not known.all():
                new = sample[~known]
                data = found.data.tobytes()
                self._learn(distinct[~known], [data[a:b].decode("utf-8", "replace") for a, b in
                                               zip(found.starts[new], found.ends[new], strict=True)])
                at = np.searchsorted(self.hashes, distinct)
            count = self.count[at][which]
            ends = np.cumsum(count)
            places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[at][which] - ends + count, count)
            ids = self.ids[places]
            borders = np.concatenate([[0], ends])[found.bounds]
            for i, (a, b) in enumerate(zip(borders[:-1], borders[1:], strict=True)):
                if whole[i]:
                    yield np.array(self._encode(column[found.first_row + i].as_py()), dtype=np.uint32)
                else:
                    yield ids[a:b]


def pack(lengths: np.ndarray, capacity: int, context: float) -> list[tuple[int, int, int, int, int]]:
    """Assign documents of these lengths to sequences; return (document, start, length, sequence, offset).

    A piece costs its length plus length squared over `context`. The longest piece comes first and
    goes to the cheapest sequence with room for it. Where none has room, the emptiest takes what fits
    and the rest waits its turn. Sequences hold `capacity` tokens; those for the remainder are powers
    of two, so that all end up full.
    """
    total = int(lengths.sum())
    rest = total % capacity
    rooms = [capacity] * (total // capacity) + [1 << i for i in reversed(range(rest.bit_length())) if rest >> i & 1]
    room, size = np.array(rooms, dtype=np.int64), np.array(rooms, dtype=np.int64)
    cost = np.zeros(len(rooms))
    pieces, waiting, used = [], {}, 0

    def put(document: int, start: int, length: int, sequence: int) -> None:
        pieces.append((document, start, length, sequence, int(size[sequence] - room[sequence])))
        room[sequence] -= length
        cost[sequence] += length + length * length / context

    for document, length in enumerate(lengths.tolist()):
        start = 0
        while length - start >= capacity:
            put(document, start, capacity, used)
            start, used = start + capacity, used + 1
        if length > start:
            waiting.setdefault(length - start, []).append((document, start))
    for length in range(capacity, 0, -1):
        for document, start in waiting.pop(length, ()):
            fits = np.flatnonzero(room >= length)
            if len(fits):
                put(document, start, length, int(fits[cost[fits].argmin()]))
            else:
                sequence = int(room.argmax())
                part = int(room[sequence])
                put(document, start, part, sequence)
                waiting.setdefault(length - part, []).append((document, start + part))
    return pieces


def pack_documents(documents: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 4096, end_id: int = 2, context: float | None = None) -> DataFrame:
    """Return one row for each piece of a document, with its token ids and its place in a sequence.

    `ids` holds little-endian unsigned 32-bit ids; `start` counts the document's ids before the
    piece, `doc_tokens` all of them with the closing `end_id`. Each id is in one piece. Sequences are
    full: `capacity` tokens, or a power of two where a window of documents ends. A null text is empty
    and has the closing id alone. Documents are packed where they are read, without a shuffle, and a
    task that runs again packs them alike. `tokenizer_path` is by default `word_bpe_49k.json` in the
    folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    source = documents.select(id_col, F.col(text_col).cast("string"))
    schema = T.StructType([source.schema[0]] + [T.StructField(n, T.LongType()) for n in
                          ("start", "length", "doc_tokens", "sequence_id", "offset")] + [T.StructField("ids", T.BinaryType())])

    id_type = to_arrow_type(source.schema[0].dataType)

    def run(batches):
        tokenizer = word_tokenizer(path)
        sequences = TaskContext.get().partitionId() << 40
        keys, texts, tokens = [], [], 0
        for batch in batches:
            for key, ids in zip(batch.column(0), tokenizer.encode(batch.column(1)), strict=True):
                keys.append(key.as_py())
                texts.append(np.append(ids, np.uint32(end_id)).astype("<u4"))
                tokens += len(texts[-1])
                if tokens >= WINDOW_TOKENS:
                    made, used = table(keys, texts, sequences)
                    yield from made
                    sequences, keys, texts, tokens = sequences + used, [], [], 0
                    release_memory()
        if keys:
            yield from table(keys, texts, sequences)[0]
        release_memory()

    def table(keys: list, texts: list[np.ndarray], first: int):
        lengths = np.array([len(t) for t in texts])
        pieces = pack(lengths, capacity, context or capacity)
        document, start, length, sequence, offset = (np.array(x) for x in zip(*pieces, strict=True))
        ids = [texts[d][s:s + n].tobytes() for d, s, n, _, _ in pieces]
        made = pa.table([pa.array(keys, id_type).take(pa.array(document)), pa.array(start), pa.array(length), pa.array(lengths[document]),
                         pa.array(sequence + first), pa.array(offset), pa.array(ids, pa.binary())], names=schema.fieldNames())
        return made.to_batches(max_chunksize=2000), int(sequence.max()) + 1

    return source.mapInArrow(run, schema)
