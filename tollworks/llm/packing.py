"""Pack tokenized examples into training sequences with next to no padding.

Every sequence has three limits at once: tokens, segments (pieces of examples) and tokens
that bear loss.  An example goes to the open sequence whose free room points most in the
direction of the example's needs (the largest dot product of the two vectors).  An example
that fits nowhere is cut to complete a sequence.  When a task runs out of examples, what its
open sequences hold is laid out anew in full sequences and sequences of a power of two.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollworks.llm.corpus import table

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_SCHEMA = ("doc_id long, start long, length long, loss_tokens long, ids_crc32 long, doc_tokens long, "
                "sequence_id long, offset long, sequence_length long")
ID_BYTES = 4
#: Texts with these go to the tokenizer whole: its special tokens, and separators that
#: str.split takes for white space and the tokenizer does not.
NOT_BY_WORD = ("<|startoftext|>", "<|endoftext|>", "\x1c", "\x1d", "\x1e", "\x1f")
#: The apostrophe is missing because it may begin a token of letters, as in 's.
MARKS = ".,;:!?*#$%&|()[]\"-"
WORDS_AT_ONCE = 100


class WordTokenizer:
    """Token ids of texts, as little-endian 32-bit integers.

    The vocabulary never joins characters across white space, so each distinct word is
    tokenized once and its ids are reused.
    """

    def __init__(self, path: str, remember: int = 1_500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.remember = remember

    def _direct(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids.  Words go to the tokenizer many at a time with a zero between them, which is
        quicker than one by one; a digit is always a token of its own."""
        zero = self._direct(["0"])[0]
        single = [w for w in words if not w or "0" in w]
        yield from zip(single, self._direct(single))
        joined = [w for w in words if w and "0" not in w]
        groups = [joined[i:i + WORDS_AT_ONCE] for i in range(0, len(joined), WORDS_AT_ONCE)]
        for group, ids in zip(groups, self._direct(["0".join(g) for g in groups])):
            cuts = np.flatnonzero(np.frombuffer(ids, "<u4") == np.frombuffer(zero, "<u4")[0]) * ID_BYTES
            for word, start, stop in zip(group, [0, *(cuts + ID_BYTES).tolist()], [*cuts.tolist(), len(ids)], strict=True):
                yield word, ids[start:stop]

    def _learn(self, words: list[str]) -> None:
        """Words are looked up in lower case, as the vocabulary has them, and without the marks that end
        them, which are tokens of their own after a letter.  A letter that gains a combining mark in
        lower case, as the dotted capital I does, would draw the marks after it into its token."""
        parts = []
        for word in words:
            stem, marks = word.rstrip(MARKS), ""
            if len(stem) < len(word):
                if stem.lower().isalpha():
                    marks = word[len(stem):]
                else:
                    stem = word
            parts.append((word, stem.lower() if stem.isascii() else stem, marks))
        known = self.known
        new = {stem for _, stem, _ in parts if stem not in known}
        new.update(marks for marks in {marks for *_, marks in parts} if marks not in known)
        known.update(self._word_ids(list(new)))
        for word, stem, marks in parts:
            known[word] = known[stem] + known[marks] if marks else known[stem]

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > self.remember:
            self.known.clear()
        whole = [i for i, t in enumerate(texts) if any(s in t for s in NOT_BY_WORD)]
        words = [t.split() for t in texts]
        for i in whole:
            words[i] = []
        self._learn([w for w in set().union(*words) if w not in self.known])
        ids = [b"".join(map(self.known.__getitem__, w)) for w in words]
        for i, direct in zip(whole, self._direct([texts[i] for i in whole])):
            ids[i] = direct
        return ids


@lru_cache(maxsize=1)
def tokenizer_of(path: str) -> WordTokenizer:
    """One tokenizer for all tasks that a Python worker runs, so that later tasks know the words of earlier ones."""
    return WordTokenizer(path)


@dataclass
class Piece:
    doc_id: int
    ids: bytes
    start: int
    prompt: int      # tokens of the example before the first that bears loss
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    @property
    def loss(self) -> int:
        return self.length - min(self.length, max(0, self.prompt - self.start))

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        """The first ``tokens`` tokens and the rest."""
        at = tokens * ID_BYTES
        return (Piece(self.doc_id, self.ids[:at], self.start, self.prompt, self.doc_tokens),
                Piece(self.doc_id, self.ids[at:], self.start + tokens, self.prompt, self.doc_tokens))


@dataclass
class Sequence:
    tokens: int
    segments: int
    loss: int
    pieces: list[Piece] = field(default_factory=list)

    def takes(self, piece: Piece) -> int:
        """How many of the piece's first tokens fit."""
        if not self.segments:
            return 0
        free_of_loss = piece.length - piece.loss
        return min(piece.length, self.tokens, free_of_loss + self.loss)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.tokens -= piece.length
        self.segments -= 1
        self.loss -= piece.loss

    @property
    def full(self) -> bool:
        return not (self.tokens and self.segments and self.loss)


class Packer:
    """Places pieces into at most ``open_limit`` open sequences; gives each sequence back once it is full."""

    def __init__(self, tokens: int, segments: int, loss: int, open_limit: int = 16):
        self.limits = (tokens, segments, loss)
        self.open_limit = open_limit
        self.open: list[Sequence] = []

    def _fit(self, piece: Piece) -> Sequence | None:
        tokens, segments, loss = (x * x for x in self.limits)
        best, score = None, -1.0
        for s in self.open:
            if s.takes(piece) == piece.length:
                dot = piece.length * s.tokens / tokens + s.segments / segments + piece.loss * s.loss / loss
                if dot > score:
                    best, score = s, dot
        return best

    def place(self, piece: Piece) -> Iterator[Sequence]:
        while piece.length:
            target = self._fit(piece)
            if target is None:
                if len(self.open) < self.open_limit:
                    target = Sequence(*self.limits)
                    self.open.append(target)
                else:
                    target = min(self.open, key=lambda s: s.tokens)
            fits = target.takes(piece)
            if fits:
                head, piece = piece.cut(fits)
                target.add(head)
            if target.full or not fits:
                self.open.remove(target)
                yield target

    def finish(self) -> Iterator[Sequence]:
        """Lay out what the open sequences hold: full sequences, then ever smaller powers of two."""
        left = [p for s in self.open for p in s.pieces][::-1]
        self.open = []
        total = sum(p.length for p in left)
        while left:
            size = self.limits[0] if total >= self.limits[0] else 1 << (total.bit_length() - 1)
            sequence = Sequence(size, *self.limits[1:])
            while left and not sequence.full:
                piece = left.pop()
                fits = sequence.takes(piece)
                if fits:
                    head, piece = piece.cut(fits)
                    sequence.add(head)
                    total -= fits
                if piece.length:
                    left.append(piece)
                if not fits:
                    break
            yield sequence


def pack_examples(examples: DataFrame, vocabulary: str | None = None, capacity: int = 4096,
                  max_segments: int = 512, max_loss_tokens: int | None = None, end_id: int = 2,
                  id_column: str = "doc_id", text_column: str = "text", prompt_column: str | None = None) -> DataFrame:
    """One row per piece of an example, with its place in a training sequence.

    An example is its prompt (optional, bears no loss), its text and ``end_id``.  Returns
    doc_id, start and length (the piece within its example), loss_tokens, ids_crc32 (of the
    piece's ids as little-endian 32-bit integers), doc_tokens (of the whole example),
    sequence_id, offset (within the sequence, without gaps) and sequence_length.  Each token
    lies in exactly one piece.  A null text or prompt counts as empty, and an example without
    text is its end token alone.  Repeated rows are packed like any others, other columns are
    ignored, and an empty table gives no rows.

    Nothing is shuffled: each task packs the examples it reads, holding at most 16 open
    sequences.  A task that is run again packs the same way.  ``vocabulary`` is the path of a
    tokenizer file on every machine; by default it is looked for in TOKENIZER_DIR.
    """
    limits = (capacity, max_segments, capacity if max_loss_tokens is None else max_loss_tokens)
    if min(limits) < 1:
        raise ValueError("every limit of a sequence must be at least 1")
    prompt = F.lit("") if prompt_column is None else F.coalesce(F.col(prompt_column), F.lit(""))
    inputs = examples.select(F.col(id_column).cast("long").alias("doc_id"),
                             F.coalesce(F.col(text_column), F.lit("")).alias("text"), prompt.alias("prompt"))
    end = end_id.to_bytes(ID_BYTES, "little")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))
        packer = Packer(*limits)
        number = TaskContext.get().partitionId() << 40
        columns: list[list] = [[] for _ in range(9)]

        def write(sequences: Iterator[Sequence]) -> None:
            nonlocal number
            for s in sequences:
                offset, length = 0, sum(p.length for p in s.pieces)
                for p in s.pieces:
                    for column, value in zip(columns, (p.doc_id, p.start, p.length, p.loss, zlib.crc32(p.ids),
                                                       p.doc_tokens, number, offset, length)):
                        column.append(value)
                    offset += p.length
                number += 1

        def batch() -> pa.RecordBatch:
            names = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
            out = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)
            for c in columns:
                c.clear()
            return out

        for rows in batches:
            for start in range(0, rows.num_rows, 1000):
                ids, texts, prompts = (c.to_pylist() for c in rows.slice(start, 1000).columns)
                for doc_id, text, head in zip(ids, tokenizer.encode(texts), tokenizer.encode(prompts)):
                    whole = head + text + end
                    write(packer.place(Piece(doc_id, whole, 0, len(head) // ID_BYTES, len(whole) // ID_BYTES)))
                yield batch()
        write(packer.finish())
        yield batch()

    return inputs.mapInArrow(pack, PIECE_SCHEMA)


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document of the corpus in sequences of at most 4,096 tokens."""
    return pack_examples(table(spark, root, "documents"))
