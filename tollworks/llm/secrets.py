"""Find and mask secrets in texts.

Known forms (assigned passwords and tokens, cloud access keys, long hexadecimal strings) are
found by pattern.  Other random strings give themselves away by their token count: a
vocabulary built from real text covers a word with few tokens, and needs almost one token per
two characters for a random string.  Digests and identifiers of known forms are left out of
that test.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tollworks.llm.bpe import RANK_FILE, SPLIT_PATTERN, read_ranks
from tollworks.llm.corpus import id_and_text, table, text_slices

#: Pattern, group whose length counts, and its least length.  Kinds in this order.
KNOWN_FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),  # runs are maximal, so shorter ones can be skipped while searching
}
RANDOM = "random"
KINDS = (*KNOWN_FORMS, RANDOM)

#: Shorter strings are not judged by tokens: too many rare words need as many as a random string.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
SEPARATOR = re.compile(r"[+/_=-]+")
#: Random characters that make a string a secret; a few less than its least length, for separators within it.
LEAST_RANDOM = 12
#: Hexadecimal digests of the usual lengths (MD5 to SHA-512), UUIDs, and plain numbers.
DIGEST_OR_IDENTIFIER = re.compile(
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}|[0-9_-]+)", re.IGNORECASE)
FOUND_SCHEMA = ("doc_id long, n_assign long, n_access long, n_hex long, n_random long, "
                "base_sha256 string, spans string")

Span = tuple[int, int, str]  # start, end (exclusive, in characters), kind


@lru_cache(maxsize=1)
def encoding_of(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


def known_spans(text: str) -> list[Span]:
    return [(*m.span(), kind) for kind, (pattern, group, least) in KNOWN_FORMS.items()
            for m in pattern.finditer(text) if len(m[group]) >= least]


def random_characters(string: str, encoding: tiktoken.Encoding, chars_per_token: float) -> int:
    """Characters in those parts between separators that need a token for every few characters.

    Paths, hyphenated words and chemical names need many tokens for their separators and numbers,
    but few for each word."""
    return sum(len(part) for part in SEPARATOR.split(string) if not part.isdigit()
               and len(part) < chars_per_token * len(encoding.encode_ordinary(part)))


def random_spans(text: str, encoding: tiktoken.Encoding, chars_per_token: float) -> list[Span]:
    """Long unbroken strings with enough characters that no word explains."""
    return [(*m.span(), RANDOM) for m in CANDIDATE.finditer(text) if not DIGEST_OR_IDENTIFIER.fullmatch(m[0])
            and random_characters(m[0], encoding, chars_per_token) >= LEAST_RANDOM]


def listed(spans: list[Span]) -> str:
    """``kind:start:end`` by start, then by kind, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in
                    sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1])))


def find_secrets(docs: DataFrame, rank_file: str | None = None, chars_per_token: float = 2.4,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with the secrets in its text.

    Returns doc_id, the count of each kind, ``spans`` (kind:start:end in characters, end
    exclusive, joined by commas; empty without secrets) and ``base_sha256``, the digest of
    the part of that list found by known forms.  A null text counts as empty.  Repeated rows
    each give a row, other columns are ignored, and an empty table gives no rows.
    ``rank_file`` is a path that every machine can open, by default in TOKENIZER_DIR.
    """
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoding_of(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
        for ids, texts in text_slices(batches):
            rows = []
            for text in texts:
                base, random = known_spans(text), random_spans(text, encoding, chars_per_token)
                kinds = [kind for *_, kind in base]
                rows.append((*(kinds.count(k) for k in KNOWN_FORMS), len(random),
                             hashlib.sha256(listed(base).encode()).hexdigest(), listed(base + random)))
            columns = [pa.array(ids, pa.int64()), *(pa.array(c) for c in zip(*rows))]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in FOUND_SCHEMA.split(", ")])

    return id_and_text(docs, id_column, text_column).mapInArrow(find, FOUND_SCHEMA)


def mask(text: str, spans: list[Span], mark: str = "[secret]") -> str:
    """Replace every span, or run of overlapping spans, by ``mark``."""
    out, at = [], 0
    for start, end, _ in sorted(spans):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join((*out, text[at:]))


def mask_secrets(docs: DataFrame, rank_file: str | None = None, chars_per_token: float = 2.4,
                 text_column: str = "text") -> DataFrame:
    """The same rows and columns, with every secret in the text replaced by ``[secret]``.

    Null and empty texts stay as they are.
    """
    place = docs.columns.index(text_column)
    schema = StructType(docs.schema.fields)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoding_of(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
        for batch in batches:
            texts = [t and mask(t, known_spans(t) + random_spans(t, encoding, chars_per_token))
                     for t in batch.column(place).to_pylist()]
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return docs.mapInArrow(apply, schema)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document of the corpus."""
    return find_secrets(table(spark, root, "documents"))
