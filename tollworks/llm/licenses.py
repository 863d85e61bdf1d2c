"""Name the licences that documents state, by the sentences they are worded in.

A text is cut into sentences, each is reduced to lower-case words and searched for known
licence wordings.  A licence is then recognised where the identifiers found in a text, in
their order, hold the sequence that one of its rules asks for.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tollworks.llm.corpus import id_and_text, table, text_slices

#: Licence sentences, or telling parts of them, by identifier, reduced to lower-case words and numbers.
#: None goes across a colon or semicolon, since these end a sentence.
SENTENCES = {
    "mit-name": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-title": "mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                 "associated documentation files the software to deal in the software without restriction including "
                 "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
                 "copies of the software and to permit persons to whom the software is furnished to do so subject to "
                 "the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the software",
    "apache-name": "licensed under the apache license version 2 0",
    "apache-the": "licensed under the apache license version 2 0 the license",
    "apache-comply": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "apache-title": "apache license version 2 0 january 2004",
    "isc-grant": "distribute this software for any purpose with or without fee is hereby granted provided that the "
                 "above copyright notice and this permission notice appear in all copies",
    "mpl-form": "this source code form is subject to the terms of the mozilla public license",
    "mpl-name": "mozilla public license version 2 0",
    "mpl-secondary": "means either the gnu general public license version 2 0 the gnu lesser general public license "
                     "version 2 1 the gnu affero general public license version 3 0 or any later versions of those "
                     "licenses",
    "gnu-sample": "how to apply these terms to your new",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted "
                 "provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and "
                  "the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions "
                  "and the following disclaimer in the documentation and or other materials provided with the "
                  "distribution",
    "bsd-endorse": "may be used to endorse or promote products derived from this software without specific prior "
                   "written permission",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by": "licensed under cc by 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
}
#: Name, words before "general public license", and version of the GNU licences.
GNU = (("GPL", "", "2.0"), ("GPL", "", "3.0"), ("LGPL", "lesser ", "2.1"), ("LGPL", "lesser ", "3.0"),
       ("AGPL", "affero ", "3.0"))


def gnu_wordings() -> tuple[dict[str, str], list[tuple[str | None, tuple[str, ...]]]]:
    """Sentences and rules of the GNU licences: by name and version, and by the notice in source files.

    The sample notice at the end of a licence's own text states nothing, so it is taken away first.
    """
    sentences, samples, rules = {}, [], []
    for name, kind, version in GNU:
        short, number = f"{name}{version}".lower().removesuffix(".0"), version.replace(".", " ")
        published, later = f"{name.lower()}-published", f"gnu{version.removesuffix('.0')}-later"
        sentences[published] = f"gnu {kind}general public license as published by the free software foundation"
        sentences[later] = f"either version {number.removesuffix(' 0')} of the license or at your option any later version"
        samples.append((None, ("gnu-sample", published, later)))
        rules.append((f"{name}-{version}-or-later", (published, later)))
        for i, words in enumerate(dict.fromkeys(
                f"{mark}{n}" for mark in ("version ", "v") for n in (number.removesuffix(" 0"), number))):
            end = f"-{i}" if i else ""
            named = f"gnu {kind}general public license {words}"
            sentences |= {f"{short}-name{end}": named, f"{short}-name-later{end}": f"{named} or later",
                          f"{short}-name-any{end}": f"{named} or any later version"}
            rules += [(f"{name}-{version}-only", (f"{short}-name{end}",)),
                      (f"{name}-{version}-or-later", (f"{short}-name-later{end}",)),
                      (f"{name}-{version}-or-later", (f"{short}-name-any{end}",))]
    return sentences, samples + rules


GNU_SENTENCES, GNU_RULES = gnu_wordings()
SENTENCES |= GNU_SENTENCES
#: Licence and the sentences that state it, in order.  Other sentences may stand between them.  A sentence
#: counts for the first rule that it fits, so longer wordings come first; a rule without a licence only uses up.
RULES = (
    ("MIT", ("mit-name",)), ("MIT", ("mit-licensed",)), ("MIT", ("mit-title", "mit-grant")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("Apache-2.0", ("apache-name",)), ("Apache-2.0", ("apache-the", "apache-comply")), ("Apache-2.0", ("apache-title",)),
    *GNU_RULES,
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("ISC", ("isc-grant",)), ("MPL-2.0", ("mpl-form",)), ("MPL-2.0", ("mpl-name",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)), ("CC-BY-4.0", ("cc-by",)), ("CC-BY-SA-4.0", ("cc-by-sa",)),
)
#: A mark inside a version number or web address ends no sentence.
SENTENCE_END = re.compile(r"[.!?:;](?=\s|$)|\n\s*\n")
WORDS = re.compile(r"[a-z0-9]+")


class Recognizer:
    """Looks sentences up in ``sentences`` and matches the identifiers found against ``rules``."""

    #: Every licence sentence has one of these; a text with none of them is not cut up.
    SIGNS = re.compile("licen[sc]e|permission|copyright|redistribut|how to apply", re.IGNORECASE)

    def __init__(self, sentences: dict[str, str], rules: Iterable[tuple[str | None, tuple[str, ...]]]):
        if unmarked := [name for name, text in sentences.items() if not self.SIGNS.search(text)]:
            raise ValueError(f"sentences without a word on licences or rights: {unmarked}")
        self.identifier = {text: name for name, text in sentences.items()}
        longest_first = sorted(self.identifier, key=len, reverse=True)
        self.known = re.compile(rf"\b(?:{'|'.join(longest_first)})\b" if longest_first else r"(?!)")
        self.rules = tuple(rules)

    def identifiers(self, text: str) -> list[str]:
        if not self.SIGNS.search(text):
            return []
        return [self.identifier[m[0]] for s in SENTENCE_END.split(text) if self.SIGNS.search(s)
                for m in self.known.finditer(" ".join(WORDS.findall(s.lower())))]

    def licenses(self, found: list[str]) -> list[str]:
        named, rest = [], list(found)
        for license_name, wanted in self.rules:
            while (places := in_order(rest, wanted)):
                rest = [name for i, name in enumerate(rest) if i not in places]
                if license_name and license_name not in named:
                    named.append(license_name)
        return named


def in_order(found: list[str], wanted: tuple[str, ...]) -> list[int]:
    """Places of the wanted identifiers, each after the one before; empty unless all are there."""
    places: list[int] = []
    for name in wanted:
        start = places[-1] + 1 if places else 0
        if name not in found[start:]:
            return []
        places.append(found.index(name, start))
    return places


def find_licenses(docs: DataFrame, sentences: dict[str, str] = SENTENCES,
                  rules: Iterable[tuple[str | None, tuple[str, ...]]] = RULES,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: the licences it states and the known sentences it holds, in order.

    Both lists are empty where nothing is found, and for a null or empty text.  Repeated rows
    each give a row, other columns are ignored, and an empty table gives no rows.
    """
    recognizer = Recognizer(sentences, rules)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            found = [recognizer.identifiers(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(map(recognizer.licenses, found), pa.list_(pa.string())),
                 pa.array(found, pa.list_(pa.string()))], names=["doc_id", "licenses", "sentences"])

    return id_and_text(docs, id_column, text_column).mapInArrow(
        find, "doc_id long, licenses array<string>, sentences array<string>")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences stated in every document of the corpus."""
    return find_licenses(table(spark, root, "documents"))
