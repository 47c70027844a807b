"""Licences recognised by their sentences.

Known licence sentences, and statements that name a licence, are found in the
normalised text, whatever stands before or after them and however the lines
wrap.  Their identifiers, in text order, are then matched against each
licence's ordered rules.  A GNU licence has one name for its "only" and "or
later" forms.  All of it runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.llm.corpus import documents
from faultscope.llm.names import any_of

_BSD = "redistributions {} must {} the above copyright notice this list of conditions and the following disclaimer"
_FSF = "as published by the free software foundation"
# Known licence sentences: identifier, and the sentence in lower case without punctuation.
SENTENCES = {
    "mit-title": "mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                 "documentation files the software to deal in the software without restriction including without limitation "
                 "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to "
                 "permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial "
                  "portions of the software",
    "bsd-source": _BSD.format("of source code", "retain"),
    "bsd-binary": _BSD.format("in binary form", "reproduce"),
    "bsd-advert": "all advertising materials mentioning features or use of this software must display the following",
    "bsd-endorse": "used to endorse or promote products derived from this software without specific prior written permission",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "isc-grant-2": "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted",
    "isc-notice": "provided that the above copyright notice and this permission notice appear in all copies",
    "apache-title": "apache license version 2 0 january 2004",
    "mpl-header": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "mpl-title": "mozilla public license version 2 0 1 definitions",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "cc0-title": "cc0 1 0 universal",
    "cc0-waiver": "has waived all copyright and related or neighboring rights",
    "boost-grant": "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and "
                   "accompanying documentation covered by this license",
    "zlib-warranty": "this software is provided as is without any express or implied warranty in no event will the authors be held "
                     "liable for any damages arising from the use of this software",
    "zlib-origin": "the origin of this software must not be misrepresented",
}
# Licences by the sentences that show them, in this order and with nothing known but what a pattern allows between them.
RULES = [
    ("MIT", "mit-grant (.* )?mit-notice "), ("MIT", "mit-title (.* )?mit-grant "),
    ("BSD-4-Clause", "bsd-source bsd-binary bsd-advert "), ("BSD-3-Clause", "bsd-source bsd-binary bsd-endorse "),
    ("BSD-2-Clause", "bsd-source bsd-binary (?!bsd-)"), ("ISC", "isc-grant(-2)? isc-notice "), ("0BSD", "isc-grant(-2)? (?!isc-notice)"),
    ("Apache-2.0", "apache-title "), ("MPL-2.0", "mpl-(header|title) "),
    ("Unlicense", "unlicense-grant "), ("CC0-1.0", "cc0-(title|waiver) "), ("BSL-1.0", "boost-grant "), ("Zlib", "zlib-warranty (.* )?zlib-origin "),
]
# Names by which a text states its licence, after words such as "released under".
NAMES = {
    "MIT": ["mit", "expat", "mit x11"], "ISC": ["isc"], "0BSD": ["0bsd", "zero clause bsd"], "Zlib": ["zlib"], "Unlicense": ["unlicense"],
    "BSD-2-Clause": ["bsd 2 clause", "2 clause bsd", "simplified bsd", "freebsd", "two clause bsd"],
    "BSD-3-Clause": ["bsd 3 clause", "3 clause bsd", "new bsd", "modified bsd", "revised bsd", "three clause bsd"],
    "BSD-4-Clause": ["bsd 4 clause", "4 clause bsd", "original bsd"], "BSL-1.0": ["bsl 1 0", "boost software license version 1 0", "boost software"],
    "CC0-1.0": ["cc0", "cc0 1 0", "cc0 1 0 universal", "creative commons zero", "creative commons cc0"],
}
for _family, _long, _versions in (
        ("Apache", ["apache", "apache software", "asl"], ["2.0", "1.1"]), ("MPL", ["mozilla public", "mpl"], ["2.0", "1.1"]),
        ("EPL", ["eclipse public", "epl"], ["2.0", "1.0"]), ("GPL", ["gnu general public", "gnu gpl", "gpl", "general public"], ["2.0", "3.0"]),
        ("LGPL", ["gnu lesser general public", "gnu library general public", "gnu lgpl", "lgpl", "lesser general public"], ["2.0", "2.1", "3.0"]),
        ("AGPL", ["gnu affero general public", "gnu agpl", "agpl", "affero general public"], ["3.0"])):
    for _version in _versions:
        _numbers = {_version.replace(".", " "), _version.removesuffix(".0")}
        NAMES[f"{_family}-{_version}"] = [x for n in _numbers for name in _long for lic in (name, f"{name} license") for x in (
            f"{lic} {n}", f"{lic} v{n}", f"{lic} v {n}", f"{lic} version {n}", f"{lic} {_FSF} version {n}", f"{lic} {_FSF} either version {n}",
            f"version {n} of the {lic}", f"{name}v{n}")]
for _code, _words in (("by", "attribution"), ("by-sa", "attribution sharealike"), ("by-nc", "attribution noncommercial"),
                      ("by-nd", "attribution noderivatives"), ("by-nc-sa", "attribution noncommercial sharealike"),
                      ("by-nc-nd", "attribution noncommercial noderivatives")):
    for _version in ("4.0", "3.0"):
        _n, _short = _version.replace(".", " "), _code.replace("-", " ")
        NAMES[f"CC-{_code.upper()}-{_version}"] = [f"cc {_short} {_n}", f"creative commons {_short} {_n}"] + [
            f"creative commons {w} {_n}" for w in (_words, _words.replace("sharealike", "share alike").replace("noncommercial", "non commercial"))]

NAMED = {name: licence for licence, names in NAMES.items() for name in names}
NAME = any_of(list(NAMED)) + "(?= )"
LATER = r"(?: of the license)?(?: or at your option)?(?: (?:or|any) (?:any )?(?:later|newer)(?: version)?| only)?"
STATED = (r"(?:(?<!not )(?<!a work )(?:licen[sc]ed|released|distributed|available|published|provided|offered|covered|redistribute it and or modify it)"
          r"(?: \S+){0,4}? (?:under|by)(?: (?:the|a|an|terms|and|conditions|of|either|both)){0,7}|licensetag)"
          rf" {NAME}(?: licen[sc]e)?(?:{LATER} (?:and|or|and or|with)(?: the)? {NAME}(?: licen[sc]e)?){{0,5}}")
KNOWN = f"(?<= )(?:{STATED}|{any_of(list(SENTENCES.values()))})(?= )"
HINT = r"\bMIT\b|(?i:licen[sc]e|copyright|permission|public domain|creative commons|apache|gpl|\b(?:cc0?|0?bsd|isc|mpl|epl|bsl|asl|zlib|expat)\b|[me]plv\d)"
TAG = r"(?im)(?:SPDX-License-Identifier|^\W{0,9}Licen[sc]e) *: *"


def _map(pairs: dict[str, str]) -> Column:
    return F.str_to_map(F.lit(",".join(f"{k}:{v}" for k, v in pairs.items())), F.lit(","), F.lit(":"))


def _normalised(text: Column) -> Column:
    return F.concat(F.lit(" "), F.regexp_replace(F.lower(F.regexp_replace(text, TAG, " licensetag ")), r"[^\p{L}\p{N}]+", " "), F.lit(" "))


def find_licenses(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the known ``sentences`` in text
    order, and the sorted ``licenses`` whose rules they meet.  A statement that
    names licences stands among the sentences by these names.

    Null and empty texts have neither.  Repeated rows and null ids are scanned
    like any other; other columns are not read.
    """
    known = F.regexp_extract_all(_normalised(F.col("text")), F.lit(KNOWN), F.lit(0))
    sentence = lambda s: F.element_at(_map({text: name for name, text in SENTENCES.items()}), s)
    stated = lambda s: F.transform(F.regexp_extract_all(F.concat(s, F.lit(" ")), F.lit(f"(?<= ){NAME}"), F.lit(0)),
                                   lambda name: F.element_at(_map(NAMED), name))
    names = F.flatten(F.transform(known, lambda s: F.when(sentence(s).isNotNull(), F.array(sentence(s))).otherwise(stated(s))))
    some = F.col("text").rlike(HINT)
    found = docs.select("doc_id", F.when(some, names).otherwise(F.array().cast("array<string>")).alias("sentences"))
    sequence = F.concat(F.lit(" "), F.array_join("sentences", " "), F.lit(" "))
    met = F.array(*[F.when(sequence.rlike(f" {rule}"), F.lit(name)) for name, rule in RULES])
    named = F.filter("sentences", lambda s: s.isin(list(NAMES)))
    return found.withColumn("licenses", F.array_sort(F.array_distinct(F.concat(F.array_compact(met), named))))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences stated in all documents."""
    return find_licenses(documents(spark, root))
