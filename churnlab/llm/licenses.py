"""Licence mentions by ordered signature rules over normalised words."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.sources.tables import read_table

# Phrases whose every place is reported, with their labels.
BASE = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Label, names in running text (patterns over lower-case words), SPDX identifier without version, known versions.
# A name that contains another one's stands before it.
LICENSES = [
    ("gpl", "gnu general public license|gnu gpl|gpl", "gpl", "1.0 2.0 3.0"),
    ("lgpl", "gnu (?:lesser|library) general public license|gnu lgpl|lgpl", "lgpl", "2.0 2.1 3.0"),
    ("agpl", "gnu affero general public license|affero gpl|agpl", "agpl", "1.0 3.0"),
    ("gfdl", "gnu free documentation license|gfdl", "gfdl", "1.1 1.2 1.3"),
    ("apache", "apache (?:software )?licen[sc]e", "apache", "1.0 1.1 2.0"),
    ("mit", "mit(?: x11| expat)? licen[sc]e|expat license", "mit", ""),
    ("bsd-2-clause", "(?:2|two) clause bsd(?: licen[sc]e)?|bsd 2 clause(?: licen[sc]e)?", "bsd 2 clause", ""),
    ("bsd-3-clause", "(?:3|three) clause bsd(?: licen[sc]e)?|bsd 3 clause(?: licen[sc]e)?", "bsd 3 clause", ""),
    ("bsd", "bsd(?: style)? licen[sc]e|(?:[234] clause|new|modified|simplified) bsd(?: licen[sc]e)?", "bsd", ""),
    ("mpl", "mozilla public licen[sc]e", "mpl", "1.0 1.1 2.0"),
    ("epl", "eclipse public licen[sc]e", "epl", "1.0 2.0"),
    ("cddl", "common development and distribution licen[sc]e", "cddl", "1.0 1.1"),
    ("cpl", "common public licen[sc]e", "cpl", "1.0"),
    ("eupl", "european union public licen[sc]e", "eupl", "1.0 1.1 1.2"),
    ("artistic", "artistic licen[sc]e", "artistic", "1.0 2.0"),
    ("isc", "isc licen[sc]e", "isc", ""),
    ("zlib", "zlib(?: libpng)? licen[sc]e", "zlib", ""),
    ("bsl", "boost software licen[sc]e", "bsl", "1.0"),
    ("ofl", "(?:sil )?open font licen[sc]e", "ofl", "1.0 1.1"),
    ("osl", "open software licen[sc]e", "osl", "1.0 2.0 2.1 3.0"),
    ("odbl", "open (?:data commons open )?database licen[sc]e", "odbl", "1.0"),
    ("psf", "(?:python software foundation|psf) licen[sc]e", "psf", "2.0"),
    ("postgresql", "postgresql licen[sc]e", "postgresql", ""),
    ("php", "php licen[sc]e", "php", "3.0 3.01"),
    ("ruby", "ruby licen[sc]e", "ruby", ""),
    ("wtfpl", "do what the fuck you want to public licen[sc]e", "wtfpl", ""),
    ("unlicense", "the unlicense", "unlicense", ""),
    ("cc0", "cc0|creative commons zero", "cc0", "1.0"),
    ("cc-by-nc-sa", "cc by nc sa|creative commons attribution non ?commercial share ?alike", "cc by nc sa",
     "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc-nd", "cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s", "cc by nc nd",
     "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc", "cc by nc|creative commons attribution non ?commercial", "cc by nc", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-sa", "cc by sa|creative commons attribution share ?alike", "cc by sa", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nd", "cc by nd|creative commons attribution no ?deriv(?:ative)?s", "cc by nd", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by", "cc by|creative commons attribution", "cc by", "1.0 2.0 2.5 3.0 4.0"),
    ("proprietary", "all rights reserved", "licenseref proprietary", ""),
    ("public-domain", "(?:in|into|to) the public domain", "licenseref public domain", ""),
]

# Starts of words of which every mention of the licence has one; texts without any skip its rules.
KEYWORDS = {
    "gpl": "gpl|general public", "lgpl": "lgpl|general public", "agpl": "agpl|affero", "gfdl": "gfdl|free documentation",
    "mit": "mit li|mit x11|mit expat|expat|identifier mit",
    "isc": "isc li|identifier isc", "mpl": "mpl |mozilla", "epl": "epl |eclipse", "cddl": "cddl|common development",
    "cpl": "cpl |common public", "eupl": "eupl|european union", "bsl": "bsl |boost", "ofl": "ofl |open font",
    "osl": "osl |open software", "odbl": "odbl|database", "psf": "psf |python software", "ruby": "ruby",
    "wtfpl": "wtfpl|do what", "cc0": "cc0|commons zero", "cc-by": "cc by|commons attribution",
    "proprietary": "rights reserved|proprietary", "public-domain": "public domain",
}

# Licences whose short name with a number usually means something else, such as a version of the program.
NO_SHORT_NAME = {"php", "psf"}

# Telling sentences of licence texts and of the notices that grant them, by a phrase which each of them contains.
SENTENCES = {
    "hereby granted": [
        ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
        ("bsl-1.0", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
        ("ofl-1.1", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
        ("postgresql", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
        ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
        ("isc", "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted"),
        ("hpnd", "permission to use copy modify distribute and sell this software and its documentation for any purpose is hereby granted without fee"),
        ("ntp", "permission to use copy modify and distribute this software and its documentation for any purpose with or without fee is hereby granted"),
    ],
    "redistribution and use": [
        ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
        ("bsd", "redistribution and use in source and binary forms are permitted provided that"),
    ],
    "endorse or promote": [
        ("bsd-3-clause", "neither the names? of (?:[^ ]+ ){1,20}?may be used to endorse or promote products derived from this software"),
        ("bsd-3-clause", "the names? of (?:[^ ]+ ){1,20}?may not be used to endorse or promote products derived from this software"),
        ("apache-1.1", "must not be used to endorse or promote products derived from this software without prior written permission"),
    ],
    "advertising materials": [
        ("bsd-4-clause", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ],
    "free software foundation": [
        ("gpl-1.0", "under the terms of the gnu general public license as published by the free software foundation either version 1"),
        ("gpl-2.0", "under the terms of the gnu general public license as published by the free software foundation either version 2"),
        ("gpl-3.0", "under the terms of the gnu general public license as published by the free software foundation either version 3"),
        ("gpl-2.0", "under the terms of the gnu general public license version 2 (?:only )?as published by the free software foundation"),
        ("gpl-3.0", "under the terms of the gnu general public license version 3 (?:only )?as published by the free software foundation"),
        ("lgpl-2.0", "under the terms of the gnu library general public license as published by the free software foundation either version 2"),
        ("lgpl-2.1", "under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1"),
        ("lgpl-3.0", "under the terms of the gnu lesser general public license as published by the free software foundation either version 3"),
        ("agpl-3.0", "under the terms of the gnu affero general public license as published by the free software foundation either version 3"),
        ("gfdl-1.1", "under the terms of the gnu free documentation license version 1 1 or any later version published by the free software foundation"),
        ("gfdl-1.2", "under the terms of the gnu free documentation license version 1 2 or any later version published by the free software foundation"),
        ("gfdl-1.3", "under the terms of the gnu free documentation license version 1 3 or any later version published by the free software foundation"),
    ],
    "copyleft license": [
        ("agpl-3.0", "is a free copyleft license for software and other kinds of works specifically designed to ensure cooperation with the community"),
        ("gpl-3.0", "is a free copyleft license for software and other kinds of works"),
    ],
    "freedom to share": [
        ("gpl", "the licenses for most software (?:and other practical works )?are designed to take away your freedom to share and change"),
    ],
    "except in compliance": [
        ("apache-2.0", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
        ("epl-1.0", "subject to the eclipse public license version 1 0 the license you may not use this file except in compliance"),
        ("mpl-1.1", "subject to the mozilla public license version 1 1 the license you may not use this file except in compliance with the license"),
        ("mpl-1.0", "subject to the mozilla public license version 1 0 the license you may not use this file except in compliance with the license"),
        ("eupl", "you may not use this work except in compliance with the licence"),
        ("cddl", "subject to the terms of the common development and distribution license the license you may not use this file except in compliance"),
    ],
    "source code form": [
        ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
        ("mpl-2.0", "this source code form is incompatible with secondary licenses as defined by the mozilla public license v 2 0"),
    ],
    "accompanying materials": [
        ("epl-2.0", "this program and the accompanying materials are made available under the terms of the eclipse public license (?:v |version )?2 0"),
        ("epl-1.0", "this program and the accompanying materials are made available under the terms of the eclipse public license v1 0"),
        ("epl", "the accompanying materials are made available under the terms of the eclipse public license"),
        ("cpl-1.0", "the accompanying materials are made available under the terms of the common public license v1 0"),
    ],
    "origin of this software": [
        ("zlib", "the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
    ],
    "unencumbered software": [
        ("unlicense", "this is free and unencumbered software released into the public domain"),
    ],
    "what the fuck": [
        ("wtfpl", "you just do what the fuck you want to"),
    ],
    "copyright and related": [
        ("cc0-1.0", "waived all copyright and related or neighboring rights"),
        ("cc0-1.0", "to the extent possible under law (?:[^ ]+ ){1,20}?has waived all copyright and related and neighboring rights"),
    ],
    "font name": [
        ("ofl-1.1", "no modified version of the font software may use the reserved font name"),
    ],
    "beer in return": [
        ("beerware", "if we meet some day and you think this stuff is worth it you can buy me a beer in return"),
    ],
    "copying and distribution of this file": [
        ("fsfap", "copying and distribution of this file with or without modification are permitted in any medium without royalty"),
    ],
    "express permission": [
        ("proprietary", "(?:unauthorized copying|no part of this (?:work|file|publication) may be (?:copied|reproduced)) (?:[^ ]+ ){0,20}?without the express permission"),
    ],
    "strictly prohibited": [
        ("proprietary", "unauthorized (?:copying|use|distribution|reproduction) (?:[^ ]+ ){0,12}?is strictly prohibited"),
    ],
}

# Forms of a mention from most to least telling: name, pattern around the name {n}, identifier {i} and version {v},
# and score. Where two mentions overlap, the earlier form's wins if it contains the other.
FORMS = [
    ("identifier", r"spdx licen[sc]e identifier {i}(?: {v})?(?: only| or later)?", 1.0),
    ("sentence", "", 0.95),
    ("grant", r"(?:licensed|released|distributed|available|published|redistribute it) (?:\w+ ){{0,4}}?"
              r"(?:under|according to) (?:the )?(?:terms of )?(?:the )?(?:{n})(?: (?:version |v ?)?{v})?", 0.95),
    ("versioned name", r"(?:{n})(?: licen[sc]e)? ?(?:version |v ?)?{v}", 0.9),
    ("short name", r"{i}(?: licen[sc]e)? (?:version |v ?)?{v}", 0.8),
    ("name", r"(?:{n})", 0.7),
]

WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


class Rule(NamedTuple):
    label: str
    form: str
    score: float
    keywords: tuple[bytes, ...]
    pattern: re.Pattern[bytes]


class Mention(NamedTuple):
    label: str
    form: str
    score: float
    first_word: int
    n_words: int


def whole_words(pattern: str) -> re.Pattern[bytes]:
    return re.compile(f"(?<![^ ])(?:{pattern})(?![^ ])".encode())


def rules() -> list[Rule]:
    """All rules in order of priority: the forms in turn, each for every licence and version, then for any version."""
    out = []
    for form, around, score in FORMS:
        if form == "sentence":
            out += [Rule(label, form, score, (b" " + phrase.encode(),), whole_words(sentence))
                    for phrase, sentences in SENTENCES.items() for label, sentence in sentences]
            continue
        for label, names, spdx, versions in LICENSES:
            keywords = tuple(b" " + k.encode() for k in KEYWORDS.get(label, KEYWORDS.get(label[:5], label.split("-")[0])).split("|"))
            for version in [*versions.split(), ""]:
                if form in ("versioned name", "short name") and not version or form == "short name" and label in NO_SHORT_NAME:
                    continue
                if form == "name" and version:
                    continue
                v = version.replace(".", " ").removesuffix(" 0") + ("(?: 0)?" if version.endswith(".0") else "")
                text = around.replace("(?: (?:version |v ?)?{v})?", " (?:version |v ?)?{v}" if v else "")
                text = text.replace("(?: {v})?", " {v}" if v else "")
                full = f"{label}-{version}" if version else label
                out.append(Rule(full, form, score, keywords, whole_words(text.format(n=names, i=spdx, v=v))))
    return out


RULES = rules()
ALL_KEYWORDS = sorted({k for rule in RULES for k in rule.keywords})
BASE_RULES = [(label, phrase.encode(), whole_words(phrase)) for phrase, label in BASE.items()]


def normalise(text: bytes) -> bytes:
    """The words of a UTF-8 text, A to Z lower-cased, with one space between them; all other ASCII separates."""
    text = text.translate(WORDS)
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text.strip()


def word_numbers(words: bytes, places: list[int]) -> list[int]:
    """How many words stand before each of the places (byte offsets) in normalised words."""
    if not places:
        return []
    return np.searchsorted(np.flatnonzero(np.frombuffer(words, np.uint8) == ord(" ")), places).tolist()


def mentions(words: bytes) -> list[Mention]:
    """Licence mentions in normalised words, in order of place.

    Rules run in order of priority and only where one of their keywords occurs. A mention that lies within an
    accepted one of a rule with equal or higher priority is part of it and is dropped; others stay.
    """
    padded = b" " + words + b" "
    present = {k for k in ALL_KEYWORDS if k in padded}
    accepted: list[tuple[int, int, int]] = []  # start, end, rule
    starts: list[int] = []
    reach: list[int] = []  # the furthest end of the accepted mentions up to this one
    for number, rule in enumerate(RULES) if present else []:
        if present.isdisjoint(rule.keywords):
            continue
        new = []
        for m in rule.pattern.finditer(words):
            before = bisect_right(starts, m.start())
            if not before or reach[before - 1] < m.end():
                new.append((m.start(), m.end(), number))
        if new:
            accepted = sorted(accepted + new)
            starts, reach = [a for a, _, _ in accepted], list(accumulate((b for _, b, _ in accepted), max))
    first = word_numbers(words, starts)
    last = word_numbers(words, [b for _, b, _ in accepted])
    return [Mention(RULES[r].label, RULES[r].form, RULES[r].score, i, j - i + 1)
            for (_, _, r), i, j in zip(accepted, first, last, strict=True)]


def base_places(words: bytes) -> list[tuple[int, str]]:
    """First word and label of every place of a base phrase."""
    found = [(m.start(), label) for label, phrase, pattern in BASE_RULES if phrase in words for m in pattern.finditer(words)]
    return sorted(zip(word_numbers(words, [at for at, _ in found]), [label for _, label in found], strict=True))


SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double, mentions array<struct<label: string, form: string, score: double, first_word: int, n_words: int>>")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence mentions of every row of ``docs`` (columns ``doc_id``, ``text``; others are ignored).

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the base phrases, ``mentions`` and ``labels``
    of all rules, ``labels`` with the base ones. ``score`` is the best mention's, 0 without any. Words count from 0.
    A NULL text counts as empty: no words and no mention.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", *[f.split()[0] for f in SCHEMA.split(", ")[1:8]], "mentions"]
        kind = pa.list_(pa.struct([("label", pa.string()), ("form", pa.string()), ("score", pa.float64()),
                                   ("first_word", pa.int32()), ("n_words", pa.int32())]))
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = normalise((text.as_py() or "").encode())
                base, found = base_places(words), mentions(words)
                own = {label for _, label in base}
                rows.append((words.count(b" ") + 1 if words else 0, len(base), base[0][0] if base else None,
                             base[-1][0] if base else None, ",".join(sorted(own)),
                             ",".join(sorted(own | {m.label for m in found})),
                             max([m.score for m in found] + [0.7] * bool(base) + [0.0]), [m._asdict() for m in found]))
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), kind]
            yield pa.record_batch([batch.column(0), *[pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, SCHEMA)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence mentions in every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
