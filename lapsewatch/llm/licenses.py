"""Licence notices in texts: a classifier for sentences, confirmed by comparison with templates.

Sentences that speak of licences, copyright, permission or warranty are classified into licence
families by logistic regression on hashed word n-grams.  It is fitted on varied templates and on
ordinary paragraphs, which form the class "unknown" and are no notices; probabilities are calibrated on
held-back variations.  Notices of all further licences form the family "other", told by how they are worded.  A prediction counts if the sentence also shares most words with a template of that family.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How works commonly state their licence, by family.
TEMPLATES = {
    "MIT": ["Released under the MIT License.", "This project is licensed under the terms of the MIT license.", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."],
    "Apache": ["Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0", "Distributed under the Apache License 2.0.",
               "You may not use this file except in compliance with the Apache License, Version 2.0."],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-or-later", "Released under the GPL version 2 license.",
            "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation."],
    "LGPL": ["Licensed under the GNU Lesser General Public License, version 2.1.", "SPDX-License-Identifier: LGPL-3.0-only", "Released under the LGPL license."],
    "BSD": ["Licensed under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-2-Clause", "Released under a BSD style license.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted under this license."],
    "MPL": ["This file is subject to the terms of the Mozilla Public License, version 2.0.", "SPDX-License-Identifier: MPL-2.0", "Licensed under the MPL 2.0."],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License.", "License: CC-BY 3.0"],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "License: CC-BY-SA 3.0"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "License: CC-BY-NC 3.0"],
    "CC0": ["Released into the public domain under CC0 1.0, without any license terms.", "SPDX-License-Identifier: CC0-1.0"],
}
#: Licences outside these families.
FURTHER = [
    *(f"{how} the {name} License{version}." for name in ("Eclipse Public", "ISC", "Boost Software", "zlib", "Artistic", "European Union Public", "SIL Open Font", "PostgreSQL", "Open Database")
      for how, version in (("Licensed under", " 2.0"), ("Released under", ""), ("Subject to the terms of", ", version 1.1"))),
    *(f"SPDX-License-Identifier: {x}" for x in ("EPL-2.0", "ISC", "BSL-1.0", "Zlib", "Unlicense", "EUPL-1.2", "OFL-1.1", "ODbL-1.0")),
    "All rights reserved.", "This is free and unencumbered software released into the public domain.",
    "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted.",
]
#: Sentences with the same words that name no licence.
OTHERS = [
    "The driver must show a valid license at the gate.", "Her license expired in version 2 of the register.", "The shop lost its liquor license last year.",
    "Copyright disputes are common in the music trade.", "They gave permission to film in the public library.", "The warranty covers parts for two years.",
    "A fishing license is sold under the bridge.", "He licensed the song to a general store.", "No permission is needed to enter the public garden.",
]
FAMILIES = [*TEMPLATES, "unknown", "other"]
_ANCHOR = re.compile(r"licen[sc]|copyright|permission|permitted|warrant|rights\s+reserved|public\s+domain", re.IGNORECASE)
#: How a notice is worded, whatever the licence is called.
_NOTICE = re.compile(
    r"SPDX-Licen[sc]e-Identifier:\s*\w|all\s+rights\s+reserved|licen[sc]ed\s+(?:to\s+\w+\s+)?under\s|^\W*licen[sc]e:\s*\w"
    r"|(?:released|distributed|available|published|provided|covered|governed)\s+(?:under|by)\s.{0,80}licen[sc]e|terms\s+of\s.{0,80}licen[sc]e"
    r"|permission\s.{0,120}granted|(?:released|dedicated|placed)\s+(?:in|to|into)\s+the\s+public\s+domain"
    r"|\b(?:ISC|Eclipse Public|Boost Software|zlib|Artistic|European Union Public|Open Font|PostgreSQL|Open Database)\s+licen[sc]e|\bthe\s+unlicense\b", re.IGNORECASE,
)
_WORD = re.compile(r"[^\W_]+")
_BREAK = re.compile(r"\n|(?<=[.!?;])\s+")
SIZE, LONGEST = 1 << 13, 60


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def stretches(text: str | None) -> Iterator[list[tuple[int, int]]]:
    """For every word of licensing: its sentence, and in sentences that are long or have several, the words just after and before it.

    Of a very long sentence, it is the ``LONGEST`` or so words on either side; those of neighbouring words then overlap.
    """
    text = text or ""
    anchors = [m.span() for m in _ANCHOR.finditer(text)]
    breaks, before, after = _BREAK.finditer(text) if anchors else iter(()), 0, (0, 0)
    for i, (a, b) in enumerate(anchors):
        while after[0] < b:  # the sentence that holds the word
            before, after = after[1], next((m.span() for m in breaks), (len(text), len(text)))
        start, end = max(before, a - 6 * LONGEST), min(after[0], b + 6 * LONGEST)
        if start > before:
            start = next((k + 1 for k in range(start, a) if text[k].isspace()), start)
        if end < after[0]:
            end = next((k for k in range(end, b, -1) if text[k].isspace()), end)
        found = [(start, end)]
        if end - start > 5 * LONGEST or i and anchors[i - 1][1] > start or i + 1 < len(anchors) and anchors[i + 1][0] < end:
            word, rest = a, b
            while word > start and not text[word - 1].isspace():
                word -= 1
            while rest < end and not text[rest].isspace():
                rest += 1
            following = min([end, b + LONGEST, *(x for x, _ in anchors[i + 1 : i + 2] if x >= rest)])
            found += [(word, max(rest, following)), (max([start, min(word, a - LONGEST), *(y for _, y in anchors[max(0, i - 1) : i] if y <= word)]), rest)]
        yield found


#: The words of each family that neither further licences nor ordinary sentences use.
OWN = {k: {w for t in v for w in words_of(t)} - {w for t in [*FURTHER, *OTHERS] for w in words_of(t)} for k, v in TEMPLATES.items()}


def _features(text: str) -> np.ndarray:
    words = ["^", *words_of(text), "$"]
    grams = {" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)}
    return np.array([crc32(g.encode()) % SIZE for g in grams], int)


def _likeness(text: str, template: str) -> float:
    a, b = set(words_of(text)), set(words_of(template))
    return len(a & b) / max(1, len(b))


@dataclass(frozen=True)
class LicenseModel:
    """Weights of each hashed n-gram and family, and the temperature that calibrates the probabilities."""

    weights: np.ndarray
    temperature: float

    @classmethod
    def fitted(cls, ordinary: list[str], steps: int = 120, seed: int = 3) -> LicenseModel:
        chance, rows = random.Random(seed), []
        filler = [w for t in ordinary for w in t.split()[:40]] or ["text"]
        for label, texts in [*enumerate(TEMPLATES.values()), (len(TEMPLATES), OTHERS), (len(TEMPLATES) + 1, FURTHER)]:
            for text in texts:
                rows += [(text, label)] + [(cls._varied(text, filler, chance), label) for _ in range(12)]
        rows += [(t, len(TEMPLATES)) for t in ordinary]
        chance.shuffle(rows)
        x, y = [_features(t) for t, _ in rows], np.array([k for _, k in rows])
        held, w = max(1, len(rows) // 5), np.zeros((SIZE, len(FAMILIES)))
        score = lambda part: np.array([w[f].sum(0) / np.sqrt(len(f)) for f in part])
        for _ in range(steps):
            error = np.eye(len(FAMILIES))[y[held:]] - cls._softmax(score(x[held:]))
            w *= 0.999
            for f, e in zip(x[held:], error):
                w[f] += 0.1 * e / np.sqrt(len(f))
        raw = score(x[:held])
        loss = lambda t: -np.log(cls._softmax(raw / t)[np.arange(held), y[:held]] + 1e-9).mean()
        return cls(w, float(min(np.geomspace(0.1, 10, 60), key=loss)))

    @staticmethod
    def _softmax(z: np.ndarray) -> np.ndarray:
        e = np.exp(z - z.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    @staticmethod
    def _varied(text: str, filler: list[str], chance: random.Random) -> str:
        words = [w for w in text.split() if chance.random() > 0.08]
        extra = [[chance.choice(filler) for _ in range(chance.randint(0, 6))] for _ in range(2)]
        return " ".join([*extra[0], *words, *extra[1]])

    def family(self, text: str) -> tuple[str, float]:
        """The confirmed family of a sentence, "other" for a further licence or "unknown" for no notice; with its probability."""
        f = _features(text)
        p = self._softmax(self.weights[f].sum(0)[None] / np.sqrt(len(f)) / self.temperature)[0]
        name = FAMILIES[int(p.argmax())]
        if name in TEMPLATES and p.max() >= 0.5 and OWN[name] & {*words_of(text)} and max(_likeness(text, t) for t in TEMPLATES[name]) >= 0.6:
            return name, float(p.max())
        name = "other" if _NOTICE.search(text) else "unknown"
        return name, float(p[FAMILIES.index(name)])


def notices_of(text: str | None, model: LicenseModel) -> list[dict]:
    """The notices in order; neighbouring stretches are one notice if they name the same family."""
    verdicts, found, last = {}, [], {}

    def verdict(place: tuple[int, int]) -> tuple[str, float]:
        part = text[slice(*place)]
        if part not in verdicts:
            verdicts[part] = model.family(part)
        return verdicts[part]

    places = [*stretches(text)]
    sure = [[p for p in parts if verdict(p)[0] in TEMPLATES] for _, *parts in places]
    near = [(verdict(p)[0], *p) for named in sure for p in named]
    for (whole, *parts), named in zip(places, sure):
        if not named:  # what the whole stretch names can be the notice of a neighbouring word
            family = verdict(whole)[0]
            theirs = any(k == family and a < whole[1] and b > whole[0] for k, a, b in near)
            named = theirs and [p for p in parts if verdict(p)[0] == "other"] or [whole]
        if whole[1] - whole[0] <= 5 * LONGEST and len({verdict(p)[0] for p in [whole, *named]}) == 1:
            named = [whole]
        for start, end in named:
            family, p = verdict((start, end))
            before = last.get(family)
            if family == "unknown":
                continue
            if before and not text[before["end"] : start].strip():
                before.update(start=min(start, before["start"]), end=max(end, before["end"]), probability=max(p, before["probability"]))
            else:
                last[family] = {"family": family, "start": start, "end": end, "probability": p}
                found.append(last[family])
    return sorted(found, key=lambda n: (n["start"], n["end"]))


def license_notices(docs: DataFrame, training_rows: int = 300) -> DataFrame:
    """``doc_id, notices``: family, start, end and probability of each licence notice in ``docs(doc_id, text)``.

    Ordinary paragraphs to learn from are first lines of the ``training_rows`` texts with the smallest hashes.
    Null and empty texts have no notices.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    line = F.split("text", "\n")[0]
    sample = texts.select(line.alias("line"), F.xxhash64("text").alias("h")).filter("line <> ''").orderBy("h", "line").limit(training_rows)
    model = LicenseModel.fitted([r["line"][:1000] for r in sample.collect() if not _ANCHOR.search(r["line"])])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("family", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))
        for batch in batches:
            out = [notices_of(value.as_py(), model) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, kind)], ["doc_id", "notices"])

    return texts.mapInArrow(scan, "doc_id long, notices array<struct<family:string,start:int,end:int,probability:double>>")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence families that each document names, and where."""
    found = license_notices(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    families = F.array_sort(F.array_distinct(F.transform("notices", lambda n: n["family"])))
    return found.select("doc_id", F.size("notices").cast("long").alias("n_notices"), F.array_join(families, ",").alias("families"), "notices")
