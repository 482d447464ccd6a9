"""License notices in texts, found by MinHash bands over windows and confirmed exactly.

A text is cut into overlapping windows, twice as long as the templates they are
meant for, so that any copy of a template lies whole in one of them. Five-word
shingles that no template has can't match and are dropped before anything is
hashed. A copy then makes up at least a seventh of its window's shingles and
those of its template together, so one of 64 single-value MinHash bands agrees
with a probability over 99.99 per cent. The share of a template's shingles in
the window decides. All steps are built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
CONTAINED = 0.75
BANDS = 64

_GNU = {"GPL": ("General", ["1", "2", "3"]), "LGPL": ("Lesser General", ["2.1", "3"]),
        "LGPL-Library": ("Library General", ["2"]), "AGPL": ("Affero General", ["3"])}
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
       "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
       "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_CC_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}


def _gnu() -> dict[str, list[str]]:
    """Notices of each version, and under the family's name those that give no version."""
    made = {}
    for family, (kind, versions) in _GNU.items():
        name = f"GNU {kind} Public License"
        notice = (f"This program is free software: you can redistribute it and/or modify it under the terms of "
                  f"the {name} as published by the Free Software Foundation")
        family = family.split("-")[0]
        made.setdefault(family, []).append(notice)
        for v in versions:
            made[f"{family}-{v if '.' in v else v + '.0'}"] = [
                f"This work is licensed under the {name}, version {v}.",
                f"{notice}, either version {v} of the License, or (at your option) any later version",
                f"{name} version {v}", f"{name} v{v}", f"under the terms of version {v} of the {name}"]
    return made


def _creative_commons() -> dict[str, list[str]]:
    return {f"CC-{short}-{v}": [f"This work is licensed under a Creative Commons {kind} {v} {area} License.",
                                f"Licensed under CC {short} {v}.", f"Creative Commons {kind} {v}"]
            for short, kind in _CC.items() for v, area in _CC_VERSIONS.items()}


# Usual short forms and first sentences of public licenses.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "MIT": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files, to deal in the Software without restriction",
            "Licensed under the MIT License.", "Distributed under the MIT License.",
            "under the terms of the MIT License"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met",
            "Licensed under the BSD License.", "governed by a BSD-style license"],
    "0BSD": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
             "fee is hereby granted."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
            "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
            "in all copies.", "Licensed under the ISC License."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1"],
    **{f"EPL-{v}": [f"This program and the accompanying materials are made available under the terms of the "
                    f"Eclipse Public License {sign}{v}" for sign in ("v", "v. ", "")] for v in ("1.0", "2.0")},
    "CDDL-1.0": ["The contents of this file are subject to the terms of the Common Development and "
                 "Distribution License"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "Zlib": ["This software is provided 'as-is', without any express or implied warranty. In no event will the "
             "authors be held liable for any damages arising from the use of this software."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "Artistic-2.0": ["under the terms of the Artistic License 2.0"],
    "EUPL-1.2": ["Licensed under the EUPL, Version 1.2"],
    "OFL-1.1": ["This Font Software is licensed under the SIL Open Font License, Version 1.1."],
    **{f"GFDL-{v}": [f"Permission is granted to copy, distribute and/or modify this document under the terms of "
                     f"the GNU Free Documentation License, Version {v}"] for v in ("1.1", "1.2", "1.3")},
    "CC0-1.0": ["has waived all copyright and related or neighboring rights to this work",
                "Creative Commons CC0 1.0 Universal"],
    **_gnu(),
    **_creative_commons(),
}


def _shingles(text: Column) -> Column:
    """Hash of each run of five words, in order; words are letters and digits in lower case."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    runs = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - SHINGLE),
                                 lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE)]))
    none = F.array().cast("array<bigint>")
    return F.get(F.transform(F.array(words), lambda w: F.when(F.size(w) >= SHINGLE, runs(w)).otherwise(none)), F.lit(0))


def _bands(shingles: Column) -> Column:
    def band(k: int) -> Column:
        least = F.array_min(F.transform(shingles, lambda h: F.xxhash64(F.lit(k), h)))
        return F.struct(F.lit(k).alias("band"), least.alias("least"))
    return F.array(*map(band, range(BANDS)))


def find_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None,
                  id_column: str = "doc_id") -> DataFrame:
    """One row per document and license that it has a notice of.

    Notices of related licenses share most of their words. Where all words that
    a license matches also belong to a longer match of another one, only that one
    counts; if both match the same words, the one with the higher containment.

    Columns: the document's id; ``license``; ``containment``, the largest share
    of a template's shingles in one window, 0.75 at least; ``first_word`` and
    ``last_word``, counted from 0, between which the matching words lie. Null,
    empty and shorter texts have no notice. Rows with equal ids count as one
    document. Templates are a small table: their shingles are part of the query.
    A template of fewer than five words can't be found and is refused.
    """
    spark = docs.sparkSession
    rows = [(name, text) for name, texts in (templates or TEMPLATES).items() for text in texts]
    known = (spark.createDataFrame(rows, "license string, text string")
             .select("license", F.array_distinct(_shingles(F.col("text"))).alias("wanted")))
    known = [(k, r.license, r.wanted) for k, r in enumerate(known.collect())]
    if not all(wanted for _, _, wanted in known):
        raise ValueError("a license template needs five words or more")
    spans = {k: 1 << (5 * len(wanted) // 4).bit_length() for k, _, wanted in known}
    table = spark.createDataFrame([(*row, spans[row[0]]) for row in known],
                                  "template int, license string, wanted array<long>, span int")
    universe = sorted({h for _, _, wanted in known for h in wanted})

    place = lambda h, i: F.when(h.isin(universe), F.struct(i.alias("place"), h.alias("shingle")))
    hits = docs.select(F.col(f"`{id_column}`").alias("id"),
                       F.inline(F.array_compact(F.transform(_shingles(F.col("text")), place))))
    window = F.array(*[F.struct(F.lit(span).alias("span"), (F.floor(F.col("place") / span) - back).alias("window"))
                       for span in sorted(set(spans.values())) for back in (0, 1)])
    windows = (hits.select("id", "place", "shingle", F.inline(window)).groupBy("id", "span", "window")
               .agg(F.collect_list(F.struct("place", "shingle")).alias("found"),
                    F.collect_set("shingle").alias("shingles")))
    sought = F.broadcast(table.select("template", "span", F.inline(_bands(F.col("wanted")))))
    near = (windows.select("*", F.inline(_bands(F.col("shingles")))).join(sought, ["span", "band", "least"])
            .groupBy("id", "span", "window", "template").agg(F.first("found").alias("found"),
                                                            F.first("shingles").alias("shingles")))
    own = F.transform(F.filter("found", lambda x: F.array_contains("wanted", x["shingle"])), lambda x: x["place"])
    share = F.size(F.array_intersect("shingles", "wanted")) / F.size("wanted")
    sure = near.join(F.broadcast(table.drop("span")), "template").where(share >= CONTAINED)
    matches = (sure.select("id", F.struct("license", share.alias("share"), own.alias("own"), F.array_min(own).alias("a"),
                                          F.array_max(own).alias("b")).alias("match"))
               .groupBy("id").agg(F.collect_list("match").alias("matches")))
    better = lambda o, m: ((o["license"] != m["license"]) & (o["a"] <= m["a"]) & (o["b"] >= m["b"])
                           & (F.size(F.array_except(m["own"], o["own"])) == 0)
                           & ((F.size(o["own"]) > F.size(m["own"]))
                              | (F.struct(o["share"], o["license"]) > F.struct(m["share"], m["license"]))))
    named = F.filter("matches", lambda m: ~F.exists("matches", lambda o: better(o, m)))
    return (matches.select("id", F.inline(named)).groupBy(F.col("id").alias(id_column), "license")
            .agg(F.max("share").alias("containment"), F.min("a").cast("long").alias("first_word"),
                 (F.max("b") + SHINGLE - 1).cast("long").alias("last_word")))
