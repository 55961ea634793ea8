"""Finds license notices in texts by MinHash over overlapping windows of words.

Texts and templates are sets of three-word shingles.  Templates of similar
length share a window size: windows of twice that length, each half overlapping
the next, so every notice lies whole in one window.  A window and a template
meet if the smallest value of their shingles is equal under one of many hash
functions, enough of them that a notice is found with the wanted recall.  What
meets is then verified by the exact share of the template's shingles.
"""

from __future__ import annotations

from math import ceil, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netsentry.session import saved

CONTAINMENT = 0.8
RECALL = 0.999
SHINGLE = 3
SMALLEST_CLASS = 8
# Usual wording of license notices, by SPDX identifier.  Where licenses share a
# wording, the notice goes on to the words that tell them apart.
NOTICES = {
    "0BSD": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted"],
    "AGPL-3.0": ["it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, "
                 "either version 3 of the License, or (at your option) any later version",
                 "This work is licensed under the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "You may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "BSD-2-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met: Redistributions of source code must retain the above "
                     "copyright notice, this list of conditions and the following disclaimer. Redistributions in binary "
                     "form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
                     "in the documentation and/or other materials provided with the distribution. Neither the name of the "
                     "copyright holder nor the names of its contributors may be used to endorse or promote products "
                     "derived from this software without specific prior written permission"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0",
                        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 "
                        "International License"],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0",
                        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
                        "International License"],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0",
                     "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
                "this work", "Creative Commons CC0 1.0 Universal"],
    "EPL-2.0": ["made available under the terms of the Eclipse Public License 2.0"],
    "GPL-2.0": ["it under the terms of the GNU General Public License as published by the Free Software Foundation; "
                "either version 2 of the License, or (at your option) any later version",
                "This work is licensed under the GNU General Public License, version 2"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3",
                "it under the terms of the GNU General Public License as published by the Free Software Foundation, "
                "either version 3 of the License, or (at your option) any later version"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "LGPL-2.1": ["it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
                 "either version 2.1 of the License, or (at your option) any later version"],
    "LGPL-3.0": ["it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
                 "either version 3 of the License, or (at your option) any later version"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "Zlib": ["This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
             "held liable for any damages arising from the use of this software"],
}


def band_count(window: int, smallest: int, containment: float = CONTAINMENT, recall: float = RECALL) -> int:
    """Hash functions that find ``smallest`` shingles, of which ``containment`` are left, in a window with ``recall``."""
    return ceil(log(1 - recall) / log(1 - containment * smallest / (window + smallest)))


def with_shingles(table: DataFrame) -> DataFrame:
    """``table(text, ...)`` with hashes of all runs of three words, in order, in place of the text.

    Case and punctuation don't count; fewer than three words make no run.
    """
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    runs = F.transform(F.sequence(F.lit(1), F.size("words") - (SHINGLE - 1)),
                       lambda i: F.xxhash64(*[F.element_at("words", i + k) for k in range(SHINGLE)]))
    # Exploding an array of one element keeps later filters from computing it again, for every word even.
    return (table.withColumn("words", F.explode(F.array(words))).where(F.size("words") >= SHINGLE)
            .withColumn("shingles", F.explode(F.array(runs))).drop("words", "text"))


def bands(values: Column, count: int) -> Column:
    """The smallest of ``values`` under each of ``count`` hash functions, together with the function's number."""
    return F.transform(F.sequence(F.lit(1), F.lit(count)),
                       lambda seed: F.xxhash64(seed, F.array_min(F.transform(values, lambda v: F.xxhash64(v, seed)))))


def find_licenses(docs: DataFrame, notices: dict[str, list[str]] | None = None,
                  containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, license, containment, first_word) for every license named in a row of ``docs(doc_id, text)``.

    ``containment`` is the largest share of a notice's shingles found in one
    window, and ``first_word`` the number of words before the first such window.
    Of licenses with similar wording, one is left out if all that was found of it
    also belongs to a notice of which more was found.
    Texts that are null or hold no notice give no row.  Rows that share an id
    are reported together, rows without an id as one of id null.  Other columns
    are ignored.  Notices of fewer than three words can't be found.
    """
    spark = docs.sparkSession
    rows = [(name, text) for name, texts in (NOTICES if notices is None else notices).items() for text in texts]
    templates = [(r.license, sorted(set(r.shingles))) for r in
                 with_shingles(spark.createDataFrame(rows, "license string, text string")).collect()]

    # Texts without a single shingle of any template can't hold enough of one.
    known = F.array(*[F.lit(v) for v in sorted({v for _, t in templates for v in t})]).cast("array<long>")
    texts = saved(with_shingles(docs.select("doc_id", "text")).where(F.arrays_overlap("shingles", known))
                  .withColumn("mark", F.xxhash64("shingles")), "texts")

    found = None
    size, left = SMALLEST_CLASS, templates
    while left or found is None:
        group = [t for t in left if len(t[1]) <= size]
        left = [t for t in left if len(t[1]) > size]
        if group or not left:
            window = 2 * size
            count = band_count(window, min((len(t[1]) for t in group), default=size), containment)
            wanted = (spark.createDataFrame(group, "license string, template array<long>")
                      .withColumn("band", F.explode(bands(F.col("template"), count))))
            starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("shingles") - size - 1), F.lit(size))
            windows = (texts.select("doc_id", "mark", "shingles", F.explode(starts).alias("first_word"))
                       .select("doc_id", "mark", "first_word", F.slice("shingles", F.col("first_word") + 1, window).alias("part"))
                       .where(F.arrays_overlap("part", known)))
            # The templates are a short list given by the caller, so they are sent to every task.
            met = (windows.withColumn("band", F.explode(bands(F.col("part"), count)))
                   .join(F.broadcast(wanted), "band")
                   .withColumn("shared", F.array_intersect("template", "part"))
                   .withColumn("containment", F.size("shared") / F.size("template"))
                   .where(F.col("containment") >= containment)
                   .select("doc_id", "mark", "license", "template", "shared", "containment", "first_word"))
            found = met if found is None else found.union(met)
        size *= 2
    # One entry per notice and text, so a list is never longer than the list of templates.
    best = F.max(F.struct("containment", (-F.col("first_word")).alias("near"), "shared")).alias("best")
    notices_in = (found.groupBy("doc_id", "mark", "license", "template").agg(best)
                  .groupBy("doc_id", "mark").agg(F.collect_list(F.struct("license", "best.containment", "best.near", "best.shared")).alias("all")))
    more = lambda y, x: (F.size(y.shared) > F.size(x.shared)) | (y.containment > x.containment)
    clear = F.filter("all", lambda x: ~F.exists("all", lambda y: more(y, x) & (F.size(F.array_except(x.shared, y.shared)) == 0)))
    return (notices_in.select("doc_id", F.explode(clear).alias("n")).groupBy("doc_id", "n.license")
            .agg(F.max("n.containment").alias("containment"), (-F.max("n.near")).alias("first_word")))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every whole text of ``documents``."""
    return find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
