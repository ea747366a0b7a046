"""Which licence each file of a collection is under, from its own words or its folder's."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripewatch.llm.columns import cut, join_counted

# Notices by which authors put a file under a licence, and passages that only the licence's own
# text has, so that a licence file is known without its title.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without "
                     "modification, are permitted provided that the following conditions are met"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the "
                "terms of the GNU General Public License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the Software "
            "without restriction, including without limitation the rights to use, copy, modify, merge, "
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
            "to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
                   "file except in compliance with the License."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of "
                "the GNU General Public License as published by the Free Software Foundation, either "
                "version 3 of the License, or (at your option) any later version."),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to "
                     "endorse or promote products derived from this software without specific prior written "
                     "permission."),
    ("Apache-2.0", "Subject to the terms and conditions of this License, each Contributor hereby grants to You a "
                   "perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to "
                   "reproduce, prepare Derivative Works of, publicly display, publicly perform, sublicense, and "
                   "distribute the Work and such Derivative Works in Source or Object form."),
    ("GPL-3.0", "The GNU General Public License is a free, copyleft license for software and other kinds of works."),
    ("GPL-3.0", "You may convey verbatim copies of the Program's source code as you receive it, in any medium, "
                "provided that you conspicuously and appropriately publish on each copy an appropriate copyright "
                "notice"),
    ("MPL-2.0", "Each Contributor hereby grants You a world-wide, royalty-free, non-exclusive license: under "
                "intellectual property rights (other than patent or trademark) Licensable by such Contributor to use, "
                "reproduce, make available, modify, display, perform, distribute, and otherwise exploit its "
                "Contributions"),
)

MIN_COSINE = 0.75
MAX_NOTICES = 10_000
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([-._].*)?$"

# Words of ordinary prose, which tell little about a notice.
PROSE = frozenset("a an and any are as at be by each for form from in is it its may no not of on or other some such "
                  "that the this to under use was which with work works you".split())

_BREAKS = r"[^\p{L}\p{N}.-]+"


def notice_terms(text: str) -> list[str]:
    """Lower-case words, with the dots and hyphens inside them."""
    return [t for t in (w.strip(".-") for w in re.split(r"[^\w.-]|_", text.lower())) if t]


def _terms(text: Column) -> Column:
    bare = F.transform(F.split(F.lower(text), _BREAKS), lambda w: F.regexp_replace(w, r"^[.-]+|[.-]+$", ""))
    return F.array_remove(bare, "")


class NoticeVectors:
    """TF-IDF vectors of length one for the notices, in which each term counts once.

    Terms in no notice weigh most.
    """

    def __init__(self, notices: Iterable[tuple[str, str]]) -> None:
        self.notices = [(name, notice_terms(text)) for name, text in notices]
        if len(self.notices) > MAX_NOTICES:
            raise ValueError(f"at most {MAX_NOTICES} notices can be held by every task")
        spread = Counter(t for _, terms in self.notices for t in set(terms))
        self.unseen = math.log(1 + len(self.notices)) + 1
        self.idf = {t: math.log((1 + len(self.notices)) / (1 + n)) + 1 for t, n in spread.items()}
        self.vectors = []
        for _, terms in self.notices:
            length = math.sqrt(sum(self.idf[t] ** 2 for t in set(terms)))
            self.vectors.append({t: self.idf[t] / length for t in terms})

    def telling_terms(self, cosine: float) -> list[tuple[str, int, int, int]]:
        """``(term, notice, offset, length)``: where in a notice of so many terms each telling one is.

        A text as similar as ``cosine`` to a notice holds one of the notice's telling terms.  The
        others are its words of ordinary prose and its shortest, as far as they can't make up
        that similarity by themselves.
        """
        out = []
        for number, ((_, terms), vector) in enumerate(zip(self.notices, self.vectors)):
            light, telling = 0.0, set()
            for term, weight in sorted(vector.items(), key=lambda x: (x[0] not in PROSE, len(x[0]), x[0])):
                light += weight * weight
                if light >= cosine * cosine * (1 - 1e-9):
                    telling.add(term)
            out += [(t, number, at, len(terms)) for at, t in enumerate(terms) if t in telling]
        return out


def notice_matches(files: DataFrame, file: str, text: str, notices: Iterable[tuple[str, str]] = NOTICES
                   ) -> DataFrame:
    """``(file, licence, cosine)``: the notice that some stretch of each file comes closest to, from 0.75 up.

    Where a file has a telling term of a notice, the notice is laid over the text with that term
    in its place, and compared with the stretch of words below it.  Line ends and other sentences
    around it don't matter, and whole texts are searched.  Only numbers leave the tasks that read
    the files.  Ties go to the first licence by name.
    """
    vectors = NoticeVectors(notices)
    spark = files.sparkSession
    telling = vectors.telling_terms(MIN_COSINE)
    seeds = F.broadcast(spark.createDataFrame(telling, "seed string, notice int, offset int, length int"))
    # Per notice, what a term adds to the product with the notice.
    weights = F.broadcast(spark.createDataFrame(
        [(i, term, weight * vectors.idf[term]) for i, vector in enumerate(vectors.vectors)
         for term, weight in vector.items()], "notice int, term string, weight double"))
    idf = F.broadcast(spark.createDataFrame(list(vectors.idf.items()), "term string, idf double"))
    names = F.broadcast(spark.createDataFrame(
        [(i, name) for i, (name, _) in enumerate(vectors.notices)], "notice int, licence string"))
    words = sorted({term for term, *_ in telling})
    known = F.array(*map(F.lit, words))
    anywhere = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(map(re.escape, words))})(?![\p{{L}}\p{{N}}])"
    read = files.where(F.lower(text).rlike(anywhere)).select(F.col(file).alias("file"), _terms(F.col(text)).alias("terms"))
    hits = F.filter(F.sequence(F.lit(0), F.size("terms") - 1), lambda i: F.array_contains(known, F.get("terms", i)))
    laid = read.where(F.size("terms") > 0).select("file", "terms", F.explode(hits).alias("at")).withColumn(
        "seed", F.get("terms", F.col("at"))).join(seeds, "seed")
    start = F.col("at") - F.col("offset")
    below = F.array_distinct(F.slice("terms", F.greatest(start, F.lit(0)) + 1, F.col("length") + F.least(start, F.lit(0))))
    each = laid.select("file", "at", "offset", "notice", F.explode(below).alias("term"))
    value = F.coalesce("idf", F.lit(vectors.unseen))
    close = each.join(idf, "term", "left").join(weights, ["notice", "term"], "left").groupBy(
        "file", "at", "offset", "notice").agg((F.sum("weight") / F.sqrt(F.sum(value * value))).alias("cosine")).where(
        F.col("cosine") >= MIN_COSINE)
    best = F.min(F.struct((-F.round("cosine", 9)).alias("far"), "licence")).alias("best")
    return close.join(names, "notice").groupBy("file").agg(best).select(
        "file", "best.licence", (-F.col("best.far")).alias("cosine"))


def _folders(path: Column) -> Column:
    """All folders above a path, the top one being the empty string."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(0), F.size(parts) - 1),
                       lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def file_licences(files: DataFrame, path: str = "path", text: str = "text",
                  notices: Iterable[tuple[str, str]] = NOTICES) -> DataFrame:
    """``(path, licence, origin, cosine)``: one row per distinct path.

    A file's own notice comes first (``origin`` "own").  Otherwise the licence of the nearest
    folder above it counts ("inherited"): that of a LICENSE, COPYING or NOTICE file there, the
    closest to its notice if there are several.  Files that neither covers have nulls.  Texts
    that share a path are taken together; a null path is a file of no folder; null texts hold
    no notice.
    """
    own = cut(notice_matches(files, path, text, notices)).withColumnRenamed("file", path)
    paths = files.select(path).distinct()
    name, folder = F.element_at(F.split(path, "/"), -1), F.element_at(_folders(F.col(path)), -1)
    best = F.min(F.struct((-F.col("cosine")).alias("far"), "licence")).alias("best")
    by_folder = own.where(name.rlike(LICENCE_FILE)).groupBy(folder.alias("folder")).agg(best)
    above = join_counted(paths.select(path, F.explode(_folders(F.col(path))).alias("folder")), by_folder,
                         ["folder"], "inner").groupBy(path).agg(
        F.max(F.struct(F.length("folder").alias("depth"), "best")).alias("near"))
    both = paths.join(own, path, "left").join(above, path, "left")
    inherited = F.col("near.best.licence")
    return both.select(
        path, F.coalesce("licence", inherited).alias("licence"),
        F.when(F.col("licence").isNotNull(), "own").when(inherited.isNotNull(), "inherited").alias("origin"),
        F.coalesce("cosine", -F.col("near.best.far")).alias("cosine"))
