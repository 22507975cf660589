"""Licences of files, from their headers and from licence files above them.

Passages that may state a licence, single sentences and lines and runs of
neighbouring ones, are compared with notice templates by the cosine of their TF-IDF vectors. An
SPDX tag is taken at its word. A file without a licence of its own takes that
of the nearest directory above it that has a licence file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.line_chunks import let
from quarry.session import fresh_dir
from quarry.sources.tables import write_new_parquet

#: SPDX identifiers with what notices usually say, and how licence files begin.
TEMPLATES = [
    ("MIT", "released under the MIT License"),
    ("MIT", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("MIT", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction including without limitation the "
            "rights to use copy modify merge publish distribute sublicense and or sell copies of the software"),
    ("Apache-2.0", "licensed under the Apache License version 2.0"),
    ("Apache-2.0", "Apache License version 2.0 January 2004"),
    ("Apache-2.0", "you may not use this file except in compliance with the license"),
    ("GPL-3.0", "licensed under the GNU General Public License version 3"),
    ("GPL-2.0", "licensed under the GNU General Public License version 2"),
    ("GPL-3.0", "GNU General Public License version 3 29 June 2007"),
    ("GPL-2.0", "GNU General Public License version 2 June 1991"),
    ("GPL-3.0", "this program is free software you can redistribute it and or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation either version 3 of the License or at your option "
                "any later version"),
    ("GPL-2.0", "this program is free software you can redistribute it and or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation either version 2 of the License or at your option "
                "any later version"),
    ("LGPL-3.0", "GNU Lesser General Public License version 3 29 June 2007"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License version 3"),
    ("BSD-3-Clause", "licensed under the BSD 3 clause license"),
    ("BSD-3-Clause", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License version 2.0"),
    ("CC-BY-4.0", "licensed under CC BY 4.0"),
    ("CC-BY-4.0", "creative commons attribution 4.0 international license"),
    ("CC-BY-SA-4.0", "licensed under CC BY SA 4.0"),
    ("CC-BY-SA-4.0", "creative commons attribution share alike 4.0 international license"),
    ("CC-BY-NC-4.0", "licensed under CC BY NC 4.0"),
    ("CC-BY-NC-4.0", "creative commons attribution non commercial 4.0 international license"),
    ("CC0-1.0", "dedicated to the public domain under CC0 1.0 universal"),
    ("proprietary", "all rights reserved"),
]
#: A passage without any of these states no licence.
HINT = r"(?i)licen[cs]|hereby granted|redistribution and use|copyright|\(c\)|rights reserved|public domain|spdx|creative commons|\bcc[ -]?(by|0)"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice|unlicense)([.-].*)?$"
SPDX = r"SPDX-License-Identifier:[ \t]*([\w.+()-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.+()-]+)*)"
LEAST_COSINE = 0.6
#: Pieces before and after a hint that a notice may be wrapped over.
BEFORE, AFTER = 1, 3
#: A piece of text: up to the end of its sentence or line, or, in longer ones, to
#: the last space before this many characters.
PIECE = r"[^\n]{1,400}?(?:[.;!?](?=\s)|(?=\n)|$)|[^\n]{1,400}(?=\s)|[^\n]{1,400}"


def _terms(text: Column) -> Column:
    """Words of a passage; versions such as 2.0 are words, 3 is 3.0's like."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"([a-z]+|\d+(?:\.\d+)*)"), F.lit(1))
    return F.transform(words, lambda w: F.regexp_replace(w, r"^(\d+)\.0$", "$1"))


def _folder(path: Column) -> Column:
    """The directory of a path; empty at the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def _vectors(texts: DataFrame, key: str, rarity: DataFrame) -> DataFrame:
    """Unit TF-IDF vectors: key, term, weight."""
    counts = texts.select(key, F.explode(_terms(F.col("text"))).alias("term")).groupBy(key, "term").agg(F.count(F.lit(1)).alias("n"))
    weights = counts.join(rarity, "term", "left").withColumn("weight", F.col("n") * F.coalesce("rarity", F.lit(1.0)))
    norms = weights.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return weights.join(norms, key).select(key, "term", (F.col("weight") / F.col("norm")).alias("weight"))


def _passages(lines: Column) -> Column:
    """Each piece of text with a hint, alone and with those around it."""
    def around(i: Column) -> Column:
        runs = [(b, F.array_join(F.slice(lines, F.greatest(i - b, F.lit(0)) + 1, F.lit(b + a + 1)), "\n"))
                for b in range(BEFORE + 1) for a in range(AFTER + 1) if a or b]
        return F.array(F.get(lines, i), *[F.when(i >= b, run) for b, run in runs])

    hints = F.filter(F.transform(lines, lambda line, i: F.when(line.rlike(HINT), i)), lambda i: i.isNotNull())
    return F.array_distinct(F.array_compact(F.flatten(F.transform(hints, around))))


def classify(passages: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """The nearest template of each distinct ``text`` of ``passages``: text,
    licence, cosine. Texts below LEAST_COSINE are left out; equal cosines are
    decided by name."""
    spark = passages.sparkSession
    names = spark.createDataFrame(templates or TEMPLATES, "licence string, text string").withColumn("template", F.col("text"))
    terms = names.select("template", F.explode(F.array_distinct(_terms(F.col("text")))).alias("term"))
    total = len(templates or TEMPLATES)
    rarity = terms.groupBy("term").agg((F.log((1 + total) / (1 + F.count(F.lit(1)))) + 0.1).alias("rarity"))
    known = _vectors(names, "template", rarity).withColumnRenamed("weight", "template_weight").join(names.drop("text"), "template")
    distinct = passages.select("text").distinct().withColumn("passage", F.sha2("text", 256))
    products = _vectors(distinct, "passage", rarity).join(known, "term").groupBy("passage", "licence", "template").agg(
        F.round(F.sum(F.col("weight") * F.col("template_weight")), 9).alias("cosine"))
    best = products.groupBy("passage").agg(F.min(F.struct((-F.col("cosine")).alias("distance"), "licence")).alias("best"))
    tag = F.regexp_extract("text", SPDX, 1)
    return distinct.join(best, "passage", "left").select(
        "text", F.when(tag != "", tag).otherwise(F.col("best.licence")).alias("licence"),
        F.when(tag != "", 1.0).otherwise(-F.col("best.distance")).alias("cosine")).where(F.col("cosine") >= LEAST_COSINE)


def scan_licences(files: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """The licence of each distinct path of ``files`` (path, text).

    Passages that hint at a licence are classified; the one nearest to a
    template decides. Reserved rights count only without any other licence. Returns path, licence, cosine, and found_in: "file", "directory",
    or null without a licence. A directory's licence comes from its licence
    files, of several the one with the higher cosine. Null texts and paths
    without slashes are allowed; rows without a path are left out."""
    lines = files.where("path is not null").select("path", F.explode(let(F.regexp_extract_all("text", F.lit(PIECE), F.lit(0)), _passages)).alias("text"))
    lines = write_new_parquet(lines, fresh_dir(files.sparkSession, "passages"))
    nearest = F.min(F.struct((F.col("licence") == "proprietary").alias("reserved"), (-F.col("cosine")).alias("distance"), "licence")).alias("best")
    own = lines.join(classify(lines, templates), "text").groupBy("path").agg(nearest)
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    by_folder = own.where(name.rlike(LICENCE_FILE)).groupBy(_folder(F.col("path")).alias("above")).agg(
        F.min("best").alias("folder_best"))
    folders = files.where("path is not null").select(_folder(F.col("path")).alias("folder")).distinct()
    steps = F.split("folder", "/")
    above = F.concat(F.array(F.lit("")), F.transform(
        F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/")))
    inherited = (folders.select("folder", F.explode(F.array_distinct(above)).alias("above")).join(by_folder, "above")
                 .groupBy("folder").agg(F.max(F.struct(F.length("above"), "folder_best")).alias("nearest"))
                 .select("folder", F.col("nearest.folder_best").alias("folder_best")))
    paths = files.where("path is not null").select("path", _folder(F.col("path")).alias("folder")).distinct()
    best = F.coalesce("best", "folder_best")
    return paths.join(own, "path", "left").join(inherited, "folder", "left").select(
        "path", best["licence"].alias("licence"), (-best["distance"]).alias("cosine"),
        F.when(F.col("best").isNotNull(), "file").when(F.col("folder_best").isNotNull(), "directory").alias("found_in"))
