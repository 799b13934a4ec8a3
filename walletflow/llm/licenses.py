"""Which licence applies to each file of a source tree.

Lines and paragraphs of files, such as the comment at their top, and licence files as a whole are
compared with templates by the cosine of their TF-IDF vectors. A file without a statement of its own inherits the licence of
the nearest directory above it that holds a licence file.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletflow.llm.corpus import materialize

# Usual statements, title paragraphs, and the telling paragraphs of standard headers and full texts, by SPDX name.
STATEMENTS = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
                "option) any later version."),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met:"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("LicenseRef-Proprietary", "Copyright. All rights reserved."),
)
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"
THRESHOLD = 0.7
# A line without letters or digits ends a paragraph, also inside a comment.
_PARAGRAPH = r"\n[^\p{L}\p{N}\n]*(?=\n)"
_WORDS = "array_remove(split(lower({}), '[^\\\\p{{L}}\\\\p{{N}}]+'), '')"


def _templates(spark, statements) -> DataFrame:
    rows = spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(statements)],
                                 "template int, license string, text string")
    return rows.select("template", "license", F.explode(F.expr(_WORDS.format("text"))).alias("word")).groupBy(
        "template", "license", "word").agg(F.count("word").alias("tf"))


def _signature(weights: list) -> list[str]:
    """Words of which a unit must hold one to come near any template.

    Without them, what is left of a template's vector is shorter than the threshold, and so is any
    cosine with it. Rare words are taken first, and long ones among those about as rare, so that few other
    texts hold one.
    """
    needed = set()
    for template in {row.template for row in weights}:
        own = sorted((row for row in weights if row.template == template), key=lambda row: (round(math.log1p(row.files or 0)), -len(row.word), row.word))
        left = whole = sum(row.weight ** 2 for row in own)
        for row in own:
            if left < (THRESHOLD ** 2) * whole * 0.999:
                break
            needed.add(row.word)
            left -= row.weight ** 2
    return sorted(needed)


def file_licenses(files: DataFrame, statements=STATEMENTS, path: str = "path", text: str = "text") -> DataFrame:
    """``path, license, score, origin, license_path`` for each row of ``files``.

    ``origin`` is ``own`` for a statement in the file itself, ``inherited`` for that of a licence file in
    the nearest directory above (``license_path``), and NULL if there is neither. Several statements
    in a file: the closest counts, ties by name. Several licence files in a directory: likewise,
    ties by path. NULL or empty texts state nothing but inherit; a NULL path inherits nothing.
    Rows that repeat a path get equal results.

    Document frequencies of all words are counted over all files. Units are compared only if they hold one of the words without which the threshold
    cannot be reached, so none is missed.
    """
    spark = files.sparkSession
    rows = files.select(F.col(path).alias("path"), F.coalesce(text, F.lit("")).alias("text"))
    templates = _templates(spark, statements)
    frequency = materialize(rows.select(F.explode(F.array_distinct(F.expr(_WORDS.format("text")))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("files")), "word-frequencies")
    rarest = math.log(1 + rows.count()) + 1

    def weighed(terms: DataFrame) -> DataFrame:
        return terms.join(frequency, "word", "left").withColumn(
            "weight", F.col("tf") * (rarest - F.log1p(F.coalesce("files", F.lit(0))))).drop("tf")

    weighted = materialize(weighed(templates), "templates")
    signature = _signature(weighted.collect())  # the statements' words only
    length = Window.partitionBy("template")
    unit_vectors = weighted.drop("files").withColumn("weight", F.col("weight") / F.sqrt(F.sum(F.col("weight") ** 2).over(length)))

    is_license = F.coalesce(F.col("path").rlike(LICENSE_FILE), F.lit(False))
    # Words hold letters and digits only, so they need no escaping.
    near = rows.where(F.lower("text").rlike(rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(signature)})(?![\p{{L}}\p{{N}}])"))
    units = near.select("path", F.posexplode(F.array_distinct(F.concat(
        F.split("text", "\n"), F.split("text", _PARAGRAPH), F.when(is_license, F.array("text")).otherwise(F.array()))))
        .alias("unit", "line")).select(
        "path", "unit", F.expr(_WORDS.format("line")).alias("words")).where(
        F.arrays_overlap("words", F.array(*map(F.lit, signature))))
    terms = materialize(weighed(units.select("path", "unit", F.explode("words").alias("word")).groupBy("path", "unit", "word").agg(
        F.count("word").alias("tf"))).drop("files"), "terms")
    norms = terms.groupBy("path", "unit").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    products = terms.join(F.broadcast(unit_vectors.withColumnRenamed("weight", "other")), "word").groupBy(
        "path", "unit", "template", "license").agg(F.sum(F.col("weight") * F.col("other")).alias("product"))
    close = products.join(norms, ["path", "unit"]).withColumn("score", F.col("product") / F.col("norm")).where(
        F.col("score") >= THRESHOLD)
    own = materialize(close.groupBy("path").agg(
        F.min(F.struct((-F.round("score", 9)).alias("order"), "license")).alias("best")).select(
        "path", "best.license", (-F.col("best.order")).alias("score")), "stated-licenses")

    folder = F.regexp_extract("path", r"^(.*/)[^/]*$", 1)
    holders = own.where(F.col("path").rlike(LICENSE_FILE)).groupBy(folder.alias("above")).agg(
        F.min(F.struct((-F.col("score")).alias("order"), "path", "license")).alias("held"))
    folders = rows.where("path IS NOT NULL").select(folder.alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = folders.select("folder", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts) - 1),
        lambda depth: F.struct(depth.alias("depth"), F.when(depth == 0, "").otherwise(
            F.concat(F.array_join(F.slice(parts, 1, depth), "/"), F.lit("/"))).alias("above")))).alias("a"))
    nearest = above.select("folder", "a.depth", "a.above").join(holders, "above").groupBy("folder").agg(
        F.max(F.struct("depth", "held")).alias("n")).select("folder", F.col("n.held").alias("held"))
    return (rows.select("path", folder.alias("folder")).join(own, "path", "left").join(nearest, "folder", "left").select(
        "path", F.coalesce("license", "held.license").alias("license"),
        F.coalesce("score", -F.col("held.order")).alias("score"),
        F.when(F.col("license").isNotNull(), "own").when(F.col("held").isNotNull(), "inherited").alias("origin"),
        F.when(F.col("license").isNull(), F.col("held.path")).alias("license_path")))
