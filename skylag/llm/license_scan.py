"""Finds licence statements in documents.

Each line, and each paragraph of several lines, is normalised to its words
and compared with licence templates by the Dice coefficient of their sets of
word pairs.  A coefficient of at least ``min_dice`` bounds how far two set
sizes can lie apart, so a text meets only templates of a fitting size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm.native_text import BLANK_CLASS, bind
from skylag.llm.text_tables import read_text_table

MIN_DICE = 0.7

_GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published "
               "by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")

#: Licence and a statement by which texts are put under it: a sentence, or a whole paragraph of the licence or its header.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
                   "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. "
                   "See the License for the specific language governing permissions and limitations under the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    *[(f"{short}-{version}.0", _GNU_HEADER.format(name, version)) for short, name, version in (
        ("GPL", "General Public License", 2), ("GPL", "General Public License", 3),
        ("LGPL", "Lesser General Public License", 3), ("AGPL", "Affero General Public License", 3))],
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("BSD-3-Clause", "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("proprietary", "All rights reserved."),
]


def _pairs(text: Column) -> Column:
    """Distinct pairs of neighbouring words; A-Z in lower case, all but letters and digits ignored.

    Year and holder of a copyright before "all rights reserved" differ from text to text and are left out.
    """
    clean = F.trim(F.regexp_replace(F.regexp_replace(F.lower(text), "©", " copyright "), r"[^\p{L}\p{N}]+", " "))
    clean = F.regexp_replace(clean, r"^(?:copyright|c) (?:\S+ ){0,20}?(?=all rights reserved)", "")
    return bind(F.split(clean, " "), lambda ws: F.when(F.size(ws) > 1, F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.size(ws) - 2), lambda i: F.concat_ws(" ", F.get(ws, i), F.get(ws, i + 1)))))
        .otherwise(F.array().cast("array<string>")))


def license_matches(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, min_dice: float = MIN_DICE) -> DataFrame:
    """Lines and paragraphs of ``docs`` (``doc_id``, ``text``) that state a licence.

    Returns, for each place, the best template: ``doc_id``, ``unit`` (line or
    paragraph), ``unit_no`` (from 0), ``license``, ``dice`` and ``statement``.
    Null, empty and one-word texts match nothing; repeated rows are each
    reported; ties go to the licence that comes first by name.
    """
    nearest = min_dice / (2 - min_dice)
    known = docs.sparkSession.createDataFrame(templates, "license string, template string") \
        .withColumn("wanted", _pairs(F.col("template"))).withColumn("m", F.size("wanted"))
    fitting = (known.withColumn("n", F.explode(F.sequence(F.ceil(F.col("m") * nearest).cast("int"), F.floor(F.col("m") / nearest).cast("int"))))
               .groupBy("n").agg(F.collect_list(F.struct("license", "wanted", "m")).alias("templates")))

    def units(separator: str, kind: str) -> Column:
        return F.transform(F.split("text", separator, -1), lambda x, i: F.struct(
            F.lit(kind).alias("unit"), i.cast("long").alias("unit_no"), x.alias("statement")))

    paragraphs = F.filter(units(f"\n[{BLANK_CLASS}]*\n", "paragraph"), lambda u: F.contains(F.btrim(u["statement"], F.lit("\n")), F.lit("\n")))
    has_blank_line = F.col("text").rlike(f"\n[{BLANK_CLASS}]*\n")
    lines = units("\n", "line")
    texts = docs.select("doc_id", F.explode(F.when(has_blank_line, F.concat(lines, paragraphs)).otherwise(lines)).alias("u"))
    sized = texts.select("doc_id", "u.*", _pairs(F.col("u.statement")).alias("pairs")).withColumn("n", F.size("pairs"))

    def compare(t: Column) -> Column:
        dice = 2.0 * F.size(F.array_intersect(F.col("pairs"), t["wanted"])) / (F.col("n") + t["m"])
        return F.struct((-dice).alias("order"), t["license"].alias("license"))

    # The templates by size are constants of this job: a small table, whatever the number of documents.
    best = F.array_min(F.transform("templates", compare))
    return (sized.join(F.broadcast(fitting), "n").withColumn("best", best).where(-F.col("best.order") >= min_dice)
            .select("doc_id", "unit", "unit_no", "best.license", (-F.col("best.order")).alias("dice"), "statement"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements in all ``documents``."""
    return license_matches(read_text_table(spark, tables_dir, "documents"))
