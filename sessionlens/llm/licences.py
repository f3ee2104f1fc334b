"""Licence notices in texts, by a classifier of word n-grams that templates confirm.

A paragraph (a line, or several that a sentence is wrapped over) is described by
those of its words and word pairs that occur in the training paragraphs, and a multinomial logistic regression
assigns it to a licence family or to none. Every paragraph is judged, whatever
its language. A family is confirmed if the paragraph holds most of the words of one
of its notices. Other predictions less sure than a calibrated probability are
reported as ``unknown``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm.tables import load

NONE, UNKNOWN = "none", "unknown"
#: Usual notices by family.
NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "mit": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ),
    "bsd": (
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "lgpl": (
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "SPDX-License-Identifier: LGPL-2.1-only",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "cc-by": ("Licensed under CC BY 4.0.", "This text is available under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "cc-by-sa": ("Licensed under CC BY-SA 4.0.", "This text is available under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0.", "This text is available under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "proprietary": (
        "All rights reserved.", "All rights reserved. No part of this publication may be reproduced without prior written permission.",
        "Alle Rechte vorbehalten.", "Tous droits réservés.", "Todos los derechos reservados.",
    ),
}
#: How a licence is named in other languages, and the names that go there.
NAMING = ("Lizenziert unter {}.", "Veröffentlicht unter der Lizenz {}.", "Sous licence {}.", "Publié sous la licence {}.", "Bajo licencia {}.", "Publicado bajo la licencia {}.")
NAMES = {
    "apache": "Apache 2.0", "mit": "MIT", "bsd": "BSD", "gpl": "GNU GPL 3.0", "lgpl": "GNU LGPL 2.1", "mpl": "MPL 2.0",
    "cc-by": "CC BY 4.0", "cc-by-sa": "CC BY-SA 4.0", "cc-by-nc": "CC BY-NC 4.0",
}
NOTICES = {family: (*notices, *[naming.format(NAMES[family]) for naming in NAMING if family in NAMES]) for family, notices in NOTICES.items()}
#: Made-up sentences that use legal terms without granting or naming a licence.
ORDINARY = (
    "He lost his driving license after the accident.", "The rights of the citizens were discussed in parliament.",
    "She asked her mother for permission to leave the table.", "The shop has a license to sell wine and beer.",
    "The washing machine is still under warranty.", "Human rights groups visited the prison in spring.",
    "A fishing license costs ten euros a year.", "They entered the house without permission.",
    "The lecture explains how copyright came about.", "The redistribution of land took a decade.",
)
#: Made-up prose full of the small words that notices also use.
PROSE = (
    "", "The river runs to the sea, and this is where all of the boats are in the evening.", "It was not a part of the house that you may see without a lamp.",
    "We can do this with a friend or by any other person in the morning, as he said on the way to the lake.",
    "She sat on this chair for an hour, at the window that is over the door, and looked from one tree to another.",
    "Der Hund liegt unter der Bank der Schule, und die Kinder sind mit dem Vater in der Stadt, wo alle auf den Zug warten.",
    "Der Mann, der mit dem Rad kommt, spricht mit der Frau und mit den Kindern, die mit uns essen.", "They sat by the lake, and it was for the best that they went by the road.",
    "Le chat est sous la table de la cuisine, et tous les enfants sont dans le jardin avec une amie.",
    "El gato duerme bajo la mesa de la cocina, y todos los niños están en el jardín con una amiga.",
)
#: Made-up notices of licences outside the families, to tell them from prose.
OTHER = (
    "Licensed under the Silver Lantern Terms.", "Released under the Northwind License.", "Distributed under the Marble Gate License, version 2.",
    "Use is subject to the Tin Soldier Agreement, revision 3.", "Covered by the Quiet Meadow License.", "This database is licensed for private study only.",
    "Lizenziert unter den Bedingungen des Verlags.", "Sous licence de la maison.", "Bajo licencia de la casa.", "Copyright 2020 by the author.",
    "Licensed under the", "Licensed under", "Released under the License", "Distributed under the License", "Covered by the License",
    "Use is subject to the Agreement", "Lizenziert unter", "Sous licence", "Bajo licencia",
)
#: Made-up notices of licences outside the families, to calibrate what is unknown.
FOREIGN = (
    "Licensed under the Riverbank Sharing Terms.", "Use is subject to the Harbour Software Agreement, edition 7.",
    "Distributed under the Greenfield Community License.", "This data set is licensed for weather research only.",
    "Released under the Copper Kettle License.", "Covered by the Open Orchard License, revision 5.",
)
CONFIRMED_SHARE = 0.8
#: Characters a line of wrapped text has room for, at least and at most.
NARROWEST, WIDEST = 60, 120


def words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?!\d)"), lambda word: word != "")


def word_grams(listed: Column) -> Column:
    """Words and pairs of neighbouring words."""
    pairs = F.zip_with(listed, F.slice(listed, 2, F.size(listed)), lambda word, following: F.concat_ws(" ", word, following))
    return F.concat(listed, pairs)


def examples(spark: SparkSession) -> DataFrame:
    """Training paragraphs ``(text, family, part)``: notices, also amid prose, ordinary sentences and small words, whole and without each fifth word.

    Rows of part 0 are whole; the variants of parts 1 to 5 lack every word whose position has that remainder.
    """
    notices = [(text, family) for family, notices in NOTICES.items() for text in notices]
    amid = [(f"{PROSE[i % len(PROSE)]} {text}", family) for i, (text, family) in enumerate(notices)]
    listed = [text.replace(",", "").replace(".", "").split() for text in PROSE]
    small_words = sorted({" ".join(each[i : i + size]) for each in listed for size in (1, 2) for i in range(len(each))})
    rest = [(text, UNKNOWN) for text in OTHER] + [(text, NONE) for text in (*ORDINARY, *PROSE, *small_words)]
    whole = spark.createDataFrame([*notices, *amid, *rest], "text string, family string")
    parts = whole.select("text", "family", F.explode(F.sequence(F.lit(0), F.lit(5))).alias("part"))
    thinned = F.array_join(F.filter(F.split("text", " "), lambda _, i: (F.col("part") == 0) | (i % 5 + 1 != F.col("part"))), " ")
    return parts.select(thinned.alias("text"), "family", "part")


def wrapped(line: Column, following: Column) -> Column:
    """Whether a sentence goes on in the following line, because its next word had no room in this one."""
    room = F.length(line) + F.length(F.regexp_extract(following, r"^\W*\S+", 0))
    ended = F.substring(F.rtrim(line), -3, 3).rlike(r"[.!?。！？][\"')\]]*$")
    return (F.length(line) <= WIDEST) & (room >= NARROWEST) & (F.trim(following) != "") & (F.trim(line) != "") & ~ended


def paragraphs(texts: DataFrame) -> DataFrame:
    """``(id, line, text)`` of each paragraph, with the line that it starts in."""
    split = texts.select("id", F.explode(F.array(F.split(F.replace("text", F.lit("\r\n"), F.lit("\n")), "\n"))).alias("lines")).where("lines is not null")
    lines = F.col("lines")
    begins = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: (i == 0) | ~wrapped(F.get(lines, i - 1), F.get(lines, i)))
    found = split.select("id", "lines", F.explode(F.array(begins)).alias("begins"))
    ends = F.concat(F.slice("begins", 2, F.size("begins")), F.array(F.size("lines")))
    joined = F.zip_with("begins", ends, lambda start, end: F.struct(start.alias("line"), F.array_join(F.slice(lines, start + 1, end - start), "\n").alias("text")))
    return found.select("id", F.inline(joined))


def described(paragraphs: DataFrame) -> DataFrame:
    """With ``grams``; a generator between the two steps keeps the optimizer from splitting a text several times."""
    split = paragraphs.select("*", F.explode(F.array(words(F.col("text")))).alias("words"))
    return split.withColumn("grams", word_grams(F.col("words"))).drop("words")


def likeliest(families: list[str]) -> Column:
    """``(probability, guess)`` of the likeliest of the licence families."""
    chances = vector_to_array("probability")
    return F.greatest(*[F.struct(F.get(chances, F.lit(i)).alias("probability"), F.lit(name).alias("guess")) for i, name in enumerate(families) if name in NOTICES])


def train(spark: SparkSession) -> tuple[PipelineModel, list[str], float]:
    """The fitted model, its families in order, and the probability below which a notice is of unknown family.

    That bound lies midway between what notices of other licences reach and what
    the families' own notices with words left out reach.
    """
    taught = described(examples(spark)).coalesce(1)
    stages = [
        StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc"),
        CountVectorizer(inputCol="grams", outputCol="features", binary=True),
        LogisticRegression(regParam=0.002, maxIter=60, family="multinomial"),
    ]
    fitted = Pipeline(stages=stages).fit(taught)
    families = fitted.stages[0].labels
    model = PipelineModel(fitted.stages[1:])
    sure = likeliest(families).getField("probability")
    foreign = described(spark.createDataFrame([(text,) for text in FOREIGN], "text string"))
    low = model.transform(foreign).agg(F.percentile(sure, F.lit(0.9)).alias("bound")).first().bound
    high = model.transform(taught.where(F.col("family").isin(list(NOTICES)))).agg(F.percentile(sure, F.lit(0.1)).alias("bound")).first().bound
    return model, families, (low + high) / 2


def templates(spark: SparkSession) -> DataFrame:
    rows = spark.createDataFrame([(family, text) for family, notices in NOTICES.items() for text in notices], "family string, notice string")
    return rows.groupBy("family").agg(F.collect_list(F.array_distinct(words(F.col("notice")))).alias("notices"))


def licence_notices(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, line, text, family, probability, template_share, confirmed)``, one row per notice found.

    ``line`` is where the notice's paragraph starts, from 0. ``template_share`` is the largest share of the words of
    one of the family's notices that the paragraph holds; null for an unknown family.
    Null texts have no notices. Repeated rows are read one by one, an empty table
    gives no rows, and other columns are not read.
    """
    spark = docs.sparkSession
    model, families, bound = train(spark)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    lines = paragraphs(texts)
    judged = model.transform(described(lines))
    notices = judged.where(F.get(vector_to_array("probability"), F.lit(families.index(NONE))) < 0.5)
    named = notices.select("id", "line", "text", likeliest(families).alias("best")).select("id", "line", "text", "best.*")
    compared = named.select("*", F.explode(F.array(words(F.col("text")))).alias("held")).join(F.broadcast(templates(spark)), F.col("guess") == F.col("family"))
    held = F.col("held")
    share = F.array_max(F.transform("notices", lambda notice: F.size(F.array_intersect(notice, held)) / F.size(notice)))
    out = compared.withColumn("share", share).withColumn("confirmed", F.col("share") >= CONFIRMED_SHARE)
    known = F.col("confirmed") | (F.col("probability") >= bound)
    return out.select(
        F.col("id").alias(id_column), "line", "text", F.when(known, F.col("guess")).otherwise(UNKNOWN).alias("family"), "probability",
        F.when(known, F.col("share")).alias("template_share"), "confirmed",
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of all documents."""
    return licence_notices(load(spark, data_dir, "documents"))
