"""Find licence notices in texts by a positional index of their rare words.

Each *notice* is a short text with a label and key phrases that must stand in a
file for the label to hold.  The index holds the notices' rarest words, by
inverse document frequency over the whole corpus, each with its position in the
notice.  A file's words are looked up in it; if enough words of a notice are
found at one relative position, the file has the notice there.  Phrases are
indexed with all their words, so for them a match is an exact place.

Only DataFrame functions are used.  Texts are read twice, once for the word
statistics and once for the lookup, and never shuffled; what is found is tiny.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sketchgrid import paths

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a licence by themselves.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Usual notices: label, wording, and key phrases of which each must stand in the file.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.", ["apache license"]),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", ["source and binary forms"]),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License.", ["creative commons attribution"]),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0.", ["cc by nc"]),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation", ["gnu general public license"]),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", ["permission to use copy modify"]),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction", ["permission is hereby granted free of charge"]),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ["mozilla public license"]),
]


def split_words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of any non-ASCII characters, A-Z lower-cased."""
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NOT_A_WORD), lambda w: w != "")


def notice_words(spark: SparkSession, notices, phrases: dict[str, str]) -> DataFrame:
    """notice (number), kind, label, position and word of every notice and phrase."""
    words = lambda text: [w for w in re.split(NOT_A_WORD, text.lower()) if w]
    keys = sorted({k for _, _, ks in notices for k in ks} - set(phrases))
    rows = [("phrase", label, words(p)) for p, label in phrases.items()] + [("key", None, words(k)) for k in keys]
    rows += [("notice", label, words(text)) for label, text, _ in notices]
    structs = [F.struct(F.lit(i).alias("notice"), F.lit(kind).alias("kind"), F.lit(label).cast("string").alias("label"),
                        F.array(*map(F.lit, ws)).alias("words")) for i, (kind, label, ws) in enumerate(rows)]
    return spark.range(1).select(F.inline(F.array(*structs))).select(
        "notice", "kind", "label", F.size("words").alias("length"), F.posexplode("words").alias("position", "word"))


def scan_licenses(docs: DataFrame, notices=NOTICES, phrases=PHRASES, rare_words: int = 6, share: float = 0.8) -> DataFrame:
    """doc_id, n_words, n_base, first_word, last_word, base_labels, labels and score of every document.

    A notice is found where at least ``share`` of its ``rare_words`` rarest
    words stand at one relative position and each of its key phrases stands
    somewhere in the file.  n_base counts the places of ``phrases``; first_word
    and last_word are the smallest and the largest of their starts.  score is 1
    for a phrase and otherwise the largest share of a notice's rare words.

    ``docs`` needs doc_id and text.  Null and empty texts have no words.  Every
    row comes back with the findings of its own text, also where rows repeat,
    share a doc_id or have none.
    """
    spark = docs.sparkSession
    given = paths.save_table(notice_words(spark, notices, phrases), "licence-words")
    vocabulary = sorted({w for text in (*phrases, *(t for _, t, _ in notices), *(k for *_, ks in notices for k in ks))
                         for w in re.split(NOT_A_WORD, text.lower()) if w})
    # Rows of one doc_id are told apart by a hash of their text; equal rows have equal findings.
    file = F.xxhash64("doc_id", "text").alias("file")
    rows = docs.select("doc_id", file, split_words(F.col("text")).alias("words"))
    sizes = paths.save_table(rows.select(
        "doc_id", "file", F.size("words").alias("n_words"),
        F.array_intersect("words", F.array(*map(F.lit, vocabulary))).alias("known")), "licence-sizes")

    frequency = sizes.select(F.explode("known").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    rarest = F.row_number().over(Window.partitionBy("notice").orderBy(F.coalesce("files", F.lit(0)), "word", "position"))
    index = given.join(frequency, "word", "left").withColumn("rank", rarest)
    index = index.where((F.col("kind") != "notice") | (F.col("rank") <= rare_words))
    indexed = F.count(F.lit(1)).over(Window.partitionBy("notice")).alias("indexed")
    index = paths.save_table(index.select("notice", "kind", "label", "position", "word", indexed), "licence-index")

    places = (
        rows.select("doc_id", "file", F.posexplode("words").alias("at", "word")).join(index, "word")
        .groupBy("doc_id", "file", "notice", "kind", "label", "indexed", (F.col("at") - F.col("position")).alias("start"))
        .agg(F.count_distinct("position").alias("found"))
        .where(F.when(F.col("kind") == "notice", F.col("found") >= share * F.col("indexed")).otherwise(F.col("found") == F.col("indexed")))
    )
    numbers = {text: i for i, text in enumerate([*phrases, *sorted({k for *_, ks in notices for k in ks} - set(phrases))])}
    needed = {i: [numbers[k] for k in ks] for i, (*_, ks) in enumerate(notices, len(numbers))}
    phrase, notice = F.col("kind") == "phrase", F.col("kind") == "notice"
    files = places.groupBy("doc_id", "file").agg(
        F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("start"))).alias("first_word"), F.max(F.when(phrase, F.col("start"))).alias("last_word"),
        F.collect_set(F.when(phrase, F.col("label"))).alias("base"),
        F.collect_set("notice").alias("there"),
        F.collect_set(F.when(notice, F.struct("notice", "label", (F.col("found") / F.col("indexed")).alias("share")))).alias("near"))
    keys = F.create_map(*[x for i, ks in needed.items() for x in (F.lit(i), F.array(*map(F.lit, ks)))])
    held = F.filter("near", lambda n: F.size(F.array_except(F.element_at(keys, n["notice"]), F.col("there"))) == 0)
    files = files.withColumn("held", held)
    joined = lambda labels: F.coalesce(F.array_join(F.array_sort(labels), ","), F.lit(""))
    best = F.when(F.size("base") > 0, F.lit(1.0)).otherwise(F.array_max(F.transform("held", lambda n: n["share"])))
    files = files.withColumnsRenamed({"doc_id": "found_id", "file": "found_file"})
    own = (F.col("file") == F.col("found_file")) & F.col("doc_id").eqNullSafe(F.col("found_id"))
    return sizes.select("doc_id", "file", "n_words").join(files, own, "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_base", F.lit(0)).alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"), F.col("last_word").cast("long").alias("last_word"),
        joined(F.col("base")).alias("base_labels"),
        joined(F.array_union("base", F.transform("held", lambda n: n["label"]))).alias("labels"),
        F.coalesce(best, F.lit(0.0)).alias("score"))
