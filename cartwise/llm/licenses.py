"""Find licence notices in documents by diagonal voting.

Rolling hashes of ``GRAM`` words are joined to their places in known notices.
Matches of one notice on one diagonal (place in the document minus place in
the notice) support the same copy of it; an inserted or missing word moves the
rest to a neighbouring diagonal, so near diagonals are merged.  A merged span
counts when it covers enough of the notice; where spans overlap, the best
covered notice wins.  The notices are common short forms and every paragraph of
the licence texts in ``license_texts``, so any part of a licence is found.  Exact short phrases are reported
beside these spans.  All steps are DataFrame functions and joins.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.llm import text as texts
from cartwise.llm.joins import sized

GRAM = 3
MIN_COVER = 0.8
MAX_SHIFT = 3
MIN_PASSAGE = 12
TEXTS = Path(__file__).with_name("license_texts")

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Opening sentences and common one-line forms of public licence notices.
NOTICES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files to deal in the software without restriction"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the "
                 "license at http www apache org licenses license 2 0"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("gpl-2", "licensed under the gnu general public license version 2"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as "
            "published by the free software foundation"),
    ("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license as "
             "published by the free software foundation"),
    ("agpl", "you can redistribute it and or modify it under the terms of the gnu affero general public license as "
             "published by the free software foundation"),
    ("epl-2", "this program and the accompanying materials are made available under the terms of the eclipse public "
              "license 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
]

_SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def license_passages(folder: Path = TEXTS, min_words: int = MIN_PASSAGE) -> list[tuple[str, str]]:
    """Label and words of each paragraph of the licence texts; the file name is the label.

    A paragraph that several licences share has the label gnu if all are GNU
    licences, else their labels joined by "/".
    """
    found: dict[str, set[str]] = {}
    for file in sorted(folder.glob("*.txt")):
        for paragraph in re.split(r"\n\s*\n", file.read_text(encoding="utf-8")):
            words = texts.letter_words(paragraph)
            if len(words) >= min_words:
                found.setdefault(b" ".join(words).decode(), set()).add(file.stem)
    return [
        (min(labels) if len(labels) == 1 else "gnu" if all("gpl" in x for x in labels) else "/".join(sorted(labels)), words)
        for words, labels in found.items()
    ]


def letter_words(text: Column) -> Column:
    """Lower-cased (A-Z) runs of ASCII letters, digits and non-ASCII characters."""
    plain = F.translate(F.coalesce(text, F.lit("")), _SEPARATORS + _UPPER, " " * len(_SEPARATORS) + _LOWER)
    return F.array_remove(F.split(plain, " "), "")


def _count_words(text: Column) -> Column:
    return F.length(text) - F.length(F.translate(text, " ", ""))


def phrase_matches(docs: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """Add n_base, first_word, last_word and _labels for whole phrases in ``_words``."""
    joined = docs.withColumn("_joined", F.concat(F.lit(" "), F.array_join("_words", " ")))
    found = []
    for phrase, label in phrases.items():
        around = F.split("_joined", f" {phrase}(?= |\\z)")
        last = F.size("_words") - _count_words(F.element_at(around, -1)) - len(phrase.split())
        found.append(F.when(F.contains("_joined", F.lit(f" {phrase}")), F.struct(
            F.lit(label).alias("label"), (F.size(around) - 1).cast("long").alias("n"),
            _count_words(F.get(around, F.lit(0))).cast("long").alias("first"), last.cast("long").alias("last"),
        )))
    matches = F.filter(F.array(*found), lambda m: m["n"] > 0)
    return joined.withColumn("_found", matches).withColumns({
        "n_base": F.aggregate("_found", F.lit(0).cast("long"), lambda total, m: total + m["n"]),
        "first_word": F.array_min("_found.first"),
        "last_word": F.array_max("_found.last"),
        "_labels": F.array_sort(F.array_distinct("_found.label")),
    }).drop("_joined", "_found")


def notice_grams(docs: DataFrame, notices: list[tuple[str, str]], gram: int) -> DataFrame:
    """Every place in the notices: notice, label, size, place, gram and its hash."""
    rows = [
        (number, label, len(words) - gram + 1, place, " ".join(words[place:place + gram]))
        for number, (label, notice) in enumerate(notices)
        for words in [notice.split()]
        for place in range(len(words) - gram + 1)
    ]
    table = docs.sparkSession.createDataFrame(rows, "notice int, label string, size int, place int, gram string")
    return table.withColumn("hash", F.xxhash64(*[F.get(F.split("gram", " "), F.lit(i)) for i in range(gram)]))


def notice_spans(
    docs: DataFrame, notices: list[tuple[str, str]], *, gram: int = GRAM, max_shift: int = MAX_SHIFT,
) -> DataFrame:
    """Copies of notices per document: _id, _text, label, start, end (words) and cover (0 to 1).

    ``docs`` has the columns _id, _text (a hash of the text) and _words.
    Repeated rows of one document give each span once.
    """
    grams = notice_grams(docs, notices, gram)
    distinct = ",".join(str(row.hash) for row in grams.select("hash").distinct().collect())
    known = F.split(F.lit(distinct), ",").cast("array<long>")
    hashes = F.transform(
        F.sequence(F.lit(0), F.size("_words") - gram),
        lambda i: F.xxhash64(*[F.get(F.col("_words"), i + k) for k in range(gram)]),
    )
    # Texts without any known hash end here; the others take the words at each place along, so that no text
    # is read or moved again to compare them.  The outer explode keeps the optimizer from hashing all words
    # again in a filter below it.
    spelled = F.transform(F.sequence(F.lit(0), F.size("_words") - gram), lambda i: F.struct(
        i.alias("at"), F.array_join(F.slice("_words", i + 1, gram), " ").alias("gram")
    ))
    some = F.get(F.transform(F.array(hashes), lambda h: F.when(F.arrays_overlap(h, known), spelled)), F.lit(0))
    rolled = docs.select("_id", "_text", F.explode_outer(F.when(F.size("_words") >= gram, some)).alias("_place"))
    matches = rolled.select("_id", "_text", "_place.*").join(F.broadcast(grams.drop("hash")), "gram")
    # One row per text is shuffled; all that follows stays in its partition.
    votes = matches.groupBy("_id", "_text").agg(
        F.collect_set(F.struct("at", "notice", "label", "size", "place")).alias("_matches")
    ).select("_id", "_text", F.inline("_matches"))
    document = ["_id", "_text", "notice", "label", "size"]
    diagonals = votes.groupBy(*document, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("places"), F.min("at").alias("start"), (F.max("at") + gram).alias("end")
    )
    ordered = Window.partitionBy(*document).orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(ordered) > max_shift, F.lit(True))
    merged = diagonals.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(ordered))
    return merged.groupBy(*document, "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end"),
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("covered"),
    ).select("_id", "_text", "label", "start", "end", (F.col("covered") / F.col("size")).alias("cover"))


def best_spans(spans: Column) -> Column:
    """Spans without those of which half or more is shared with a better covered, or as well covered longer, span."""

    def beaten(span: Column, other: Column) -> Column:
        shared = F.least(span["end"], other["end"]) - F.greatest(span["start"], other["start"])
        length, other_length = span["end"] - span["start"], other["end"] - other["start"]
        better = (other["cover"] > span["cover"]) | ((other["cover"] == span["cover"]) & (other_length > length))
        return better & (2 * shared >= F.least(length, other_length))

    return F.filter(spans, lambda span: ~F.exists(spans, lambda other: beaten(span, other)))


def scan_licenses(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", phrases: dict[str, str] = PHRASES,
    notices: list[tuple[str, str]] | None = None, min_cover: float = MIN_COVER,
) -> DataFrame:
    """Licences named in each document, one row per row of ``docs``.

    Returns the id, n_words, n_base (places of whole phrases), first_word and
    last_word (smallest and largest start of one, null without any),
    base_labels, labels (with those of verified notices; both sorted and
    comma-joined), score (1 with a phrase, else the best cover of a notice) and
    spans (verified notices).  ``notices`` are ``NOTICES`` and all
    ``license_passages`` unless given.  Null texts have no words, no labels and score 0.
    """
    words = docs.select(
        F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_text"), letter_words(F.col(text_col)).alias("_words")
    )
    spans = notice_spans(words, NOTICES + license_passages() if notices is None else notices)
    good = F.col("cover") >= min_cover
    by_document = sized(spans.groupBy(F.col("_id").alias("_id2"), F.col("_text").alias("_text2")).agg(
        F.max("cover").alias("_cover"),
        F.collect_list(F.when(good, F.struct("label", "start", "end", "cover"))).alias("_spans"),
    ).withColumn("_spans", best_spans(F.col("_spans"))))
    based = phrase_matches(words, phrases).withColumn("n_words", F.size("_words").cast("long")).drop("_words")
    joined = based.join(
        by_document, F.col("_id").eqNullSafe(F.col("_id2")) & (F.col("_text") == F.col("_text2")), "left"
    )
    labels = F.array_union("_labels", F.coalesce(F.col("_spans.label"), F.array().cast("array<string>")))
    return joined.select(
        F.col("_id").alias(id_col), "n_words", "n_base", "first_word", "last_word",
        F.array_join("_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("_cover", F.lit(0.0))).alias("score"),
        F.col("_spans").alias("spans"),
    )
