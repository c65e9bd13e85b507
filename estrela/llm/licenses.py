"""Licence notices found through a positional index of rare words.

The index holds a few notice templates.  Each is filed under its two rarest words
with their places in it.  A text is searched for those words only; where both
stand in the distance that a template has them, the template is laid over the
text, and its key phrase must stand there word for word.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Everything but the separators is part of a word: letters, digits and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A notice, the part of it that must stand word for word, and the label it gives."""

    label: str
    notice: str
    key_phrase: str


#: Short phrases that count wherever they stand.
PHRASES = (
    Template("cc-by", "cc by", "cc by"),
    Template("gpl", "general public license", "general public license"),
    Template("reserved", "all rights reserved", "all rights reserved"),
)

#: Usual sentences of licence notices.
NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    Template("mit", "released under the mit license", "mit license"),
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        "permission is hereby granted free of charge",
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted",
        "redistribution and use in source and binary forms",
    ),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("lgpl", "gnu lesser general public license", "lesser general public license"),
    Template("agpl", "gnu affero general public license", "affero general public license"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("cc0", "cc0 1 0 universal public domain dedication", "public domain dedication"),
    Template(
        "unlicense",
        "this is free and unencumbered software released into the public domain",
        "free and unencumbered software",
    ),
)


def rare_words(templates: tuple[Template, ...]) -> list[tuple[int, int]]:
    """Places of each template's two words of highest inverse document frequency, rarest first.

    Both lie in the key phrase, so a notice whose other words differ is still found.
    """
    files = Counter(word for t in templates for word in set(t.notice.split()))
    rarity = {word: math.log(len(templates) / n) for word, n in files.items()}
    places = []
    for template in templates:
        words, start = template.notice.split(), key_start(template)
        inside = range(start, start + len(template.key_phrase.split()))
        # Of equally rare words the longer ones are rarer in other texts.
        ranked = sorted(inside, key=lambda i: (-rarity[words[i]], -len(words[i]), i))
        places.append((ranked[0], ranked[1]))
    return places


def key_start(template: Template) -> int:
    words, key = template.notice.split(), template.key_phrase.split()
    return next(i for i in range(len(words)) if words[i : i + len(key)] == key)


def _postings(templates: tuple[Template, ...], which: int) -> Column:
    """A map from a rare word to the templates filed under it, with its place in each."""
    filed: dict[str, list[Column]] = {}
    for number, (template, places) in enumerate(zip(templates, rare_words(templates))):
        word = template.notice.split()[places[which]]
        filed.setdefault(word, []).append(
            F.struct(F.lit(number).alias("template"), F.lit(places[which]).alias("place"))
        )
    return F.create_map(*(x for word, posts in filed.items() for x in (F.lit(word), F.array(*posts))))


def _starts(words: Column, postings: Column) -> Column:
    """Where in ``words`` the templates would start, judged by one of their rare words."""
    places = F.transform(words, lambda word, i: F.struct(word.alias("word"), i.alias("at")))
    hits = F.filter(places, lambda hit: F.map_contains_key(postings, hit["word"]))
    return F.flatten(
        F.transform(
            hits,
            lambda hit: F.transform(
                F.element_at(postings, hit["word"]),
                lambda post: F.struct(
                    post["template"].alias("template"), (hit["at"] - post["place"]).alias("start")
                ),
            ),
        )
    )


def license_notices(docs: DataFrame, text: str = "text", extra: tuple[Template, ...] = NOTICES) -> DataFrame:
    """Add ``n_words`` and ``notices`` to ``docs``.

    ``notices`` is an array of ``template`` (its number in ``PHRASES + extra``),
    ``label``, ``start`` (the first word it would cover, from 0; negative when the
    text begins inside the notice) and ``agreement`` (the share of the template's
    words that stand in place).  ``A-Z`` is folded.  A null or empty text has no
    words and no notices.  Every text is judged within its own row.
    """
    templates = PHRASES + extra
    whole = F.coalesce(F.col(text), F.lit(""))
    # Two letters beyond ASCII have ASCII letters as their lower case; they must not match any.
    folded = F.lower(F.regexp_replace(whole, "[İK]", "ß"))
    first_words = {t.notice.split()[places[0]] for t, places in zip(templates, rare_words(templates))}
    plain = F.lower(whole)
    possible = F.lit(False)
    for word in sorted(first_words):
        possible |= F.contains(plain, F.lit(word))
    words = F.when(possible, F.regexp_extract_all(folded, F.lit(WORD), F.lit(0)))
    common = F.array_intersect("first_starts", "second_starts")

    contents = F.array(
        *(
            F.struct(
                F.lit(t.label).alias("label"),
                F.array(*map(F.lit, t.notice.split())).alias("words"),
                F.array(*map(F.lit, t.key_phrase.split())).alias("key"),
                F.lit(key_start(t)).alias("key_start"),
            )
            for t in templates
        )
    )

    def notice(candidate: Column) -> Column:
        template = F.get(contents, candidate["template"])
        in_place = F.filter(
            template["words"],
            lambda word, i: F.coalesce(F.get(F.col("_words"), candidate["start"] + i) == word, F.lit(False)),
        )
        return F.struct(
            candidate["template"].alias("template"),
            template["label"].alias("label"),
            candidate["start"].alias("start"),
            (F.size(in_place) / F.size(template["words"])).alias("agreement"),
        )

    def has_key(candidate: Column) -> Column:
        template = F.get(contents, candidate["template"])
        place = candidate["start"] + template["key_start"]
        return (place >= 0) & (
            F.slice(F.col("_words"), F.greatest(place, F.lit(0)) + 1, F.size(template["key"])) == template["key"]
        )

    none = F.array().cast("array<struct<template:int,label:string,start:int,agreement:double>>")
    return (
        docs.withColumn("n_words", F.regexp_count(whole, F.lit(WORD)).cast("bigint"))
        .withColumn("_words", words)
        .withColumn("first_starts", _starts(F.col("_words"), _postings(templates, 0)))
        .withColumn("second_starts", _starts(F.col("_words"), _postings(templates, 1)))
        .withColumn("notices", F.coalesce(F.transform(F.filter(common, has_key), notice), none))
        .drop("_words", "first_starts", "second_starts")
    )


def license_summary(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs (doc_id, text)``: its phrases, its labels and a score.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of
    ``PHRASES`` only, ``labels`` of all templates; labels are distinct, sorted and
    joined by commas.  ``score`` is the best agreement with a template, or 0.
    """
    base = F.filter("notices", lambda n: n["template"] < len(PHRASES))
    starts = F.transform(base, lambda n: n["start"].cast("bigint"))
    return license_notices(docs.select("doc_id", "text")).select(
        "doc_id",
        "n_words",
        F.size(base).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        _joined(base).alias("base_labels"),
        _joined(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["agreement"])), F.lit(0.0)).alias("score"),
    )


def _joined(notices: Column) -> Column:
    return F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))))
