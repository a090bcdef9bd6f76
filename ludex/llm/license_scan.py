"""License detection by ordered signature rules.

Texts are brought to lower-case words with single blanks between them.  A
keyword of each license family decides whether its regular expressions run at
all.  Each detection is an interval of words; one that lies within another of
higher rank (or within a longer one of the same rank) is dropped, so a mention of
the "Lesser General Public License, version 2.1" isn't also one of the General
Public License.

The expressions run over words that carry their number, so a match tells where
it is, and detections are dropped in one sweep over them in order.  The work
grows with the text, however many licenses it names.

Defined cases: null counts as the empty text, which has no words, no labels and
score 0; equal rows get equal results.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.llm.tables import read_corpus, text_column

#: Phrases that always count, with their labels.
PHRASES = (("gnu general public license", "gpl"), ("apache license", "apache"), ("cc by", "cc-by"), ("mit license", "mit"))

#: Ranks of rules: identifiers and full titles with a version, then titles without, then loose mentions.
EXACT, TITLE, MENTION = 3, 2, 1
#: What follows each word where rules look for it.
_NUMBER = ":[0-9]+"

#: GNU licenses: label, title, short name and versions.
_GNU = (("gpl", "general public license", "gpl", ("1", "2", "3")),
        ("lgpl", "(lesser|library) general public license", "lgpl", ("2", "2 1", "3")),
        ("agpl", "affero general public license", "agpl", ("1", "3")),
        ("gfdl", "free documentation license", "g?fdl", ("1 1", "1 2", "1 3")))
#: Creative Commons conditions: label and title.
_COMMONS = (("by", "attribution"), ("by sa", "attribution share ?alike"), ("by nc", "attribution non ?commercial"),
            ("by nd", "attribution no ?deriv(s|atives)"), ("by nc sa", "attribution non ?commercial share ?alike"),
            ("by nc nd", "attribution non ?commercial no ?deriv(s|atives)"))
#: Other families: keyword, label, title, short name and versions.
_VERSIONED = (("apache", "apache", "apache (software )?license", "apache", ("1 0", "1 1", "2 0")),
              ("mozilla", "mpl", "mozilla public license", "mpl", ("1 0", "1 1", "2 0")),
              ("eclipse", "epl", "eclipse public license", "epl", ("1 0", "2 0")),
              ("common development", "cddl", "common development and distribution license", "cddl", ("1 0", "1 1")),
              ("european union", "eupl", "european union public licen[cs]e", "eupl", ("1 0", "1 1", "1 2")),
              ("artistic", "artistic", "artistic license", "artistic", ("1 0", "2 0")),
              ("academic free", "afl", "academic free license", "afl", ("1 1", "1 2", "2 0", "2 1", "3 0")),
              ("open software", "osl", "open software license", "osl", ("1 0", "1 1", "2 0", "2 1", "3 0")))
#: Licenses told by one wording: keyword, label and wording.
_WORDINGS = (("mit", "mit", "mit licen[cs]e"), ("mit", "mit", "licen[cs]ed? under (the )?mit"),
             ("permission is hereby granted", "mit",
              "permission is hereby granted free of charge to any person obtaining a copy"),
             ("bsd", "bsd-2-clause", "(bsd 2 clause|simplified bsd|freebsd)( license)?"),
             ("bsd", "bsd-3-clause", "(bsd 3 clause|(new|revised|modified) bsd)( license)?"),
             ("bsd", "bsd-4-clause", "(bsd 4 clause|original bsd)( license)?"), ("bsd", "0bsd", "0bsd"),
             ("redistribution and use", "bsd", "redistribution and use in source and binary forms"),
             ("isc", "isc", "isc license"), ("zlib", "zlib", "zlib (libpng )?license"),
             ("boost", "bsl-1.0", "boost software license"), ("unlicense", "unlicense", "unlicense"),
             ("public domain", "public-domain", "(released|dedicated|placed) (in)?to the public domain"),
             ("cc0", "cc0-1.0", "cc0( 1 0)?( universal)?"), ("sil open font", "ofl-1.1", "sil open font license"),
             ("wtfpl", "wtfpl", "wtfpl"), ("all rights reserved", "proprietary", "all rights reserved"))


def signature_rules() -> dict[str, list[tuple[str, int, str]]]:
    """Keyword of each family to its rules: label, rank and regular expression."""
    rules: dict[str, list[tuple[str, int, str]]] = {}

    def add(keyword: str, label: str, rank: int, pattern: str) -> None:
        numbered = pattern.replace(" ?", f"({_NUMBER} )?").replace(" ", f"{_NUMBER} ").replace(f"{_NUMBER}{_NUMBER}", _NUMBER)
        rules.setdefault(keyword, []).append((label, rank, f" {numbered}{_NUMBER}"))

    later = (("-or-later", "( of the license)? (or|and) (any )?(later|newer)( version)?"), ("", ""))
    for (label, title, short, versions), (suffix, tail) in product(_GNU, later):
        for version in versions:
            number = f"(version |v ?)?{version}( 0)?{tail}"
            name = f"{label}-{version.replace(' ', '.')}{suffix}"
            add("license", name, EXACT, f"(gnu )?{title} (as published by the free software foundation )?(either )?{number}")
            add("gpl" if "gpl" in label else "fdl", name, EXACT, f"(gnu )?{short} ?v?{number}")
    for label, title, short, _ in _GNU:
        add("license", label, TITLE, f"(gnu )?{title}")
        add("gpl" if "gpl" in label else "fdl", label, MENTION, f"(gnu )?{short}")
    for (label, title), version in product(_COMMONS, ("1 0", "2 0", "2 5", "3 0", "4 0")):
        name = f"cc {label} {version[0]}.{version[-1]}".replace(" ", "-")
        add("cc", name, EXACT, f"cc {label} {version}")
        add("creative", name, EXACT, f"creative commons {title} {version}")
        add("creativecommons", name, EXACT, f"creativecommons org licenses {label} {version}")
    for label, title in _COMMONS:
        name = f"cc {label}".replace(" ", "-")
        add("cc", name, TITLE, f"cc {label}")
        add("creative", name, TITLE, f"creative commons {title}")
    for keyword, label, title, short, versions in _VERSIONED:
        add(keyword, label, TITLE, title)
        for version in versions:
            name = f"{label}-{version.replace(' ', '.')}"
            add(keyword, name, EXACT, f"{title} (version |v ?)?{version}")
            add(short, name, EXACT, f"{short} ?v?(version )?{version}")
    for keyword, label, wording in _WORDINGS:
        add(keyword, label, TITLE, wording)
    return rules


def plain_words(text: Column) -> Column:
    """Lower-case words with a blank before, between and after them; one blank without words."""
    words = F.trim(F.regexp_replace(F.lower(text), r"[\x00-/:-`{-\x7F]+", " "))
    return F.when(words == "", " ").otherwise(F.concat(F.lit(" "), words, F.lit(" ")))


def _blanks(text: Column) -> Column:
    return (F.char_length(text) - F.char_length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _numbered(plain: Column) -> Column:
    """Each word followed by a colon and its number, from 0."""
    words = F.transform(F.split(F.trim(plain), " "), lambda w, i: F.concat(F.lit(" "), w, F.lit(":"), i.cast("string")))
    return F.when(_any_keyword(plain), F.array_join(words, ""))


def _any_keyword(plain: Column) -> Column:
    there = F.lit(False)
    for keyword in signature_rules():
        there = there | F.contains(plain, F.lit(keyword))
    return there


def _detections(plain: Column, numbered: Column) -> Column:
    """label, rank, first word and the word after the last one, of everything the rules find."""
    families = []
    for keyword, rules in signature_rules().items():
        found = [F.struct(F.lit(label).alias("label"), F.lit(rank).alias("rank"),
                          F.regexp_extract_all(numbered, F.lit(pattern), F.lit(0)).alias("matches"))
                 for label, rank, pattern in rules]
        families.append(F.when(F.contains(plain, F.lit(keyword)), F.array(*found)))

    def placed(rule: Column) -> Column:
        return F.transform(rule["matches"], lambda m: F.struct(
            rule["label"].alias("label"), rule["rank"].alias("rank"),
            F.regexp_extract(m, ":([0-9]+)", 1).cast("int").alias("start"),
            (F.regexp_extract(m, ":([0-9]+)$", 1).cast("int") + 1).alias("end")))

    return F.flatten(F.transform(F.flatten(F.array_compact(F.array(*families))), placed))


def _outranked() -> Column:
    """Whether a detection lies within another of its document that goes before it."""
    order = Window.partitionBy("row").orderBy("found.start")
    rank, end = F.col("found.rank"), F.col("found.end")

    def farthest(which: Column, first: int, last: int) -> Column:
        return F.max(F.when(which, end)).over(order.rangeBetween(first, last))

    within = F.lit(False)
    for own in (EXACT, TITLE, MENTION):
        higher, same, begun = rank > own, rank == own, Window.unboundedPreceding
        covered = farthest(same, begun, -1) >= end, farthest(same, 0, 0) > end, farthest(higher, begun, 0) >= end
        within = within | (same & F.coalesce(F.greatest(*[F.coalesce(c, F.lit(False)) for c in covered]), F.lit(False)))
    return within


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per document the phrases and licenses found in its text."""
    plain = F.col("plain")
    n_words = F.greatest(F.lit(0), _blanks(plain) - 1)
    counts, firsts, lasts, labels = [], [], [], []
    for phrase, label in PHRASES:
        there = F.contains(plain, F.lit(f" {phrase} "))
        counts.append(F.when(there, F.regexp_count(plain, F.lit(f" {phrase}(?= )"))).otherwise(0))
        firsts.append(F.when(there, _blanks(F.substring_index(plain, f" {phrase} ", 1))))
        lasts.append(F.when(there, F.col("n_words") - _blanks(F.substring_index(plain, f" {phrase} ", -1))
                            - len(phrase.split())))
        labels.append(F.when(there, F.lit(label)))
    scanned = (docs.select("doc_id", F.monotonically_increasing_id().alias("row"), plain_words(text_column()).alias("plain"))
               .select("doc_id", "row", n_words.alias("n_words"), "plain", _numbered(plain).alias("numbered")))
    base = F.array_sort(F.array_compact(F.array(*labels)))
    counted = scanned.select("doc_id", "row", "n_words", sum(counts[1:], counts[0]).cast("long").alias("n_base"),
                             F.least(*firsts).alias("first_word"), F.greatest(*lasts).alias("last_word"), base.alias("base"),
                             _detections(plain, F.col("numbered")).alias("all_found"))
    own = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base"]
    kept = (counted.select("row", *own, F.explode_outer("all_found").alias("found"))
            .withColumn("found", F.when(~_outranked(), F.col("found"))).groupBy("row")
            .agg(*[F.first(c).alias(c) for c in own], F.array_sort(F.collect_list("found")).alias("found")))
    every = F.array_sort(F.array_distinct(F.concat("base", "found.label")))
    rank = F.coalesce(F.array_max("found.rank"), F.lit(0))
    return kept.select(
        *own[:-1], F.array_join("base", ",").alias("base_labels"), F.array_join(every, ",").alias("labels"),
        (F.greatest(rank, F.when(F.size("base") > 0, TITLE).otherwise(0)) / EXACT).alias("score"), "found")


def scan_licenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named in all documents."""
    return scan_licenses(read_corpus(spark, data_dir, "documents"))
