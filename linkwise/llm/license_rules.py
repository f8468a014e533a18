"""Find license notices by an ordered table of signature rules.

Texts become lower-case words joined by single spaces. A rule is a regular expression over such
text and runs only if the text has words without which it can't match. Detections that lie inside
another one are dropped; of two that overlap, the rule of higher priority wins. All of it is column
expressions: rows never leave the JVM and nothing is shuffled.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Plain phrases and their labels; all their places count, whatever the rules find.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: label, keywords, and how the license is named, in words. Every possible name holds one of the keywords as a word.
#: <2> is a version number, as in "2", "v2" or "version 2", apart from the word before it or not; <2?> can be missing.
#: <port> is what may follow the version of a Creative Commons license.
LICENSES = """
apache-2.0    apache,apache2,apachev2       apache(?: software)?(?: license)?<2>(?: 0)?
apache-1.1    apache,apache1,apachev1       apache(?: software)?(?: license)?<1> 1
mit           mit,expat,x11                 (?:mit|expat|x11)
mit-0         mit                           mit 0
bsd-2-clause  bsd                           (?:simplified bsd|bsd 2 clause|2 clause bsd)
bsd-3-clause  bsd                           (?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)
bsd-4-clause  bsd                           (?:original bsd|bsd 4 clause|4 clause bsd)
0bsd          bsd,0bsd                      (?:0bsd|zero clause bsd|bsd zero clause)
isc           isc                           isc
gpl-1.0       gpl,gpl1,gplv1                (?:gnu )?gpl<1>(?: 0)?
gpl-2.0       gpl,gpl2,gplv2                (?:gnu )?gpl<2>(?: 0)?
gpl-3.0       gpl,gpl3,gplv3                (?:gnu )?gpl<3>(?: 0)?
gpl-2.0       general                       (?:gnu )?general public license<2>(?: 0)?
gpl-3.0       general                       (?:gnu )?general public license<3>(?: 0)?
lgpl-2.1      lgpl,lgpl2,lgplv2             (?:gnu )?lgpl<2>(?: 1)?
lgpl-3.0      lgpl,lgpl3,lgplv3             (?:gnu )?lgpl<3>(?: 0)?
lgpl-2.1      lesser                        (?:gnu )?lesser general public license<2>(?: 1)?
lgpl-3.0      lesser                        (?:gnu )?lesser general public license<3>(?: 0)?
agpl-3.0      affero                        (?:gnu )?affero general public license<3?>(?: 0)?
agpl-3.0      agpl,agpl3,agplv3             (?:gnu )?agpl<3?>(?: 0)?
gfdl          documentation                 (?:gnu )?free documentation license<1?>(?: [123])?
mpl-1.1       mozilla                       mozilla public license<1> 1
mpl-2.0       mozilla                       mozilla public license<2>(?: 0)?
mpl-2.0       mpl,mpl2,mplv2                mpl<2>(?: 0)?
epl-1.0       eclipse                       eclipse public license<1>(?: 0)?
epl-2.0       eclipse                       eclipse public license<2>(?: 0)?
edl-1.0       eclipse                       eclipse distribution license<1?>(?: 0)?
cddl-1.0      cddl,cddl1,cddlv1             cddl<1?>(?: [01])?
cddl-1.0      common                        common development and distribution license<1?>(?: [01])?
cpl-1.0       common                        common public license<1?>(?: 0)?
eupl-1.2      eupl,eupl1,euplv1             eupl<1?>(?: [12])?
eupl-1.2      european                      european union public licen[cs]e<1?>(?: [12])?
artistic-2.0  artistic,artistic2,artisticv2 artistic(?: license)?<2?>(?: 0)?
bsl-1.0       boost                         boost software license<1?>(?: 0)?
busl-1.1      business                      business source license<1?>(?: 1)?
zlib          zlib                          zlib(?: libpng)?
unlicense     unlicense                     (?:the )?unlicense
wtfpl         wtfpl                         wtfpl
python-2.0    python                        python(?: software foundation)? license<2?>(?: 0)?
postgresql    postgresql                    postgresql licen[cs]e
php-3.01      php                           php license<3?>(?: 01?)?
openssl       openssl                       openssl(?: license)?
ofl-1.1       ofl,ofl1,oflv1                (?:sil )?ofl<1?>(?: 1)?
ofl-1.1       sil                           sil open font license<1?>(?: 1)?
odbl-1.0      database                      open(?: data commons open)? database license<1?>(?: 0)?
cc0-1.0       cc0                           cc0(?: 1 0)?
cc-by-sa      cc                            cc by sa(?: [1234] [05])?<port>
cc-by-nc-sa   cc                            cc by nc sa(?: [1234] [05])?<port>
cc-by-nc-nd   cc                            cc by nc nd(?: [1234] [05])?<port>
cc-by-nc      cc                            cc by nc(?: [1234] [05])?<port>
cc-by-nd      cc                            cc by nd(?: [1234] [05])?<port>
cc-by         cc                            cc by(?: [1234] [05])?<port>
cc-by-sa      creative                      creative commons attribution share ?alike(?: [1234] [05])?<port>
cc-by-nc-sa   creative                      creative commons attribution non ?commercial share ?alike(?: [1234] [05])?<port>
cc-by-nc-nd   creative                      creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: [1234] [05])?<port>
cc-by-nc      creative                      creative commons attribution non ?commercial(?: [1234] [05])?<port>
cc-by-nd      creative                      creative commons attribution no ?deriv(?:ative)?s(?: [1234] [05])?<port>
cc-by         creative                      creative commons attribution(?: [1234] [05])?<port>
cc            creative                      creative commons
"""

#: How a license is brought up: keywords, confidence, and the words around its name. Earlier forms win.
FORMS = """
identifier               1.0  spdx license identifier {}
under                    0.95 (?:re)?(?:licensed|released|distributed|published|available|provided) under (?:the |an? |either |either of )?(?:terms of )?(?:the )?{}(?: (?:public )?licen[cs]e)?
subject,governed,covered 0.9  (?:subject to|governed by|covered by) (?:the )?(?:terms of )?(?:the )?{}(?: licen[cs]e)?
license,licence          0.8  licen[cs]e {}
license,licence          0.7  {} licen[cs]e
"""

#: Wording of the licenses themselves, and of notices that name none: label, keyword, confidence, pattern.
SIGNATURES = """
mit           charge     1.0  permission is hereby granted free of charge to any person obtaining a copy
mit           substantial 1.0 shall be included in all copies or substantial portions of the software
apache-2.0    compliance 1.0  you may not use this file except in compliance with the license
apache-2.0    contributor 0.9 licensed to the apache software foundation asf under one or more contributor license agreements
bsd-3-clause  endorse    0.95 may be used to endorse or promote products derived from this software
bsd-4-clause  advertising 1.0 all advertising materials mentioning features or use of this software
bsd           bsd        0.8  (?:under|with) (?:the |an? )?bsd(?: style| like)? licen[cs]e
cc0-1.0       waived     0.9  waived all copyright and related or neighboring rights
gpl           option     0.9  version [123](?: [01])? of the license or at your option any later version
gpl           hope       0.8  distributed in the hope that it will be useful
isc           fee        1.0  permission to use copy modify and or distribute this software for any purpose with or without fee
bsd           forms      1.0  redistribution and use in source and binary forms
gpl           foundation 0.95 published by the free software foundation
gpl           redistribute 0.9 you can redistribute it and or modify it under the terms
unlicense     unencumbered 1.0 free and unencumbered software released into the public domain
zlib          altered    1.0  altered source versions must be plainly marked
bsl-1.0       executable 0.9  machine executable object code generated by a source language processor
public-domain domain     0.7  (?:in|into|to) the public domain
warranty      warranty   0.4  without warranty of any kind
gpl           general    0.6  (?:gnu )?general public license
lgpl          lesser     0.6  (?:gnu )?lesser general public license
reserved      rights     0.6  all rights reserved
reserved      reserved   0.5  (?:some|no) rights reserved
proprietary   proprietary 0.6 proprietary and confidential
proprietary   permission 0.5  without (?:the )?(?:prior |express )?(?:written )?permission
copyright     copyright  0.3  copyright (?:c )?(?:19|20)[0-9][0-9]
"""


def rules() -> list[dict]:
    """All rules in order of priority: every license in every form, then the signatures.

    ``keywords`` holds lists of words; whatever the pattern matches has a word of each list.
    """
    found = []
    for form in FORMS.strip().splitlines():
        around_keywords, confidence, around = form.split(None, 2)
        for line in LICENSES.strip().splitlines():
            label, keywords, name = line.split(None, 2)
            name = re.sub(r"<(\d)>", r"(?: ?v?\1|(?: v| version) ?\1)", name)
            name = re.sub(r"<(\d)\?>", r"(?: ?v?\1|(?: v| version)(?: ?\1)?)?", name)
            name = name.replace("<port>", "(?: international| unported| generic)?")
            found.append((label, [keywords, around_keywords], float(confidence), around.replace("{}", f"(?:{name})")))
    for line in SIGNATURES.strip().splitlines():
        label, keyword, confidence, pattern = line.split(None, 3)
        found.append((label, [keyword], float(confidence), pattern))
    return [{"priority": i, "label": a, "keywords": [k.split(",") for k in b], "confidence": c, "pattern": f"(?<= )({d})(?= )"}
            for i, (a, b, c, d) in enumerate(found)]


def places(text: Column, pattern: Column) -> Column:
    """First and last word of every match, in text of words with one space before, between and after them."""
    marked = F.split(F.regexp_replace(text, pattern, F.lit("\x01$1")), " ")
    starts = F.filter(F.transform(marked, lambda w, i: F.when(w.startswith("\x01"), i - 1)), lambda i: i.isNotNull())
    return F.transform(F.arrays_zip(starts.alias("start"), F.regexp_extract_all(text, pattern, F.lit(1)).alias("words")),
                       lambda m: F.struct(m["start"].alias("start"), (m["start"] + F.size(F.split(m["words"], " ")) - 1).alias("end")))


def resolved(found: Column) -> Column:
    """What stays of detections (start, -end, priority, label, confidence) in ascending order: labels and best confidence.

    One detection waits at a time. The next is dropped if it lies inside it, competes if it overlaps, else replaces it.
    """
    kind = "struct<end int, priority int, label string, confidence double>"
    begin = F.struct(F.expr("cast(array() as array<string>)").alias("labels"), F.lit(0.0).alias("score"), F.lit(None).cast(kind).alias("last"))

    def settle(state: Column) -> Column:
        last = state["last"]
        return F.struct(F.when(last.isNull(), state["labels"]).otherwise(F.array_union(state["labels"], F.array(last["label"]))).alias("labels"),
                        F.greatest(state["score"], F.coalesce(last["confidence"], F.lit(0.0))).alias("score"), last.alias("last"))

    def step(state: Column, x: Column) -> Column:
        last = state["last"]
        this = F.struct((-x["back"]).alias("end"), x["priority"].alias("priority"), x["label"].alias("label"), x["confidence"].alias("confidence"))
        apart = last.isNull() | (x["start"] > last["end"])
        wins = (this["end"] > last["end"]) & (x["priority"] < last["priority"])
        done = settle(state)
        return F.struct(F.when(apart, done["labels"]).otherwise(state["labels"]).alias("labels"),
                        F.when(apart, done["score"]).otherwise(state["score"]).alias("score"),
                        F.when(apart | wins, this).otherwise(last).cast(kind).alias("last"))

    return F.aggregate(found, begin, step, settle)


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with ``n_words``, ``n_base``, ``first_word``, ``last_word``, ``base_labels``, ``labels``, ``score``.

    ``n_base`` counts all places of the plain phrases, ``first_word`` and ``last_word`` are the smallest and largest word
    number at which one starts, or null. ``labels`` holds their labels and those of the rules, ``score`` the highest
    confidence of a detection that stays.

    A null or empty text has no words, no labels and a score of 0. Rows don't affect each other, and columns
    named like the added ones are replaced.
    """
    added = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    docs = docs.drop(*(c for c in added if c != text_col))
    table = rules()
    every = F.from_json(F.lit(json.dumps(table)), "array<struct<priority int, label string, keywords array<array<string>>, confidence double, pattern string>>")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lower = F.translate(F.coalesce(F.col(text_col), F.lit("")), capitals, capitals.lower())
    text = F.concat(F.lit(" "), F.regexp_replace(lower, SEPARATOR, " "), F.lit(" "))
    docs = docs.withColumn("__text", F.regexp_replace(text, "^ +| +$", " "))
    docs = docs.withColumn("__words", F.split(F.trim("__text"), " "))
    keywords = F.array(*(F.lit(k) for k in sorted({k for r in table for some in r["keywords"] for k in some})))
    docs = docs.withColumn("n_words", F.when(F.trim("__text") == "", 0).otherwise(F.size("__words")).cast("long"))
    docs = docs.withColumn("__keys", F.array_intersect("__words", keywords)).drop("__words")
    word = F.col("__text")
    some = F.lit(False)
    for phrase in PHRASES:
        some = some | word.contains(f" {phrase} ")
    base = places(word, F.lit(f"(?<= )({'|'.join(PHRASES)})(?= )"))
    docs = docs.withColumn("__base", F.when(some, base))
    active = F.filter(every, lambda r: F.forall(r["keywords"], lambda some: F.arrays_overlap("__keys", some)))
    found = F.flatten(F.transform(active, lambda r: F.transform(places(word, r["pattern"]), lambda p: F.struct(
        p["start"].alias("start"), (-p["end"]).alias("back"), r["priority"].alias("priority"), r["label"].alias("label"), r["confidence"].alias("confidence")))))
    docs = docs.withColumn("__found", F.when(F.size("__keys") > 0, resolved(F.array_sort(found))))
    plain = F.array_compact(F.array(*(F.when(word.contains(f" {p} "), F.lit(label)) for p, label in PHRASES.items())))
    starts = F.transform("__base", lambda p: p["start"])
    labels = F.array_union(plain, F.coalesce("__found.labels", F.expr("cast(array() as array<string>)")))
    return docs.withColumns({
        "n_base": F.coalesce(F.size("__base"), F.lit(0)).cast("long"), "first_word": F.array_min(starts).cast("long"),
        "last_word": F.array_max(starts).cast("long"), "base_labels": F.array_join(F.array_sort(plain), ","),
        "labels": F.array_join(F.array_sort(labels), ","), "score": F.coalesce("__found.score", F.lit(0.0)),
    }).drop("__text", "__keys", "__base", "__found", text_col)


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License phrases and detected licenses of every document."""
    return scan_licenses(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
