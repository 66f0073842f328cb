"""License statements in documents, found by ordered rules.

Texts are read as lower-case words, parted by anything in ASCII that is not a
letter or digit. Every license is known by a pattern of names, and each name
makes one rule per form of statement (``FORMS``): an SPDX tag, a grant, a
heading and a plain mention. The wording of common licenses is known as well
(``WORDING``), so that a license's text needs no title. A rule is tried only on texts that hold its
keyword, and keywords only on texts that hold what every rule needs: the word
license, or a grant or wording of a known license without it.

Where detections overlap, one that lies within another is dropped; of two that
cover the same words the rule of higher priority stays. Phrases of ``PLAIN``
are always reported.

All work is done by Spark's own functions. Texts are never shuffled, only
detections are. Null texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Phrases that name a license beyond doubt, with their labels.
PLAIN = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# label | keyword | names, as a pattern over words
LICENSES = """
mit | mit | mit|mit x11|x11 mit
mit | expat | expat
mit-0 | mit | mit 0|mit no attribution
apache-1.1 | apache | apache(?: software)?(?: license)?(?: version)? 1 1
apache-2.0 | apache | apache(?: software)?(?: license)?(?: version| v)? ?2(?: 0)?
apache | apache | apache(?: software)?
gpl-2.0-only | gpl | gnu gpl v?2(?: 0)? only|gpl 2 0 only|gpl v2 only
gpl-2.0-or-later | gpl | gpl 2 0 or later|gpl v2 or later|gplv2\\+
gpl-2.0-or-later | general public | gnu general public license(?: version)? v?2(?: 0)? or (?:any )?later(?: version)?
gpl-2.0 | gpl | gplv2|gpl v?2(?: 0)?
gpl-2.0 | general public | (?:gnu )?general public license(?: version)? v?2(?: 0)?
gpl-3.0-or-later | gpl | gpl 3 0 or later|gpl v3 or later
gpl-3.0-or-later | general public | gnu general public license(?: version)? v?3(?: 0)? or (?:any )?later(?: version)?
gpl-3.0 | gpl | gplv3|gpl v?3(?: 0)?
gpl-3.0 | general public | (?:gnu )?general public license(?: version)? v?3(?: 0)?
gpl | gpl | gnu gpl|gpl
gpl | general public | (?:gnu )?general public
lgpl-2.1 | lgpl | lgplv2 1|lgpl v?2 1(?: only| or later)?
lgpl-2.1 | lesser | (?:gnu )?lesser general public license(?: version)? v?2 1
lgpl-3.0 | lgpl | lgplv3|lgpl v?3(?: 0)?(?: only| or later)?
lgpl-3.0 | lesser | (?:gnu )?lesser general public license(?: version)? v?3(?: 0)?
lgpl | lgpl | gnu lgpl|lgpl
lgpl | general public | (?:gnu )?(?:lesser|library) general public
agpl-3.0 | affero | (?:gnu )?affero general public license(?: version)? v?3(?: 0)?
agpl | agpl | agpl(?: ?v?3(?: 0)?)?(?: only| or later)?
agpl | affero | (?:gnu )?affero general public
gfdl | gnu | gnu free documentation|gnu fdl
bsd-2-clause | bsd | bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd|freebsd
bsd-3-clause | bsd | bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd
bsd-4-clause | bsd | bsd 4 clause|4 clause bsd|four clause bsd|original bsd
0bsd | bsd | 0bsd|zero clause bsd|bsd zero clause
bsd | bsd | bsd|bsd style
isc | isc | isc
mpl-1.1 | mpl | mpl 1 1
mpl-1.1 | mozilla | mozilla public license(?: version)? v?1 1
mpl-2.0 | mpl | mpl ?2(?: 0)?
mpl-2.0 | mozilla | mozilla public license(?: version)? v?2(?: 0)?
mpl | mpl | mpl
mpl | mozilla | mozilla public
epl-1.0 | epl | epl 1 0
epl-1.0 | eclipse | eclipse public license(?: version)? v?1(?: 0)?
epl-2.0 | epl | epl 2 0
epl-2.0 | eclipse | eclipse public license(?: version)? v?2(?: 0)?
epl | epl | epl
epl | eclipse | eclipse public
cddl | cddl | cddl(?: 1 [01])?
cddl | common development | common development and distribution
cpl-1.0 | common | common public
eupl | eupl | eupl(?: v?1 [012])?
eupl | european union | european union public
osl-3.0 | osl | osl 3 0
osl-3.0 | open software | open software license(?: version)? v?3(?: 0)?
afl-3.0 | afl | afl 3 0
afl-3.0 | academic | academic free
artistic-2.0 | artistic | artistic(?: license)? ?2(?: 0)?
artistic | artistic | artistic|perl artistic
bsl-1.0 | boost | boost software(?: license)?(?: version)? ?1(?: 0)?|boost
busl-1.1 | business | business source(?: license)?(?: 1 1)?
sspl-1.0 | sspl | sspl(?: v?1(?: 0)?)?
sspl-1.0 | server side | server side public
elastic-2.0 | elastic | elastic(?: license)?(?: v?2(?: 0)?)?
zlib | zlib | zlib|zlib libpng
libpng | png | libpng|png reference library
openssl | openssl | openssl|openssl ssleay
psf-2.0 | psf | psf(?: 2 0)?
psf-2.0 | python | python software foundation|python
php-3.0 | php | php(?: license)?(?: version)? 3(?: 0| 01)?|php
ruby | ruby | ruby
unlicense | unlicense | the unlicense|unlicense
wtfpl | wtfpl | wtfpl
wtfpl | do what the | do what the f[a-z]* you want to public
beerware | beer | beerware|beer ware
cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)?
cc0-1.0 | creative commons | creative commons zero
cc-by-nc-nd-4.0 | cc by | cc by nc nd(?: [1-4] 0)?
cc-by-nc-nd-4.0 | creative commons | creative commons attribution noncommercial noderiv[a-z]*(?: [1-4] 0)?
cc-by-nc-sa-4.0 | cc by | cc by nc sa(?: [1-4] 0)?
cc-by-nc-sa-4.0 | creative commons | creative commons attribution noncommercial sharealike(?: [1-4] 0)?
cc-by-nc-4.0 | cc by | cc by nc(?: [1-4] 0)?
cc-by-nc-4.0 | creative commons | creative commons attribution noncommercial(?: [1-4] 0)?
cc-by-nd-4.0 | cc by | cc by nd(?: [1-4] 0)?
cc-by-nd-4.0 | creative commons | creative commons attribution noderiv[a-z]*(?: [1-4] 0)?
cc-by-sa-4.0 | cc by | cc by sa(?: [1-4] 0)?
cc-by-sa-4.0 | creative commons | creative commons attribution share ?alike(?: [1-4] 0)?
cc-by-4.0 | cc by | cc by(?: [1-4] 0)?
cc-by-4.0 | creative commons | creative commons attribution(?: [1-4] 0)?
creative-commons | creative | creative commons
ofl-1.1 | ofl | ofl(?: 1 1)?
ofl-1.1 | sil open | sil open font
odbl | odbl | odbl(?: 1 0)?
odbl | open database | open database
odc-by | open | open data commons attribution
pddl | pddl | pddl(?: 1 0)?
pddl | public domain | public domain dedication
postgresql | postgresql | postgresql
ncsa | ncsa | ncsa
ncsa | illinois | university of illinois ncsa(?: open source)?
upl-1.0 | upl | upl 1 0
upl-1.0 | universal permissive | universal permissive
ms-pl | ms pl | ms pl
ms-pl | microsoft | microsoft public
ms-rl | ms rl | ms rl
ms-rl | microsoft | microsoft reciprocal
w3c | w3c | w3c(?: software(?: notice)?(?: and)?)?
curl | curl | curl
vim | vim | vim
json | json | json
icu | icu | icu|unicode icu
unicode | unicode | unicode(?: dfs(?: 201[56])?)?
tcl | tcl | tcl|tcl tk
ftl | freetype | freetype(?: project)?
openldap | openldap | openldap(?: public)?
sleepycat | sleepycat | sleepycat
zpl-2.1 | zope | zope public(?: license)?(?: 2 [01])?
llama | llama | llama(?: [23])?(?: [123])? community
openrail | rail | (?:creativeml )?open ?rail(?: m)?
proprietary | proprietary | proprietary(?: software)?
proprietary | commercial | commercial
"""

# label | keyword | wording, as a pattern over words; a longer one tells variants of a text apart
WORDING = """
mit-0 | permission is hereby granted free of charge | permission is hereby granted free of charge to any person obtaining a copy of this software(?: [^ ]+){0,70}? furnished to do so the software is provided
ncsa | permission is hereby granted free of charge | permission is hereby granted free of charge to any person obtaining a copy of this software(?: [^ ]+){0,12}? to deal with the software
mit | permission is hereby granted free of charge | permission is hereby granted free of charge to any person obtaining a copy of this software
0bsd | distribute this software for any purpose with or without fee is hereby granted | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software is provided
isc | distribute this software for any purpose with or without fee is hereby granted | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted
apache-1.1 | redistribution and use in source and binary forms | redistribution and use in source and binary forms(?: [^ ]+){0,100}? the end user documentation included with the redistribution
bsd-4-clause | redistribution and use in source and binary forms | redistribution and use in source and binary forms(?: [^ ]+){0,100}? all advertising materials mentioning features or use of this software(?: [^ ]+){0,80}? endorse or promote products
bsd-3-clause | redistribution and use in source and binary forms | redistribution and use in source and binary forms(?: [^ ]+){0,100}? (?:neither the names? of|the names? of)(?: [^ ]+){0,50}? endorse or promote products
bsd-2-clause | redistribution and use in source and binary forms | redistribution and use in source and binary forms(?: [^ ]+){0,100}? provided with the distribution this software is provided
bsd | redistribution and use in source and binary forms | redistribution and use in source and binary forms
apache-2.0 | except in compliance with the license | you may not use this file except in compliance with the license you may obtain a copy of the license at https? www apache org licenses license 2 0
apache-2.0 | each contributor hereby grants to you a perpetual | subject to the terms and conditions of this license each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable
gpl-2.0-or-later | redistribute it and or modify | redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version
gpl-3.0-or-later | redistribute it and or modify | redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version
gpl-2.0-only | redistribute it and or modify | redistribute it and or modify it under the terms of the gnu general public license(?: version 2 as published by the free software foundation| as published by the free software foundation version 2 of the license)
lgpl-2.1 | redistribute it and or modify | redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation(?: either)? version 2 1 of the license
lgpl-3.0 | redistribute it and or modify | redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation(?: either)? version 3 of the license
agpl-3.0 | redistribute it and or modify | redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation(?: either)? version 3 of the license
cc0-1.0 | creativecommons org | creativecommons org publicdomain zero 1 0
cc-by-nc-nd-4.0 | creativecommons org | creativecommons org licenses by nc nd [1-4] [05]
cc-by-nc-sa-4.0 | creativecommons org | creativecommons org licenses by nc sa [1-4] [05]
cc-by-nc-4.0 | creativecommons org | creativecommons org licenses by nc [1-4] [05]
cc-by-nd-4.0 | creativecommons org | creativecommons org licenses by nd [1-4] [05]
cc-by-sa-4.0 | creativecommons org | creativecommons org licenses by sa [1-4] [05]
cc-by-4.0 | creativecommons org | creativecommons org licenses by [1-4] [05]
cc-by-nc-nd-4.0 | creative commons | creative commons attribution non ?commercial no ?deriv[a-z]* [1-4] [05] (?:international|unported|generic)(?: public)? license
cc-by-nc-sa-4.0 | creative commons | creative commons attribution non ?commercial share ?alike [1-4] [05] (?:international|unported|generic)(?: public)? license
cc-by-nc-4.0 | creative commons | creative commons attribution non ?commercial [1-4] [05] (?:international|unported|generic)(?: public)? license
cc-by-nd-4.0 | creative commons | creative commons attribution no ?deriv[a-z]* [1-4] [05] (?:international|unported|generic)(?: public)? license
cc-by-sa-4.0 | creative commons | creative commons attribution share ?alike [1-4] [05] (?:international|unported|generic)(?: public)? license
cc-by-4.0 | creative commons | creative commons attribution [1-4] [05] (?:international|unported|generic)(?: public)? license
"""

# form, strength of the evidence, pattern around a license's names
FORMS = (
    ("tag", 1.0, "spdx license identifier (?:{0})"),
    ("grant", 0.9, "(?:licen[cs]ed|released|distributed|available|provided|published|covered|governed)(?: by| under)(?: the)?(?: terms of)?(?: the)? (?:{0})(?: licen[cs]e)?"),
    ("heading", 0.8, "(?:{0}) (?:public )?licen[cs]e"),
    ("mention", 0.6, "licen[cs]e(?: is| type| name)? (?:{0})"),
)
# Every form but the grant, and some of the wording, has this in its pattern.
GATE = "licen"


def _whole_words(pattern: str) -> str:
    return f"(?<= )(?:{pattern})(?= )"


def _lines(table: str) -> list[list[str]]:
    return [[x.strip() for x in line.split(" | ")] for line in table.strip().splitlines()]


def ungated() -> str:
    """A pattern that every text without ``GATE`` matches if any rule does."""
    grant = next(pattern for form, _, pattern in FORMS if form == "grant")
    wording = dict.fromkeys(keyword for _, keyword, _ in _lines(WORDING))
    return _whole_words("|".join([grant.format("|".join(names for _, _, names in _lines(LICENSES))), *wording]))


def rules() -> list[tuple[int, str, str, str, float, bool]]:
    """All rules in order of priority: (priority, label, keyword, pattern, strength, plain)."""
    out = [(label, phrase.split()[0], phrase, 0.8, True) for phrase, label in PLAIN.items()]
    out += [(label, keyword, wording, 0.9, False) for label, keyword, wording in _lines(WORDING)]
    for form in FORMS:
        for label, keyword, names in _lines(LICENSES):
            out.append((label, keyword, form[2].format(names), form[1], False))
    return [(i, label, keyword, _whole_words(pattern), strength, plain) for i, (label, keyword, pattern, strength, plain) in enumerate(out)]


def _words(text: Column) -> Column:
    """The words of a text with one space before and after each."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")), F.lit(" "))


def _spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def _row_key() -> list[Column]:
    """Tells rows apart even where ids repeat; equal rows share their detections."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def detections(docs: DataFrame) -> DataFrame:
    """Every detection of every rule, with the words it covers.

    Returns doc_id, text_hash, label, strength, plain, first_word, last_word
    (from 0) and contained (within another detection, to be dropped).
    """
    spark = docs.sparkSession
    table = spark.createDataFrame(rules(), "priority int, label string, keyword string, pattern string, strength double, plain boolean")
    texts = docs.select(*_row_key(), _words(F.col("text")).alias("words")).where(F.contains("words", F.lit(GATE)) | F.rlike("words", F.lit(ungated())))
    # The rules are a fixed short list, held by every task.
    tried = texts.join(F.broadcast(table), F.contains("words", "keyword") & F.rlike("words", "pattern"))
    pieces = tried.select(
        "doc_id", "text_hash", "priority", "label", "strength", "plain",
        F.posexplode(F.arrays_zip(F.split("words", F.col("pattern")).alias("before"), F.regexp_extract_all("words", F.col("pattern"), F.lit(0)).alias("match"))),
    ).where("col.match is not null")
    so_far = Window.partitionBy("doc_id", "text_hash", "priority").orderBy("pos")
    before, inside = _spaces(F.col("col.before")), _spaces(F.col("col.match"))
    placed = (
        pieces.select("doc_id", "text_hash", "priority", "label", "strength", "plain", "pos", before.alias("before"), inside.alias("inside"))
        .distinct()
        .withColumn("last_word", (F.sum(F.col("before") + F.col("inside")).over(so_far) - 1).cast("long"))
        .withColumn("first_word", F.col("last_word") - F.col("inside"))
    )
    earlier = Window.partitionBy("doc_id", "text_hash").orderBy("first_word", F.desc("last_word"), "priority").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("contained", F.coalesce(F.max("last_word").over(earlier) >= F.col("last_word"), F.lit(False))).drop("before", "inside", "pos")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License labels of every document.

    Returns doc_id, n_words, n_base (places of the plain phrases), first_word
    and last_word (where the first and the last of them start; null without
    any), base_labels, labels (sorted, comma-joined, empty without any) and
    score (strength of the best evidence, 0 without any).
    """
    kept = F.col("plain") | ~F.col("contained")
    names = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    found = detections(docs).groupBy("doc_id", "text_hash").agg(
        F.count_if("plain").alias("n_base"),
        F.min(F.when(F.col("plain"), F.col("first_word"))).alias("first_word"),
        F.max(F.when(F.col("plain"), F.col("first_word"))).alias("last_word"),
        names(F.col("plain")).alias("base_labels"),
        names(kept).alias("labels"),
        F.max(F.when(kept, F.col("strength"))).alias("score"),
    )
    words = docs.select(*_row_key(), _words(F.col("text")).alias("words"))
    counted = words.select("doc_id", "text_hash", F.when(F.col("words") == "  ", 0).otherwise(_spaces(F.col("words")) - 1).cast("long").alias("n_words"))
    same = (counted.doc_id.eqNullSafe(found.doc_id)) & (counted.text_hash == found.text_hash)
    return counted.join(found, same, "left").select(
        counted.doc_id, "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )
