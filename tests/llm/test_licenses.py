"""License detections against a plain word-by-word search, and the rules' order."""

from __future__ import annotations

import re

from callscope.llm import licenses

TEXTS = [
    None, "", "--- ", "word", "MIT License", "mit-license, MIT\tlicense; permit license", "xmit license mit licenses",
    "Licensed under the Apache License, Version 2.0", "the GNU General Public License v3 or later and Apache license",
    "SPDX-License-Identifier: BSD-3-Clause", "été mit license été", "a " * 3000 + "mit license " * 40, "İ mit license K",
]
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_search(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    places = [(i, label) for phrase, label in licenses.PLAIN.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [p[0] for p in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({p[1] for p in places}))


def test_plain_phrases_and_labels(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(4, "MIT License", "x"), (None, "MIT license", "x")]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, labels string").repartition(3)).collect()
    assert len(got) == len(rows)
    for r in got:
        text = "MIT license" if r.doc_id is None else TEXTS[r.doc_id]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_search(text), text
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)
    labels = {r.doc_id: r.labels for r in got}
    assert labels[9] == "bsd-3-clause" and "apache-2.0" in labels[7]


def test_shorter_detections_within_longer_ones_are_dropped(spark):
    docs = spark.createDataFrame([(1, "released under the BSD 3-clause license")], "doc_id long, text string")
    found = licenses.detections(docs).collect()
    assert len(found) > 2
    assert [(r.label, r.first_word, r.last_word) for r in found if not r.contained] == [("bsd-3-clause", 0, 6)]


def test_many_rules_in_one_order():
    table = licenses.rules()
    assert len(table) > 200 and [r[0] for r in table] == list(range(len(table)))
    assert all(re.compile(r[3]) for r in table)


def test_no_documents(spark):
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def examples(pattern):
    """A text for each way through a rule's alternatives, optional parts left out."""
    from re import _parser as parser

    def ways(items):
        out = [""]
        for op, arg in items:
            name = str(op)
            if name == "LITERAL":
                more = [chr(arg)]
            elif name == "IN":
                more = [chr(arg[0][1] if str(arg[0][0]) == "LITERAL" else arg[0][1][0])]
            elif name == "BRANCH":
                more = [w for branch in arg[1] for w in ways(branch)]
            elif name == "SUBPATTERN":
                more = ways(arg[3])
            elif name in ("MAX_REPEAT", "MIN_REPEAT"):
                more = [w * arg[0] for w in ways(arg[2])] if arg[0] else [""]
            else:
                assert name in ("ASSERT", "AT"), name
                more = [""]
            out = [a + b for a in out for b in more]
        return out

    return {f" {w} " for w in ways(parser.parse(pattern))}


def test_every_way_to_match_a_rule_passes_the_prefilter():
    ungated = re.compile(licenses.ungated())
    for _, label, keyword, pattern, _, _ in licenses.rules():
        for text in examples(pattern):
            assert re.search(pattern, text), (label, text)
            assert keyword in text, (label, keyword, text)
            assert licenses.GATE in text or ungated.search(text), (label, text)


def test_grants_and_names_without_the_usual_words(spark):
    texts = {
        "Released under the GPL v3": "gpl-3.0", "distributed under CC BY 4.0": "cc-by-4.0", "Expat license": "mit",
        "a commercial license": "proprietary", "PNG reference library license": "libpng", "released under pressure": "",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.labels for r in licenses.scan_licenses(docs).orderBy("doc_id").collect()] == list(texts.values())


def test_license_texts_without_a_title(spark):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
        1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
        2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. """
    names = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software. "
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice appears."
    notice = "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    apache = "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    texts = {
        grant: "mit", bsd + "THIS SOFTWARE IS PROVIDED": "bsd-2-clause", bsd + names + "THIS SOFTWARE IS PROVIDED": "bsd-3-clause", bsd[:60]: "bsd", isc: "isc",
        notice: "gpl,gpl-3.0-or-later", apache: "apache-2.0", "https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa-4.0",
        "under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc-4.0",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.labels for r in licenses.scan_licenses(docs).orderBy("doc_id").collect()] == list(texts.values())
