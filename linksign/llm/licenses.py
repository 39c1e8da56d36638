"""Licence detection by ordered signature rules, in built-in Spark functions only.

There are rules for names and rules for texts.  Every licence has a label, keywords
and a pattern for its name; every template says how texts refer to a licence and how
much that reference is worth.  Licence texts, notices and addresses, which often do
not name the licence, are recognised by sentences of their own.  A document is
compared with a rule only if it holds the cue of some rule, which every match
contains, and one of the rule's keywords: there is one for each way to write the name.

Rules match whole words of the normalised text: A-Z in lower case, words made
of digits, letters and characters beyond ASCII, everything else a separator.
A detection is dropped when one of higher priority, or a longer one of the
same priority, covers its words: ``licensed under the gnu general public
license version 3`` also contains ``gnu general public license``, which alone
would name no version.  The detections of a text are gone through once, in the order
of their places, so a list of many thousand notices takes no longer for each.

Null and empty texts have no words and no labels.  Each row is judged by
itself, so repeated rows get the same answer.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence by themselves, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Label, keywords separated by ``|``, and the licence's name as a pattern over normalised words.
LICENSES = [
    ("mit", "mit", "mit"),
    ("mit-0", "mit", "mit (?:0|no attribution)"),
    ("apache-1.1", "apache", "apache(?: software)?(?: license)?(?: version)? 1 1"),
    ("apache-2", "apache", "apache(?: software)?(?: license)?(?: version)? 2(?: 0)?"),
    ("bsd-2-clause", "bsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)"),
    ("bsd-4-clause", "bsd", "(?:bsd 4 clause|4 clause bsd|original bsd)"),
    ("0bsd", "0bsd", "0bsd"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("boost-1", "boost", "boost(?: software)?(?: license)?(?: version)? 1(?: 0)?"),
    ("artistic-2", "artistic", "artistic(?: license)?(?: version)? 2(?: 0)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("postgresql", "postgresql", "postgresql"),
    ("python-2", "python|psf", "(?:python software foundation|psf)(?: license)?(?: version)?(?: 2(?: 0)?)?"),
    ("php-3", "php", "php(?: license)?(?: version)? 3(?: 0?1)?"),
    ("ofl-1.1", "ofl", "(?:sil )?ofl(?: version)? 1 1"),
    ("cddl-1", "cddl", "cddl(?: version)? 1(?: 0)?"),
    ("ecl-2", "ecl", "ecl(?: version)? 2(?: 0)?"),
    ("ms-pl", "microsoft", "microsoft public"),
    ("cc0-1", "cc0", "cc0(?: 1(?: 0)?)?"),
    *(
        (f"{short}-{version}", keyword, f"(?:{short}|{name}(?: license)?)(?: version| ?v)? ?{version.replace('.', ' ')}(?: 0)?")
        for short, keyword, name, versions in [
            ("gpl", "gpl|gnu", "gnu general public", ["1", "2", "3"]),
            ("lgpl", "lgpl|gnu", "gnu (?:lesser|library) general public", ["2", "2.1", "3"]),
            ("agpl", "agpl|gnu", "gnu affero general public", ["1", "3"]),
            ("fdl", "fdl|gnu", "gnu free documentation", ["1.1", "1.2", "1.3"]),
            ("mpl", "mpl|mozilla", "mozilla public", ["1", "1.1", "2"]),
            ("epl", "epl|eclipse", "eclipse public", ["1", "2"]),
            ("eupl", "eupl|european", "european union public", ["1.1", "1.2"]),
        ]
        for version in versions
    ),
    *(
        (label, keyword, f"(?:{short}|{name})")
        for label, keyword, short, name in [
            ("gpl", "gpl|gnu", "gpl", "gnu general public"),
            ("lgpl", "lgpl|gnu", "lgpl", "gnu (?:lesser|library) general public"),
            ("agpl", "agpl|gnu", "agpl", "gnu affero general public"),
            ("mpl", "mpl|mozilla", "mpl", "mozilla public"),
            ("epl", "epl|eclipse", "epl", "eclipse public"),
            ("apache", "apache", "apache", "apache software"),
            ("bsd", "bsd|berkeley", "bsd", "berkeley software distribution"),
        ]
    ),
    *(
        (f"cc-{terms}", "cc|creative", f"(?:cc|creative commons) {pattern}(?: [1-4] [05])?")
        for terms, pattern in [
            ("by", "(?:by|attribution)"),
            ("by-sa", "(?:by|attribution) (?:sa|share ?alike)"),
            ("by-nd", "(?:by|attribution) (?:nd|no ?deriv(?:ative)?s)"),
            ("by-nc", "(?:by|attribution) (?:nc|non ?commercial)"),
            ("by-nc-sa", "(?:by|attribution) (?:nc|non ?commercial) (?:sa|share ?alike)"),
            ("by-nc-nd", "(?:by|attribution) (?:nc|non ?commercial) (?:nd|no ?deriv(?:ative)?s)"),
        ]
    ),
]

#: How a text refers to a licence: priority, confidence, and a pattern around its name.
TEMPLATES = [
    (3, 1.0, "spdx license identifier {}(?: only| or later)?"),
    (2, 0.9, "(?:licensed|released|distributed|published|available|covered|offered|shared) (?:under|by|with)"
             "(?: the)?(?: terms of)?(?: the)? {}(?: international| unported)?(?: public)?(?: license)?"),
    (2, 0.9, "under(?: the)?(?: terms of)? the {} license"),
    (2, 0.8, "license {}"),
    (1, 0.6, "{}(?: international| unported)?(?: public)? license"),
]

#: Sentences of licence texts, of the notices that go with them, and addresses: label, keyword, pattern.
_GNU = "(?:under the terms of )?(?:the )?gnu {} license as published by the free software foundation(?: either)? version {}"
TEXTS = [
    ("mit", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("boost-1", "hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("isc", "hereby granted", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that"),
    ("0bsd", "hereby granted", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software"),
    ("postgresql", "hereby granted", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("hpnd", "hereby granted", "permission to use copy modify(?: and)? distribute(?: and sell)? this software and its documentation for any purpose(?: and)?(?: without fee)? is hereby granted(?: without fee)? provided that"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("bsd-3-clause", "neither the name", "neither the name of (?:[^ ]+ ){1,16}?may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "advertising materials", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("php-3", "redistributions of any form", "redistributions of any form whatsoever must retain the following acknowledge?ment this product includes php"),
    ("zlib", "without any express or implied warranty", "provided as is without any express or implied warranty in no event will the authors? be held liable for any damages"),
    ("unlicense", "free and unencumbered", "this is free and unencumbered software released into the public domain"),
    ("cc0-1", "waived all copyright", "has waived all copyright and related or neighbou?ring rights"),
    ("python-2", "psf is making", "psf is making python available to licensee on an as is basis"),
    ("wtfpl", "public license", "do what the fuck you want to public license"),
    ("ofl-1.1", "open font license", "sil open font license version 1 1"),
    ("cddl-1", "common development", "common development and distribution license(?: cddl)?(?: version 1 0)?"),
    ("mpl-1.1", "mozilla", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("mpl-2", "mozilla", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("epl-1", "eclipse", "made available under the terms of the eclipse public license v(?:ersion)? ?1 0"),
    ("epl-2", "eclipse", "made available under the terms of the eclipse public license v(?:ersion)? ?2 0"),
    ("gpl-2", "free software foundation", _GNU.format("general public", "2")),
    ("gpl-3", "free software foundation", _GNU.format("general public", "3")),
    ("lgpl-2", "free software foundation", _GNU.format("library general public", "2")),
    ("lgpl-2.1", "free software foundation", _GNU.format("lesser general public", "2 1")),
    ("lgpl-3", "free software foundation", _GNU.format("lesser general public", "3")),
    ("agpl-3", "free software foundation", _GNU.format("affero general public", "3")),
    ("gpl-2", "june 1991", "gnu general public license version 2 june 1991"),
    ("gpl-3", "june 2007", "gnu general public license version 3 29 june 2007"),
    ("lgpl-2.1", "february 1999", "gnu lesser general public license version 2 1 february 1999"),
    ("lgpl-3", "june 2007", "gnu lesser general public license version 3 29 june 2007"),
    ("agpl-3", "november 2007", "gnu affero general public license version 3 19 november 2007"),
    ("apache-2", "apache org", "apache org licenses license 2 0"),
    ("mit", "opensource org", "opensource org licenses? mit"),
    ("bsd-2-clause", "opensource org", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource org", "opensource org licenses? bsd 3 clause"),
    ("gpl-2", "gnu org", "gnu org licenses(?: old licenses)? gpl 2 0"),
    ("gpl-3", "gnu org", "gnu org licenses gpl 3 0"),
    ("lgpl-3", "gnu org", "gnu org licenses lgpl 3 0"),
    ("agpl-3", "gnu org", "gnu org licenses agpl 3 0"),
    ("mpl-2", "mozilla org", "mozilla org mpl 2 0"),
    ("cc0-1", "creativecommons org", "creativecommons org publicdomain zero 1 0"),
    ("cc-by", "creativecommons org", "creativecommons org licenses by [1-4] [05]"),
    ("cc-by-sa", "creativecommons org", "creativecommons org licenses by sa [1-4] [05]"),
    ("cc-by-nd", "creativecommons org", "creativecommons org licenses by nd [1-4] [05]"),
    ("cc-by-nc", "creativecommons org", "creativecommons org licenses by nc [1-4] [05]"),
    ("cc-by-nc-sa", "creativecommons org", "creativecommons org licenses by nc sa [1-4] [05]"),
    ("cc-by-nc-nd", "creativecommons org", "creativecommons org licenses by nc nd [1-4] [05]"),
]

_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    label: str
    keywords: list[str]  # every match holds one of them
    priority: int
    confidence: float
    pattern: str
    cue: str  # a pattern that every match contains


def _cue(template: str) -> str:
    """What a template demands whatever the licence: the word ``license``, or else all that precedes the name."""
    demanded = re.sub(r"\(\?:[^()]*\)\?", "", template)
    return "license" if re.search(r"\blicense\b", demanded) else demanded.partition(" {}")[0]


RULES = [
    Rule(label, [" " + k for k in keywords.split("|")], priority, confidence, " " + template.format(name) + "(?= )", _cue(template))
    for priority, confidence, template in TEMPLATES
    for label, keywords, name in LICENSES
] + [
    Rule(label, [" " + keyword], 3, 1.0, f" {pattern}(?= )", "license" if " license" in pattern else keyword)
    for label, keyword, pattern in TEXTS
]


def _mention(rules: list[Rule]) -> str:
    """A pattern for raw texts; those without a match hold no phrase and match no rule."""
    return "(?i)" + "|".join(dict.fromkeys([*(rule.cue for rule in rules), *PHRASES])).replace(" ", _GAP)


def _words(c: Column) -> Column:
    """Words in a normalised text, where one space precedes each."""
    return F.length(c) - F.length(F.replace(c, F.lit(" ")))


def _word_count(text: Column) -> Column:
    """Words of a raw text: the pieces between separators, but for empty ones at either end."""
    edges = [F.when(c.rlike("^" + _GAP[:-1]), 1).otherwise(0) for c in (F.left(text, F.lit(1)), F.right(text, F.lit(1)))]
    return F.when(text == "", 0).otherwise(F.size(F.split(text, _GAP)) - edges[0] - edges[1]).cast("long")


def _detections(text: Column, rule: Column) -> Column:
    """Every place of one rule: label, priority, confidence, first word and the word after the last."""
    between = F.transform(F.split(text, rule["pattern"], -1), _words)
    matched = F.transform(F.regexp_extract_all(text, rule["pattern"], F.lit(0)), _words)
    none = F.array().cast("array<struct<start:int,stop:int>>")
    placed = F.aggregate(
        F.arrays_zip(F.slice(between, 1, F.size(matched)).alias("gap"), matched.alias("size")),
        F.struct(F.lit(0).alias("at"), none.alias("places")),
        lambda acc, x: F.struct(
            (acc["at"] + x["gap"] + x["size"]).alias("at"),
            F.concat(acc["places"], F.array(F.struct(
                (acc["at"] + x["gap"]).alias("start"), (acc["at"] + x["gap"] + x["size"]).alias("stop")
            ))).alias("places"),
        ),
        lambda acc: acc["places"],
    )
    return F.transform(placed, lambda p: F.struct(
        rule["label"].alias("label"), rule["priority"].alias("priority"), rule["confidence"].alias("confidence"),
        p["start"].alias("start"), p["stop"].alias("stop"),
    ))


def _uncovered(found: Column, kind: str, priorities: int) -> Column:
    """Detections that none of higher priority, and no longer one of the same priority, covers.

    In the order of first words, longer ones first, whatever covers a detection comes
    before it.  So it is enough to know, for each priority, how far the detections
    reached so far and where the first to reach that far began.
    """
    ordered = F.array_sort(F.transform(found, lambda d: F.struct(
        d["start"].alias("start"), (-d["stop"]).alias("end"), (-d["priority"]).alias("rank"), d.alias("own")
    )))
    nowhere = F.struct(F.lit(-1).alias("stop"), F.lit(-1).alias("start"))

    def step(acc: Column, item: Column) -> Column:
        d, reached = item["own"], acc["reached"]
        same = F.element_at(reached, d["priority"])
        covered = (
            F.exists(F.slice(reached, d["priority"] + 1, F.lit(priorities)), lambda other: other["stop"] >= d["stop"])
            | (same["stop"] > d["stop"])
            | ((same["stop"] == d["stop"]) & (same["start"] < d["start"]))
        )
        own = F.struct(d["stop"].alias("stop"), d["start"].alias("start"))
        return F.struct(
            F.transform(reached, lambda r, i: F.when((i + 1 == d["priority"]) & (r["stop"] < d["stop"]), own).otherwise(r)).alias("reached"),
            F.when(covered, acc["kept"]).otherwise(F.concat(acc["kept"], F.array(d))).alias("kept"),
        )

    start = F.struct(F.array(*[nowhere] * priorities).alias("reached"), F.array().cast(kind).alias("kept"))
    return F.aggregate(ordered, start, step, lambda acc: acc["kept"])


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """One row per document: word count, places of :data:`PHRASES`, detections and labels.

    ``detections`` holds what is left after suppression; ``labels`` joins
    their labels with those of the phrases, which are never suppressed.
    """
    table = F.array(*(F.struct(*(F.lit(v).alias(n) for n, v in rule._asdict().items() if n != "cue")) for rule in rules))
    phrase = " (?:" + "|".join(PHRASES) + ")(?= )"
    label_of = F.create_map(*(F.lit(x) for name, label in PHRASES.items() for x in (" " + name, label)))
    own = F.coalesce(F.col(text).cast("string"), F.lit(""))
    normal = F.translate(F.concat(F.lit(" "), F.trim(F.regexp_replace(own, _GAP, " ")), F.lit(" ")), _UPPER, _LOWER)
    words = docs.select(
        F.col(key), _word_count(own).alias("n_words"),
        F.when(own.rlike(_mention(rules)), normal).alias("words"),
    )
    c = F.col("words")
    found = words.select(
        key, "n_words", "words",
        F.regexp_extract_all(c, F.lit(phrase), F.lit(0)).alias("phrases"), F.split(c, phrase, -1).alias("between"),
        F.when(c.isNotNull(), F.flatten(F.transform(
            F.filter(table, lambda r: F.exists(r["keywords"], lambda k: F.contains(c, k)) & F.regexp_like(c, r["pattern"])),
            lambda r: _detections(c, r),
        ))).alias("all"),
    )
    kept = _uncovered(F.col("all"), found.schema["all"].dataType.simpleString(), max(rule.priority for rule in rules))
    last = _words(F.element_at("phrases", -1)) + _words(F.element_at("between", -1)) - 1
    has = F.size("phrases") > 0
    base = F.transform("phrases", lambda p: label_of[p])
    found = found.select(
        key, "n_words", F.when(has, F.size("phrases")).otherwise(0).cast("long").alias("n_phrases"),
        F.when(has, _words(F.element_at("between", 1))).cast("long").alias("first_word"),
        F.when(has, F.col("n_words") - last).alias("last_word"),
        F.when(has, F.array_sort(F.array_distinct(base))).otherwise(F.array().cast("array<string>")).alias("phrase_labels"),
        F.coalesce(kept, F.array().cast(found.schema["all"].dataType)).alias("detections"),
    )
    confidence = F.greatest(
        F.coalesce(F.array_max(F.transform("detections", lambda d: d["confidence"])), F.lit(0.0)),
        F.when(F.col("n_phrases") > 0, 0.9).otherwise(0.0),
    )
    labels = F.array_sort(F.array_union("phrase_labels", F.transform("detections", lambda d: d["label"])))
    return found.select("*", labels.alias("labels"), confidence.alias("confidence"))
