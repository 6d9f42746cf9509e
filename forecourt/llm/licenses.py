"""License notices in texts, found by ordered signature rules.

Each rule is a regular expression over a text's words, in lower case and with
single spaces between them, behind a keyword without which it can't match. Where
detections overlap, one that lies within another of the same or a higher
priority is suppressed. Only DataFrame operations are used.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from forecourt.llm.spans import let, match_positions, matches
from forecourt.llm.tables import ascii_lower, documents, saved

#: Phrases that always count, wherever their words stand one after another.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Label, keyword, identifier and names of licenses, as patterns over lower-case words. Specific ones come before
#: the families that they belong to.
LICENSES = """
mit | mit | mit | (?:the )?mit (?:x11 )?licen[cs]e|expat licen[cs]e
mit-0 | mit | mit 0 | mit no attribution
apache-2 | apache | apache 2 0 | apache (?:software )?licen[cs]e (?:v|version )?2(?: 0)?|apache 2(?: 0)? licen[cs]e
apache-1.1 | apache | apache 1 1 | apache (?:software )?licen[cs]e (?:v|version )?1 1
apache | apache | apache | apache (?:software )?licen[cs]e
agpl-3 | affero | agpl 3 0(?: only| or later)? | (?:gnu )?affero general public licen[cs]e (?:v|version )?3
agpl | affero | agpl | (?:gnu )?affero general public licen[cs]e
lgpl-3 | lesser | lgpl 3 0(?: only| or later)? | (?:gnu )?lesser general public licen[cs]e (?:v|version )?3
lgpl-2.1 | lesser | lgpl 2 1(?: only| or later)? | (?:gnu )?lesser general public licen[cs]e (?:v|version )?2 1
lgpl | general public | lgpl | (?:gnu )?(?:lesser|library) general public licen[cs]e
gpl-3 | general public | gpl 3 0(?: only| or later)? | (?:gnu )?general public licen[cs]e (?:v|version )?3
gpl-2 | general public | gpl 2 0(?: only| or later)? | (?:gnu )?general public licen[cs]e (?:v|version )?2
gpl | general public | gpl | (?:gnu )?general public licen[cs]e
gfdl | free documentation | gfdl 1 [123](?: only| or later)? | (?:gnu )?free documentation licen[cs]e
bsd-2 | bsd | bsd 2 clause | (?:simplified|2 clause|two clause|freebsd) bsd licen[cs]e|bsd 2 clause
bsd-3 | bsd | bsd 3 clause | (?:new|modified|revised|3 clause|three clause) bsd licen[cs]e|bsd 3 clause
bsd-4 | bsd | bsd 4 clause | (?:original|4 clause|four clause) bsd licen[cs]e|bsd 4 clause
bsd-0 | bsd | 0bsd | zero clause bsd(?: licen[cs]e)?|bsd zero clause
bsd | bsd | bsd | bsd (?:style )?licen[cs]e
isc | isc | isc | isc licen[cs]e
mpl-2 | mozilla | mpl 2 0 | mozilla public licen[cs]e (?:v|version )?2
mpl-1.1 | mozilla | mpl 1 1 | mozilla public licen[cs]e (?:v|version )?1 1
mpl | mozilla | mpl | mozilla public licen[cs]e
epl-2 | eclipse | epl 2 0 | eclipse public licen[cs]e (?:v|version )?2
epl-1 | eclipse | epl 1 0 | eclipse public licen[cs]e (?:v|version )?1
epl | eclipse | epl | eclipse public licen[cs]e
edl | eclipse | edl 1 0 | eclipse distribution licen[cs]e
eupl | european union | eupl 1 [12] | european union public licen[cs]e
cddl | common development | cddl 1 [01] | common development and distribution licen[cs]e
cpl | common public | cpl 1 0 | common public licen[cs]e
ipl | ibm public | ipl 1 0 | ibm public licen[cs]e
osl | open software | osl 3 0 | open software licen[cs]e
afl | academic free | afl 3 0 | academic free licen[cs]e
artistic-2 | artistic | artistic 2 0 | artistic licen[cs]e (?:v|version )?2
artistic | artistic | artistic 1 0 | artistic licen[cs]e
boost | boost | bsl 1 0 | boost software licen[cs]e
zlib | zlib | zlib | zlib(?: libpng)? licen[cs]e
libpng | libpng | libpng 2 0 | libpng licen[cs]e
unlicense | unlicense | unlicense | (?:the )?unlicense
wtfpl | what the | wtfpl | do what the \\w+ you want to public licen[cs]e
postgresql | postgresql | postgresql | postgresql licen[cs]e
python | python | psf 2 0 | python software foundation licen[cs]e
php | php | php 3 01 | php licen[cs]e
ruby | ruby | ruby | ruby licen[cs]e
openssl | openssl | openssl | openssl licen[cs]e
ncsa | ncsa | ncsa | (?:university of illinois )?ncsa open source licen[cs]e
ms-pl | microsoft public | ms pl | microsoft public licen[cs]e
ms-rl | microsoft reciprocal | ms rl | microsoft reciprocal licen[cs]e
ofl | open font | ofl 1 1 | (?:sil )?open font licen[cs]e
odbl | open data | odbl 1 0 | open (?:data commons open )?database licen[cs]e|open data commons open database licen[cs]e
odc-by | open data | odc by 1 0 | open data commons attribution licen[cs]e
pddl | public domain | pddl 1 0 | public domain dedication and licen[cs]e
cecill | cecill | cecill 2 1 | cecill(?: free software)? licen[cs]e
bsl | business source | busl 1 1 | business source licen[cs]e
sspl | server side | sspl 1 0 | server side public licen[cs]e
elastic | elastic | elastic 2 0 | elastic licen[cs]e
cc0 | cc0 | cc0 1 0 | cc0(?: 1 0)?(?: universal)?
cc0 | creative commons | cc0 | creative commons (?:zero|public domain dedication)
cc-by-nc-nd | cc by | cc by nc nd(?: [1-4] [05])? | cc by nc nd(?: [1-4] [05])?
cc-by-nc-sa | cc by | cc by nc sa(?: [1-4] [05])? | cc by nc sa(?: [1-4] [05])?
cc-by-nc | cc by | cc by nc(?: [1-4] [05])? | cc by nc(?: [1-4] [05])?
cc-by-nd | cc by | cc by nd(?: [1-4] [05])? | cc by nd(?: [1-4] [05])?
cc-by-sa | cc by | cc by sa(?: [1-4] [05])? | cc by sa(?: [1-4] [05])?
cc-by | cc by | cc by(?: [1-4] [05])? | cc by(?: [1-4] [05])?
cc-by-nc-nd | creative commons | cc by nc nd | creative commons attribution non ?commercial no ?deriv(?:ative)?s?
cc-by-nc-sa | creative commons | cc by nc sa | creative commons attribution non ?commercial share ?alike
cc-by-nc | creative commons | cc by nc | creative commons attribution non ?commercial
cc-by-nd | creative commons | cc by nd | creative commons attribution no ?deriv(?:ative)?s?
cc-by-sa | creative commons | cc by sa | creative commons attribution share ?alike
cc-by | creative commons | cc by | creative commons attribution
creative-commons | creative commons | cc | creative commons(?: licen[cs]e)?
public-domain | public domain | public domain | (?:in|into|to) the public domain
all-rights-reserved | rights reserved | all rights reserved | all rights reserved
"""

#: Label, keyword and pattern of sentences from license texts and their usual headers. Where licenses begin alike, the longer match decides.
SENTENCES = """
mit | hereby granted | permission is hereby granted free of charge(?: to any person obtaining a copy of this software)?
boost | hereby granted | permission is hereby granted free of charge to any person or organization
ofl | hereby granted | permission is hereby granted free of charge to any person obtaining a copy of the font software
ncsa | hereby granted | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal with the software
bsd | redistribution and use | redistribution and use in source and binary forms
bsd-0 | hereby granted | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted
isc | hereby granted | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that
postgresql | hereby granted | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
zlib | held liable | in no event will the authors be held liable for any damages arising from the use of this software
unlicense | unencumbered | this is free and unencumbered software released into the public domain
mpl-2 | mozilla | subject to the terms of the mozilla public license v 2 0
agpl-3 | affero | affero general public license as published by the free software foundation either version 3
lgpl-3 | lesser | lesser general public license as published by the free software foundation either version 3
lgpl-2.1 | lesser | lesser general public license as published by the free software foundation either version 2 1
gpl-3 | general public | gnu general public license as published by the free software foundation either version 3
gpl-2 | general public | gnu general public license as published by the free software foundation either version 2
"""

#: How notices name a license: priority (0 comes first), confidence and pattern.
NOTICES = (
    (0, 1.0, "spdx", r"spdx licen[cs]e identifier (?:{id})"),
    (0, 0.95, None, r"(?:re)?(?:licen[cs]ed|released|distributed|available|published|provided|shared|covered|governed) (?:under|by) (?:the )?(?:terms (?:and conditions )?of )?(?:the |a |an )?(?:{name})"),
    (1, 0.9, None, r"(?:subject to|see|accept|agree to|compliance with) (?:the )?(?:terms (?:and conditions )?of )?(?:the )?(?:{name})"),
    (1, 0.8, None, r"(?:{name})"),
    (0, 0.9, None, r"(?:licen[cs]ed|released|distributed|available|published) under (?:the )?(?:terms of )?(?:the )?(?:{short})"),
    # After a license's name, as in "MIT License, Apache License", the next word begins another one.
    (1, 0.7, None, r"(?<!mit |x11 |apache |bsd |isc |style |public |software |documentation )licen[cs]e (?:is |type |name )?(?:the )?(?:{short})"),
)
#: Short names are words of their own in many languages, so "license" must declare one: "License: MIT", "license = ruby", "The license is ISC".
_DECLARED = r"licen[cs]e(?: type| name)?(?:[\"'*`\x20]*[:=]| is )[\"'*`\x20\[(]*(?:the )?(?:{short})(?![a-z0-9])"

#: One or more characters between words; A to Z count as letters. Java matches a list faster than ranges.
_BETWEEN = "[" + "".join(f"\\x{c:02x}" for c in range(128) if not chr(c).isalnum()) + "]+"


#: Every notice has one of these in it, or a form of "CC BY" or "released under".
_HINTS = ("licen", "spdx", "cc0", "reserved", "domain", "commons", "bsd", "attribution", "hereby", "redistribution", "liable")


def may_have_notice(text: Column) -> Column:
    """A quick check that no text with a notice fails."""

    def check(lower: Column) -> Column:
        some = [F.contains(lower, F.lit(x)) for x in _HINTS]
        under = F.contains(lower, F.lit("under")) & lower.rlike(f"(?:released|distributed|available|published){_BETWEEN}under")
        return reduce(or_, some) | F.contains(lower, F.lit("cc")) & lower.rlike(r"cc[^a-z0-9]+by") | under

    return let(ascii_lower(text), check)


def count_words(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII."""
    parts = F.split(text, _BETWEEN, -1)
    return let(parts, lambda p: F.size(p) - (p[0] == "").cast("int") - ((F.size(p) > 1) & (F.element_at(p, -1) == "")).cast("int"))


class Rule(NamedTuple):
    """``priority`` -1 marks the phrases that always count. ``proof`` has to match the text with its punctuation, in lower case."""

    keyword: str
    pattern: str
    label: str
    priority: int
    score: float
    proof: str = ""


def _short(identifier: str) -> str:
    """An identifier as people write it: ``gpl 3 0`` also as GPLv3, GPL 3 or GPL version 3."""
    return re.sub(r"^([a-z ]+) (\d)( 0\b)?", lambda m: f"{m[1]}(?: |v| v| v | version )?{m[2]}{'(?: 0)?' if m[3] else ''}", identifier)


def signature_rules() -> list[Rule]:
    """All rules in their order: the phrases, every license in every kind of notice, then sentences of license texts."""
    phrases = [Rule(phrase, phrase, label, -1, 0.9) for phrase, label in PHRASES.items()]
    licenses = [[part.strip() for part in line.split(" | ")] for line in LICENSES.strip().splitlines()]
    notices = [
        Rule(
            re.match(r"\w+", identifier)[0] if "{short}" in pattern else keyword or own,
            pattern.format(id=identifier, name=name, short=_short(identifier)),
            label,
            priority,
            score,
            _DECLARED.format(short=_short(identifier).replace(" ", "[^a-z0-9]+")) if pattern.startswith("(?<!") else "",
        )
        for priority, score, keyword, pattern in NOTICES
        for label, own, identifier, name in licenses
    ]
    sentences = [[part.strip() for part in line.split(" | ")] for line in SENTENCES.strip().splitlines()]
    return phrases + notices + [Rule(keyword, pattern, label, 0, 0.95) for label, keyword, pattern in sentences]


def _spaces(x: Column) -> Column:
    return F.length(x) - F.length(F.replace(x, F.lit(" "), F.lit("")))


def detect_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every detection that isn't suppressed: ``id_col``, ``first_word``, ``last_word``, ``label``, ``priority`` and ``score``.

    Words are runs of letters, digits and characters beyond ASCII, counted from
    0. Phrases (priority -1) are never suppressed and suppress nothing.
    """
    rules = signature_rules()
    table = F.array(
        *[
            F.struct(F.lit(i).alias("rule"), F.lit(r.keyword).alias("keyword"), F.lit(f"(?<= ){r.pattern}(?= )").alias("pattern"), F.lit(r.proof).alias("proof"))
            for i, r in enumerate(rules)
        ]
    )
    some = docs.select(id_col, text_col).where(may_have_notice(F.col(text_col)))
    words = ascii_lower(F.regexp_replace(F.concat(F.lit(" "), text_col, F.lit(" ")), _BETWEEN, " "))
    tried = let(
        F.struct(words.alias("words"), ascii_lower(F.col(text_col)).alias("lower")),
        lambda text: F.transform(
            F.filter(table, lambda r: F.contains(text.words, r.keyword) & ((r.proof == "") | F.rlike(text.lower, r.proof))),
            lambda r: F.struct(r.rule.alias("rule"), matches(text.words, r.pattern, _spaces).alias("found")),
        ),
    )
    found = some.dropDuplicates([id_col]).select(F.col(id_col).alias("id"), F.explode(tried).alias("r")).select("id", "r.*").where(F.size("found") > 1)
    # The text begins with a space, so as many spaces as words stand before a word's own.
    places = match_positions(found, ["id", "rule"]).select("id", "rule", (F.col("start") - 1).alias("first_word"), (F.col("end") - 1).alias("last_word"))
    pick = lambda values: F.array(*map(F.lit, values))[F.col("rule")]
    places = places.select("*", pick([r.label for r in rules]).alias("label"), pick([r.priority for r in rules]).alias("priority"), pick([r.score for r in rules]).alias("score"))
    before = Window.partitionBy("id").orderBy("first_word", F.desc("last_word"), "priority", "rule").rowsBetween(Window.unboundedPreceding, -1)
    for p in sorted({r.priority for r in rules if r.priority >= 0}):
        reach = F.max(F.when(F.col("priority") == p, F.col("last_word"))).over(before)
        places = places.withColumn(f"reach_{p}", F.when(F.col("priority") >= p, reach))
    reached = F.greatest(F.lit(-1), *[F.col(c) for c in places.columns if c.startswith("reach_")])
    return places.where((F.col("priority") < 0) | (reached < F.col("last_word"))).select(
        F.col("id").alias(id_col), "first_word", "last_word", "label", "priority", "score"
    )


def license_summary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licenses by document.

    Returns one row per input row: ``id_col``; ``n_words``; ``n_base``, the places
    of the phrases; ``first_word`` and ``last_word``, where the first and the last
    of them start (null without any); ``base_labels``, theirs; ``labels``, those of
    all detections, both distinct, sorted and joined by commas; and ``score``, the
    confidence of the surest detection (0 without any). Null counts as the empty
    text. Rows that share an id must be repeats. Other columns are ignored.
    """
    base = F.col("priority") < 0
    joined = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    found = detect_licenses(docs, id_col, text_col).groupBy(id_col).agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("first_word"))).alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).alias("last_word"),
        joined(F.when(base, F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"),
        F.max("score").alias("score"),
    )
    counts = docs.select(id_col, count_words(F.coalesce(text_col, F.lit(""))).cast("bigint").alias("n_words"))
    return counts.join(saved(found, "licenses"), id_col, "left").fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents."""
    return license_summary(documents(spark, data_dir))
