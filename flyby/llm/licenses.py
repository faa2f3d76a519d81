"""Licence notices in texts, by ordered signature rules.

Every rule is a pattern over a text's words with a keyword that must occur
first.  Rules for a full notice come before rules for a mere name, so a notice
that contains a name is reported once, as the notice.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Licences: label; the keyword without which none of its rules can match; and a
# pattern for its names.  Patterns see lower-case words with one space between.
LICENSES = """
gpl-3.0-or-later | general public license | (gnu )?general public license (version |v )?3( 0)? or( any)? later( version)?
gpl-3.0 | general public license | (gnu )?general public license (version |v )?3( 0)?
gpl-2.0-or-later | general public license | (gnu )?general public license (version |v )?2( 0)? or( any)? later( version)?
gpl-2.0 | general public license | (gnu )?general public license (version |v )?2( 0)?
gpl-1.0 | general public license | (gnu )?general public license (version |v )?1( 0)?
agpl-3.0 | affero | (gnu )?affero general public license( version| v)?( 3)?( 0)?
lgpl-3.0 | lesser general | (gnu )?lesser general public license (version |v )?3( 0)?
lgpl-2.1 | lesser general | (gnu )?lesser general public license (version |v )?2 1
lgpl | lesser general | (gnu )?lesser general public license
lgpl-2.0 | library general | (gnu )?library general public license( version| v)?( 2)?( 0)?
gfdl-1.3 | free documentation | (gnu )?free documentation license (version |v )?1 3
gfdl-1.2 | free documentation | (gnu )?free documentation license (version |v )?1 2
gfdl | free documentation | (gnu )?free documentation license
apache-2.0 | apache | apache (software )?license (version |v )?2( 0)?
apache-1.1 | apache | apache (software )?license (version |v )?1 1
apache-1.0 | apache | apache (software )?license (version |v )?1 0
mit-0 | no attribution | mit no attribution( license)?
x11 | x11 | (mit )?x11 license
bsd-4-clause | bsd | (bsd 4 clause|4 clause bsd|four clause bsd|original bsd)( license)?
bsd-3-clause | bsd | (bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd)( license)?
bsd-2-clause | bsd | (bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd|freebsd)( license)?
bsd-0-clause | bsd | (0bsd|zero clause bsd|bsd zero clause)( license)?
bsd | bsd | bsd( style)? license
mpl-2.0 | mozilla | mozilla public license (version |v )?2( 0)?
mpl-1.1 | mozilla | mozilla public license (version |v )?1 1
mpl-1.0 | mozilla | mozilla public license (version |v )?1 0
epl-2.0 | eclipse | eclipse public license (version |v )?2( 0)?
epl-1.0 | eclipse | eclipse public license (version |v )?1( 0)?
edl-1.0 | eclipse | eclipse distribution license( version| v)?( 1)?( 0)?
cddl-1.1 | common development | common development and distribution license (version |v )?1 1
cddl-1.0 | common development | common development and distribution license( version| v)?( 1)?( 0)?
cpl-1.0 | common public | common public license( version| v)?( 1)?( 0)?
cpal-1.0 | attribution license | common public attribution license( version| v)?( 1)?( 0)?
eupl-1.2 | european union | european union public licen[cs]e (version |v )?1 2
eupl-1.1 | european union | european union public licen[cs]e (version |v )?1 1
isc | isc | isc license
zlib | zlib | (zlib libpng|zlib) license
libpng | libpng | libpng license
bsl-1.0 | boost | boost software license( version| v)?( 1)?( 0)?
unlicense | unlicense | (the )?unlicense
wtfpl | wtfpl | wtfpl
artistic-2.0 | artistic | artistic license (version |v )?2( 0)?
artistic-1.0 | artistic | artistic license( version| v)?( 1)?( 0)?
cc0-1.0 | cc0 | cc0( 1 0)?( universal)?
cc-by-nc-nd | cc by nc nd | cc by nc nd( [1-4] [05])?
cc-by-nc-sa | cc by nc sa | cc by nc sa( [1-4] [05])?
cc-by-nc | cc by nc | cc by nc( [1-4] [05])?
cc-by-nd | cc by nd | cc by nd( [1-4] [05])?
cc-by-sa | cc by sa | cc by sa( [1-4] [05])?
cc-by | cc by | cc by( [1-4] [05])?
cc-by-nc-nd | creative commons | creative commons attribution non ?commercial no ?deriv(ative)?s( works)?
cc-by-nc-sa | creative commons | creative commons attribution non ?commercial share ?alike
cc-by-nc | creative commons | creative commons attribution non ?commercial
cc-by-nd | creative commons | creative commons attribution no ?deriv(ative)?s( works)?
cc-by-sa | creative commons | creative commons attribution share ?alike
cc-by | creative commons | creative commons attribution
cc | creative commons | creative commons license
odbl-1.0 | open database | open database license( version| v)?( 1)?( 0)?
odc-by-1.0 | open data commons | open data commons attribution license( version| v)?( 1)?( 0)?
pddl-1.0 | public domain dedication | public domain dedication and license( version| v)?( 1)?( 0)?
cdla-permissive | community data | community data license agreement permissive( version| v)?( [12])?( 0)?
cdla-sharing | community data | community data license agreement sharing( version| v)?( 1)?( 0)?
ogl-uk | open government | open government licen[cs]e( version| v)?( [1-3])?( 0)?
ofl-1.1 | open font | (sil )?open font license( version| v)?( 1)?( [01])?
psf-2.0 | python software | python software foundation license( version| v)?( 2)?( 0)?
php-3.01 | php | php license( version| v)?( 3)?( 0?1)?
ruby | ruby | ruby license
openssl | openssl | openssl license
postgresql | postgresql | postgresql licen[cs]e
vim | vim | vim license
zpl-2.1 | zope | zope public license( version| v)?( 2)?( 1)?
w3c | w3c | w3c (software (notice and )?)?license
ms-pl | microsoft public | microsoft public license
ms-rl | microsoft reciprocal | microsoft reciprocal license
afl-3.0 | academic free | academic free license( version| v)?( 3)?( 0)?
osl-3.0 | open software | open software license( version| v)?( 3)?( 0)?
upl-1.0 | universal permissive | universal permissive license( version| v)?( 1)?( 0)?
ecl-2.0 | educational community | educational community license( version| v)?( 2)?( 0)?
ncsa | ncsa | (university of illinois )?ncsa open source license
mulan-2.0 | mulan | mulan permissive software license( version| v)?( 2)?( 0)?
blueoak-1.0 | blue oak | blue oak model license( 1 0 0)?
busl-1.1 | business source | business source license( version| v)?( 1)?( 1)?
sspl-1.0 | server side public | server side public license( version| v)?( 1)?( 0)?
elastic-2.0 | elastic | elastic license( version| v)?( 2)?( 0)?
polyform-nc | polyform | polyform noncommercial license( 1 0 0)?
openrail | rail | (open|bigscience|creativeml open) ?rail( m)?( license)?
llama | llama | llama( [1-4])? community license
watcom-1.0 | watcom | sybase open watcom public license( version| v)?( 1)?( 0)?
ipl-1.0 | ibm public | ibm public license( version| v)?( 1)?( 0)?
spl-1.0 | sun public | sun public license( version| v)?( 1)?( 0)?
qpl-1.0 | q public | q public license( version| v)?( 1)?( 0)?
apsl-2.0 | apple public | apple public source license( version| v)?( 2)?( 0)?
nasa-1.3 | nasa | nasa open source agreement( version| v)?( 1)?( 3)?
intel | intel | intel open source license
jpeg | jpeg | independent jpeg group license
unicode | unicode | unicode (data files and software )?license
gpl | general public license | (gnu )?general public license
mpl | mozilla | mozilla public license
apache | apache | apache (software )?license
mit | mit | mit license
"""

# Abbreviations that mean nothing but a licence, in the same form.  A plus sign is
# no word, so "GPL-2.0+" counts as gpl-2.0.
ABBREVIATIONS = """
gpl-3.0-or-later | gpl | (gnu )?gpl ?(version |v ?)?3( 0)? or( at your option)?( any)? later( version)?
gpl-3.0 | gpl | (gnu )?gpl ?(version |v ?)?3( 0)?( only)?
gpl-2.0-or-later | gpl | (gnu )?gpl ?(version |v ?)?2( 0)? or( at your option)?( any)? later( version)?
gpl-2.0 | gpl | (gnu )?gpl ?(version |v ?)?2( 0)?( only)?
gpl-1.0 | gpl | (gnu )?gpl ?(version |v ?)?1( 0)?( only| or later)?
agpl-3.0 | agpl | (gnu )?agpl(?! ?(version |v ?)?[12])( ?(version |v ?)?3( 0)?( only| or later)?)?
lgpl-3.0 | lgpl | (gnu )?lgpl ?(version |v ?)?3( 0)?( only| or later)?
lgpl-2.1 | lgpl | (gnu )?lgpl ?(version |v ?)?2 1( only| or later)?
lgpl-2.0 | lgpl | (gnu )?lgpl ?(version |v ?)?2(?! 1)( 0)?( only| or later)?
lgpl | lgpl | (gnu )?lgpl
gpl | gpl | (gnu )?gpl
"""

# Short names that mean a licence only after words that say so.
SHORT_NAMES = """
apache-2.0 | apache | apache ?v?2( 0)?
apache-1.1 | apache | apache 1 1
apache-1.0 | apache | apache 1 0
mit | mit | mit(?! press)
isc | isc | isc
bsd | bsd | bsd
zlib | zlib | zlib
mpl-2.0 | mpl | mpl ?v?2( 0)?
mpl-1.1 | mpl | mpl ?v?1 1
mpl-1.0 | mpl | mpl ?v?1 0
epl-2.0 | epl | epl ?v?2( 0)?
epl-1.0 | epl | epl ?v?1( 0)?
cddl-1.1 | cddl | cddl ?v?1 1
cddl-1.0 | cddl | cddl ?v?1 0
eupl-1.2 | eupl | eupl ?v?1 2
eupl-1.1 | eupl | eupl ?v?1 1
gfdl-1.3 | gfdl | gfdl ?v?1 3
gfdl-1.2 | gfdl | gfdl ?v?1 2
gfdl | gfdl | gfdl
"""

# SPDX identifiers that none of the names above cover: label, pattern.
IDENTIFIERS = """
mit-0 | mit 0
x11 | x11
edl-1.0 | edl 1 0
cpl-1.0 | cpl 1 0
cpal-1.0 | cpal 1 0
libpng | libpng( 2 0)?
bsl-1.0 | bsl 1 0
artistic-2.0 | artistic 2 0
artistic-1.0 | artistic 1 0
odbl-1.0 | odbl 1 0
odc-by-1.0 | odc by 1 0
pddl-1.0 | pddl 1 0
cdla-permissive | cdla permissive [12] 0
cdla-sharing | cdla sharing 1 0
ogl-uk | ogl uk [1-3] 0
ofl-1.1 | ofl 1 1
psf-2.0 | (psf|python) 2 0
php-3.01 | php 3 01
ruby | ruby
openssl | openssl
postgresql | postgresql
vim | vim
zpl-2.1 | zpl 2 1
w3c | w3c
ms-pl | ms pl
ms-rl | ms rl
afl-3.0 | afl 3 0
osl-3.0 | osl 3 0
upl-1.0 | upl 1 0
ecl-2.0 | ecl 2 0
ncsa | ncsa
mulan-2.0 | mulanpsl 2 0
blueoak-1.0 | blueoak 1 0 0
busl-1.1 | busl 1 1
sspl-1.0 | sspl 1 0
elastic-2.0 | elastic 2 0
polyform-nc | polyform noncommercial 1 0 0
watcom-1.0 | watcom 1 0
ipl-1.0 | ipl 1 0
spl-1.0 | spl 1 0
qpl-1.0 | qpl 1 0
apsl-2.0 | apsl 2 0
nasa-1.3 | nasa 1 3
intel | intel
jpeg | ijg
unicode | unicode (3 0|dfs 201[56]|tou)
"""

# Texts that only one licence has: label, keyword, pattern.
SIGNATURES = """
mit | permission is hereby | permission is hereby granted free of charge to any person obtaining a copy of this software
isc | permission to use | permission to use copy modify and or distribute this software for any purpose
bsd | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted
apache-2.0 | you may not use this file | you may not use this file except in compliance with the license
gpl | you can redistribute it | you can redistribute it and or modify it under the terms of the gnu general public license
lgpl | you can redistribute it | you can redistribute it and or modify it under the terms of the gnu (lesser|library) general public license
agpl-3.0 | you can redistribute it | you can redistribute it and or modify it under the terms of the gnu affero general public license
mpl-2.0 | source code form | this source code form is subject to the terms of the mozilla public license
zlib | provided as is | this software is provided as is without any express or implied warranty
unlicense | released into the public domain | this is free and unencumbered software released into the public domain
wtfpl | do what the | do what the fuck you want to public license
bsl-1.0 | machine executable | machine executable object code generated by a source language processor
proprietary | all rights reserved | all rights reserved
public-domain | public domain | (dedicated|released) (in)?to the public domain
"""

# How a licence is named: priority, score, the words around the name, and the names
# that may stand there.  Texts of SIGNATURES have priority 0 and score 1.  An SPDX
# header may join several licences; each one after the first follows a JOINT, which
# takes the place of the "or" or "and" between them.
SPDX = "spdx license identifier"
JOINT = "\uE000"
JOINED = (r"((?i:spdx-license-identifier:)|\G(?!\A))([ \t(]*+[A-Za-z0-9.+:-]++(?:[ \t]++(?i:with)[ \t]++[A-Za-z0-9.+-]++)?+"
          r"[ \t)]*+)(?<=[ \t)])(?i:or|and)(?=[ \t(])")
FORMS = (
    (1, 1.0, f"({SPDX} |(?<= {JOINT} )){{0}}",
     LICENSES + ABBREVIATIONS + SHORT_NAMES + IDENTIFIERS.replace(" | ", f" | {SPDX} | ")),
    (2, 0.95, "(licensed|released|distributed|available|provided|published) under (the )?(terms of )?(the )?{0}",
     LICENSES + ABBREVIATIONS + SHORT_NAMES),
    (3, 0.8, "{0}", LICENSES + ABBREVIATIONS),
)
PRIORITIES = 4

# Phrases that are also counted as plain mentions, with their labels.
MENTIONS = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Every text that a rule can match has one of these in lower case, or ``UNDER``.
GATES = ("licen", "gpl", "wtfpl", "cc", "creative", "bsd", "permi", "redistribut", "domain", "reserved",
         "implied", "machine", "rail", "agreement")

UNDER = "(?:released|distributed|available|provided|published)[^a-z0-9]++under"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words are runs of ASCII letters and digits and of all non-ASCII characters.
# Listed one by one, the other characters make a class that is tested in one step.
OTHERS = "".join(f"\\x{i:02X}" for i in range(128) if not chr(i).isalnum())
WORD, NOT_WORD = f"[^{OTHERS}]++", f"[{OTHERS}]++"
# Marks around a match; they cannot occur in words.
START, STOP = "\x01", "\x02"

RULE = "struct<rule:int, priority:int, score:double, label:string, keyword:string, pattern:string>"


def rules() -> list[dict]:
    """All rules in order; earlier ones win over equal later ones."""
    def table(text: str) -> list[tuple[str, str, str]]:
        rows = [[part.strip() for part in line.split(" | ")] for line in text.splitlines() if line]
        # Where the pattern starts with its keyword, "simple" need not be searched for "mpl".
        return [(label, f" {keyword}" if name.startswith(keyword) else keyword, name) for label, keyword, name in rows]

    found = [(0, 1.0, *row) for row in table(SIGNATURES)]
    found += [(priority, score, label, SPDX if SPDX in form else keyword, form.format(f"({name})"))
              for priority, score, form, names in FORMS for label, keyword, name in table(names)]
    return [{"rule": i, "priority": priority, "score": score, "label": label, "keyword": keyword, "pattern": pattern}
            for i, (priority, score, label, keyword, pattern) in enumerate(found)]


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def n_spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def matches(words: Column, pattern: Column) -> Column:
    """Where ``pattern`` matches whole words: ``first`` and ``last`` word, from 0, and the ``text``.

    ``words`` has one space before, between and after its words.  The matches
    are marked in the text, which is then cut at the marks; the spaces passed
    so far number the words.
    """
    marked = F.regexp_replace(words, F.concat(F.lit("(?<= )(?:"), pattern, F.lit(")(?= )")),
                              F.lit(f"{START}$0{STOP}"))
    nothing = F.lit(None).cast("array<struct<first:int, last:int, text:string>>")

    def step(acc: Column, piece: Column) -> Column:
        text, first = F.substring_index(piece, STOP, 1), acc["passed"] - 1
        span = F.struct(first.alias("first"), (first + n_spaces(text)).alias("last"), text.alias("text"))
        return F.struct((acc["passed"] + n_spaces(piece)).alias("passed"), F.array_append(acc["found"], span).alias("found"))

    def numbered(pieces: Column) -> Column:
        start = F.struct(n_spaces(pieces[0]).alias("passed"), F.coalesce(nothing, F.array()).alias("found"))
        return F.aggregate(F.slice(pieces, 2, F.size(pieces)), start, step, lambda acc: acc["found"])

    return bound(F.split(marked, START), numbered)


def without_contained(detections: Column) -> Column:
    """Detections without those that lie inside one of the same or a stronger priority.

    In order of their start, longest first, a detection lies inside an earlier
    one exactly if that one ends no earlier.
    """
    def step(acc: Column, d: Column) -> Column:
        inside = F.exists(F.slice(acc["ends"], 1, d["priority"] + 1), lambda end: end >= d["last"])
        ends = F.transform(acc["ends"], lambda end, i: F.when(i == d["priority"], F.greatest(end, d["last"])).otherwise(end))
        return F.struct(ends.alias("ends"), F.when(inside, acc["kept"]).otherwise(F.array_append(acc["kept"], d)).alias("kept"))

    ordered = F.array_sort(F.transform(detections, lambda d: F.struct(
        d["first"].alias("first"), (-d["last"]).alias("longest"), d["priority"].alias("priority"), d["rule"].alias("rule"),
        d["last"].alias("last"), d["label"].alias("label"), d["score"].alias("score"))))
    start = F.struct(F.array_repeat(F.lit(-1), PRIORITIES).alias("ends"), F.slice(ordered, 1, 0).alias("kept"))
    return F.transform(F.aggregate(ordered, start, step, lambda acc: acc["kept"]),
                       lambda d: F.struct(*(d[c].alias(c) for c in ("first", "last", "label", "rule", "score"))))


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with three columns, replacing columns of those names.

    * ``n_words``: words of the text;
    * ``mentions``: every place of the phrases in ``MENTIONS``, with ``first`` and
      ``last`` word (from 0) and ``text``;
    * ``detections``: licences found by the rules, with ``first`` and ``last`` word,
      ``label``, ``rule`` and ``score`` (0 to 1), without those inside stronger ones.

    NULL and empty texts have 0 words and empty arrays.

    Only built-in functions run, row by row without a shuffle.  Texts without
    any of the ``GATES`` or ``UNDER`` skip the search; for the others, a rule's pattern is
    tried only if its keyword occurs.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lower = F.lower(text)
    passes = reduce(lambda a, b: a | b, (F.contains(lower, F.lit(g)) for g in GATES)) | F.rlike(lower, F.lit(UNDER))
    joined = F.when(F.contains(lower, F.lit("spdx")), F.regexp_replace(text, JOINED, f"$1$2{JOINT}")).otherwise(text)
    words = F.when(passes, F.concat(F.lit(" "), F.trim(F.regexp_replace(F.translate(joined, UPPER, LOWER), NOT_WORD, " ")),
                                    F.lit(" ")))
    every_rule = F.from_json(F.lit(json.dumps(rules())), f"array<{RULE}>")
    # A generator of one row keeps the words from being worked out again for every rule.
    ready = docs.withColumn("_words", F.explode(F.array(words)))
    keywords = F.array(*(F.lit(keyword) for keyword in sorted({rule["keyword"] for rule in rules()})))
    fitting = bound(F.filter(keywords, lambda keyword: F.contains(F.col("_words"), keyword)),
                    lambda present: F.filter(every_rule, lambda r: F.array_contains(present, r["keyword"])))
    found = F.flatten(F.transform(fitting, lambda r: F.transform(
        matches(F.col("_words"), r["pattern"]),
        lambda m: F.struct(m["first"].alias("first"), m["last"].alias("last"), r["priority"].alias("priority"),
                           r["rule"].alias("rule"), r["label"].alias("label"), r["score"].alias("score")))))
    none = F.col("_words").isNull()
    mentions = matches(F.col("_words"), F.lit("|".join(MENTIONS)))
    detections = without_contained(found)
    return (ready.withColumns({
        "n_words": F.regexp_count(text, F.lit(WORD)).cast("bigint"),
        "mentions": F.when(none, F.array()).otherwise(mentions),
        "detections": F.when(none, F.array()).otherwise(detections)}).drop("_words"))
