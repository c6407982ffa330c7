"""Signature rules of the license scan.

A rule has a keyword that every match contains, a pattern over lower-case words with one
space between them, a label, and a priority (0 first). Patterns come from the families
below: the notice that applies a license, its name with a version, its short identifier
and its bare name.
"""

from __future__ import annotations

from typing import NamedTuple

VERSION = "(?:v|version |v |release )?"


class Rule(NamedTuple):
    keyword: str
    pattern: str
    label: str
    priority: int


# Phrases that are always reported.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Label, keyword, pattern of the name, pattern of the short identifier, versions.
FAMILIES = [
    ("agpl", "affero", "(?:gnu )?affero general public licen[sc]e", "agpl", "1.0 3.0"),
    ("lgpl", "lesser general", "(?:gnu )?lesser general public licen[sc]e", "lgpl", "2.0 2.1 3.0"),
    ("lgpl", "library general", "(?:gnu )?library general public licen[sc]e", "lgpl", "2.0"),
    ("gpl", "general public", "(?:gnu )?general public licen[sc]e", "gpl", "1.0 2.0 3.0"),
    ("gfdl", "free documentation", "(?:gnu )?free documentation licen[sc]e", "gfdl", "1.1 1.2 1.3"),
    ("apache", "apache", "apache(?: software)? licen[sc]e", "apache", "1.0 1.1 2.0"),
    ("mpl", "mozilla", "mozilla public licen[sc]e", "mpl", "1.0 1.1 2.0"),
    ("epl", "eclipse", "eclipse public licen[sc]e", "epl", "1.0 2.0"),
    ("cpl", "common public", "common public licen[sc]e", "cpl", "1.0"),
    ("cddl", "common development", "common development and distribution licen[sc]e", "cddl", "1.0 1.1"),
    ("eupl", "european union", "european union public licen[sc]e", "eupl", "1.0 1.1 1.2"),
    ("afl", "academic free", "academic free licen[sc]e", "afl", "1.1 1.2 2.0 2.1 3.0"),
    ("osl", "open software", "open software licen[sc]e", "osl", "1.0 1.1 2.0 2.1 3.0"),
    ("artistic", "artistic", "(?:perl )?artistic licen[sc]e", "artistic", "1.0 2.0"),
    ("boost", "boost", "boost software licen[sc]e", "bsl", "1.0"),
    ("ofl", "open font", "(?:sil )?open font licen[sc]e", "ofl", "1.0 1.1"),
    ("odbl", "open database", "open (?:data commons open )?database licen[sc]e", "odbl", "1.0"),
    ("zpl", "zope", "zope public licen[sc]e", "zpl", "1.1 2.0 2.1"),
    ("python", "python", "python(?: software foundation)? licen[sc]e", "psf", "2.0"),
    ("php", "php", "php licen[sc]e", "php", "3.0 3.01"),
    ("apple", "apple", "apple public source licen[sc]e", "apsl", "1.0 1.1 1.2 2.0"),
    ("ibm", "ibm", "ibm public licen[sc]e", "ipl", "1.0"),
    ("lppl", "latex", "latex project public licen[sc]e", "lppl", "1.0 1.1 1.2 1.3"),
    ("ms-pl", "microsoft", "microsoft (?:public|reciprocal) licen[sc]e", "ms pl", "1.0"),
    ("qpl", "q public", "q public licen[sc]e", "qpl", "1.0"),
    ("rpl", "reciprocal public", "reciprocal public licen[sc]e", "rpl", "1.1 1.5"),
    ("cecill", "cecill", "cecill(?: free software)? licen[sc]e", "cecill", "1.0 1.1 2.0 2.1"),
    ("mulan", "mulan", "mulan permissive software licen[sc]e", "mulanpsl", "1.0 2.0"),
    ("bsd", "bsd", "(?:[234] clause |new |simplified |modified )?bsd licen[sc]e", "bsd", "2 3 4"),
    ("mit", "mit licen", "(?:the )?mit licen[sc]e", "", ""),
    ("isc", "isc licen", "(?:the )?isc licen[sc]e", "", ""),
    ("zlib", "zlib", "zlib(?: libpng)? licen[sc]e", "", ""),
    ("wtfpl", "do what the", "do what the \\w+ you want to public licen[sc]e", "", ""),
]

# Short identifiers that also name other things, such as a product or its releases ("PHP 3"). They count behind
# "under", before "only", "or later" or "clause", and anywhere in texts that speak of a license or a copyright.
AMBIGUOUS = {"apache", "epl", "cpl", "afl", "osl", "artistic", "bsl", "psf", "php", "ipl", "rpl", "bsd"}

# Every match of any rule or base phrase contains one of these, so other texts are passed over.
STEMS = ("licen", "cc by", "creative commons", "copyright", "reserved", "public domain", "permission",
         "redistribution", "provided", "spdx", *sorted({f" {short}" for _, _, _, short, _ in FAMILIES if short}))

CC_TERMS = {"by": "attribution", "by sa": "attribution sharealike", "by nd": "attribution noderivatives",
            "by nc": "attribution noncommercial", "by nc sa": "attribution noncommercial sharealike",
            "by nc nd": "attribution noncommercial noderivatives"}
CC_VERSIONS = "1.0 2.0 2.5 3.0 4.0"

# Wording that stands for a license or a claim without naming a family.
PLAIN_RULES = [
    Rule("public domain", "(?:released|dedicated|placed|is) (?:in|in to|into|to) the public domain", "public-domain", 1),
    Rule("public domain", "cc0(?: 1 0)?(?: universal)? public domain dedication", "cc0", 1),
    Rule("unencumbered", "free and unencumbered software released into the public domain", "unlicense", 0),
    Rule("free of charge", "permission is hereby granted free of charge to any person obtaining a copy", "mit", 0),
    Rule("without fee", "permission to use copy modify and or distribute this software for any purpose with or without fee", "isc", 0),
    Rule("redistribution", "redistribution and use in source and binary forms with or without modification are permitted", "bsd", 0),
    Rule("provided", "(?:this|the) software is provided (?:by [^.]{1,60} )?as is", "warranty-disclaimer", 2),
    Rule("copyright", "copyright (?:c |© )?(?:19|20)\\d\\d(?: (?:19|20)\\d\\d)?", "copyright", 3),
    Rule("spdx", "spdx license identifier \\w+(?: \\d+){0,2}", "spdx", 1),
]


def spoken(version: str) -> str:
    """A version as words: the dot separates two of them, and a final 0 may be left out."""
    major, _, minor = version.partition(".")
    return f"{major}(?: 0)?" if minor in ("", "0") else f"{major} {minor}"


def all_rules() -> list[Rule]:
    """Every rule, base phrases first, then by priority."""
    rules = list(PLAIN_RULES)
    for label, keyword, name, short, versions in FAMILIES:
        rules.append(Rule(keyword, name, label, 3))
        rules.append(Rule(keyword, f"(?:licensed|released|distributed|available) under (?:the )?(?:terms of (?:the )?)?{name}", label, 2))
        for version in versions.split():
            number = VERSION + spoken(version)
            rules.append(Rule(keyword, f"{name} {number}", f"{label}-{version}", 1))
            rules.append(Rule(keyword, f"(?:licensed|released|distributed|available) under (?:the )?(?:terms of (?:the )?)?{name} {number}",
                              f"{label}-{version}", 0))
            identifier = f"{short}(?: {VERSION}|v ?){spoken(version)}"
            if short in AMBIGUOUS:
                rules.append(Rule(f" {short}", f"under (?:the )?(?:terms of (?:the )?)?{identifier}|{identifier} (?:only|or later|clause)",
                                  f"{label}-{version}", 2))
            for keyword_of_short in ("licen", "copyright") if short in AMBIGUOUS else (f" {short}",):
                rules.append(Rule(keyword_of_short, f"{identifier}(?: only| or later)?", f"{label}-{version}", 2))
    for short, name in CC_TERMS.items():
        label = "cc-" + short.replace(" ", "-")
        rules.append(Rule("creative commons", f"creative commons {name}", label, 3))
        for version in CC_VERSIONS.split():
            rules.append(Rule(" cc by", f"cc {short} {spoken(version)}", f"{label}-{version}", 1))
            rules.append(Rule("creative commons", f"creative commons {name} {VERSION}{spoken(version)}", f"{label}-{version}", 1))
    return sorted(rules, key=lambda rule: (rule.priority, rule.label, rule.pattern))
