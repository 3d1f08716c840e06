"""Signature rules for licence notices, in order of priority: of rules that match the very same words, the first one counts.

A rule is a label, a keyword without which it cannot match, and a pattern.  Patterns read a text as its words with one space
between them, so that `CC BY-SA 4.0` is `cc by sa 4 0`.  Families of licences that differ only in version and terms are
written once and spelled out by `rules`."""

from __future__ import annotations

from itertools import product
from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    confidence: float


# Sentences that only the licence itself contains, or a reference that names it beyond doubt.
TEXTS = [
    ("mit-0", "permission", "permission is hereby granted free of charge .{0,200}without restriction .{0,200}to do so the software is provided"),
    ("mit", "permission", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("0bsd", "permission", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is"),
    ("isc", "permission", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee"),
    ("bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software must display"),
    ("bsd-3-clause", "endorse", "neither the names? of .{1,120} may be used to endorse or promote products derived"),
    ("bsd-2-clause", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("zlib", "warranty", "this software is provided as is without any express or implied warranty in no event will the authors"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented"),
    ("libpng", "png", "the png reference library is supplied as is"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "fuck", "do what the fuck you want to"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("boost", "boost", "boost software license(?: version 1 0)?"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("openssl", "openssl", "this product includes software developed by the openssl project"),
    ("ssleay", "cryptographic", "this product includes cryptographic software written by eric young"),
    ("curl", "stenberg", "copyright (?:.{0,80} )?daniel stenberg"),
    ("icu", "unicode", "unicode(?: inc)? license agreement data files and software"),
    ("ntp", "permission", "permission to use copy modify and distribute this software and its documentation for any purpose"),
    ("x11", "consortium", "except as contained in this notice the name of the x consortium"),
    ("postgresql", "postgresql", "postgresql (?:global development group|license|licence)"),
    ("ruby", "ruby", "(?:same terms as ruby|ruby license|ruby s licen[cs]e)"),
    ("perl", "perl", "same terms as perl(?: itself)?"),
    ("vim", "vim", "vim license"),
    ("fair", "usage", "usage of the works is permitted provided that this instrument is retained"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc0", "publicdomain", "creativecommons org publicdomain zero"),
    ("cc-pdm", "publicdomain", "creativecommons org publicdomain mark"),
    ("ofl", "ofl", "(?:sil ofl|scripts sil org ofl)"),
    ("sspl", "sspl", "sspl(?: v?1)?"),
    ("elastic", "elastic", "elastic license(?: 2 0)?"),
    ("commons-clause", "commons", "commons clause license condition"),
    ("openrail", "openrail", "openrail(?: m| s)?"),
    ("open-government", "government", "open government licen[cs]e(?: v(?:ersion)? ?[123])?"),
    ("etalab", "etalab", "(?:licence ouverte|open licence)? ?etalab(?: 2 0)?"),
]

# Statements about rights that name no licence.
STATEMENTS = [
    ("reserved", "rights", "all rights reserved"),
    ("reserved", "droits", "tous droits réservés"),
    ("reserved", "rechte", "alle rechte vorbehalten"),
    ("reserved", "derechos", "todos los derechos reservados"),
    ("some-reserved", "rights", "some rights reserved"),
    ("no-reproduction", "copied", "(?:may|must) not be copied"),
    ("no-reproduction", "reproduced", "(?:may|must) not be reproduced"),
    ("no-reproduction", "reprinted", "(?:may|must) not be reprinted"),
    ("no-reproduction", "reproduced", "no part of this .{1,60} may be reproduced"),
    ("no-redistribution", "redistributed", "(?:may|must) not be redistributed"),
    ("permission-needed", "permission", "(?:prior|express) written permission"),
    ("permission-needed", "permission", "with(?:out)? (?:the )?permission of the (?:author|publisher|copyright (?:holder|owner))"),
    ("used-by-permission", "permission", "(?:used|reprinted|reproduced) (?:with|by) permission"),
    ("proprietary", "proprietary", "proprietary and confidential"),
    ("proprietary", "confidential", "confidential and proprietary"),
    ("non-commercial", "commercial", "for (?:personal and )?non ?commercial use only"),
    ("non-commercial", "commercial", "not for commercial (?:use|purposes)"),
    ("educational", "educational", "for educational (?:use|purposes) only"),
    ("public-domain", "domain", "(?:in|into|to) the public domain"),
    ("public-domain", "domain", "dedicated to the public domain"),
    ("royalty-free", "royalty", "royalty free licen[cs]e"),
    ("trademark", "trademark", "(?:registered )?trademarks? of (?:their|its) respective owners?"),
    ("terms", "terms", "subject to (?:our |the )?terms (?:of (?:use|service)|and conditions)"),
    ("licensed", "licen", "licensed under(?: the)?(?: terms of)?"),
    ("copyright", "copyright", "copyright (?:c )?(?:19|20)[0-9][0-9]"),
    ("copyright", "©", "© ?(?:19|20)[0-9][0-9]"),
]

# Licences in versions: label, keyword, the name as a pattern, versions.
VERSIONED = [
    ("apache", "apache", "apache(?: software)?(?: licen[cs]e)?", "1.0 1.1 2.0"),
    ("mpl", "mozilla", "mozilla public licen[cs]e", "1.0 1.1 2.0"),
    ("mpl", "mpl", "mpl", "1.0 1.1 2.0"),
    ("epl", "eclipse", "eclipse public licen[cs]e", "1.0 2.0"),
    ("epl", "epl", "epl", "1.0 2.0"),
    ("eupl", "european", "european union public licen[cs]e", "1.0 1.1 1.2"),
    ("eupl", "eupl", "eupl", "1.0 1.1 1.2"),
    ("cddl", "cddl", "cddl", "1.0 1.1"),
    ("cddl", "distribution", "common development and distribution licen[cs]e", "1.0 1.1"),
    ("cpl", "common", "common public licen[cs]e", "1.0"),
    ("cecill", "cecill", "cecill", "1.0 1.1 2.0 2.1"),
    ("artistic", "artistic", "artistic licen[cs]e", "1.0 2.0"),
    ("afl", "academic", "academic free licen[cs]e", "1.1 1.2 2.0 2.1 3.0"),
    ("osl", "open", "open software licen[cs]e", "1.0 1.1 2.0 2.1 3.0"),
    ("ofl", "font", "(?:sil )?open font licen[cs]e", "1.0 1.1"),
    ("odbl", "database", "(?:odc )?open database licen[cs]e", "1.0"),
    ("odc-by", "odc", "odc(?: attribution licen[cs]e| by)", "1.0"),
    ("pddl", "pddl", "pddl", "1.0"),
    ("lppl", "latex", "latex project public licen[cs]e", "1.0 1.1 1.2 1.3"),
    ("php", "php", "php licen[cs]e", "3.0 3.01"),
    ("psf", "python", "python(?: software foundation)? licen[cs]e", "2.0"),
    ("zpl", "zope", "zope public licen[cs]e", "1.1 2.0 2.1"),
    ("apsl", "apple", "apple public source licen[cs]e", "1.0 1.1 1.2 2.0"),
    ("ms-pl", "microsoft", "microsoft (?:public|reciprocal) licen[cs]e", "1.0"),
    ("busl", "business", "business source licen[cs]e", "1.0 1.1"),
    ("w3c", "w3c", "w3c (?:software notice and |software )?licen[cs]e", "1.0 2.0"),
    ("bsd", "bsd", "bsd(?: [0-4] clause)?(?: licen[cs]e)?", "0 1 2 3 4"),
    ("mit", "mit", "mit licen[cs]e", "0"),
]

# Names that mean the licence only with that word: alone, they are a foundation and an operating system.
UNVERSIONED = [
    ("apache", "apache", "apache(?: software)? licen[cs]e"),
    ("bsd", "bsd", "bsd licen[cs]e"),
]

# The GNU family: label, names with their keywords, versions.  Each version may stand alone or be open to later ones.
GNU = [
    ("agpl", {"affero": "(?:gnu )?affero general public licen[cs]e", "agpl": "(?:gnu )?agpl"}, "1.0 3.0"),
    ("lgpl", {"general": "(?:gnu )?(?:lesser|library) general public licen[cs]e", "lgpl": "(?:gnu )?lgpl"}, "2.0 2.1 3.0"),
    ("gpl", {"general": "(?:gnu )?general public licen[cs]e", "gpl": "(?:gnu )?gpl"}, "1.0 2.0 3.0"),
    ("gfdl", {"documentation": "(?:gnu )?free documentation licen[cs]e", "gfdl": "(?:gnu )?gfdl"}, "1.1 1.2 1.3"),
]

# Creative Commons terms: label, short name, long name.
CREATIVE_COMMONS = [
    ("cc-by-nc-nd", "by nc nd", "attribution non ?commercial no ?deriv(?:s|atives|ative works)"),
    ("cc-by-nc-sa", "by nc sa", "attribution non ?commercial share ?alike"),
    ("cc-by-nc", "by nc", "attribution non ?commercial"),
    ("cc-by-nd", "by nd", "attribution no ?deriv(?:s|atives|ative works)"),
    ("cc-by-sa", "by sa", "attribution share ?alike"),
    ("cc-by", "by", "attribution"),
]


def _version(text: str) -> str:
    """The words of a version: 2.0 matches `2`, `2 0`, `v2` and `version 2 0`."""
    major, _, minor = text.partition(".")
    return f"(?: licen[cs]e)?(?: version| v)? ?v?{major}" + (f"(?: {minor})?" if minor in ("", "0") else f" {minor}")


def rules() -> list[Rule]:
    """All rules, first the ones that take precedence: full texts, then versions, then bare names, then statements."""
    out = [Rule(label, keyword, pattern, 1.0) for label, keyword, pattern in TEXTS]
    for (label, short, full), version in product(CREATIVE_COMMONS, ("4.0", "3.0", "2.5", "2.0", "1.0", "")):
        tail, name = (_version(version), f"{label}-{version}") if version else ("", label)
        out.append(Rule(name, "creative", f"creative ?commons {full}{tail}", 0.95))
        out.append(Rule(name, "creative", f"creativecommons org licenses {short}{tail}", 0.95))
        out.append(Rule(name, "cc", f"cc {short}{tail}", 0.9))
    for label, names, versions in GNU:
        for version, (keyword, name) in product(reversed(versions.split()), names.items()):
            numbered = name + _version(version)
            out.append(Rule(f"{label}-{version}-or-later", keyword, f"{numbered} (?:or|and)(?: at your option)? (?:any )?later", 0.95))
            out.append(Rule(f"{label}-{version}", keyword, numbered, 0.95))
        out += [Rule(label, keyword, name, 0.8) for keyword, name in names.items()]
    for label, keyword, name, versions in VERSIONED:
        out += [Rule(f"{label}-{version}", keyword, name + _version(version), 0.95) for version in reversed(versions.split())]
    out += [Rule(label, keyword, name, 0.8) for label, keyword, name, _ in VERSIONED if "licen" in name and not name.endswith(")?")]
    out += [Rule(label, keyword, name, 0.8) for label, keyword, name in UNVERSIONED]
    return out + [Rule(label, keyword, pattern, 0.5) for label, keyword, pattern in STATEMENTS]
