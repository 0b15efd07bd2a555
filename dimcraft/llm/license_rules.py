"""Signature rules for license texts, notices and names.

Rules are written for text in lower case whose words are parted by one space, as
:mod:`dimcraft.llm.license_scan` prepares it: ``GPL-3.0`` reads ``gpl 3 0`` and an address
``opensource org licenses mit``. In a pattern ``~`` stands for up to
six words; all else is as in any regular expression.

The order of the rules is their priority. A rule applies only to texts that hold all of its keywords, which
are words that the pattern itself asks for; the first should be the rarest.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache

#: No pattern fits more words than this.
MOST_WORDS = 100

#: Sentences of license texts and of their standard notices: label, keywords, pattern. Specific ones come first.
SENTENCES = [
    ("mit-0", "sublicense merge hereby", r"permission is hereby granted free of charge to any person obtaining a copy ~ the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so the software is provided"),
    ("mit", "obtaining charge hereby", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "substantial portions notice", r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("x11", "advertising promote dealings", r"shall not be used in advertising or otherwise to promote the sale use or other dealings in this software without prior written authorization"),
    ("0bsd", "fee permission granted", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided as is"),
    ("isc", "fee permission granted", r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice"),
    ("bsd-4-clause", "advertising mentioning features", r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("bsd-3-clause", "neither endorse promote", r"neither the names? of ~ nor the names of (?:its|the|any) ~ may be used to endorse or promote products derived from this software"),
    ("bsd", "redistribution binary forms", r"redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("apache-2", "unless agreed basis", r"unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    ("apache-2", "apache january 2004", r"apache license version 2 0 january 2004"),
    ("apache-1.1", "apache includes foundation", r"this product includes software developed by the apache software foundation"),
    ("agpl-3-or-later", "affero redistribute later", r"redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version"),
    ("agpl-3", "affero 19 november", r"gnu affero general public license version 3 19 november 2007"),
    ("lgpl-2.1-or-later", "lesser modify later", r"modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version"),
    ("lgpl-3-or-later", "lesser modify later", r"modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version"),
    ("lgpl-2.1", "lesser february 1999", r"gnu lesser general public license version 2 1 february 1999"),
    ("lgpl-3", "lesser 29 june", r"gnu lesser general public license version 3 29 june 2007"),
    ("gpl-2-or-later", "general modify later", r"modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version"),
    ("gpl-3-or-later", "general modify later", r"modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version"),
    ("gpl-2", "general june 1991", r"gnu general public license version 2 june 1991"),
    ("gpl-3", "general june 2007", r"gnu general public license version 3 29 june 2007"),
    ("gpl", "freedom change designed", r"the licenses for most software (?:and other practical works )?are designed to take away your freedom to share and change"),
    ("mpl-2", "mozilla form subject", r"this source code form is subject to the terms of the mozilla public license v(?:ersion)? ?2 0"),
    ("mpl-1.1", "contents mozilla subject", r"the contents of this file are subject to the mozilla public license version 1 1"),
    ("epl-2", "eclipse available terms", r"made available under the terms of the eclipse public license ~ 2 0"),
    ("epl-1", "eclipse available terms", r"made available under the terms of the eclipse public license v1 0"),
    ("cddl-1", "contents common development", r"the contents of this file are subject to the terms of the common development and distribution license"),
    ("bsl-1", "boost distributed version", r"distributed under the boost software license version 1 0"),
    ("bsl-1", "obtaining organization accompanying", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("zlib", "altered misrepresented plainly", r"altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("unlicense", "unencumbered released public", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "fuck just want", r"you just do what the fuck you want to"),
    ("cc0-1", "neighboring waived related", r"waived all copyright and related or neighboring rights"),
    ("artistic-2", "artistic everyone permitted", r"the artistic license 2 0 ~ everyone is permitted to copy and distribute verbatim copies"),
    ("ofl-1.1", "sil font licensed", r"this font software is licensed under the sil open font license version 1 1"),
    ("python-2", "python foundation agreement", r"this license agreement is between the python software foundation"),
    ("openssl", "openssl toolkit includes", r"this product includes software developed by the openssl project for use in the openssl toolkit"),
    ("php-3.01", "php includes freely", r"this product includes php software freely available from"),
    ("ms-pl", "governs accompanying accept", r"this license governs use of the accompanying software if you use the software you accept this license"),
    ("ncsa", "deal restriction software", r"to deal with the software without restriction"),
    ("postgresql", "fee permission agreement", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("json", "good evil", r"the software shall be used for good not evil"),
    ("beerware", "beer think worth", r"if we meet some day and you think this stuff is worth it you can buy me a beer"),
    ("commons-clause", "grant sell software", r"the license does not grant to you the right to sell the software"),
    ("busl-1.1", "non production licensed", r"make non production use of the licensed work"),
    ("sspl-1", "service functionality program", r"if you make the functionality of the program or a modified version available to third parties as a service"),
    ("fsfap", "copying medium royalty", r"copying and distribution of this file with or without modification are permitted in any medium without royalty"),
    ("proprietary", "unauthorized reserved rights", r"all rights reserved ~ unauthorized (?:copying|use|reproduction|distribution)"),
    ("proprietary", "confidential proprietary", r"(?:proprietary and confidential|confidential and proprietary)"),
]

#: Licenses by their SPDX identifiers, with a keyword and the pattern of their name without "license" and version.
NAMES = [
    ("mit-0", "attribution", r"mit no attribution"), ("mit", "mit", r"(?:mit|expat)"), ("x11", "x11", r"x11"), ("isc", "isc", r"isc"),
    ("0bsd", "zero", r"(?:bsd zero clause|zero clause bsd)"),
    ("bsd-4-clause", "bsd", r"(?:4 clause bsd|bsd 4 clause|original bsd)"), ("bsd-3-clause", "bsd", r"(?:3 clause bsd|bsd 3 clause|new bsd|modified bsd|revised bsd)"),
    ("bsd-2-clause", "bsd", r"(?:2 clause bsd|bsd 2 clause|simplified bsd|freebsd)"), ("bsd", "bsd", r"bsd(?: style)?"),
    ("agpl", "affero", r"gnu affero general public"), ("agpl", "agpl", r"(?:gnu )?agpl"), ("lgpl", "lesser", r"gnu lesser general public"),
    ("lgpl", "library", r"gnu library general public"), ("lgpl", "lgpl", r"(?:gnu )?lgpl"), ("gfdl", "documentation", r"gnu free documentation"),
    ("gpl", "general", r"(?:gnu )?general public"), ("gpl", "gpl", r"(?:gnu )?gpl"), ("apache", "apache", r"apache(?: software)?"),
    ("mpl", "mozilla", r"mozilla public"), ("mpl", "mpl", r"mpl"), ("epl", "eclipse", r"eclipse public"), ("edl-1", "eclipse", r"eclipse distribution"),
    ("cddl", "development", r"common development and distribution"), ("cpl-1", "common", r"common public"), ("cpal-1", "attribution", r"common public attribution"),
    ("eupl", "union", r"european union public"), ("eupl", "eupl", r"eupl"), ("cecill", "cecill", r"cecill"), ("bsl-1", "boost", r"boost(?: software)?"),
    ("zlib", "zlib", r"zlib(?: libpng)?"), ("libpng", "libpng", r"libpng"), ("unlicense", "unlicense", r"unlicense"), ("wtfpl", "wtfpl", r"wtfpl"),
    ("artistic", "artistic", r"(?:perl )?artistic"), ("ofl-1.1", "font", r"sil open font"), ("ofl-1.1", "ofl", r"ofl"),
    ("python-2", "python", r"python(?: software foundation)?"), ("php", "php", r"php"), ("ruby", "ruby", r"ruby"), ("openssl", "openssl", r"openssl"),
    ("postgresql", "postgresql", r"postgresql"), ("ncsa", "ncsa", r"(?:university of illinois )?ncsa(?: open source)?"), ("w3c", "w3c", r"w3c(?: software)?"),
    ("ms-pl", "microsoft", r"microsoft public"), ("ms-rl", "reciprocal", r"microsoft reciprocal"), ("ipl-1", "ibm", r"ibm public"),
    ("apsl", "apple", r"apple public source"), ("osl", "open", r"open software"), ("afl", "academic", r"academic free"), ("upl-1", "universal", r"universal permissive"),
    ("vim", "vim", r"vim"), ("zpl", "zope", r"zope public"), ("lppl", "latex", r"latex project public"), ("odbl", "database", r"open database"),
    ("odc-by", "commons", r"open data commons attribution"), ("pddl", "dedication", r"public domain dedication and"), ("busl-1.1", "business", r"business source"),
    ("elastic-2", "elastic", r"elastic"), ("sspl-1", "server", r"server side public"), ("mulanpsl", "mulan", r"mulan psl|mulan permissive software"),
    ("unicode", "unicode", r"unicode"), ("json", "json", r"json"), ("beerware", "beerware", r"beerware|beer ware"), ("hpnd", "historical", r"historical permission notice"),
    ("rail", "rail", r"(?:creativeml )?open ?rail(?: m)?"), ("llama", "community", r"llama ?\d?(?: \d)? community"),
]

#: Creative Commons licenses, and the long names of what they ask for.
COMMONS = ["by-nc-sa", "by-nc-nd", "by-nc", "by-sa", "by-nd", "by"]
ELEMENTS = {"by": "attribution", "nc": "non ?commercial", "nd": "no ?deriv(?:ative|atives|s)", "sa": "share ?alike"}

VERSION = r"(?: (?:v ?|version )?(?P<version>\d(?: \d)?)(?= ))?"
#: Forms in which names occur: a keyword besides the name's own, what stands around the name, and how surely it states the license.
FORMS = [
    ("spdx", rf"spdx license identifier {{}}{VERSION}(?: only| or later)?", 1.0),
    ("under", rf"(?:licen[sc]ed|released|distributed|available|published|provided) (?:[^ ]+ ){{0,3}}?under (?:the )?(?:terms of (?:the )?)?{{}}(?: licen[sc]e)?{VERSION}", 0.9),
    ("org", rf"(?:opensource|spdx|gnu|apache|mozilla|eclipse) org (?:legal |licen[sc]es ){{}}{VERSION}", 0.9),
    ("license", rf"{{}} license{VERSION}", 0.6),
    ("licence", rf"{{}} licence{VERSION}", 0.6),
]


@dataclass(frozen=True)
class Rule:
    """``sure`` is how surely a place that fits states the text's license, from 0 to 1."""

    label: str
    keywords: tuple[str, ...]
    pattern: re.Pattern[bytes]
    sure: float


def rule(label: str, keywords: str, pattern: str, sure: float) -> Rule:
    pattern = pattern.replace(" ~ ", " (?:[^ ]+ ){0,6}?")
    return Rule(label, tuple(keywords.split()), re.compile(f" (?:{pattern})(?= )".encode()), sure)


@cache
def standing_rules() -> list[Rule]:
    """All rules by priority: license texts, then names in every form, then what says little."""
    short = [(f"cc-{own}", "cc", f"cc {own.replace('-', ' ')}") for own in COMMONS]
    long = [(f"cc-{own}", "creative", "creative commons " + " ".join(ELEMENTS[e] for e in own.split("-"))) for own in COMMONS]
    names = [*NAMES, *short, *long, ("cc0", "cc0", "cc0"), ("cc0", "zero", "creative commons zero")]
    return [
        *(rule(label, keywords, pattern, 1.0) for label, keywords, pattern in SENTENCES),
        *(rule(f"cc-{own}", "creativecommons licenses", f"creativecommons org licenses {own.replace('-', ' ')}{VERSION}", 0.9) for own in COMMONS),
        *(rule(label, f"{keyword} {other}", form.replace("{}", f"(?:{name})"), sure) for other, form, sure in FORMS for label, keyword, name in names),
        *(rule(label, keyword, name + VERSION, 0.4) for label, keyword, name in names[len(NAMES) :]),
        rule("public-domain", "domain public", "(?:in|into|to) the public domain", 0.6),
        rule("proprietary", "reserved rights", "all rights reserved", 0.3),
        rule("unknown", "license under", "(?:licensed|released|distributed) under (?:[^ ]+ ){1,5}?license", 0.3),
    ]
