"""Regex signatures for license detection.

Patterns match whole words in normalised text (lowercase words joined by single spaces), so
"GPL-2.0+" becomes ``gpl 2 0``. Keywords act as a prefilter: any text that matches a pattern must
contain at least one of its keywords. Within a priority level, more specific signatures come first.
"""

from typing import NamedTuple


class Signature(NamedTuple):
    """A detection rule: license label, space-separated prefilter keywords, regex and priority."""

    label: str
    keywords: str
    pattern: str
    priority: int = 100


_LICENSE = "licen[cs]e"
_VERSION = "(?:version |ver |v ?)?"
_SPDX = "spdx license identifier"
_GPL = f"(?:gnu )?general public {_LICENSE}(?: gpl)?"
_LGPL = f"(?:gnu )?(?:lesser|library) general public {_LICENSE}(?: lgpl)?"
_AGPL = f"(?:gnu )?affero general public {_LICENSE}(?: agpl)?"
_GFDL = f"(?:gnu )?free documentation {_LICENSE}"
_BY_FSF = "as published by the free software foundation (?:either )?version"
_FREE_GRANT = "hereby granted free of charge to any person"
_CC_BY = "creative commons attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"
_CC_SITE = "creativecommons org licenses"
_OSI_SITE = "opensource org licenses?"
_GNU_SITE = "gnu org (?:licenses|copyleft)(?: old licenses)?"

# Machine-readable SPDX tags.
_SPDX_TAG_RULES = (
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("mit", "spdx", f"{_SPDX} mit"),
    ("apache-2", "spdx", f"{_SPDX} apache 2 0"),
    ("apache-1.1", "spdx", f"{_SPDX} apache 1 1"),
    ("0bsd", "spdx", f"{_SPDX} 0bsd"),
    ("bsd-2-clause", "spdx", f"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{_SPDX} bsd 3 clause"),
    ("bsd-4-clause", "spdx", f"{_SPDX} bsd 4 clause"),
    ("isc", "spdx", f"{_SPDX} isc"),
    ("zlib", "spdx", f"{_SPDX} zlib"),
    ("boost-1", "spdx", f"{_SPDX} bsl 1 0"),
    ("unlicense", "spdx", f"{_SPDX} unlicense"),
    ("gpl-2", "spdx", f"{_SPDX} gpl 2 0"),
    ("gpl-3", "spdx", f"{_SPDX} gpl 3 0"),
    ("lgpl-2", "spdx", f"{_SPDX} lgpl 2 0"),
    ("lgpl-2.1", "spdx", f"{_SPDX} lgpl 2 1"),
    ("lgpl-3", "spdx", f"{_SPDX} lgpl 3 0"),
    ("agpl-3", "spdx", f"{_SPDX} agpl 3 0"),
    ("mpl-2", "spdx", f"{_SPDX} mpl 2 0"),
    ("epl-1", "spdx", f"{_SPDX} epl 1 0"),
    ("epl-2", "spdx", f"{_SPDX} epl 2 0"),
    ("eupl", "spdx", f"{_SPDX} eupl 1 [012]"),
    ("cc0", "spdx", f"{_SPDX} cc0 1 0"),
    ("python", "spdx", f"{_SPDX} (?:python|psf) 2 0"),
    ("postgresql", "spdx", f"{_SPDX} postgresql"),
    ("artistic-2", "spdx", f"{_SPDX} artistic 2 0"),
    ("busl", "spdx", f"{_SPDX} busl 1 1"),
    ("elastic-2", "spdx", f"{_SPDX} elastic 2 0"),
)

# Phrases from license texts and their standard notices.
_LICENSE_TEXT_RULES = (
    ("boost-1", "hereby", f"{_FREE_GRANT} or organization"),
    ("ofl", "hereby", f"{_FREE_GRANT} obtaining a copy of the font"),
    ("unicode", "hereby", f"{_FREE_GRANT} obtaining a copy of the unicode"),
    ("mit", "hereby", f"{_FREE_GRANT} obtaining a copy"),
    ("ncsa", "deal", "to deal with the software without restriction"),
    ("x11", "consortium", "name of the x consortium shall not be used in advertising"),
    (
        "isc",
        "fee",
        "this software for any purpose with or without fee is hereby granted",
    ),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement",
    ),
    (
        "hpnd",
        "fee",
        "and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "to endorse or promote products derived from this software",
    ),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "apache-2",
        "apache",
        "licensed to the apache software foundation asf under one or more",
    ),
    ("apache-2", "apache", f"apache {_LICENSE} version 2 0 january 2004"),
    (
        "apache-1.1",
        "apache",
        "includes software developed by the apache software foundation",
    ),
    ("agpl-3", "affero", f"{_AGPL} {_BY_FSF} 3"),
    ("lgpl-3", "lesser library", f"{_LGPL} {_BY_FSF} 3"),
    ("lgpl-2.1", "lesser library", f"{_LGPL} {_BY_FSF} 2 1"),
    ("lgpl-2", "lesser library", f"{_LGPL} {_BY_FSF} 2"),
    ("gpl-3", "foundation", f"{_GPL} {_BY_FSF} 3"),
    ("gpl-2", "foundation", f"{_GPL} {_BY_FSF} 2"),
    ("gpl-1", "foundation", f"{_GPL} {_BY_FSF} 1"),
    (
        "gpl-3",
        "copyleft",
        "is a free copyleft license for software and other kinds of works",
    ),
    ("gfdl", "invariant", "with no invariant sections(?: with)? no front cover texts"),
    (
        "fsfap",
        "royalty",
        "permitted in any medium without royalty provided the copyright notice",
    ),
    ("mpl-2", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "epl",
        "eclipse",
        f"program is provided under the terms of this eclipse public {_LICENSE}",
    ),
    ("cddl", "cddl", "include this cddl header in each file"),
    ("artistic-1", "semblance", "maintains some semblance of artistic control"),
    (
        "perl",
        "perl",
        "under the same terms as (?:the )?perl(?: 5)?(?: programming language)?",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("cc0", "waived", "has waived all copyright and related or neighbou?ring rights"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("beerware", "beer", "you think this stuff is worth it you can buy me a beer"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("commons-clause", "sell", "does not grant to you the right to sell the software"),
    (
        "ogl-uk",
        "sector",
        "contains public sector information licensed under the open government",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:publication|book|work) may be reproduced",
    ),
    ("proprietary", "copying", "unauthori[sz]ed copying of this file via any medium"),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "proprietary",
        "licensed",
        "(?:software|product|application) is licensed not sold",
    ),
)

# License URLs.
_URL_RULES = (
    ("cc-by-nc-sa", "creativecommons", f"{_CC_SITE} by nc sa"),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_SITE} by (?:nc nd|nd nc)"),
    ("cc-by-nc", "creativecommons", f"{_CC_SITE} by nc"),
    ("cc-by-sa", "creativecommons", f"{_CC_SITE} by sa"),
    ("cc-by-nd", "creativecommons", f"{_CC_SITE} by nd"),
    ("cc-by", "creativecommons", f"{_CC_SITE} by"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("apache-2", "apache", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", "apache org licenses license 1 1"),
    ("mit", "opensource", f"{_OSI_SITE} mit"),
    ("bsd-2-clause", "opensource", f"{_OSI_SITE} bsd 2 clause"),
    ("bsd-3-clause", "opensource", f"{_OSI_SITE} bsd 3 clause"),
    ("isc", "opensource", f"{_OSI_SITE} isc"),
    ("agpl-3", "gnu", f"{_GNU_SITE} agpl(?: 3 0)?"),
    ("lgpl-3", "gnu", f"{_GNU_SITE} lgpl 3 0"),
    ("lgpl-2.1", "gnu", f"{_GNU_SITE} lgpl 2 1"),
    ("lgpl", "gnu", f"{_GNU_SITE} lgpl"),
    ("gpl-3", "gnu", f"{_GNU_SITE} gpl 3 0"),
    ("gpl-2", "gnu", f"{_GNU_SITE} gpl 2 0"),
    ("gpl", "gnu", f"{_GNU_SITE} gpl"),
    ("gfdl", "gnu", f"{_GNU_SITE} fdl"),
    ("mpl-2", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("mpl-1.1", "mozilla", "mozilla org (?:en us )?mpl (?:mpl )?1 1"),
    ("epl-2", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("epl-1", "eclipse", "eclipse org legal epl v10"),
    ("boost-1", "boost", "boost org license 1 0 txt"),
    ("unlicense", "unlicense", "unlicense org"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("ofl", "sil openfontlicense", "scripts sil org ofl|openfontlicense org"),
    ("lppl", "lppl", "latex project org lppl"),
    ("php", "php", "php net license"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
    ("gutenberg", "gutenberg", "gutenberg org (?:policy )?license"),
)

# Full license names.
_NAME_RULES = (
    ("mit-0", "mit", f"mit no attribution(?: {_LICENSE})?"),
    ("mit", "mit expat", f"(?:mit|expat)(?: style)? {_LICENSE}d?"),
    ("mit", "lizenz", "unter der mit lizenz"),
    ("mit", "licence licencia", "(?:sous|bajo)(?: la)? (?:licence|licencia) mit"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    (
        "apache-2",
        "apache",
        f"apache (?:software |public )?{_LICENSE} {_VERSION}2(?: 0)?",
    ),
    ("apache-2", "apache", f"apache {_VERSION}2(?: 0)? {_LICENSE}d?"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION}1 1"),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}"),
    ("0bsd", "bsd", f"(?:zero clause bsd|bsd zero clause)(?: {_LICENSE})?"),
    ("bsd-2-clause", "bsd", f"(?:simplified|(?:2|two) clause) bsd {_LICENSE}"),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:new|modified|revised|(?:3|three) clause) bsd {_LICENSE}",
    ),
    ("bsd-4-clause", "bsd", f"(?:original|old|(?:4|four) clause) bsd {_LICENSE}"),
    ("bsd-3-clause-clear", "bsd", f"clear bsd {_LICENSE}"),
    ("bsd", "bsd", f"bsd(?: style| like)? {_LICENSE}d?"),
    ("isc", "isc", f"isc {_LICENSE}d?"),
    ("zlib", "zlib", f"zlib(?: libpng)? {_LICENSE}"),
    ("boost-1", "boost", f"boost software {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("python", "python psf", f"(?:python software foundation|psf) {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("ruby", "ruby", f"ruby(?: s)? {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("openldap", "openldap", f"openldap public {_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("unicode", "unicode", f"unicode(?: inc)? {_LICENSE}"),
    ("w3c", "w3c", f"w3c software (?:and document )?(?:notice and )?{_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("ecl", "educational", f"educational community {_LICENSE}"),
    ("upl", "permissive", f"universal permissive {_LICENSE}"),
    ("blueoak", "oak", f"blue oak model {_LICENSE}"),
    ("mulan-psl", "mulan", f"mulan (?:permissive software {_LICENSE}|psl)"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("artistic-2", "artistic", f"artistic {_LICENSE} {_VERSION}2(?: 0)?"),
    ("artistic-1", "artistic", f"artistic {_LICENSE} {_VERSION}1(?: 0)?"),
    ("agpl-3", "affero", f"{_AGPL} {_VERSION}3(?: 0)?"),
    ("agpl", "affero", _AGPL),
    ("lgpl-3", "lesser library", f"{_LGPL} {_VERSION}3(?: 0)?"),
    ("lgpl-2.1", "lesser library", f"{_LGPL} {_VERSION}2 1"),
    ("lgpl-2", "lesser library", f"{_LGPL} {_VERSION}2(?: 0)?"),
    ("lgpl", "lesser library", _LGPL),
    ("gpl-3", "general", f"{_GPL} {_VERSION}3(?: 0)?|version 3 of the {_GPL}"),
    ("gpl-2", "general", f"{_GPL} {_VERSION}2(?: 0)?|version 2 of the {_GPL}"),
    ("gpl-1", "general", f"{_GPL} {_VERSION}1(?: 0)?"),
    ("gpl", "general", _GPL),
    (
        "gpl",
        "gnu",
        "licence publique générale gnu|licencia pública general(?: de)? gnu",
    ),
    ("gfdl-1.3", "documentation", f"{_GFDL} {_VERSION}1 3"),
    ("gfdl-1.2", "documentation", f"{_GFDL} {_VERSION}1 2"),
    ("gfdl", "documentation", _GFDL),
    ("classpath-exception", "classpath", "classpath exception"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    ("mpl-2", "mozilla", f"mozilla public {_LICENSE} {_VERSION}2(?: 0)?"),
    ("mpl-1.1", "mozilla", f"mozilla public {_LICENSE} {_VERSION}1 1"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("epl-2", "eclipse", f"eclipse public {_LICENSE} {_VERSION}2(?: 0)?"),
    ("epl-1", "eclipse", f"eclipse public {_LICENSE} {_VERSION}1(?: 0)?"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cpal", "attribution", f"common public attribution {_LICENSE}"),
    ("cpl", "license licence", f"common public {_LICENSE}"),
    ("ipl", "ibm", f"ibm public {_LICENSE}"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("osl", "license licence", f"open software {_LICENSE} {_VERSION}[123]"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}"),
    ("qpl", "q", f"q public {_LICENSE}"),
    ("eupl", "european", f"european union public {_LICENSE}"),
    (
        "cecill",
        "cecill",
        f"cecill(?: [bc])? (?:free software )?{_LICENSE}|licence cecill",
    ),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat(?: public)? {_LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}"),
    ("cern-ohl", "cern", f"cern open hardware {_LICENSE}"),
    ("cc-by-nc-sa", "commons", f"{_CC_BY} {_NC} {_SA}"),
    ("cc-by-nc-nd", "commons", f"{_CC_BY} {_NC} {_ND}"),
    ("cc-by-nc", "commons", f"{_CC_BY} {_NC}"),
    ("cc-by-sa", "commons", f"{_CC_BY} {_SA}"),
    ("cc-by-nd", "commons", f"{_CC_BY} {_ND}"),
    ("cc-by-nc", "commons", f"{_CC_BY} pas d(?: |’)utilisation commerciale"),
    ("cc-by-sa", "commons", f"{_CC_BY} partage dans les mêmes conditions"),
    ("cc-by", "commons", _CC_BY),
    (
        "cc-by-nc",
        "namensnennung",
        "commons namensnennung (?:nicht|keine) kommerzielle?",
    ),
    (
        "cc-by-sa",
        "namensnennung",
        "commons namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by", "namensnennung", "commons namensnennung"),
    ("cc-by-nc", "commons", "commons (?:atribución|reconocimiento) no ?comercial"),
    ("cc-by-sa", "commons", "commons (?:atribución|reconocimiento) compartir ?igual"),
    ("cc-by", "commons", "commons (?:atribución|reconocimiento)"),
    ("cc0", "commons", "creative commons (?:zero|cc0)"),
    ("odbl", "database", f"open database {_LICENSE}"),
    ("odc-by", "commons", f"open data commons attribution {_LICENSE}"),
    ("pddl", "dedication", f"public domain dedication and {_LICENSE}"),
    (
        "cdla-permissive",
        "permissive",
        f"community data {_LICENSE} agreement permissive",
    ),
    ("cdla-sharing", "sharing", f"community data {_LICENSE} agreement sharing"),
    ("ogl-canada", "canada", f"open government {_LICENSE} canada"),
    ("ogl-uk", "license licence", f"open government {_LICENSE}"),
    ("etalab", "ouverte", "licence ouverte (?:open licence|etalab|version|2 0)"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("free-art", "license licence", f"free art {_LICENSE}|licence art libre"),
    ("gutenberg", "gutenberg", f"project gutenberg(?: tm)? {_LICENSE}"),
    ("sspl", "server", f"server side public {_LICENSE}"),
    ("busl", "license licence", f"business source {_LICENSE}"),
    ("elastic-2", "elastic", f"elastic {_LICENSE} {_VERSION}2(?: 0)?"),
    ("fsl", "functional", f"functional source {_LICENSE}"),
    ("polyform-noncommercial", "polyform", f"polyform noncommercial(?: {_LICENSE})?"),
    ("polyform-small-business", "polyform", f"polyform small business(?: {_LICENSE})?"),
    ("commons-clause", "commons", f"commons clause {_LICENSE} condition"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("openrail", "openrail rail", f"open ?rail(?: m)? {_LICENSE}"),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
)

# License abbreviations, which can be ambiguous and cause false positives.
_ABBREVIATION_RULES = (
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by-nc", "cc ccby", "cc ?by nc"),
    ("cc-by-sa", "cc ccby", "cc ?by sa"),
    ("cc-by-nd", "cc ccby", "cc ?by nd"),
    ("cc-by", "cc", f"cc by (?:[1-4] [05]|{_LICENSE})"),
    ("cc0", "cc0", "cc0"),
    ("apache-2", "apache", "apache 2 0"),
    ("bsd-2-clause", "bsd", "bsd 2 clause"),
    ("bsd-3-clause", "bsd", "bsd 3 clause"),
    ("bsd-4-clause", "bsd", "bsd 4 clause"),
    ("agpl-3", "agpl agpl3 agplv3", "agpl ?v?3"),
    ("agpl", "agpl", "agpl"),
    ("lgpl-3", "lgpl lgpl3 lgplv3", "lgpl ?v?3"),
    ("lgpl-2.1", "lgpl lgpl2 lgplv2", "lgpl ?v?2 1"),
    ("lgpl-2", "lgpl lgpl2 lgplv2", "lgpl ?v?2"),
    ("lgpl", "lgpl", "lgpl"),
    ("gpl-3", "gpl gpl3 gplv3", "gpl ?v?3"),
    ("gpl-2", "gpl gpl2 gplv2", "gpl ?v?2"),
    ("gpl", "gpl", "gpl"),
    ("gfdl", "gfdl fdl", "gfdl|gnu fdl"),
    ("mpl-2", "mpl mpl2 mplv2", "mpl ?v?2"),
    ("mpl-1.1", "mpl", "mpl v?1 1"),
    ("epl-2", "epl", "epl v?2 0"),
    ("epl-1", "epl", "epl v?1 0"),
    ("cddl", "cddl", "cddl"),
    ("eupl", "eupl", "eupl"),
    ("odbl", "odbl", "odbl"),
    ("ofl", "ofl", "sil ofl|ofl 1 1"),
    ("sspl", "sspl", "sspl"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
)

# Rights statements that do not name a specific license.
_HINT_RULES = (
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r(?:é|É|e)serv(?:é|É|e)s"),
    ("all-rights-reserved", "derechos", "todos los derechos reservados"),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("creative-commons", "reserved", "some rights reserved"),
    ("creative-commons", "commons", f"creative commons {_LICENSE}"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (?:work|file|code|text|software) is in the public domain",
    ),
    ("public-domain", "restrictions", "no known copyright restrictions"),
    ("non-commercial", "commercial noncommercial", f"for {_NC} (?:use|purposes) only"),
    (
        "non-commercial",
        "commercial",
        "not for commercial use|commercial use is prohibited",
    ),
    ("personal-use", "personal", "for personal use only"),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    ("no-redistribution", "redistribute", "do not (?:copy or )?redistribute"),
    (
        "no-data-mining",
        "mining",
        "(?:including those|reserved) for text and data mining",
    ),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
)

_RULES_BY_PRIORITY = {
    100: _SPDX_TAG_RULES,
    95: _LICENSE_TEXT_RULES,
    90: _URL_RULES,
    80: _NAME_RULES,
    60: _ABBREVIATION_RULES,
    40: _HINT_RULES,
}

SIGNATURES = tuple(
    Signature(*rule, priority)
    for priority, rules in _RULES_BY_PRIORITY.items()
    for rule in rules
)
