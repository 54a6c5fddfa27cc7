"""Rules for detecting licenses and rights reservations, derived from license texts and their standard notices.

Patterns match whole words in lowercased, single-spaced text, so 'GPL-3.0' is normalized to 'gpl 3 0'. A rule's
keyword is a word that appears in every match. Rules are listed in priority order.
"""

from typing import NamedTuple

# Upper bound on the number of words a pattern can match.
MAX_RULE_WORDS = 32


class LicenseRule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    confidence: float


_LICENSE = "licen[sc]e"
_LICENSED_UNDER = "(?:licen[sc]ed|released|distributed|published|available|provided) under (?:the terms of )?(?:the |an? )?"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_BY = "creative commons (?:attribution|by)"
_NC = "(?:non ?commercial|nc)"
_ND = "(?:no ?deriv(?:s|atives?(?: works)?)|nd)"
_SA = "(?:share ?alike|sa)"
_CC_URL = "creativecommons org licenses"
_GPL = f"general public {_LICENSE}"
_FSF = "as published by the free software foundation (?:either )?version"

# Phrases unique to a license's text or its standard notice.
_LICENSE_TEXTS = (
    ("agpl-3.0", "affero", f"(?:gnu )?affero {_GPL} {_FSF} 3"),
    ("lgpl-3.0", "lesser", f"(?:gnu )?lesser {_GPL} {_FSF} 3"),
    ("lgpl-2.1", "lesser", f"(?:gnu )?lesser {_GPL} {_FSF} 2 1"),
    ("lgpl-2.0", "foundation", f"(?:gnu )?library {_GPL} {_FSF} 2"),
    ("gpl-3.0", "foundation", f"(?:gnu )?{_GPL} {_FSF} 3"),
    ("gpl-2.0", "foundation", f"(?:gnu )?{_GPL} {_FSF} 2"),
    (
        "gpl-3.0",
        "copyleft",
        f"gnu {_GPL} is a free copyleft license for software and other kinds of works",
    ),
    (
        "gfdl",
        "invariant",
        "with no invariant sections no front cover texts and no back cover texts",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor license",
    ),
    ("apache-2.0", "apache", "apache license version 2 0 january 2004"),
    (
        "apache-1.1",
        "apache",
        "this product includes software developed by the apache software foundation",
    ),
    (
        "bsl-1.0",
        "hereby",
        "permission is hereby granted free of charge to any person or organization obtaining a copy",
    ),
    (
        "ofl-1.1",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of the font",
    ),
    (
        "unicode",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of the unicode",
    ),
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial",
        "permission notice shall be included in all copies or substantial portions of the software",
    ),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    (
        "isc",
        "hereby",
        "this software for any purpose with or without fee is hereby granted provided that the above",
    ),
    (
        "0bsd",
        "hereby",
        "this software for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "postgresql",
        "hereby",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "hpnd",
        "hereby",
        "this software and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "to endorse or promote products derived from this software without specific prior",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "mpl-2.0",
        "mozilla",
        "this source code form is subject to the terms of the mozilla public license(?: v 2 0)?",
    ),
    (
        "mpl-1.1",
        "mozilla",
        "the contents of this file are subject to the mozilla public license version 1 1",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    (
        "beerware",
        "beer",
        "you think this stuff is worth it you can buy me a beer in return",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    (
        "fsfap",
        "royalty",
        "with or without modification are permitted in any medium without royalty",
    ),
    ("artistic", "perl", "under the same terms as perl(?: 5)? itself"),
    (
        "commons-clause",
        "sell",
        "the license does not grant to you the right to sell the software",
    ),
)

# License URLs, plus SPDX identifiers not covered by the name patterns below.
_IDENTIFIERS = (
    ("cc-by-nc-nd", "creativecommons", f"{_CC_URL} by (?:nc nd|nd nc)"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_URL} by nc sa"),
    ("cc-by-nc", "creativecommons", f"{_CC_URL} by nc"),
    ("cc-by-nd", "creativecommons", f"{_CC_URL} by nd"),
    ("cc-by-sa", "creativecommons", f"{_CC_URL} by sa"),
    ("cc-by", "creativecommons", f"{_CC_URL} by"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("agpl", "gnu", "gnu org licenses agpl(?! 3)"),
    ("lgpl", "gnu", "gnu org (?:licenses|copyleft) (?:lgpl|lesser)(?! [23])"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl(?! [23])"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
    ("ofl-1.1", "sil", "scripts sil org ofl"),
    ("mit-0", "spdx", "spdx license identifier mit 0"),
    ("mit", "spdx", "spdx license identifier mit"),
    ("isc", "spdx", "spdx license identifier isc"),
    ("zlib", "spdx", "spdx license identifier zlib"),
    ("unlicense", "spdx", "spdx license identifier unlicense"),
    ("apache-2.0", "spdx", "spdx license identifier apache 2 0"),
    ("postgresql", "spdx", "spdx license identifier postgresql"),
)

# Full license names.
_LICENSE_NAMES = (
    ("cc-by-nc-nd", "commons", f"{_BY} {_NC} {_ND}"),
    ("cc-by-nc-sa", "commons", f"{_BY} {_NC} {_SA}"),
    ("cc-by-nc", "commons", f"{_BY} {_NC}"),
    ("cc-by-nd", "commons", f"{_BY} {_ND}"),
    ("cc-by-sa", "commons", f"{_BY} {_SA}"),
    ("cc-by", "commons", _BY),
    ("cc0-1.0", "commons", "creative commons (?:zero|cc0)"),
    (
        "cc-by-nc-nd",
        "namensnennung",
        "namensnennung nicht ?kommerziell keine bearbeitung(?:en)?",
    ),
    (
        "cc-by-nc-sa",
        "namensnennung",
        "namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nc",
        "namensnennung",
        "namensnennung (?:nicht ?kommerziell|keine kommerzielle nutzung)",
    ),
    ("cc-by-nd", "namensnennung", "namensnennung keine bearbeitung(?:en)?"),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by", "namensnennung", "creative commons namensnennung"),
    (
        "cc-by-nc",
        "commerciale",
        "(?:creative commons )?attribution pas d(?: |’)utilisation commerciale",
    ),
    (
        "cc-by-nd",
        "attribution",
        "(?:creative commons )?attribution pas de modification",
    ),
    (
        "cc-by-sa",
        "partage",
        "(?:creative commons )?attribution partage dans les mêmes conditions",
    ),
    ("cc-by-nc", "nocomercial", "(?:atribución|reconocimiento) nocomercial"),
    ("cc-by-sa", "compartirigual", "(?:atribución|reconocimiento) compartirigual"),
    ("cc-by", "commons", "creative commons (?:atribución|reconocimiento|paternité)"),
    (
        "agpl-3.0",
        "affero",
        f"(?:gnu )?affero (?:{_GPL}|gpl)(?: agpl)? {_VERSION_PREFIX}3",
    ),
    ("agpl", "affero", f"(?:gnu )?affero (?:{_GPL}|gpl)"),
    (
        "lgpl-3.0",
        "lesser",
        f"(?:gnu )?lesser (?:{_GPL}|gpl)(?: lgpl)? {_VERSION_PREFIX}3",
    ),
    (
        "lgpl-2.1",
        "lesser",
        f"(?:gnu )?lesser (?:{_GPL}|gpl)(?: lgpl)? {_VERSION_PREFIX}2 1",
    ),
    ("lgpl", "lesser", f"(?:gnu )?lesser (?:{_GPL}|gpl)"),
    ("lgpl-2.0", "library", f"(?:gnu )?library {_GPL}"),
    ("gpl-3.0", "general", f"(?:gnu )?{_GPL}(?: gpl)? {_VERSION_PREFIX}3"),
    ("gpl-2.0", "general", f"(?:gnu )?{_GPL}(?: gpl)? {_VERSION_PREFIX}2"),
    ("gpl-1.0", "general", f"(?:gnu )?{_GPL}(?: gpl)? {_VERSION_PREFIX}1"),
    ("gpl-3.0", "gnu", f"version 3 of the gnu {_GPL}"),
    ("gpl-2.0", "gnu", f"version 2 of the gnu {_GPL}"),
    ("gpl", "gnu", f"gnu (?:{_GPL}|public {_LICENSE})"),
    ("gfdl", "gnu", f"gnu free documentation {_LICENSE}"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2.0", "apache", f"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?"),
    ("apache-2.0", "apache", f"{_LICENSED_UNDER}apache {_VERSION_PREFIX}2(?: 0)?"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}"),
    ("mit-0", "attribution", "mit no attribution"),
    ("mit", "mit", f"{_LICENSED_UNDER}mit(?: {_LICENSE})?"),
    ("mit", "mit", f"mit (?:x11 |expat |style )?{_LICENSE}d?"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd)(?: {_LICENSE})?",
    ),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)(?: {_LICENSE})?",
    ),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    ("0bsd", "bsd", f"(?:bsd zero clause|zero clause bsd)(?: {_LICENSE})?"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("isc", "isc", f"isc {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("mpl-2.0", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("mpl-1.1", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("epl-2.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("epl-1.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}1(?: 0)?"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("eupl", "european", f"european union public {_LICENSE}"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("cpal-1.0", "attribution", f"common public attribution {_LICENSE}"),
    ("cpl-1.0", "license", "common public license"),
    ("ipl-1.0", "ibm", f"ibm public {_LICENSE}"),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("artistic", "artistic", f"(?:{_LICENSED_UNDER}|perl )artistic {_LICENSE}"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("osl", "license", "open software license"),
    ("ecl", "educational", f"educational community {_LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("psf-2.0", "python", f"python software foundation {_LICENSE}"),
    ("php", "php", f"php {_LICENSE} {_VERSION_PREFIX}3"),
    ("ruby", "ruby", f"{_LICENSED_UNDER}ruby (?:s )?{_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("upl-1.0", "permissive", f"universal permissive {_LICENSE}"),
    ("mulanpsl", "mulan", f"mulan (?:permissive software {_LICENSE}|psl)"),
    ("blueoak-1.0.0", "oak", f"blue oak model {_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("ofl-1.1", "font", f"(?:sil )?open font {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software |document )(?:notice and |and document notice and )?{_LICENSE}",
    ),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat {_LICENSE}"),
    ("cecill", "cecill", f"(?:{_LICENSE} cecill|cecill(?: [bc])? {_LICENSE})"),
    ("unlicense", "unlicense", "the unlicense"),
    ("beerware", "ware", f"beer ware {_LICENSE}"),
    ("sspl-1.0", "license", "server side public license"),
    ("busl-1.1", "license", "business source license"),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("fsl", "license", "functional source license"),
    (
        "polyform",
        "polyform",
        "polyform (?:noncommercial|shield|strict|perimeter|small business|free trial)",
    ),
    ("commons-clause", "commons", f"commons clause {_LICENSE} condition"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("odbl", "database", f"(?:open data commons )?open database {_LICENSE}"),
    ("odc-by", "commons", f"open data commons attribution {_LICENSE}"),
    ("pddl", "dedication", f"public domain dedication and {_LICENSE}"),
    ("cdla", "agreement", f"community data {_LICENSE} agreement"),
    ("ogl-canada", "licence", "open government licence canada"),
    ("ogl-uk", "licence", "open government licence"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("free-art", "libre", "licence art libre"),
    ("free-art", "license", "free art license"),
    ("opl", "publication", f"open publication {_LICENSE}"),
    ("openrail", "license", "(?:open )?responsible ai license"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated|donated) (?:in ?to|in|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (?:work|file|text|image|software|code|book|document) is in the public domain",
    ),
    ("public-domain", "domain", "public domain (?:mark|dedication)"),
    ("public-domain", "gemeinfrei", "(?:werk|text|datei|bild) ist gemeinfrei"),
    ("public-domain", "domaine", "(?:œuvre|texte|fichier) est dans le domaine public"),
    (
        "public-domain",
        "dominio",
        "(?:obra|texto|archivo) (?:es de|está en el) dominio público",
    ),
)

_ABBREVIATIONS = (
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by", "cc", "cc by [1-4] [05]"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?"),
    ("agpl-3.0", "agpl", f"agpl {_VERSION_PREFIX}3"),
    ("agpl-3.0", "agplv3", "agplv3"),
    ("lgpl-3.0", "lgpl", f"lgpl {_VERSION_PREFIX}3"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    ("lgpl-2.1", "lgpl", f"lgpl {_VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    ("gpl-3.0", "gpl", f"gpl {_VERSION_PREFIX}3"),
    ("gpl-3.0", "gplv3", "gplv3"),
    ("gpl-2.0", "gpl", f"gpl {_VERSION_PREFIX}2"),
    ("gpl-2.0", "gplv2", "gplv2"),
    ("agpl", "agpl", f"(?:{_LICENSED_UNDER}|gnu )agpl"),
    ("lgpl", "lgpl", f"(?:{_LICENSED_UNDER}|gnu )lgpl"),
    ("gpl", "gpl", f"(?:{_LICENSED_UNDER}|gnu )gpl"),
    ("gfdl", "gfdl", "gfdl"),
    ("mpl-2.0", "mpl", f"mpl {_VERSION_PREFIX}2 0"),
    ("mpl-1.1", "mpl", f"mpl {_VERSION_PREFIX}1 1"),
    ("epl-2.0", "epl", f"epl {_VERSION_PREFIX}2 0"),
    ("epl-1.0", "epl", f"epl {_VERSION_PREFIX}1 0"),
    ("eupl", "eupl", f"eupl {_VERSION_PREFIX}1 [012]"),
    ("cddl", "cddl", f"cddl {_VERSION_PREFIX}1 [01]"),
    ("bsl-1.0", "bsl", "bsl 1 0"),
    ("busl-1.1", "busl", "busl 1 1"),
    ("sspl-1.0", "sspl", f"sspl {_VERSION_PREFIX}1"),
    ("ofl-1.1", "ofl", f"ofl {_VERSION_PREFIX}1 1"),
    ("0bsd", "0bsd", "0bsd"),
    ("odbl", "odbl", "odbl"),
    ("odc-by", "odc", "odc by"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("openrail", "openrail", "openrail"),
)

_RIGHTS_RESERVATIONS = (
    ("no-text-mining", "mining", "(?:rights|those) for text and data mining"),
    (
        "no-text-mining",
        "mining",
        "text (?:and|or) data mining (?:is|are) (?:prohibited|reserved|not permitted)",
    ),
    ("no-text-mining", "tdm", "tdm reservation"),
    (
        "no-model-training",
        "train",
        "not be used to train (?:any )?(?:ai|artificial intelligence|machine learning)",
    ),
    (
        "no-model-training",
        "training",
        "not be used for (?:ai|artificial intelligence|machine learning) training",
    ),
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "droits", "tous droits r[ée]serv[ée]s"),
    (
        "reserved",
        "derechos",
        "(?:todos los derechos reservados|reservados todos los derechos)",
    ),
    ("reserved", "direitos", "todos os direitos reservados"),
    ("reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("reserved", "prawa", "wszelkie prawa zastrzeżone"),
    ("reserved", "права", "все права защищены"),
    (
        "proprietary",
        "proprietary",
        "(?:proprietary and confidential|confidential and proprietary)",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:publication|book|work|document|website) may be reproduced",
    ),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction|distribution) is (?:strictly )?prohibited",
    ),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    ("proprietary", "nachdruck", "nachdruck (?:verboten|nur mit genehmigung)"),
    ("proprietary", "interdite", "reproduction (?:est )?interdite"),
    ("proprietary", "prohibida", "prohibida (?:su|la) reproducción"),
    (
        "non-commercial",
        "commercial",
        "for (?:personal (?:and )?)?non commercial (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial",
        "(?:not for commercial use|commercial use is (?:prohibited|not permitted))",
    ),
)

RULES = tuple(
    LicenseRule(*signature, confidence)
    for signatures, confidence in (
        (_LICENSE_TEXTS, 1.0),
        (_IDENTIFIERS, 0.95),
        (_LICENSE_NAMES, 0.9),
        (_ABBREVIATIONS, 0.8),
        (_RIGHTS_RESERVATIONS, 0.7),
    )
    for signature in signatures
)

# Generic phrases for a whole license family. Every occurrence is counted, and other rules never suppress them.
BASE_PHRASES = (
    LicenseRule("cc-by", "cc", "cc by", 0.5),
    LicenseRule("gpl", "license", "general public license", 0.7),
    LicenseRule("reserved", "reserved", "all rights reserved", 0.7),
)
