"""Regex rules for license detection.

Patterns match whole words in normalized text (lowercase, separated by single spaces), so
"CC BY-NC 4.0" is matched as `cc by nc 4 0`. A rule runs only on texts that contain one of its
keywords as a whole word, so every possible match must include a keyword.
"""

from __future__ import annotations

import functools
import re
from dataclasses import dataclass
from enum import IntEnum


class Priority(IntEnum):
    """Rule precedence by strength of evidence. When detections overlap, the higher priority wins."""

    HINT = 1
    FAMILY = 2
    NAME = 3
    WORDING = 4
    DENIAL = 5


@dataclass(frozen=True)
class Rule:
    """A detection rule. Unlabeled rules emit no findings and only suppress overlapping matches."""

    priority: Priority
    label: str | None
    keywords: str
    pattern: str

    @functools.cached_property
    def regex(self) -> re.Pattern[bytes]:
        """The compiled pattern. Matches include the space before the first word."""
        return re.compile(f" (?:{self.pattern})(?= )".encode())


_LICENSE = "licen[sc]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_OR_LATER = f"(?: of the {_LICENSE})? or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
_FSF = "(?:as published by the free software foundation (?:inc )?(?:either )?)?"
_GPL = f"(?:gnu )?general public {_LICENSE} (?:gpl )?{_FSF}{_VERSION_PREFIX}"
_LGPL = f"(?:gnu )?(?:lesser|library) general public {_LICENSE} (?:lgpl )?{_FSF}{_VERSION_PREFIX}"
_AGPL = f"(?:gnu )?affero general public {_LICENSE} (?:agpl )?{_FSF}{_VERSION_PREFIX}"
_CC = "creative commons attribution"
_CC_SPANISH = "creative commons (?:atribución|reconocimiento)"
_CC_URL = "creativecommons org licenses by"
_NC = "non ?commercial"
_NC_FRENCH = "pas d(?: |’)utilisation commerciale"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"
_UNDER = "(?:licen[sc]ed|released|distributed|published|available) under (?:the |an? )?"

# Each entry below is a (label, keywords, pattern) tuple.

# Excerpts from license texts and standard notices.
_LICENSE_TEXT_PATTERNS = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    ("mit", "substantial", "shall be included in all copies or substantial portions"),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    ("isc", "fee", "with or without fee is hereby granted provided that the above"),
    (
        "0bsd",
        "fee",
        "with or without fee is hereby granted the software is provided as is",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "may be used to endorse or promote products derived from this",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this",
    ),
    (
        "apache-1.1",
        "apache",
        "the names apache and apache software foundation must not be used",
    ),
    (
        "apache-2",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-2",
        "contributor",
        "each contributor hereby grants to you a perpetual worldwide",
    ),
    (
        "gpl-2",
        "freedom",
        "the licenses for most software are designed to take away your freedom",
    ),
    (
        "gpl-3",
        "copyleft",
        "gnu general public license is a free copyleft license for software",
    ),
    (
        "agpl-3",
        "affero",
        "gnu affero general public license is a free copyleft license",
    ),
    (
        "lgpl-3",
        "lesser",
        "this version of the gnu lesser general public license incorporates",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    ("mpl-2", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "bsl-1",
        "organization",
        "free of charge to any person or organization obtaining a copy",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("cc0-1", "neighboring", "waived all copyright and related or neighboring rights"),
    (
        "beerware",
        "beer",
        "you think this stuff is worth it you can buy me a beer in return",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("ncsa", "deal", "to deal with the software without restriction"),
    (
        "postgresql",
        "agreement",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "hpnd",
        "supporting",
        "and this permission notice appear in supporting documentation",
    ),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright",
    ),
    ("fsful", "unlimited", "gives unlimited permission to copy (?:and or )?distribute"),
    (
        "ofl-1.1",
        "font",
        "neither the font software nor any of its individual components",
    ),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "openssl",
        "openssl",
        "developed by the openssl project for use in the openssl toolkit",
    ),
    ("php-3", "php", "this product includes php (?:software )?freely available from"),
    (
        "perl",
        "perl",
        "under the same terms as (?:perl (?:5 )?itself|the perl 5 programming)",
    ),
    ("ruby", "ruby", f"under the same (?:terms|{_LICENSE}) as ruby(?: itself)?"),
    (
        "proprietary",
        "unauthorized",
        "unauthorized copying of this file via any medium is strictly",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:book|publication|work) may be reproduced",
    ),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
)

# Names, abbreviations and URLs that identify a specific license.
_NAME_PATTERNS = (
    ("mit", "mit", f"mit {_LICENSE}[ds]?"),
    ("mit", "mit", f"{_UNDER}mit"),
    ("mit", "mit", f"{_LICENSE}s? (?:identifier )?mit(?! 0 )"),
    ("mit", "expat", f"expat {_LICENSE}"),
    (
        "mit-0",
        "mit",
        f"mit no attribution|mit 0 {_LICENSE}|{_LICENSE} (?:identifier )?mit 0",
    ),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}|{_LICENSE}s? (?:identifier )?isc"),
    ("0bsd", "0bsd bsd", "0bsd|bsd zero clause|zero clause bsd"),
    ("bsd-1-clause", "bsd", "bsd 1 clause|(?:1|one) clause bsd"),
    ("bsd-2-clause", "bsd", "bsd 2 clause|(?:2|two) clause bsd"),
    ("bsd-2-clause", "bsd freebsd", f"(?:simplified bsd|freebsd) {_LICENSE}"),
    ("bsd-2-clause-patent", "bsd", "bsd 2 clause (?:plus )?patent"),
    ("bsd-3-clause", "bsd", "bsd 3 clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd 4 clause|(?:4|four) clause bsd|original bsd {_LICENSE}",
    ),
    (
        "apache-1",
        "apache",
        f"apache (?:software )?(?:{_LICENSE} )?{_VERSION_PREFIX}1 0",
    ),
    (
        "apache-1.1",
        "apache",
        f"apache (?:software )?(?:{_LICENSE} )?{_VERSION_PREFIX}1 1",
    ),
    (
        "apache-2",
        "apache",
        f"apache (?:software |public )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2", "apache", f"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?"),
    (
        "apache-2",
        "apache",
        f"(?:{_UNDER}|{_LICENSE}s? (?:identifier )?)apache {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2", "apache", "apache org licenses license 2 0"),
    ("gpl-1", "general", f"{_GPL}1(?: 0)?"),
    ("gpl-2", "general", f"{_GPL}2(?: 0)?"),
    ("gpl-3", "general", f"{_GPL}3(?: 0)?"),
    ("gpl-2-or-later", "general", f"{_GPL}2(?: 0)?{_OR_LATER}"),
    ("gpl-3-or-later", "general", f"{_GPL}3(?: 0)?{_OR_LATER}"),
    ("gpl-2", "gpl gpl2 gplv2", f"gpl(?: {_VERSION_PREFIX}|v?)2(?: 0)?"),
    ("gpl-3", "gpl gpl3 gplv3", f"gpl(?: {_VERSION_PREFIX}|v?)3(?: 0)?"),
    (
        "gpl-2-or-later",
        "gpl gpl2 gplv2",
        f"gpl(?: {_VERSION_PREFIX}|v?)2(?: 0)?{_OR_LATER}",
    ),
    (
        "gpl-3-or-later",
        "gpl gpl3 gplv3",
        f"gpl(?: {_VERSION_PREFIX}|v?)3(?: 0)?{_OR_LATER}",
    ),
    ("gpl-2", "gnu", f"version 2 of the gnu general public {_LICENSE}"),
    ("gpl-3", "gnu", f"version 3 of the gnu general public {_LICENSE}"),
    ("lgpl-2", "lesser library", f"{_LGPL}2(?: 0)?"),
    ("lgpl-2.1", "lesser library", f"{_LGPL}2 1"),
    ("lgpl-3", "lesser library", f"{_LGPL}3(?: 0)?"),
    ("lgpl-2-or-later", "lesser library", f"{_LGPL}2(?: 0)?{_OR_LATER}"),
    ("lgpl-2.1-or-later", "lesser library", f"{_LGPL}2 1{_OR_LATER}"),
    ("lgpl-3-or-later", "lesser library", f"{_LGPL}3(?: 0)?{_OR_LATER}"),
    ("lgpl-2", "lgpl lgpl2 lgplv2", f"lgpl(?: {_VERSION_PREFIX}|v?)2(?: 0)?"),
    ("lgpl-2.1", "lgpl lgpl2 lgplv2", f"lgpl(?: {_VERSION_PREFIX}|v?)2 1"),
    ("lgpl-3", "lgpl lgpl3 lgplv3", f"lgpl(?: {_VERSION_PREFIX}|v?)3(?: 0)?"),
    (
        "lgpl-2.1-or-later",
        "lgpl lgpl2 lgplv2",
        f"lgpl(?: {_VERSION_PREFIX}|v?)2 1{_OR_LATER}",
    ),
    (
        "lgpl-3-or-later",
        "lgpl lgpl3 lgplv3",
        f"lgpl(?: {_VERSION_PREFIX}|v?)3(?: 0)?{_OR_LATER}",
    ),
    ("agpl-1", "affero", f"{_AGPL}1(?: 0)?"),
    ("agpl-3", "affero", f"{_AGPL}3(?: 0)?"),
    ("agpl-3-or-later", "affero", f"{_AGPL}3(?: 0)?{_OR_LATER}"),
    ("agpl-3", "agpl agpl3 agplv3", f"agpl(?: {_VERSION_PREFIX}|v?)3(?: 0)?"),
    (
        "agpl-3-or-later",
        "agpl agpl3 agplv3",
        f"agpl(?: {_VERSION_PREFIX}|v?)3(?: 0)?{_OR_LATER}",
    ),
    (
        "gfdl-1.1",
        "documentation gfdl",
        f"(?:gnu free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}1 1",
    ),
    (
        "gfdl-1.2",
        "documentation gfdl",
        f"(?:gnu free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.3",
        "documentation gfdl",
        f"(?:gnu free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}1 3",
    ),
    ("classpath-exception", "classpath", "classpath exception"),
    ("gcc-exception", "gcc", "gcc (?:runtime library )?exception"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    ("mpl-1", "mozilla mpl", f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}1 0"),
    (
        "mpl-1.1",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}1 1",
    ),
    (
        "mpl-2",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("epl-1", "eclipse epl", f"(?:eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}1 0"),
    ("epl-1", "eclipse", "eclipse org legal epl v10"),
    ("epl-2", "eclipse epl", f"(?:eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}2 0"),
    ("edl-1", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cpl-1", "common cpl", f"common public {_LICENSE}|cpl 1 0"),
    (
        "cddl-1",
        "cddl distribution",
        f"(?:common development and distribution {_LICENSE}|cddl) {_VERSION_PREFIX}1 0",
    ),
    (
        "cddl-1.1",
        "cddl distribution",
        f"(?:common development and distribution {_LICENSE}|cddl) {_VERSION_PREFIX}1 1",
    ),
    (
        "eupl-1.1",
        "eupl european",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 1",
    ),
    (
        "eupl-1.2",
        "eupl european",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 2",
    ),
    ("cecill-2", "cecill", f"cecill (?:{_LICENSE} )?{_VERSION_PREFIX}2(?: 0)?"),
    ("cecill-2.1", "cecill", f"cecill (?:{_LICENSE} )?{_VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    (
        "artistic-1",
        "artistic",
        f"artistic (?:{_LICENSE} {_VERSION_PREFIX}1(?: 0)?|1 0)",
    ),
    (
        "artistic-2",
        "artistic",
        f"artistic (?:{_LICENSE} {_VERSION_PREFIX}2(?: 0)?|2 0)",
    ),
    (
        "afl-2.1",
        "academic afl",
        f"(?:academic free {_LICENSE}|afl) {_VERSION_PREFIX}2 1",
    ),
    ("afl-3", "academic afl", f"(?:academic free {_LICENSE}|afl) {_VERSION_PREFIX}3 0"),
    (
        "osl-2.1",
        "software osl",
        f"(?:open software {_LICENSE}|osl) {_VERSION_PREFIX}2 1",
    ),
    ("osl-3", "software osl", f"(?:open software {_LICENSE}|osl) {_VERSION_PREFIX}3 0"),
    (
        "ecl-2",
        "educational ecl",
        f"(?:educational community {_LICENSE}|ecl) {_VERSION_PREFIX}2 0",
    ),
    (
        "lppl-1.3",
        "latex lppl",
        f"(?:latex project public {_LICENSE}|lppl) (?:either )?{_VERSION_PREFIX}1 3[abc]?",
    ),
    (
        "ofl-1.1",
        "font ofl",
        f"(?:(?:sil )?open font {_LICENSE}|ofl) {_VERSION_PREFIX}1 1",
    ),
    ("bsl-1", "boost bsl", f"boost software {_LICENSE}|bsl 1 0|boost org license 1 0"),
    ("busl-1.1", "business busl", f"business source {_LICENSE}|busl 1 1"),
    ("sspl-1", "server sspl", f"server side public {_LICENSE}|sspl"),
    ("elastic-2", "elastic", f"elastic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("commons-clause", "commons", f"commons clause (?:{_LICENSE} )?condition"),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("polyform-shield", "polyform", "polyform shield"),
    ("fsl-1.1", "functional fsl", f"functional source {_LICENSE}|fsl 1 1"),
    ("ms-pl", "microsoft ms", f"microsoft public {_LICENSE}|ms pl"),
    ("ms-rl", "microsoft ms", f"microsoft reciprocal {_LICENSE}|ms rl"),
    (
        "apsl-2",
        "apple apsl",
        f"(?:apple public source {_LICENSE}|apsl) {_VERSION_PREFIX}2 0",
    ),
    ("ipl-1", "ibm", f"ibm public {_LICENSE}"),
    ("npl-1.1", "netscape", f"netscape public {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("spl-1", "sun", f"sun public {_LICENSE}"),
    ("qpl-1", "q qpl", f"q public {_LICENSE}|qpl 1 0"),
    ("upl-1", "permissive upl", f"universal permissive {_LICENSE}|upl 1 0"),
    ("cpal-1", "attribution cpal", f"common public attribution {_LICENSE}|cpal 1 0"),
    ("rpl-1.5", "reciprocal", f"reciprocal public {_LICENSE} {_VERSION_PREFIX}1 5"),
    ("lpl-1.02", "lucent", f"lucent public {_LICENSE}"),
    ("zpl-2.1", "zope zpl", f"(?:zope public {_LICENSE}|zpl) {_VERSION_PREFIX}2 1"),
    (
        "psf-2",
        "python psf",
        f"python software foundation {_LICENSE}|psf (?:{_LICENSE}|2 0)",
    ),
    ("php-3", "php", f"php {_LICENSE} {_VERSION_PREFIX}3(?: 01?)?"),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}|{_LICENSE} (?:identifier )?zlib"),
    ("libpng", "libpng", f"libpng {_LICENSE}"),
    ("curl", "curl", f"curl {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("openldap", "openldap", f"openldap public {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat {_LICENSE}"),
    ("ncsa", "ncsa", f"(?:university of illinois )?ncsa (?:open source )?{_LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document|software and document) (?:notice and )?{_LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("icu", "icu", f"icu {_LICENSE}"),
    ("freetype", "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("imagemagick", "imagemagick", f"imagemagick {_LICENSE}"),
    (
        "mulan-psl-2",
        "mulan mulanpsl",
        f"mulan(?: ?psl| permissive software {_LICENSE}) {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("blueoak-1", "oak blueoak", f"blue oak model {_LICENSE}|blueoak 1 0 0"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beer beerware", f"beer ?ware {_LICENSE}"),
    ("unlicense", "unlicense", "(?:the|identifier|license) unlicense|unlicense org"),
    ("cc0-1", "cc0", "cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?"),
    ("cc0-1", "zero", "creative commons zero|creativecommons org publicdomain zero"),
    ("cc-pdm", "mark", "public domain mark|creativecommons org publicdomain mark"),
    ("cc-by", "cc", f"cc by (?:[1-4] [05]|{_LICENSE})"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by", "attribution", _CC),
    ("cc-by-sa", "attribution", f"{_CC} {_SA}"),
    ("cc-by-nd", "attribution", f"{_CC} {_ND}"),
    ("cc-by-nc", "attribution", f"{_CC} {_NC}"),
    ("cc-by-nc-sa", "attribution", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nc-nd", "attribution", f"{_CC} {_NC} {_ND}"),
    ("cc-by", "creativecommons", _CC_URL),
    ("cc-by-sa", "creativecommons", f"{_CC_URL} sa"),
    ("cc-by-nd", "creativecommons", f"{_CC_URL} nd"),
    ("cc-by-nc", "creativecommons", f"{_CC_URL} nc"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_URL} nc sa"),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_URL} (?:nc nd|nd nc)"),
    ("odbl-1", "database odbl", f"open database {_LICENSE}|odbl"),
    ("odc-by-1", "commons odc", f"open data commons attribution {_LICENSE}|odc by"),
    ("pddl-1", "dedication pddl", f"public domain dedication and {_LICENSE}|pddl 1 0"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:community data {_LICENSE} agreement|cdla) permissive",
    ),
    (
        "cdla-sharing",
        "sharing",
        f"(?:community data {_LICENSE} agreement|cdla) sharing",
    ),
    ("c-uda-1", "computational", "computational use of data agreement"),
    (
        "ogl-uk-2",
        "government ogl",
        f"(?:open government {_LICENSE}|ogl uk) {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "ogl-uk-3",
        "government ogl",
        f"(?:open government {_LICENSE}|ogl uk) {_VERSION_PREFIX}3(?: 0)?",
    ),
    ("ogl-canada", "canada", f"open government {_LICENSE} canada"),
    (
        "nlod",
        "norwegian nlod",
        f"norwegian {_LICENSE} for open government data|nlod [12] 0",
    ),
    ("opl-1", "publication", f"open publication {_LICENSE}"),
    (
        "openrail",
        "openrail rail",
        "open ?rail m|(?:creativeml|bigscience|bigcode) open ?rail",
    ),
    ("llama", "llama", f"llama (?:[0-9] ){{0,2}}community {_LICENSE}"),
)

# License names in German, French and Spanish.
_TRANSLATED_NAME_PATTERNS = (
    ("mit", "lizenz", "(?:der|die|einer) mit lizenz"),
    ("mit", "licencia", "licencia mit"),
    ("apache-2", "apache", f"apache lizenz {_VERSION_PREFIX}2(?: 0)?"),
    ("apache-2", "apache", "licencia apache (?:versión |v ?)?2(?: 0)?"),
    ("gpl-2", "publique", f"licence publique générale gnu {_VERSION_PREFIX}2"),
    ("gpl-3", "publique", f"licence publique générale gnu {_VERSION_PREFIX}3"),
    ("gpl-2", "licencia", "licencia pública general (?:de )?gnu (?:versión |v ?)?2"),
    ("gpl-3", "licencia", "licencia pública general (?:de )?gnu (?:versión |v ?)?3"),
    (
        "cc-by",
        "namensnennung",
        "creative commons namensnennung(?! (?:weitergabe|keine|nicht))",
    ),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nd", "namensnennung", "namensnennung keine ?bearbeitung(?:en)?"),
    ("cc-by-nc", "namensnennung", "namensnennung nicht ?kommerziell"),
    (
        "cc-by-nc-sa",
        "namensnennung",
        "namensnennung nicht ?kommerziell weitergabe unter gleichen",
    ),
    (
        "cc-by-nc-nd",
        "namensnennung",
        "namensnennung nicht ?kommerziell keine ?bearbeitung(?:en)?",
    ),
    ("cc-by-sa", "partage", f"{_CC} partage dans les mêmes conditions"),
    ("cc-by-nd", "modification", f"{_CC} pas de modification"),
    ("cc-by-nc", "commerciale", f"{_CC} {_NC_FRENCH}"),
    ("cc-by-nc-sa", "commerciale", f"{_CC} {_NC_FRENCH} partage"),
    ("cc-by-nc-nd", "commerciale", f"{_CC} {_NC_FRENCH} pas de modification"),
    ("cc-by", "commons", _CC_SPANISH),
    ("cc-by-sa", "commons", f"{_CC_SPANISH} compartir ?igual"),
    ("cc-by-nd", "commons", f"{_CC_SPANISH} sin ?(?:obra ?)?derivadas?"),
    ("cc-by-nc", "commons", f"{_CC_SPANISH} no ?comercial"),
    ("dl-de-by-2", "datenlizenz", "datenlizenz deutschland namensnennung"),
    ("dl-de-zero-2", "datenlizenz", "datenlizenz deutschland zero"),
    (
        "etalab-2",
        "ouverte etalab",
        f"licence ouverte (?:open licence )?{_VERSION_PREFIX}2 0|etalab 2 0",
    ),
    ("lal", "art", f"licence art libre|free art {_LICENSE}"),
)

# Unversioned license families, and rights statements used in place of a license.
_FAMILY_PATTERNS = (
    ("apache", "apache", f"apache (?:software )?{_LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?|{_UNDER}bsd"),
    ("gpl", "general", f"(?:gnu )?general public {_LICENSE}"),
    ("gpl", "gpl", f"gnu gpl|gpl {_LICENSE}d?|{_UNDER}gpl|gnu org licenses gpl"),
    (
        "gpl",
        "gnu",
        "licence publique générale gnu|licencia pública general (?:de )?gnu",
    ),
    (
        "lgpl",
        "lesser library",
        f"(?:gnu )?(?:lesser|library) general public {_LICENSE}",
    ),
    ("lgpl", "lgpl", "lgpl"),
    (
        "agpl",
        "affero",
        f"(?:gnu )?affero (?:general public {_LICENSE}|gpl(?: {_LICENSE})?)",
    ),
    ("agpl", "agpl", "agpl"),
    ("gfdl", "documentation gfdl", f"gnu free documentation {_LICENSE}|gfdl"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("eupl", "european eupl", f"european union public {_LICENSE}|eupl"),
    ("cecill", "cecill", f"cecill {_LICENSE}|licence cecill"),
    ("artistic", "artistic", f"(?:perl|under the) artistic {_LICENSE}"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("osl", "software", f"open software {_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("ofl", "font", f"open font {_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    ("elastic", "elastic", f"elastic {_LICENSE}"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("cc-by", "cc", f"{_UNDER}cc by"),
    ("creative-commons", "commons", f"creative commons (?:{_LICENSE}|lizenz)"),
    ("creative-commons", "commons", "licenc(?:e|ia) creative commons"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (?:work|file|code|text|image) is (?:in the )?public domain",
    ),
    ("public-domain", "gemeinfrei", "(?:ist|sind) gemeinfrei"),
    ("public-domain", "domaine", "(?:placée?|est) dans le domaine public"),
    ("public-domain", "dominio", "(?:es de|está en el) dominio público"),
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r(?:é|e)serv(?:é|e)s"),
    ("all-rights-reserved", "derechos", "todos los derechos reservados"),
    ("all-rights-reserved", "diritti", "tutti i diritti riservati"),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    (
        "non-commercial",
        "only",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    ("non-commercial", "commercial", "not for commercial use"),
    ("non-commercial", "commercial", "commercial use is (?:strictly )?prohibited"),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    (
        "no-ai-training",
        "train",
        "(?:may|must) not be used to train (?:ai|machine learning)",
    ),
    (
        "no-ai-training",
        "mining",
        "text and data mining (?:is prohibited|rights (?:are )?reserved)",
    ),
)

# Indicators that license terms apply, without identifying the license.
_HINT_PATTERNS = (
    ("copyright-notice", "copyright", "copyright (?:c |© ?)?(?:19|20)[0-9][0-9]"),
    ("copyright-notice", "©", "© (?:19|20)[0-9][0-9]"),
    ("other-license", "licensed licenced", "licen[sc]ed under(?: [^ ]+){1,8}"),
    ("other-license", "spdx", "spdx license identifier [^ ]+"),
    ("other-license", "reserved", "some rights reserved"),
)

# Negations and compatibility notes, which mention a license without applying it to the text.
_NEGATION_PATTERNS = (
    (
        None,
        "under",
        f"(?:not|never|no longer) {_UNDER}(?:terms of the )?(?:gnu )?[^ ]+",
    ),
    (None, "incompatible compatible", "(?:in)?compatible with (?:the )?(?:gnu )?[^ ]+"),
)

RULES = tuple(
    Rule(priority, *rule_spec)
    for priority, rule_specs in (
        (Priority.DENIAL, _NEGATION_PATTERNS),
        (Priority.WORDING, _LICENSE_TEXT_PATTERNS),
        (Priority.NAME, _NAME_PATTERNS + _TRANSLATED_NAME_PATTERNS),
        (Priority.FAMILY, _FAMILY_PATTERNS),
        (Priority.HINT, _HINT_PATTERNS),
    )
    for rule_spec in rule_specs
)
