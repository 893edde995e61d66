"""Signatures of licenses and usage terms, in order of priority.

Patterns are regular expressions over a text's lower-cased words joined by single spaces, so ``GPL-2.0`` becomes
``gpl 2 0``; they match whole words only. A rule is evaluated only if the text contains one of its keywords as a word,
so every possible match must contain one. Rules are grouped into tiers: explicit identifiers, license text excerpts,
versioned names, unversioned names, then hints. Within a tier, more specific rules come first.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    """A pattern that indicates ``label``, with its prefilter keywords and a match confidence from 0 to 1."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float


def _build_rules(confidence: float, *rules: tuple[str, str, str]) -> list[Rule]:
    return [
        Rule(label, tuple(keywords.split()), pattern, confidence)
        for label, keywords, pattern in rules
    ]


_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(version |ver |v ?)?"
_SPDX = "spdx license identifier"
_GPL = f"(gnu )?general public {_LICENSE}"
_LGPL = f"(gnu )?(lesser|library) general public {_LICENSE}"
_AGPL = f"(gnu )?affero general public {_LICENSE}"
_SHORT_LGPL = "(gnu )?(lgpl|(lesser|library) gpl)( version | ?v?)"
_SHORT_AGPL = "(gnu )?(agpl|affero gpl)( version | ?v?)"
_GFDL = f"(gnu )?free documentation {_LICENSE}"
_BY_FSF = "as published by the free software foundation"
_OR_LATER = "or (at your option )?(any )?(later|newer|higher)( version)?"
_CC = "creative commons attribution"
_ATRIBUCION = "(atribución|reconocimiento)"
_NC = "non ?commercial"
_ND = "no ?deriv(s|atives|ative works)"
_SA = "share ?alike"
_CC_VERSION = "( [1-4] [05])?"

IDENTIFIER_RULES = _build_rules(
    1.0,
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("mit", "spdx", f"{_SPDX} mit"),
    ("apache-2-llvm", "spdx", f"{_SPDX} apache 2 0 with llvm exception"),
    ("apache-2", "spdx", f"{_SPDX} apache 2 0"),
    ("apache-1.1", "spdx", f"{_SPDX} apache 1 1"),
    ("agpl-3-or-later", "spdx", f"{_SPDX} agpl 3 0 or later"),
    ("agpl-3", "spdx", f"{_SPDX} agpl 3 0( only)?"),
    ("lgpl-3-or-later", "spdx", f"{_SPDX} lgpl 3 0 or later"),
    ("lgpl-3", "spdx", f"{_SPDX} lgpl 3 0( only)?"),
    ("lgpl-2.1-or-later", "spdx", f"{_SPDX} lgpl 2 1 or later"),
    ("lgpl-2.1", "spdx", f"{_SPDX} lgpl 2 1( only)?"),
    ("gpl-3-or-later", "spdx", f"{_SPDX} gpl 3 0 or later"),
    ("gpl-3", "spdx", f"{_SPDX} gpl 3 0( only)?"),
    (
        "gpl-2-classpath",
        "spdx",
        f"{_SPDX} gpl 2 0( only)? with classpath exception( 2 0)?",
    ),
    ("gpl-2-or-later", "spdx", f"{_SPDX} gpl 2 0 or later"),
    ("gpl-2", "spdx", f"{_SPDX} gpl 2 0( only)?"),
    ("bsd-4-clause", "spdx", f"{_SPDX} bsd 4 clause"),
    ("bsd-3-clause", "spdx", f"{_SPDX} bsd 3 clause"),
    ("bsd-2-clause", "spdx", f"{_SPDX} bsd 2 clause"),
    ("0bsd", "spdx", f"{_SPDX} 0bsd"),
    ("mpl-2", "spdx", f"{_SPDX} mpl 2 0"),
    ("epl-2", "spdx", f"{_SPDX} epl 2 0"),
    ("isc", "spdx", f"{_SPDX} isc"),
    ("zlib", "spdx", f"{_SPDX} zlib"),
    ("bsl-1", "spdx", f"{_SPDX} bsl 1 0"),
    ("cc0", "spdx", f"{_SPDX} cc0 1 0"),
    ("unlicense", "spdx", f"{_SPDX} unlicense"),
    ("apache-2", "apache", "apache org licenses license 2 0"),
    ("mit", "opensource", "opensource org licenses? mit( license)?"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd (2 clause|license)"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("agpl-3", "gnu", "gnu org licenses agpl( 3 0)?"),
    ("lgpl-2.1", "gnu", "gnu org licenses (old licenses )?lgpl 2 1"),
    ("lgpl-3", "gnu", "gnu org licenses lgpl 3 0"),
    ("gpl-2", "gnu", "gnu org licenses (old licenses )?gpl 2 0"),
    ("gpl-3", "gnu", "gnu org licenses gpl 3 0"),
    ("gfdl", "gnu", "gnu org (licenses|copyleft) fdl"),
    ("mpl-2", "mozilla", "mozilla org (en us )?mpl 2 0"),
    ("epl-2", "eclipse", "eclipse org legal epl (2 0|v20)"),
    ("epl-1", "eclipse", "eclipse org legal epl v10"),
    ("bsl-1", "boost", "boost org license 1 0"),
    ("ofl-1.1", "ofl", "scripts sil org ofl"),
    ("unlicense", "unlicense", "unlicense org"),
    (
        "cc-by-nc-nd",
        "creativecommons",
        f"creativecommons org licenses by nc nd{_CC_VERSION}",
    ),
    (
        "cc-by-nc-sa",
        "creativecommons",
        f"creativecommons org licenses by nc sa{_CC_VERSION}",
    ),
    ("cc-by-nc", "creativecommons", f"creativecommons org licenses by nc{_CC_VERSION}"),
    ("cc-by-nd", "creativecommons", f"creativecommons org licenses by nd{_CC_VERSION}"),
    ("cc-by-sa", "creativecommons", f"creativecommons org licenses by sa{_CC_VERSION}"),
    ("cc-by", "creativecommons", f"creativecommons org licenses by{_CC_VERSION}"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero( 1 0)?"),
    (
        "public-domain",
        "creativecommons",
        "creativecommons org publicdomain mark( 1 0)?",
    ),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
)

LICENSE_TEXT_RULES = _build_rules(
    0.95,
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "portions",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    (
        "bsl-1",
        "hereby",
        "permission is hereby granted free of charge to any person or organization obtaining a copy",
    ),
    ("ofl-1.1", "font", "to any person obtaining a copy of the font software"),
    (
        "unicode",
        "unicode",
        "to any person obtaining a copy of (the )?unicode data files",
    ),
    ("apache-2", "apache", f"licensed under the apache {_LICENSE} version 2 0"),
    (
        "apache-2",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor license",
    ),
    (
        "apache-2",
        "warranties",
        "on an as is basis without warranties or conditions of any kind",
    ),
    (
        "apache-1.1",
        "apache",
        "this product includes software developed by the apache software foundation",
    ),
    (
        "agpl-3-or-later",
        "affero",
        f"{_AGPL} {_BY_FSF} either version 3( of the license)? {_OR_LATER}",
    ),
    (
        "lgpl-3-or-later",
        "lesser library",
        f"{_LGPL} {_BY_FSF} either version 3( of the license)? {_OR_LATER}",
    ),
    (
        "lgpl-2.1-or-later",
        "lesser library",
        f"{_LGPL} {_BY_FSF} either version 2 1( of the license)? {_OR_LATER}",
    ),
    (
        "lgpl-2-or-later",
        "lesser library",
        f"{_LGPL} {_BY_FSF} either version 2( of the license)? {_OR_LATER}",
    ),
    ("agpl-3", "affero", f"{_AGPL} {_BY_FSF} (either )?version 3"),
    ("lgpl-3", "lesser library", f"{_LGPL} {_BY_FSF} (either )?version 3"),
    ("lgpl-2.1", "lesser library", f"{_LGPL} {_BY_FSF} (either )?version 2 1"),
    ("lgpl-2", "lesser library", f"{_LGPL} {_BY_FSF} (either )?version 2"),
    (
        "gpl-3-or-later",
        "foundation",
        f"{_GPL} {_BY_FSF} either version 3( of the license)? {_OR_LATER}",
    ),
    (
        "gpl-2-or-later",
        "foundation",
        f"{_GPL} {_BY_FSF} either version 2( of the license)? {_OR_LATER}",
    ),
    ("gpl-3", "foundation", f"{_GPL} {_BY_FSF} version 3"),
    ("gpl-2", "foundation", f"{_GPL} {_BY_FSF} version 2"),
    ("gpl-2-classpath", "classpath", "subject to the classpath exception"),
    ("gfdl", "invariant", "with no invariant sections (with )?no front cover texts"),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "may (not )?be used to endorse or promote products derived from this software",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "isc",
        "fee",
        "with or without fee is hereby granted provided that the above copyright notice",
    ),
    (
        "0bsd",
        "fee",
        "with or without fee is hereby granted the software is provided as is",
    ),
    (
        "postgresql",
        "fee",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "hpnd",
        "fee",
        "its documentation for any purpose and without fee is hereby granted",
    ),
    ("hpnd", "fee", "its documentation for any purpose is hereby granted without fee"),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "mpl-2",
        "mozilla",
        "this source code form is subject to the terms of the mozilla public license( v 2 0)?",
    ),
    ("mpl-2", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "mpl-1.1",
        "mozilla",
        "contents of this file are subject to the mozilla public license version 1 1",
    ),
    (
        "cddl",
        "distribution",
        f"subject to the terms of the common development and distribution {_LICENSE}",
    ),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    ("php-3", "php", "this source file is subject to version 3 01? of the php license"),
    (
        "perl",
        "perl",
        "under the same terms as (the )?perl( 5)?( programming language system)? itself",
    ),
    ("ruby", "ruby", "under the same terms as ruby( itself)?"),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "cc0",
        "waived",
        "(has|have) waived all copyright and related or neighbou?ring rights",
    ),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "fsf-all-permissive",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "fsf-unlimited",
        "unlimited",
        "gives unlimited permission to copy (and or )?distribute( and modify)? it",
    ),
    (
        "commons-clause",
        "sell",
        "the license does not grant to you the right to sell the software",
    ),
    (
        "us-government-work",
        "government",
        "is a work of the (u s|us|united states)( federal)? government",
    ),
    ("gutenberg", "ebook", "this ebook is for the use of anyone anywhere"),
    (
        "ogl-uk",
        "sector",
        f"contains public sector information licensed under the open government {_LICENSE}",
    ),
)

VERSIONED_NAME_RULES = _build_rules(
    0.9,
    ("apache-2", "apache", f"apache (software )?{_LICENSE} {_VERSION_PREFIX}2( 0)?"),
    ("apache-2", "apache", f"apache {_VERSION_PREFIX}2( 0)? {_LICENSE}d?"),
    (
        "apache-2",
        "apache",
        "(licencia|licence|licenza|lizenz) apache (versi[oó]ne? )?2( 0)?",
    ),
    ("apache-2", "apache", "apache lizenz (version )?2( 0)?"),
    ("apache-1.1", "apache", f"apache (software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    ("agpl-3-or-later", "affero", f"{_AGPL} {_VERSION_PREFIX}3( 0)? {_OR_LATER}"),
    ("agpl-3", "affero", f"{_AGPL} {_VERSION_PREFIX}3( 0)?"),
    ("agpl-3-or-later", "affero agpl agpl3 agplv3", f"{_SHORT_AGPL}3( 0)? {_OR_LATER}"),
    ("agpl-3", "affero agpl agpl3 agplv3", f"{_SHORT_AGPL}3( 0)?"),
    ("agpl-1", "affero", f"{_AGPL} {_VERSION_PREFIX}1( 0)?"),
    (
        "lgpl-3-or-later",
        "lesser library",
        f"{_LGPL} {_VERSION_PREFIX}3( 0)? {_OR_LATER}",
    ),
    ("lgpl-3", "lesser library", f"{_LGPL} {_VERSION_PREFIX}3( 0)?"),
    (
        "lgpl-3-or-later",
        "lesser library lgpl lgpl3 lgplv3",
        f"{_SHORT_LGPL}3( 0)? {_OR_LATER}",
    ),
    ("lgpl-3", "lesser library lgpl lgpl3 lgplv3", f"{_SHORT_LGPL}3( 0)?"),
    (
        "lgpl-2.1-or-later",
        "lesser library",
        f"{_LGPL} {_VERSION_PREFIX}2 1 {_OR_LATER}",
    ),
    ("lgpl-2.1", "lesser library", f"{_LGPL} {_VERSION_PREFIX}2 1"),
    (
        "lgpl-2.1-or-later",
        "lesser library lgpl lgpl2 lgplv2",
        f"{_SHORT_LGPL}2 1 {_OR_LATER}",
    ),
    ("lgpl-2.1", "lesser library lgpl lgpl2 lgplv2", f"{_SHORT_LGPL}2 1"),
    (
        "lgpl-2-or-later",
        "lesser library",
        f"{_LGPL} {_VERSION_PREFIX}2( 0)? {_OR_LATER}",
    ),
    ("lgpl-2", "lesser library", f"{_LGPL} {_VERSION_PREFIX}2( 0)?"),
    (
        "lgpl-2-or-later",
        "lesser library lgpl lgpl2 lgplv2",
        f"{_SHORT_LGPL}2( 0)? {_OR_LATER}",
    ),
    ("lgpl-2", "lesser library lgpl lgpl2 lgplv2", f"{_SHORT_LGPL}2( 0)?"),
    (
        "gpl-3-or-later",
        "license licence",
        f"{_GPL} {_VERSION_PREFIX}3( 0)? {_OR_LATER}",
    ),
    ("gpl-3-or-later", "gpl gpl3 gplv3", f"(gnu )?gpl ?v?3( 0)? {_OR_LATER}"),
    ("gpl-3", "license licence", f"{_GPL} (gpl )?{_VERSION_PREFIX}3( 0)?"),
    ("gpl-3", "license licence", f"version 3 of the {_GPL}"),
    ("gpl-3", "gpl gpl3 gplv3", "(gnu )?gpl( version | ?v?)3( 0)?"),
    (
        "gpl-2-or-later",
        "license licence",
        f"{_GPL} {_VERSION_PREFIX}2( 0)? {_OR_LATER}",
    ),
    ("gpl-2-or-later", "gpl gpl2 gplv2", f"(gnu )?gpl ?v?2( 0)? {_OR_LATER}"),
    ("gpl-2", "license licence", f"{_GPL} (gpl )?{_VERSION_PREFIX}2( 0)?"),
    ("gpl-2", "license licence", f"version 2 of the {_GPL}"),
    ("gpl-2", "gpl gpl2 gplv2", "(gnu )?gpl( version | ?v?)2( 0)?"),
    ("gpl-1", "license licence", f"{_GPL} {_VERSION_PREFIX}1( 0)?"),
    ("gfdl-1.3", "documentation", f"{_GFDL} {_VERSION_PREFIX}1 3"),
    ("gfdl-1.2", "documentation", f"{_GFDL} {_VERSION_PREFIX}1 2"),
    (
        "bsd-4-clause",
        "bsd",
        f"((4|four) clause|original|old) bsd {_LICENSE}|bsd 4 clause( {_LICENSE})?",
    ),
    ("bsd-3-clause-clear", "bsd", f"clear bsd {_LICENSE}|bsd 3 clause clear"),
    (
        "bsd-3-clause",
        "bsd",
        f"((3|three) clause|new|modified|revised) bsd {_LICENSE}|bsd 3 clause( {_LICENSE})?",
    ),
    ("bsd-2-clause-patent", "bsd", "bsd 2 clause (plus )?patent"),
    (
        "bsd-2-clause",
        "bsd",
        f"((2|two) clause|simplified) bsd {_LICENSE}|bsd 2 clause( {_LICENSE})?",
    ),
    ("0bsd", "bsd 0bsd", f"(zero clause bsd|bsd zero clause|0bsd)( {_LICENSE})?"),
    ("mit-0", "mit", f"mit no attribution|mit 0 {_LICENSE}"),
    ("mpl-2", "mozilla mpl", f"(mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}2 0"),
    ("mpl-1.1", "mozilla mpl", f"(mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}1 1"),
    ("epl-2", "eclipse epl", f"(eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}2 0"),
    ("epl-1", "eclipse epl", f"(eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}1 0"),
    (
        "eupl-1.2",
        "european eupl",
        f"(european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 2",
    ),
    (
        "eupl-1.1",
        "european eupl",
        f"(european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 1",
    ),
    ("cddl", "cddl", f"cddl {_VERSION_PREFIX}1 [01]"),
    ("cpl-1", "license licence", f"common public {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("artistic-2", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("artistic-1", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("afl-3", "academic afl", f"(academic free {_LICENSE}|afl) {_VERSION_PREFIX}3 0"),
    ("osl-3", "license licence", f"open software {_LICENSE} {_VERSION_PREFIX}3 0"),
    ("ecl-2", "educational", f"educational community {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("bsl-1", "boost", f"boost software {_LICENSE}( {_VERSION_PREFIX}1 0)?"),
    (
        "busl-1.1",
        "business busl",
        f"(business source {_LICENSE}|busl) {_VERSION_PREFIX}1 1",
    ),
    ("elastic-2", "elastic", f"elastic {_LICENSE} {_VERSION_PREFIX}2( 0)?"),
    ("ofl-1.1", "font", f"(sil )?open font {_LICENSE}( {_VERSION_PREFIX}1 1)?"),
    (
        "lppl-1.3",
        "latex",
        f"latex project public {_LICENSE} (either )?{_VERSION_PREFIX}1 3[a-c]?",
    ),
    ("cecill-2", "cecill", f"cecill ({_LICENSE} )?{_VERSION_PREFIX}2( [01])?"),
    (
        "mulan-2",
        "mulan",
        f"mulan (psl|permissive software {_LICENSE}) {_VERSION_PREFIX}2",
    ),
    ("php-3", "php", f"php {_LICENSE} {_VERSION_PREFIX}3( 01?)?"),
    ("upl-1", "permissive", f"universal permissive {_LICENSE}( {_VERSION_PREFIX}1 0)?"),
    ("zpl-2.1", "zope", f"zope public {_LICENSE} {_VERSION_PREFIX}2 1"),
    ("apsl-2", "apple", f"apple public source {_LICENSE} {_VERSION_PREFIX}2( 0)?"),
    ("blueoak-1", "oak", f"blue oak model {_LICENSE}( {_VERSION_PREFIX}1 0 0)?"),
    ("cc-by-nc-nd", "cc", f"cc by nc nd{_CC_VERSION}"),
    ("cc-by-nc-sa", "cc", f"cc by nc sa{_CC_VERSION}"),
    ("cc-by-nc", "cc", f"cc by nc{_CC_VERSION}"),
    ("cc-by-nd", "cc", f"cc by nd{_CC_VERSION}"),
    ("cc-by-sa", "cc", f"cc by sa{_CC_VERSION}"),
    ("cc-by", "cc", f"cc by ([1-4] [05]|{_LICENSE})"),
    ("cc0", "cc0", "cc0( 1 0)?( universal)?( public domain dedication)?"),
    ("cc0", "commons", "creative commons zero"),
    ("cc-by-nc-nd", "attribution", f"{_CC} {_NC} {_ND}{_CC_VERSION}"),
    ("cc-by-nc-sa", "attribution", f"{_CC} {_NC} {_SA}{_CC_VERSION}"),
    ("cc-by-nc", "attribution", f"{_CC} {_NC}{_CC_VERSION}"),
    ("cc-by-nd", "attribution", f"{_CC} {_ND}{_CC_VERSION}"),
    ("cc-by-sa", "attribution", f"{_CC} {_SA}{_CC_VERSION}"),
    ("cc-by", "attribution", f"{_CC}{_CC_VERSION}"),
    (
        "cc-by-nc-nd",
        "namensnennung",
        "(commons )?namensnennung nicht ?kommerziell keine ?bearbeitung(en)?",
    ),
    (
        "cc-by-nc-sa",
        "namensnennung",
        "(commons )?namensnennung nicht ?kommerziell weitergabe unter gleichen",
    ),
    ("cc-by-nc", "namensnennung", "(commons )?namensnennung nicht ?kommerziell"),
    ("cc-by-nd", "namensnennung", "(commons )?namensnennung keine ?bearbeitung(en)?"),
    (
        "cc-by-sa",
        "namensnennung",
        "(commons )?namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by", "namensnennung", "commons namensnennung"),
    (
        "cc-by-nc-nd",
        "commerciale",
        "(commons )?attribution pas d[ ’]utilisation commerciale pas de modification",
    ),
    (
        "cc-by-nc-sa",
        "commerciale",
        "(commons )?attribution pas d[ ’]utilisation commerciale partage",
    ),
    (
        "cc-by-nc",
        "commerciale",
        "(commons )?attribution pas d[ ’]utilisation commerciale",
    ),
    ("cc-by-nd", "attribution", "(commons )?attribution pas de modification"),
    ("cc-by-sa", "partage", "(commons )?attribution partage dans les mêmes conditions"),
    (
        "cc-by-nc-nd",
        "atribución reconocimiento",
        f"(commons )?{_ATRIBUCION} no ?comercial sin ?derivadas",
    ),
    (
        "cc-by-nc-sa",
        "atribución reconocimiento",
        f"(commons )?{_ATRIBUCION} no ?comercial compartir ?igual",
    ),
    (
        "cc-by-nc",
        "atribución reconocimiento",
        f"(commons )?{_ATRIBUCION} no ?comercial",
    ),
    (
        "cc-by-nd",
        "atribución reconocimiento",
        f"(commons )?{_ATRIBUCION} sin ?derivadas",
    ),
    (
        "cc-by-sa",
        "atribución reconocimiento",
        f"(commons )?{_ATRIBUCION} compartir ?igual",
    ),
    ("cc-by", "atribución reconocimiento", f"commons {_ATRIBUCION}"),
    (
        "cdla-permissive",
        "permissive",
        "(community data license agreement|cdla) permissive",
    ),
    (
        "cdla-sharing",
        "agreement cdla",
        "(community data license agreement|cdla) sharing",
    ),
    (
        "dl-de-by-2",
        "datenlizenz",
        "datenlizenz deutschland namensnennung( version 2 0)?",
    ),
    ("dl-de-zero-2", "datenlizenz", "datenlizenz deutschland zero( version 2 0)?"),
    ("llama-community", "llama", f"llama [2-4]( [0-9])? community {_LICENSE}"),
)

NAME_RULES = _build_rules(
    0.75,
    ("mit", "mit", f"mit( expat| x11| open source| style)? {_LICENSE}d?"),
    ("mit", "mit", "(license|licence|licencia|licenza|licença) mit"),
    ("mit", "mit", "(der|einer) mit lizenz"),
    ("mit", "mit", "(licensed|released|distributed) under (the )?mit"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("apache", "apache", f"apache (software )?{_LICENSE}d?"),
    ("agpl", "affero agpl", f"{_AGPL}|(gnu )?(agpl|affero gpl)"),
    ("lgpl", "lesser library lgpl", f"{_LGPL}|(gnu )?(lgpl|lesser gpl)"),
    ("gpl", "license licence", _GPL),
    ("gpl", "gpl", f"gnu gpl|gpl {_LICENSE}d?"),
    ("gpl", "générale", "licence publique générale( gnu)?"),
    ("gpl", "licencia", "licencia pública general( de)?( gnu)?"),
    ("gfdl", "documentation gfdl fdl", f"{_GFDL}|gfdl|gnu fdl"),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    ("bsd", "bsd", f"bsd( style| like)? {_LICENSE}d?"),
    ("isc", "isc", f"isc {_LICENSE}d?"),
    ("zlib", "zlib", f"zlib( libpng)? {_LICENSE}"),
    ("libpng", "libpng", f"libpng {_LICENSE}"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("edl-1", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("eupl", "european eupl", f"european union public {_LICENSE}|eupl"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("cpal-1", "attribution", f"common public attribution {_LICENSE}"),
    ("ipl-1", "ibm", f"ibm public {_LICENSE}"),
    ("spl-1", "sun", f"sun public {_LICENSE}"),
    ("qpl-1", "q", f"q public {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}"),
    ("artistic", "artistic", f"(perl|terms of the) artistic {_LICENSE}"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("psf-2", "python psf", f"(python software foundation|psf) {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("openldap", "openldap", f"openldap public {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("w3c", "w3c", f"w3c (software (and document )?notice and|document) {_LICENSE}"),
    ("ruby", "ruby", f"ruby {_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat {_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    (
        "sspl-1",
        "server sspl",
        f"server side public {_LICENSE}|sspl {_VERSION_PREFIX}1( 0)?",
    ),
    ("fsl", "functional", f"functional source {_LICENSE}"),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    ("polyform-shield", "polyform", "polyform shield"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("commons-clause", "commons", f"commons clause( {_LICENSE} condition)?"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beer beerware", f"beer ?ware {_LICENSE}"),
    ("odbl", "database odbl", f"open database {_LICENSE}|odbl"),
    ("odc-by", "commons odc", f"open data commons attribution {_LICENSE}|odc by"),
    ("pddl", "dedication pddl", f"public domain dedication (and )?{_LICENSE}|odc pddl"),
    ("ogl-canada", "canada", f"open government {_LICENSE} canada"),
    ("ogl-uk", "government", f"open government {_LICENSE}( {_VERSION_PREFIX}[1-3] 0)?"),
    ("etalab", "ouverte etalab", f"licence ouverte|etalab open {_LICENSE}"),
    ("nlod", "norwegian", f"norwegian {_LICENSE} for open government data"),
    ("free-art", "art", f"free art {_LICENSE}|licence art libre"),
    ("open-publication", "publication", f"open publication {_LICENSE}"),
    ("open-game", "game", f"open game {_LICENSE}"),
    ("gutenberg", "gutenberg", f"project gutenberg( tm)? {_LICENSE}"),
    (
        "openrail",
        "openrail rail",
        "(creativeml |bigscience |bigcode )?(openrail( m)?|open rail m)",
    ),
)

HINT_RULES = _build_rules(
    0.5,
    (
        "no-ai-training",
        "training train",
        "(may|must) not be used (for training|to train) (ai|machine learning)",
    ),
    (
        "no-ai-training",
        "mining",
        "text and data mining (is )?(prohibited|not permitted|rights reserved)",
    ),
    ("no-ai-training", "noai", "noai( noimageai)?"),
    ("non-commercial", "commercial noncommercial", f"for {_NC} (use|purposes?) only"),
    (
        "non-commercial",
        "commercial",
        "not for commercial (use|purposes)|commercial use is (prohibited|not permitted)",
    ),
    (
        "research-only",
        "purposes",
        "for (academic|research|educational)( (and|or) [a-z]+)? purposes only",
    ),
    ("personal-use", "personal", "for (your )?personal use only"),
    (
        "no-redistribution",
        "redistributed reproduced",
        "may not be (copied )?(or )?(redistributed|reproduced)",
    ),
    (
        "no-redistribution",
        "reproduced",
        "no part of this (book|publication|work|document) may be reproduced",
    ),
    (
        "no-redistribution",
        "prohibited",
        "unauthori[sz]ed (copying|reproduction|distribution)( [^ ]+){0,8} prohibited",
    ),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    ("all-rights-reserved", "reserved", "all rights (are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[eéÉ]serv[eéÉ]s"),
    (
        "all-rights-reserved",
        "derechos",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "diritti", "tutti i diritti (sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("all-rights-reserved", "wszelkie", "wszelkie prawa zastrze[zż]one"),
    ("crown-copyright", "crown", "crown copyright"),
    (
        "public-domain",
        "domain",
        "(released|placed|dedicated|put) (in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (work|file|code|text|image|software) is in the public domain",
    ),
    ("public-domain", "gemeinfrei", "ist gemeinfrei"),
    ("public-domain", "domaine", "est dans le domaine public"),
    ("public-domain", "dominio", "(es de|está en el) dominio público"),
    (
        "creative-commons",
        "commons",
        "creative commons (licen[cs]e|lizenz)|(licencia|licence|licenza) creative commons",
    ),
    ("creative-commons", "reserved", "some rights reserved"),
)

RULES = (
    *IDENTIFIER_RULES,
    *LICENSE_TEXT_RULES,
    *VERSIONED_NAME_RULES,
    *NAME_RULES,
    *HINT_RULES,
)
