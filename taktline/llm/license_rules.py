"""License detection rules: SPDX identifiers, URLs, names and distinctive license text.

Patterns are regular expressions over normalized text (lowercase words joined by single spaces), so ``GPL-2.0+``
becomes ``gpl 2 0`` and URLs are tokenized like any other text. Patterns match whole words. ``_`` is a single-word
wildcard, and ``licen[cs]e`` covers both spellings. Keywords act as a prefilter: a rule only runs on texts that contain
all of its keywords, so every possible match of the pattern must contain them too.
"""

from dataclasses import dataclass
from enum import IntEnum


class Evidence(IntEnum):
    """Match confidence as a percentage. Also used as the priority when matches overlap."""

    MENTION = 50
    NAME = 70
    VERSION = 85
    WORDING = 90
    ADDRESS = 95
    IDENTIFIER = 100


@dataclass(frozen=True)
class Signature:
    label: str
    keywords: str
    pattern: str
    evidence: Evidence


def _build_signatures(
    evidence: Evidence, *rules: tuple[str, str, str]
) -> tuple[Signature, ...]:
    return tuple(Signature(*rule, evidence) for rule in rules)


_SPDX_TAG = "spdx license identifier"
_LICENSE = "licen[cs]e"
_PUBLIC_LICENSE = f"public {_LICENSE}"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_LICENSED_UNDER = "(?:licen[cs]ed|released|distributed|published|available|provided) under (?:the terms of )?(?:the |an? )?"
_FSF = "as published by the free software foundation (?:either )?version"
_CC = "creativecommons org"
_CC_BY = "creative commons attribution"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives?)(?: works)?"
_SA = "share ?alike"
_OSI = "opensource org licenses?"
_GNU = "gnu org licenses (?:old licenses )?"

IDENTIFIER_SIGNATURES = _build_signatures(
    Evidence.IDENTIFIER,
    ("0bsd", "spdx 0bsd", f"{_SPDX_TAG} 0bsd"),
    ("afl", "spdx afl", f"{_SPDX_TAG} afl [123] [012]"),
    ("agpl-3.0", "spdx agpl", f"{_SPDX_TAG} agpl 3 0(?: only| or later)?"),
    ("apache-1.1", "spdx apache", f"{_SPDX_TAG} apache 1 1"),
    ("apache-2.0", "spdx apache", f"{_SPDX_TAG} apache 2 0(?: with llvm exception)?"),
    ("artistic-2.0", "spdx artistic", f"{_SPDX_TAG} artistic 2 0"),
    ("bsd-2-clause", "spdx bsd", f"{_SPDX_TAG} bsd 2 clause"),
    ("bsd-3-clause", "spdx bsd", f"{_SPDX_TAG} bsd 3 clause"),
    ("bsd-4-clause", "spdx bsd", f"{_SPDX_TAG} bsd 4 clause"),
    ("bsl-1.0", "spdx bsl", f"{_SPDX_TAG} bsl 1 0"),
    ("busl-1.1", "spdx busl", f"{_SPDX_TAG} busl 1 1"),
    ("cc0-1.0", "spdx cc0", f"{_SPDX_TAG} cc0 1 0"),
    ("cddl", "spdx cddl", f"{_SPDX_TAG} cddl 1 [01]"),
    ("epl-1.0", "spdx epl", f"{_SPDX_TAG} epl 1 0"),
    ("epl-2.0", "spdx epl", f"{_SPDX_TAG} epl 2 0"),
    ("eupl", "spdx eupl", f"{_SPDX_TAG} eupl 1 [012]"),
    ("gfdl", "spdx gfdl", f"{_SPDX_TAG} gfdl 1 [123](?: only| or later)?"),
    ("gpl-2.0", "spdx gpl", f"{_SPDX_TAG} gpl 2 0(?: only| or later)?"),
    ("gpl-3.0", "spdx gpl", f"{_SPDX_TAG} gpl 3 0(?: only| or later)?"),
    ("isc", "spdx isc", f"{_SPDX_TAG} isc"),
    ("lgpl-2.0", "spdx lgpl", f"{_SPDX_TAG} lgpl 2 0(?: only| or later)?"),
    ("lgpl-2.1", "spdx lgpl", f"{_SPDX_TAG} lgpl 2 1(?: only| or later)?"),
    ("lgpl-3.0", "spdx lgpl", f"{_SPDX_TAG} lgpl 3 0(?: only| or later)?"),
    ("mit", "spdx mit", f"{_SPDX_TAG} mit"),
    ("mit-0", "spdx mit", f"{_SPDX_TAG} mit 0"),
    ("mpl-2.0", "spdx mpl", f"{_SPDX_TAG} mpl 2 0"),
    ("ms-pl", "spdx ms", f"{_SPDX_TAG} ms pl"),
    ("ofl", "spdx ofl", f"{_SPDX_TAG} ofl 1 [01]"),
    ("unlicense", "spdx unlicense", f"{_SPDX_TAG} unlicense"),
    ("zlib", "spdx zlib", f"{_SPDX_TAG} zlib"),
)

URL_SIGNATURES = _build_signatures(
    Evidence.ADDRESS,
    ("agpl-3.0", "gnu agpl", f"{_GNU}agpl(?: 3 0)?"),
    ("apache-1.1", "apache org", "apache org licenses license 1 1"),
    ("apache-2.0", "apache org", "apache org licenses license 2 0"),
    ("apache-2.0", "opensource apache", f"{_OSI} apache 2 0"),
    ("artistic-2.0", "perlfoundation", "perlfoundation org artistic license 2 ?0"),
    ("bsd-2-clause", "opensource bsd", f"{_OSI} bsd 2 clause"),
    ("bsd-3-clause", "opensource bsd", f"{_OSI} bsd 3 clause"),
    ("bsl-1.0", "boost org", "boost org license 1 0"),
    ("cc-by", "creativecommons", f"{_CC} licenses by"),
    ("cc-by-nc", "creativecommons nc", f"{_CC} licenses by nc"),
    ("cc-by-nc-nd", "creativecommons nd", f"{_CC} licenses by nc nd"),
    ("cc-by-nc-sa", "creativecommons sa", f"{_CC} licenses by nc sa"),
    ("cc-by-nd", "creativecommons nd", f"{_CC} licenses by nd"),
    ("cc-by-sa", "creativecommons sa", f"{_CC} licenses by sa"),
    ("cc0-1.0", "creativecommons zero", f"{_CC} publicdomain zero"),
    ("dl-de-by-2.0", "govdata", "govdata de dl de by 2 0"),
    ("dl-de-zero-2.0", "govdata", "govdata de dl de zero 2 0"),
    ("epl-1.0", "eclipse epl", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse epl", "eclipse org legal epl (?:2 0|v20)"),
    ("gfdl", "gnu fdl", f"{_GNU}fdl"),
    ("gpl", "gnu gpl", "gnu org (?:licenses|copyleft) gpl"),
    ("gpl-2.0", "gnu gpl", f"{_GNU}gpl 2 0"),
    ("gpl-3.0", "gnu gpl", f"{_GNU}gpl 3 0"),
    ("isc", "opensource isc", f"{_OSI} isc"),
    ("lgpl-2.1", "gnu lgpl", f"{_GNU}lgpl 2 1"),
    ("lgpl-3.0", "gnu lgpl", f"{_GNU}lgpl(?: 3 0)?"),
    ("mit", "opensource mit", f"{_OSI} mit"),
    ("mit", "mit org", "mit license org"),
    ("mpl-1.1", "mozilla mpl", "mozilla org (?:en us )?mpl (?:mpl )?1 1"),
    ("mpl-2.0", "mozilla mpl", "mozilla org (?:en us )?mpl 2 0"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("ofl", "sil ofl", "scripts sil org ofl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("public-domain", "creativecommons mark", f"{_CC} publicdomain mark"),
    ("unlicense", "unlicense org", "unlicense org"),
    ("wtfpl", "wtfpl net", "wtfpl net"),
)

WORDING_SIGNATURES = _build_signatures(
    Evidence.WORDING,
    ("agpl-3.0", "affero foundation", f"affero general {_PUBLIC_LICENSE} {_FSF} 3"),
    (
        "apache-2.0",
        "apache asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-2.0",
        "compliance",
        "2 0 the license you may not use this file except in compliance with the license",
    ),
    (
        "beerware",
        "beer stuff",
        "you think this stuff is worth it you can buy me a beer in return",
    ),
    (
        "bsd",
        "redistribution binary",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "neither endorse",
        "neither the name of (?:_ ){1,16}may be used to endorse or promote products",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsl-1.0",
        "organization obtaining",
        "free of charge to any person or organization obtaining a copy",
    ),
    (
        "cc0-1.0",
        "waived copyright",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    ("gfdl", "invariant", "with no invariant sections no front cover texts"),
    ("gpl-2.0", "general foundation", f"general {_PUBLIC_LICENSE} {_FSF} 2"),
    ("gpl-3.0", "general foundation", f"general {_PUBLIC_LICENSE} {_FSF} 3"),
    (
        "isc",
        "fee granted",
        "distribute this software for any purpose with or without fee is hereby granted provided",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("lgpl-2.0", "library foundation", f"library general {_PUBLIC_LICENSE} {_FSF} 2"),
    ("lgpl-2.1", "lesser foundation", f"lesser general {_PUBLIC_LICENSE} {_FSF} 2 1"),
    ("lgpl-3.0", "lesser foundation", f"lesser general {_PUBLIC_LICENSE} {_FSF} 3"),
    (
        "mit",
        "hereby obtaining",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mpl-2.0",
        "mozilla form",
        f"this source code form is subject to the terms of the mozilla {_PUBLIC_LICENSE}(?: v 2 0)?",
    ),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    (
        "postgresql",
        "fee agreement",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "proprietary",
        "copying prohibited",
        "unauthori[sz]ed copying of this (?:_ ){1,6}is strictly prohibited",
    ),
    ("proprietary", "reproduced part", "no part of this _ may be reproduced"),
    (
        "proprietary",
        "reproduced permission",
        "may not be reproduced (?:_ ){0,12}without (?:_ ){0,4}permission",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
)

VERSION_SIGNATURES = _build_signatures(
    Evidence.VERSION,
    (
        "agpl-3.0",
        "affero",
        f"affero general {_PUBLIC_LICENSE} {_VERSION_PREFIX}3(?: 0)?",
    ),
    ("agpl-3.0", "agpl", f"agpl {_VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agplv3", "agplv3"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2.0", "apache", f"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?"),
    (
        "apache-2.0",
        "apache under",
        f"{_LICENSED_UNDER}apache {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("artistic-1.0", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("bsd-2-clause", "bsd clause", "bsd (?:2|two) clause|(?:2|two) clause bsd"),
    ("bsd-2-clause", "bsd simplified", f"simplified bsd {_LICENSE}"),
    ("bsd-3-clause", "bsd clause", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd {_LICENSE}",
    ),
    (
        "bsl-1.0",
        "boost software",
        f"boost software {_LICENSE}(?: {_VERSION_PREFIX}1 0)?",
    ),
    (
        "busl-1.1",
        "business source",
        f"business source {_LICENSE}(?: {_VERSION_PREFIX}1 1)?",
    ),
    ("cc-by", "cc by", f"cc by (?:[1-4] [05]|{_LICENSE})"),
    ("cc-by", "commons attribution", _CC_BY),
    ("cc-by", "commons namensnennung", "creative commons namensnennung"),
    ("cc-by-nc", "cc nc", "cc by nc"),
    ("cc-by-nc", "commons attribution", f"{_CC_BY} {_NC}"),
    (
        "cc-by-nc",
        "commons kommerziell",
        "creative commons namensnennung nicht kommerziell",
    ),
    ("cc-by-nc-nd", "cc nd", "cc by nc nd"),
    ("cc-by-nc-nd", "commons attribution", f"{_CC_BY} {_NC} {_ND}"),
    ("cc-by-nc-sa", "cc sa", "cc by nc sa"),
    ("cc-by-nc-sa", "commons attribution", f"{_CC_BY} {_NC} {_SA}"),
    ("cc-by-nd", "cc nd", "cc by nd"),
    ("cc-by-nd", "commons attribution", f"{_CC_BY} {_ND}"),
    ("cc-by-sa", "cc sa", "cc by sa"),
    ("cc-by-sa", "commons attribution", f"{_CC_BY} {_SA}"),
    (
        "cc-by-sa",
        "commons weitergabe",
        "creative commons namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc0-1.0", "cc0", f"cc0 (?:1 0|{_LICENSE}|public domain)|{_LICENSED_UNDER}cc0"),
    ("cc0-1.0", "commons zero", "creative commons zero"),
    (
        "cdla-permissive",
        "community permissive",
        f"community data {_LICENSE} agreement permissive",
    ),
    (
        "cdla-sharing",
        "community sharing",
        f"community data {_LICENSE} agreement sharing",
    ),
    ("dl-de-by-2.0", "datenlizenz", "datenlizenz deutschland namensnennung"),
    ("dl-de-zero-2.0", "datenlizenz", "datenlizenz deutschland zero"),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("epl-1.0", "eclipse", f"eclipse {_PUBLIC_LICENSE} {_VERSION_PREFIX}1 0"),
    ("epl-2.0", "eclipse", f"eclipse {_PUBLIC_LICENSE} {_VERSION_PREFIX}2 0"),
    (
        "gpl-1.0",
        "general public",
        f"general {_PUBLIC_LICENSE} (?:version |v ?)1(?: 0)?",
    ),
    (
        "gpl-2.0",
        "general public",
        f"general {_PUBLIC_LICENSE} (?:gpl )?{_VERSION_PREFIX}2(?: 0)?",
    ),
    ("gpl-2.0", "gpl", f"gpl {_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-2.0", "gplv2", "gplv2"),
    (
        "gpl-3.0",
        "general public",
        f"general {_PUBLIC_LICENSE} (?:gpl )?{_VERSION_PREFIX}3(?: 0)?",
    ),
    ("gpl-3.0", "gpl", f"gpl {_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-3.0", "gplv3", "gplv3"),
    (
        "lgpl-2.0",
        "library general",
        f"library general {_PUBLIC_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "lgpl-2.1",
        "lesser",
        f"lesser general {_PUBLIC_LICENSE} (?:lgpl )?{_VERSION_PREFIX}2 1",
    ),
    ("lgpl-2.1", "lgpl", f"lgpl {_VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    (
        "lgpl-3.0",
        "lesser",
        f"lesser general {_PUBLIC_LICENSE} (?:lgpl )?{_VERSION_PREFIX}3(?: 0)?",
    ),
    ("lgpl-3.0", "lgpl", f"lgpl {_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    ("mit-0", "mit attribution", "mit no attribution"),
    ("mpl-1.1", "mozilla", f"mozilla {_PUBLIC_LICENSE} {_VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla {_PUBLIC_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("mpl-2.0", "mpl", f"mpl {_VERSION_PREFIX}2 0"),
)

# Unversioned names of the three most common license families.
FAMILY_NAME_SIGNATURES = _build_signatures(
    Evidence.NAME,
    ("mit", "mit license", "mit license"),
    ("apache", "apache license", "apache license"),
    ("gpl", "general license", "general public license"),
)

NAME_SIGNATURES = FAMILY_NAME_SIGNATURES + _build_signatures(
    Evidence.NAME,
    ("afl", "academic free", f"academic free {_LICENSE}"),
    ("agpl", "affero", f"affero (?:general {_PUBLIC_LICENSE}|gpl)"),
    ("apache", "apache", f"apache (?:software {_LICENSE}|licence|licen[cs]ed)"),
    ("apsl", "apple source", f"apple public source {_LICENSE}"),
    ("artistic", "artistic perl", f"perl artistic {_LICENSE}"),
    ("artistic", "perl itself", "under the same terms as perl itself"),
    ("blueoak", "oak model", f"blue oak model {_LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style )?{_LICENSE}d?"),
    (
        "cddl",
        "development distribution",
        f"common development and distribution {_LICENSE}",
    ),
    ("cecill", "cecill", f"cecill(?: [bc])? {_LICENSE}|licence cecill"),
    ("cpl", "common public", f"common {_PUBLIC_LICENSE}"),
    ("ecl", "educational community", f"educational community {_LICENSE}"),
    ("epl", "eclipse", f"eclipse {_PUBLIC_LICENSE}"),
    ("etalab", "licence ouverte", "licence ouverte"),
    ("eupl", "european public", f"european union {_PUBLIC_LICENSE}"),
    ("gfdl", "free documentation", f"free documentation {_LICENSE}"),
    ("gpl", "general licence", "general public licence"),
    ("gpl", "gpl", f"gnu gpl|gpl {_LICENSE}d?|{_LICENSED_UNDER}gpl"),
    ("ipl", "ibm public", f"ibm {_PUBLIC_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}d?"),
    ("lgpl", "general public", f"(?:lesser|library) general {_PUBLIC_LICENSE}"),
    ("lgpl", "lgpl", f"gnu lgpl|lgpl {_LICENSE}d?|{_LICENSED_UNDER}lgpl"),
    ("lppl", "latex project", f"latex project {_PUBLIC_LICENSE}"),
    ("mit", "mit licence", "mit licence|licence mit"),
    ("mit", "mit licensed", "mit licensed"),
    ("mit", "mit lizenz", "unter der mit lizenz"),
    ("mit", "mit licencia", "licencia mit"),
    ("mit", "mit under", f"{_LICENSED_UNDER}mit(?: {_LICENSE})?"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("mpl", "mozilla", f"mozilla {_PUBLIC_LICENSE}"),
    ("ms-pl", "microsoft public", f"microsoft {_PUBLIC_LICENSE}"),
    ("ms-rl", "microsoft reciprocal", f"microsoft reciprocal {_LICENSE}"),
    ("mulanpsl", "mulan", f"mulan (?:permissive software {_LICENSE}|psl)"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("odbl", "open database", f"open database {_LICENSE}"),
    ("odc-by", "data commons", f"open data commons attribution {_LICENSE}"),
    ("ofl", "open font", f"open font {_LICENSE}"),
    ("ogl-canada", "government canada", f"open government {_LICENSE} canada"),
    ("ogl-uk", "government licence", "open government licence"),
    ("openrail", "creativeml", "creativeml open ?rail"),
    ("osl", "open software", f"open software {_LICENSE}"),
    ("pddl", "dedication domain", f"public domain dedication and {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("polyform", "polyform", f"polyform (?:_ ){{1,2}}{_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("psf", "python foundation", f"python software foundation {_LICENSE}"),
    (
        "public-domain",
        "public domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    ("sspl", "server side", f"server side {_PUBLIC_LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("upl", "universal permissive", f"universal permissive {_LICENSE}"),
    ("w3c", "w3c", f"w3c software (?:and document )?(?:notice and )?{_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("zpl", "zope", f"zope {_PUBLIC_LICENSE}"),
)

MENTION_SIGNATURES = _build_signatures(
    Evidence.MENTION,
    ("agpl", "agpl", "agpl"),
    ("all-rights-reserved", "rights reserved", "all rights reserved"),
    ("all-rights-reserved", "rechte vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "tous droits", "tous (?:les )?droits r[ée]serv[ée]s"),
    ("all-rights-reserved", "derechos reservados", "todos los derechos reservados"),
    ("all-rights-reserved", "diritti riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "direitos reservados", "todos os direitos reservados"),
    ("all-rights-reserved", "rechten voorbehouden", "alle rechten voorbehouden"),
    ("cddl", "cddl", "cddl"),
    ("creative-commons", "creative commons", "creative commons"),
    ("creative-commons", "some reserved", "some rights reserved"),
    ("eupl", "eupl", "eupl"),
    ("gfdl", "gfdl", "gfdl"),
    ("lgpl", "lgpl", "lgpl"),
    (
        "no-ai-training",
        "train used",
        "(?:may|must) not be used to train (?:_ ){0,4}(?:ai|models?|intelligence)",
    ),
    (
        "non-commercial",
        "only",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    ("odbl", "odbl", "odbl"),
    (
        "proprietary",
        "proprietary confidential",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "user agreement", f"end user {_LICENSE} agreement"),
    ("wtfpl", "wtfpl", "wtfpl"),
)

SIGNATURES = (
    IDENTIFIER_SIGNATURES
    + URL_SIGNATURES
    + WORDING_SIGNATURES
    + VERSION_SIGNATURES
    + NAME_SIGNATURES
    + MENTION_SIGNATURES
)
