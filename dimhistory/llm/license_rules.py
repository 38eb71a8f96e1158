"""License detection rules, in priority order.

Patterns match whole lowercase words separated by single spaces, so "GPL-2.0+" is matched as
``gpl 2 0``. Labels follow SPDX identifiers, lowercased and without a trailing ".0". An unversioned
label means that the text does not specify a version.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class Rule(NamedTuple):
    """A license detection rule.

    Attributes:
        label: Label reported for a match. A rule without a label only suppresses other matches.
        keywords: Space-separated prefilter keywords. A matching text must contain at least one.
        confidence: How strongly a match indicates that the license applies, from 0 to 1.
    """

    label: str | None
    keywords: str
    pattern: str
    confidence: float


Signature = tuple[str | None, str, str]

_LICENSE = "licen[cs]e"
_LICENSED = f"{_LICENSE}d?"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_GRANTED = "(?:licen[cs]ed|released|distributed|published|available|provided|offered)"
_UNDER = f"{_GRANTED} under (?:the terms (?:and conditions )?of )?(?:the |an? )?"
_GAP = "(?: [^ ]+){0,12}?"

# Phrases that mention a license without granting it.
_NEGATIONS: list[Signature] = [
    (None, "under", f"(?:not|never|no longer) {_GRANTED} under(?: [^ ]+){{1,4}}"),
    (None, "domain", "(?:not|never) (?:yet )?(?:in |part of )?(?:the )?public domain"),
    (None, "gpl", "gpl (?:in)?compatib(?:le|ility)"),
    (
        None,
        "compatible incompatible",
        "(?:in)?compatible with (?:the )?(?:gnu )?[al]?gpl(?:v[23])?",
    ),
    (None, "plate plates", f"[^ ]+ {_LICENSE} plates?"),
]

# Excerpts from license texts and their standard file headers.
_PASSAGES: list[Signature] = [
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "bsl-1",
        "organization",
        "granted free of charge to any person or organization obtaining a copy",
    ),
    (
        "ofl",
        "font",
        "granted free of charge to any person obtaining a copy of the font software",
    ),
    (
        "unicode",
        "unicode",
        "granted free of charge to any person obtaining a copy of the unicode",
    ),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    ("mit", "obtaining", "granted free of charge to any person obtaining a copy"),
    (
        "mit",
        "substantial",
        "shall be included in all copies or substantial portions of the software",
    ),
    ("mit", "mit", f"governed by an? mit style {_LICENSE}"),
    (
        "isc",
        "fee",
        "for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "fee",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "postgresql",
        "fee",
        "without fee and without a written agreement is hereby granted",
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
        "bsd-3-clause-clear",
        "patent",
        f"no express or implied {_LICENSE}s to any party s patent rights",
    ),
    (
        "bsd-3-clause",
        "endorse",
        f"neither the names? of{_GAP} may be used to endorse or promote",
    ),
    (
        "bsd-2-clause",
        "materials",
        "other materials provided with the distribution this software is",
    ),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    ("bsd", "bsd", f"governed by a bsd style {_LICENSE}"),
    (
        "apache-2",
        "asf",
        f"{_LICENSED} to the apache software foundation asf under one or more",
    ),
    (
        "apache-2",
        "compliance",
        f"you may not use this file except in compliance with the {_LICENSE}",
    ),
    (
        "apache-2",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("zlib", "plainly", "altered source versions must be plainly marked as such"),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    ("fsful", "unlimited", "gives unlimited permission to copy (?:and or )?distribute"),
    ("mpl-2", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "mpl-2",
        "secondary",
        f"this source code form is incompatible with secondary {_LICENSE}s",
    ),
    ("cddl", "cddl", "include this cddl header in each file"),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    (
        "openssl",
        "cryptographic",
        "includes cryptographic software written by eric young",
    ),
    ("php", "php", "this product includes php(?: software)? freely available from"),
    ("libpng", "png", "the png reference library is supplied as is"),
    ("ijg", "jpeg", "based in part on the work of the independent jpeg group"),
    ("artistic", "perl", "under the same terms as perl(?: 5)? itself"),
    ("ruby", "ruby", f"under the same (?:terms|{_LICENSE}) as ruby"),
    ("gfdl", "invariant", "with no invariant sections(?: with)? no front cover texts"),
    ("lppl", "lppl", "this work has the lppl maintenance status"),
    ("ofl", "font", "with reserved font names?"),
    ("cc0-1", "waived", "waived all copyright and related or neighbou?ring rights"),
    (
        "cc0-1",
        "neighboring",
        "dedicated all copyright and related and neighboring rights",
    ),
    (
        "cc-pdm-1",
        "restrictions",
        "free of known (?:copyright restrictions|restrictions under copyright)",
    ),
    ("commons-clause", "sell", "does not grant to you the right to sell the software"),
    (
        "elastic-2",
        "hosted",
        "not provide the software to third parties as a hosted or managed service",
    ),
    ("busl-1.1", "grant", f"additional use grant{_GAP} change date"),
    (
        "blueoak-1",
        "everyone",
        "gives everyone as much permission to work with this software as possible",
    ),
    (
        "fair",
        "instrument",
        "usage of the works is permitted provided that this instrument is retained",
    ),
    ("apsl", "apple", f"and that are subject to the apple public source {_LICENSE}"),
]

# URLs where licenses are published.
_LICENSE_URLS: list[Signature] = [
    ("apache-2", "apache", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", "apache org licenses license 1 1"),
    ("mit", "opensource", "opensource org licenses? mit(?: license)?"),
    ("mit", "mit", "mit license org"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("mpl-2", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-2", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("epl-1", "eclipse", "eclipse org legal epl v10"),
    ("bsl-1", "boost", "boost org license 1 0 txt"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
    ("ofl", "sil openfontlicense", "scripts sil org ofl|openfontlicense org"),
    ("cc0-1", "creativecommons", "creativecommons org publicdomain zero(?: 1 0)?"),
    ("cc-pdm-1", "creativecommons", "creativecommons org publicdomain mark(?: 1 0)?"),
    ("odbl-1", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl-1", "opendatacommons", "opendatacommons org licenses pddl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
    ("gfdl", "fdl", "gnu org (?:licenses|copyleft) fdl"),
    ("lppl", "lppl", "latex project org lppl"),
    ("php", "php", "php net license"),
    ("unicode", "unicode", "unicode org (?:license|copyright)"),
]

# Software license names. Each also generates a notice rule and an SPDX tag rule; see ``RULES``.
_SOFTWARE: list[Signature] = [
    ("mit-0", "mit", "mit (?:0|no attribution)"),
    ("mit", "mit", f"mit (?:x11 |expat |open source )?{_LICENSED}"),
    ("mit", "mit", "(?:licen[cs]e|licencia) mit"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSED}"),
    (
        "apache-2",
        "apache",
        f"apache (?:software |public )?(?:{_LICENSE}|lizenz) {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2", "apache", f"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSED}"),
    ("apache-2", "apache", f"(?:{_LICENSE}|licencia) apache {_VERSION_PREFIX}2(?: 0)?"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    ("apache", "apache", f"apache (?:software )?{_LICENSED}"),
    ("0bsd", "0bsd bsd", "0bsd|bsd zero clause|zero clause bsd"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:(?:2|two) clause|simplified) bsd)(?: {_LICENSE})?",
    ),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    ("bsd-2-clause-patent", "bsd", "bsd 2 clause (?:plus )?patent"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:(?:4|four) clause|original) bsd {_LICENSE}",
    ),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSED}"),
    (
        "mpl-2",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "mpl-1.1",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}1 1",
    ),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("epl-2", "eclipse epl", f"(?:eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}2 0"),
    ("epl-1", "eclipse epl", f"(?:eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}1 0"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cpl-1", "common cpl", f"common public {_LICENSE}|cpl 1 0"),
    ("cpal-1", "attribution cpal", f"common public attribution {_LICENSE}|cpal 1 0"),
    ("ipl-1", "ibm", f"ibm public {_LICENSE}"),
    ("cddl-1.1", "cddl", f"cddl {_VERSION_PREFIX}1 1"),
    ("cddl-1", "cddl", f"cddl {_VERSION_PREFIX}1 0"),
    ("cddl", "development", f"common development and distribution {_LICENSE}"),
    ("eupl-1.2", "eupl", f"eupl {_VERSION_PREFIX}1 2"),
    ("eupl-1.1", "eupl", f"eupl {_VERSION_PREFIX}1 1"),
    ("eupl", "european eupl", f"european union public {_LICENSE}|eupl"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    (
        "cecill",
        "cecill",
        f"cecill (?:free software )?{_LICENSE}|licence cecill|cecill {_VERSION_PREFIX}2",
    ),
    ("artistic-2", "artistic", f"artistic (?:{_LICENSE} {_VERSION_PREFIX})?2 0"),
    ("clartistic", "clarified", f"clarified artistic {_LICENSE}"),
    (
        "artistic",
        "artistic",
        f"perl artistic {_LICENSE}|artistic (?:{_LICENSE} {_VERSION_PREFIX})?1 0",
    ),
    ("bsl-1", "boost bsl", f"boost (?:software )?{_LICENSE}|bsl 1 0"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSED}"),
    ("libpng", "libpng", f"libpng {_LICENSE}"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl want", f"wtfpl|do what the [^ ]+ you want to public {_LICENSE}"),
    ("beerware", "beerware beer", f"beer ?ware {_LICENSE}"),
    ("psf-2", "python psf", f"(?:python software foundation|psf) {_LICENSE}|psf 2 0"),
    ("php", "php", f"php {_LICENSE}"),
    ("ruby", "ruby", f"ruby {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl ssleay", f"(?:openssl|ssleay) {_LICENSE}"),
    ("oldap", "openldap", f"openldap public {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{_LICENSE}"),
    ("afl", "academic afl", f"academic free {_LICENSE}|afl [23] [01]"),
    ("osl", "software osl", f"open software {_LICENSE}|osl [23] [01]"),
    ("ecl", "educational ecl", f"educational community {_LICENSE}|ecl 2 0"),
    ("ms-pl", "microsoft pl", f"microsoft (?:public|permissive) {_LICENSE}|ms pl"),
    ("ms-rl", "microsoft rl", f"microsoft reciprocal {_LICENSE}|ms rl"),
    ("apsl", "apple apsl", f"apple public source {_LICENSE}|apsl [12] [012]"),
    ("upl-1", "permissive upl", f"universal permissive {_LICENSE}|upl 1 0"),
    ("zpl", "zope zpl", f"zope public {_LICENSE}|zpl 2 [01]"),
    ("qpl-1", "q qpl", f"q public {_LICENSE}|qpl 1 0"),
    ("spl-1", "sun", f"sun public {_LICENSE}"),
    ("sissl", "sun sissl", f"sun industry standards source {_LICENSE}|sissl"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}"),
    ("lpl", "lucent", f"lucent public {_LICENSE}"),
    ("erlpl", "erlang", f"erlang public {_LICENSE}"),
    ("efl", "eiffel", f"eiffel forum {_LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software (?:notice and |and document )?|document )?{_LICENSE}",
    ),
    ("icu", "icu", f"icu {_LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}|unicode dfs 201[56]"),
    ("wxwindows", "wxwindows", f"wxwindows (?:library )?{_LICENSE}"),
    ("mulanpsl", "mulan mulanpsl", f"mulan permissive software {_LICENSE}|mulan ?psl"),
    ("blueoak-1", "oak blueoak", f"blue oak model {_LICENSE}|blueoak 1 0"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("lppl", "latex lppl", f"latex project public {_LICENSE}|lppl"),
    ("sspl-1", "server sspl", f"server side public {_LICENSE}|sspl"),
    ("busl-1.1", "business busl", f"business source {_LICENSE}|busl 1 1"),
    ("elastic-2", "elastic", f"elastic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("fsl", "functional", f"functional source {_LICENSE}"),
    ("rsal", "redis", f"redis source available {_LICENSE}"),
    ("polyform-noncommercial", "polyform", "polyform non ?commercial"),
    ("polyform-shield", "polyform", "polyform shield"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("prosperity", "prosperity", f"prosperity public {_LICENSE}"),
    ("commons-clause", "commons", "commons clause"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("llvm-exception", "llvm", "llvm exceptions?"),
]

# License names for documents, fonts, data and models.
_CONTENT: list[Signature] = [
    ("cc0-1", "cc0 commons", "cc0(?: 1 0)?|creative commons (?:zero|cc0)"),
    ("cc-pdm-1", "domain", "(?:creative commons )?public domain mark"),
    ("cc", "commons", f"creative commons (?:public )?(?:{_LICENSED}|lizenz)"),
    (
        "gfdl-1.3",
        "documentation gfdl",
        f"(?:(?:gnu )?free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}1 3",
    ),
    (
        "gfdl-1.2",
        "documentation gfdl",
        f"(?:(?:gnu )?free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl",
        "documentation gfdl fdl",
        f"(?:gnu )?free documentation {_LICENSE}|gfdl|gnu fdl",
    ),
    (
        "ofl-1.1",
        "font ofl",
        f"(?:(?:sil )?open font {_LICENSE}|ofl) {_VERSION_PREFIX}1 1",
    ),
    ("ofl", "font ofl", f"(?:sil )?open font {_LICENSE}|sil ofl"),
    ("ubuntu-font-1", "ubuntu", f"ubuntu font {_LICENSE}"),
    ("lal", "art", f"free art {_LICENSE}|licence art libre"),
    ("opubl-1", "publication", f"open publication {_LICENSE}"),
    ("open-game", "game gaming", f"open gam(?:e|ing) {_LICENSE}"),
    ("odbl-1", "database odbl", f"open database {_LICENSE}|odbl"),
    ("odc-by-1", "commons odc", f"open data commons attribution {_LICENSE}|odc by"),
    (
        "pddl-1",
        "dedication pddl",
        f"public domain dedication and {_LICENSE}|odc pddl|pddl 1 0",
    ),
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
    ("ogl-canada", "canada", f"open government {_LICENSE} canada"),
    ("ogl-uk", "government", f"open government {_LICENSE}"),
    ("opl-uk", "parliament", f"open parliament {_LICENSE}"),
    ("nlod", "norwegian nlod", f"norwegian {_LICENSE} for open government data|nlod"),
    ("etalab", "ouverte etalab", "licence ouverte|etalab 2 0"),
    ("dl-de-by-2", "datenlizenz", "datenlizenz deutschland namensnennung"),
    ("dl-de-zero-2", "datenlizenz", "datenlizenz deutschland zero"),
    (
        "openrail",
        "openrail rail",
        "openrail|(?:creativeml|bigscience|bigcode) open rail",
    ),
    ("llama", "llama", f"llama (?:[0-9] ){{0,2}}community {_LICENSE}"),
]

# Short names that only identify a license after a prefix such as "licensed under".
_BARE_NAMES: list[Signature] = [
    ("mit", "mit", "mit"),
    ("isc", "isc", "isc"),
    ("bsd", "bsd", "bsd"),
    ("zlib", "zlib", "zlib"),
    ("x11", "x11", "x11"),
    ("mpl", "mpl", "mpl"),
    ("epl", "epl", "epl"),
    ("cddl", "cddl", "cddl"),
    ("artistic", "artistic", f"artistic {_LICENSE}"),
    ("apache-2", "apache", f"apache {_VERSION_PREFIX}2(?: 0)?"),
]

# The second license in a dual-license notice; another rule matches up to the conjunction.
_ALTERNATIVES: list[Signature] = [
    ("apache-2", "apache", f"(?<= mit )(?:or |and )?apache {_VERSION_PREFIX}2(?: 0)?"),
    ("mit", "mit", "(?<= apache 2 0 )(?:or |and )?mit"),
]

# Statements that reserve or waive rights without naming a license.
_RIGHTS: list[Signature] = [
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
    ("public-domain", "domaine", "(?:est|placée?) dans le domaine public"),
    ("public-domain", "dominio", "(?:es de|está en el) dominio público"),
    ("public-domain", "reserved", "no rights reserved"),
    (
        "us-government-work",
        "government",
        "work of the (?:united states|u s) (?:federal )?government",
    ),
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r(?:é|É|e)serv(?:é|É|e)s"),
    ("all-rights-reserved", "reservados", "todos los derechos reservados"),
    ("all-rights-reserved", "reservados", "todos os direitos reservados"),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("all-rights-reserved", "zastrzeżone", "wszelkie prawa zastrzeżone"),
    ("all-rights-reserved", "защищены", "(?:В|в)се права защищены"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "proprietary",
        "prohibited",
        f"unauthori[sz]ed (?:copying|reproduction){_GAP} prohibited",
    ),
    ("proprietary", "reproduced", "no part of this [^ ]+ may be reproduced"),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    ("eula", "agreement", f"end user {_LICENSE} agreement"),
    (
        "non-commercial",
        "commercial noncommercial",
        "for non ?commercial (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial",
        "not for commercial use|commercial use is (?:not allowed|prohibited)",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    (
        "no-ai-training",
        "train training",
        "may not be used (?:to train|for training) (?:ai|machine learning)",
    ),
    ("no-ai-training", "mining", "including (?:those|rights) for text and data mining"),
]


def _generate_gnu_signatures() -> Iterator[Signature]:
    """Yield versioned and unversioned signatures for full and abbreviated GNU license names."""
    gpl_pattern = f"general public {_LICENSE}"
    publisher_pattern = "(?: as published by the free software foundation)?(?: either)?"
    families = (
        ("agpl", "affero", f"affero (?:{gpl_pattern}|gpl)", ["3"]),
        (
            "lgpl",
            "lesser library",
            f"(?:lesser|library) (?:{gpl_pattern}|gpl)",
            ["3", "2.1", "2"],
        ),
        (
            "gpl",
            "general gnu",
            f"(?:{gpl_pattern}|gnu public {_LICENSE})",
            ["3", "2", "1"],
        ),
    )
    for short_name, keywords, full_name_pattern, versions in families:
        name_pattern = (
            f"(?:gnu )?(?:{full_name_pattern}(?: {short_name})?|{short_name})"
        )
        for version in versions:
            label = f"{short_name}-{version}"
            major = version[0]
            version_pattern = (
                version.replace(".", " ") if "." in version else f"{version}(?: 0)?"
            )
            yield label, f"{keywords} {short_name}", f"{name_pattern}{publisher_pattern} {_VERSION_PREFIX}{version_pattern}"
            yield label, f"{keywords} {short_name}", f"version {version_pattern} (?:or later )?of the {name_pattern}"
            yield label, f"{short_name}v{major} {short_name}{major}", f"(?:gnu )?{short_name}v?{version_pattern}"
        yield short_name, f"{keywords} {short_name}", name_pattern


def _generate_creative_commons_signatures() -> Iterator[Signature]:
    """Yield signatures for the six Creative Commons licenses by code, name and URL, per version."""
    condition_patterns = {
        "by": "(?:attribution|namensnennung|atribución|reconocimiento)",
        "nc": "(?:non ?commercial|nicht ?kommerziell|no ?comercial|pas d utilisation commerciale)",
        "sa": "(?:share ?alike|weitergabe unter gleichen bedingungen|compartir ?igual)",
        "nd": "(?:no ?deriv(?:s|atives|ative works)|keine bearbeitung(?:en)?|sin ?derivadas)",
    }
    for code in ("by nc nd", "by nc sa", "by nc", "by nd", "by sa", "by"):
        full_name_pattern = " ".join(
            condition_patterns[condition] for condition in code.split()
        )
        code_pattern = f"(?:cc|creative commons|creativecommons org licenses) {code}"
        name_pattern = f"(?:{code_pattern}|creative commons {full_name_pattern})"
        label = f"cc-{code.replace(' ', '-')}"
        keywords = "cc commons creativecommons"
        for version in ("4.0", "3.0", "2.5", "2.0", "1.0"):
            versioned_pattern = f"{name_pattern} (?:{_LICENSE} )?{_VERSION_PREFIX}{version.replace('.', ' ')}"
            yield f"{label}-{version.removesuffix('.0')}", keywords, versioned_pattern
        yield label, keywords, name_pattern


def _build_rules(
    confidence: float, signatures: list[Signature], lead: str = ""
) -> list[Rule]:
    return [
        Rule(label, keywords, f"{lead}(?:{pattern})", confidence)
        for label, keywords, pattern in signatures
    ]


_NAMES = [
    *_generate_gnu_signatures(),
    *_generate_creative_commons_signatures(),
    *_SOFTWARE,
    *_CONTENT,
]

RULES = (
    *_build_rules(0.0, _NEGATIONS),
    *_build_rules(1.0, _NAMES + _BARE_NAMES, lead=f"spdx {_LICENSE} identifier "),
    *_build_rules(0.95, _PASSAGES),
    *_build_rules(0.9, _NAMES + _BARE_NAMES, lead=_UNDER),
    *_build_rules(0.8, _LICENSE_URLS + _ALTERNATIVES),
    *_build_rules(0.7, _RIGHTS),
    *_build_rules(0.5, _NAMES),
)
