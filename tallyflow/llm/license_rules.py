"""Detection rules for licenses and other terms of use.

Patterns are matched against normalized text (lowercased words joined by single spaces), so ``Apache-2.0``
becomes ``apache 2 0`` and line breaks and comment markers are ignored. Patterns match whole words only. A rule
runs only on texts that contain all its keywords, so each keyword must appear as a word in every match.
"""

from __future__ import annotations

from enum import IntEnum
from typing import NamedTuple


class Priority(IntEnum):
    """Detection types ranked by strength of evidence. When detections overlap, the higher one takes precedence."""

    HINT = 1
    NAME = 2
    VARIANT = 3
    REFERENCE = 4
    WORDING = 5
    DENIAL = 6


# Probability that the detected terms apply to the text. A denial only suppresses other detections.
CONFIDENCE = {
    Priority.HINT: 0.3,
    Priority.NAME: 0.6,
    Priority.VARIANT: 0.8,
    Priority.REFERENCE: 0.9,
    Priority.WORDING: 0.95,
    Priority.DENIAL: 0.0,
}


class Rule(NamedTuple):
    """A regular expression for one label, with the space-separated keywords used to prefilter texts."""

    priority: Priority
    label: str
    keywords: str
    pattern: str


_LICENSE = "licen[cs]e"
_VERSION = "(version |ver |v |v)?"
_SPDX = "spdx license identifier"
_COMMONS = "creative commons"
_NON_COMMERCIAL = "non ?commercial"
_SHARE_ALIKE = "share ?alike"
_NO_DERIVATIVES = "no ?deriv(s|atives|ative works)"


def _word_gap_pattern(max_words: int) -> str:
    return f"( [^ ]+){{0,{max_words}}}?"


_HINTS = (
    ("copyright", "copyright", "copyright( c| ©)? (19|20)[0-9]{2}"),
    ("copyright", "©", "© (19|20)[0-9]{2}"),
    (
        "copyright",
        "protected copyright",
        "protected (by|under)( international)? copyright( laws?)?",
    ),
    ("copyright", "copyrighted", "copyrighted (material|work|content)s?"),
    ("copyright", "urheberrechtlich", "urheberrechtlich geschützt"),
    ("copyright", "auteur", "protégée?s? par le droit d auteur"),
    ("copyright", "derechos autor", "protegid[oa]s? por( los)? derechos de autor"),
    ("copyleft", "copyleft", "copyleft"),
    ("dual-license", "dual", f"dual {_LICENSE}d?"),
    ("eula", "eula", "eula"),
    ("fair-use", "fair use", "fair use (notice|disclaimer|doctrine)"),
    ("freeware", "freeware", "freeware"),
    ("open-access", "open access", "open access (article|publication|journal)"),
    ("patent-notice", "pending", "patents? pending"),
    ("royalty-free", "royalty", "royalty free"),
    (
        "see-license-file",
        "see file",
        f"see( the)?( accompanying| included)? ({_LICENSE}|copying)( txt| md)? file",
    ),
    ("shareware", "shareware", "shareware"),
    (
        "terms-of-use",
        "subject terms",
        "subject to (our|the|these) terms (of use|of service|and conditions)",
    ),
    ("trademark", "registered", "registered trademarks? of"),
    (
        "used-with-permission",
        "permission",
        "(used|reprinted|reproduced) (with|by)( kind)? permission",
    ),
)

# Plain-name rules for the three best-known licenses, which reports count separately.
BASE_RULES = (
    Rule(Priority.NAME, "mit", "mit license", "mit license"),
    Rule(Priority.NAME, "apache", "apache license", "apache license"),
    Rule(Priority.NAME, "gpl", "general public license", "general public license"),
)

_NAMES = (
    ("afl", "academic free", f"academic free {_LICENSE}"),
    ("agpl", "affero", f"(gnu )?affero (general public {_LICENSE}|gpl)"),
    ("agpl", "agpl", "(gnu )?agpl"),
    ("apache", "apache", f"apache (licence|software {_LICENSE}|{_LICENSE}d)"),
    ("apache", "apache", "(licence|licencia|licenza) apache|apache lizenz"),
    ("apsl", "apple public", f"apple public source {_LICENSE}"),
    ("artistic", "artistic", f"(perl|clarified|the) artistic {_LICENSE}"),
    ("beerware", "beerware", f"beerware( {_LICENSE})?"),
    ("beerware", "beer ware", f"beer ware {_LICENSE}"),
    ("blueoak", "blue oak", f"blue oak model {_LICENSE}"),
    ("bsd", "bsd", f"bsd( style| like)? {_LICENSE}d?"),
    ("bsl-1.0", "boost software", f"boost software {_LICENSE}"),
    ("busl", "business source", f"business source {_LICENSE}"),
    ("cc", "creative commons", _COMMONS),
    ("cc-by", "creative attribution", f"{_COMMONS} attribution"),
    ("cc-by", "cc", f"cc by ({_LICENSE}|[1-4] [05])"),
    (
        "cddl",
        "development distribution",
        f"common development and distribution {_LICENSE}",
    ),
    ("cddl", "cddl", "cddl"),
    ("cdla", "community agreement", f"community data {_LICENSE} agreement"),
    ("cecill", "cecill", "cecill"),
    ("cern-ohl", "cern", f"cern (ohl|open hardware {_LICENSE})"),
    ("commons-clause", "commons clause", "commons clause"),
    ("cpal", "common attribution", f"common public attribution {_LICENSE}"),
    ("cpl", "common public", f"common public {_LICENSE}"),
    ("cpol", "project open", f"code project open {_LICENSE}"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("ecl", "educational community", f"educational community {_LICENSE}"),
    ("edl", "eclipse distribution", f"eclipse distribution {_LICENSE}"),
    ("efl", "eiffel", f"eiffel forum {_LICENSE}"),
    ("elastic", "elastic", f"elastic {_LICENSE}"),
    ("epl", "eclipse public", f"eclipse public {_LICENSE}"),
    ("erlang", "erlang public", f"erlang public {_LICENSE}"),
    ("etalab", "licence ouverte", "licence ouverte"),
    ("eula", "user agreement", f"end user {_LICENSE} agreement"),
    ("eupl", "european public", f"european union public {_LICENSE}"),
    ("eupl", "eupl", "eupl"),
    ("fal", "art", f"free art {_LICENSE}|licence art libre"),
    ("fsl", "functional source", f"functional source {_LICENSE}"),
    ("ftl", "freetype", f"freetype( project)? {_LICENSE}"),
    ("gfdl", "free documentation", f"(gnu )?free documentation {_LICENSE}"),
    ("gfdl", "gfdl", "gfdl"),
    ("gpl", "gnu", f"gnu (gpl|public {_LICENSE}|general public licence)"),
    ("gpl", "gpl", f"gpl {_LICENSE}d?|under( the)? gpl"),
    ("gpl", "publique", "licence publique générale( gnu)?"),
    ("gpl", "licencia pública", "licencia pública general( de gnu)?"),
    ("gutenberg", "gutenberg", f"project gutenberg( tm)? {_LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("hpnd", "historical disclaimer", "historical permission notice and disclaimer"),
    ("ipl", "ibm public", f"ibm public {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}d?"),
    (
        "lgpl",
        "general public",
        f"(gnu )?(lesser|library)( gnu)? general public {_LICENSE}",
    ),
    ("lgpl", "lgpl", "(gnu )?lgpl"),
    ("lppl", "latex public", f"latex project public {_LICENSE}"),
    ("miros", "miros", f"miros {_LICENSE}"),
    ("mit", "mit", f"mit (licence|{_LICENSE}d|(style|x11|expat) {_LICENSE})"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("mit", "mit", "(sous licence|licencia|licenza) mit|unter der mit lizenz"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft (public|permissive) {_LICENSE}"),
    ("ms-rl", "microsoft reciprocal", f"microsoft reciprocal {_LICENSE}"),
    ("mulan", "mulan", f"mulan (psl|permissive software {_LICENSE})"),
    ("nasa", "nasa agreement", "nasa open source agreement"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("npl", "netscape public", f"netscape public {_LICENSE}"),
    ("odbl", "open database", f"open database {_LICENSE}"),
    ("odbl", "odbl", "odbl"),
    ("odc-by", "commons attribution", f"open data commons attribution {_LICENSE}"),
    ("ofl", "open font", f"(sil )?open font {_LICENSE}"),
    ("ogl", "open government", f"open government {_LICENSE}"),
    ("open-game", "open game", f"open game {_LICENSE}"),
    ("open-publication", "open publication", f"open publication {_LICENSE}"),
    ("openldap", "openldap", f"openldap public {_LICENSE}"),
    ("openrail", "openrail", "(creativeml )?openrail( m)?"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("osl", "open software", f"open software {_LICENSE}"),
    ("pddl", "dedication", f"public domain dedication (and )?{_LICENSE}"),
    ("php", "php", f"the php {_LICENSE}"),
    (
        "polyform",
        "polyform",
        "polyform (noncommercial|strict|shield|perimeter|small business|free trial)",
    ),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("proprietary", "rights reserved", "all rights( are)? reserved"),
    ("proprietary", "rechte vorbehalten", "alle rechte vorbehalten"),
    ("proprietary", "tous droits", "tous droits r[ée]serv[ée]s"),
    (
        "proprietary",
        "derechos reservados",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("proprietary", "diritti riservati", "tutti i diritti( sono)? riservati"),
    ("proprietary", "direitos reservados", "todos os direitos reservados"),
    ("proprietary", "rechten voorbehouden", "alle rechten voorbehouden"),
    ("proprietary", "wszelkie prawa", "wszelkie prawa zastrzeżone"),
    ("proprietary", "права защищены", "[Вв]се права защищены"),
    (
        "proprietary",
        "proprietary confidential",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("psf", "python foundation", f"python software foundation {_LICENSE}"),
    (
        "public-domain",
        "public domain",
        "(is|are|released|placed|dedicated) (in|into|to) the public domain",
    ),
    ("public-domain", "gemeinfrei", "gemeinfrei"),
    ("public-domain", "domaine public", "dans le domaine public"),
    ("public-domain", "dominio público", "(de|en el) dominio público"),
    ("qpl", "q public", f"q public {_LICENSE}"),
    ("rpl", "reciprocal public", f"reciprocal public {_LICENSE}"),
    ("ruby", "ruby", f"ruby( s)? {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat( public)? {_LICENSE}"),
    ("sspl", "server public", f"server side public {_LICENSE}"),
    ("unicode", "unicode", f"unicode( inc)? {_LICENSE}( agreement)?"),
    ("unlicense", "unlicense", "(the )?unlicense"),
    ("upl", "universal permissive", f"universal permissive {_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (software|document|software and document)( notice and)? {_LICENSE}",
    ),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("zlib", "zlib", f"zlib( libpng)? {_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
)

_PUBLISHED_BY = "( as published by the free software foundation)?( either)?"
_VARIANTS = (
    ("0bsd", "bsd zero", "bsd zero clause|zero clause bsd"),
    ("afl-3.0", "academic free", f"academic free {_LICENSE}( afl)? {_VERSION}3 0"),
    (
        "agpl-3.0",
        "affero",
        f"affero general public {_LICENSE}{_PUBLISHED_BY} {_VERSION}3( 0)?",
    ),
    ("agpl-3.0", "agpl", f"agpl {_VERSION}3( 0)?"),
    ("agpl-3.0", "agplv3", "agplv3"),
    ("apache-1.1", "apache", f"apache( software)? {_LICENSE} {_VERSION}1 1"),
    ("apache-2.0", "apache", f"apache( software)? {_LICENSE} {_VERSION}2( 0)?"),
    ("apache-2.0", "apache", f"apache {_VERSION}2( 0)? {_LICENSE}d?"),
    ("artistic-1.0", "artistic", f"artistic {_LICENSE} {_VERSION}1 0"),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE} {_VERSION}2 0"),
    ("bsd-2-clause", "bsd clause", "bsd (2|two) clause|(2|two) clause bsd"),
    ("bsd-2-clause", "simplified bsd", f"simplified bsd( {_LICENSE})?"),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    ("bsd-3-clause", "bsd clause", "bsd (3|three) clause|(3|three) clause bsd"),
    ("bsd-3-clause", "bsd", f"(new|modified|revised) bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (4|four) clause|(4|four) clause bsd|original bsd {_LICENSE}",
    ),
    ("cc-by", "creative attribution", f"{_COMMONS} attribution [1-4] [05]"),
    ("cc-by", "commons namensnennung", f"{_COMMONS} namensnennung [1-4] [05]"),
    ("cc-by-nc", "cc nc", "cc by nc"),
    ("cc-by-nc", "attribution", f"attribution {_NON_COMMERCIAL}"),
    ("cc-by-nc", "namensnennung", "namensnennung nicht ?kommerziell"),
    (
        "cc-by-nc",
        "attribution commerciale",
        "attribution pas d utilisation commerciale",
    ),
    ("cc-by-nc", "atribución", "atribución no ?comercial"),
    ("cc-by-nc-nd", "cc nc nd", "cc by nc nd"),
    ("cc-by-nc-nd", "attribution", f"attribution {_NON_COMMERCIAL} {_NO_DERIVATIVES}"),
    ("cc-by-nc-sa", "cc nc sa", "cc by nc sa"),
    ("cc-by-nc-sa", "attribution", f"attribution {_NON_COMMERCIAL} {_SHARE_ALIKE}"),
    ("cc-by-nd", "cc nd", "cc by nd"),
    ("cc-by-nd", "attribution", f"attribution {_NO_DERIVATIVES}"),
    ("cc-by-nd", "namensnennung", "namensnennung keine bearbeitung(en)?"),
    ("cc-by-sa", "cc sa", "cc by sa"),
    ("cc-by-sa", "attribution", f"attribution {_SHARE_ALIKE}"),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-sa",
        "attribution partage",
        "attribution partage dans les mêmes conditions",
    ),
    ("cc-by-sa", "atribución", "atribución compartir ?igual"),
    ("cc0", "cc0", f"({_COMMONS} )?cc0( 1 0)?"),
    ("cc0", "zero", f"({_COMMONS}|cc) zero"),
    ("cddl-1.0", "cddl", f"cddl {_VERSION}1 0"),
    ("cddl-1.1", "cddl", f"cddl {_VERSION}1 1"),
    ("cdla-permissive", "permissive", f"(cdla|data {_LICENSE} agreement) permissive"),
    ("cdla-sharing", "sharing", f"(cdla|data {_LICENSE} agreement) sharing"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("classpath-exception", "classpath exception", "classpath exception"),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE} {_VERSION}2( 0)?"),
    ("epl-1.0", "eclipse public", f"eclipse public {_LICENSE} {_VERSION}1 0"),
    ("epl-2.0", "eclipse public", f"eclipse public {_LICENSE} {_VERSION}2 0"),
    ("eupl-1.1", "eupl", f"eupl {_VERSION}1 1"),
    ("eupl-1.2", "eupl", f"eupl {_VERSION}1 2"),
    ("gcc-exception", "gcc exception", "gcc runtime library exception"),
    ("gfdl-1.2", "free documentation", f"free documentation {_LICENSE} {_VERSION}1 2"),
    ("gfdl-1.3", "free documentation", f"free documentation {_LICENSE} {_VERSION}1 3"),
    (
        "gpl-1.0",
        "general public",
        f"general public {_LICENSE}{_PUBLISHED_BY} version 1",
    ),
    (
        "gpl-2.0",
        "general public",
        f"general public {_LICENSE}{_PUBLISHED_BY} {_VERSION}2( 0)?",
    ),
    ("gpl-2.0", "gpl", f"gpl {_VERSION}2( 0)?"),
    ("gpl-2.0", "gplv2", "gplv2"),
    (
        "gpl-3.0",
        "general public",
        f"general public {_LICENSE}{_PUBLISHED_BY} {_VERSION}3( 0)?",
    ),
    ("gpl-3.0", "gpl", f"gpl {_VERSION}3( 0)?"),
    ("gpl-3.0", "gplv3", "gplv3"),
    (
        "lgpl-2.0",
        "library general",
        f"library general public {_LICENSE}{_PUBLISHED_BY} {_VERSION}2( 0)?",
    ),
    (
        "lgpl-2.1",
        "lesser general",
        f"lesser general public {_LICENSE}{_PUBLISHED_BY} {_VERSION}2( 1)?",
    ),
    ("lgpl-2.1", "lgpl", f"lgpl {_VERSION}2 1"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    (
        "lgpl-3.0",
        "lesser general",
        f"lesser general public {_LICENSE}{_PUBLISHED_BY} {_VERSION}3( 0)?",
    ),
    ("lgpl-3.0", "lgpl", f"lgpl {_VERSION}3( 0)?"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    ("llvm-exception", "llvm", "llvm exceptions?"),
    ("mit-0", "mit attribution", "mit no attribution"),
    ("mpl-1.1", "mozilla", f"mozilla public {_LICENSE} {_VERSION}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public {_LICENSE} {_VERSION}2 0"),
    ("mpl-2.0", "mpl", f"mpl {_VERSION}2 0"),
    ("ofl-1.1", "open font", f"open font {_LICENSE} {_VERSION}1 1"),
    ("ogl-uk-3.0", "open government", f"open government {_LICENSE} {_VERSION}3 0"),
    ("osl-3.0", "open software", f"open software {_LICENSE}( osl)? {_VERSION}3 0"),
    ("public-domain", "domain mark", "public domain mark"),
)

_REFERENCES = (
    ("0bsd", "spdx 0bsd", f"{_SPDX} 0bsd"),
    ("agpl-3.0", "spdx agpl", f"{_SPDX} agpl 3 0"),
    ("agpl-3.0", "gnu agpl", "gnu org licenses agpl( 3 0)?"),
    ("apache-2.0", "spdx apache", f"{_SPDX} apache 2 0"),
    ("apache-2.0", "apache licenses", "apache org licenses license 2 0"),
    ("bsd-2-clause", "bsd clause", f"({_SPDX}|opensource org licenses?) bsd 2 clause"),
    ("bsd-3-clause", "bsd clause", f"({_SPDX}|opensource org licenses?) bsd 3 clause"),
    ("bsl-1.0", "spdx bsl", f"{_SPDX} bsl 1 0"),
    ("bsl-1.0", "boost org", "boost org license 1 0"),
    ("busl", "spdx busl", f"{_SPDX} busl 1 1"),
    ("cc-by", "creativecommons", "creativecommons org licenses by [1-4] [05]"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc [1-4] [05]"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by (nc nd|nd nc)"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd [1-4] [05]"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc0", "creativecommons publicdomain", "creativecommons org publicdomain zero"),
    ("epl-1.0", "epl", f"{_SPDX} epl 1 0|eclipse org legal epl v10"),
    ("epl-2.0", "epl", f"{_SPDX} epl 2 0|eclipse org legal epl (2 0|v20)"),
    ("gfdl", "gnu fdl", "gnu org (licenses|copyleft) fdl"),
    ("gpl-2.0", "spdx gpl", f"{_SPDX} gpl 2 0"),
    ("gpl-2.0", "gnu gpl", "gnu org licenses( old licenses)? gpl 2 0"),
    ("gpl-3.0", "spdx gpl", f"{_SPDX} gpl 3 0"),
    ("gpl-3.0", "gnu gpl", "gnu org licenses gpl 3 0"),
    ("isc", "isc", f"({_SPDX}|opensource org licenses?) isc"),
    ("lgpl-2.1", "lgpl", f"({_SPDX}|gnu org licenses( old licenses)?) lgpl 2 1"),
    ("lgpl-3.0", "lgpl", f"({_SPDX}|gnu org licenses) lgpl 3 0"),
    ("mit", "spdx mit", f"{_SPDX} mit"),
    ("mit", "mit org", "opensource org licenses? mit|mit license org"),
    ("mit-0", "spdx mit", f"{_SPDX} mit 0"),
    ("mpl-2.0", "mpl", f"({_SPDX}|mozilla org) mpl 2 0"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("ofl", "sil ofl", "scripts sil org ofl"),
    ("ogl", "nationalarchives", "nationalarchives gov uk doc open government licence"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("unlicense", "unlicense", f"{_SPDX} unlicense|unlicense org"),
    ("zlib", "spdx zlib", f"{_SPDX} zlib"),
)

_WORDINGS = (
    (
        "agpl-3.0",
        "remote interaction",
        f"remote network interaction use with the gnu general public {_LICENSE}",
    ),
    (
        "apache-2.0",
        "reproduction distribution",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "apache-2.0",
        "apache asf",
        f"{_LICENSE}d to the apache software foundation asf under one or more",
    ),
    ("artistic", "perl itself", "under the same terms as perl( 5)? itself"),
    ("beerware", "beer return", "you can buy me a beer in return"),
    (
        "bsd",
        "redistribution binary",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "neither endorse",
        f"neither the names? of{_word_gap_pattern(20)} may be used to endorse or promote products",
    ),
    (
        "bsd-4-clause",
        "advertising mentioning",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsl-1.0",
        "hereby organization",
        "permission is hereby granted free of charge to any person or organization",
    ),
    (
        "cc-by",
        "unrestricted cited",
        f"permits unrestricted use distribution{_word_gap_pattern(16)} is properly cited",
    ),
    (
        "cc0",
        "waived neighboring",
        "(has|have) waived all copyright and related or neighboring rights",
    ),
    (
        "gfdl",
        "invariant sections",
        "with no invariant sections( with)? no front cover texts",
    ),
    (
        "gpl-2.0",
        "designed freedom",
        "the licenses for most software are designed to take away your freedom",
    ),
    (
        "gpl-3.0",
        "copyleft general",
        f"general public {_LICENSE} is a free copyleft {_LICENSE} for software",
    ),
    ("gutenberg", "ebook anywhere", "this ebook is for the use of anyone anywhere"),
    (
        "hpnd",
        "permission sell",
        "permission to use copy modify distribute and sell this software",
    ),
    (
        "isc",
        "distribute fee",
        "modify and( or)? distribute this software for any purpose with or without fee",
    ),
    ("json", "good evil", "the software shall be used for good not evil"),
    (
        "mit",
        "hereby obtaining",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mpl-2.0",
        "mpl distributed",
        "if a copy of the mpl was not distributed with this file",
    ),
    (
        "no-ai-training",
        "used",
        "(may|must|shall) not be used (to train|for training)( any)? (ai|machine learning)",
    ),
    (
        "no-ai-training",
        "mining reserved",
        f"text and data mining{_word_gap_pattern(8)} (are|is)( expressly)? reserved",
    ),
    (
        "non-commercial",
        "only",
        f"for( personal( and)?)? {_NON_COMMERCIAL} (use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial",
        "(may|must) not be used for( any)? commercial (purposes?|gain)",
    ),
    ("ofl", "font reserved", "with reserved font names?"),
    (
        "openssl",
        "openssl developed",
        "this product includes software developed by the openssl project",
    ),
    (
        "postgresql",
        "fee agreement",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "proprietary",
        "part reproduced",
        f"no part of this{_word_gap_pattern(3)} may be reproduced",
    ),
    (
        "proprietary",
        "strictly prohibited",
        f"unauthori[sz]ed (copying|reproduction){_word_gap_pattern(10)} is strictly prohibited",
    ),
    (
        "public-domain",
        "government copyright",
        f"(u s|united states) government{_word_gap_pattern(6)} not subject to copyright",
    ),
    ("research-only", "research only", "for( academic)? research (use|purposes) only"),
    (
        "sqlite-blessing",
        "legal blessing",
        "in place of a legal notice here is a blessing",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "zlib",
        "origin misrepresented",
        "the origin of this software must not be misrepresented",
    ),
)

_NEGATION_PREFIX = f"(not|never|no longer) ({_LICENSE}d|released|distributed|available|covered) (under|by)( the| an?)?"
_DENIALS = (
    ("denial", "mit", f"{_NEGATION_PREFIX} mit"),
    ("denial", "apache", f"{_NEGATION_PREFIX} apache"),
    ("denial", "bsd", f"{_NEGATION_PREFIX} bsd"),
    ("denial", "gpl", f"{_NEGATION_PREFIX}( gnu)? gpl"),
    (
        "denial",
        "general public",
        f"{_NEGATION_PREFIX}( gnu)?( lesser| affero)? general public",
    ),
    ("denial", "creative commons", f"{_NEGATION_PREFIX} {_COMMONS}( attribution)?"),
    ("denial", "general public", "(in)?compatible with the( gnu)? general public"),
    ("denial", "artistic", f"(take|takes|took|taken|taking) the artistic {_LICENSE}"),
)

_RULES_BY_PRIORITY = {
    Priority.DENIAL: _DENIALS,
    Priority.WORDING: _WORDINGS,
    Priority.REFERENCE: _REFERENCES,
    Priority.VARIANT: _VARIANTS,
    Priority.NAME: _NAMES,
    Priority.HINT: _HINTS,
}
RULES = (
    *BASE_RULES,
    *(
        Rule(priority, *rule)
        for priority, rules in _RULES_BY_PRIORITY.items()
        for rule in rules
    ),
)
