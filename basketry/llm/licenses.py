"""License statements in documents, by ordered signature rules.

Texts are reduced to lower-case words parted by single spaces. A document
goes on to the rules only if it holds one of their keywords, and a rule's
pattern runs only if its own keyword occurs. Rules are ordered by how much
they say: a full name with its version before a bare name. Where findings
lie inside one another, the wider one stands, and between equal places the
one of higher priority, so "GNU Lesser General Public License, version 2.1"
gives one label rather than three.

Everything is built-in Spark expressions on each row; nothing is shuffled.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table

#: Characters between words: all of ASCII but digits and letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that are counted wherever they stand, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


@dataclass(frozen=True)
class Rule:
    """A pattern over spaced words; `priority` 1 is the most telling. Without a label, the words found give it."""

    label: str
    keyword: str
    pattern: str
    priority: int


#: Licenses known by name: label, keyword, name, versions.
_NAMED = (
    ("apache", "apache", "apache (software )?license", ("1 0", "1 1", "2 0")),
    ("mpl", "mozilla", "mozilla public license", ("1 0", "1 1", "2 0")),
    ("epl", "eclipse", "eclipse public license", ("1 0", "2 0")),
    ("eupl", "european", "european union public licen[cs]e", ("1 0", "1 1", "1 2")),
    ("cddl", "distribution license", "common development and distribution license", ("1 0", "1 1")),
    ("gpl", "general public license", "gnu general public license", ("1", "2", "3")),
    ("lgpl", "general public license", "gnu (lesser|library) general public license", ("2", "2 1", "3")),
    ("agpl", "general public license", "gnu affero general public license", ("1", "3")),
    ("gfdl", "documentation license", "gnu free documentation license", ("1 1", "1 2", "1 3")),
    ("artistic", "artistic", "artistic license", ("1 0", "2 0")),
    ("osl", "open software", "open software license", ("1 0", "2 0", "2 1", "3 0")),
    ("afl", "academic free", "academic free license", ("1 1", "1 2", "2 0", "2 1", "3 0")),
    ("boost", "boost", "boost software license", ("1 0",)),
    ("zpl", "zope", "zope public license", ("1 1", "2 0", "2 1")),
    ("lppl", "latex", "latex project public license", ("1 0", "1 1", "1 2", "1 3", "1 3c")),
    ("python", "python", "python software foundation license", ("2",)),
    ("ofl", "open font", "sil open font license", ("1 0", "1 1")),
    ("odbl", "database license", "open (data commons open )?database license", ("1 0",)),
)
#: SPDX identifiers as they stand behind a license tag, old short forms included; the label is the identifier with dashes.
_IDENTIFIERS = """
0BSD AAL Abstyles Adobe-2006 Adobe-Glyph ADSL AFL-1.1 AFL-1.2 AFL-2.0 AFL-2.1 AFL-3.0 Afmparse AGPL-1.0 AGPL-1.0-only AGPL-1.0-or-later
AGPL-3.0 AGPL-3.0-only AGPL-3.0-or-later Aladdin AMDPLPA AML AMPAS ANTLR-PD Apache-1.0 Apache-1.1 Apache-2.0 APAFML APL-1.0 APSL-1.0 APSL-1.1
APSL-1.2 APSL-2.0 Artistic-1.0 Artistic-1.0-cl8 Artistic-1.0-Perl Artistic-2.0 Bahyph Barr Beerware BitTorrent-1.0 BitTorrent-1.1 blessing
BlueOak-1.0.0 Borceux BSD-1-Clause BSD-2-Clause BSD-2-Clause-FreeBSD BSD-2-Clause-NetBSD BSD-2-Clause-Patent BSD-2-Clause-Views BSD-3-Clause
BSD-3-Clause-Attribution BSD-3-Clause-Clear BSD-3-Clause-LBNL BSD-3-Clause-Modification BSD-3-Clause-No-Nuclear-License
BSD-3-Clause-No-Nuclear-Warranty BSD-3-Clause-Open-MPI BSD-4-Clause BSD-4-Clause-UC BSD-Protection BSD-Source-Code BSL-1.0 BUSL-1.1
bzip2-1.0.5 bzip2-1.0.6 CAL-1.0 Caldera CATOSL-1.1 CC-BY-1.0 CC-BY-2.0 CC-BY-2.5 CC-BY-3.0 CC-BY-4.0 CC-BY-NC-1.0 CC-BY-NC-2.0 CC-BY-NC-2.5
CC-BY-NC-3.0 CC-BY-NC-4.0 CC-BY-NC-ND-1.0 CC-BY-NC-ND-2.0 CC-BY-NC-ND-2.5 CC-BY-NC-ND-3.0 CC-BY-NC-ND-4.0 CC-BY-NC-SA-1.0 CC-BY-NC-SA-2.0
CC-BY-NC-SA-2.5 CC-BY-NC-SA-3.0 CC-BY-NC-SA-4.0 CC-BY-ND-1.0 CC-BY-ND-2.0 CC-BY-ND-2.5 CC-BY-ND-3.0 CC-BY-ND-4.0 CC-BY-SA-1.0 CC-BY-SA-2.0
CC-BY-SA-2.5 CC-BY-SA-3.0 CC-BY-SA-4.0 CC-PDDC CC0-1.0 CDDL-1.0 CDDL-1.1 CDLA-Permissive-1.0 CDLA-Permissive-2.0 CDLA-Sharing-1.0 CECILL-1.0
CECILL-1.1 CECILL-2.0 CECILL-2.1 CECILL-B CECILL-C CERN-OHL-1.1 CERN-OHL-1.2 CERN-OHL-P-2.0 CERN-OHL-S-2.0 CERN-OHL-W-2.0 ClArtistic
CNRI-Jython CNRI-Python Condor-1.1 copyleft-next-0.3.0 copyleft-next-0.3.1 CPAL-1.0 CPL-1.0 CPOL-1.02 Crossword CrystalStacker CUA-OPL-1.0 Cube
curl D-FSL-1.0 diffmark DOC Dotseqn DSDP dvipdfm ECL-1.0 ECL-2.0 eCos-2.0 EFL-1.0 EFL-2.0 eGenix Elastic-2.0 Entessa EPL-1.0 EPL-2.0 ErlPL-1.1
EUDatagrid EUPL-1.0 EUPL-1.1 EUPL-1.2 Eurosym Fair Frameworx-1.0 FreeImage FSFAP FSFUL FSFULLR FTL GFDL-1.1 GFDL-1.1-only GFDL-1.1-or-later
GFDL-1.2 GFDL-1.2-only GFDL-1.2-or-later GFDL-1.3 GFDL-1.3-only GFDL-1.3-or-later Giftware GL2PS Glide Glulxe gnuplot GPL-1.0 GPL-1.0-only
GPL-1.0-or-later GPL-2.0 GPL-2.0-only GPL-2.0-or-later GPL-2.0-with-autoconf-exception GPL-2.0-with-bison-exception
GPL-2.0-with-classpath-exception GPL-2.0-with-font-exception GPL-2.0-with-GCC-exception GPL-3.0 GPL-3.0-only GPL-3.0-or-later
GPL-3.0-with-autoconf-exception GPL-3.0-with-GCC-exception gSOAP-1.3b HaskellReport Hippocratic-2.1 HPND HPND-sell-variant IBM-pibs ICU IJG
ImageMagick iMatix Imlib2 Info-ZIP Intel Intel-ACPI Interbase-1.0 IPA IPL-1.0 ISC JasPer-2.0 JPNIC JSON LAL-1.2 LAL-1.3 Latex2e Leptonica
LGPL-2.0 LGPL-2.0-only LGPL-2.0-or-later LGPL-2.1 LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0 LGPL-3.0-only LGPL-3.0-or-later LGPLLR Libpng
libpng-2.0 libselinux-1.0 libtiff LiLiQ-P-1.1 LiLiQ-R-1.1 LiLiQ-Rplus-1.1 Linux-OpenIB LPL-1.0 LPL-1.02 LPPL-1.0 LPPL-1.1 LPPL-1.2 LPPL-1.3a
LPPL-1.3c MakeIndex MirOS MIT MIT-0 MIT-advertising MIT-CMU MIT-enna MIT-feh MIT-Modern-Variant MITNFA Motosoto mpich2 MPL-1.0 MPL-1.1 MPL-2.0
MPL-2.0-no-copyleft-exception MS-PL MS-RL MTLL MulanPSL-1.0 MulanPSL-2.0 Multics Mup NASA-1.3 Naumen NBPL-1.0 NCSA Net-SNMP NetCDF Newsletr NGPL
NLOD-1.0 NLPL Nokia NOSL Noweb NPL-1.0 NPL-1.1 NPOSL-3.0 NRL NTP OCCT-PL OCLC-2.0 ODbL-1.0 ODC-By-1.0 OFL-1.0 OFL-1.1 OGL-UK-1.0 OGL-UK-2.0
OGL-UK-3.0 OGTSL OLDAP-2.8 OML OpenSSL OPL-1.0 OSET-PL-2.1 OSL-1.0 OSL-1.1 OSL-2.0 OSL-2.1 OSL-3.0 Parity-6.0.0 Parity-7.0.0 PDDL-1.0 PHP-3.0
PHP-3.01 Plexus PolyForm-Noncommercial-1.0.0 PolyForm-Small-Business-1.0.0 PostgreSQL PSF-2.0 psfrag psutils Python-2.0 Qhull QPL-1.0 Rdisc
RHeCos-1.1 RPL-1.1 RPL-1.5 RPSL-1.0 RSA-MD RSCPL Ruby SAX-PD Saxpath SCEA Sendmail SGI-B-1.0 SGI-B-1.1 SGI-B-2.0 SHL-0.5 SHL-0.51 SimPL-2.0
SISSL SISSL-1.2 Sleepycat SMLNJ SMPPL SNIA Spencer-86 Spencer-94 Spencer-99 SPL-1.0 SSPL-1.0 SugarCRM-1.1.3 SWL TCL TCP-wrappers TMate TORQUE-1.1
TOSL UCL-1.0 Unicode-3.0 Unicode-DFS-2015 Unicode-DFS-2016 Unicode-TOU Unlicense UPL-1.0 Vim VOSTROM VSL-1.0 W3C W3C-19980720 W3C-20150513
Watcom-1.0 Wsuipa WTFPL X11 Xerox XFree86-1.1 xinetd Xnet xpp XSkat YPL-1.0 YPL-1.1 Zed Zend-2.0 Zimbra-1.3 Zimbra-1.4 Zlib
zlib-acknowledgement ZPL-1.1 ZPL-2.0 ZPL-2.1
"""
#: The words before an identifier.
_TAG = "spdx license identifier "
_TAGS = sorted({re.sub("[^a-z0-9]+", " ", i.lower()) for i in _IDENTIFIERS.split()}, key=lambda i: (-len(i), i))
#: Further licenses that texts call by their full name.
NAMES = {
    "apple public source license": "apsl", "adaptive public license": "apl", "attribution assurance license": "aal", "beerware license": "beerware",
    "bittorrent open source license": "bittorrent", "blue oak model license": "blueoak", "business source license": "busl",
    "cecill free software license agreement": "cecill", "cern open hardware licence": "cern-ohl", "common public attribution license": "cpal",
    "common public license": "cpl", "code project open license": "cpol", "community data license agreement": "cdla",
    "cryptographic autonomy license": "cal", "educational community license": "ecl", "eiffel forum license": "efl", "elastic license": "elastic",
    "erlang public license": "erlpl", "fair license": "fair", "free art license": "lal", "freetype project license": "ftl",
    "hippocratic license": "hippocratic", "historical permission notice and disclaimer license": "hpnd", "ibm public license": "ipl",
    "imagemagick license": "imagemagick", "info zip license": "info-zip", "ipa font license": "ipa", "json license": "json",
    "lucent public license": "lpl", "microsoft public license": "ms-pl", "microsoft reciprocal license": "ms-rl", "mulan permissive software license": "mulanpsl",
    "nasa open source agreement license": "nasa", "netscape public license": "npl", "nethack general public license": "ngpl",
    "nokia open source license": "nokia", "non profit open software license": "nposl", "open data commons attribution license": "odc-by",
    "open data commons public domain dedication and license": "pddl", "open government licence": "ogl", "openldap public license": "oldap",
    "openssl license": "openssl", "parity public license": "parity", "php license": "php", "polyform noncommercial license": "polyform-noncommercial",
    "postgresql license": "postgresql", "q public license": "qpl", "realnetworks public source license": "rpsl", "reciprocal public license": "rpl",
    "ruby license": "ruby", "server side public license": "sspl", "sgi free software license b": "sgi-b", "simple public license": "simpl",
    "sleepycat license": "sleepycat", "sun industry standards source license": "sissl", "sun public license": "spl", "sybase open watcom public license": "watcom",
    "unicode license": "unicode", "universal permissive license": "upl", "university of illinois ncsa open source license": "ncsa",
    "upstream compatibility license": "ucl", "vim license": "vim", "vovida software license": "vsl", "w3c software notice and license": "w3c",
    "x11 license": "x11", "yahoo public license": "ypl", "zend license": "zend", "zimbra public license": "zimbra",
}
#: Sentences of license texts that never name the license.
_WORDINGS = (
    ("mit", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", "mit", "(under|the) (terms of )?(the )?mit licen[cs]e"),
    ("isc", "permission to use copy", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("isc", "isc", "isc licen[cs]e"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "neither the name", "neither the name of .{1,120}? may be used to endorse or promote products"),
    ("bsd", "bsd", "(the |2 clause |3 clause |new |simplified |modified )?bsd (2 clause |3 clause )?licen[cs]e"),
    ("zlib", "as is without any express", "provided as is without any express or implied warranty in no event will the authors"),
    ("unlicense", "public domain", "free and unencumbered software released into the public domain"),
    ("public-domain", "public domain", "(in|into|to) the public domain"),
    ("wtfpl", "what the fuck", "do what the fuck you want to public license"),
    ("cc0", "cc0", "cc0( 1 0)?"),
    ("cc0", "public domain dedication", "creative commons (zero|public domain dedication)"),
    ("copyright", "copyright", "copyright( c)? (19|20)[0-9]{2}"),
    ("proprietary", "proprietary", "(proprietary and confidential|confidential and proprietary)"),
)
#: Clauses that stand in the text of one license only, with its label and a keyword. Each also
#: holds "software" or the keyword of another rule, so texts need not be searched for theirs.
CLAUSES = (
    ("agpl-3", "copyleft", "is a free copyleft license for software and other kinds of works specifically designed to ensure cooperation with the community"),
    ("apache-1.1", "may not be called apache", "products derived from this software may not be called apache"),
    ("apache-2.0", "granting the license", "licensor shall mean the copyright owner or entity authorized by the copyright owner that is granting the license"),
    ("artistic-1.0", "artistic control", "the copyright holder maintains some semblance of artistic control"),
    ("artistic-2.0", "free software package", "this license establishes the terms under which a given free software package may be copied"),
    ("blueoak", "otherwise infringe", "licenses you to do everything with this software that would otherwise infringe that contributor s copyright"),
    ("boost-1.0", "permission is hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("bsd-4-clause", "advertising materials", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("busl-1.1", "non production use", "redistribute and make non production use of the licensed work"),
    ("cc0-1.0", "most jurisdictions", "the laws of most jurisdictions throughout the world automatically confer exclusive copyright and related rights"),
    ("cddl-1.0", "covered software", "covered software means a the original software or b modifications"),
    ("curl", "permission to use copy", "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted"),
    ("elastic-2.0", "managed service", "you may not provide the software to third parties as a hosted or managed service"),
    ("epl", "accompanying program", "the accompanying program is provided under the terms of this eclipse public license"),
    ("eupl", "the licensor as defined below", "under the terms of this licence when the licensor as defined below has placed the following notice"),
    ("gfdl", "useful document", "the purpose of this license is to make a manual textbook or other functional and useful document free in the sense of freedom"),
    ("gpl-2", "freedom to share", "the licenses for most software are designed to take away your freedom to share and change it by contrast the gnu general public license"),
    ("gpl-3", "copyleft", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("hpnd", "permission to use copy", "permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted"),
    ("json", "not evil", "the software shall be used for good not evil"),
    ("lgpl-2.1", "first released version", "this is the first released version of the lesser gpl it also counts as the successor of the gnu library public license"),
    ("lgpl-3", "incorporates the terms", "incorporates the terms and conditions of version 3 of the gnu general public license"),
    ("mpl-2.0", "covered software", "covered software means source code form to which the initial contributor has attached the notice"),
    ("ncsa", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal with the software"),
    ("ofl-1.1", "derivative works", "the fonts including any derivative works can be bundled embedded redistributed and or sold with any software"),
    ("openssl", "openssl", "this product includes software developed by the openssl project for use in the openssl toolkit"),
    ("postgresql", "permission to use copy", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("python-2", "python available", "psf is making python available to licensee on an as is basis"),
    ("sspl-1", "as a service", "if you make the functionality of the program or a modified version available to third parties as a service you must make the service source code available via network download to everyone at no charge under the terms of this license"),
    ("unicode", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of (the unicode )?data files"),
    ("unlicense", "anyone is free", "anyone is free to copy modify publish use compile sell or distribute this software"),
    ("wtfpl", "changing it is allowed", "distribute verbatim or modified copies of this license document and changing it is allowed as long as the name is changed"),
    ("x11", "x consortium", "the name of the x consortium shall not be used in advertising or otherwise to promote the sale use or other dealings in this software"),
    ("zlib", "misrepresented", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
)


def _signatures() -> tuple[Rule, ...]:
    rules = [
        Rule(
            f"{label}-{v.replace(' ', '.')}",
            keyword,
            f"(version {v}( 0)? of the {name}|{name}( as published by the free software foundation( inc)?( either)?)?( the)?( v| version)? ?{v}( 0)?( only| or later)?)",
            1,
        )
        for label, keyword, name, versions in _NAMED
        for v in versions
    ]
    rules += [Rule(label, keyword, name, 3) for label, keyword, name, _ in _NAMED]
    # One pattern for all identifiers and one for all names: a rule for each would search every text hundreds of times.
    rules += [Rule("", "spdx", f"{_TAG}({'|'.join(_TAGS)})", 1), Rule("", "licen", "|".join(sorted(NAMES, key=len, reverse=True)), 2)]
    # Creative Commons: every allowed set of conditions, spelt out or in short, with and without its version.
    conditions = {"nc": "noncommercial|non commercial", "sa": "sharealike|share alike", "nd": "noderivatives|noderivs|no derivatives"}
    for extra, v in product(((), ("nc",), ("sa",), ("nd",), ("nc", "sa"), ("nc", "nd")), ("1 0", "2 0", "2 5", "3 0", "4 0", "")):
        label = "-".join(["cc-by", *extra, *([v.replace(" ", ".")] if v else [])])
        tail, rank = (f" {v}", 1) if v else ("", 2)
        rules.append(Rule(label, "cc by", " ".join(["cc by", *extra]) + tail, rank))
        long = "".join(f" ({conditions[x]})" for x in extra)
        rules.append(Rule(label, "attribution", f"creative commons attribution{long}( international| generic| unported)?( license)?{tail}", rank))
    rules += [Rule(label, keyword, clause, 1) for label, keyword, clause in CLAUSES]
    rules += [Rule(label, keyword, pattern, 2) for label, keyword, pattern in _WORDINGS]
    rules += [Rule(label, phrase, phrase, 4) for phrase, label in PHRASES.items()]
    return tuple(rules)


RULES = _signatures()
#: A text that holds none of these keywords needs no rules.
_KEYWORDS = sorted({r.keyword for r in RULES if (r.label, r.keyword, r.pattern) not in CLAUSES} | {"software"})


def _has_keyword(lowered: Column) -> Column:
    """Whether any keyword occurs, whatever stands between its words; a search for its longest word comes first."""
    by_word: dict[str, list[str]] = {}
    for keyword in _KEYWORDS:
        by_word.setdefault(max(keyword.split(), key=len), []).append(keyword)
    found = F.lit(False)
    for word, keywords in sorted(by_word.items()):
        whole = "|".join(k.replace(" ", _BETWEEN) for k in keywords)
        found = found | (F.contains(lowered, F.lit(word)) if word in keywords else F.contains(lowered, F.lit(word)) & lowered.rlike(whole))
    return found


def spaced_words(text: Column) -> Column:
    """The words of a lower-case text with one space before each and one at the end."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(text, _BETWEEN, " ")), F.lit(" "))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, pattern: Column) -> Column:
    """Start and end, in words, and the words of every match of a spaced pattern in `spaced_words` text."""
    pattern = F.concat(F.lit(" (?:"), pattern, F.lit(")(?= )"))
    found = F.arrays_zip(
        F.split(words, pattern, -1).alias("before"), F.regexp_extract_all(words, pattern, F.lit(0)).alias("whole")
    )

    def add(state: Column, m: Column) -> Column:
        start = state["at"] + _spaces(m["before"])
        end = start + _spaces(m["whole"])
        place = F.struct(start.alias("start"), end.alias("end"), F.trim(m["whole"]).alias("found"))
        moved = F.struct(end.alias("at"), F.concat(state["places"], F.array(place)).alias("places"))
        return F.when(m["whole"].isNull(), state).otherwise(moved)

    none = F.array().cast("array<struct<start:int,end:int,found:string>>")
    return F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("places")), add, lambda s: s["places"])


def _label(rule: Column, found: Column) -> Column:
    names = F.create_map(*(F.lit(x) for pair in NAMES.items() for x in pair))
    tag = F.replace(F.replace(found, F.lit(_TAG), F.lit("")), F.lit(" "), F.lit("-"))
    return F.when(rule["label"] != "", rule["label"]).otherwise(F.coalesce(F.try_element_at(names, found), tag))


def _findings(words: Column) -> Column:
    """All rules' findings that no other finding contains, in order of place."""
    rules = F.array(
        *(
            F.struct(F.lit(r.label).alias("label"), F.lit(r.keyword).alias("keyword"), F.lit(r.pattern).alias("pattern"), F.lit(k).alias("rank"), F.lit(r.priority).alias("priority"))
            for k, r in enumerate(sorted(RULES, key=lambda r: r.priority))
        )
    )
    called = F.filter(rules, lambda r: F.contains(words, r["keyword"]))
    each = F.flatten(
        F.transform(
            called,
            lambda r: F.transform(
                _places(words, r["pattern"]),
                # Widest first at each start, then the most telling rule.
                lambda p: F.struct(p["start"].alias("start"), (-p["end"]).alias("back"), r["rank"].alias("rank"), _label(r, p["found"]).alias("label"), r["priority"].alias("priority")),
            ),
        )
    )

    def keep(state: Column, f: Column) -> Column:
        wider = -f["back"] > state["end"]
        new = F.struct((-f["back"]).alias("end"), F.concat(state["kept"], F.array(f)).alias("kept"))
        return F.when(wider, new).otherwise(state)

    none = F.array().cast("array<struct<start:int,back:int,rank:int,label:string,priority:int>>")
    return F.aggregate(F.sort_array(each), F.struct(F.lit(0).alias("end"), none.alias("kept")), keep, lambda s: s["kept"])


def license_findings(docs: DataFrame) -> DataFrame:
    """License labels of every row: n_words, n_base, first_word, last_word, base_labels, labels, score.

    n_base counts the places of PHRASES; first_word and last_word are the
    smallest and largest word number where one starts, null without any.
    labels joins their labels with those of the signature rules. score is
    the trust in the best finding: 1 for a license with its version, less for
    names and phrases alone, 0 without any. A null text counts as empty;
    columns of `docs` other than text are kept unless a result has their name.
    """
    added = {"n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "words", "base", "findings"}
    text = F.coalesce(F.col("text"), F.lit(""))
    gated = F.transform(F.filter(F.array(F.lower(text)), _has_keyword), spaced_words)
    phrases = "|".join(PHRASES)
    base = F.flatten(F.transform(gated, lambda w: _places(w, F.lit(phrases))))
    named = F.array(*(F.struct(F.lit(p).alias("phrase"), F.lit(label).alias("label")) for p, label in PHRASES.items()))
    base_labels = F.flatten(
        F.transform(gated, lambda w: F.transform(F.filter(named, lambda n: F.contains(w, F.concat(F.lit(" "), n["phrase"], F.lit(" ")))), lambda n: n["label"]))
    )
    details = F.flatten(F.transform(gated, _findings))
    found = docs.select(
        *(f"`{c}`" for c in docs.columns if c not in added and c != "text"),
        F.regexp_count(text, F.lit(_WORD)).cast("long").alias("n_words"),
        F.when(F.size(gated) > 0, F.struct(base.alias("places"), base_labels.alias("labels"), details.alias("rules"))).alias("found"),
    )
    starts = F.transform("found.places", lambda p: p["start"])
    labels = F.array_union(F.coalesce("found.labels", F.array().cast("array<string>")), F.coalesce(F.transform("found.rules", lambda f: f["label"]), F.array().cast("array<string>")))
    best = F.array_min(F.transform("found.rules", lambda f: f["priority"]))
    return found.select(
        *(c for c in found.columns if c != "found"),
        F.coalesce(F.size(starts), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        F.coalesce(F.array_join(F.array_sort("found.labels"), ","), F.lit("")).alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.coalesce(1.25 - 0.25 * best, F.lit(0.0)).cast("double").alias("score"),
    )


def run_license_findings(spark: SparkSession, tables: str) -> DataFrame:
    return license_findings(read_table(spark, tables, "documents").select("doc_id", "text"))
