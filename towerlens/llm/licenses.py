"""Finding license notices in documents with ordered signature rules.

A rule is a pattern over words with a rank and a label. It only runs on documents that hold
the rule's own keyword, a word without which it can't match. Every
match is an interval of words. An interval that lies within one of the same or a better rank
is dropped, so ``gnu lesser general public license`` isn't also reported as something weaker
that its words contain. Base rules name a license by its plain name; all places where they
match count, and are never dropped.

Everything is one projection of DataFrame functions: no join, no shuffle.

Defined results: words are runs of ASCII letters and digits and of all characters beyond
ASCII; A-Z match in any case; null and empty texts have no words and no labels.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlens.llm.tables import read_corpus

# A word, with upper case still in the text, and what separates words.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Base rules: phrase -> label.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Ranks: the full wording of a notice, a grant that names a license, and a mere mention of one.
NOTICE, GRANT, MENTION = 1, 2, 3
SCORES = {NOTICE: 1.0, GRANT: 0.9, MENTION: 0.5}

# Names of licenses as patterns over words: (label, word that every match holds, pattern).
# "version" and "v" before a number are optional; "2 0" is how "2.0" reads as words.
NAMES = (
    ("0bsd", "0bsd", r"0bsd"),
    ("0bsd", "bsd", r"(?:zero clause bsd|bsd zero clause)"),
    ("aal", "assurance", r"attribution assurance"),
    ("afl", "academic", r"academic free"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public(?: licen[sc]e)?"),
    ("aladdin", "aladdin", r"aladdin free public"),
    ("anti-996", "996", r"anti 996"),
    ("apache-1.1", "apache", r"apache(?: software)?(?: licen[sc]e)?(?: version)? v?1 1"),
    ("apache-2.0", "apache", r"apache(?: software)?(?: licen[sc]e)?(?: version)? v?2(?: 0)?"),
    ("apsl-2.0", "apple", r"apple public source"),
    ("artistic-2.0", "artistic", r"(?:perl )?artistic(?: licen[sc]e)?(?: 2 0)?"),
    ("beerware", "beer", r"beer ware"),
    ("beerware", "beerware", r"beerware"),
    ("bittorrent-1.1", "bittorrent", r"bittorrent open source"),
    ("blueoak-1.0.0", "blue", r"blue oak model"),
    ("bsd", "bsd", r"(?:berkeley )?bsd(?: style)?"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|bsd 2 clause|2 clause bsd|two clause bsd)"),
    ("bsd-2-clause", "freebsd", r"freebsd"),
    ("bsd-3-clause", "bsd", r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd)"),
    ("bsd-3-clause-clear", "bsd", r"(?:clear bsd|bsd 3 clause clear)"),
    ("bsd-4-clause", "bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd)"),
    ("bsl-1.0", "boost", r"boost(?: software)?"),
    ("busl-1.1", "business", r"business source"),
    ("catosl-1.1", "trusted", r"computer associates trusted open source"),
    ("cc-by", "commons", r"creative commons attribution"),
    ("cc-by-4.0", "cc", r"cc by(?: [1-4] [05])?"),
    ("cc-by-nc", "commons", r"creative commons attribution non ?commercial"),
    ("cc-by-nc-4.0", "cc", r"cc by nc(?: [1-4] [05])?"),
    ("cc-by-nc-nd-4.0", "cc", r"cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "commons", r"creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc-sa-4.0", "cc", r"cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nd", "commons", r"creative commons attribution no ?deriv(?:ative)?s?"),
    ("cc-by-nd-4.0", "cc", r"cc by nd(?: [1-4] [05])?"),
    ("cc-by-sa", "commons", r"creative commons attribution share ?alike"),
    ("cc-by-sa-4.0", "cc", r"cc by sa(?: [1-4] [05])?"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?"),
    ("cddl-1.0", "distribution", r"common development and distribution"),
    ("cecill", "cecill", r"cecill(?: [abc])?"),
    ("cern-ohl", "cern", r"cern open hardware"),
    ("cpal-1.0", "attribution", r"common public attribution"),
    ("cpl-1.0", "common", r"common public"),
    ("curl", "curl", r"curl"),
    ("ecl-2.0", "educational", r"educational community"),
    ("efl-2.0", "eiffel", r"eiffel forum"),
    ("epl-2.0", "eclipse", r"eclipse public"),
    ("erlpl-1.1", "erlang", r"erlang public"),
    ("eupl-1.2", "european", r"european union public"),
    ("fsfap", "permissive", r"gnu all permissive"),
    ("fsl-1.1", "functional", r"functional source"),
    ("ftl", "freetype", r"freetype(?: project)?"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation"),
    ("gpl-2.0", "general", r"(?:gnu )?general public licen[sc]e(?: version)? v?2(?: 0)?"),
    ("gpl-3.0", "general", r"(?:gnu )?general public licen[sc]e(?: version)? v?3(?: 0)?"),
    ("hippocratic-2.1", "hippocratic", r"hippocratic"),
    ("hpnd", "historical", r"historical permission notice and disclaimer"),
    ("ijg", "jpeg", r"independent jpeg group"),
    ("imagemagick", "imagemagick", r"imagemagick"),
    ("intel", "intel", r"intel open source"),
    ("ipl-1.0", "ibm", r"ibm public"),
    ("isc", "isc", r"isc"),
    ("json", "json", r"json"),
    ("lal-1.3", "art", r"free art"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public"),
    ("lgpl-2.0", "library", r"(?:gnu )?library general public"),
    ("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public licen[sc]e(?: version)? v?2(?: 1)?"),
    ("lgpl-3.0", "lesser", r"(?:gnu )?lesser general public licen[sc]e(?: version)? v?3(?: 0)?"),
    ("libpng", "libpng", r"libpng"),
    ("llama", "llama", r"llama(?: [1-9])?(?: [1-9])? community"),
    ("lpl-1.02", "lucent", r"lucent public"),
    ("lppl", "latex", r"latex project public"),
    ("mit", "expat", r"expat"),
    ("mit", "mit", r"mit"),
    ("mit-0", "mit", r"(?:mit 0|mit no attribution)"),
    ("mpl-1.1", "mozilla", r"mozilla public(?: licen[sc]e)?(?: version)? v?1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public(?: licen[sc]e)?(?:(?: version)? v?2(?: 0)?)?"),
    ("ms-pl", "microsoft", r"microsoft public"),
    ("ms-rl", "microsoft", r"microsoft reciprocal"),
    ("mulanpsl-2.0", "mulan", r"mulan (?:permissive software|psl v?2)"),
    ("nasa-1.3", "nasa", r"nasa open source"),
    ("ngpl", "nethack", r"nethack general public"),
    ("npl-1.1", "netscape", r"netscape public"),
    ("nposl-3.0", "profit", r"non profit open software"),
    ("oclc-2.0", "oclc", r"oclc research public"),
    ("odbl-1.0", "database", r"open (?:data commons open )?database"),
    ("odc-by-1.0", "commons", r"open data commons attribution"),
    ("ofl-1.1", "font", r"(?:sil )?open font"),
    ("ogl-3.0", "government", r"open government"),
    ("oldap-2.8", "openldap", r"openldap public"),
    ("openrail", "openrail", r"openrail(?: m)?"),
    ("openrail", "rail", r"open rail(?: m)?"),
    ("osl-3.0", "open", r"open software"),
    ("parity-7.0", "parity", r"parity public"),
    ("pddl-1.0", "dedication", r"(?:open data commons )?public domain dedication and"),
    ("polyform-noncommercial", "polyform", r"polyform non ?commercial"),
    ("polyform-small-business", "polyform", r"polyform small business"),
    ("postgresql", "postgresql", r"postgresql"),
    ("prosperity-3.0", "prosperity", r"prosperity public"),
    ("psf-2.0", "python", r"python software foundation"),
    ("qpl-1.0", "q", r"q public"),
    ("rpl-1.5", "reciprocal", r"reciprocal public"),
    ("rpsl-1.0", "realnetworks", r"realnetworks public source"),
    ("shl-2.1", "solderpad", r"solderpad hardware"),
    ("simpl-2.0", "simple", r"simple public"),
    ("sissl", "sun", r"sun industry standards source"),
    ("sleepycat", "sleepycat", r"sleepycat"),
    ("spl-1.0", "sun", r"sun public"),
    ("sspl-1.0", "server", r"server side public"),
    ("tcl", "tcl", r"tcl(?: tk)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("upl-1.0", "universal", r"universal permissive"),
    ("vsl-1.0", "vovida", r"vovida software"),
    ("watcom-1.0", "watcom", r"(?:sybase )?open watcom public"),
    ("wtfpl", "public", r"do what the f\w* you want to public"),
    ("xfree86", "xfree86", r"xfree86"),
    ("ypl-1.1", "yahoo", r"yahoo public"),
    ("zend-2.0", "zend", r"zend"),
    ("zimbra-1.4", "zimbra", r"zimbra public"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("zpl-2.1", "zope", r"zope public"),
)

# Short names and SPDX identifiers, in the same form.
SHORT_NAMES = (
    ("afl-2.1", "afl", r"afl(?: v?2 1)"),
    ("afl-3.0", "afl", r"afl(?: v?3(?: 0)?)?"),
    ("agpl-1.0", "agpl", r"agpl(?: version)? v?1(?: 0)?"),
    ("agpl-3.0", "agpl", r"(?:gnu )?agpl(?:(?: version)? v?3(?: 0)?)?"),
    ("agpl-3.0", "agplv3", r"(?:gnu )?agplv3(?: 0)?"),
    ("apsl-1.0", "apsl", r"apsl 1 0"),
    ("apsl-2.0", "apsl", r"apsl(?: 2 0)?"),
    ("artistic-1.0", "artistic", r"artistic(?: licen[sc]e)? 1 0"),
    ("blueoak-1.0.0", "blueoak", r"blueoak 1 0 0"),
    ("bsl-1.0", "bsl", r"bsl 1 0"),
    ("busl-1.1", "busl", r"busl(?: 1 1)?"),
    ("cc-pddc", "pddc", r"cc pddc"),
    ("cddl", "cddl", r"cddl"),
    ("cddl-1.0", "cddl", r"cddl(?: version)? v?1(?: 0)?"),
    ("cddl-1.1", "cddl", r"cddl(?: version)? v?1 1"),
    ("cdla-permissive-2.0", "cdla", r"cdla permissive(?: 2 0)?"),
    ("cdla-sharing-1.0", "cdla", r"cdla sharing(?: 1 0)?"),
    ("cpal-1.0", "cpal", r"cpal(?: 1 0)?"),
    ("cpl-1.0", "cpl", r"cpl 1 0"),
    ("ecl-2.0", "ecl", r"ecl 2 0"),
    ("efl-2.0", "efl", r"efl 2 0"),
    ("elastic-2.0", "elastic", r"elastic(?: licen[sc]e)?(?: 2 0)"),
    ("epl", "epl", r"epl"),
    ("epl-1.0", "epl", r"epl(?: version)? v?1(?: 0)?"),
    ("epl-2.0", "epl", r"epl(?: version)? v?2(?: 0)?"),
    ("eupl-1.1", "eupl", r"eupl(?: version)? v?1 1"),
    ("eupl-1.2", "eupl", r"eupl(?:(?: version)? v?1 2)?"),
    ("gfdl", "gfdl", r"(?:gnu )?gfdl(?: v?1 [123])?"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("gpl-1.0", "gpl", r"(?:gnu )?gpl(?: version)? v?1(?: 0)?"),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl(?: version)? v?2(?: 0)?"),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl(?: version)? v?3(?: 0)?"),
    ("gpl-2.0", "gplv2", r"(?:gnu )?gplv2(?: 0)?"),
    ("gpl-3.0", "gplv3", r"(?:gnu )?gplv3(?: 0)?"),
    ("hpnd", "hpnd", r"hpnd"),
    ("ijg", "ijg", r"ijg"),
    ("ipl-1.0", "ipl", r"ipl 1 0"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("lgpl-2.0", "lgpl", r"(?:gnu )?lgpl(?: version)? v?2(?: 0)?"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl(?: version)? v?2 1"),
    ("lgpl-3.0", "lgpl", r"(?:gnu )?lgpl(?: version)? v?3(?: 0)?"),
    ("lgpl-2.0", "lgplv2", r"(?:gnu )?lgplv2"),
    ("lgpl-2.1", "lgplv2", r"(?:gnu )?lgplv2 1"),
    ("lgpl-3.0", "lgplv3", r"(?:gnu )?lgplv3(?: 0)?"),
    ("lppl-1.3c", "lppl", r"lppl(?: 1 3[ac]?)?"),
    ("mpl", "mpl", r"mpl"),
    ("mpl-1.0", "mpl", r"mpl(?: version)? v?1(?: 0)?"),
    ("mpl-1.1", "mpl", r"mpl(?: version)? v?1 1"),
    ("mpl-2.0", "mpl", r"mpl(?: version)? v?2(?: 0)?"),
    ("mpl-2.0", "mplv2", r"mplv2(?: 0)?"),
    ("ms-pl", "pl", r"ms pl"),
    ("ms-rl", "rl", r"ms rl"),
    ("mulanpsl-2.0", "mulanpsl", r"mulanpsl 2 0"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa(?: open source)?"),
    ("odbl-1.0", "odbl", r"odbl(?: v?1 0)?"),
    ("odc-by-1.0", "odc", r"odc by(?: 1 0)?"),
    ("ofl-1.1", "ofl", r"(?:sil )?ofl(?: 1 1)?"),
    ("openssl", "openssl", r"openssl"),
    ("osl-3.0", "osl", r"osl(?: v?3 0)?"),
    ("pddl-1.0", "pddl", r"pddl(?: 1 0)?"),
    ("php-3.01", "php", r"php"),
    ("psf-2.0", "psf", r"psf(?: 2 0)?"),
    ("qpl-1.0", "qpl", r"qpl(?: 1 0)?"),
    ("rpl-1.5", "rpl", r"rpl 1 5"),
    ("ruby", "ruby", r"ruby"),
    ("sspl-1.0", "sspl", r"sspl(?: v?1(?: 0)?)?"),
    ("unicode-3.0", "unicode", r"unicode"),
    ("upl-1.0", "upl", r"upl(?: 1 0)?"),
    ("vim", "vim", r"vim"),
    ("w3c", "w3c", r"w3c(?: software)?"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("x11", "x11", r"x11(?= licen[sc]e)"),
    ("zpl-2.1", "zpl", r"zpl(?: 2 1)?"),
)

# Ways to speak of a named license: (rank, pattern around the name). A number can end a mention,
# but "apache 2" alone may be anything.
PHRASINGS = (
    (GRANT, r"(?:(?:licen[sc]ed|released|distributed|available|published|provided) under(?: the)?(?: terms of)?(?: an?| the)?|spdx licen[sc]e identifier) {name}(?: licen[sc]e)?"),
    (MENTION, r"{name}(?: licen[sc]e|(?<=[0-9])(?<!apache 2))"),
)

# Wordings that identify a notice by themselves: (label, keyword, pattern).
NOTICES = (
    ("0bsd", "fee", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software"),
    ("agpl-3.0", "affero", r"under the terms of the gnu affero general public license as published by the free software foundation"),
    ("agpl-3.0", "affero", r"you should have received a copy of the gnu affero general public license"),
    ("apache-1.1", "apache", r"this product includes software developed by the apache software foundation"),
    ("apache-2.0", "compliance", r"you may not use this file except in compliance with the license"),
    ("apache-2.0", "irrevocable", r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable"),
    ("apache-2.0", "applicable", r"unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    ("artistic-1.0", "intent", r"the intent of this document is to state the conditions under which a package may be copied"),
    ("artistic-2.0", "establishes", r"this license establishes the terms under which a given free software package may be copied"),
    ("beerware", "beer", r"you can buy me a beer in return"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "redistributions", r"redistributions of source code must retain the above copyright notice"),
    ("bsd", "redistributions", r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-3-clause", "endorse", r"neither the names? of(?: [^ ]+){1,12} nor the names of (?:its|any|other) contributors may be used to endorse or promote products"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("bsl-1.0", "organization", r"permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("busl-1.1", "licensor", r"the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use"),
    ("cc0-1.0", "affirmer", r"affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
    ("cc0-1.0", "deed", r"the person who associated a work with this deed has dedicated the work to the public domain"),
    ("cc0-1.0", "waived", r"has waived all copyright and related or neighboring rights"),
    ("cddl-1.0", "contents", r"the contents of this file are subject to the terms of the common development and distribution license"),
    ("commons-clause", "sell", r"the license does not grant to you the right to sell the software"),
    ("elastic-2.0", "hosted", r"you may not provide the software to third parties as a hosted or managed service"),
    ("epl-1.0", "eclipse", r"under the terms of the eclipse public license v(?:ersion)? ?1 0"),
    ("epl-2.0", "eclipse", r"under the terms of the eclipse public license v(?:ersion)? ?2 0"),
    ("gfdl", "documentation", r"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("gpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl", "received", r"you should have received a copy of the gnu general public license"),
    ("gpl", "freedom", r"the licenses for most software(?: and other practical works)? are designed to take away your freedom to share and change"),
    ("gpl-2.0", "1991", r"gnu general public license version 2 june 1991"),
    ("gpl-2.0", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2"),
    ("gpl-3.0", "2007", r"gnu general public license version 3 29 june 2007"),
    ("gpl-3.0", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3"),
    ("hpnd", "documentation", r"permission to use copy modify(?: and)? distribute(?: and sell)? this software and its documentation for any purpose(?: and)?(?: with or)? without fee is hereby granted"),
    ("hpnd", "documentation", r"permission to use copy modify(?: and)? distribute(?: and sell)? this software and its documentation for any purpose is hereby granted without fee"),
    ("ijg", "jpeg", r"this software is based in part on the work of the independent jpeg group"),
    ("isc", "permission", r"permission to use copy modify and(?: or)? distribute this software for any purpose"),
    ("json", "evil", r"the software shall be used for good not evil"),
    ("lgpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("lgpl", "lesser", r"you should have received a copy of the gnu lesser general public license"),
    ("lgpl-2.0", "library", r"under the terms of the gnu library general public license as published by the free software foundation"),
    ("mit", "permission", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", "substantial", r"the above copyright notice and this permission notice(?: including the next paragraph)? shall be included in all copies or substantial portions of the software"),
    ("mpl-1.1", "mozilla", r"the contents of this file are subject to the mozilla public license version 1 1"),
    ("mpl-2.0", "mozilla", r"this source code form is subject to the terms of the mozilla public license"),
    ("mpl-2.0", "mpl", r"if a copy of the mpl was not distributed with this file"),
    ("ms-pl", "governs", r"this license governs use of the accompanying software if you use the software you accept this license"),
    ("ncsa", "deal", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal with the software"),
    ("odbl-1.0", "database", r"any rights in individual contents of the database are licensed under the database contents license"),
    ("ofl-1.1", "fonts", r"the fonts and derivatives however cannot be released under any other type of license"),
    ("openrail", "derivatives", r"you agree not to use the model or derivatives of the model"),
    ("openssl", "openssl", r"this product includes software developed by the openssl project"),
    ("php-3.01", "redistribution", r"redistribution and use in source and binary forms with or without modification is permitted"),
    ("postgresql", "documentation", r"this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("proprietary", "confidential", r"proprietary and confidential"),
    ("proprietary", "reproduced", r"no part of this (?:book|document|publication|software|work) may be reproduced"),
    ("proprietary", "unauthorized", r"unauthorized copying of this file via any medium is strictly prohibited"),
    ("psf-2.0", "python", r"this license agreement is between the python software foundation"),
    ("public-domain", "domain", r"(?:released|dedicated|placed)(?: in)?(?: into)?(?: to)? the public domain"),
    ("ruby", "verbatim", r"you may make and give away verbatim copies of the source form of the software without restriction"),
    ("sleepycat", "accompanied", r"redistributions in any form must be accompanied by information on how to obtain complete source code"),
    ("sspl-1.0", "functionality", r"if you make the functionality of the program or a modified version available to third parties as a service"),
    ("unicode-3.0", "unicode", r"any person obtaining a copy of the unicode data files"),
    ("unlicense", "unencumbered", r"free and unencumbered software released into the public domain"),
    ("unlicense", "compile", r"anyone is free to copy modify publish use compile sell or distribute this software"),
    ("vim", "vim", r"there are no restrictions on distributing unmodified copies of vim"),
    ("w3c", "licensee", r"by obtaining(?: using)? and or copying this work you the licensee agree"),
    ("wtfpl", "verbatim", r"everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed"),
    ("x11", "contained", r"except as contained in this notice the names? of(?: [^ ]+){1,12} shall not be used in advertising"),
    ("zlib", "altered", r"altered source versions must be plainly marked as such"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
)


def signature_rules() -> list[tuple[str, int, str, str]]:
    """All rules (label, rank, keyword, pattern over words); base rules are apart."""
    rules = [(label, NOTICE, keyword, pattern) for label, keyword, pattern in NOTICES]
    rules += [(label, rank, keyword, phrase.format(name=name)) for label, keyword, name in NAMES + SHORT_NAMES for rank, phrase in PHRASINGS]
    return rules


def _rule_table(rules: list[tuple[str, int, str, str]]) -> Column:
    # One literal for each field: building hundreds of them takes seconds.
    label, rank, keyword, pattern = (F.split(F.lit("\n".join(map(str, field))), "\n") for field in zip(*rules, strict=True))
    return F.arrays_zip(label.alias("label"), rank.cast("array<int>").alias("rank"), keyword.alias("keyword"), pattern.alias("pattern"))


def _matches(words_text: Column, pattern: Column) -> Column:
    """Intervals (first, last) of words that ``pattern`` matches in `` one two three ``.

    A zero-width lookahead before each match finds overlapping ones too. It marks the word
    before the match, and its group gives the match's length.
    """
    ahead = F.concat(F.lit("(?= ("), pattern, F.lit(") )"))
    marked = F.split(F.regexp_replace(words_text, ahead, F.lit("\x01")), " ")
    starts = F.filter(F.transform(marked, lambda word, at: F.when(F.endswith(word, F.lit("\x01")), at)), lambda at: at.isNotNull())
    lengths = F.transform(F.regexp_extract_all(words_text, ahead, F.lit(1)), lambda match: F.size(F.split(match, " ")))
    return F.zip_with(starts, lengths, lambda start, n: F.struct(start.alias("first"), (start + n - 1).alias("last")))


def _kept(found: Column) -> Column:
    """``found`` (first, neg_last, rank, label; sorted) without intervals inside better ones.

    In this order whatever contains an interval comes before it, so one pass that remembers
    the furthest end for each rank is enough.
    """
    none = F.lit(-1)
    start = F.struct(none.alias("e1"), none.alias("e2"), none.alias("e3"), F.filter(found, lambda d: F.lit(False)).alias("kept"))

    def step(seen: Column, d: Column) -> Column:
        last, rank = -d["neg_last"], d["rank"]
        cover = F.when(rank == NOTICE, seen["e1"]).when(rank == GRANT, F.greatest(seen["e1"], seen["e2"])).otherwise(F.greatest(seen["e1"], seen["e2"], seen["e3"]))
        ends = [F.greatest(seen[f"e{r}"], F.when(rank == r, last).otherwise(none)).alias(f"e{r}") for r in (NOTICE, GRANT, MENTION)]
        return F.struct(*ends, F.when(cover >= last, seen["kept"]).otherwise(F.concat(seen["kept"], F.array(d))).alias("kept"))

    return F.aggregate(found, start, step, lambda seen: seen["kept"])


def _labelled(label: str) -> Callable[[Column], Column]:
    return lambda match: F.struct(match["first"].alias("first"), match["last"].alias("last"), F.lit(label).alias("label"))


def scan_licenses(docs: DataFrame, text_col: str = "text", out_col: str = "licenses") -> DataFrame:
    """``docs`` with ``out_col``: a struct of ``base`` (first, last, label; all places of base
    phrases, by words from 0) and ``found`` (first, last, rank, label; after suppression).
    It is null where the text holds no rule's keyword."""
    signatures = signature_rules()
    keywords = F.split(F.lit(" ".join(sorted({keyword for _, _, keyword, _ in signatures}))), " ")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    spaced = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.translate(F.col(text_col), upper, lower), BETWEEN_WORDS, " ")), F.lit(" "))

    def base_places(words_text: Column, phrase: str, label: str) -> Column:
        places = F.transform(_matches(words_text, F.lit(phrase)), _labelled(label))
        return F.when(F.contains(words_text, F.lit(phrase)), places).otherwise(F.array().cast("array<struct<first:int,last:int,label:string>>"))

    def scan(document: Column) -> Column:
        words_text, held = document["words"], document["held"]
        base = F.flatten(F.array(*[base_places(words_text, phrase, label) for phrase, label in BASE_PHRASES.items()]))
        # Most rules with a keyword in the text match nowhere: one search settles that before places are sought.
        rules = F.filter(
            _rule_table(signatures),
            lambda rule: F.array_contains(held, rule["keyword"]) & F.rlike(words_text, F.concat(F.lit(" "), rule["pattern"], F.lit(" "))),
        )
        found = F.flatten(
            F.transform(
                rules,
                lambda rule: F.transform(
                    _matches(words_text, rule["pattern"]),
                    lambda m: F.struct(m["first"].alias("first"), (-m["last"]).alias("neg_last"), rule["rank"].alias("rank"), rule["label"].alias("label")),
                ),
            )
        )
        kept = F.transform(
            _kept(F.array_sort(found)), lambda d: F.struct(d["first"].alias("first"), (-d["neg_last"]).alias("last"), d["rank"].alias("rank"), d["label"].alias("label"))
        )
        return F.when(F.size(held) > 0, F.struct(base.alias("base"), kept.alias("found")))

    # One-element arrays compute the words and the keywords among them once and hand them on.
    held = F.transform(F.array(spaced), lambda words: F.struct(words.alias("words"), F.array_intersect(F.split(words, " "), keywords).alias("held")))
    return docs.withColumn(out_col, F.element_at(F.transform(held, scan), 1))


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, the places of base phrases, and all license labels."""
    scanned = scan_licenses(read_corpus(spark, tables_dir, "documents").select("doc_id", "text"))
    base, found = F.col("licenses.base"), F.col("licenses.found")
    no_labels = F.array().cast("array<string>")
    base_labels = F.coalesce(F.array_sort(F.array_distinct(base["label"])), no_labels)
    labels = F.coalesce(F.array_sort(F.array_union(base["label"], found["label"])), no_labels)
    by_rank = F.transform(found["rank"], lambda rank: F.when(rank == NOTICE, SCORES[NOTICE]).when(rank == GRANT, SCORES[GRANT]).otherwise(SCORES[MENTION]))
    return scanned.select(
        "doc_id",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("n_words"),
        F.coalesce(F.size(base), F.lit(0)).cast("bigint").alias("n_base"),
        F.array_min(base["first"]).cast("bigint").alias("first_word"),
        F.array_max(base["first"]).cast("bigint").alias("last_word"),
        F.array_join(base_labels, ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.coalesce(F.greatest(F.array_max(by_rank), F.when(F.size(base) > 0, SCORES[MENTION])), F.lit(0.0)).alias("score"),
    )
