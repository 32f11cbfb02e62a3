"""Licence scan: known sentences become identifiers, and rules match their order.

A text is cut into sentences, each is normalised and looked up as a known
licence sentence, and the sequence of identifiers is matched with ordered
rules.  Everything is a column expression over one row, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A text placed under a licence by name.  The first such phrase of a sentence counts,
# and any number of licences may follow it.
UNDER = (
    r"(?>.*?(?<!\bnot )\b(?:licensed|released|distributed|available|provided|published|covered|dedicated) (?:[a-z]+ly )?under )"
    r"(?:.* )?"
)
REDISTRIBUTE = r".*you can redistribute it and or modify it under the terms of (?:version [0-9.]+ of )?the gnu "

# Short names after "SPDX-License-Identifier:", normalised, with the identifier each stands for.
SHORT_NAMES = {
    r"mit": "MitName", r"apache 2\.0": "Apache2Name", r"gpl 3\.0": "Gpl3", r"gpl 2\.0": "Gpl2", r"lgpl 3\.0": "Lgpl3",
    r"lgpl 2\.1": "Lgpl21", r"agpl 3\.0": "Agpl3", r"bsd 3 clause": "Bsd3Name", r"bsd 2 clause": "Bsd2Name", r"isc": "IscName",
    r"mpl 2\.0": "Mpl2", r"epl [12]\.0": "Epl", r"unlicense": "UnlicenseName", r"bsl 1\.0": "BoostName", r"zlib": "ZlibName",
    r"cc0 1\.0": "Cc0", r"cc by[a-z ]* [0-9]\.0": "CreativeCommons",
}
ANY_NAME = f"(?:{'|'.join(SHORT_NAMES)})(?: only| or later)?(?: with [a-z0-9. ]+ exception)?"
SPDX = ".*spdx license identifier "


def _title(name: str, version: str) -> str:
    """Start of a full licence text; names and versions are those of its heading."""
    return rf"(?:.* )?gnu {name}general public license version {version}(?: [0-9]+)? [a-z]+ [0-9]{{4}}(?: .*)?"


# Known sentences after normalisation (lower case, "license" for "licence", runs of
# other characters than letters, digits and dots within numbers as one space), as
# patterns for the whole sentence, with their identifiers.  Sentences also end at ':'
# and ';', so a long sentence of a licence is listed by the part that tells most.
SENTENCES = {
    UNDER + r"mit(?:(?: x11| expat| open source| public)? license.*| (?:or|and|see) .*|)": "MitName",
    r".*permission is hereby granted free of charge to any person obtaining a copy of this software .*": "MitGrant",
    r".*the above copyright notice and this permission notice .*shall be included in all copies .*": "MitNotice",
    UNDER + r"apache(?: software)?(?: public)?(?: license)?(?: version| v| ver)? ?v?2(?:\.0)?(?![0-9.]).*": "Apache2Name",
    r"you may not use this file except in compliance with the license": "Apache2Use",
    r"you may obtain a copy of the license at( .*)?": "Apache2Copy",
    UNDER + r"(?:(?<!lesser )(?<!library )(?<!affero )general public license|gpl).*": "Gpl",
    REDISTRIBUTE + r"general public license.*": "GplGrant",
    UNDER + r"(?:(?:lesser|library) general public license|lgpl).*": "Lgpl",
    REDISTRIBUTE + r"(?:lesser|library) general public license.*": "LgplGrant",
    r".*this version of the gnu lesser general public license incorporates .*": "LgplGrant",
    UNDER + r"(?:affero general public license|agpl).*": "Agpl",
    REDISTRIBUTE + r"affero general public license.*": "AgplGrant",
    UNDER + r"(?:cc by|creative commons(?! zero| cc0| public domain)).*": "CreativeCommons",
    UNDER + r"(?:cc0|cc zero|creative commons zero).*": "Cc0",
    r".*to the extent possible under law .*waived all copyright and related or neighbou?ring rights.*": "Cc0",
    r".*elects to apply cc0 to the work.*": "Cc0",
    r".*redistribution and use in source and binary forms with or without modification are permitted .*": "BsdGrant",
    r".*redistributions of source code must retain the above copyright notice.*": "BsdSource",
    r".*redistributions in binary form must reproduce the above copyright notice.*": "BsdBinary",
    r".*may be used to endorse or promote products .*": "BsdEndorse",
    UNDER + r"(?:bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd).*": "Bsd3Name",
    UNDER + r"(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd|freebsd license).*": "Bsd2Name",
    UNDER + r"(?<!clause )(?<!new )(?<!modified )(?<!revised )(?<!simplified )bsd license.*": "BsdName",
    r".*permission to use copy modify and( or)? distribute this software for any purpose .*": "IscGrant",
    UNDER + r"isc(?: license.*|)": "IscName",
    r".*this source code form is subject to the terms of the mozilla public license v(ersion)? ?2\.0.*": "Mpl2",
    UNDER + r"(?:mozilla public license|mpl)(?: version| v)? ?v?2(?:\.0)?(?![0-9.]).*": "Mpl2",
    UNDER + r"(?:eclipse public license|epl).*": "Epl",
    r".*this is free and unencumbered software released into the public domain.*": "UnlicenseGrant",
    UNDER + r"unlicense.*": "UnlicenseName",
    r".*permission is hereby granted free of charge to any person or organization obtaining a copy of the software .*": "BoostGrant",
    UNDER + r"(?:boost (?:software )?license|bsl 1\.0).*": "BoostName",
    r".*permission is granted to anyone to use this software for any purpose including commercial applications .*": "ZlibGrant",
    UNDER + r"zlib(?:(?: libpng)? license.*|)": "ZlibName",
    r"(the software|this software) is provided .*as is.* warrant(y|ies).*": "NoWarranty",
    **{SPDX + f"(?:{ANY_NAME} (?:or|and) )*{name}(?![a-z0-9.]).*": i for name, i in SHORT_NAMES.items()},
    SPDX + f"(?!{ANY_NAME}(?![a-z0-9.])).*": "Spdx",
    r"(?:.* )?mit licensed(?: .*)?": "MitName",
    r"(?:.* )?apache(?: license)?(?: version)? 2(?:\.0)? licensed(?: .*)?": "Apache2Name",
    r"(?:.* )?apache license version 2\.0 january 2004(?: .*)?": "Apache2Text",
    _title("", "3"): "Gpl3Text",
    _title("", "2"): "Gpl2Text",
    _title("lesser ", "3"): "Lgpl3Text",
    _title("lesser ", r"2\.1"): "Lgpl21Text",
    _title("affero ", "3"): "Agpl3Text",
    r"all rights reserved": "AllRights",
    r"copyright (c )?[0-9]{4}.*": "Copyright",
}

# Rules in the order in which they are tried.  A rule matches neighbouring
# identifiers; what it matches is used up, so that a part of a longer licence is
# not reported again.  That includes a copyright line with "All rights reserved"
# right above the licence.
HEAD = "(Copyright )+AllRights "
# A full text also shows how to apply the licence, and names its relatives.
WITHIN_GNU = "( (Copyright|AllRights|NoWarranty|Gpl|GplGrant|Lgpl|LgplGrant|Agpl|AgplGrant))*"
WITHIN_APACHE = "( (Copyright|NoWarranty|Apache2Name|Apache2Use|Apache2Copy))*"
RULES = {
    "MIT": "MitGrant MitNotice( NoWarranty)?|MitName",
    "Apache-2.0": f"Apache2Text{WITHIN_APACHE}|Apache2Name( Apache2Use)?( Apache2Copy)?",
    "GPL-3.0": f"Gpl3Text{WITHIN_GNU}|Gpl3",
    "GPL-2.0": f"Gpl2Text{WITHIN_GNU}|Gpl2",
    "LGPL-3.0": f"Lgpl3Text{WITHIN_GNU}|Lgpl3",
    "LGPL-2.1": f"Lgpl21Text{WITHIN_GNU}|Lgpl21",
    "AGPL-3.0": f"Agpl3Text{WITHIN_GNU}|Agpl3",
    "GPL": "GplGrant|Gpl",
    "LGPL": "LgplGrant|Lgpl",
    "AGPL": "AgplGrant|Agpl",
    "BSD-3-Clause": "BsdGrant BsdSource BsdBinary BsdEndorse|Bsd3Name",
    "BSD-2-Clause": "BsdGrant BsdSource BsdBinary|Bsd2Name",
    "BSD": "BsdName",
    "ISC": "IscGrant( NoWarranty)?|IscName",
    "MPL-2.0": "Mpl2",
    "EPL": "Epl",
    "Unlicense": "UnlicenseGrant|UnlicenseName",
    "BSL-1.0": "BoostGrant|BoostName",
    "Zlib": "ZlibGrant|ZlibName",
    "CC0": "Cc0",
    "CC": "CreativeCommons",
    "SPDX": "Spdx",
}
RULES = {name: f"({HEAD})?({ids})" for name, ids in RULES.items()} | {"proprietary": "(Copyright )?AllRights"}

# A sentence ends at a blank line, at punctuation (but not in "v. 2.0" or after "Identifier"), and before
# a line that starts a notice.  Lines may begin with comment marks.
MARGIN = r"[\s*#/%>-]"
NOTICE_START = (
    r"licensed|released|copyright\s+(?:\(c\)|©|[0-9]{4})|all rights|spdx"
    r"|this\s+(?:work|file|program|software|project|source\s+code\s+form)\s+is\s"
)
SENTENCE_END = rf"\n{MARGIN}*\n|(?<!\b[vV]|Identifier|identifier)[.!?;:]+(?=\s|$)|\n(?={MARGIN}*+(?i:{NOTICE_START}))"
HINT = r"(?i)licen[sc]e|licensed|copyright|permission|redistribut|rights reserved|warranty|unencumbered|cc0|(?:ed|ble)[\s*#/]+(?:[a-z]+ly\s+)?under\s"


def find_licenses(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    sentences: Mapping[str, str] = SENTENCES,
    rules: Mapping[str, str] = RULES,
) -> DataFrame:
    """Recognise licences in every whole text.

    Returns one row per input row: ``doc_id``, ``sentence_ids`` (known licence
    sentences in text order, repeats included) and ``licenses`` (names of the
    rules that match, in rule order, each once).  Both are empty for texts that
    are null, empty or without a known sentence.  Null ids and repeated rows
    stay as they are, and other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    none = F.array().cast("array<string>")
    ids = F.when(text.rlike(HINT), sentence_ids(text, sentences)).otherwise(none)
    found = docs.select(F.col(id_col).alias("doc_id"), ids.alias("sentence_ids"))
    return found.select("doc_id", "sentence_ids", match_rules(F.array_join("sentence_ids", " "), rules).alias("licenses"))


def sentence_ids(text: Column, sentences: Mapping[str, str]) -> Column:
    """Identifiers of the known sentences of a text; only sentences with a licence word are normalised.

    A sentence that names several licences has an identifier for each, in the order of ``sentences``.
    """
    likely = F.filter(F.split(text, SENTENCE_END), lambda s: s.rlike(HINT + "|(?i)spdx|subject to|provided|endorse|obtain|compliance"))
    plain = F.transform(likely, lambda s: F.trim(F.regexp_replace(F.lower(s), r"(?!(?<=[0-9])\.(?=[0-9]))[^a-z0-9]+", " ")))
    plain = F.transform(plain, lambda s: F.replace(s, F.lit("licence"), F.lit("license")))
    known = F.transform(plain, lambda s: F.array(*(F.when(s.rlike(f"^(?:{p})$"), F.lit(i)) for p, i in sentences.items())))
    return F.array_compact(F.flatten(known))


def match_rules(sequence: Column, rules: Mapping[str, str]) -> Column:
    """Names of the rules that match a space-joined sequence of identifiers, each rule using up its match."""

    def apply(state: Column, rule: Column) -> Column:
        hit = F.regexp_like(state["left"], rule["pattern"])
        names = F.when(hit, F.array_append(state["names"], rule["name"])).otherwise(state["names"])
        left = F.when(hit, F.regexp_replace(state["left"], rule["pattern"], F.lit("|"))).otherwise(state["left"])
        return F.struct(left.alias("left"), names.alias("names"))

    table = F.array(
        *(F.struct(F.lit(name).alias("name"), F.lit(rf"\b(?:{pattern})\b").alias("pattern")) for name, pattern in rules.items())
    )
    start = F.struct(sequence.alias("left"), F.array().cast("array<string>").alias("names"))
    return F.when(sequence != "", F.aggregate(table, start, apply)["names"]).otherwise(F.array().cast("array<string>"))
