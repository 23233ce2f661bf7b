"""Licence notices in texts, recognised sentence by sentence.

A text is reduced to its words, sentence ends and line breaks. Its sentences are
mapped to identifiers: those of licence texts by their wording, and those that
put something under licences by the names they list. A licence is found where its
sentences follow one another in order. Longer rules are tried first and use up
their sentences, so that a part of one licence is not reported as another.
"""

from __future__ import annotations

import re
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# In all patterns a space stands for the gap between two words, a line break included, and \f for a sentence end.
_LICENCE = "(?: licen[sc]e)?"
_VERSION = r"(?: )?(?:v(?:ersion)?\f?(?: )?)?"
_LATER = " or(?: at your option)?(?: any)? later(?: version)?"
_VERBS = "(?:(?:dual |multi )?licen[sc]ed|released|distributed|published|available|provided)"
#: What comes before the names of licences, and between two of them.
_OPENING = rf"\b(?:{_VERBS} under|subject to|(?:spdx )?licen[sc]e(?: identifier)?\f?) (?:the terms(?: and conditions)? of )?(?:either(?: of)? |both )?(?:the |an? )?"
_NEXT = " (?:(?:and or|or|and) )?(?:(?:under|the terms of) )?(?:the |an? )?"
#: What may follow the names: the end of the line or sentence, or a pointer to more.
_END = r"(?= ?(?:[\n\f]|\Z)| (?:see|https?|copyright|c|cc|(?:the )?licen[sc]e|at your option)\b)"
#: Words that make a sentence a denial or a condition instead of a notice.
_DENIAL = r"\b(?:if|no|none|not|neither|never|nothing|whether|unless(?! otherwise))\b"

#: Names of licences as notices give them, by SPDX identifier (without a number where the notice names no version).
NAMES = {
    "MIT": f"(?:mit|expat){_LICENCE}",
    "ISC": f"isc{_LICENCE}",
    "Apache-2.0": f"apache(?: software)?{_LICENCE}{_VERSION}2(?: 0)?{_LICENCE}",
    "BSD-2-Clause": f"(?:(?:2|two) clause bsd|bsd (?:2|two) clause(?: simplified)?|simplified bsd){_LICENCE}",
    "BSD-3-Clause": f"(?:(?:3|three) clause bsd|bsd (?:3|three) clause(?: new or revised| new| revised)?|(?:new|revised|modified) bsd){_LICENCE}",
    "MPL-2.0": f"(?:mozilla public licen[sc]e|mpl)(?: mpl)?{_VERSION}2(?: 0)?{_LICENCE}",
    "BSL-1.0": f"(?:boost software licen[sc]e|boost|bsl){_VERSION}1(?: 0)?{_LICENCE}",
    "Unlicense": f"unlicen[sc]e{_LICENCE}",
    "GPL": f"(?:gnu )?(?:general public licen[sc]e(?: gpl)?|gpl){_LICENCE}",
    "LGPL": f"(?:gnu )?(?:(?:lesser|library) general public licen[sc]e(?: lgpl)?|lgpl){_LICENCE}",
    "AGPL": f"(?:gnu )?(?:affero general public licen[sc]e(?: agpl)?|agpl){_LICENCE}",
    "CC0-1.0": f"(?:creative commons )?(?:cc0|zero){_VERSION}1 0(?: universal)?{_LICENCE}",
}
#: Sentences of licence texts.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-condition": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "isc-grant": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "apache-2-title": "apache licen[sc]e version 2 0 january 2004",
    "mpl-2-title": "mozilla public licen[sc]e version 2 0",
    "boost-title": "boost software licen[sc]e version 1 0 august 17th 2003",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "apache-2-compliance": "you may not use this file except in compliance with the license",
    "apache-2-copy": "you may obtain a copy of the license at(?: https? www apache org licenses license 2 0)?",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-endorsement": "neither the name of [^\\f]+? nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
}
#: Licences by the sentences that must follow one another.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-2-notice", "apache-2-compliance", "apache-2-copy"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-2-title"]),
    ("MPL-2.0", ["mpl-2-title"]),
    ("BSL-1.0", ["boost-title"]),
    ("Unlicense", ["unlicense-grant"]),
]


def _add_gnu_licences() -> None:
    for short, kind, versions in (("gpl", "", ("2.0", "3.0")), ("lgpl", "(?:lesser|library) ", ("2.0", "2.1", "3.0")), ("agpl", "affero ", ("3.0",))):
        full = f"{kind}general public licen[sc]e"
        for version in versions:
            number = version.replace(".0", "(?: 0)?").replace(".", " ")
            for which, end in (("or-later", _LATER), ("only", "(?: only)?")):
                name = f"{short.upper()}-{version}-{which}"
                NAMES[name] = f"(?:(?:gnu )?(?:{full}|{short})(?: {short})?{_VERSION}{number}{end}|version {number}{end} of the gnu {full}){_LICENCE}"
                grant = f"{short}-{version.removesuffix('.0')}{'-only' * (which == 'only')}-grant"
                SENTENCES[grant] = (
                    "(?:this [a-z0-9]+ is free software )?you can redistribute it and or modify it under the terms of the gnu "
                    rf"{full} as published by the free software foundation\f? (?:either )?version {number} of the licen[sc]e{end}"
                )
                RULES.append((name, [grant]))


def _add_creative_commons() -> None:
    words = {"by": "(?:by|attribution)", "nc": "(?:nc|non(?: )?commercial)", "sa": "(?:sa|share(?: )?alike)", "nd": "(?:nd|no(?: )?deriv(?:ative|atives|s)(?: works)?)"}
    for kind in ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd"):
        for version in ("4.0", "3.0", "2.5", "2.0", "1.0"):
            terms = " ".join(words[w] for w in kind.split("-"))
            place = "(?: international| unported| generic| united states)?(?: public)?"
            NAMES[f"CC-{kind.upper()}-{version}"] = f"(?:cc|creative commons) {terms}{_VERSION}{version.replace('.', ' ')}{place}{_LICENCE}"


_add_gnu_licences()
_add_creative_commons()


def notice_id(name: str) -> str:
    """The identifier of the sentence that puts a text under the licence: ``mit-notice``, ``gpl-3-notice``, ``gpl-3-or-later-notice``."""
    return name.lower().replace(".0", "").removesuffix("-only") + "-notice"


RULES += [(name, [notice_id(name)]) for name in NAMES]


@cache
def _compiled(pattern: str) -> re.Pattern:
    return re.compile(pattern.replace(r"\f?", r"\f{0,1}").replace(" ?", r"[\x20]?").replace(" ", r"[\x20\n]{1,3}"))


def _is_notice(plain: str, start: int) -> bool:
    """Whether the words before an opening at ``start`` let it put something under a licence.

    It may begin a line or sentence, follow "is" or "are", or stand on a copyright line.
    """
    line_start = plain.rfind("\n", 0, start) + 1
    line = plain[line_start:start]
    before = line.rpartition("\f")[2].strip()
    if "\f" not in line and re.fullmatch("(?:(?:is|are|also|hereby|made) ?)*", before):
        # The sentence goes on from the line above, unless the verb opens one of its own.
        above = plain[plain.rfind("\n", 0, max(line_start - 1, 0)) + 1 : max(line_start - 1, 0)].rpartition("\f")[2].strip()
        if not before:
            return not re.search(r"\b(?:not|never|not be|no longer)\Z", above)
        before = f"{above} {before}"
    if re.search(_DENIAL, before):
        return False
    return not before or "copyright" in line or bool(re.search(r"\b(?:is|are)(?: also| hereby| made)*\Z", before))


def _notices(plain: str) -> list[tuple[int, str]]:
    """(place, identifier) for each licence that a notice names."""
    found = []
    for opening in _compiled(_OPENING).finditer(plain):
        at, names = opening.end(), []
        while True:
            fits = [(match.end(), name) for name, pattern in NAMES.items() if (match := _compiled(rf"(?:{pattern})\b").match(plain, at))]
            if not fits:
                break
            end, name = max(fits)
            names.append((at, notice_id(name)))
            gap = _compiled(_NEXT).match(plain, end)
            at = gap.end() if gap else end
        if names and _compiled(_END).match(plain, end) and _is_notice(plain, opening.start()):
            found += names
    return found


def licence_sentences(text: str) -> list[str]:
    """Identifiers of the known licence sentences in a text, in order.

    A sentence begins at the start of a line or after a sentence end, and ends
    at the end of a line or at a sentence end; in between it may be wrapped.
    Sentence ends are ``.``, ``!``, ``?``, ``:`` and ``;`` before white space,
    and lines without letters and digits.
    """
    plain = re.sub(r"(?<=[0-9])\+", " or later ", text.lower())  # GPLv2+
    plain = re.sub(r"""[.!?:;]["')\]]{0,3}(?=\s|\Z)|\n[^a-z0-9]*\n""", "\f ", plain)
    plain = re.sub(r"[^a-z0-9\n\f]+", " ", plain)
    known = _compiled(rf"(?:\A|[\n\f])[\x20\n]{{0,3}}(?:{'|'.join(f'({p})' for p in SENTENCES.values())})(?= ?(?:[\n\f]|\Z))")
    found = _notices(plain) + [(match.start(), list(SENTENCES)[match.lastindex - 1]) for match in known.finditer(plain)]
    return [name for _, name in sorted(found)]


@F.pandas_udf(T.ArrayType(T.StringType()))
def _sentences_of(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: [] if text is None else licence_sentences(text))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licences that each text names, sorted, and its known licence sentences in order.

    A notice may name several licences, with or without a version. Texts are
    scanned whole, however long they or their sentences are. Texts without any
    notice, null and empty ones have two empty arrays. Repeated rows are scanned each.
    """
    # Only a text with one of these words can hold a known sentence.
    hint = F.lower(text_col).rlike(rf"licen[sc]e|redistribut|permission|public\W+domain|{_VERBS}\W+under|subject\W+to")
    none = F.array().cast("array<string>")
    found = docs.select(F.col(id_col), _sentences_of(F.when(hint, F.col(text_col))).alias("sentences"))

    rest = F.array_join(F.transform("sentences", lambda s: F.concat(F.lit("<"), s, F.lit(">"))), "")
    rules = F.array(*(F.struct(F.lit(n).alias("name"), F.lit("".join(f"<{s}>" for s in ids_)).alias("part")) for n, ids_ in RULES))
    start = F.struct(rest.alias("rest"), none.alias("names"))
    names = F.aggregate(rules, start, lambda state, rule: F.struct(
        F.replace(state["rest"], rule["part"], F.lit("|")).alias("rest"),
        F.when(F.contains(state["rest"], rule["part"]), F.array_append(state["names"], rule["name"])).otherwise(state["names"]).alias("names"),
    ), lambda state: state["names"])
    licenses = F.when(F.size("sentences") > 0, F.array_sort(F.array_distinct(names))).otherwise(none)
    return found.select(id_col, licenses.alias("licenses"), "sentences")
