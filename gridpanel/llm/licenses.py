"""Find license names, identifiers and texts by key phrases and their rare words.

Every license has several key phrases: names, short names, and mandatory
sentences from all over its text, so that a text without its title or
opening is found too. Their telling words are indexed. In a document, a
phrase is first looked up through its words, the rarest first (highest
inverse document frequency over all documents), and given up at the first
word that is missing. What is left is verified: all words of the phrase,
function words included, must stand side by side. A phrase that goes on as
one of another license counts for that one only ("CC BY" in "CC BY-NC").

SPDX lines are read as expressions, with any identifier. Labels name
families: versions are left out, so GPL-3.0-only is ``gpl``.

Everything runs as built-in column functions. Words are runs of ASCII
letters and digits and of characters beyond ASCII, without regard to case.
Null texts count as empty; an empty text has no words, places or labels,
and scores 0.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import product
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.llm.texts import read

# The names that count as places, and their labels.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Key phrases by label; each of them is enough.
KEYS = {
    "mit": """mit x11 | x11 license | expat license | licensed under mit
        licensed under the mit | released under the mit | distributed under the mit
        permission is hereby granted free of charge
        without restriction including without limitation the rights to use copy modify merge publish distribute
        this permission notice shall be included in all copies or substantial portions of the software""",
    "apache": """apache software license | apache 2 0 | apache version 2 0 | apache org licenses license
        perpetual worldwide non exclusive no charge royalty free irrevocable copyright license to reproduce
        must cause any modified files to carry prominent notices stating that you changed the files
        unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis""",
    "gpl": """gnu gpl | gplv2 | gplv3 | gpl v2 | gpl v3 | gpl 2 | gpl 3 | gpl version | gpl license | under the gpl
        copy and distribute verbatim copies of the program s source code as you receive it
        convey verbatim copies of the program s source code as you receive it""",
    "lgpl": """lesser general public license | library general public license | gnu lgpl | lgplv2 | lgplv3 | lgpl v2 | lgpl v3
        lgpl 2 | lgpl 3 | lgpl version | lgpl license | under the lgpl
        copy and distribute verbatim copies of the library s complete source code as you receive it""",
    "agpl": """affero general public license | gnu agpl | agplv3 | agpl v3 | agpl 3 | agpl version | agpl license | under the agpl
        prominently offer all users interacting with it remotely through a computer network""",
    "bsd": """bsd license | bsd style license | bsd 2 clause | bsd 3 clause | bsd 4 clause | 2 clause bsd | 3 clause bsd | 4 clause bsd
        simplified bsd | modified bsd | licensed under bsd
        redistribution and use in source and binary forms
        redistributions of source code must retain the above copyright notice
        redistributions in binary form must reproduce the above copyright notice""",
    "0bsd": """0bsd | zero clause bsd
        permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided""",
    "isc": """isc license
        permission to use copy modify and or distribute this software
        permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted""",
    "hpnd": "permission to use copy modify and distribute this software and its documentation",
    "unlicense": """the unlicense | unlicense org
        free and unencumbered software released into the public domain
        dedicate any and all copyright interest in the software to the public domain""",
    "mpl": """mozilla public license | mpl 1 1 | mpl 2 0 | mplv2 | mozilla org mpl
        modifications that you create or to which you contribute must be under the terms of this license""",
    "epl": """eclipse public license | epl 1 0 | epl 2 0 | eclipse org legal epl
        the eclipse foundation is the initial agreement steward""",
    "cc0": """cc0 | creative commons zero | creativecommons org publicdomain zero
        overtly fully permanently irrevocably and unconditionally waives abandons and surrenders""",
    "bsl": """boost software license
        permission is hereby granted free of charge to any person or organization obtaining a copy""",
    "zlib": """zlib license | zlib libpng license
        altered source versions must be plainly marked as such and must not be misrepresented as being the original software""",
    "unicode": """unicode license | permission is hereby granted free of charge to any person obtaining a copy of the unicode data files
        permission is hereby granted free of charge to any person obtaining a copy of data files""",
    "ncsa": "university of illinois ncsa open source license | ncsa license",
    "postgresql": "postgresql license",
    "python": "python software foundation license | psf license agreement",
    "artistic": "artistic license",
    "wtfpl": "wtfpl | do what the fuck you want to public license",
    "ofl": "sil open font license | open font license",
    "gfdl": "gnu free documentation license | free documentation license | gnu fdl",
    "cddl": "common development and distribution license | cddl 1 0 | cddl 1 1",
    "cpl": "common public license | ibm is the initial agreement steward",
    "eupl": "european union public licence | eupl 1 1 | eupl 1 2",
    "ms-pl": "microsoft public license",
    "ms-rl": "microsoft reciprocal license",
    "odbl": "open database license | odbl 1 0",
    "afl": "academic free license",
    "osl": "open software license",
    "ecl": "educational community license",
    "cecill": "cecill",
    "busl": "business source license",
    "sspl": "server side public license",
}
# Spellings of the parts of Creative Commons licenses.
PARTS = {
    "by": ["attribution"],
    "nc": ["noncommercial", "non commercial"],
    "sa": ["sharealike", "share alike"],
    "nd": ["noderivatives", "noderivs", "no derivatives", "no derivs"],
}
FUNCTION_WORDS = frozenset("a all an and any are as be by for free from in including into is it must not of on or s such that the this to use with you".split())
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SPDX = r"(?i)spdx-license-identifier:[ \t]*([(]*[a-z0-9.+:-]+[)]*(?:[ \t]+(?:and|or|with)[ \t]+[(]*[a-z0-9.+:-]+[)]*)*)"


def key_phrases() -> dict[str, str]:
    """Every key phrase with its label, in both spellings of "license"."""
    found = dict(NAMES)
    for label, phrases in KEYS.items():
        found |= {" ".join(p.split()): label for p in re.split(r"[|\n]", phrases)}
    for code in ("by", "by sa", "by nc", "by nd", "by nc sa", "by nc nd"):
        label = f"cc-{code.replace(' ', '-')}"
        found |= {f"cc {code}": label, f"creativecommons org licenses {code}": label}
        found |= {f"creative commons {' '.join(p)}": label for p in product(*(PARTS[c] for c in code.split()))}
    return found | {p.replace("license", "licence"): label for p, label in found.items()}


def telling_words(phrase: str) -> set[str]:
    """The phrase's indexed words."""
    return {w for w in phrase.split() if w not in FUNCTION_WORDS}


def pattern(phrase: str, every: dict[str, str]) -> str:
    """Finds the phrase's exact words, unless they go on as a phrase of another license."""
    longer = [p[len(phrase) + 1 :] for p, label in every.items() if p.startswith(f"{phrase} ") and label != every[phrase]]
    return f" {phrase} " + (f"(?!(?:{'|'.join(longer)}) )" if longer else "")


def places(hits: Column, name: str) -> Column:
    """Where ``name`` starts: the shifted positions of its words, intersected."""

    def shifted(word: str, offset: int) -> Column:
        return F.transform(F.filter(hits, lambda h: h["word"] == word), lambda h: h["at"] - offset)

    return reduce(F.array_intersect, (shifted(w, i) for i, w in enumerate(name.split())))


def declared(text: Column) -> Column:
    """Families of the identifiers in SPDX lines, without exceptions (``WITH``) and versions."""
    lines = F.when(F.contains(F.lower(text), F.lit("spdx-license-identifier")), F.regexp_extract_all(F.lower(text), F.lit(SPDX), F.lit(1)))
    ids = F.flatten(F.transform(lines, lambda e: F.split(F.regexp_replace(e, r"[()]|\s+with\s+\S+", ""), r"\s+(?:and|or)\s+")))
    families = F.transform(ids, lambda i: F.regexp_replace(i, r"-v?[0-9].*|[+.:-]+$", ""))
    return F.coalesce(F.filter(families, lambda f: ~f.isin("", "none", "noassertion")), F.array().cast("array<string>"))


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: word count, places of the license names, labels, and a score.

    ``score`` is 1 for a document with a label, otherwise the best phrase's
    share of words found in the document, weighted by rarity.
    """
    every = key_phrases()
    index = sorted({w for phrase in every for w in telling_words(phrase)})
    whole = F.coalesce(F.col(text), F.lit(""))
    held = docs.select(
        F.col(id_column), declared(whole).alias("__declared"),
        F.regexp_extract_all(F.lower(whole), F.lit(WORD), F.lit(0)).alias("__words"),
    ).withColumn("__held", F.array_intersect("__words", F.lit(index)))

    # The empty word stands for every document.
    counted = held.select(F.explode(F.concat("__held", F.array(F.lit("")))).alias("word"))
    counts = dict(counted.groupBy("word").count().collect())
    rarity = {w: log((1 + counts.get("", 0)) / (1 + counts.get(w, 0))) + 1e-6 for w in index}

    def entry(phrase: str, label: str) -> Column:
        words = sorted(telling_words(phrase), key=lambda w: (-rarity[w], w))
        total = sum(rarity[w] for w in words)
        return F.struct(
            F.lit(label).alias("label"), F.lit(pattern(phrase, every)).alias("pattern"),
            F.array(*(F.struct(F.lit(w).alias("word"), F.lit(rarity[w] / total).alias("share")) for w in words)).alias("words"),
        )

    phrases = F.array(*(entry(*p) for p in every.items()))
    holds = lambda w: F.array_contains("__held", w["word"])
    share = lambda p: F.aggregate(p["words"], F.lit(0.0), lambda sum_, w: sum_ + F.when(holds(w), w["share"]).otherwise(0.0))
    looked_up = held.withColumn("__likely", F.filter(phrases, lambda p: F.forall(p["words"], holds)))
    some = F.size("__likely") > 0
    name_words = sorted({w for name in NAMES for w in name.split()})
    hit = lambda w, i: F.when(w.isin(name_words), F.struct(w.alias("word"), i.alias("at")))
    read_again = looked_up.select(
        id_column, "__held", "__likely", "__declared",
        F.size("__words").cast("long").alias("n_words"),
        F.when(some, F.concat(F.lit(" "), F.array_join("__words", " "), F.lit(" "))).alias("__plain"),
        F.when(some, F.filter(F.transform("__words", hit), lambda h: h.isNotNull()))
        .otherwise(F.array().cast("array<struct<word:string,at:int>>")).alias("__hits"),
    )
    verified = F.filter("__likely", lambda p: F.regexp_like(F.col("__plain"), p["pattern"]))
    located = read_again.select(
        id_column, "n_words", "__held",
        F.array_sort(F.array_distinct(F.concat(F.transform(verified, lambda p: p["label"]), "__declared"))).alias("__labels"),
        *(places(F.col("__hits"), name).alias(f"__p{i}") for i, name in enumerate(NAMES)),
    )
    starts = [F.col(f"__p{i}") for i in range(len(NAMES))]
    names = F.concat(*starts)
    named = (F.when(F.size(s) > 0, F.lit(label)) for s, label in zip(starts, NAMES.values(), strict=True))
    return located.select(
        id_column, "n_words",
        F.size(names).cast("long").alias("n_base"),
        F.array_min(names).cast("long").alias("first_word"),
        F.array_max(names).cast("long").alias("last_word"),
        F.concat_ws(",", F.array_sort(F.array_compact(F.array(*named)))).alias("base_labels"),
        F.concat_ws(",", "__labels").alias("labels"),
        F.when(F.size("__labels") > 0, 1.0).when(F.size("__held") == 0, 0.0)
        .otherwise(F.least(F.lit(1.0), F.array_max(F.transform(phrases, share)))).alias("score"),
    )


def licenses_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """License names and texts in every document."""
    return find_licenses(read(spark, base_dir, "documents"))
