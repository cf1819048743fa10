"""Find licences in texts by their sentences.

A text is cut into sentences, which are brought to a plain form and looked up in a table of known
licence sentences. What is left is a short sequence of sentence identifiers, in the order of the
text. Ordered rules then match parts of this sequence: the first rule takes its sentences, the
next ones work on what remains. All of it happens within the row, as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The GNU licences: name and versions by the start of their identifiers.
GNU = {
    "gpl": (["gnu general public license"], ["2", "3"]),
    "lgpl": (["gnu lesser general public license", "gnu library general public license"],
             ["2", "2 1", "3"]),
    "agpl": (["gnu affero general public license"], ["3"]),
}
CREATIVE_COMMONS = {"": "cc-by-4-ref", " noncommercial": "cc-by-nc-4-ref",
                    " sharealike": "cc-by-sa-4-ref", " noderivatives": "cc-by-nd-4-ref",
                    " noncommercial sharealike": "cc-by-nc-sa-4-ref",
                    " noncommercial noderivatives": "cc-by-nc-nd-4-ref"}


def gnu_sentences() -> dict[str, str]:
    """The notices of the GNU licences. Some put a semicolon before the version, which makes two
    sentences: the terms, and a version that holds for any of the licences."""
    known = {}
    for short, (names, versions) in GNU.items():
        for name in names:
            start = "you can redistribute it and or modify it under the terms of "
            by = " as published by the free software foundation"
            known[f"{start}the {name}{by}"] = f"{short}-terms"
            for version in versions:
                ref = f"{short}-{version.replace(' ', '.')}"
                known |= {
                    f"{start}the {name}{by} either version {version} of the license or at your "
                    "option any later version": f"{ref}-later",
                    f"{start}the {name}{by} version {version} of the license": f"{ref}-ref",
                    f"{start}the {name}{by} version {version}": f"{ref}-ref",
                    f"{start}the {name} version {version}{by}": f"{ref}-ref",
                    f"{start}version {version} of the {name}{by}": f"{ref}-ref",
                }
                number = f"version-{version.replace(' ', '.')}"
                known |= {
                    f"either version {version} of the license or at your option any later version":
                        f"{number}-later",
                    f"version {version} of the license": number,
                }
    return known


def gnu_rules() -> list[tuple[str, list[str]]]:
    rules = []
    for short, (_, versions) in GNU.items():
        for version in versions:
            number = version.replace(" ", ".")
            name = f"{short.upper()}-{number if '.' in number else number + '.0'}"
            rules += [(f"{name}-or-later", [f"{short}-{number}-later"]),
                      (f"{name}-or-later", [f"{short}-terms", f"version-{number}-later"]),
                      (f"{name}-or-later", [f"{short}-{number}-ref", "or-later"]),
                      (f"{name}-only", [f"{short}-terms", f"version-{number}"]),
                      (f"{name}-only", [f"{short}-{number}-ref"])]
    return rules


# Known sentences in plain form (lower case, words and numbers only) and their identifiers.
SENTENCES = {
    "released under the mit license": "mit-ref",
    "licensed under the mit license": "mit-ref",
    "this project is licensed under the mit license": "mit-ref",
    "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files the software to deal in the software without restriction "
    "including without limitation the rights to use copy modify merge publish distribute "
    "sublicense and or sell copies of the software and to permit persons to whom the software is "
    "furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the software": "mit-notice",
    "licensed under the apache license version 2 0": "apache-2-ref",
    "licensed under the apache license version 2 0 the license": "apache-2-ref",
    "released under the apache license version 2 0": "apache-2-ref",
    "you may not use this file except in compliance with the license": "apache-comply",
    "you may not use this file except in compliance with the license you may obtain a copy of the "
    "license at": "apache-comply",
    "this work is licensed under the gnu general public license version 3": "gpl-3-ref",
    "licensed under the gnu general public license version 3": "gpl-3-ref",
    "this work is licensed under the gnu general public license version 2": "gpl-2-ref",
    "licensed under the gnu general public license version 2": "gpl-2-ref",
    "licensed under the gnu lesser general public license version 3": "lgpl-3-ref",
    "licensed under the gnu affero general public license version 3": "agpl-3-ref",
    "licensed under the mozilla public license version 2 0": "mpl-2-ref",
    "or at your option any later version": "or-later",
    "redistributions of source code must retain the above copyright notice this list of "
    "conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of "
    "conditions and the following disclaimer in the documentation and or other materials provided "
    "with the distribution": "bsd-binary",
    "licensed under cc by nc 4 0": "cc-by-nc-4-ref",
    "licensed under cc by sa 4 0": "cc-by-sa-4-ref",
    "licensed under cc by nd 4 0": "cc-by-nd-4-ref",
    "licensed under cc by 4 0": "cc-by-4-ref",
    "licensed under cc0 1 0": "cc0-ref",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "reserved",
    "the asf licenses this file to you under the apache license version 2 0 the license":
        "apache-2-ref",
    "all advertising materials mentioning features or use of this software must display the "
    "following acknowledgement": "bsd-advertising",
    # The name of the holder is left out of the plain form.
    "neither the name of nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission": "bsd-endorse",
    "the name of the author may not be used to endorse or promote products derived from this "
    "software without specific prior written permission": "bsd-endorse",
    "permission to use copy modify and or distribute this software for any purpose with or without "
    "fee is hereby granted provided that the above copyright notice and this permission notice "
    "appear in all copies": "isc-grant",
    "permission to use copy modify and distribute this software for any purpose with or without "
    "fee is hereby granted provided that the above copyright notice and this permission notice "
    "appear in all copies": "isc-grant",
    "the origin of this software must not be misrepresented": "zlib-origin",
    "distributed under the boost software license version 1 0": "bsl-1-ref",
    # "v. 2.0" ends a sentence after the "v".
    "this source code form is subject to the terms of the mozilla public license v": "mpl-form",
    "if a copy of the mpl was not distributed with this file you can obtain one at http mozilla "
    "org mpl 2 0": "mpl-2-copy",
    "if a copy of the mpl was not distributed with this file you can obtain one at https mozilla "
    "org mpl 2 0": "mpl-2-copy",
    **{f"this work is licensed under {a} creative commons attribution{kind} 4 0 international "
       "license": ref for a in ("a", "the") for kind, ref in CREATIVE_COMMONS.items()},
    **gnu_sentences(),
}

# Licences in order: a rule's sentences follow each other, and it takes them from later rules.
RULES = [
    *gnu_rules(),
    ("Apache-2.0", ["apache-2-ref", "apache-comply"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("BSD-4-Clause", ["bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorse"]),
    ("BSD-3-Clause", ["bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-source", "bsd-binary"]),
    ("ISC", ["isc-grant"]),
    ("Zlib", ["zlib-origin"]),
    ("BSL-1.0", ["bsl-1-ref"]),
    ("MPL-2.0", ["mpl-form", "mpl-2-copy"]),
    ("MIT", ["mit-ref"]),
    ("Apache-2.0", ["apache-2-ref"]),
    ("MPL-2.0", ["mpl-2-ref"]),
    ("CC-BY-NC-SA-4.0", ["cc-by-nc-sa-4-ref"]),
    ("CC-BY-NC-ND-4.0", ["cc-by-nc-nd-4-ref"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-ref"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-ref"]),
    ("CC-BY-ND-4.0", ["cc-by-nd-4-ref"]),
    ("CC-BY-4.0", ["cc-by-4-ref"]),
    ("CC0-1.0", ["cc0-ref"]),
    ("Unlicense", ["unlicense"]),
    ("All rights reserved", ["reserved"]),
]

# A sentence ends at one of these before a blank or the text's end ("version 2.0" has none), and
# where a line without words follows: titles and copyright lines have no full stop.
BREAK = r"[.!?;:]+(?=\s|$)|\n[^\w\n]*(?=\n)"
# Left out of the plain form: the number of a list item, and who may not be named in endorsements.
VARIES = "^[0-9]+ |(?<=neither the name of ).+ (?=nor the names of its contributors )"


def sentence_ids(text: Column, sentences: dict[str, str]) -> Column:
    """Identifiers of the known sentences, in the order of the text.

    A sentence may be wrapped over lines. Where it isn't known as a whole, each of its lines is
    looked up, since a licence line often follows a line that has no full stop.
    """
    known = F.create_map(*[F.lit(x) for pair in sentences.items() for x in pair])

    def found(part: Column) -> Column:
        plain = F.trim(F.regexp_replace(F.lower(part), "[^a-z0-9]+", " "))
        plain = F.regexp_replace(plain, VARIES, "")
        return F.when(F.length(part) >= 4, F.try_element_at(known, plain))

    ids = F.transform(F.split(text, BREAK), lambda s: F.when(
        found(s).isNotNull(), F.array(found(s))).otherwise(F.transform(F.split(s, "\n"), found)))
    return F.filter(F.flatten(ids), F.isnotnull)


def licences(docs: DataFrame, sentences: dict[str, str] = SENTENCES,
             rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """(doc_id, sentences, licences, unmatched) for every document.

    ``sentences`` are the identifiers found, in order; ``licences`` the names of the rules that
    match, each once, in the order of the rules; ``unmatched`` the identifiers that no rule took.
    All three are empty for a NULL text or one without licence sentences.
    """
    rows = docs.select("doc_id", F.coalesce(sentence_ids(F.col("text"), sentences),
                                            F.array().cast("array<string>")).alias("sentences"))
    rest = F.concat(F.lit(" "), F.array_join(F.col("sentences"), "  "), F.lit(" "))
    rows = rows.withColumn("rest", rest)
    found = []
    for i, (name, ids) in enumerate(rules):
        part = " " + "  ".join(ids) + " "
        rows = rows.withColumns({f"rule_{i}": F.when(F.contains("rest", F.lit(part)), name),
                                 "rest": F.replace("rest", F.lit(part), F.lit(" | "))})
        found.append(f"rule_{i}")
    left = F.filter(F.split(F.col("rest"), "[ |]+"), lambda s: s != "")
    return rows.select("doc_id", "sentences", F.array_distinct(F.array_compact(F.array(*found)))
                       .alias("licences"), left.alias("unmatched"))
