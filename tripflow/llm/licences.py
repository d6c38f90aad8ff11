"""Licences in documents, recognised by their sentences.

A text is cut into sentences, each known sentence becomes an identifier, and a licence is
found where its identifiers stand in their order. Everything is built from Spark's own
expressions and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.text import bound

#: Sentences of widely used public licences and notices, by identifier.
SENTENCES = {
    "mit-name": ["Released under the MIT License.", "Licensed under the MIT License.", "MIT License",
                 "This project is licensed under the MIT License.", "SPDX-License-Identifier: MIT"],
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                  "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                  "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                  "furnished to do so, subject to the following conditions:"],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or "
                   "substantial portions of the Software."],
    "apache-2-name": ["Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0"],
    "apache-2-grant": ["Licensed under the Apache License, Version 2.0 (the \"License\");",
                       "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                       "except in compliance with the License."],
    "apache-2-use": ["You may not use this file except in compliance with the License."],
    "gpl-3-name": ["This work is licensed under the GNU General Public License, version 3.",
                   "Licensed under the GNU General Public License, version 3.",
                   "SPDX-License-Identifier: GPL-3.0-only"],
    "gpl-3-grant": ["This program is free software: you can redistribute it and/or modify it under the terms of the "
                    "GNU General Public License as published by the Free Software Foundation, either version 3 of "
                    "the License, or (at your option) any later version."],
    "gpl-2-grant": ["This program is free software; you can redistribute it and/or modify it under the terms of the "
                    "GNU General Public License as published by the Free Software Foundation; either version 2 of "
                    "the License, or (at your option) any later version."],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions "
                   "and the following disclaimer."],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                   "and the following disclaimer in the documentation and/or other materials provided with the "
                   "distribution."],
    "bsd-names": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                  "or promote products derived from this software without specific prior written permission."],
    "cc-by-nc-4-name": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0."],
    "cc-by-sa-4-name": ["Licensed under CC BY-SA 4.0.", "This work is licensed under CC BY-SA 4.0."],
    "cc-by-4-name": ["Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0."],
    "all-rights": ["All rights reserved."],
}

#: Licences, and the identifiers that show each, in this order and next to each other.
RULES = [
    ("MIT", ["mit-name"]), ("MIT", ["mit-grant", "mit-notice"]),
    ("Apache-2.0", ["apache-2-name"]), ("Apache-2.0", ["apache-2-grant"]),
    ("GPL-3.0", ["gpl-3-name"]), ("GPL-3.0-or-later", ["gpl-3-grant"]), ("GPL-2.0-or-later", ["gpl-2-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-name"]), ("CC-BY-SA-4.0", ["cc-by-sa-4-name"]), ("CC-BY-4.0", ["cc-by-4-name"]),
    ("All-rights-reserved", ["all-rights"]),
]

#: Licences whose identifiers begin like those of another, which then doesn't count.
LONGER = {"BSD-2-Clause": "BSD-3-Clause"}

#: Every sentence above has one of these, so that other texts need no cutting.
HINTS = r"(?i)licen[sc]e|licensed|permission|permitted|redistribut|free\s+software|rights\s+reserved"


def normalised(sentence: Column) -> Column:
    """Lower-case letters and digits, with one blank for all that stands between them."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def sentences(text: Column) -> Column:
    """Each line, then each sentence that runs over line ends, normalised.

    Lists come as [by line, by paragraph]: notices are often a line without a full stop
    before it, licence texts are wrapped.
    """
    # a full stop before a digit, as in 2.0, ends nothing; list marks such as "2." are left out
    cut = lambda t: F.split(F.regexp_replace(t, r"(?m)^[\s*#/;-]*(\(?[0-9a-z][.)]\s+)?", ""), r"(?<=[.!?:;])\s+")
    lines = F.flatten(F.transform(F.split(text, r"\R"), lambda x: cut(x)))
    paragraphs = F.flatten(F.transform(F.split(text, r"\R\s*\R"), lambda x: F.split(
        F.regexp_replace(x, r"\R[\s*#/;-]*", " "), r"(?<=[.!?:])\s+(?:\(?[0-9a-z][.)]\s+)?")))
    return F.array(*[F.transform(s, lambda x: normalised(x)) for s in (lines, paragraphs)])


def scan(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
         known: dict[str, list[str]] = SENTENCES, rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """(doc_id, sentence_ids, licences) for each document with a known licence sentence.

    `sentence_ids` has the known sentences in the text's order, `licences` the licences whose
    rules they meet, sorted; it is empty if a text has only parts of one. Null and empty texts
    have none. Repeated rows stay.
    """
    table = F.create_map(*[x for name, variants in known.items() for v in variants
                           for x in (normalised(F.lit(v)), F.lit(name))])
    name_them = lambda s: F.array_compact(F.transform(s, lambda x: F.try_element_at(table, x)))
    joined = lambda ids: F.concat(F.lit("|"), F.array_join(ids, "|"), F.lit("|"))
    met = lambda ids: F.array_compact(F.array(*[
        F.when(F.contains(joined(ids), F.lit("|" + "|".join(rule) + "|")), F.lit(name)) for name, rule in rules]))
    hinted = F.col(text).rlike(HINTS) if known is SENTENCES else F.lit(True)
    found = (documents.where(hinted)
             .select(F.col(doc_id).alias("doc_id"), F.transform(sentences(F.col(text)), name_them).alias("ids"))
             .where(F.size(F.flatten("ids")) > 0)
             .withColumn("names", F.array_distinct(F.flatten(F.transform("ids", met)))))
    shorter = reduce_longer(F.col("names"))
    more = bound(F.col("ids"), lambda i: F.when(F.size(i[1]) > F.size(i[0]), i[1]).otherwise(i[0]))
    return found.select("doc_id", more.alias("sentence_ids"), F.sort_array(shorter).alias("licences"))


def reduce_longer(names: Column) -> Column:
    """`names` without licences that are only the beginning of another that is there."""
    for short, full in LONGER.items():
        names = F.when(F.array_contains(names, full), F.array_remove(names, short)).otherwise(names)
    return names
