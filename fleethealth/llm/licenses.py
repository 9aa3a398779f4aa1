"""Recognition of licence notices by the order of their sentences.

Texts are cut into normalised sentences, those that stand in the list below are
replaced by their identifiers, and runs of identifiers are matched against each
licence's rule. A notice may be wrapped over lines or stand in a comment.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences of licence notices, as published.
SENTENCES = {
    "mit-name": "Released under the MIT License",
    "mit-name-2": "Licensed under the MIT License",
    "mit-title": "The MIT License (MIT)",
    "mit-title-2": "MIT License",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "apache-name": "Licensed under the Apache License, Version 2.0",
    "apache-grant": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-use": "you may not use this file except in compliance with the License",
    "gpl3-name": "This work is licensed under the GNU General Public License, version 3",
    "gpl3-name-2": "Licensed under the GNU General Public License, version 3",
    "gpl-free": "This program is free software",
    "gpl3-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl2-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "gpl2-version": "either version 2 of the License, or (at your option) any later version",
    "cc-by-nc-name": "Licensed under CC BY-NC 4.0",
    "cc-by-name": "Licensed under CC BY 4.0",
    "cc-by-sa-name": "Licensed under CC BY-SA 4.0",
    "cc-by-work": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa-work": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc-by-nc-work": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-as-is": 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED',
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "mpl-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v",
    "mpl-version": "2.0",
    "unlicense-domain": "This is free and unencumbered software released into the public domain",
    "spdx": "SPDX-License-Identifier",
    "spdx-mit": "MIT",
    "spdx-apache": "Apache-2.0",
}
#: Sentences that a notice has one after the other, with no other known sentence between them.
RULES = [
    ("MIT", ["mit-name"]), ("MIT", ["mit-name-2"]), ("MIT", ["mit-grant", "mit-notice"]), ("MIT", ["spdx", "spdx-mit"]),
    ("Apache-2.0", ["apache-name"]), ("Apache-2.0", ["apache-grant", "apache-use"]), ("Apache-2.0", ["spdx", "spdx-apache"]),
    ("GPL-3.0", ["gpl3-name"]), ("GPL-3.0", ["gpl3-name-2"]), ("GPL-3.0-or-later", ["gpl-free", "gpl3-terms"]),
    ("GPL-2.0-or-later", ["gpl-free", "gpl2-terms", "gpl2-version"]),
    ("CC-BY-4.0", ["cc-by-name"]), ("CC-BY-4.0", ["cc-by-work"]), ("CC-BY-SA-4.0", ["cc-by-sa-name"]), ("CC-BY-SA-4.0", ["cc-by-sa-work"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-name"]), ("CC-BY-NC-4.0", ["cc-by-nc-work"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-as-is"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names", "bsd-as-is"]),
    ("ISC", ["isc-grant"]), ("MPL-2.0", ["mpl-terms", "mpl-version"]), ("Unlicense", ["unlicense-domain"]),
]
#: Licences by the names that sentences like "This project is licensed under the ..." give them.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License v2.0", "MPL-2.0"],
    "Unlicense": ["Unlicense"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}
#: Licences of the Free Software Foundation, with their names and versions.
GNU = [("GPL", "GNU General Public License", ("2.0", "3.0")), ("LGPL", "GNU Library General Public License", ("2.0",)),
       ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")), ("AGPL", "GNU Affero General Public License", ("3.0",))]
UNDER = "This project is licensed under the "
END, LINE = "\x01", "\x02"
#: Forms of a sentence that names a licence, and of the BSD clause that names a holder, in normalised words.
UNDER_FORMS = (r"(?:(?:this|the) (?:project|software|work|program|library|package|module|code|source code|repository|file|tool) is )?"
               r"(?:licensed|released|distributed|available) under (?:the )?(?:terms of (?:the )?)?")
DETAILS = r"(?: see the (?:license |md |txt )+file for (?:more )?details)?"
HOLDER_FORMS = (r"neither the names? of (?s:.){1,200}?\bnor the names? of (?:its|their|any|the) contributors may be used to endorse or promote "
                r"products derived from this software without (?:specific )?prior written permission")


def words_of(sentence: str) -> list[str]:
    """Lower-case words and numbers of a listed sentence."""
    return re.findall(r"[a-z0-9]+", sentence.lower())


def add_rule(licence: str, *sentences: str) -> None:
    """List a rule, and those of its sentences that aren't listed yet."""
    listed, rule = {" ".join(words_of(s)): name for name, s in SENTENCES.items()}, []
    for sentence in sentences:
        name = listed.get(" ".join(words_of(sentence))) or "-".join(["line", licence.lower(), str(len(SENTENCES))])
        SENTENCES.setdefault(name, sentence)
        rule.append(name)
    if (licence, rule) not in RULES:
        RULES.append((licence, rule))


for short, name, versions in GNU:
    terms = f"you can redistribute it and/or modify it under the terms of the {name}"
    published = "as published by the Free Software Foundation"
    for version in versions:
        number, kind = version.removesuffix(".0"), f"{short}-{version}"
        NAMES.setdefault(kind, []).extend(f"{name}{v}" for v in (f", version {number}", f" v{number}", f" v{version}", f", version {version}") if v)
        later = f"either version {number} of the License, or (at your option) any later version"
        add_rule(f"{kind}-or-later", f"{terms} {published}, {later}")
        add_rule(f"{kind}-or-later", f"{terms} {published}", later)
        for only in (f"version {number} of the License", f"version {number}"):
            add_rule(f"{kind}-only", f"{terms} {published}, {only}")
            add_rule(f"{kind}-only", f"{terms} {published}", only)
        add_rule(f"{kind}-only", f"{terms} version {number} {published}")
        for form in (f"{kind}-only", f"{kind}-or-later"):
            add_rule(form, SENTENCES["spdx"], form)
for licence, names in NAMES.items():
    add_rule(licence, SENTENCES["spdx"], licence)
    for name in names:
        add_rule(licence, UNDER + name)


def normalised(text: Column) -> Column:
    """Lower-case words with single spaces, a mark at each sentence end and one at each other line end."""
    ended = F.regexp_replace(F.lower(text), r"[.!?;:]+(?:\s+|$)", END)
    return F.regexp_replace(F.regexp_replace(ended, r"[ \t]*[\r\n]\s*", LINE), rf"[^\p{{L}}\p{{N}}{END}{LINE}]+", " ")


def sentence_ids(text: Column) -> Column:
    """Names of the known sentences in a text, in order; each must be a whole sentence or whole lines."""
    gap, under = f"[ {LINE}]+", " ".join(words_of(UNDER)) + " "
    longest_first = sorted({" ".join(words_of(s)): None for s in SENTENCES.values()}, key=len, reverse=True)
    named = "|".join(s.removeprefix(under) for s in longest_first if s.startswith(under))
    plain = [s for s in longest_first if not s.startswith(under)]
    known = "|".join([*(s.replace(" ", gap) for s in plain), f"{UNDER_FORMS}(?:{named}){DETAILS}".replace(" ", gap), HOLDER_FORMS.replace(" ", gap)])
    found = F.regexp_extract_all(normalised(text), F.lit(rf"(?<=^|^ |[{END}{LINE}]|[{END}{LINE}] )({known})(?= ?(?:[{END}{LINE}]|$))"), F.lit(1))
    names = F.create_map(*[F.lit(x) for s, name in {" ".join(words_of(s)): name for name, s in SENTENCES.items()}.items() for x in (s, name)])

    def name_of(sentence: Column) -> Column:
        words = F.regexp_replace(sentence, gap, " ")
        usual = F.regexp_replace(F.regexp_replace(words, f"^{UNDER_FORMS}", under), f"{DETAILS}$", "")
        return F.when(words.startswith("neither the name"), F.lit("bsd-names")).otherwise(F.coalesce(names[words], names[usual]))
    return F.transform(found, name_of)


def license_notices(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``sentences`` (known ones, in order) and ``licenses`` (distinct, in rule order) of every row.

    A null or empty text and one without a notice have empty lists. A sentence
    that only contains a notice ("not licensed under ...") doesn't count.
    Repeated rows are each reported. Other columns aren't read.
    """
    sentences = F.coalesce(sentence_ids(F.col(text)), F.array().cast("array<string>"))
    found = docs.select(F.col(key).alias("doc_id"), sentences.alias("sentences"))
    order = F.concat(F.lit(","), F.array_join("sentences", ","), F.lit(","))
    matched = [F.when(F.contains(order, F.lit(f",{','.join(rule)},")), F.lit(name)) for name, rule in RULES]
    return found.withColumn("licenses", F.array_distinct(F.array_compact(F.array(*matched))))
