"""Licences named or quoted in documents, recognised by their sentences.

Every sentence of a text is normalised and looked up among known licence
sentences, which turns the text into a short sequence of identifiers.  A
licence rule is a sequence of identifiers in the order in which that licence
states them; other sentences may stand between.  Everything is a column
expression, so a scan reads each document once and moves nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _free_software(name: str, version: str) -> list[str]:
    """Forms of the sentence that puts a work under a GNU licence."""
    return [
        f"This {work} is free software{mark} you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
        for work in ("program", "library")
        for mark in (":", ";")
    ]


def _notices(name: str, *identifiers: str) -> list[str]:
    """Short notices that name a licence, and its SPDX identifiers."""
    return [
        f"Licensed under the {name}.",
        f"This work is licensed under the {name}.",
        *(f"SPDX-License-Identifier: {i}" for i in identifiers),
    ]


#: Sentences of public licences and of the notices that name them, by
#: identifier, as far as the first full stop before a space.
SENTENCES = {
    "mit-notice": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the MIT License.",
        "This software is released under the MIT License.",
        "SPDX-License-Identifier: MIT",
    ],
    "mit-title": ["MIT License", "The MIT License (MIT)", "The MIT License"],
    "mit-grant": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    ],
    "mit-condition": [
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
    ],
    "isc-grant": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "isc-notice": ["Licensed under the ISC License.", "SPDX-License-Identifier: ISC"],
    "bsd-grant": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    ],
    "bsd-source": [
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    ],
    "bsd-binary": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
    ],
    "bsd-names": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    ],
    "bsd-2-notice": ["Licensed under the BSD 2-Clause License.", "SPDX-License-Identifier: BSD-2-Clause"],
    "bsd-3-notice": ["Licensed under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause"],
    "apache-notice": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This work is licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "apache-title": ["Apache License"],
    "apache-version": ["Version 2.0, January 2004"],
    "gpl-free": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ],
    "gpl-2-free": [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."
    ],
    "gpl-3-notice": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-only",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "gpl-2-notice": [
        "This work is licensed under the GNU General Public License, version 2.",
        "Licensed under the GNU General Public License, version 2.",
        "SPDX-License-Identifier: GPL-2.0-only",
        "SPDX-License-Identifier: GPL-2.0-or-later",
    ],
    "lgpl-2-free": _free_software("GNU Library General Public License", "2"),
    "lgpl-2.1-free": _free_software("GNU Lesser General Public License", "2.1"),
    "lgpl-2.1-notice": _notices(
        "GNU Lesser General Public License, version 2.1", "LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later"
    ),
    "lgpl-3-free": _free_software("GNU Lesser General Public License", "3"),
    "lgpl-3-notice": _notices(
        "GNU Lesser General Public License, version 3", "LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later"
    ),
    "lgpl-title": ["GNU Lesser General Public License"],
    "lgpl-2.1-version": ["Version 2.1, February 1999"],
    "lgpl-3-version": ["Version 3, 29 June 2007"],
    "agpl-free": _free_software("GNU Affero General Public License", "3"),
    "agpl-notice": _notices(
        "GNU Affero General Public License, version 3", "AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later"
    ),
    "agpl-title": ["GNU Affero General Public License"],
    "agpl-version": ["Version 3, 19 November 2007"],
    "epl-1-notice": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
        *_notices("Eclipse Public License, version 1.0", "EPL-1.0"),
    ],
    "epl-1-title": ["Eclipse Public License - v 1.0"],
    "epl-2-notice": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which accompanies this distribution, and is available at https://www.eclipse.org/legal/epl-2.0/",
        *_notices("Eclipse Public License, version 2.0", "EPL-2.0"),
    ],
    "epl-2-title": ["Eclipse Public License - v 2.0"],
    "epl-terms": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v."
    ],
    "epl-2-place": [
        "2.0 which is available at http://www.eclipse.org/legal/epl-2.0.",
        "2.0 which is available at https://www.eclipse.org/legal/epl-2.0.",
    ],
    "mpl-notice": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "cc-by-notice": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-sa-notice": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc-notice": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "cc-by-nd-notice": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "cc-by-nc-sa-notice": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc-nd-notice": [
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ],
    "cc0-notice": ["Licensed under CC0 1.0.", "SPDX-License-Identifier: CC0-1.0"],
    "unlicense-grant": ["This is free and unencumbered software released into the public domain."],
    "boost-notice": ["Distributed under the Boost Software License, Version 1.0.", "SPDX-License-Identifier: BSL-1.0"],
    "zlib-grant": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"
    ],
    "zlib-notice": ["Licensed under the zlib License.", "SPDX-License-Identifier: Zlib"],
    "rights-reserved": ["All rights reserved."],
}

#: Licence rules by family.  In a family each rule takes the sentences it
#: matches from the rules after it, so that a licence that adds sentences to
#: another comes before it.
RULES = [
    [("MIT", ["mit-grant", "mit-condition"]), ("MIT", ["mit-notice"]), ("MIT", ["mit-title"])],
    [("ISC", ["isc-grant"]), ("ISC", ["isc-notice"])],
    [
        ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
        ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
        ("BSD-3-Clause", ["bsd-3-notice"]),
        ("BSD-2-Clause", ["bsd-2-notice"]),
    ],
    [("Apache-2.0", ["apache-notice"]), ("Apache-2.0", ["apache-title", "apache-version"])],
    [("GPL-3.0", ["gpl-free"]), ("GPL-3.0", ["gpl-3-notice"])],
    [("GPL-2.0", ["gpl-2-free"]), ("GPL-2.0", ["gpl-2-notice"])],
    [("LGPL-2.0", ["lgpl-2-free"])],
    [
        ("LGPL-2.1", ["lgpl-2.1-free"]),
        ("LGPL-2.1", ["lgpl-2.1-notice"]),
        ("LGPL-2.1", ["lgpl-title", "lgpl-2.1-version"]),
    ],
    [
        ("LGPL-3.0", ["lgpl-3-free"]),
        ("LGPL-3.0", ["lgpl-3-notice"]),
        ("LGPL-3.0", ["lgpl-title", "lgpl-3-version"]),
    ],
    [("AGPL-3.0", ["agpl-free"]), ("AGPL-3.0", ["agpl-notice"]), ("AGPL-3.0", ["agpl-title", "agpl-version"])],
    [("EPL-1.0", ["epl-1-notice"]), ("EPL-1.0", ["epl-1-title"])],
    [("EPL-2.0", ["epl-2-notice"]), ("EPL-2.0", ["epl-terms", "epl-2-place"]), ("EPL-2.0", ["epl-2-title"])],
    [("MPL-2.0", ["mpl-notice"])],
    [("CC-BY-4.0", ["cc-by-notice"])],
    [("CC-BY-SA-4.0", ["cc-by-sa-notice"])],
    [("CC-BY-NC-4.0", ["cc-by-nc-notice"])],
    [("CC-BY-ND-4.0", ["cc-by-nd-notice"])],
    [("CC-BY-NC-SA-4.0", ["cc-by-nc-sa-notice"])],
    [("CC-BY-NC-ND-4.0", ["cc-by-nc-nd-notice"])],
    [("CC0-1.0", ["cc0-notice"])],
    [("Unlicense", ["unlicense-grant"])],
    [("BSL-1.0", ["boost-notice"])],
    [("Zlib", ["zlib-grant"]), ("Zlib", ["zlib-notice"])],
    [("All-Rights-Reserved", ["rights-reserved"])],
]


LAST_MARK = r"[.:!?]+$"
#: What stands before and after the holder's name in the sentence that protects it.
BEFORE_HOLDER, AFTER_HOLDER = "neither the name of", "nor the names of its contributors"
BEFORE_ANY = r"\bneither\s+the\s+names?\s+of\b"
AFTER_ANY = r"\bnor\s+the\s+names?\s+of\s+(?:(?:its|their|any|other|the)\s+)*contributors\b"


def normalised(text: Column) -> Column:
    """Lower-case text in which signs that tell sentences nothing are spaces."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}.:!?\n]+", " ")


def with_any_holder(text: Column) -> Column:
    """Normalised text with "the copyright holder" for the name, however long,
    that a notice protects.  The name ends within its paragraph.

    Signs that normalised text lacks stand for the words around the name and for
    empty lines meanwhile, so that each name is read once."""
    marked = text
    for pattern, sign in ((BEFORE_ANY, "<"), (AFTER_ANY, ">"), (r"\n ?\n", "|")):
        marked = F.regexp_replace(marked, pattern, sign)
    marked = F.regexp_replace(marked, r"<[^<>|]++>", "< the copyright holder >")
    for sign, words in (("<", BEFORE_HOLDER), (">", AFTER_HOLDER), ("|", "\n\n")):
        marked = F.replace(marked, F.lit(sign), F.lit(words))
    return F.when(text.rlike(BEFORE_ANY), marked).otherwise(text)


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences of normalised text, in order.

    Sentences end at a closing mark before white space, at a colon before a
    line break and at an empty line; other line breaks are spaces.  Where that
    gives no known sentence, each line is looked up as one."""
    known = F.create_map(
        *(
            part
            for identifier, texts in SENTENCES.items()
            for sentence in texts
            for part in (F.regexp_replace(F.trim(normalised(F.lit(sentence))), LAST_MARK, ""), F.lit(identifier))
        )
    )

    def found(part: Column) -> Column:
        whole = known[F.trim(F.regexp_replace(part, r" ?\n ?", " "))]
        lines = F.transform(F.split(part, r"\n"), lambda line: known[F.trim(line)])
        return F.when(whole.isNotNull(), F.array(whole)).when(part.contains("\n"), lines)

    parts = F.split(text, r"[.!?]+(?=[ \n]|$)|: ?(?:\n|$)|\n ?\n")
    return F.array_compact(F.flatten(F.array_compact(F.transform(parts, found))))


def _stated(sentences: Column) -> Column:
    """Identifiers as text, last first, each between two spaces of its own."""
    return F.concat(F.lit(" "), F.array_join(F.reverse(sentences), "  "), F.lit(" "))


def _pattern(rule: list[str]) -> str:
    """Matches a rule's identifiers in stated sentences, with what stands
    between them as groups.  Going backwards from the last identifier takes
    the nearest of the others, so that notices one after the other stay apart."""
    last, *others = (f" {re.escape(identifier)} " for identifier in reversed(rule))
    return last + "".join(f"(?>(.*?){identifier})" for identifier in others)


def _licenses(stated: Column) -> Column:
    """The licences whose rules the stated sentences meet, each once."""
    names = []
    for family in RULES:
        left = stated
        for name, rule in family:
            pattern = _pattern(rule)
            names.append(F.when(left.rlike(pattern), F.lit(name)))
            left = F.regexp_replace(left, pattern, "".join(f"${i}" for i in range(1, len(rule))))
    return F.array_distinct(F.array_compact(F.array(*names)))


def find_licenses(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with ``license_sentences``, the identifiers of the known
    sentences in the order of the text, each once, and ``licenses``, the
    licences whose rules they meet.

    A sentence may stand on a line of its own without a closing mark, or run
    over several lines, and may name any copyright holder.  A notice that
    reserves all rights counts as a licence of its own, also beside another.
    Null and empty texts and texts without known sentences get empty arrays.
    Columns that have the names of the new ones are replaced."""
    text = normalised(F.coalesce(F.col(text_column), F.lit("")))
    new = ("license_sentences", "licenses")
    return (
        docs.withColumn("_found", sentence_ids(with_any_holder(text)))
        .withColumn("_stated", _stated(F.col("_found")))
        .select(
            *(c for c in docs.columns if c not in new),
            F.array_distinct("_found").alias("license_sentences"),
            _licenses(F.col("_stated")).alias("licenses"),
        )
    )
