"""Recognises licences in texts by their sentences.

Texts are cut into sentences, which are normalised and looked up among known
licence sentences. What remains of a text is the sequence of known sentences,
and a licence is found where its rule, an ordered list of them, occurs in it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known sentences by identifier, in the wording of the licences' own texts and notices.
SENTENCES = {
    "mit-name": "MIT License",
    "mit-released": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "mit-warranty": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT",
    "apache-released": "Released under the Apache License, Version 2.0",
    "apache-licensed": "Licensed under the Apache License, Version 2.0",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-compliance": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "gpl3-work": "This work is licensed under the GNU General Public License, version 3",
    "gpl3-licensed": "Licensed under the GNU General Public License, version 3",
    "gpl-redistribute": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl2-licensed": "Licensed under the GNU General Public License, version 2",
    "gpl2-only": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation",
    "gpl2-redistribute": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "lgpl2-redistribute": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
    "lgpl3-redistribute": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "agpl-redistribute": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-short": "Licensed under CC BY 4.0",
    "cc-by-sa-short": "Licensed under CC BY-SA 4.0",
    "cc-by-nc-short": "Licensed under CC BY-NC 4.0",
    "cc-by-nc": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "cc0-dedicated": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions",
    "mpl-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}

#: Licence and the ordered sentences that show it.
RULES = [
    ("MIT", ["mit-released"]), ("MIT", ["mit-licensed"]), ("MIT", ["mit-grant", "mit-notice"]),
    ("Apache-2.0", ["apache-released"]), ("Apache-2.0", ["apache-licensed"]), ("Apache-2.0", ["apache-header", "apache-compliance"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("GPL-3.0-only", ["gpl3-work"]), ("GPL-3.0-only", ["gpl3-licensed"]), ("GPL-3.0-or-later", ["gpl-redistribute"]),
    ("GPL-2.0-only", ["gpl2-licensed"]), ("GPL-2.0-only", ["gpl2-only"]), ("GPL-2.0-or-later", ["gpl2-redistribute"]),
    ("LGPL-2.1-or-later", ["lgpl2-redistribute"]), ("LGPL-3.0-or-later", ["lgpl3-redistribute"]), ("AGPL-3.0-or-later", ["agpl-redistribute"]),
    ("CC0-1.0", ["cc0-dedicated"]), ("Unlicense", ["unlicense"]), ("Zlib", ["zlib-grant"]),
    ("CC-BY-4.0", ["cc-by"]), ("CC-BY-4.0", ["cc-by-short"]), ("CC-BY-SA-4.0", ["cc-by-sa-short"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]), ("CC-BY-NC-4.0", ["cc-by-nc-short"]),
    ("ISC", ["isc-grant"]), ("MPL-2.0", ["mpl-header"]),
]

#: Every known sentence holds one of these, so a text without them has no known sentence.
CUES = ("licens", "permission", "copyright", "software", "redistribution", "warranty")

#: A sentence ends at a mark before white space, a blank line or the text's end.
_END = r"[.;:!?]+(?=\s|$)|\n\s*\n"


def normalise(sentence: str) -> str:
    """Lower-case words and numbers with single spaces."""
    return re.sub(r"[^a-z0-9]+", " ", sentence.lower()).strip(" ")


def _inner_marks() -> str:
    """Pattern of the marks inside known sentences that look like a sentence's end."""
    found = []
    for text in SENTENCES.values():
        for mark in re.finditer(r"(\w+)([.;:!?]+)\s+(\w+)", text.lower()):
            before, sign, after = mark.groups()
            found.append(rf"{re.escape(sign)}(?<=\b{before}{re.escape(sign)})(?=\s+{after}\b)")
    return "|".join(sorted(set(found)))


def _known(pieces: Column) -> Column:
    """Identifiers of the known sentences among ``pieces``, in order."""
    names = {normalise(text): name for name, text in SENTENCES.items()}
    table = F.create_map(*(F.lit(x) for pair in names.items() for x in pair))
    plain = F.transform(pieces, lambda x: F.trim(F.regexp_replace(x, "[^a-z0-9]+", " ")))
    return F.transform(F.filter(plain, lambda x: F.map_contains_key(table, x)), lambda x: F.element_at(table, x))


def _marked(ids: list[str]) -> str:
    return "".join(f"<{x}>" for x in ids)


def _pattern(ids: list[str]) -> str:
    """Finds a rule's sentences where they aren't part of a longer rule's."""
    own, inside = _marked(ids), set()
    for longer in (_marked(x) for _, x in RULES if len(x) > len(ids)):
        inside |= {(longer[: m.start()], longer[m.end() :]) for m in re.finditer(re.escape(own), longer)}
    return "".join(f"(?<!{before}(?={own}{after}))" for before, after in sorted(inside)) + own


def license_report(docs: DataFrame) -> DataFrame:
    """doc_id, sentences (known ones, in order) and licenses (sorted) of every row.

    A wrapped sentence counts like one on a single line, and a line counts by
    itself too, as notices often lack a full stop; ``sentences`` has the lines of
    those sentences that are not known as a whole. Whole sentences, lines or both
    may meet a rule. Other sentences may stand between its own, known ones may not.
    Sentences that a longer rule takes do not show a shorter one as well. Both lists
    are empty where nothing is known, NULL and empty texts included.
    """
    text = F.lower("text")
    cue = F.coalesce(F.reduce(F.array(*(F.contains(text, F.lit(x)) for x in CUES)), F.lit(False), lambda a, b: a | b), F.lit(False))
    pieces = F.transform(F.split(F.regexp_replace(text, _inner_marks(), ""), _END), lambda x: F.struct(_known(F.array(x)).alias("whole"), _known(F.split(x, "\n")).alias("lines")))
    found = docs.select("doc_id", F.when(cue, pieces).alias("pieces")).select(
        "doc_id", F.filter("pieces", lambda x: (F.size(x["whole"]) > 0) | (F.size(x["lines"]) > 0)).alias("pieces"))
    both = F.transform("pieces", lambda x: F.when(F.size(x["whole"]) > 0, x["whole"]).otherwise(x["lines"]))
    found = found.select("doc_id", "pieces", F.coalesce(F.flatten(both), F.array().cast("array<string>")).alias("sentences"))
    ways = (F.col("sentences"), F.flatten("pieces.whole"), F.flatten("pieces.lines"))
    sequence = F.concat_ws(";", *(F.array_join(F.transform(x, lambda y: F.concat(F.lit("<"), y, F.lit(">"))), "") for x in ways))
    shown = F.array_compact(F.array(*(F.when(F.col("sequence").rlike(_pattern(ids)), name) for name, ids in RULES)))
    none = F.array().cast("array<string>")
    return found.select("doc_id", "sentences", sequence.alias("sequence")).select(
        "doc_id", "sentences", F.when(F.size("sentences") > 0, F.array_sort(F.array_distinct(shown))).otherwise(none).alias("licenses"))
