"""Licence texts found by the digest of their canonical form.

Copies of one licence differ in case, punctuation, line breaks, copyright
lines, and spelling. Once these are levelled, all copies have the same digest,
so finding licences is one hash join with a table of known digests. A text is
compared as a whole, and so is each of its lines and paragraphs, as documents
often carry a licence or its notice beside other text.
"""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_TEXTS = 100_000
"""Known texts, of about a hundred bytes each, that are sent to all tasks; more are joined by a shuffle."""

# Spellings that count as equal in licence texts.
EQUAL_SPELLINGS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "acknowledgement": "acknowledgment",
    "merchantibility": "merchantability",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "favour": "favor",
    "copyright owner": "copyright holder",
    "http": "https",
}

TEXTS_FOLDER = Path(__file__).with_name("licence_texts")
"""Full texts of further licences, each in a file with the name of the licence."""
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
"""What follows these words in a licence tells how to apply it; many copies leave it out."""

# Lines that often stand above a licence text that has no title of its own.
TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The 2-Clause BSD License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License", "BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "The 3-Clause BSD License", 'BSD 3-Clause "New" or "Revised" License', "New BSD License", "BSD License"),
    "Unlicense": ("The Unlicense", "Unlicense"),
}

# Short licences and the notices by which longer ones are applied.
KNOWN_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.""",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT notice": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
}

GNU_NOTICE = """This {what} is free software{sign} you can redistribute it and/or modify it under the terms of the GNU {name}
General Public License as published by the Free Software Foundation{comma} either version {version} of the License, or (at
your option) any later version."""
# Paragraphs that the licences themselves recommend for source files.
FILE_NOTICES = [
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("GPL-2.0", GNU_NOTICE.format(what="program", sign=";", name="", comma=";", version="2")),
    ("GPL-3.0", GNU_NOTICE.format(what="program", sign=":", name="", comma=",", version="3")),
    ("LGPL-2.1", GNU_NOTICE.format(what="library", sign=";", name="Lesser", comma=";", version="2.1")),
]

# A notice names its holder after a sign or a year; a line of a licence that merely begins with the word stays.
COPYRIGHT_LINE = (
    r"(?m)^[ \t#/*;-]*+(?:(?:copyright|\(c\))[ \t:]*+(?:\(c\)|\u00a9|copyright\b|[\[<{]?(?:[0-9]{4}|yyyy|year)\b)[^\n]*"
    r"|\u00a9[^\n]*|all rights reserved[. \t]*$)"
)
# Runs of characters other than letters, digits and line breaks: ASCII, Latin-1 signs, and typographic marks.
PUNCTUATION = r"[\x00-\x09\x0B-/:-@\[-`{-\u00a9\u00ab-\u00b1\u00b4\u00b6-\u00b8\u00bb\u00bf\u2000-\u206f]+"


def canonical_lines(text: Column) -> Column:
    """A text without what copies of a licence differ in: lower-case words between single spaces, line by line."""
    apart = F.concat(F.lit(" "), F.replace(F.regexp_replace(F.lower(text), COPYRIGHT_LINE, ""), F.lit("\n"), F.lit(" \n ")), F.lit(" "))
    return reduce(
        lambda column, pair: F.replace(column, F.lit(f" {pair[0]} "), F.lit(f" {pair[1]} ")),
        EQUAL_SPELLINGS.items(),
        F.regexp_replace(apart, PUNCTUATION, " "),
    )


def one_line(lines: Column) -> Column:
    """Canonical lines as one run of words."""
    return F.trim(F.replace(lines, F.lit("\n "), F.lit("")))


def known_licences(spark: SparkSession) -> DataFrame:
    """The built-in licence texts: ``licence``, ``text``. A text has a row for each form in which it is usually copied."""
    full = {path.stem: path.read_text("utf-8") for path in sorted(TEXTS_FOLDER.glob("*.txt"))}
    rows = [*KNOWN_TEXTS.items(), *FILE_NOTICES, *full.items()]
    rows += [(name, text[: text.index(END_OF_TERMS) + len(END_OF_TERMS)]) for name, text in full.items() if END_OF_TERMS in text]
    rows += [(name, f"{title}\n\n{text}") for name, text in rows for title in TITLES.get(name, ())]
    return spark.createDataFrame(rows, "licence string, text string")


def find_licences(
    documents: DataFrame, known: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Licences named by documents: one row for each document.

    ``known`` has the columns ``licence`` and ``text``. ``whole_text`` is the
    licence that the whole document is a copy of, else NULL; ``licences`` holds in
    order those of which it has a whole line, paragraph or text. If two known
    texts agree, the first licence by name counts. NULL, empty and wordless texts
    have no licence. Repeated rows are kept.
    """
    words = one_line(canonical_lines(F.col("text")))
    texts = known.select(words.alias("words"), "licence").where("words != ''")
    digests = texts.groupBy(F.sha2("words", 256).alias("digest")).agg(
        F.min("licence").alias("licence"), F.max(F.length("words")).alias("size")
    )
    sizes, count = digests.select(F.collect_set("size"), F.count(F.lit(1))).first()
    digests = digests.drop("size")
    if count <= BROADCAST_TEXTS:
        digests = F.broadcast(digests)

    def parts(lines: Column) -> Column:
        found = F.concat(F.array(lines), F.split(lines, r"\n \n"), F.split(lines, r"\n"))
        numbered = F.transform(found, lambda part, i: F.struct((i == 0).alias("is_whole"), one_line(part).alias("words")))
        # A part whose length no known text has needs no digest.
        return F.filter(numbered, lambda part: F.length(part["words"]).isin(sizes))

    lines = canonical_lines(F.coalesce(F.col(text_column).cast("string"), F.lit("")))
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column).alias("doc_id"),
        F.transform(F.array(lines), parts)[0].alias("parts"),
    )
    hashed = rows.select("row", "doc_id", F.explode_outer("parts").alias("part")).select(
        "row", "doc_id", "part.is_whole", F.sha2("part.words", 256).alias("digest")
    )
    # All parts of a document come from one task, so its group is summed up there before the shuffle.
    named = hashed.join(digests, "digest", "left").groupBy("row", "doc_id").agg(
        F.max(F.when(F.col("is_whole"), F.col("licence"))).alias("whole_text"),
        F.sort_array(F.collect_set("licence")).alias("licences"),
    )
    return named.drop("row")
