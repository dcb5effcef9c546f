"""Known licences, found by the digest of a whole text or a whole line in canonical form.

Canonical form is lower case without punctuation and copyright notices, with one
spelling of words that licences spell in several ways. Texts and lines are
compared as wholes by joining digests, so a text that merely mentions a licence
does not match. Null and empty texts match nothing; rows repeat as they are given.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import read_table

#: Spellings that licences use for the same word, and the one that counts.
EQUIVALENT = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "copyright holder": "copyright owner",
    "copyright holders": "copyright owners",
    "whilst": "while",
    "favour": "favor",
    "organisation": "organization",
    "behaviour": "behavior",
    "version 2 0": "version 2",
    "https": "http",
}

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

#: Short licence texts, and the sentences by which a work is put under a licence.
KNOWN = [
    ("MIT", MIT),
    ("MIT", "MIT License\n" + MIT),
    ("MIT", "The MIT License (MIT)\n" + MIT),
    ("ISC", ISC),
    ("ISC", "ISC License\n" + ISC),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", "Licensed under the ISC License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]


#: Whole texts, each named after its licence; what follows a plus sign tells texts of one licence apart.
TEXTS = Path(__file__).parent / "licenses"


def known_licenses() -> list[tuple[str, str]]:
    """(license, text) of ``KNOWN`` and of all whole texts, these also without title, list numbers or appendix."""
    known = list(KNOWN)
    for path in sorted(TEXTS.glob("*.txt")):
        text = path.read_text(encoding="utf-8").strip()
        title, _, body = text.partition("\n\n")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        forms = [text, terms + end] if title.endswith((".", ":")) else [text, terms + end, body]
        forms += [re.sub(r"(?m)^ *\d\. ", "", form) for form in forms]
        known += [(path.stem.split("+")[0], form) for form in dict.fromkeys(forms)]
    return known


YEAR = r"[\[<{(]?(?:yyyy|year|\d{4})"
#: A line that says who holds the copyright; sentences and list items may begin with "copyright" and "(c)" as well.
NOTICE = (
    rf"(?m)^[^\w\n©]*(?:copyright[^\w\n(©\[<{{]*(?:\(c\)|©|{YEAR})|©|\(c\) *(?:copyright|{YEAR})|all rights reserved[^\w\n]*$)[^\n]*$"
)


def canonical(text: Column) -> Column:
    """The text's lines in lower case, without notices and punctuation."""
    return F.regexp_replace(F.regexp_replace(F.lower(text), NOTICE, ""), r"[^\p{L}\p{N}\n]+", " ")


def respelt(text: Column) -> Column:
    """The text with one spelling of each word."""
    spellings = "|".join(sorted(EQUIVALENT, key=len, reverse=True))
    changed = text
    for other, one in EQUIVALENT.items():
        changed = F.regexp_replace(changed, rf"\b{other}\b", one)
    return F.when(text.rlike(rf"\b({spellings})\b"), changed).otherwise(text)


def whole_form(text: Column) -> Column:
    """A canonical text on one line, so that it doesn't matter where its lines break."""
    return respelt(F.trim(F.regexp_replace(text, r"\s+", " ")))


def digests(text: Column) -> Column:
    """Structs of the digest and whether it is the whole text's: one for the text, one for each distinct line."""
    squeezed = whole_form(text)
    lines = F.array_distinct(F.filter(F.transform(F.split(respelt(text), "\n"), lambda line: F.trim(line)), lambda line: line != ""))
    whole = F.array(F.struct(F.md5(squeezed).alias("digest"), F.lit(True).alias("whole_text")))
    parts = F.transform(lines, lambda line: F.struct(F.md5(line).alias("digest"), F.lit(False).alias("whole_text")))
    return F.when(squeezed != "", F.concat(whole, parts))


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, license, whole_text) for every licence of ``known`` (license, text) that a text is or holds as a line."""
    of_known = known.select("license", canonical(F.col("text")).alias("text"))
    of_known = of_known.select("license", F.md5(whole_form(F.col("text"))).alias("digest")).distinct()
    forms = docs.select("doc_id", canonical(F.col("text")).alias("text"))
    found = forms.select("doc_id", F.explode(digests(F.col("text"))).alias("part")).select("doc_id", "part.*")
    return found.join(of_known, "digest").select("doc_id", "license", "whole_text")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that the documents are under, by their texts and notices."""
    known = spark.createDataFrame(known_licenses(), "license string, text string")
    return find_licenses(read_table(spark, folder, "documents"), known)
