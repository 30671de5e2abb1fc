"""Find licence texts by the digest of their canonical form.

Case, punctuation, copyright lines and spellings that mean the same are
levelled out, so copies of a licence that differ only in these have one digest
and an equality join finds them. Both whole documents and single lines are
looked up, as short notices stand on a line of their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that licence texts use for the same words, without punctuation; the second form is the canonical one.
EQUIVALENT_WORDS = (
    ("licence", "license"),
    ("licenced", "licensed"),
    ("sublicence", "sublicense"),
    ("acknowledgement", "acknowledgment"),
    ("analogue", "analog"),
    ("authorisation", "authorization"),
    ("favour", "favor"),
    ("non infringement", "noninfringement"),
    ("organisation", "organization"),
    ("recognised", "recognized"),
    ("whilst", "while"),
    ("wilful", "willful"),
    ("sub license", "sublicense"),
    ("copyright holder", "copyright owner"),
    ("copyright holders", "copyright owners"),
)

_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED '
    "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL "
    "THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
    "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
    "DEALINGS IN THE SOFTWARE."
)
_PERMISSION = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted"
)
_AUTHOR_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING '
    "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
    "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR "
    "PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION "
    "WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)


def _usual_forms(text: str) -> Iterator[str]:
    """A licence text as published, and as often shortened: without the advice on how to apply it or its line for a name.

    BSD texts also go without their title, with points for numbers, and with rights reserved.
    """
    yield text
    yield re.sub(r"(?m)^\s*Copyright \[yyyy\].*$", "", text)
    yield re.split(r"(?<=END OF TERMS AND CONDITIONS)", text)[0]
    if text.startswith("BSD"):
        title, body = text.split("\n", 1)
        for heading in ("", title, "All rights reserved.", f"{title}\nAll rights reserved."):
            yield f"{heading}\n{body}"
            yield f"{heading}\n" + re.sub(r"(?m)^\d\.", "*", body)


def _full_texts() -> Iterator[tuple[str, str]]:
    """The texts in ``licence_texts``, where a file's name is the licence's identifier."""
    for file in sorted(resources.files("rxforms.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        for form in _usual_forms(file.read_text(encoding="utf-8")):
            yield file.name.removesuffix(".txt"), form


#: Licence texts and common notices, by SPDX identifier.
KNOWN_TEXTS = (
    (
        "MIT",
        "MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software "
        'and associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:\n\nThe above copyright notice and this permission notice shall be included in all "
        f"copies or substantial portions of the Software.\n\n{_WARRANTY}",
    ),
    (
        "ISC",
        f"ISC License\n\n{_PERMISSION}, provided that the above copyright notice and this permission notice appear in "
        f"all copies.\n\n{_AUTHOR_DISCLAIMER}",
    ),
    ("0BSD", f"Zero-Clause BSD\n\n{_PERMISSION}.\n\n{_AUTHOR_DISCLAIMER}"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
    *_full_texts(),
)
#: All within one line: a pattern that ran on over blank lines would try each of them as its start.
_COPYRIGHT_LINE = r"^[^\w\n]*(?:copyright|\(c\)|©)[^\S\n]*(?:\(c\)|©|\d).*$"
#: Notices that follow the names on a copyright line; a point within a version number does not end one.
_NOTICE = r"(?i)\b(?:all rights reserved|(?:this work is )?(?:licen[sc]ed|released) under (?:[^.]|\.\d)*)"


def canonical_text(text: Column) -> Column:
    """The text without case, punctuation, copyright lines and differences of spelling."""
    text = F.regexp_replace(F.lower(text), f"(?m){_COPYRIGHT_LINE}", " ")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")
    for old, new in EQUIVALENT_WORDS:
        text = F.replace(text, F.lit(old), F.lit(new))
    return F.btrim(text)


def _digest(text: Column) -> Column:
    return F.sha2(canonical_text(text).cast("binary"), 256)


def known_licences(spark: SparkSession, texts: Iterable[tuple[str, str]] = KNOWN_TEXTS) -> DataFrame:
    """``(digest, licence)`` of each known text; where two licences share a digest, the first by name stands."""
    rows = spark.createDataFrame(list(texts), "licence string, text string")
    return rows.groupBy(_digest(F.col("text")).alias("digest")).agg(F.min("licence").alias("licence"))


def scan_licences(docs: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, text_licence, line_licences)`` for every row of ``docs``.

    ``text_licence`` names the licence whose text the whole document is, else
    null; ``line_licences`` lists, sorted and once each, those that stand on a
    line of their own or after the names on a copyright line. A null or empty text has neither. Rows that share a key
    share their findings.
    """
    whole = F.array(F.struct(F.lit(True).alias("whole"), F.col(text).alias("part")))
    every = F.split(text, "\n")
    owned = F.filter(every, lambda x: F.lower(x).rlike(_COPYRIGHT_LINE))
    notices = F.flatten(F.transform(owned, lambda x: F.regexp_extract_all(x, F.lit(_NOTICE), F.lit(0))))
    lines = F.transform(F.array_distinct(F.concat(every, notices)), lambda x: F.struct(F.lit(False).alias("whole"), x.alias("part")))
    parts = docs.select(F.col(key), F.inline(F.concat(whole, lines)))
    parts = parts.where(F.btrim("part") != "").select(key, "whole", _digest(F.col("part")).alias("digest"))
    hits = parts.join(known, "digest").groupBy(F.col(key).alias("_key")).agg(
        F.min(F.when(F.col("whole"), F.col("licence"))).alias("text_licence"),
        F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("line_licences"),
    )
    found = docs.select(key).join(hits, F.col(key).eqNullSafe(F.col("_key")), "left")
    return found.select(key, "text_licence", F.coalesce("line_licences", F.array().cast("array<string>")).alias("line_licences"))
