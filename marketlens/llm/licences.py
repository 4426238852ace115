"""Licence scans by canonical digests.

A text and a known licence are the same if they are equal once case,
punctuation, white space, copyright lines and varying spellings are put aside.
Both are brought into that form and digested, and the digests are joined. The
whole text of a document is looked up, and each of its lines, since a licence is
often named in a line of its own.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words that follow "copyright" in the wording of licences, where no holder is named.
_WORDING = r"(?i:notices?|holders?|owners?|licen[cs]es?|laws?|statements?|and|or|in|on|is|of|to|for|interests?|rights?" \
    r"|protection|permission|disclaimers?|claims?)\b"
#: Lines that differ between copies of one licence: a sign, a year, a blank to fill
#: in or a holder follows the word.
COPYRIGHT_LINE = r"^\W*(?:(?i:copyright)[ \t:]*(?:(?i:\(c\))|©|[0-9]{4}|[\[<{]|(?:by )?(?!" + _WORDING + r")\p{Lu})" \
    r"|(?i:\(c\))(?=.*\b(?:19|20)[0-9]{2}\b)|©|(?i:all rights reserved)\W*$).*"
#: Spellings that count as equal, after case and punctuation are gone.
SPELLINGS = {"licence": "license", "licenced": "licensed", "sub license": "sublicense", "organisation": "organization",
             "merchantibility": "merchantability", "non infringement": "noninfringement", "favour": "favor",
             "http": "https", "per cent": "percent", "acknowledgement": "acknowledgment"}

_PERMISSION = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and " \
    "associated documentation files (the \"Software\"), to deal in the Software without restriction, including " \
    "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies " \
    "of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following " \
    "conditions: The above copyright notice and this permission notice shall be included in all copies or " \
    "substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS " \
    "OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND " \
    "NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER " \
    "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE " \
    "SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is " \
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies. " \
    "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING " \
    "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, " \
    "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR " \
    "PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION " \
    "WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."

#: Licence, and a text that stands for it: the licence itself or a usual notice.
KNOWN = (
    ("MIT", _PERMISSION),
    ("MIT", "MIT License\n" + _PERMISSION),
    ("MIT", "The MIT License (MIT)\n" + _PERMISSION),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", _ISC),
    ("ISC", "ISC License\n" + _ISC),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("MIT", "SPDX-License-Identifier: MIT"),
)
#: After this line, some licences explain how to use them; copies often leave that out.
LAST_LINE = "END OF TERMS AND CONDITIONS"


def full_texts() -> tuple[tuple[str, str], ...]:
    """The licences of the folder ``licence_texts``, with and without what follows their terms."""
    found = []
    for file in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
        text = file.read_text(encoding="utf-8")
        terms, last, _ = text.partition(LAST_LINE)
        found += [(file.stem, text), (file.stem, terms + last)]
    return tuple(found)


def _usual_spelling(words: Column) -> Column:
    """Each word stands between spaces of its own, so that whole words can be replaced."""
    words = F.concat(F.lit(" "), words, F.lit(" "))
    for other, usual in SPELLINGS.items():
        words = F.replace(words, F.lit(f" {other.replace(' ', '  ')} "), F.lit(f" {usual} "))
    return F.trim(words)


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form, without those that become empty."""
    def canonical(line: Column) -> Column:
        line = F.lower(F.regexp_replace(line, COPYRIGHT_LINE, ""))
        return _usual_spelling(F.regexp_replace(line, r"[^\p{L}\p{N}]+", "  "))

    return F.filter(F.transform(F.split(text, r"\r?\n|\r"), canonical), lambda line: line != "")


def _whole(lines: Column) -> Column:
    """The canonical text of these lines; a spelling of two words may run over a line's end."""
    return _usual_spelling(F.array_join(lines, "  "))


def known_digests(spark: SparkSession, known: tuple[tuple[str, str], ...]) -> DataFrame:
    """``digest`` and ``licence``, one row per known text."""
    return spark.createDataFrame(list(known), "licence string, text string").select(
        F.sha2(_whole(canonical_lines(F.col("text"))), 256).alias("digest"), "licence").distinct()


def scan_licences(docs: DataFrame, known: tuple[tuple[str, str], ...] | None = None) -> DataFrame:
    """``doc_id``, ``licence`` (that the whole text is, or null) and ``named``
    (licences whose text or notice is a line of it, sorted), one row per document.

    Null and empty texts are no licence. The lines of a document are joined and
    gathered within one task; the known digests are as many as their list.
    """
    lines = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                        canonical_lines(F.coalesce("text", F.lit(""))).alias("lines"))
    units = lines.select("row", "doc_id", F.posexplode(F.concat(F.array(_whole(F.col("lines"))), "lines"))
                         .alias("place", "unit")).withColumn("digest", F.sha2("unit", 256)).drop("unit")
    found = units.join(F.broadcast(known_digests(docs.sparkSession, KNOWN + full_texts() if known is None else known)), "digest", "left")
    return found.groupBy("row", "doc_id").agg(
        F.max(F.when(F.col("place") == 0, F.col("licence"))).alias("licence"),
        F.sort_array(F.collect_set(F.when(F.col("place") > 0, F.col("licence")))).alias("named")).drop("row")
