"""Recognise licence texts and notices, whatever their typography.

A text is brought to a canonical form: lower case, no copyright lines, no punctuation,
one spelling for words that have several. Its digest is then looked up among those of
known texts. The whole document is looked up, and so is each of its lines and paragraphs,
since most licences are named in a notice of one line or in the header of a source file.
Only digests take part in the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import license_texts as texts
from .common import read_table, text_key

#: Licence -> texts that grant it.
KNOWN = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0",
                   "This project is licensed under the Apache License 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-only"],
    "BSD-2-Clause": [texts.BSD_2_CLAUSE, "BSD 2-Clause License\n\n" + texts.BSD_2_CLAUSE, "SPDX-License-Identifier: BSD-2-Clause"],
    "BSD-3-Clause": [texts.BSD_3_CLAUSE, "BSD 3-Clause License\n\n" + texts.BSD_3_CLAUSE, "SPDX-License-Identifier: BSD-3-Clause"],
    "ISC": [texts.ISC, "ISC License\n\n" + texts.ISC, "SPDX-License-Identifier: ISC"],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "SPDX-License-Identifier: MIT",
            texts.MIT, "MIT License\n\n" + texts.MIT, "The MIT License (MIT)\n\n" + texts.MIT],
    "Zlib": [texts.ZLIB, "zlib License\n\n" + texts.ZLIB, "SPDX-License-Identifier: Zlib"],
    "reserved": ["All rights reserved."],
}
for _name in {**texts.WHOLE, **texts.HEADERS}:
    _id = f"SPDX-License-Identifier: {_name}"
    _own = [_id, _id + "-only", _id + "-or-later"] if "GPL" in _name or "GFDL" in _name else [_id]
    KNOWN[_name] = list(dict.fromkeys([*KNOWN.get(_name, []), *_own, *texts.HEADERS.get(_name, []), *(texts.whole_texts(_name) if _name in texts.WHOLE else [])]))
#: Spellings that mean the same -> the one to use. A space also stands for a line's end.
SPELLINGS = {"licence": "license", "licenced": "licensed", "non commercial": "noncommercial", "v(?=[0-9])": "version ", "and or": "or", "http": "https",
             "(51 franklin st(reet)?( (suite 500|fifth floor|5th floor))?|59 temple place( suite 330)?|675 mass ave) (boston|cambridge) ma [0-9]{5}( [0-9]{4})?( usa)?": ""}
#: Words after "copyright" or "(c)" that belong to the terms of a licence and don't name a holder.
_TERMS = r"(holders?|owners?|ownership|notices?|licen[sc]es?|laws?|lines?|disclaimers?|contributor|representations|patent|and|or|if|in|is|on|to|those|you|the\s+(licen[sc]es|software))\b"
#: A holder's line goes on with a year, a sign, a placeholder or a name.
_HOLDER = rf"(?!{_TERMS})(\(c\)|[0-9©<\[{{]|(?-i:\p{{Lu}}))"
_MARK = "\x01"


def _plain(text: Column) -> Column:
    """The words of each line in one spelling; lines of a copyright holder or without words become a mark."""
    text = F.regexp_replace(text, _MARK, " ")
    text = F.regexp_replace(text, rf"(?im)^[^A-Za-z0-9©\n]*+(copyright\b[^\S\n]*:?[^\S\n]*{_HOLDER}|©|(?<=\()c\)[^\S\n]*(copyright\b|{_HOLDER})).*$", _MARK)
    text = F.regexp_replace(text, r"(?m)^(?![^\S\n]*+$)[^\p{L}\p{N}\n]++$", _MARK)
    text = F.lower(F.regexp_replace(text, r"(?i)(?<![\w.]|version\s)[0-9]{1,2}[.)](?=\s|$)", " "))
    text = F.regexp_replace(text, rf"[^\p{{L}}\p{{N}}\n{_MARK}]+", " ")
    for spelling, one in SPELLINGS.items():
        text = F.regexp_replace(text, rf"\b{spelling.replace(' ', '[ \n]+')}{'' if spelling.endswith('])') else r'\b'}", one)
    return text


def _joined(plain: Column) -> Column:
    return F.trim(F.regexp_replace(plain, rf"[ \n{_MARK}]+", " "))


def canonical(text: Column) -> Column:
    """The words of a text without copyright lines, list numbers, case, punctuation and variant spellings."""
    return _joined(_plain(text))


def find_licenses(docs: DataFrame, known: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per input row: doc_id, ``license`` of the whole text or NULL, and ``notices``.

    ``notices`` lists the licences that a line, a paragraph or the whole text grants, sorted.
    Each row is judged by its own text, also where ids are NULL or repeat. NULL, empty and blank
    texts have none. A text that two licences claim counts as the first of them by name.
    """
    spark = docs.sparkSession
    rows = [(name, text) for name, own in (KNOWN if known is None else known).items() for text in own]
    table = spark.createDataFrame(rows, "license string, known string").select("license", canonical(F.col("known")).alias("known"))
    table = F.broadcast(table.select("license", F.xxhash64("known").alias("digest"), F.length("known").alias("size")).distinct())
    plain = docs.select(text_key().alias("_key"), _plain(F.coalesce("text", F.lit(""))).alias("plain"))
    # Blank lines end a paragraph; in a comment, so do lines without words.
    parts = F.array_distinct(F.concat(F.split("plain", "\n"), F.split("plain", r"\n *\n"), F.split("plain", rf"\n[ {_MARK}]*(?=\n)")))
    units = F.concat(F.array(F.struct(F.lit(True).alias("whole"), F.col("plain").alias("part"))),
                     F.transform(parts, lambda p: F.struct(F.lit(False).alias("whole"), p.alias("part"))))
    found = plain.select("_key", F.inline(units)).select("_key", "whole", _joined(F.col("part")).alias("part"))
    found = found.select("_key", "whole", F.xxhash64("part").alias("digest"), F.length("part").alias("size")).where("size > 0").join(table, ["digest", "size"])
    by_doc = found.groupBy("_key").agg(
        F.min(F.when(F.col("whole"), F.col("license"))).alias("license"), F.array_sort(F.collect_set("license")).alias("notices"))
    return docs.select("doc_id", text_key().alias("_key")).join(by_doc, "_key", "left").select(
        "doc_id", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Find the licences of every document."""
    return find_licenses(read_table(spark, root, "documents"))
