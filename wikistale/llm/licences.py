"""Finds texts that are a known licence from start to end, by a digest of their normal form.

Copies of a licence differ in case, punctuation, line breaks, the lines that
name the copyright holder, and in spellings that lawyers treat as equal.  The
normal form removes these differences, so one equality join of digests
identifies every copy.
"""

from __future__ import annotations

import re
from functools import reduce
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Lines that name a copyright holder or reserve all rights.
_MARKS = r"[^\p{L}\p{N}\r\n]*+"
COPYRIGHT_LINE = (
    rf"(?im)^(?:[^\p{{L}}\p{{N}}\r\n(©]|\((?!c\)))*+(?:(?:copyright|\(c\)|©)\s*(?:\(c\)|©|copyright|[<\[]|\d{{4}})"
    rf"|\(c\)\s|©|all rights reserved{_MARKS}$).*$"
)
# Equivalent spellings, in lower case and without punctuation, and the one that stands for them.
SPELLINGS = [
    (r"\b(authori|categori|emphasi|initiali|maximi|minimi|optimi|organi|reali|recogni|utili)s(e|ed|es|ing|ation|ations)\b", "$1z$2"),
    (r"\blicence", "license"),
    (r"\bsub ?licen[cs]e", "sublicense"),
    (r"\b(behavi|fav|hon|lab)our", "$1or"),
    (r"\b(cancel|label|model|signal)l(ed|ing)\b", "$1$2"),
    (r"\b(acknowledg|judg)ement", "$1ment"),
    (r"\b(analog|catalog)ue", "$1"),
    (r"\bcopyright owner", "copyright holder"),
    (r"\b(defen|offen)ce\b", "$1se"),
    (r"\bfulfil(s|ment)?\b", "fulfill$1"),
    (r"\bnon (commercial|infringement)", "non$1"),
    (r"\bper cent\b", "percent"),
    (r"\bwhilst\b", "while"),
    (r"\bhttps\b", "http"),
    # The GNU licences name the address that their publisher had at the time.
    (
        r"\b(?:675 mass ave cambridge ma 02139|59 temple place(?: suite 330)? boston ma 02111 1307"
        r"|51 franklin st(?:reet)?(?: fifth floor)? boston ma 02110 1301)\b(?: usa\b)? ?",
        "",
    ),
]

_AS_IS = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL'
    " IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,"
    " INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER"
    " IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR"
    " PERFORMANCE OF THIS SOFTWARE."
)
_BSD_HEAD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met:\n"
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following"
    " disclaimer.\n"
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the"
    " following disclaimer in the documentation and/or other materials provided with the distribution.\n"
)
_BSD_END = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,'
    " INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE"
    " DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,"
    " SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR"
    " SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,"
    " WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE"
    " OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
# Short licences: SPDX identifier, title that may stand above the text, and the text.
LICENCES = [
    (
        "MIT",
        "MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without limitation'
        " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and"
        " to permit persons to whom the Software is furnished to do so, subject to the following conditions:\n\n"
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of"
        " the Software.\n\n"
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO'
        " THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE"
        " AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF"
        " CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS"
        " IN THE SOFTWARE.",
    ),
    (
        "ISC",
        "ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.\n\n" + _AS_IS,
    ),
    (
        "0BSD",
        "BSD Zero Clause License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted.\n\n" + _AS_IS,
    ),
    ("BSD-2-Clause", "BSD 2-Clause License", _BSD_HEAD + _BSD_END),
    (
        "BSD-3-Clause",
        "BSD 3-Clause License",
        _BSD_HEAD + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or"
        " promote products derived from this software without specific prior written permission.\n" + _BSD_END,
    ),
]
# Titles that may stand above texts that do not begin with their own.
TITLES = {"Unlicense": "Unlicense", "Zlib": "zlib License"}
# Where the part begins that copies may leave out; the line that ends the terms may stay.
APPENDIX = re.compile(r"^[ \t]*(END OF TERMS AND CONDITIONS|(?=ADDENDUM: How to use|For more information, please refer))", re.M)


def normal_form(text: Column) -> Column:
    """Lower-case words of a text, without copyright lines and punctuation, in one spelling."""
    plain = F.lower(F.regexp_replace(text, COPYRIGHT_LINE, " "))
    words = F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))
    return reduce(lambda t, rule: F.regexp_replace(t, F.lit(rule[0]), F.lit(rule[1])), SPELLINGS, words)


def whole_texts() -> list[tuple[str, str, str]]:
    """The licences in the folder ``licence_texts``, like :data:`LICENCES`; files are named by SPDX identifier."""
    found = sorted((files(__package__) / "licence_texts").iterdir(), key=lambda file: file.name)
    names = [file.name.removesuffix(".txt") for file in found]
    return [(name, TITLES.get(name, ""), file.read_text("utf-8")) for name, file in zip(names, found)]


def known_licences(spark: SparkSession) -> DataFrame:
    """``(licence, text)`` of all known licences, with and without their titles and appendices."""
    rows = []
    for name, title, text in LICENCES + whole_texts():
        end = APPENDIX.search(text)
        bodies = [text, text[: end.start()], text[: end.end(1)]] if end else [text]
        heads = ["", f"{title}\n\n", f"The {title}\n\n"] if title else [""]
        rows += [(name, head + body) for head in heads for body in bodies]
    return spark.createDataFrame(pa.table(dict(zip(("licence", "text"), map(list, zip(*rows))))))


def identify(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``docs(text)`` with ``digest`` (SHA-256 of the normal form) and ``licence``, null where it is not a known one.

    ``known`` has ``licence`` and ``text``; of two licences with one normal form
    the first by name counts.  A null text has no digest; texts without a word
    match nothing.  Repeated rows get equal answers; columns named ``digest`` or
    ``licence`` are replaced.
    """
    digest = F.sha2(normal_form(F.col("text")), 256)
    named = known.where(normal_form(F.col("text")) != "").groupBy(digest.alias("digest")).agg(F.min("licence").alias("licence"))
    return docs.drop("licence").withColumn("digest", digest).join(named, "digest", "left")
