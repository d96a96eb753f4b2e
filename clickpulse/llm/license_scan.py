"""Licence notices in documents, found through a positional index of rare words."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.columns import ascii_lower

# A word is a run of digits, letters a-z and characters beyond ASCII.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Template(NamedTuple):
    label: str
    text: str
    key_phrase: str


# Names by which a licence is mentioned; every place of one counts.
MENTIONS = [
    Template("mit", "mit license", "mit license"),
    Template("apache", "apache license", "apache license"),
    Template("gpl", "general public license", "general public license"),
]

# Opening words of common notices, and the phrase that a text must hold in the same place.
NOTICES = [
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy", "permission is hereby granted free of charge"),
    Template("mit", "released under the mit license", "under the mit license"),
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Template("gpl-2.0", "gnu general public license version 2", "general public license version 2"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    Template("lgpl", "gnu lesser general public license", "lesser general public license"),
    Template("agpl", "gnu affero general public license", "affero general public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    Template("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
]

# Whole licence texts. One is complete in a document that holds this share of its words in place.
FULL_TEXTS = [
    Template(
        "mit",
        """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:

        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software.

        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
        THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
        AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
        CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE.
        """,
        "to deal in the software without restriction",
    ),
    Template(
        "isc",
        """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.

        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
        ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
        DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
        WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
        USE OR PERFORMANCE OF THIS SOFTWARE.
        """,
        "for any purpose with or without fee is hereby granted",
    ),
    Template(
        "bsd",
        """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met:

        1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
        following disclaimer.

        2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
        following disclaimer in the documentation and/or other materials provided with the distribution.
        """,
        "redistributions of source code must retain the above copyright notice",
    ),
    Template(
        "apache-2.0",
        """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0

        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License.
        """,
        "you may not use this file except in compliance with the license",
    ),
]
COMPLETE = 0.9

RARE_WORDS = 2
MENTION_SCORE = 0.5


def words_of(text: str) -> list[str]:
    """The words of a template, as the scan finds them in documents."""
    return re.findall(WORD, text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)))


def place_of_key(template: Template) -> int:
    """The place in a template at which its key phrase starts."""
    words, key = words_of(template.text), words_of(template.key_phrase)
    return next(i for i in range(len(words)) if words[i : i + len(key)] == key)


def positional_index(templates: list[Template]) -> dict[str, list[tuple[int, int]]]:
    """Postings of the templates' rarest words: for each word, the numbers of the
    templates that hold it and its places there.

    A template is listed under the two words of its key phrase that fewest
    templates hold. A text with the key phrase has both, at their distance.
    """
    holding = Counter(word for t in templates for word in set(words_of(t.text)))
    idf = {word: log(len(templates) / n) for word, n in holding.items()}
    postings = defaultdict(list)
    for number, template in enumerate(templates):
        words, start = words_of(template.text), place_of_key(template)
        key = range(start, start + len(words_of(template.key_phrase)))
        for place in sorted(key, key=lambda i: (-idf[words[i]], i))[:RARE_WORDS]:
            postings[words[place]].append((number, place))
    return dict(postings)


def literal(values: list) -> Column:
    return F.array(*map(F.lit, values))


def rare_places(words: Column, index: dict[str, list[tuple[int, int]]]) -> Column:
    """Templates and the starts at which all their rare words stand in a text.

    Every rare word of the text looks up its postings, and each posting says where
    its template would start. Sorted, the starts on which words agree are neighbours.
    """
    posting = lambda number, place: F.struct(F.lit(number).alias("template"), F.lit(place).alias("place"))
    postings = F.create_map(*(x for word, places in index.items() for x in (F.lit(word), F.array(*(posting(*p) for p in places)))))
    rare = F.transform(words, lambda word, i: F.when(word.isin(list(index)), F.struct(word.alias("word"), i.alias("at"))))

    def starts(hit: Column) -> Column:
        start = lambda p: F.struct(p["template"].alias("template"), (hit["at"] - p["place"]).alias("start"))
        return F.transform(postings[hit["word"]], start)

    in_order = F.array_sort(F.flatten(F.transform(F.filter(rare, lambda hit: hit.isNotNull()), starts)))
    agreed = lambda found: F.filter(found, lambda x, i: F.get(found, i - (RARE_WORDS - 1)) == x)
    return F.transform(F.array(in_order), agreed)[0]  # as an element, the sorted list is made once


def scan_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", full_texts: list[Template] = FULL_TEXTS
) -> DataFrame:
    """Licence mentions, notices and whole licence texts of every document.

    Returns the id, `n_words`, `n_base` (places where the words of a licence's
    name stand in a row), `first_word` and `last_word` (the first and last of
    those places, counted in words from 0, else null), `base_labels`, `labels`
    (those and the labels of notices and licence texts, distinct, sorted and
    comma-joined), `score`: the largest share of a notice found in place, at
    least 0.5 for a mention, 0 for none, and `complete_labels`: licences whose
    whole text the document holds, but for a tenth of its words. A null text
    has no words, an empty table gives no rows. Repeated rows stay, and columns
    other than the id and the text are not read.

    The templates are found through a positional index of their rarest words, so
    further licence texts hardly cost time. A template counts where its key
    phrase is complete. No row leaves its partition.
    """
    templates = MENTIONS + NOTICES + full_texts
    known = F.array(
        *(
            F.struct(
                F.lit(t.label).alias("label"),
                literal(words_of(t.text)).alias("words"),
                literal(words_of(t.key_phrase)).alias("key"),
                F.lit(place_of_key(t)).alias("key_at"),
            )
            for t in templates
        )
    )
    words, found = F.col("words"), F.col("found")
    template = lambda x: F.get(known, x["template"])

    def has_key(x: Column) -> Column:
        at = x["start"] + template(x)["key_at"]
        return (at >= 0) & (F.slice(words, F.greatest(at + 1, F.lit(1)), F.size(template(x)["key"])) == template(x)["key"])

    def share_in_place(x: Column) -> Column:
        same = F.filter(template(x)["words"], lambda word, i: F.get(words, x["start"] + i) == word)
        return F.size(same) / F.size(template(x)["words"])

    scanned = (
        docs.select(F.col(id_col), ascii_lower(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
        .select(id_col, F.array_remove(F.split("text", NOT_WORD), "").alias("words"))
        .select(id_col, "words", F.filter(rare_places(words, positional_index(templates)), has_key).alias("found"))
        .select(id_col, "words", F.transform(found, lambda x: x.withField("share", share_in_place(x))).alias("found"))
    )
    numbered = lambda first, end: F.filter(found, lambda x: (x["template"] >= first) & (x["template"] < end))
    mentions = numbered(0, len(MENTIONS))
    notices = numbered(len(MENTIONS), len(MENTIONS + NOTICES))
    whole = F.filter(numbered(len(MENTIONS + NOTICES), len(templates)), lambda x: x["share"] >= COMPLETE)
    joined = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: template(x)["label"]))), ",")
    return scanned.select(
        id_col,
        F.size(words).cast("long").alias("n_words"),
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions["start"]).cast("long").alias("first_word"),
        F.array_max(mentions["start"]).cast("long").alias("last_word"),
        joined(mentions).alias("base_labels"),
        joined(found).alias("labels"),
        F.greatest(F.when(F.size(mentions) > 0, MENTION_SCORE).otherwise(0.0), F.coalesce(F.array_max(notices["share"]), F.lit(0.0))).alias("score"),
        joined(whole).alias("complete_labels"),
    )
