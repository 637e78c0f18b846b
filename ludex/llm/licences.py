"""License scans: phrases, and text blocks that contain a licence notice.

Blocks are joined with templates by set containment: the share of a template's
distinct words that the block has. A block is a line, or a passage over several
lines of at most ``SPREAD`` times the template's length. Words are ordered by their
frequency in the whole corpus, rarest first, and three filters decide which
templates a block is compared with: it must hold a word of the template's
prefix, be long enough, and leave enough of the template after the first
common word. They lose no block that reaches the threshold.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.text import text_function

#: Phrases, by their words, that name a licence, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Usual licence notices, by the label of a block that contains one: short
#: notices that name a licence, and the texts that licences ask to be copied.
TEMPLATES = {
    "notice:apache-2.0": "Licensed under the Apache License, Version 2.0",
    "notice:cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "notice:gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "notice:mit": "Released under the MIT License",
    "text:agpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Affero General Public License as published by the Free Software Foundation, either version of the "
                 "License, or (at your option) any later version.",
    "text:apache-2.0": "you may not use this file except in compliance with the License. You may obtain a copy of the "
                       "License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or "
                       "agreed to in writing, software distributed under the License is distributed on an \"AS IS\" "
                       "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    "text:bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                "provided that the following conditions are met: Redistributions of source code must retain the above "
                "copyright notice, this list of conditions and the following disclaimer. Redistributions in binary "
                "form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
                "in the documentation and/or other materials provided with the distribution.",
    "text:bsl-1.0": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of "
                    "the software and accompanying documentation covered by this license (the \"Software\") to use, "
                    "reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative "
                    "works of the Software",
    **{f"text:cc-by{short}": f"This work is licensed under a Creative Commons Attribution{terms} International License"
       for short, terms in {"": "", "-nc": "-NonCommercial", "-nc-nd": "-NonCommercial-NoDerivatives",
                            "-nc-sa": "-NonCommercial-ShareAlike", "-nd": "-NoDerivatives", "-sa": "-ShareAlike"}.items()},
    "text:epl-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse "
                    "Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0",
    "text:gpl": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation; either version of the License, "
                "or (at your option) any later version.",
    "text:isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
                "copies.",
    "text:lgpl": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation; either version of the "
                 "License, or (at your option) any later version.",
    "text:mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
                "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so",
    "text:mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
                    "the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    "text:unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, "
                      "modify, publish, use, compile, sell, or distribute this software, either in source code form or "
                      "as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    "text:zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the "
                 "authors be held liable for any damages arising from the use of this software. Permission is granted "
                 "to anyone to use this software for any purpose, including commercial applications, and to alter it "
                 "and redistribute it freely",
}
#: Words that a notice over several lines may take, for each word of its template.
SPREAD = 2
#: ASCII characters other than letters and digits part words; all others belong to them.
_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_TO_WORDS = bytes.maketrans(_SEPARATORS + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                            b" " * len(_SEPARATORS) + b"abcdefghijklmnopqrstuvwxyz")


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_TO_WORDS).split()


class TemplateJoin:
    """Finds the templates that a block of text contains to ``percent``."""

    def __init__(self, templates: dict[str, str], frequency: dict[bytes, int], percent: int):
        self.percent = percent
        self.templates = {name: sorted(set(words_of(text.encode())), key=lambda w: (frequency.get(w, 0), w))
                          for name, text in templates.items()}
        self.templates = {name: words for name, words in self.templates.items() if words}
        self.spread = {name: SPREAD * len(words_of(text.encode())) for name, text in templates.items()}
        self.needed = {name: -(-percent * len(words) // 100) for name, words in self.templates.items()}
        self.prefixes = defaultdict(list)
        for name, words in self.templates.items():
            for position, word in enumerate(words[:len(words) - self.needed[name] + 1]):
                self.prefixes[word].append((name, position))
        # Templates of which one contains the other: a block quotes only one of them.
        self.alike = {name: {other for other, more in self.templates.items()
                             if len({*words} & {*more}) >= min(self.needed[name], self.needed[other])}
                      for name, words in self.templates.items()}
        self.prefixes = defaultdict(list)
        for name, words in self.templates.items():
            for position, word in enumerate(words[:len(words) - self.needed[name] + 1]):
                self.prefixes[word].append((name, position))
        #: For each template, those that contain it or that it contains: a block quotes only one of them.
        self.alike = {name: {other for other, more in self.templates.items() if (
            common := len({*words} & {*more})) >= self.needed[name] or common >= self.needed[other]} for name, words in self.templates.items()}

    def search(self, block: bytes) -> dict[str, float]:
        """Containment of each template that reaches the threshold."""
        return self.contained(set(words_of(block)))

    def contained(self, words: set[bytes]) -> dict[str, float]:
        """Like ``search``, for the distinct words of a block."""
        seen, found = set(), {}
        for word in words & self.prefixes.keys():
            for name, position in self.prefixes[word]:
                template = self.templates[name]
                if name in seen or len(words) < self.needed[name]:
                    continue
                first = next(i for i, w in enumerate(template) if w in words)
                if position != first or len(template) - first < self.needed[name]:
                    continue
                seen.add(name)
                if (common := len(words.intersection(template))) >= self.needed[name]:
                    found[name] = common / len(template)
        return found

    def notices(self, text: bytes, words: list[bytes]) -> list[tuple[int, str, float]]:
        """(first line, label, containment) of each notice in a text of ``words``.

        Where blocks that contain a template, or templates that are alike,
        overlap, the one with the highest containment counts, then the one
        with the most words of its template, then the one with the fewest lines.
        """
        whole = self.contained(set(words))
        if not whole:
            return []
        lines = [words_of(line) for line in text.split(b"\n")]
        blocks, taken, found = set(), defaultdict(set), []
        for name in whole:
            template = set(self.templates[name])
            places = [(n, line, word) for n, (line, word) in enumerate(
                (line, word) for line, own in enumerate(lines) for word in own) if word in template]
            blocks.update((-common / len(template), -common, last - first, first, name)
                          for common, first, last in self._lines(name, places) + self._passages(name, places))
        for share, _, more, first, name in sorted(blocks):
            block = range(first, first + more + 1)
            if taken[name].isdisjoint(block):
                for other in self.alike[name]:
                    taken[other].update(block)
                found.append((first, name, -share))
        return sorted(found)

    def _lines(self, name: str, places: list[tuple[int, int, bytes]]) -> list[tuple[int, int, int]]:
        """(template words, line, line) of the single lines that contain a template."""
        words = defaultdict(set)
        for _, line, word in places:
            words[line].add(word)
        return [(len(own), line, line) for line, own in words.items() if len(own) >= self.needed[name]]

    def _passages(self, name: str, places: list[tuple[int, int, bytes]]) -> list[tuple[int, int, int]]:
        """(template words, first line, last line) of the passages that contain
        a template, the shortest that ends at each of its words."""
        found, latest = [], {}
        for place, line, word in places:
            latest.pop(word, None)
            latest[word] = place, line
            while place - next(iter(latest.values()))[0] >= self.spread[name]:
                del latest[next(iter(latest))]
            if len(latest) >= self.needed[name]:
                found.append((len(latest), next(iter(latest.values()))[1], line))
        return found


def phrase_places(words: list[bytes], phrases: dict[str, str]) -> list[tuple[int, str]]:
    """(start, label) of each place where a phrase's words stand in a row."""
    heads = defaultdict(list)
    for phrase, label in phrases.items():
        parts = words_of(phrase.encode())
        heads[parts[0]].append((parts, label))
    return [(i, label) for i, word in enumerate(words) if word in heads
            for parts, label in heads[word] if words[i:i + len(parts)] == parts]


def word_frequency(docs: DataFrame, templates: dict[str, str]) -> dict[bytes, int]:
    """How many documents hold each template word, over all documents."""
    wanted = {w for text in templates.values() for w in words_of(text.encode())}
    if not wanted:
        return {}
    held = text_function(lambda text: list(wanted.intersection(words_of(text))), "array<binary>")("text")
    counts = docs.select(held.alias("held")).select(F.explode("held").alias("word")).groupBy("word").count().collect()
    return {bytes(word): n for word, n in counts}


def scan_licences(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES,
                  percent: int = 80) -> DataFrame:
    """Licences named or quoted in each document (doc_id, text).

    Returns for every document, also one without text: doc_id, n_words;
    phrases: array of (word, label), the places of phrases by their first
    word; notices: array of (line, label, containment), the first lines of the
    blocks that contain a template to at least ``percent``. Repeated documents are reported each
    time; null and empty texts have no words and no findings.
    """
    join = TemplateJoin(templates, word_frequency(docs, templates), percent)
    heads = re.compile(b"|".join(re.escape(words_of(p.encode())[-1]) for p in phrases) or b"(?!)")

    def scan(text: bytes) -> dict:
        words = words_of(text)
        places = phrase_places(words, phrases) if heads.search(text.lower()) else []
        return {"n_words": len(words), "phrases": places, "notices": join.notices(text, words)}

    found = text_function(scan, "struct<n_words: bigint, phrases: array<struct<word: bigint, label: string>>, "
                                "notices: array<struct<line: bigint, label: string, containment: double>>>")
    return docs.select("doc_id", found("text").alias("found")).select("doc_id", "found.*")
