"""License notices, found by conditional compression and confirmed word by word.

A stretch that shares a run of words with a template is compressed alone and
with the template as a raw dictionary. Every template that saves bytes is
compared in wording at its own place, most savings first. Where notices
overlap, the one that explains most words stays.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .license_wordings import wordings

# Notices as their licenses recommend them.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-2-Clause": "Licensed under the BSD 2-Clause License",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                "and associated documentation files, to deal in the Software without restriction",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
SENTENCE_END = re.compile(r"[.!?]\s+[A-Z]")
# Words that tell licenses of one family apart never differ; nor do versions, except among the many numbers of a whole license.
FAMILY = {"affero", "lesser", "sharealike", "noncommercial", "noderivatives"}
WHOLE_LICENSE = 100
# What stands between the licenses of a list.
LISTED = re.compile(r"[\s,;/|()&+-]*")
CONTINUES = "\N{HORIZONTAL ELLIPSIS}"
# Words that may differ, as a share of the template's words.
MAX_DIFFERENCE = 0.1
# Lengths of the runs of words that are looked up.
RUNS = (1, 2, 3, 4, 5, 8)
_NOTICE = "array<struct<license:string,start:int,end:int,saved_bytes:int,missing:array<string>,added:array<string>>>"


def wording_difference(template: list[str], words: list[str]) -> tuple[int, int, list[str], list[str]]:
    """Best place of the template in ``words``: first word, end, words missing, words added."""
    blocks = [b for b in SequenceMatcher(None, template, words, autojunk=False).get_matching_blocks() if b.size]
    # A stray word at either side that costs more added words than it matches is no part of the notice.
    while len(blocks) > 1 and blocks[0].size < blocks[1].b - blocks[0].b - blocks[0].size:
        del blocks[0]
    while len(blocks) > 1 and blocks[-1].size < blocks[-1].b - blocks[-2].b - blocks[-2].size:
        del blocks[-1]
    if not blocks:
        return 0, 0, template, []
    first, end = blocks[0].b, blocks[-1].b + blocks[-1].size
    matched = {i for b in blocks for i in range(b.a, b.a + b.size)}
    used = {i for b in blocks for i in range(b.b, b.b + b.size)}
    return (first, end, [w for i, w in enumerate(template) if i not in matched],
            [words[i] for i in range(first, end) if i not in used])


def _spelled(text: str) -> str:
    return text.lower().replace("licence", "license")


class Template:
    """One wording of a license's notice. If it starts with an ellipsis, it counts only right after another notice."""

    def __init__(self, license: str, text: str):
        self.license, self.text = license, _spelled(text)
        self.words = WORD.findall(self.text)
        self.counts = Counter(self.words)
        self.continues = text.startswith(CONTINUES)
        self.allowed = int(MAX_DIFFERENCE * len(self.words))
        # So few differences leave a run of at least this many words untouched.
        whole = -(-(len(self.words) - self.allowed) // (self.allowed + 1))
        self.run = max(n for n in RUNS if n <= whole)
        self._primed = None

    def allows(self, missing: list[str], added: list[str]) -> bool:
        """Whether a text with these differences is still this notice."""
        differing = missing + added
        return len(differing) <= self.allowed and FAMILY.isdisjoint(differing) and (
            len(self.words) >= WHOLE_LICENSE or not any(c.isdigit() for w in differing for c in w))

    def saved_bytes(self, stretch: bytes, alone: int) -> int:
        """Bytes the template saves on a stretch that takes ``alone`` bytes without it."""
        if self._primed is None:
            self._primed = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(
                self.text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))
        return alone - len(self._primed.compress(stretch))


class NoticeFinder:
    """Finds notices of the given templates in whole texts."""

    def __init__(self, templates: dict[str, str | Iterable[str]]):
        self.plain = zstandard.ZstdCompressor(level=3)
        # Run length -> run of words -> where templates have it.
        self.runs = defaultdict(lambda: defaultdict(list))
        for license, texts in templates.items():
            for text in [texts] if isinstance(texts, str) else texts:
                template = Template(license, text)
                # A short notice must be there word by word, so its first run is enough.
                last = len(template.words) - template.run if template.allowed else 0
                for i in range(last + 1):
                    self.runs[template.run][tuple(template.words[i:i + template.run])].append((template, i))

    def _starts(self, words: list[str]) -> dict[Template, set[int]]:
        """Words at which each template may start, as told by the runs it shares with the text."""
        starts = defaultdict(set)
        for length, known in self.runs.items():
            if known.keys().isdisjoint(zip(*(words[i:] for i in range(length)))):
                continue
            for at, run in enumerate(zip(*(words[i:] for i in range(length)))):
                for template, i in known.get(run, ()):
                    starts[template].add(at - i)
        return starts

    def _stretches(self, words: list[str]) -> Iterator[tuple[Template, int, int]]:
        """Templates with the first word and end of the stretch that may hold them."""
        for template, starts in self._starts(words).items():
            ordered, slack = sorted(starts), template.allowed
            first = ordered[0]
            for start, following in zip(ordered, [*ordered[1:], None]):
                if following is None or following - first > slack:
                    yield template, max(0, first - slack), min(len(words), start + len(template.words) + slack)
                    first = following

    def _accepted(self, text: str) -> Iterator[tuple]:
        """Every template that passes the wording check, at each of its places."""
        if not self._starts(WORD.findall(_spelled(text))):
            return
        places = list(WORD.finditer(text))
        words = [_spelled(p[0]) for p in places]
        by_stretch = defaultdict(list)
        for template, first, end in self._stretches(words):
            # Words that the stretch lacks are missing in any alignment.
            if (template.counts - Counter(words[first:end])).total() <= template.allowed:
                by_stretch[first, end].append(template)
        for (first, end), templates in by_stretch.items():
            stretch = _spelled(text[places[first].start():places[end - 1].end()]).encode()
            alone = len(self.plain.compress(stretch))
            for template in templates:
                saved = template.saved_bytes(stretch, alone)
                # A short notice is compared word by word anyway, and may be too short to compress.
                if saved <= 0 and template.allowed:
                    continue
                at, to, missing, added = wording_difference(template.words, words[first:end])
                start, stop = places[first + at].start(), places[first + to - 1].end()
                if not template.allows(missing, added) or (
                        not template.allowed and SENTENCE_END.search(text, start, stop)):
                    continue
                explained = len(template.words) - 2 * len(missing) - len(added)
                yield template.continues, -explained, -saved, template.license, start, stop, missing, added

    def find(self, text: str) -> list[dict]:
        """Notices in order of their place; none overlap."""
        kept = []

        def keep(saved, license, start, end, missing, added, continues=False):
            i = bisect(kept, start, key=lambda k: k["start"])
            free = (i == 0 or kept[i - 1]["end"] <= start) and (i == len(kept) or end <= kept[i]["start"])
            if free and (not continues or i > 0 and LISTED.fullmatch(text, kept[i - 1]["end"], start)):
                kept.insert(i, {"license": license, "start": start, "end": end, "saved_bytes": -saved,
                                "missing": missing, "added": added})

        accepted = sorted(self._accepted(text))
        for continues, _, *notice in accepted:
            if not continues:
                keep(*notice)
        # The rest of each list, from left to right.
        for _, _, *notice in sorted((a for a in accepted if a[0]), key=lambda a: (a[4], a[1:])):
            keep(*notice, continues=True)
        return kept


def known_templates() -> dict[str, list[str]]:
    """The recommended notices and all other wordings of each license, each wording once."""
    more = wordings()
    texts = {license: [*([TEMPLATES[license]] if license in TEMPLATES else []), *more.get(license, [])]
             for license in {**TEMPLATES, **more}}
    return {license: list({" ".join(WORD.findall(_spelled(t))) + t[:1] * t.startswith(CONTINUES): t for t in reversed(ts)}.values())
            for license, ts in texts.items()}


def find_notices(docs: DataFrame, text: str = "text", output: str = "notices",
                 templates: dict[str, str | Iterable[str]] | None = None) -> DataFrame:
    """Add the license notices of every whole text, in order of their place.

    ``templates`` has one or more wordings of each license's notice, by default
    all that are known. Null, empty and unlicensed texts get an empty array.
    """
    known = known_templates() if templates is None else templates

    @F.arrow_udf(_NOTICE)
    def notices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = NoticeFinder(known)
        kind = pa.list_(pa.struct([
            ("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("saved_bytes", pa.int32()),
            ("missing", pa.list_(pa.string())), ("added", pa.list_(pa.string()))]))
        for texts in batches:
            yield pa.array([finder.find(t.as_py() or "") for t in texts], kind)

    return docs.withColumn(output, notices(F.col(text)))
