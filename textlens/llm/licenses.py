"""License notices, found by conditional compression.

A sentence that mentions licensing is a candidate. It is compressed alone and
again with each known notice as a raw zstandard dictionary. The notices that
save most bytes are compared with it word by word, best first, and the first
whose wording agrees is reported together with the exact differences. Words
that tell licenses apart, such as names and version numbers, must all agree.

Permission texts such as MIT or BSD are found in the same way, clause by clause.
A clause may run over many lines and comment marks, and a few of its words may
differ. The clauses that follow each other make up the license: BSD with three
clauses is the one with two and a further sentence.

License names and file headers are found by their words, whatever the case, line
breaks and comment marks between them, and SPDX tags by their form. A name alone is
no notice: it must be a line of its own, or its sentence must say that something is
under that license.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from textlens.session import ship_package

# Short notices as projects and publishers write them, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-2-Clause": "Released under the BSD 2-Clause License.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This work is licensed under the Mozilla Public License, version 2.0.",
}

# Clauses of permission texts, by what they do.
CLAUSES = {
    "MIT grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"),"
                 " to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,"
                 " and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "MIT notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "Boost grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation"
                   " covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works"
                   " of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following",
    "BSD grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "BSD binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer"
                  " in the documentation and/or other materials provided with the distribution",
    "BSD advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement",
    "BSD endorsement": "may be used to endorse or promote products derived from this software without specific prior written permission",
    "ISC grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,"
                 " provided that the above copyright notice and this permission notice appear in all copies",
    "0BSD grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "Zlib grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely,"
                  " subject to the following restrictions",
    "Unlicense grant": "This is free and unencumbered software released into the public domain",
}
# The clauses of each permission text. The first one opens it, and of two texts that agree the one with more clauses counts.
PERMISSIONS = {
    "BSD-4-Clause": ("BSD grant", "BSD binary", "BSD advertising", "BSD endorsement"),
    "BSD-3-Clause": ("BSD grant", "BSD binary", "BSD endorsement"),
    "BSD-2-Clause": ("BSD grant", "BSD binary"),
    "MIT": ("MIT grant", "MIT notice"),
    "BSL-1.0": ("Boost grant",),
    "ISC": ("ISC grant",),
    "0BSD": ("0BSD grant",),
    "Zlib": ("Zlib grant",),
    "Unlicense": ("Unlicense grant",),
}


def _forms() -> list[tuple[str, str]]:
    """SPDX identifiers with names and headers; ``~`` stands for a space that may lack."""
    forms = [
        ("MIT", "MIT License"),
        ("ISC", "ISC License"),
        ("BSL-1.0", "Boost Software License Version 1.0"),
        ("BSL-1.0", "Boost Software License 1.0"),
        ("CC0-1.0", "CC0 1.0 Universal"),
        ("CC0-1.0", "Creative Commons Zero v1.0 Universal"),
    ]
    for n, other in (("2", "Simplified"), ("3", "New"), ("3", "Modified")):
        forms += [(f"BSD-{n}-Clause", name) for name in (f"BSD {n} Clause License", f"{n} Clause BSD License", f"{other} BSD License")]
    for license_id, name in (("Apache-2.0", "Apache"), ("MPL-2.0", "Mozilla Public")):
        forms += [(license_id, f"{name} License {v}") for v in ("2.0", "Version 2.0", "v 2.0", "v2.0", "Version 2")] + [(license_id, f"{name} 2.0 License")]

    for code, rights in (
        ("BY", "Attribution"), ("BY-SA", "Attribution Share~Alike"), ("BY-NC", "Attribution Non~Commercial"), ("BY-ND", "Attribution No~Derivatives"), ("BY-ND", "Attribution No~Derivs"),
        ("BY-NC-SA", "Attribution Non~Commercial Share~Alike"), ("BY-NC-ND", "Attribution Non~Commercial No~Derivatives"), ("BY-NC-ND", "Attribution Non~Commercial No~Derivs"),
    ):
        for v, reach in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"), ("1.0", "Generic")):
            ends = (v, f"{v} {reach}", f"{v} License", f"{v} {reach} License", f"License {v}", f"License Version {v}")
            forms += [(f"CC-{code}-{v}", f"Creative Commons {rights} {end}") for end in ends]

    for code, name, versions in (
        ("GPL", "General Public License", ("1.0", "2.0", "3.0")), ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
        ("LGPL", "Library General Public License", ("2.0",)), ("AGPL", "Affero General Public License", ("3.0",)),
    ):
        published = f"GNU {name} as published by the Free Software Foundation"
        for version in versions:
            for v in {version, version.removesuffix(".0")}:
                plain = [f"{n} {mark}{v}" for n in (f"GNU {name}", code, f"GNU {code}") for mark in ("", "v", "version ")] + [f"{code}v{v}"]
                forms += [(f"{code}-{version}", x) for x in (*plain, f"version {v} of the GNU {name}", f"{published} version {v}", f"{published} either version {v}")]
                later = [f"{x} {end}" for x in plain for end in ("or later", "or newer", "or any later version", "or at your option any later version")] + [f"{x}+" for x in plain]
                later += [f"version {v} {end} of the GNU {name}" for end in ("or later", "or any later version")]
                later += [f"{published} {which} {v} {of}or at your option any later version" for which in ("version", "either version") for of in ("", "of the License ")]
                forms += [(f"{code}-{version}-or-later", x) for x in later]
    return sorted(forms, key=lambda form: (-len(form[1]), form))


def _pattern(form: str) -> str:
    """``form`` as an expression that allows anything but letters and digits between its words."""
    words = [re.escape(w).replace(r"\~", r"[\W_]*") + r"[\W_]+" for w in form.split()]
    return "".join(words).removesuffix(r"[\W_]+")


# By their first word, as trying every form at every word would take too long.
FORMS: dict[str, list[tuple[str, str]]] = {}
for _form in _forms():
    FORMS.setdefault(re.match(r"[^\W_]+", _form[1])[0].lower(), []).append(_form)
FORM = {
    first: re.compile("(?:" + "|".join(f"({_pattern(form)})" for _, form in forms) + r")(?![^\W_]|\.\d|\+)", re.IGNORECASE)
    for first, forms in FORMS.items()
}
FIRST = re.compile(rf"(?<![^\W_])(?:{'|'.join(FORMS)})(?![^\W_])", re.IGNORECASE | re.ASCII)
# What makes a name in a sentence a notice, and what takes that back. Both stand before the name.
GRANT = re.compile(r"\b(?:under|licen[cs]ed|licen[cs]e\s*[:=]|terms of|released|distributed|available|dedicated|governed by|covered by)", re.IGNORECASE)
DENIAL = re.compile(r"\b(?:not|never|neither|nor|without|no longer|cannot)\b|n['’]t\b", re.IGNORECASE)
SENTENCE_START = re.compile(r"[.!?]\s+|\n\s*\n|\A")
SPDX_ID = r"[A-Za-z0-9](?:[\w.+-]*[\w+])?"
SPDX_TAG = re.compile(rf"SPDX-License-Identifier:[ \t]*(\(*{SPDX_ID}(?:\)*[ \t]+(?:AND|OR|WITH)[ \t]+\(*{SPDX_ID})*\)*)")
CLAUSE_CUE = re.compile(r"permission|permitted|redistribution|advertising materials|unencumbered", re.IGNORECASE)
# A clause ends where a sentence or a list's heading does, or at an empty line, which may hold a comment mark.
CLAUSE_END = re.compile(r"[.:;!?](?=\s)|\n[^\w\n]*\n")
CUE = re.compile(r"licen[cs]|public domain|creative commons|GPL|CC0|redistribution and use|permission to use", re.IGNORECASE)
SENTENCE = re.compile(r"(?<=[.!?])\s+|\n+")
WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
# Words that notices of different licenses share; they may differ from a template's.
WORDING = {*"a an and are be by code content dedicated distributed document file is it licence licensed license made material of program project released source software terms text the this to under use version work".split()}

# Words that turn a clause into another one.
RESTRICTING = {*"except excluding never no non non-commercial noncommercial not only unless".split()}

FOUND = "array<struct<license:string,start:long,notice:string,saved:double,missing:array<string>,added:array<string>>>"
FOUND_ARROW = pa.list_(pa.struct([
    ("license", pa.string()), ("start", pa.int64()), ("notice", pa.string()), ("saved", pa.float64()),
    ("missing", pa.list_(pa.string())), ("added", pa.list_(pa.string())),
]))


class NoticeFinder:
    def __init__(self, notices: dict[str, str], least_saved: float = 0.25, forms: bool = True):
        self.least_saved, self.forms = least_saved, forms
        self.words = {name: WORD.findall(text.lower()) for name, text in notices.items()}
        self.plain = zstandard.ZstdCompressor(level=19, write_content_size=False)
        self.given = {}
        for name, text in notices.items():
            self.given[name] = self._given(text)
        self.known: dict[str, dict | None] = {}
        self.clauses = {name: WORD.findall(text.lower()) for name, text in CLAUSES.items()}
        self.clause_given = {name: self._given(" ".join(words)) for name, words in self.clauses.items()}
        self.clause_bytes = {name: len(self.plain.compress(" ".join(words).encode())) for name, words in self.clauses.items()}
        self.known_clauses: dict[str, tuple | None] = {}

    @staticmethod
    def _given(text: str) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(text.lower().encode().ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(level=19, dict_data=dictionary, write_content_size=False)

    def judge(self, sentence: str) -> dict | None:
        """The license that a sentence gives notice of, with its exact differences from the known wording."""
        data = sentence.lower().encode()
        alone = len(self.plain.compress(data))
        saved = {name: 1 - len(c.compress(data)) / alone for name, c in self.given.items()}
        said = WORD.findall(sentence.lower())
        for name in sorted(saved, key=lambda n: (-saved[n], n)):
            if saved[name] < self.least_saved:
                break
            steps = [s for s in SequenceMatcher(None, self.words[name], said, autojunk=False).get_opcodes() if s[0] != "equal"]
            missing = [w for _, a, b, _, _ in steps for w in self.words[name][a:b]]
            added = [w for _, _, _, a, b in steps for w in said[a:b]]
            if WORDING.issuperset(missing) and WORDING.issuperset(added):
                return {"license": name, "notice": sentence, "saved": saved[name], "missing": missing, "added": added}
        return None

    def find(self, text: str) -> list[dict]:
        if not (CUE.search(text) or self.forms and CLAUSE_CUE.search(text)):
            return []
        stated = self._stated(text) if self.forms else []
        # A sentence says more than the name in it, and a form that goes on after the sentence says more than both.
        inside = lambda form, notice: form["start"] < notice["start"] + len(notice["notice"]) and notice["start"] < form["start"] + len(form["notice"])
        end = lambda notice: notice["start"] + len(notice["notice"])
        sentences = [s for s in self._sentences(text) if not any(inside(f, s) and end(f) > end(s) for f in stated)]
        return sorted(sentences + [f for f in stated if not any(inside(f, s) for s in sentences)], key=lambda n: n["start"])

    def _stated(self, text: str) -> list[dict]:
        """Names, headers, permission texts and SPDX tags; a tag with several licenses gives one notice for each."""
        found, tags = [], []
        for m in SPDX_TAG.finditer(text):
            tags.append(m.span())
            for name in re.findall(SPDX_ID, re.sub(rf"\bWITH[ \t]+{SPDX_ID}", "", m[1])):
                if name not in ("AND", "OR"):
                    found.append({"license": name, "start": m.start(), "notice": m[0], "saved": 0.0, "missing": [], "added": []})
        texts = self._permission_texts(text)
        found += texts
        taken = tags + [(t["start"], t["start"] + len(t["notice"])) for t in texts]
        done = 0
        for opening in FIRST.finditer(text):
            first = opening[0].lower()
            if opening.start() >= done and (m := FORM[first].match(text, opening.start())) and not any(a <= m.start() < b for a, b in taken):
                done = m.end()
                name, form = FORMS[first][m.lastindex - 1]
                if "as published by" in form or self._grants(text, *m.span()):
                    found.append({"license": name, "start": m.start(), "notice": m[0], "saved": self._saved(form, m[0]), "missing": [], "added": []})
        return found

    def _saved(self, form: str, said: str) -> float:
        data = said.lower().encode()
        return 1 - len(self._given(form).compress(data)) / len(self.plain.compress(data))

    @staticmethod
    def _grants(text: str, start: int, end: int) -> bool:
        """Whether a license's name is a line of its own or belongs to a sentence that puts something under it."""
        line = text[text.rfind("\n", 0, start) + 1 : start] + text[end : (text.find("\n", end) + 1 or len(text) + 1) - 1]
        if {w.lower() for w in WORD.findall(line)} <= {"the", "a", "license", "licence"}:
            return True
        # A sentence may run over lines; what stands further off than a thousand characters isn't said of this name.
        before = text[max(0, start - 1000) : start]
        before = before[max((m.end() for m in SENTENCE_START.finditer(before)), default=0) :]
        return bool(GRANT.search(before)) and not DENIAL.search(before)

    def judge_clause(self, said: str) -> tuple | None:
        """The clause that a sentence holds: its name, where it starts and ends, and the words missing and added."""
        places = list(WORD.finditer(said))
        words = [m[0].lower() for m in places]
        data = " ".join(words).encode()
        alone = len(self.plain.compress(data))
        saved = {name: alone - len(c.compress(data)) for name, c in self.clause_given.items()}
        for name in sorted(saved, key=lambda n: (-saved[n], n)):
            if saved[name] < self.clause_bytes[name] / 2:
                continue
            known = self.clauses[name]
            steps = SequenceMatcher(None, known, words, autojunk=False).get_opcodes()
            equal = [i for i, step in enumerate(steps) if step[0] == "equal"]
            if not equal:
                continue
            # What the sentence says before and after the clause is its own.
            first, last = steps[equal[0]][3], steps[equal[-1]][4]
            missing = [w for kind, a, b, _, _ in steps if kind != "equal" for w in known[a:b]]
            added = [w for kind, _, _, a, b in steps[equal[0] : equal[-1]] if kind != "equal" for w in words[a:b]]
            if 4 * max(len(missing), len(added)) <= len(known) and not RESTRICTING.intersection(missing + added):
                return name, places[first].start(), places[last - 1].end(), missing, added
        return None

    def _clauses(self, text: str) -> Iterator[tuple]:
        """Every clause of a permission text, in order, with its place in ``text``."""
        start = 0
        for end, after in [*(m.span() for m in CLAUSE_END.finditer(text)), (len(text), len(text))]:
            said = text[start:end]
            if CLAUSE_CUE.search(said):
                if said not in self.known_clauses:
                    if len(self.known_clauses) > 10_000:
                        self.known_clauses.clear()
                    self.known_clauses[said] = self.judge_clause(said)
                if clause := self.known_clauses[said]:
                    name, first, last, missing, added = clause
                    yield name, start + first, start + last, missing, added
            start = after

    def _permission_texts(self, text: str) -> list[dict]:
        """Permission texts: an opening clause and those that follow it before the next opening, with any words in between."""
        openings = {clauses[0] for clauses in PERMISSIONS.values()}
        groups: list[list[tuple]] = []
        for clause in self._clauses(text):
            if clause[0] in openings:
                groups.append([])
            if groups:
                groups[-1].append(clause)
        found = []
        for group in groups:
            names = {clause[0] for clause in group}
            license_id = next((name for name, clauses in PERMISSIONS.items() if names.issuperset(clauses)), None)
            if license_id is None:
                continue
            parts = [next(c for c in group if c[0] == name) for name in PERMISSIONS[license_id]]
            start, end = group[0][1], max(c[2] for c in parts)
            between = zip(group, group[1:], strict=False)
            added = [w for c in parts for w in c[4]] + [w for a, b in between if b[2] <= end for w in WORD.findall(text[a[2] : b[1]].lower())]
            known = " ".join(CLAUSES[c[0]] for c in parts)
            found.append({"license": license_id, "start": start, "notice": text[start:end], "saved": self._saved(known, text[start:end]),
                          "missing": [w for c in parts for w in c[3]], "added": added})
        return found

    def _sentences(self, text: str) -> list[dict]:
        found = []
        start = 0
        for end, after in [*(m.span() for m in SENTENCE.finditer(text)), (len(text), len(text))]:
            sentence = text[start:end].strip()
            if CUE.search(sentence):
                if sentence not in self.known:
                    if len(self.known) > 10_000:
                        self.known.clear()
                    self.known[sentence] = self.judge(sentence)
                if notice := self.known[sentence]:
                    found.append({**notice, "start": text.index(sentence, start)})
            start = after
        return found


def license_notices(docs: DataFrame, notices: dict[str, str] | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``notices``: every license notice in the whole text, in order.

    Each has ``license``, the character where it starts, its wording, the share
    of bytes ``saved``, and the words ``missing`` from and ``added`` to the known
    wording. SPDX tags save nothing, as they have no wording. With ``notices``
    of your own, only those are looked for. Texts that are null, empty or without
    notices get an empty array. A column ``notices`` is replaced. Rows are
    independent, and an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    known = notices or NOTICES

    @arrow_udf(FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = NoticeFinder(known, forms=not notices)
        for batch in batches:
            yield pa.array([finder.find(t.as_py() or "") for t in batch], FOUND_ARROW)

    return docs.withColumn("notices", find(F.col(text)))
