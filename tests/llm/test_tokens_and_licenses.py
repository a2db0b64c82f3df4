"""Token attribution against a token-by-token count, and license notices in made-up texts."""

import os
import time

import tiktoken

from textlens.llm.licenses import license_notices
from textlens.llm.token_counts import PATTERN, Counter, read_ranks, section_tokens


def test_tokens_belong_to_the_section_they_begin_in(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    # Made up: line breaks in a row, at the ends and inside tokens, characters of several bytes, nulls and a repeated id.
    texts = ["one line", "a\n\n\nb  \n  c\n", "\n", "", None, "é😀\n中文\r\n\n x", "word " * 30_000 + "\n\n\n!", "\n\n\n\n\n\nx"]
    docs = spark.createDataFrame([(i // 2, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, section int")
    want = []
    for i, text in enumerate(texts):
        lines = (text or "").encode().splitlines(keepends=True) if "\r" not in (text or "") else [x + b"\n" for x in text.encode().split(b"\n")[:-1]] + [text.encode().split(b"\n")[-1]]
        ends = [sum(map(len, lines[: k + 1])) for k in range(len(lines))] or [0]
        counts, crossing, at = [0] * len(ends), [0] * len(ends), 0
        for token in encoding.encode_ordinary(text or ""):
            size = len(encoding.decode_single_token_bytes(token))
            k = next(k for k, end in enumerate(ends) if at < end)
            counts[k] += 1
            for j in range(k, len(ends)):
                crossing[j] += at < ends[j] < at + size
            at += size
        sizes = [b - a for a, b in zip([0, *ends], ends)]
        want += [(i // 2, k, *x) for k, x in enumerate(zip(sizes, counts, crossing, strict=True))]
    assert sorted(map(tuple, section_tokens(docs, path).collect())) == sorted(want)
    assert section_tokens(docs.limit(0), path).count() == 0


def test_notices_are_told_apart_by_their_wording(spark):
    # Made up: notices in running text, slightly reworded ones, and sentences that only mention licensing.
    texts = {
        "Some prose. Released under the MIT License.\nMore prose.": [("MIT", 12)],
        "This work is licensed under the GNU General Public License, version 2.": [("GPL-2.0", 0)],
        "This file is licensed under the GNU General Public License version 3.": [("GPL-3.0", 0)],
        "Licensed under CC BY-NC 4.0.\nLicensed under CC BY 4.0.": [("CC-BY-NC-4.0", 0), ("CC-BY-4.0", 29)],
        "Licensed under CC BY-NC 3.0.": [],
        "My driving license expired.": [],
        "": [],
        None: [],
    }
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, notices int")
    got = {r.text: [(n.license, n.start) for n in r.notices] for r in license_notices(docs).collect()}
    assert got == texts
    assert license_notices(docs.limit(0)).count() == 0


def test_common_forms_of_notices_are_found(spark):
    # Made up: documents around the usual names, headers, tags and permission texts, broken into lines and comments.
    gpl = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {}General Public License as published by\n# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version.\n"
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
    endorse = "3. Neither the name of Acme may be used to endorse or promote products\nderived from this software without specific prior written permission."
    texts = {
        mit: ["MIT"], bsd: ["BSD-2-Clause"], bsd + endorse: ["BSD-3-Clause"],
        gpl.format("", 3): ["GPL-3.0-or-later"], gpl.format("Lesser ", 2.1): ["LGPL-2.1-or-later"],
        "This work is licensed under the GNU General Public License, version 3\nor later.": ["GPL-3.0-or-later"],
        "Under the GPLv2+ or the GNU GPL version 3.": ["GPL-2.0-or-later", "GPL-3.0"],
        "// SPDX-License-Identifier: MIT\nint x;": ["MIT"],
        "SPDX-License-Identifier: (Apache-2.0 OR GPL-2.0-only WITH Classpath-exception-2.0)": ["Apache-2.0", "GPL-2.0-only"],
        "Shared under a Creative Commons Attribution 4.0\nInternational License.": ["CC-BY-4.0"],
        "Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License": ["CC-BY-NC-SA-3.0"],
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file': ["Apache-2.0"],
        "subject to the terms of the Mozilla Public License, v. 2.0.": ["MPL-2.0"],
        "They summit licenses and permission to use the hall.": [],
        "This is not released under the MIT License.": [],
        "We compared the MIT License with the GPL version 3 in class.": [],
        "# MIT License\n\nCopyright Acme": ["MIT"],
        # Other words between the parts, however many, and one text right after another.
        bsd.replace("2. Redis", "word " * 500 + "2. Redis") + "\n" + bsd + endorse: ["BSD-2-Clause", "BSD-3-Clause"],
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: [n.license for n in r.notices] for r in license_notices(docs).collect()} == texts


def test_permission_texts_are_told_apart_clause_by_clause(spark):
    # Made up: permission texts with a few words changed, with restrictions added, cut short, and one after another.
    isc = "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted"
    proviso = ", provided that the above\ncopyright notice and this permission notice appear in all copies."
    zlib = "Permission is granted to anyone to use this software for any purpose,\n * including commercial applications, and to alter it and redistribute it\n * freely, subject to the following restrictions:"
    head = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n"
    binary = "* Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.\n"
    cases = {
        isc + proviso: [("ISC", [], [])],
        isc + ".": [("0BSD", [], [])],
        isc.replace("and/or distribute", "and distribute") + proviso: [("ISC", ["or"], [])],
        isc.replace("hereby", "not") + ".": [],
        "/* " + zlib: [("Zlib", [], [])],
        zlib.replace("including", "excluding"): [],
        head: [],
        binary: [],
        head + binary.replace("the documentation", "the manual"): [("BSD-2-Clause", ["documentation"], ["manual"])],
        "This is free and unencumbered software released into the public domain.\n" + isc + ".": [("Unlicense", [], []), ("0BSD", [], [])],
        "Ask for permission to use the hall. Redistribution of leaflets is permitted.": [],
    }
    docs = spark.createDataFrame([(t,) for t in cases], "text string")
    found = license_notices(docs).collect()
    assert {r.text: [(n.license, n.missing, n.added) for n in r.notices] for r in found} == cases
    assert all(n.notice == r.text[n.start :][: len(n.notice)] and n.saved > 0.5 for r in found for n in r.notices)


def test_notices_in_long_and_repeated_texts(spark):
    # Made up: openings of a permission text that never goes on, and rows delivered twice.
    opening = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    rows = [(1, opening * 5000), (2, "word " * 500_000 + "Released under the MIT License."), (2, "word " * 500_000 + "Released under the MIT License.")]
    started = time.monotonic()
    found = license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, [n.license for n in r.notices]) for r in found) == [(1, []), (2, ["MIT"]), (2, ["MIT"])]
    assert time.monotonic() - started < 60


def test_very_long_white_space(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    counter = Counter(read_ranks(path))
    for text in ("a" + " " * 20_000 + "b", "x\n" + "\n\t " * 9000, " " * 12_000):
        assert counter.encode(text) == counter.encoding.encode_ordinary(text)
    docs = spark.createDataFrame([(1, "a" + " " * 5_000_000 + "b")], "doc_id long, text string")
    assert section_tokens(docs, path).first().n_bytes == 5_000_002
