"""Licence notices: wordings that the training did not see, and ordinary text."""

from __future__ import annotations

from reportforge.llm.licenses import scan_licenses
from tests.llm.rows import documents

# Wordings that are not among the training notices, with their family.
HELD_OUT = {
    "This program is licensed under the GNU General Public License, version 3.": "gpl",
    "Licensed under the Apache License, Version 2.0; see the file LICENSE.": "apache",
    "The code is released under the MIT License.": "mit",
    "These photos are licensed under CC BY-NC 4.0.": "cc-by-nc",
    "All text is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
    "This library is licensed under the GNU Lesser General Public License, version 2.1.": "lgpl",
    "Our tool is licensed under the BSD license.": "bsd",
    "The parser is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
    "This server is licensed under the GNU Affero General Public License, version 3.": "agpl",
    "SPDX-License-Identifier: AGPL-3.0-or-later": "agpl",
    "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice appear in all copies.": "isc",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO': "mit",
    "The maps are licensed under CC BY-NC-SA 3.0.": "cc-by-nc-sa",
}
# Licences that no training notice has, in the words that other licences use as well.
UNLISTED = [
    "SPDX-License-Identifier: Zlib",
    "SPDX-License-Identifier: Artistic-2.0",
    "Released under the Artistic License 2.0.",
    'Licensed under the Educational Community License, Version 2.0 (the "License"); you may not use this file except in '
    "compliance with the License.",
    "This font is licensed under the SIL Open Font License, Version 1.1.",
]
ORDINARY = [
    "The general public may visit the house under the guidance of a local historian.",
    "She got her pilot's license in the spring and flew to the coast.",
    "Version two of the plan was released to the press on Monday.",
    "A free and open discussion of the work followed, with bread and wine.",
]


def test_held_out_notices_and_ordinary_text(spark):
    filler = "The mill stands by the water, and its wheel has been turning for two hundred years."
    rows = [(i, f"{filler}\n{text}\n{filler}") for i, text in enumerate(HELD_OUT)]
    rows += [(100 + i, text) for i, text in enumerate(ORDINARY)] + [(200, None), (201, ""), (None, "Licensed under CC BY 4.0.")]
    got = scan_licenses(documents(spark, rows)).collect()
    texts = dict(rows)
    for r in got:
        assert (texts[r.doc_id][r.start : r.start + r.length]).count("\n") == 0 and r.length > 0
    families = {r.doc_id: r.family for r in got}
    right = sum(families.get(i) == family for i, family in enumerate(HELD_OUT.values()))
    assert right >= len(HELD_OUT) - 1
    assert not {d for d in families if d is not None and d >= 100}
    assert families[None] == "cc-by"


# Openings of the usual headers, wrapped as in source files.
WRAPPED = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:""",
    "gpl": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "lgpl": """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.""",
    "bsd": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:""",
}


def test_wrapped_notices_are_found_whole(spark):
    rows = []
    for family, notice in WRAPPED.items():
        for before, mark, after in (("", "", ""), ("#!/bin/sh\n#\n", "# ", "\n#\nrun it"), ("/*\n", " * ", "\n */\nint x;")):
            rows.append((len(rows), before + mark + notice.replace("\n", "\n" + mark) + after, family))
    got = scan_licenses(documents(spark, rows)).collect()
    found = {r.doc_id: (r.family, r.start, r.length) for r in got}
    assert len(got) == len(rows)
    for i, text, family in rows:
        start = text.index(WRAPPED[family][:12])
        end = text.index(WRAPPED[family][-8:]) + 8
        assert found[i] == (family, start, end - start)


def test_unlisted_licenses_are_unknown(spark):
    got = scan_licenses(documents(spark, list(enumerate(UNLISTED)))).collect()
    assert {r.doc_id: r.family for r in got} == dict.fromkeys(range(len(UNLISTED)), "unknown")


def test_repeated_rows_long_texts_and_any_partitions(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    words = "the mill stands by the water under the old bridge "
    rows = [(1, notice), (1, notice), (2, words * 20_000 + "\n" + notice), (3, words * 5)]
    rows += [(10 + i, f"{words}{i}") for i in range(500)]
    docs = documents(spark, rows)
    first, again = (sorted(map(tuple, scan_licenses(docs.repartition(n)).collect())) for n in (2, 7))
    assert first == again
    assert [(r[0], r[1], r[4]) for r in first] == [(1, 0, "apache"), (1, 0, "apache"), (2, 1, "apache")]


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
