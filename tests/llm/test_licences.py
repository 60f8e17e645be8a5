"""Licences that share most of their wording are told apart by the clauses that differ."""

import pytest

from floorline.llm import licences

GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so"""
KEEP_NOTICE = """, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
AS_IS = """

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED."""
TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
   may be used to endorse or promote products derived from this software without
   specific prior written permission.
"""
GNU = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU {}General Public License as published by
the Free Software Foundation, either version {} of the License, or
(at your option) any later version."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
CASES = [
    (GRANT + KEEP_NOTICE + AS_IS, {"MIT"}),
    (GRANT + "." + AS_IS, {"MIT-0"}),
    (TWO_CLAUSES + AS_IS, {"BSD-2-Clause"}),
    (TWO_CLAUSES + NO_ENDORSEMENT + AS_IS, {"BSD-3-Clause"}),
    (TWO_CLAUSES + AS_IS + "\n\nAnother part:\n\n" + TWO_CLAUSES + NO_ENDORSEMENT + AS_IS, {"BSD-2-Clause", "BSD-3-Clause"}),
    (GNU.format("", "3"), {"GPL-3.0-or-later"}),
    (GNU.format("", "2"), {"GPL-2.0-or-later"}),
    (GNU.format("Lesser ", "3"), {"LGPL-3.0-or-later"}),
    (GNU.format("Lesser ", "2.1"), {"LGPL-2.1-or-later"}),
    (GNU.format("Affero ", "3"), {"AGPL-3.0-or-later"}),
    (ISC, {"ISC"}),
    ("// SPDX-License-Identifier: MIT", {"MIT"}),
    ("/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note OR BSD-2-Clause) */", {"GPL-2.0-only", "BSD-2-Clause"}),
    ("You need a permission to use the garden on Sundays.", set()),
]


@pytest.mark.parametrize("text, expected", CASES)
@pytest.mark.parametrize("mark", ["", "# ", " * "])
def test_licences_are_told_apart(text, expected, mark):
    own = "\n".join(mark + line for line in text.split("\n"))
    assert set(licences.notices_in(f"A file of ours.\n\n{own}\n\nint main();")) == expected


def test_notices_of_odd_rows(spark):
    """Made-up rows: NULLs, empty and repeated texts, another column named like a result."""
    schema = "doc_id long, text string, licence string"
    rows = [(1, None, "x"), (2, "", "x"), (3, CASES[1][0], None), (3, CASES[1][0], None), (None, ISC, "x"), (4, "word " * 50_000 + "\n" + ISC, "x")]
    found = licences.licence_notices(spark.createDataFrame(rows, schema)).collect()
    assert sorted(((r["doc_id"] or 0, r["licence"]) for r in found)) == [(0, "ISC"), (3, "MIT-0"), (3, "MIT-0"), (4, "ISC")]
    assert licences.licence_notices(spark.createDataFrame([], schema)).count() == 0
