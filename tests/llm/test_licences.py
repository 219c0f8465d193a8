"""Tests for licence detection on reformatted and modified texts. Copyright holders are fictional."""

from __future__ import annotations

import random
import re
import textwrap

import pytest

from grantscope.llm.known_licences import (
    ALL_RIGHTS_RESERVED,
    OFFICIAL_TEXTS,
    FULL_TEXTS,
    load_official_text,
)
from grantscope.llm.licences import scan_licences
from tests.llm.corpus import create_documents_df, create_df, prose
from tests.support import get_physical_plan, rows

MIT = FULL_TEXTS["MIT"]
BSD = FULL_TEXTS["BSD-3-Clause"]


def without_appendix(text: str) -> str:
    return re.split("END OF TERMS AND CONDITIONS|Exhibit A - ", text)[0]


def rewrap_text(text: str) -> str:
    return "\n\n".join(
        textwrap.fill(paragraph, 50)
        for paragraph in without_appendix(text).split("\n\n")
    )


FULL_TEXT_CASES = {
    f"{licence} {transform.__name__}": (
        transform(load_official_text(licence)),
        [licence],
    )
    for licence in OFFICIAL_TEXTS
    for transform in (str.strip, str.upper, without_appendix)
}
CASES = {
    **FULL_TEXT_CASES,
    **{
        f"{name} rewrapped": (rewrap_text(load_official_text(name)), [name])
        for name in OFFICIAL_TEXTS
    },
    "appendix filled in": (
        load_official_text("Apache-2.0").replace(
            "[yyyy] [name of copyright owner]", "2020 J. Doe, Inc."
        ),
        ["Apache-2.0"],
    ),
    "section left out": (
        without_appendix(load_official_text("GPL-3.0-only")).replace("Patents.", ""),
        [],
    ),
    "notice after a statement": (
        "Copyright 2020 Acme. Licensed under the MIT License.",
        ["MIT"],
    ),
    "notice before a statement": (
        "x\nLicensed under the ISC License. (c) 2020 Acme",
        ["ISC"],
    ),
    "reserved in a statement": (
        "Copyright 2020 Acme. All rights reserved.",
        [ALL_RIGHTS_RESERVED],
    ),
    "reserved, then granted": (
        "// Copyright A. B. Acme Co. Ltd. All rights reserved. Released under the MIT License.",
        ["MIT"],
    ),
    "denied in a statement": (
        "Copyright 2020 Acme, not licensed under the MIT License.",
        [],
    ),
    "one line": (" ".join(f"Copyright (c) 2020 Acme. {MIT}".split()), ["MIT"]),
    "one titled line": (
        " ".join(f"MIT License Copyright (c) 2020 Ann {MIT}".split()),
        ["MIT"],
    ),
    "version before a full stop": (
        "Licensed under the GNU General Public License, version\n2.\nx",
        ["GPL-2.0-only"],
    ),
    "titled": (
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2020 Ann\r\n\r\n{MIT}",
        ["MIT"],
    ),
    "commented": (textwrap.indent(f"© Example Ltd\n{MIT.upper()}", " * "), ["MIT"]),
    "respelt": (
        MIT.replace("sublicense", "sub-licence").replace(" and ", " & "),
        ["MIT"],
    ),
    "bulleted": (
        "Copyright Example Inc.\nAll rights reserved.\n\n"
        + re.sub(r"(?m)^\d\.", "  *", BSD).replace("HOLDER", "OWNER"),
        ["BSD-3-Clause"],
    ),
    "own names": (
        BSD.replace("the copyright holder", "Acme, Inc.").replace(
            "COPYRIGHT", "REGENTS"
        ),
        ["BSD-3-Clause"],
    ),
    "one clause less": (FULL_TEXTS["BSD-2-Clause"], ["BSD-2-Clause"]),
    "secure link": (FULL_TEXTS["Apache-2.0"].replace("http", "https"), ["Apache-2.0"]),
    "paragraph": (
        f"{prose(9, 1)}\n\n{FULL_TEXTS['MPL-2.0']}\n\n{prose(9, 2)}",
        ["MPL-2.0"],
    ),
    "last line": (
        f"{prose(80_000, 3)}\nLicensed under CC BY-NC 4.0.",
        ["CC-BY-NC-4.0"],
    ),
    "two notices": (
        "# SPDX-License-Identifier: MIT\nx\nReleased under the GPLv3",
        ["GPL-3.0-only", "MIT"],
    ),
    "file header": (
        textwrap.indent(f"Copyright 2020 Ann\n\n{MIT}", "# ")
        + "\nimport os\n\nprint(os.name)",
        ["MIT"],
    ),
    "two texts amid prose": (
        "\n".join(
            [prose(9, 5), BSD, prose(9, 6), FULL_TEXTS["Apache-2.0"], prose(9, 7)]
        ),
        ["Apache-2.0", "BSD-3-Clause"],
    ),
    "later versions allowed": (
        """/* widget.c
         * This library is free software; you can redistribute it and/or
         * modify it under the terms of the GNU Lesser General Public
         * License as published by the Free Software Foundation; either
         * version 2.1 of the License, or (at your option) any later version.
         */ int widgets;""",
        ["LGPL-2.1-or-later"],
    ),
    "numbered in a comment": (
        textwrap.indent(f"zip.h\n{FULL_TEXTS['Zlib']}", "// "),
        ["Zlib"],
    ),
    "after many lines": (
        "ka\n" * 100_000 + "\n\n\n".join(MIT.split()) + "\nka",
        ["MIT"],
    ),
    "wrapped notice": (
        "x\nThis work is licensed\nunder CC BY-SA 4.0.\ny",
        ["CC-BY-SA-4.0"],
    ),
    "clause between paragraphs": (
        "x\n" + MIT.replace("\n\n", "\n\nDo no evil.\n\n", 1),
        [],
    ),
    "cut short": ("x\n" + MIT.rpartition("\n")[0] + "\n" + prose(90, 8), []),
    "reserved": (f"{prose(9, 4)}\nAll rights reserved.", [ALL_RIGHTS_RESERVED]),
    "added clause": (f"{MIT} The Software shall be used for Good.", []),
    "changed word": (MIT.replace("free of charge", "for a charge"), []),
    "denied": ("This work is not licensed under the MIT License.", []),
    "other version": ("Licensed under the Apache License, Version 1.1.", []),
    "copyright only": ("Copyright 2020 Ann Example", []),
    "empty": ("", []),
    "null": (None, []),
    **{
        f"wrapped at {width}": (textwrap.fill(MIT, width), ["MIT"])
        for width in (16, 23, 40, 61)
    },
}


@pytest.fixture(scope="module")
def scanned(spark):
    return scan_licences(
        create_documents_df(spark, enumerate(text for text, _ in CASES.values()))
    )


@pytest.fixture(scope="module")
def found(scanned):
    return dict(zip(CASES, scanned.orderBy("doc_id").collect(), strict=True))


@pytest.mark.parametrize("name", CASES)
def test_matches_only_complete_texts_regardless_of_formatting(found, name):
    assert found[name].licences == CASES[name][1]


def test_reports_most_restrictive_kind_and_match_scope(found):
    kinds = [
        found[name].kind for name in ("bulleted", "two notices", "reserved", "null")
    ]
    assert kinds == ["permissive", "copyleft", "restricted", None]
    assert [match.scope for match in found["last line"].matches] == ["line"]
    assert [match.scope for match in found["paragraph"].matches] == ["paragraph"]
    assert [match.scope for match in found["file header"].matches] == ["passage"]
    assert [match.scope for match in found["titled"].matches] == ["document"]


@pytest.mark.parametrize("name", [*FULL_TEXT_CASES, "appendix filled in"])
def test_licence_file_matches_at_document_scope_with_or_without_appendix(found, name):
    assert [match.scope for match in found[name].matches] == ["document"]


def test_line_span_detection_matches_brute_force(spark):
    rng = random.Random(0)
    vocabulary = "use copy sell it freely never".split()
    words_by_licence = {
        f"L{i}": rng.choices(vocabulary, k=2 + i % 6) for i in range(30)
    }
    custom_licences = [
        (name, "permissive", f"{' '.join(words)} <optional>or else</optional>")
        for name, words in words_by_licence.items()
    ]
    texts = []
    for _ in range(300):
        parts = [
            rng.choice([*words_by_licence.values(), *[["or", "else"], ["x"]] * 9])
            for _ in range(4)
        ]
        separators = [" ", ", ", "!\n# ", "\n", "\r\n\n"]
        texts.append(
            "".join(word.title() + rng.choice(separators) for word in sum(parts, []))
        )

    def find_licences_brute_force(text: str) -> list[str]:
        lines = [
            "".join(re.findall("[a-z]", line)) for line in text.lower().splitlines()
        ]
        spans = {
            "".join(lines[start:end])
            for end in range(len(lines) + 1)
            for start in range(end)
        }
        for candidates in ({"".join(lines)}, spans):
            match_keys = {
                name: "".join(words) for name, words in words_by_licence.items()
            }
            if names := [
                name
                for name, key in match_keys.items()
                if {key, key + "orelse"} & candidates
            ]:
                return sorted(names)
        return []

    licences_df = create_df(
        spark, "licence string, kind string, text string", custom_licences
    )
    result_df = scan_licences(create_documents_df(spark, enumerate(texts)), licences_df)
    assert rows(result_df, "doc_id", "licences") == list(
        enumerate(map(find_licences_brute_force, texts))
    )


def test_lookup_uses_broadcast_hash_join_without_python_udfs(scanned):
    assert "BroadcastHashJoin" in get_physical_plan(
        scanned
    ) and "Python" not in get_physical_plan(scanned)


def test_handles_custom_licences_duplicate_rows_and_empty_tables(spark):
    custom_licences = [
        ("A", "permissive", "Do as you like."),
        ("B", "copyleft", "do as you like"),
    ]
    licences_df = create_df(
        spark,
        "licence string, kind string, text string",
        [*custom_licences, ("C", "x", None)],
    )
    docs_df = create_documents_df(
        spark, [(None, "DO AS YOU LIKE"), (None, "DO AS YOU LIKE"), (1, "\n")]
    )
    assert rows(scan_licences(docs_df, licences_df), "doc_id", "licences") == [
        (None, ["A", "B"]),
        (1, []),
    ]
    assert rows(scan_licences(docs_df, licences_df.limit(0)), "licences") == [
        ([],),
        ([],),
    ]
    assert rows(scan_licences(create_documents_df(spark, []), licences_df)) == []
