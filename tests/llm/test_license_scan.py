import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dimhistory.llm import LicenseScanner
from dimhistory.llm.license_rules import RULES, Rule
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    with_conflicting_columns,
)
from tests.support import bag

SCANNER = LicenseScanner()


def labels(text: str, scanner: LicenseScanner = SCANNER) -> list[str]:
    return [label for label, *_ in scanner.find(text.encode())[1]]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("// SPDX-License-Identifier: GPL-2.0-or-later", ["gpl-2"]),
        ("SPDX-License-Identifier: MIT OR Apache-2.0", ["mit", "apache-2"]),
        ("SPDX-License-Identifier: BSD-3-Clause", ["bsd-3-clause"]),
        ("Released under the MIT License.", ["mit"]),
        ("Licensed under the Apache License, Version 2.0.", ["apache-2"]),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            ["gpl-3"],
        ),
        ("the GNU Lesser General Public License", ["lgpl"]),
        ("GNU Affero General\n * Public License v3.0", ["agpl-3"]),
        ("LGPLv2.1+ or GPLv3", ["lgpl-2.1", "gpl-3"]),
        ("Licensed under CC BY-NC-SA 4.0.", ["cc-by-nc-sa-4"]),
        ("https://creativecommons.org/licenses/by-nd/2.5/", ["cc-by-nd-2.5"]),
        ("Creative Commons Attribution-ShareAlike License", ["cc-by-sa"]),
        (
            "is hereby granted, free of charge, to any\n# person obtaining a copy of this",
            ["mit"],
        ),
        (
            "granted, free of charge, to any person obtaining a copy of the Font Software",
            ["ofl"],
        ),
        ("Mozilla Public License, v. 2.0", ["mpl-2"]),
        (
            "© 2020. Tous droits réservés. ALL RIGHTS RESERVED",
            ["all-rights-reserved"] * 2,
        ),
        ("This is not licensed under the MIT License.", []),
        ("The ISC license is GPL-compatible.", ["isc"]),
        ("Er kam mit dem Hund; permit license holders in. An Apache helicopter.", []),
    ],
)
def test_license_statements_map_to_expected_labels(text, expected):
    assert labels(text) == expected


def test_license_grant_has_higher_confidence_than_mention():
    texts = [
        b"SPDX-License-Identifier: MIT",
        b"Released under the MIT license",
        b"an MIT license",
    ]
    confidences = [SCANNER.find(text)[1][0][5] for text in texts]
    assert confidences == sorted(set(confidences), reverse=True)


def test_overlaps_are_resolved_by_containment_then_priority():
    patterns = {
        "inner": "b",
        "early": "c d",
        "outer": "a b c",
        "twin": "c d",
        "apart": "e",
    }
    scanner = LicenseScanner(
        [Rule(name, words, words, 1.0) for name, words in patterns.items()]
    )
    assert labels("a b c e", scanner) == ["outer", "apart"]
    assert labels("b c d", scanner) == ["inner", "early"]
    assert labels("a b c d e", scanner) == ["early", "apart"]


def test_reports_all_phrase_matches_with_word_and_code_point_offsets():
    scanner = LicenseScanner(phrases={"CC BY-NC": "watched", "ha ha": "laugh"})
    word_count, matches = scanner.find("É𝒳: cc-by_NC 4.0! ha, ha ha".encode())
    assert word_count == 9
    assert [(*row[:5], row[6]) for row in matches] == [
        ("cc-by-nc-4", 1, 6, 4, 16, False),
        ("watched", 1, 4, 4, 12, True),
        ("laugh", 6, 8, 18, 24, True),
        ("laugh", 7, 9, 22, 27, True),
    ]


@settings(max_examples=400, deadline=None)
@given(data=st.data(), rule=st.sampled_from(RULES))
def test_keyword_prefilter_has_no_false_negatives(data, rule):
    text = data.draw(
        st.from_regex(re.sub(r"\(\?<?=[^)]*\)", "", rule.pattern), fullmatch=True)
    )
    assert set(rule.keywords.split()) & set(text.split(" "))


def test_scan_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (9, f"{LONG_TEXT} All rights reserved.", None)]
    actual = SCANNER.scan(
        with_conflicting_columns(make_documents(spark, rows))
    ).collect()
    word_pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    expected = [
        (doc_id, len(re.findall(word_pattern, text or "")), int(doc_id == 9))
        for doc_id, text, _ in rows
    ]
    assert bag((row.doc_id, row.n_words, len(row.licenses)) for row in actual) == bag(
        expected
    )
    assert SCANNER.scan(make_documents(spark, [])).isEmpty()
