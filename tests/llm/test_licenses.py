"""Tests for the license scan against known notices and a Python reference with no keyword prefilter."""

import random
import re
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clicksieve.llm.license_rules import RULES, Rule
from clicksieve.llm.licenses import NOTICE_WORD_PATTERN, scan_licenses
from tests.llm.corpora import make_documents, random_text

# Synthetic notices written for these tests.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2-or-later"],
    'Licensed under the Apache License, Version 2.0 (the "License");': ["apache-2"],
    "Photos: CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "Text CC BY-SA 3.0, maps CC-BY-NC.": ["cc-by-nc", "cc-by-sa"],
    "the GNU Lesser General\n * Public License, version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License v3.0 or later": ["agpl-3-or-later"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "See https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "Creative Commons Namensnennung - Nicht kommerziell": ["cc-by-nc"],
    "Dual: GPLv2 or the 3-clause BSD license. All rights reserved.": [
        "all-rights-reserved",
        "bsd-3-clause",
        "gpl-2",
    ],
    "Er kam mit Lizenz und Hund; please submit license plates, cc by noon.": [],
    "the MİT license, an éMIT license": [],
    "SPDX-License-Identifier: GPL-2.0+": ["gpl-2-or-later"],
    "LGPL-2.1+ for the core, GPLv3+ for its tools": [
        "gpl-3-or-later",
        "lgpl-2.1-or-later",
    ],
    "SPDX-License-Identifier: Apache-2.0 OR MIT": ["apache-2", "mit"],
    "SPDX-License-Identifier: (GPL-2.0+ OR BSD-3-Clause) AND ISC\nAsk Harvard or MIT.": [
        "bsd-3-clause",
        "gpl-2-or-later",
        "isc",
    ],
    "Released under the “MIT License”.": ["mit"],
    "MIT\u00a0License": ["mit"],
    "CC BY\u2011NC 4.0": ["cc-by-nc"],
    "©All rights reserved": ["all-rights-reserved"],
}

# Standard boilerplate of well-known licenses, as it appears in comments and footers.
STANDARD_NOTICES = {
    """# This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
    # Public License as published by the Free Software Foundation; either version 2 of the License, or (at your
    # option) any later version.""": [
        "gpl-2-or-later"
    ],
    """ * under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either
    * version 2.1 of the License, or (at your option) any later version.""": [
        "lgpl-2.1-or-later"
    ],
    "the GNU General Public License version 2 as published by the Free Software Foundation.": [
        "gpl-2"
    ],
    "the GNU Affero General Public License as published by the Free Software Foundation, version 3.": [
        "agpl-3"
    ],
    "the GNU Lesser General Public License as published by the Free Software Foundation, version 3.": [
        "lgpl-3"
    ],
    "the GNU Lesser General Public License as published by the Free Software Foundation; version 2.1": [
        "lgpl-2.1"
    ],
    "the GNU Library General Public License as published by the Free Software Foundation; version 2": [
        "lgpl-2"
    ],
    "GNU Library General Public License, version 2 or later": ["lgpl-2-or-later"],
    "License: LGPL-2.1-or-later": ["lgpl-2.1-or-later"],
    "License: LGPLv3 or later": ["lgpl-3-or-later"],
    "License: AGPL-3.0-or-later": ["agpl-3-or-later"],
    "under the GNU Affero GPL v3": ["agpl-3"],
    "under the GNU Lesser GPL version 2.1": ["lgpl-2.1"],
    """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
    not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""": [
        "mpl-2"
    ],
    """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies.""": [
        "isc"
    ],
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": [
        "mit"
    ],
    "Distributed under the Boost Software License, Version 1.0. (See www.boost.org/LICENSE_1_0.txt)": [
        "bsl-1"
    ],
    "1. The origin of this software must not be misrepresented;": ["zlib"],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "This Font Software is licensed under the SIL Open Font License, Version 1.1.": [
        "ofl-1.1"
    ],
    "you can redistribute it and/or modify it under the same terms as Perl itself.": [
        "perl"
    ],
    "made available under the terms of the Eclipse Public License 2.0": ["epl-2"],
    "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": [
        "cc-by-nc-sa"
    ],
    "Contains public sector information licensed under the Open Government Licence v3.0.": [
        "ogl-uk"
    ],
}


def _expand_license_shorthand(text):
    spdx_operator = re.compile(r"spdx-license-identifier[^\n]{1,80}?[ )](or|and)[ (]")
    pos = 0
    while match := spdx_operator.search(text, pos):
        pos = match.end()
        text = f"{text[:pos]}spdx-license-identifier{text[pos:]}"
    return re.sub(
        r"(?<=\d)\+(?!\w)",
        " or later ",
        text.replace("-identifier", "-identifier "),
        flags=re.ASCII,
    )


def _reference_matches(text, rules=RULES):
    words = re.findall(
        NOTICE_WORD_PATTERN,
        _expand_license_shorthand((text or "").encode().lower().decode()),
    )
    normalized = f" {' '.join(words)} "
    matches = sorted(
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()) - 1,
            rule_index,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(f" ({rule.pattern})(?= )", normalized)
    )
    outermost = [
        m
        for m in matches
        if not any(o[0] <= m[0] and m[1] <= o[1] and o[:2] != m[:2] for o in matches)
    ]
    detections = [
        m
        for m in outermost
        if not any(o[0] <= m[1] and m[0] <= o[1] and o[2] < m[2] for o in outermost)
    ]
    return len(words), tuple(matches), tuple(detections)


def _actual_matches(row):
    return (
        row.n_words,
        tuple(match[:3] for match in row.matches),
        tuple(match[:3] for match in row.detections),
    )


@pytest.mark.parametrize(
    "notices", [NOTICES, STANDARD_NOTICES], ids=["short", "customary"]
)
def test_detects_known_notices(spark, notices):
    scanned = scan_licenses(make_documents(spark, enumerate(notices))).collect()
    assert {row.text: row.licenses for row in scanned} == notices
    assert all(
        0.5 <= row.score <= 1 if row.licenses else row.score == 0 for row in scanned
    )


def test_scan_matches_brute_force_reference(spark, corpus):
    rng = random.Random(1)
    mixed_notices = [
        " ".join(rng.choices([*NOTICES, "license", "cc by", "mit"], k=size))
        for size in range(1, 60)
    ]
    rows = corpus + list(
        enumerate([*mixed_notices, f"{random_text(1, 50_000)} under the MIT license"])
    )
    actual = Counter(
        (row.doc_id, _actual_matches(row))
        for row in scan_licenses(make_documents(spark, rows)).collect()
    )
    assert actual == Counter(
        (doc_id, _reference_matches(text)) for doc_id, text, *_ in rows
    )


def test_containment_takes_precedence_over_rule_priority(spark):
    rules = [
        Rule("inner", ("b",), "b", 1.0),
        Rule("early", ("b",), "a b c", 0.5),
        Rule("late", ("d",), "c d", 0.9),
    ]
    scanned = (
        scan_licenses(make_documents(spark, [(1, "a b c d"), (2, "b c d")]), rules)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.licenses, row.score) for row in scanned] == [
        (["early"], 0.5),
        (["inner", "late"], 1.0),
    ]


def test_handles_document_with_many_repeated_notices(spark):
    (row,) = scan_licenses(
        make_documents(spark, [(1, "CC BY-NC-SA 4.0. " * 20_000)])
    ).collect()
    assert (len(row.matches), len(row.detections), row.licenses) == (
        40_000,
        20_000,
        ["cc-by-nc-sa"],
    )


@settings(
    database=None,
    deadline=None,
    max_examples=25,
    suppress_health_check=list(HealthCheck),
)
@given(data=st.data())
@pytest.mark.parametrize("start", range(0, len(RULES), 40))
def test_keyword_prefilter_has_no_false_negatives(start, data):
    for rule in RULES[start : start + 40]:
        example = data.draw(st.from_regex(rule.pattern, fullmatch=True))
        assert set(example.split(" ")) & set(rule.keywords), rule


def test_scan_plan_has_no_python_udf_or_shuffle(spark, small_dir, capsys):
    scan_licenses(spark.read.parquet(f"{small_dir}/documents.parquet")).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_empty_table(spark):
    assert scan_licenses(make_documents(spark, [])).collect() == []
