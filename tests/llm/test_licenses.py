"""Tests for template automata against regular expressions and built-in templates on known notices."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sizerun.llm.licenses.automaton import Template, split_normalized_words
from sizerun.llm.licenses.scan import scan_licenses
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_sorted_by_id,
    documents,
    random_text,
    with_conflicting_columns,
)

# Pairs of template markup over one-letter words and the equivalent regular expression.
REGIONS = st.recursive(
    st.sampled_from(
        [("a ", "a"), ("b ", "b"), ("<x:0-2>", ".{0,2}"), ("<x:1-3>", ".{1,3}")]
    ),
    lambda children: st.one_of(
        st.builds(lambda child: (f"[{child[0]}]", f"({child[1]})?"), children),
        st.builds(
            lambda a, b: (f"{{{a[0]}|{b[0]}}}", f"({a[1]}|{b[1]})"), children, children
        ),
        st.builds(lambda a, b: (a[0] + b[0], a[1] + b[1]), children, children),
    ),
    max_leaves=6,
)

# The copyright holders are fictional.
MIT = """# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software and associated documentation files (the "Software"), to deal
# in the Software without restriction, including without limitation the rights to use, copy,
# modify, merge, publish, distribute, sublicense, and/or sell copies of the Software."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
* Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution. """
EXPECTED_LABELS = {
    MIT: ["mit"],
    MIT.replace("free of charge", "for a fee"): [],
    MIT.replace("without restriction", "not without restriction"): [],
    BSD + 'THIS SOFTWARE IS PROVIDED BY ACME LTD "AS IS"': ["bsd-2-clause"],
    BSD
    + "3. Neither the name of Acme Ltd nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    'permission. THIS SOFTWARE IS PROVIDED "AS IS"': ["bsd-3-clause"],
    "Licensed under the Apache License, Version 2.0.": ["apache", "apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl",
        "gpl-3.0",
    ],
    "// SPDX-License-Identifier: GPL-2.0-only": ["gpl-2.0"],
    "See the GNU Lesser General Public Licence.": ["lgpl"],
    "CC BY-NC-SA 4.0": ["cc-by", "cc-by-nc", "cc-by-nc-sa"],
    "© 2020 Acme Ltd. All rights reserved.": ["all-rights-reserved"],
    "Admit license plates; émit license; the Apache licensed it.": [],
}


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(REGIONS, st.text("abc", max_size=12))
def test_automaton_matches_equivalent_regex(region, letters):
    template = Template("test", f"a {region[0]}")
    words = split_normalized_words(" ".join(letters).encode())
    expected_ends = [
        end
        for end in range(len(letters) + 1)
        if re.search(f"a{region[1]}$", letters[:end])
    ]
    matches = list(template.accepted(words))
    assert [match.end for match in matches] == expected_ends
    assert all(
        re.fullmatch(f"a{region[1]}", letters[start:end]) for start, end, _ in matches
    )
    assert template.may_match(set(words)) or not matches


@pytest.mark.parametrize(
    "markup", ["a [b", "a b]", "a {b]", "a | b", "[a]", "<x:1-2> a", ""]
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError, match="template of test"):
        Template("test", markup)


def test_scan_assigns_expected_license_labels(spark):
    long_text = f"MIT License {random_text(0, 200_000)} mit\nLICENSE"
    texts = [*EXPECTED_LABELS, *ODD_TEXTS, long_text, "cc by", "cc by", "cc by"]
    ids = [*range(len(texts) - 3), 90, 90, None]
    rows = collect_sorted_by_id(
        scan_licenses(with_conflicting_columns(documents(spark, texts, ids=ids)))
    )
    assert [row["labels"] for row in rows] == [
        *EXPECTED_LABELS.values(),
        *[[]] * len(ODD_TEXTS),
        ["mit"],
        *[["cc-by"]] * 3,
    ]
    assert [match["start"] for match in rows[-4]["matches"]] == [0, 200_002]
    assert 1 > rows[0]["score"] > rows[-1]["score"] > rows[1]["score"] == 0
