"""Tests for license detection on synthetic file trees."""

import math
import re
from collections import Counter

import pytest

from farewell.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from farewell.llm.licenses import scan_licenses
from tests.llm.support import LONG_TEXT, sort_rows, prose, with_conflicting_columns

MIT = """Copyright (c) 2020 Example Org. All rights reserved.

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, subject to the following conditions:

THE SOFTWARE IS PROVIDED "AS IS".
"""
LGPL_HEADER = """# All rights reserved.
#
# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version.
#
import something
"""
APACHE_LINE = "LICENSED under the Apache License (version 2.0) by us"


def run_license_scan(spark, files, **options):
    files_df = spark.createDataFrame(
        [(None, *file) for file in files], "doc_id long, path string, text string"
    )
    return scan_licenses(
        with_conflicting_columns(files_df, "license folder file"), **options
    )


@pytest.mark.usefixtures("as_if_huge")
def test_file_uses_own_notice_or_inherits_nearest_ancestor_license(spark):
    cases_by_path = {
        "app/LICENSE.md": (MIT, "MIT", "license_file", "app/LICENSE.md"),
        "app/a/b/c/deep.py": (prose(1), "MIT", "inherited", "app/LICENSE.md"),
        "app/a/own.py": (LGPL_HEADER, "LGPL-2.1", "notice", "app/a/own.py"),
        "app/a/license.py": (
            "# Checks whether a driving license is valid.",
            "MIT",
            "inherited",
            "app/LICENSE.md",
        ),
        "app/vendor/COPYING": (
            APACHE_LINE,
            "Apache-2.0",
            "license_file",
            "app/vendor/COPYING",
        ),
        "app//vendor/x/empty.py": (
            None,
            "Apache-2.0",
            "inherited",
            "app/vendor/COPYING",
        ),
        "app/closed/LICENCE": (
            "Ask us first.",
            "NOASSERTION",
            "license_file",
            "app/closed/LICENCE",
        ),
        "app/closed/y.py": ("", "NOASSERTION", "inherited", "app/closed/LICENCE"),
        "application/z.py": (prose(2), None, None, None),
        "long.txt": (
            f"{LONG_TEXT}\nAll rights reserved.",
            ALL_RIGHTS_RESERVED,
            "notice",
            "long.txt",
        ),
        None: ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0", "notice", None),
    }
    cases_by_path |= {
        f"app/crowded/{n}.py": ("pass", "MIT", "inherited", "app/LICENSE.md")
        for n in range(30)
    }
    result_df = run_license_scan(
        spark, [(path, text) for path, (text, *_) in cases_by_path.items()] * 2
    ).drop("doc_id", "similarity")
    assert sort_rows(result_df.collect()) == sort_rows(
        [(path, *expected) for path, (_, *expected) in cases_by_path.items()] * 2
    )


def test_similarity_matches_tf_idf_cosine(spark):
    def count_terms(text):
        words = re.findall(r"[a-z]+|\d+(?:\.\d+)?", text.lower())
        return Counter([*words, *zip(words, words[1:])])

    doc_frequencies = Counter(
        term for _, text in TEMPLATES for term in count_terms(text)
    )

    def compute_unit_vector(text):
        idf = {
            term: 1 + math.log((1 + len(TEMPLATES)) / (1 + doc_frequencies[term]))
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    notice_vector = compute_unit_vector(APACHE_LINE)
    max_similarity = max(
        sum(
            notice_vector.get(term, 0) * weight
            for term, weight in compute_unit_vector(text).items()
        )
        for _, text in TEMPLATES
    )
    assert run_license_scan(
        spark, [("a", APACHE_LINE)]
    ).first().similarity == pytest.approx(max_similarity, abs=1e-6)


def test_every_template_matches_its_own_license(spark):
    assert all(
        row.license == row.path for row in run_license_scan(spark, TEMPLATES).collect()
    )


def test_full_license_takes_precedence_over_clauses_and_mentioned_or_bundled_licenses(
    spark,
):
    def build_license_text(license_id):
        full_text = max(
            (text for name, text in TEMPLATES if name == license_id), key=len
        )
        return "Copyright 2020 Example Org\n\n" + re.sub(
            r"(?<=[.:]) ", "\n\n", full_text
        ).replace("holder", "owner")

    texts = {
        license_id: build_license_text(license_id)
        for license_id in ("BSD-2-Clause", "BSD-3-Clause")
    }
    texts["MPL-2.0"] = (
        "Mozilla Public License Version 2.0\n===\nor\nthe GNU Lesser General Public License, Version 2.1"
    )
    texts[
        "BSD-3-Clause"
    ] += f"\n\nBundled parts:\n\n{MIT}\n{LGPL_HEADER}\nSPDX-License-Identifier: GPL-3.0"
    texts["CC0-1.0"] = f"Legal Code\n\nCC0 1.0 Universal\n\n{prose(1)}"
    result_df = run_license_scan(
        spark, [(f"{license_id}/LICENSE", text) for license_id, text in texts.items()]
    )
    assert dict(result_df.select("path", "license").collect()) == {
        f"{license_id}/LICENSE": license_id for license_id in texts
    }


def test_ties_break_by_name_and_root_license_applies_to_non_null_paths(spark):
    templates = [
        ("B", "the second license"),
        ("A", "the first license"),
        ("C", "the first license"),
    ]
    files = [
        ("LICENSE-2", "the first license"),
        ("LICENSE-1", "the second license"),
        ("x/y", ""),
        (None, None),
    ]
    actual = (
        run_license_scan(spark, files, templates=templates)
        .select("path", "license")
        .collect()
    )
    assert dict(actual) == {"LICENSE-2": "A", "LICENSE-1": "B", "x/y": "A", None: None}


def test_empty_input_returns_no_rows(spark):
    assert run_license_scan(spark, []).collect() == []
