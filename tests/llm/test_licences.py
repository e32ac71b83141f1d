"""Tests that the licence scanner classifies unseen notice wordings without false positives."""

import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from loadloom.llm import queries
from loadloom.llm.licence_notices import GNU_HEADER, LICENCE_NAMES
from loadloom.llm.licences import fit_calibration, hold_out, train_licence_model
from loadloom.llm.linear import softmax
from tests.llm.corpus import (
    to_multiset,
    make_df,
    make_edge_case_documents,
    generate_text,
    read_rows,
    write_corpus,
)

NOTICES = {
    'Licensed under the Apache License, Version 2.0 (the "License");\n you may not use': "apache",
    "// SPDX-License-Identifier: BSD-3-Clause": "bsd",
    "Our photos are available under CC BY-SA 3.0, except where noted": "cc-by-sa",
    "Text licensed under a Creative Commons Attribution-NonCommercial 4.0 Licence": "cc-by-nc",
    "Dataset released under CC BY 4.0": "cc-by",
    "# modify it under the terms of the GNU Lesser General\n# Public License as published": "lgpl",
    "# modify it under the terms of the GNU General\n# Public License as published": "gpl",
    "The server is distributed under the GNU Affero General Public License": "agpl",
    "THE TOOL IS RELEASED UNDER THE MIT LICENCE": "mit",
    "License: MIT": "mit",
    "© 2020 Example Ltd, all rights reserved": "proprietary",
}
NON_NOTICE_TEXTS = (
    "He lost his fishing license and was released the same day",
    "The general public was not under the impression that MIT is a license",
    "This file is not licensed under the MIT License.",
    "Apache helicopters flew under the radar",
    "Licensed under the Imaginary Software Covenant",
)
# Many Linux distributions ship full licence texts in this directory.
SYSTEM_LICENCES_DIR = Path("/usr/share/common-licenses")
LICENCE_FILES_BY_FAMILY = {
    "apache": ["Apache-2.0"],
    "bsd": ["BSD"],
    "gfdl": ["GFDL-1.2", "GFDL-1.3"],
    "gpl": ["GPL-1", "GPL-2", "GPL-3"],
    "lgpl": ["LGPL-2", "LGPL-2.1", "LGPL-3"],
    "mpl": ["MPL-1.1", "MPL-2.0"],
    "public-domain": ["CC0-1.0"],
}


@pytest.fixture(scope="module")
def scan(spark):
    rng = random.Random(4)
    corpus = [
        (n, f"The {generate_text(rng, 9)} of a {generate_text(rng, 9)} is to be.")
        for n in range(300)
    ]
    model = train_licence_model(make_df(spark, [*corpus, *make_edge_case_documents()]))

    def extract_notices(*texts):
        notices_df = make_df(spark, list(enumerate(texts))).select(
            "doc_id", model.notices("text")
        )
        return [notices for _, notices in sorted(notices_df.collect())]

    return extract_notices


def confirmed(notices) -> list[str]:
    return [notice.family for notice in notices if notice.confirmed]


def test_classifies_unseen_notice_wordings(scan):
    assert list(map(confirmed, scan(*NOTICES))) == [
        [family] for family in NOTICES.values()
    ]


def test_distinguishes_gnu_headers_differing_by_one_word(scan):
    gnu_families = ("gpl", "lgpl", "agpl")
    headers = {
        template.format(LICENCE_NAMES[family][0]): family
        for family in gnu_families
        for template in GNU_HEADER
    }
    assert list(map(confirmed, scan(*headers))) == [
        [family] for family in headers.values()
    ]


def test_no_false_positives_on_licence_mentions_or_edge_cases(scan):
    assert not any(map(confirmed, scan(*NON_NOTICE_TEXTS)))
    assert not any(scan(*(text for _, text in make_edge_case_documents())))


def test_every_paragraph_of_a_long_text_is_classified(scan):
    filler = "".join(f"{generate_text(random.Random(n), 30)}.\n" for n in range(3000))
    (notices,) = scan(
        f"All rights reserved.\n{filler}Parts are licensed under the MIT License"
    )
    notices = [notice for notice in notices if notice.confirmed]
    assert [(notice.paragraph, notice.family) for notice in notices] == [
        (0, "proprietary"),
        (3001, "mit"),
    ]
    assert all(
        notice.similarity == 1 and 0.5 < notice.probability <= 1 for notice in notices
    )


def test_calibration_corrects_overconfidence_and_unknown_class_bias():
    rng = np.random.default_rng(5)
    true_logits = rng.normal(0, 2, (3, 20_000))
    labels = (rng.random(20_000) > softmax(true_logits).cumsum(axis=0)).sum(axis=0)
    miscalibrated_logits = 2 * (true_logits - [[1], [0], [0]])
    assert fit_calibration(
        miscalibrated_logits, labels, np.mean(labels == 0)
    ) == pytest.approx((0.5, 1))


def test_train_and_calibration_splits_are_disjoint_unless_too_few_examples():
    assert hold_out(["a", "b", "a", "c", "d", "c"]) == (
        ["a", "b", "a", "d"],
        ["c", "c"],
    )
    assert hold_out([[1], [], [2, 3], [2, 3]]) == ([[1], []], [[2, 3], [2, 3]])
    assert hold_out(["a", "b"]) == (["a", "b"], ["a", "b"])
    assert hold_out([]) == ([], [])


def test_query_detects_licence_notices_in_sample(spark, sample_dir):
    markers = {
        "apache": "Apache License",
        "cc-by-nc": "CC BY-NC",
        "gpl": "General Public License",
        "mit": "MIT License",
        "proprietary": "All rights reserved",
    }
    expected = {
        doc_id: ",".join(family for family, marker in markers.items() if marker in text)
        for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text")
    }
    result_df = queries.licence_families(spark, sample_dir).select("doc_id", "families")
    assert dict(result_df.collect()) == expected and any(expected.values())


def classify_families(spark, data_dir, texts) -> list[tuple[str, str]]:
    result_df = queries.licence_families(
        spark, write_corpus(data_dir, documents=list(enumerate(texts)))
    )
    return [(row.family, row.families) for row in sorted(result_df.collect())]


def test_main_family_prefers_non_proprietary_and_breaks_ties_by_position(
    spark, tmp_path
):
    proprietary_notice = "Copyright 2020 Example Ltd. All rights reserved."
    expected = {
        proprietary_notice: ("proprietary", "proprietary"),
        f"{proprietary_notice}\nIts use is governed by a BSD-style license": (
            "bsd",
            "bsd,proprietary",
        ),
        f"{proprietary_notice} Licensed under the Apache License": (
            "apache",
            "apache,proprietary",
        ),
        "Licensed under the Apache License 2.0 or the MIT License": (
            "apache",
            "apache,mit",
        ),
        "Released under MPL-2.0.\nReleased under GPL-2.0.": ("mpl", "gpl,mpl"),
        "Released under GPL-2.0.\nReleased under MPL-2.0.": ("gpl", "gpl,mpl"),
        None: ("unknown", ""),
    }
    assert classify_families(spark, tmp_path, expected) == list(expected.values())


@pytest.mark.skipif(
    not SYSTEM_LICENCES_DIR.is_dir(), reason="this system keeps no licence texts"
)
def test_classifies_full_licence_texts_that_mention_other_licences(spark, tmp_path):
    expected = {
        name: family
        for family, names in LICENCE_FILES_BY_FAMILY.items()
        for name in names
    }
    texts = [(SYSTEM_LICENCES_DIR / name).read_text() for name in expected]
    results = classify_families(spark, tmp_path, texts)
    assert {name: family for name, (family, _) in zip(expected, results)} == expected


def reference_families(model, text: str) -> tuple:
    """Classify each paragraph separately and return (main family, all families, confirmed count)."""
    paragraphs = re.split(r"[.!?][ \t\r]*\n\s*|\n\s*\n", text)
    notices = [
        n
        for paragraph in paragraphs
        for n in model._notices(pa.array([paragraph]), 0.8)[0]
        if n[-1]
    ]
    templates = {}
    for _, family, _, template, _, _ in notices:
        templates.setdefault(family, set()).add(template)

    def get_priority(family: str) -> tuple:
        return family != "proprietary", sum(map(len, templates[family]))

    main_family = max(templates, key=get_priority, default="unknown")
    return main_family, ",".join(sorted(templates)), len(notices)


def test_query_matches_per_paragraph_reference(spark, tmp_path):
    rng, snippets = random.Random(30), [*NOTICES, *NON_NOTICE_TEXTS]
    snippets += [generate_text(rng, 25) for _ in range(40)]
    separators = [".\n", "\n\n", "!\r\n ", " "]
    texts = [
        rng.choice(separators).join(rng.choices(snippets, k=n % 9)) for n in range(150)
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    data_dir = write_corpus(tmp_path, documents=rows)
    model = train_licence_model(queries.read_corpus_table(spark, data_dir, "documents"))
    result_df = queries.licence_families(spark, data_dir)
    expected = [
        (doc_id, *reference_families(model, text or "")) for doc_id, text in rows
    ]
    assert to_multiset(
        result_df.select("doc_id", "family", "families", "n_confirmed")
    ) == to_multiset(expected)
