import pytest

from swipelake.llm import queries
from swipelake.llm.license_texts import FAMILIES
from swipelake.llm.licenses import scan_licenses, train_license_model
from tests.llm import corpora
from tests.llm.corpora import random_text

# License notices with wording the model was not trained on. The copyright holders are fictional.
UNSEEN_LICENSE_CASES = [
    (
        "This library is made available under the MIT licence; see the file for details.",
        "MIT",
    ),
    ("// SPDX-License-Identifier: MIT", "MIT"),
    (
        "# Permission is hereby granted, free of charge, to any\n# person obtaining a copy",
        "MIT",
    ),
    ("Our code comes under the APACHE LICENSE 2.0", "Apache"),
    ("You may use this tool under the 3-clause BSD license.", "BSD"),
    ("Shipped under the ISC licence.", "ISC"),
    (
        "Frobnicator is free software, covered by the GNU General Public License v2.",
        "GPL",
    ),
    ("Source offered under GPLv3 or later.", "GPL"),
    ("The runtime falls under the GNU Lesser General Public License 2.1.", "LGPL"),
    ("The server is provided under the GNU Affero General Public License.", "AGPL"),
    ("These files come under the Mozilla Public License 2.0.", "MPL"),
    ("Plug-ins are offered under the Eclipse Public License.", "EPL"),
    ("Photo by A. Nobody, shared under CC BY 4.0.", "CC-BY"),
    ("Articles may be reused under CC BY-SA 3.0.", "CC-BY-SA"),
    ("Shared under a Creative Commons Attribution-NoDerivatives licence.", "CC-BY-ND"),
    ("Slides: CC BY-NC-SA 4.0", "CC-BY-NC"),
    ("The data set is offered as CC0.", "public-domain"),
    ("© 2020 Example Widgets Ltd. All Rights Reserved", "proprietary"),
]
NO_LICENSE_TEXTS = [
    "Er kam mit dem Zug und blieb mit uns.",
    "My driving license expired last week.",
    "Apache trout live in the streams of Arizona.",
    "The general spoke to the public about version 3 of the plan.",
    "Licensed under the Example Widgets End User Terms.",
    "We reserved all the tables.",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(
        corpora.documents_from_texts(
            spark, [*corpora.EDGE_CASE_TEXTS, UNSEEN_LICENSE_CASES[0][0]]
        )
    )


def families(spark, model, texts):
    return [
        row.families
        for row in scan_licenses(
            corpora.documents_from_texts(spark, texts), model
        ).collect()
    ]


def test_classifies_unseen_notices_by_license_family(spark, model):
    texts, expected = zip(*UNSEEN_LICENSE_CASES, strict=True)
    assert set(expected) == set(FAMILIES)
    assert families(spark, model, texts) == [[family] for family in expected]


def test_hard_negatives_and_unknown_licenses_match_no_family(spark, model):
    assert families(spark, model, NO_LICENSE_TEXTS) == [[]] * len(NO_LICENSE_TEXTS)


def test_scans_every_paragraph_of_long_text(spark, model):
    text = f"All rights reserved.\n{random_text(1, 50_000)}\n\nReleased under the\nMIT License."
    notices = (
        corpora.documents_from_texts(spark, [text])
        .select(model.notices("text"))
        .first()[0]
    )
    assert [
        (n.paragraph, n.family, n.template, n.similarity, n.confirmed) for n in notices
    ] == [
        (0, "proprietary", "All rights reserved.", 1.0, True),
        (2, "MIT", "MIT License", 1.0, True),
    ]
    assert all(0.9 < notice.probability <= 1 for notice in notices)


def test_edge_cases_have_no_notices_and_scan_avoids_python_udfs_and_shuffles(
    spark, model
):
    df = corpora.documents(
        spark, [(None, text) for text in corpora.EDGE_CASE_TEXTS * 2]
    )
    scanned_df = scan_licenses(corpora.with_conflicting_columns(df).coalesce(1), model)
    plan = corpora.physical_plan(scanned_df)
    assert "Python" not in plan and "Exchange" not in plan
    rows = scanned_df.collect()
    assert [(row.notices, row.families) for row in rows] == [([], [])] * df.count()
    assert corpora.preserves_conflicting_columns(rows)


def test_detects_exactly_the_families_named_in_sample_documents(spark, sample_dir):
    phrases = {
        "Apache": "apache license",
        "CC-BY-NC": "cc by-nc",
        "GPL": "gnu general public license",
        "MIT": "mit license",
        "proprietary": "all rights reserved",
    }
    expected = {
        row.doc_id: [
            family for family, phrase in phrases.items() if phrase in row.text.lower()
        ]
        for row in queries.read_table(spark, sample_dir).collect()
    }
    rows = queries.license_notices(spark, sample_dir).collect()
    assert {row.doc_id: row.families for row in rows} == expected
    assert all(row.family in (row.families or ["unknown"]) for row in rows)
