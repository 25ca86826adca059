import pytest

from footfall.llm import licenses, plans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus_df,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_rows

# Synthetic statements, worded differently from the classifier's training examples.
LICENSE_BY_STATEMENT = {
    '# Licensed to you under the Apache License, Version 2.0 (the "License");': "apache",
    "Our code comes with the MIT licence, see the footer.": "mit",
    " * Redistribution and use in source and binary forms, with or without": "bsd",
    "Shipped under the GNU General Public License as published by its stewards.": "gpl",
    "See the GNU Lesser General Public License for more details.": "lgpl",
    "The server falls under the GNU AFFERO GENERAL PUBLIC LICENSE.": "agpl",
    "Subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
    "Photo by a neighbour (CC BY-SA 3.0)": "cc-by-sa",
    "Shared as CC BY-NC 2.0": "cc-by-nc",
    "Map data, CC BY 4.0": "cc-by",
    "This is free software released into the public domain.": "public-domain",
    "© 2020 Example Shop. All Rights Reserved.": "proprietary",
    "Licensed under the Lighthouse License, Version 2.0.": "unknown",
    "This work is licensed under the Town Public License, version 3.": "unknown",
    "Apache helicopters flew over MIT.": "unknown",
    "We reserved a table and discussed all human rights.": "unknown",
    "A fishing license is sold to the general public.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark) -> licenses.LicenseModel:
    return licenses.train(
        with_conflicting_columns(
            make_corpus_df(
                spark,
                [*EDGE_CASE_TEXTS, *map(prose, range(30)), "All rights reserved."],
            )
        )
    )


def test_classifies_unseen_statements_and_rejects_hard_negatives(spark, model):
    texts = [
        f"{prose(1, 9)}\n{prose(2, 300).replace(chr(10), ' ')} {statement}"
        for statement in LICENSE_BY_STATEMENT
    ]

    actual = collect_rows(
        licenses.detect_licenses(
            make_corpus_df(spark, [*LICENSE_BY_STATEMENT, *texts]), model
        )
    )

    assert [row["license"] for row in actual] == [*LICENSE_BY_STATEMENT.values()] * 2


def test_scans_every_paragraph_of_long_text(spark, model):
    text = (
        f"Released under the MIT License.\n{EDGE_CASE_TEXTS[-1]}\nAll rights reserved."
    )

    (row,) = collect_rows(
        licenses.detect_licenses(make_corpus_df(spark, [text]), model)
    )

    assert row["families"] == ["mit", "proprietary"]
    assert [
        (finding["paragraph"], finding["similarity"]) for finding in row["findings"]
    ] == [(0, 1), (text.count("\n"), 1)]
    assert all(0.9 < finding["probability"] < 1 for finding in row["findings"])


def test_prediction_without_template_match_is_not_confirmed(spark, model):
    (row,) = collect_rows(
        licenses.detect_licenses(
            make_corpus_df(spark, ["Redistribution and use in source and binary"]),
            model,
        )
    )

    assert row["license"] == "unknown"
    assert [
        (finding["family"], finding["confirmed"]) for finding in row["findings"]
    ] == [("bsd", False)]


def test_edge_case_rows_have_no_findings(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]

    actual = collect_rows(
        licenses.detect_licenses(
            with_conflicting_columns(make_corpus_df(spark, rows)), model
        )
    )

    assert [tuple(row.values()) for row in actual] == [
        (doc_id, "unknown", [], []) for doc_id, _ in rows
    ]


def test_training_and_detection_handle_empty_corpus(spark):
    assert (
        collect_rows(
            licenses.detect_licenses(
                make_corpus_df(spark, []), licenses.train(make_corpus_df(spark, []))
            )
        )
        == []
    )


def test_plan_detects_exactly_the_declared_licenses(spark, sample_data):
    keywords = {
        "apache": "Apache",
        "cc-by-nc": "BY-NC",
        "gpl": "GNU",
        "mit": "MIT Lic",
        "proprietary": "rights reserved",
    }
    texts = {
        doc_id: " ".join(row["text"].split())
        for doc_id, row in collect_by_id(plans.read_table(spark, sample_data)).items()
    }

    actual = collect_by_id(plans.license_findings(spark, sample_data))

    expected = {
        doc_id: [family for family, keyword in keywords.items() if keyword in text]
        for doc_id, text in texts.items()
    }
    assert (
        any(expected.values())
        and {doc_id: row["families"] for doc_id, row in actual.items()} == expected
    )
