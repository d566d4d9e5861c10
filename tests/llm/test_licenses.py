"""Test the license classifier on synthetic notices that are not in its training data."""

from seriesflow.llm import queries
from seriesflow.llm.licenses import train_license_model
from tests.llm.corpus import make_docs_df, generate_prose

SAMPLE_LICENSE_CASES = {
    "Licensed under the Apache License, Version 2.0.": "Apache",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "proprietary",
}

HELD_OUT_LICENSE_CASES = {
    "Widget is made available under the MIT license; see COPYING.": ["MIT"],
    "Copyright 2031 Example Org. All rights reserved. Licensed under the MIT License.": [
        "MIT"
    ],
    "(c) Example Org, ALL RIGHTS RESERVED": ["proprietary"],
    "# Redistribution and use in source and binary forms, with or without\n"
    "# modification, are permitted provided that these conditions are met:": ["BSD"],
    "// SPDX-License-Identifier: Apache-2.0": ["Apache"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL"],
    "The library is offered under the GNU Lesser General Public License v2.1.": [
        "LGPL"
    ],
    "The server comes under the GNU Affero General Public License, version 3.": [
        "AGPL"
    ],
    "These photos are licensed under CC BY-SA 3.0.": ["CC-BY-SA"],
    "The data are licensed under CC BY 4.0.": ["CC-BY"],
    f"{generate_prose(1, 3000)} Provided under the Mozilla Public License 2.0. {generate_prose(2, 50)}": [
        "MPL"
    ],
    "Code: under the ISC License.\nText: dedicated to the public domain.": [
        "ISC",
        "public-domain",
    ],
    "The pilot lost their license under the new law.": [],
    "Licensed under the Example Community License.": [],
    "They studied at MIT and later flew an Apache.": [],
    "The rights of all citizens are reserved in the constitution.": [],
}


def test_detects_license_notices_without_false_positives(spark, corpus, capsys):
    result = queries.license_scan(spark, corpus.path)
    expected = [
        (
            doc_id,
            [
                family
                for notice, family in SAMPLE_LICENSE_CASES.items()
                if notice in text
            ],
        )
        for doc_id, text in corpus.texts
    ]
    actual = [(row.doc_id, row.licenses) for row in result.collect()]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    result.explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan for operator in ("Exchange", "Python", "Arrow", "RDD")
    )


def test_classifies_unseen_notices_and_ignores_unrelated_mentions(spark):
    model = train_license_model(
        make_docs_df(spark, [generate_prose(seed, 40) for seed in range(200)])
    )
    rows = model.scan(make_docs_df(spark, list(HELD_OUT_LICENSE_CASES))).collect()
    assert model.held_out_accuracy >= 0.9
    assert {row.text: row.licenses for row in rows} == HELD_OUT_LICENSE_CASES
    findings = [finding for row in rows for finding in row.findings]
    assert all(
        finding.unknown_probability < finding.probability <= 1 for finding in findings
    )

    (reworded,) = model.scan(
        make_docs_df(spark, list(HELD_OUT_LICENSE_CASES)[:1]), min_similarity=1.0
    ).collect()
    assert [(f.family, f.confirmed) for f in reworded.findings] == [("MIT", False)]
    assert reworded.licenses == []
