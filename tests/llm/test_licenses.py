"""License scanner tests, using synthetic notices based on public license texts."""

from paceline.llm import queries
from paceline.llm.licenses import RIGHTS_RESERVED, UNKNOWN, scan_licenses
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    make_corpus,
    make_edge_case_rows,
    make_random_text,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_tuples

BSD_GRANT_CLAUSE = """ * Copyright (c) 2020 Example Ltd. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above notice.\n"
)
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = """ * 3. No name may be used to endorse or promote products derived from
 *    this software without specific prior written permission.
"""
MIT_GRANT_CLAUSE = "Permission is hereby granted, free of charge, to any person obtaining a copy of it. "
MIT_NOTICE_CLAUSE = (
    "The above notice and this permission notice shall be included in all copies. "
)
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY.'
GNU_HEADER = """# You can redistribute it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version."""


def test_detects_licenses_by_clause_sequence(spark):
    cases = {
        BSD_GRANT_CLAUSE
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE: ["BSD-3-Clause"],
        BSD_GRANT_CLAUSE
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + WARRANTY_DISCLAIMER: ["BSD-2-Clause"],
        BSD_GRANT_CLAUSE + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE: [UNKNOWN],
        MIT_GRANT_CLAUSE + MIT_NOTICE_CLAUSE + WARRANTY_DISCLAIMER: ["MIT"],
        MIT_GRANT_CLAUSE + WARRANTY_DISCLAIMER: ["MIT-0"],
        GNU_HEADER: ["LGPL-2.1-or-later"],
        "// SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"],
        "Code: GPLv3+\nPictures: CC BY-NC-SA 4.0": [
            "GPL-3.0-or-later",
            "CC-BY-NC-SA-4.0",
        ],
        "Subject to the Mozilla Public Licence, v. 2.0.": ["MPL-2.0"],
        "MIT License. Licensed under the Apache License 2.0. MIT License.": [
            "MIT",
            "Apache-2.0",
        ],
        "This is not licensed under the MIT License. All rights reserved.": [
            RIGHTS_RESERVED
        ],
        "Licensed under the Apache License, Version 2.5.": [UNKNOWN],
        "Wir fahren mit dem Apache under the bridge, without a driving license.": [],
        f"{make_random_text(1, 60_000)} released under the MIT License": ["MIT"],
    }
    result = scan_licenses(make_corpus(spark, list(cases))).toArrow()
    assert result["licenses"].to_pylist() == list(cases.values())
    assert result["license_sentences"][3].as_py() == [
        "mit-grant",
        "mit-notice",
        "as-is",
    ]


def test_edge_case_rows_have_no_license(spark):
    result = scan_licenses(
        with_conflicting_columns(
            make_df(spark, DOCUMENTS_SCHEMA, make_edge_case_rows())
        )
    ).toArrow()
    assert result["license"].null_count == len(result) == len(make_edge_case_rows())
    assert result["licenses"].to_pylist() == [[]] * len(result)
    assert scan_licenses(make_corpus(spark, [])).isEmpty()


def test_detects_licenses_in_sample_data(spark, tables):
    license_by_marker = {
        "Apache License": "Apache-2.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "General Public": "GPL-3.0",
        "MIT License": "MIT",
        "rights reserved": RIGHTS_RESERVED,
    }
    assert collect_sorted_tuples(
        queries.license_scan(spark, tables), "doc_id", "license"
    ) == sorted(
        (
            row["doc_id"],
            next(
                (
                    name
                    for marker, name in license_by_marker.items()
                    if marker in row["text"]
                ),
                None,
            ),
        )
        for row in load_sample_rows(tables)
    )
