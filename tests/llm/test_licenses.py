"""Tests for license detection, using synthetic notices based on the wording of public licenses."""

from kinetrace.llm import queries_sql
from kinetrace.llm.__main__ import main
from kinetrace.llm.licenses import scan_licenses
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    run_sql,
    collect_sorted_tuples,
)

COPYRIGHT_NOTICE = "Copyright (c) 2001 Example Inc. and others. All rights reserved."
BSD_PERMISSION_GRANT = """Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:"""
BSD_SOURCE_CLAUSE = "1. Redistributions of source code must retain the above\n * copyright notice, this list of conditions."
BSD_BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above copyright notice."
)
BSD_ADVERTISING_CLAUSE = "All advertising materials mentioning features or use of this software must display a note."
BSD_ENDORSEMENT_CLAUSE = "No name may be used to endorse or promote products derived from this software without permission."
WARRANTY_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED BY THE AUTHORS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.'
MIT_PERMISSION_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."
MIT_NOTICE_CLAUSE = "The above copyright notice and this permission notice shall be included in all copies."
LGPL_NOTICE = """you can redistribute it and/or modify
# it under the terms of the GNU Lesser General Public License as published by the Free Software
# Foundation; either version 2.1 of the License, or (at your option) any later version."""

LICENSE_CASES = [
    (
        [
            COPYRIGHT_NOTICE,
            BSD_PERMISSION_GRANT,
            BSD_SOURCE_CLAUSE,
            BSD_BINARY_CLAUSE,
            WARRANTY_DISCLAIMER,
        ],
        ["BSD-2-Clause"],
        "permissive",
    ),
    (
        [
            COPYRIGHT_NOTICE,
            BSD_PERMISSION_GRANT,
            BSD_SOURCE_CLAUSE,
            BSD_BINARY_CLAUSE,
            BSD_ENDORSEMENT_CLAUSE,
            WARRANTY_DISCLAIMER,
        ],
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        [
            BSD_PERMISSION_GRANT,
            BSD_SOURCE_CLAUSE,
            BSD_BINARY_CLAUSE,
            BSD_ADVERTISING_CLAUSE,
            BSD_ENDORSEMENT_CLAUSE,
            WARRANTY_DISCLAIMER,
        ],
        ["BSD-4-Clause"],
        "permissive",
    ),
    (
        [
            BSD_PERMISSION_GRANT,
            BSD_BINARY_CLAUSE,
            BSD_SOURCE_CLAUSE,
            WARRANTY_DISCLAIMER,
        ],
        [],
        "unknown",
    ),
    (
        [
            BSD_PERMISSION_GRANT,
            BSD_SOURCE_CLAUSE,
            BSD_BINARY_CLAUSE,
            "This licence ends after a year.",
            WARRANTY_DISCLAIMER,
        ],
        [],
        "unknown",
    ),
    (
        [MIT_PERMISSION_GRANT, MIT_NOTICE_CLAUSE, WARRANTY_DISCLAIMER],
        ["MIT"],
        "permissive",
    ),
    ([MIT_PERMISSION_GRANT, WARRANTY_DISCLAIMER], ["MIT-0"], "permissive"),
    ([LGPL_NOTICE], ["LGPL-2.1-or-later"], "copyleft"),
    (["DISTRIBUTED  under the\nApache Licence, v. 2.0"], ["Apache-2.0"], "permissive"),
    (
        ["// SPDX-License-Identifier: GPL-2.0-or-later"],
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    (
        ["Code released under GPLv3.", "Fonts available under the MIT license."],
        ["GPL-3.0-only", "MIT"],
        "copyleft",
    ),
    (
        ["Shared under Creative Commons Attribution-NonCommercial-ShareAlike 4.0."],
        ["CC-BY-NC-SA-4.0"],
        "restricted",
    ),
    (
        ["SPDX-License-Identifier: (MIT OR Apache-2.0)"],
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    (
        ["SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception AND MPL-2.0"],
        ["MPL-2.0", "Apache-2.0"],
        "copyleft",
    ),
    (
        ["Dual licensed under the MIT and GPL licenses."],
        ["MIT", "GPL-1.0-or-later"],
        "copyleft",
    ),
    (
        ["Available under either the ISC License, zlib, or GPLv2."],
        ["GPL-2.0-only", "ISC", "Zlib"],
        "copyleft",
    ),
    (
        ["Licensed under the Apache License 2.0 by students of Harvard and MIT."],
        ["Apache-2.0"],
        "permissive",
    ),
    (["This is not licensed under MIT or GPLv3."], [], "none"),
    (["Licensed under " + "MIT or " * 5000], ["MIT"], "permissive"),
    (
        ["© 2020 Someone", "All Rights Reserved"],
        ["LicenseRef-All-Rights-Reserved"],
        "proprietary",
    ),
    (
        ["This text is placed in the public domain."],
        ["LicenseRef-Public-Domain"],
        "public_domain",
    ),
    (["This is not licensed under the MIT License."], [], "none"),
    (["Ich fahre mit Lizenz.", "My driving licence came from MIT."], [], "none"),
    ([LONG_TEXT, "Released under the MIT License."], ["MIT"], "permissive"),
]


def test_detects_licenses_from_ordered_clauses(spark):
    scanned = scan_licenses(
        documents(
            spark,
            ["\n * ".join(sentences) for sentences, *_ in LICENSE_CASES],
            clashing=True,
        )
    )
    rows = scanned.collect()
    assert [(row.licenses, row.category) for row in sorted(rows)] == [
        case[1:] for case in LICENSE_CASES
    ]
    expected = [
        "copyright",
        "rights_reserved",
        "bsd_permission",
        "bsd_source",
        "bsd_binary",
        "as_is",
    ]
    assert min(rows).sentence_ids == expected
    assert not any(
        node in get_executed_plan(scanned) for node in ("Python", "Arrow", "Exchange")
    )


def test_edge_case_rows_have_no_license(spark):
    assert collect_sorted_tuples(
        scan_licenses(documents(spark, EDGE_CASE_ROWS)), "licenses", "category"
    ) == [([], "none")] * len(EDGE_CASE_ROWS)
    assert scan_licenses(documents(spark, [])).count() == 0


def test_cli_output_matches_reference_sql(spark, data_dir, tmp_path):
    main(["document-licenses", data_dir, f"{tmp_path}/licenses"])
    actual = spark.read.parquet(f"{tmp_path}/licenses").select("doc_id", "license")
    assert_same_rows(
        actual, run_sql(data_dir, queries_sql.LICENSES_OF_ONE_LINE_NOTICES)
    )
