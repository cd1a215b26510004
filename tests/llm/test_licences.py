"""Tests for licence detection. All copyright holders named here are fictional."""

from swipelink.llm.licences import scan_licences
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    as_dicts,
    clashes_survive,
    make_documents,
    prose,
    with_conflicting_columns,
)

MIT = """/* Copyright (c) 2020 Nobody Example
 *
 * Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal
 * in the Software without restriction, subject to the following conditions:
 *
 * The above copyright notice and this permission notice shall be included in all
 * copies or substantial portions of the Software.
 *
 * THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND. IN NO EVENT SHALL THE
 * AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY.
 */"""
BSD = [
    "Copyright 1999 Nobody Example. All rights reserved.",
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. No name may be used to endorse or promote products derived from this software without permission.",
    "THIS SOFTWARE IS PROVIDED ``AS IS'' AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.",
    "WE SHALL NOT BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES.",
]
GPL = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 2 of the License, or
# (at your option) any later version.
# It is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY.
"""
GPL_EXCEPTION = "# As a special exception, the copyright holders of this library give you permission to link it."
CASES = {
    MIT: ["MIT"],
    "\n".join(BSD): ["BSD-3-Clause"],
    "\n".join(BSD[:4] + BSD[5:]): ["BSD-2-Clause"],
    "\n".join([BSD[1], BSD[3], BSD[2], *BSD[4:]]): [],
    "\n".join([*BSD[1:5], "4. No permission is given for use at sea.", *BSD[5:]]): [],
    GPL: ["GPL-2.0-or-later"],
    GPL + GPL_EXCEPTION: ["GPL-2.0-or-later WITH Classpath-exception-2.0"],
    GPL.replace("GNU", "GNU Lesser").replace("version 2", "version 2.1"): [
        "LGPL-2.1-or-later"
    ],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "Released under GPLv3": ["GPL-3.0-only"],
    "// SPDX-License-Identifier: AGPL-3.0-or-later\nint main": ["AGPL-3.0-or-later"],
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT OR Apache-2.0"],
    'Licensed under the Apache License, Version 2.0 (the "License");': ["Apache-2.0"],
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": [
        "MPL-2.0"
    ],
    "no full stop |\nLicensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Text is available under the Creative Commons Attribution-ShareAlike 3.0 Licence.": [
        "CC-BY-SA-3.0"
    ],
    "Released under the MIT License. Released under the MIT licence. All rights reserved.": [
        "MIT",
        "LicenseRef-All-Rights-Reserved",
    ],
    "This is not released under the MIT License.": [],
    "The MIT License is shorter than the GPL. Driving licences are issued under mitigating terms.": [],
}


def test_detects_licences_from_sentence_sequences(spark):
    assert {
        row["text"]: row["licences"]
        for row in as_dicts(scan_licences(make_documents(spark, list(CASES))))
    } == CASES


def test_custom_sentences_and_rule_precedence(spark):
    sentences = {"share": "you may share", "credit": "you must give credit"}
    rules = [("Share-With-Credit", "share credit"), ("Share", "share")]
    docs_df = make_documents(
        spark,
        [
            "You may share. Plain words. You must give credit! You never know. You may share."
        ],
    )
    (row,) = as_dicts(
        scan_licences(docs_df, cues=["you"], sentences=sentences, rules=rules)
    )
    assert row["sentence_ids"] == ["share", "credit", "unknown", "share"]
    assert (row["licences"], row["n_unexplained"]) == (
        ["Share-With-Credit", "Share"],
        1,
    )


def test_handles_edge_case_rows(spark):
    duplicate_doc = {"doc_id": None, "text": f"{prose(1, 200_000)}\n{MIT}"}
    actual = as_dicts(
        scan_licences(
            with_conflicting_columns(
                make_documents(spark, [*EDGE_CASE_TEXTS, duplicate_doc, duplicate_doc]),
                "Licences",
                "matched",
            )
        )
    )
    assert [row["licences"] for row in actual] == [[]] * len(EDGE_CASE_TEXTS) + [
        ["MIT"]
    ] * 2
    assert all(clashes_survive(row) and row["matched"] == "mine" for row in actual)
    assert scan_licences(make_documents(spark, [])).isEmpty()
