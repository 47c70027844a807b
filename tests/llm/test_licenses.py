from faultscope.llm import licenses


def test_sentences_and_rules(spark, odd_docs):
    grant, notice = licenses.SENTENCES["mit-grant"], licenses.SENTENCES["mit-notice"]
    rows = [(1, "Some text.\nReleased under the MIT License."), (2, f"{grant}: {notice}."), (3, f"{notice}. {grant}."),
            (4, "X it.\nLicensed under the Apache License, Version 2.0.\nLicensed under CC BY-NC 4.0."), (5, "A license for it."), (6, None),
            (7, "no stop\nThis work is licensed under the GNU General Public License, version 3.")]
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {1: ["MIT"], 2: ["MIT"], 3: [], 4: ["Apache-2.0", "CC-BY-NC-4.0"], 5: [], 6: [], 7: ["GPL-3.0"]}
    assert all(not r.licenses for r in licenses.find_licenses(odd_docs).collect())


BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
ENDORSE = """3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
GNU = """# This {0} is free software{1} you can redistribute it and/or modify
# it under the terms of the GNU {2}General Public
# License as published by the Free Software Foundation; either
# version {3} of the License, or (at your option) any later version."""


def test_standard_texts_and_headers(spark):
    cases = [
        (BSD, ["BSD-2-Clause"]), (BSD + ENDORSE, ["BSD-3-Clause"]),
        (GNU.format("program", ":", "", 3), ["GPL-3.0"]), (GNU.format("program", ";", "", 2), ["GPL-2.0"]),
        (GNU.format("library", ";", "Lesser ", "2.1"), ["LGPL-2.1"]), (GNU.format("program", ":", "Affero ", 3), ["AGPL-3.0"]),
        ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that "
         "the above\ncopyright notice and this permission notice appear in all copies.", ["ISC"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed", ["MPL-2.0"]),
        ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
        ("Creative Commons Legal Code\n\nCC0 1.0 Universal", ["CC0-1.0"]),
        ("This project is released under the MIT License.", ["MIT"]), ("// SPDX-License-Identifier: (MIT OR Apache-2.0)\nint x;", ["Apache-2.0", "MIT"]),
        ("/* SPDX-License-Identifier: GPL-2.0-or-later */", ["GPL-2.0"]), ("License: BSD-3-Clause\nName: x", ["BSD-3-Clause"]),
        ("Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file", ["Apache-2.0"]),
        ("Released under GPLv3.", ["GPL-3.0"]), ("All text is available under CC BY-SA 4.0.", ["CC-BY-SA-4.0"]),
        ("You may use it; licensed under either of MIT or Apache 2.0.", ["Apache-2.0", "MIT"]),
        ("It is not licensed under the MIT License.", []), ("He got a driving license under the old rules.", []),
        ("a work licensed under version 3 of the GNU Affero General Public License", []),
    ]
    docs = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(cases)], "doc_id bigint, text string")
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(docs).collect()}
    assert [(text, found[k]) for k, (text, want) in enumerate(cases) if found[k] != want] == []
