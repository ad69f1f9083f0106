"""Tests for license detection based on matched sentences and their order."""

from footfall.llm.licenses import scan_licenses
from tests.llm.corpus import documents, generate_text
from tests.tables import collect_sorted

# The copyright holders are fictitious.
BSD = [
    "Copyright (c) 2020 Some Owner. All rights reserved.\n",
    "Redistribution and use in source and binary forms, with or without\nmodification, are"
    " permitted provided that the following conditions are met:\n",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above\n   copyright notice.",
    "3. The name may not be used to endorse or promote products derived from\nthis software without"
    " specific prior written permission.",
]
MIT = (
    "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of it.\n#\n"
    "# The above copyright notice and this permission notice shall be included in all copies.\n"
)
AS_IS = '# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GPL = (
    " * You can redistribute it and/or modify it under the terms of the GNU %sGeneral Public\n"
    " * License as published by the Free Software Foundation; either version %s of the License."
)
CASES = [
    ("\n".join(BSD), ["BSD-3-Clause"], "permissive"),
    ("\n".join(BSD[:4]), ["BSD-2-Clause"], "permissive"),
    ("\n".join(reversed(BSD[1:4])), [], "unknown"),
    (MIT + AS_IS, ["MIT"], "permissive"),
    (MIT.split("#\n")[0] + AS_IS, ["MIT-0"], "permissive"),
    (GPL % ("", "2"), ["GPL-2.0"], "copyleft"),
    (GPL % ("Lesser ", "2.1"), ["LGPL-2.1"], "copyleft"),
    (
        "Licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    ("Distributed under the GPLv3", ["GPL-3.0"], "copyleft"),
    ("Released under the GPL.", ["GPL"], "copyleft"),
    (
        "a | b |\nLicensed under the Apache License, Version 2.0.\nc",
        ["Apache-2.0"],
        "permissive",
    ),
    ("// SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause"], "permissive"),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    ("Licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA-4.0"], "restricted"),
    (
        "Licenced under a Creative Commons Attribution 4.0 licence",
        ["CC-BY-4.0"],
        "permissive",
    ),
    (
        "This text is dedicated to the public domain.",
        ["Public-Domain"],
        "public_domain",
    ),
    ("© 2021 Some Owner. All rights reserved.", ["All-Rights-Reserved"], "proprietary"),
    (
        "Released under the MIT License. Shared under CC BY-SA.",
        ["CC-BY-SA", "MIT"],
        "copyleft",
    ),
    (
        "Licensed under ISC. Licensed under MIT. Licensed under ISC.",
        ["ISC", "MIT"],
        "permissive",
    ),
    ("This isn't licensed under the MIT License.", [], "none"),
    ("A driving licence is needed to park at MIT, mit Recht.", [], "none"),
    (
        f"{generate_text(1, 100_000)}\nReleased under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    ("", [], "none"),
    (None, [], "none"),
]


def test_detects_licenses_and_categories(spark):
    result_df = scan_licenses(
        documents(spark, [(n, case[0]) for n, case in enumerate(CASES)])
    )
    assert collect_sorted(
        result_df.select("doc_id", "license", "licenses", "category")
    ) == [
        (n, [*licenses, None][0], licenses, category)
        for n, (_, licenses, category) in enumerate(CASES)
    ]


def test_returns_matched_sentence_ids_for_every_input_row(spark):
    rows = [(None, MIT), (1, AS_IS), (1, AS_IS)]
    assert collect_sorted(
        scan_licenses(documents(spark, rows)).select("doc_id", "sentence_ids")
    ) == [
        (None, ["mit_grant", "mit_notice"]),
        *[(1, ["as_is"])] * 2,
    ]
    assert scan_licenses(documents(spark, [])).collect() == []
