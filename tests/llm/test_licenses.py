import pytest

from starloom.llm.licenses import RULES, SENTENCES, find_licenses

MIT = """The MIT License (MIT)

Copyright (c) 2020 Somebody

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
BSD_2 = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
# 1. Redistributions of source code must retain the above copyright notice,
#    this list of conditions and the following disclaimer.
# 2. Redistributions in binary form must reproduce the above copyright notice,
#    this list of conditions and the following disclaimer in the documentation
#    and/or other materials provided with the distribution.
"""
BSD_NAMES = """# 3. Neither the name of the copyright holder nor the names of its contributors
#    may be used to endorse or promote products derived from this software
#    without specific prior written permission.
"""
LGPL = """ * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.
"""
AGPL = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU Affero General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
"""
EPL = """/* Copyright (c) 2019 Somebody
 *
 * This program and the accompanying materials are made
 * available under the terms of the Eclipse Public License {}
 * which is available at https://www.eclipse.org/legal/epl-2.0{}
 */
"""
ZLIB = """Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:
"""
CASES = [
    (None, []),
    ("", []),
    ("We talk about the MIT License here and about the GNU General Public License.", []),
    ("no stop before\nReleased under the MIT License.\nand after", ["MIT"]),
    ("Good. LICENSED under the  Apache License, version 2.0!\nMore", ["Apache-2.0"]),
    ("                Apache License\n          Version 2.0, January 2004\n   http://www.apache.org/licenses/", ["Apache-2.0"]),
    ("Version 2.0, January 2004\nApache License", []),
    (MIT, ["MIT"]),
    (BSD_2, ["BSD-2-Clause"]),
    (BSD_2 + BSD_NAMES, ["BSD-3-Clause"]),
    (BSD_NAMES + BSD_2, ["BSD-2-Clause"]),
    (BSD_2 + BSD_NAMES.replace("the copyright holder", "Google Inc."), ["BSD-3-Clause"]),
    (BSD_2 + BSD_NAMES.replace("the copyright holder", "the Society " + "of Letters " * 3000), ["BSD-3-Clause"]),
    (BSD_2 + BSD_NAMES.replace("the copyright holder", "Some. Company,\n#    Ltd.") + "# THIS SOFTWARE IS", ["BSD-3-Clause"]),
    (BSD_2 + BSD_NAMES.replace("its contributors", "other contributors"), ["BSD-3-Clause"]),
    (BSD_2 + "\n" + BSD_2 + BSD_NAMES, ["BSD-3-Clause", "BSD-2-Clause"]),
    (BSD_2 + BSD_NAMES + "\n" + BSD_2, ["BSD-3-Clause", "BSD-2-Clause"]),
    (BSD_2 + BSD_NAMES + "\n" + BSD_2 + BSD_NAMES, ["BSD-3-Clause"]),
    ("// SPDX-License-Identifier: MIT\nint x;", ["MIT"]),
    ("Licensed under CC BY-NC 4.0.\nThis work is licensed under the GNU General Public License, version 3.", ["GPL-3.0", "CC-BY-NC-4.0"]),
    ("filler words. " * 50_000 + "Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
    ("The end.\nAll rights reserved.\n", ["All-Rights-Reserved"]),
    ("Copyright 2020 Somebody Ltd. All Rights Reserved", ["All-Rights-Reserved"]),
    ("All rights reserved.\nReleased under the MIT License.", ["MIT", "All-Rights-Reserved"]),
    ("She said that all rights reserved for members had lapsed.", []),
    (LGPL, ["LGPL-2.1"]),
    ("   GNU LESSER GENERAL PUBLIC LICENSE\n     Version 3, 29 June 2007\n\n Copyright", ["LGPL-3.0"]),
    (AGPL, ["AGPL-3.0"]),
    ("This work is licensed under the GNU Affero General Public License, version 3.", ["AGPL-3.0"]),
    (EPL.format("2.0", "/"), ["EPL-2.0"]),
    (EPL.format("v. 2.0", "."), ["EPL-2.0"]),
    ("Eclipse Public License - v 1.0\n\nTHE ACCOMPANYING PROGRAM", ["EPL-1.0"]),
    (ZLIB, ["Zlib"]),
    ("Distributed under the Boost Software License, Version 1.0.\n(See file)", ["BSL-1.0"]),
    ("Licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA-4.0"]),
    ("Licensed under CC BY-NC-ND 4.0. Licensed under CC BY-ND 4.0.", ["CC-BY-ND-4.0", "CC-BY-NC-ND-4.0"]),
]


@pytest.fixture(scope="module")
def found(spark):
    rows = [(i, text, "x") for i, (text, _) in enumerate(CASES)]
    return find_licenses(spark.createDataFrame(rows, "doc_id int, text string, licenses string"))


def test_licenses_of_texts(found):
    assert found.columns == ["doc_id", "text", "license_sentences", "licenses"]
    assert {r.doc_id: r.licenses for r in found.collect()} == {i: names for i, (_, names) in enumerate(CASES)}
    assert found.limit(0).count() == 0


def test_every_known_sentence_is_found_by_itself(spark):
    rows = [(i, text) for i, texts in SENTENCES.items() for text in texts]
    found = find_licenses(spark.createDataFrame(rows, "name string, text string"))
    assert all(r.license_sentences == [r.name] for r in found.collect())


def test_rules_use_known_sentences():
    assert {i for family in RULES for _, rule in family for i in rule} <= set(SENTENCES)


def test_no_python_on_the_way(found):
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
