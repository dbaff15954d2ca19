"""Licence rules on short notices, whole licence texts and lookalikes."""

from __future__ import annotations

from churnlens.llm.licences import SENTENCES, licence_scan


def test_rules_need_their_sentences_in_order(spark):
    s = SENTENCES
    wrapped = s["mit-grant"].replace(" to ", "\nto ") + "\n\n" + s["mit-condition"].replace("notice ", "notice\n")
    bsd = [s["bsd-grant"], "1. " + s["bsd-source"], "2. " + s["bsd-binary"]]
    texts = {
        1: (f"Some story.\n{s['mit-notice']}\nMore.", ["MIT"]),
        2: (wrapped, ["MIT"]),
        3: ("\n".join(bsd), ["BSD-2-Clause"]),
        4: ("\n".join([*bsd, "3. " + s["bsd-names"]]), ["BSD-3-Clause"]),
        5: ("\n".join(reversed(bsd)), []),
        6: ("A licence plate. Permission denied.", []),
        7: (f"{s['gpl3-notice']} {s['cc-by-nc-notice']}", ["CC-BY-NC-4.0", "GPL-3.0"]),
        8: (s["apache-header"], ["Apache-2.0"]),
        9: (None, []),
        10: ("", []),
    }
    df = spark.createDataFrame([(i, t, "x") for i, (t, _) in texts.items()], "doc_id long, text string, licences string")
    assert {r.doc_id: r.licences for r in licence_scan(df).collect()} == {i: want for i, (_, want) in texts.items()}
    assert licence_scan(df.limit(0)).count() == 0


def test_grants_are_told_apart_by_title_and_version(spark):
    grant = "This {} is free software{} you can redistribute it and/or modify\n# it under the terms of the GNU {} as published by\n# the Free Software Foundation{} {}version {} of the License{}.\n"
    later = ", or\n# (at your option) any later version"
    texts = [
        (grant.format("program", ";", "General Public License", ";", "either ", 2, later), ["GPL-2.0-or-later"]),
        (grant.format("file", ":", "General Public License", ",", "either ", 3, later), ["GPL-3.0-or-later"]),
        (grant.format("program", ":", "Affero General Public License", ",", "either ", 3, later), ["AGPL-3.0-or-later"]),
        (grant.format("library", ";", "Lesser General Public License", ";", "either ", 2.1, later), ["LGPL-2.1-or-later"]),
        (grant.format("program", ";", "General Public License", ";", "", 2, ""), ["GPL-2.0"]),
        ("This program is free software; you can have it. See our license.", []),
        (SENTENCES["gpl-grant"], ["GPL-3.0-or-later"]),
    ]
    df = spark.createDataFrame([(i, f"# Copyright Some One\n#\n# {t}") for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.licences for r in licence_scan(df).collect()} == {i: want for i, (_, want) in enumerate(texts)}


def test_common_licences_full_texts_and_tags(spark):
    preamble = SENTENCES["gpl-3.0-text-1"].replace("for ", "for\n")
    sample = f"{SENTENCES['sample-program']}  It is safest so.\n\n    {SENTENCES['gpl-grant']}"
    texts = [
        (f"{preamble}\n\n{sample}", ["GPL-3.0"]),
        (f"{SENTENCES['gpl-grant']}\n\n{preamble}\n\n{sample}", ["GPL-3.0", "GPL-3.0-or-later"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy", ["MPL-2.0"]),
        ("Eclipse Public License - v 2.0\n\nTHE PROGRAM", ["EPL-2.0"]),
        ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
        ("This work is licensed under CC0 1.0 Universal.", ["CC0-1.0"]),
        ("/* SPDX-License-Identifier: (GPL-2.0+ WITH Classpath-exception-2.0) OR MIT */", ["GPL-2.0-or-later", "MIT"]),
        ("<!-- SPDX-License-Identifier: Zlib-->\n# SPDX-License-Identifier: LGPL-2.1-only", ["LGPL-2.1", "Zlib"]),
    ]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.licences for r in licence_scan(df).collect()} == {i: want for i, (_, want) in enumerate(texts)}


def test_holders_may_have_any_name_and_notices_stand_in_sentences(spark):
    s = SENTENCES
    bsd = "\n".join([s["bsd-grant"], "1. " + s["bsd-source"], "2. " + s["bsd-binary"]])
    names = s["bsd-names"]
    texts = [
        (f"{bsd}\n3. {names.replace('the copyright holder', 'Some Lab, Inc.')}", ["BSD-3-Clause"]),
        (f"{bsd}\n3. {names.replace('Neither the name of the copyright holder nor the names of its contributors may', 'The name of the author may not')}", ["BSD-3-Clause"]),
        ("This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.", ["MIT"]),
        ("Licensed under the Apache License 2.0.", ["Apache-2.0"]),
        ("The tool is released under the terms of the Apache License, Version 2.0.", ["Apache-2.0"]),
        ("Distributed under the BSD 3-Clause License.", ["BSD-3-Clause"]),
        ("It is not licensed under the MIT License.", []),
        ("A licence is under review.", []),
    ]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.licences for r in licence_scan(df).collect()} == {i: want for i, (_, want) in enumerate(texts)}
