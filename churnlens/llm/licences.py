"""Licence scans: known licence sentences, and licences as ordered rules over them.

Texts are cut into sentences, each is put in a plain form and looked up among known
sentences; the identifiers found, in order, are then matched with the licences' rules. A
new licence is a line or two in the tables below. Only DataFrame functions are used.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known sentences by identifier, as in the licences' public texts.
SENTENCES = {
    "mit-notice": "Released under the MIT License.",
    "mit-notice-2": "Licensed under the MIT License.",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-header": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl2-notice": "This work is licensed under the GNU General Public License, version 2.",
    "gpl-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "cc-by-notice": "Licensed under CC BY 4.0.",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-work": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
}
#: Licences by the identifiers that must follow each other; any of a licence's rules will do.
RULES = [
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-notice-2"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("ISC", ["isc-grant"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-header"]),
    ("GPL-3.0", ["gpl3-notice"]),
    ("GPL-2.0", ["gpl2-notice"]),
    ("GPL-3.0-or-later", ["gpl-grant"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-4.0", ["cc-by-work"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
]
#: Licences of the GNU family: title and version as their grants name them.
GNU = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
for _name, (_title, _version) in GNU.items():
    for _mark in ";,":  # both are in use before the version
        _grant = f"This program is free software; you can redistribute it and/or modify it under the terms of the {_title} as published by the Free Software Foundation{_mark}"
        _key = f"{_name.lower()}-grant{'-2' * (_mark == ',')}"
        SENTENCES[f"{_key}-later"] = f"{_grant} either version {_version} of the License, or (at your option) any later version."
        SENTENCES[f"{_key}-only"] = f"{_grant} version {_version} of the License."
        RULES += [(f"{_name}-or-later", [f"{_key}-later"]), (_name, [f"{_key}-only"])]
#: Other licences by sentences that only they have, from their notices or full texts.
TEXTS = {
    "GPL-2.0": ["By contrast, the GNU General Public License is intended to guarantee your freedom to share and change free software--to make sure the software is free for all its users."],
    "GPL-3.0": ["The GNU General Public License is a free, copyleft license for software and other kinds of works."],
    "LGPL-2.0": ["This license, the Library General Public License, applies to some specially designated Free Software Foundation software, and to any other libraries whose authors decide to use it."],
    "LGPL-2.1": ["This license, the Lesser General Public License, applies to some specially designated software packages--typically libraries--of the Free Software Foundation and other authors who decide to use it."],
    "LGPL-3.0": ["This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License, supplemented by the additional permissions listed below."],
    "AGPL-3.0": ["The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, specifically designed to ensure cooperation with the community in the case of network server software."],
    "Apache-2.0": ['"License" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this document.', "Licensed under the Apache License 2.0.", "Licensed under the Apache 2.0 License.", "Licensed under the Apache License, v2.0."],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License."],
    "ISC": ["Licensed under the ISC License."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the Mozilla Public License, version 2.0.", "Licensed under the Mozilla Public License 2.0."],
    "EPL-1.0": ["Eclipse Public License - v 1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html", "Licensed under the Eclipse Public License 1.0."],
    "EPL-2.0": ["Eclipse Public License - v 2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0 which is available at http://www.eclipse.org/legal/epl-2.0.", "Licensed under the Eclipse Public License 2.0."],
    "CC0-1.0": ['The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights (defined below) upon the creator and subsequent owner(s) (each and all, an "owner") of an original work of authorship and/or a database (each, a "Work").', "Licensed under CC0 1.0.", "This work is licensed under CC0 1.0 Universal.", "This work is marked with CC0 1.0 Universal."],
    "Unlicense": ["This is free and unencumbered software released into the public domain.", "Released under the Unlicense.", "Licensed under the Unlicense."],
}
for _name, (_title, _version) in GNU.items():
    TEXTS.setdefault(_name, []).extend(f"{_says} the {_title}, version {_version}." for _says in ("This work is licensed under", "Licensed under", "Released under"))
for _name, _texts in TEXTS.items():
    for _k, _text in enumerate(_texts, 1):
        if _text not in SENTENCES.values():
            SENTENCES[f"{_name.lower()}-text-{_k}"] = _text
            RULES.append((_name, [f"{_name.lower()}-text-{_k}"]))
#: What leads in the sample grant at the end of a full text, which is no grant itself.
SENTENCES |= {"sample-program": "To do so, attach the following notices to the program.", "sample-library": "To apply these terms, attach the following notices to the library."}
_SAMPLE = r"\|sample-[a-z]+(?:\|[al]?gpl-[^|]*grant[^|]*)+"
_SPDX_ID = r"[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?\+?"
_SPDX = rf"(?i:SPDX-License-Identifier):[ \t]*(\(*{_SPDX_ID}\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*{_SPDX_ID}\)*)*)"
_HINT = r"(?i)licen[cs]e|permission|redistribut|public domain|free software|CC0"  # every known sentence has one of these
_END = r"(?<=[.!?:;])\s+(?:(?:\d+\.|[*-])\s+)?"


def plain(sentence: str) -> str:
    """Letters and digits in lower case, one space between words."""
    return re.sub(r"[^a-z0-9]+", " ", sentence.lower()).strip()


def _clauses(sentence: str) -> list[str]:
    """The plain forms of the parts that a text's sentence is cut into."""
    return [plain(x) for x in re.split(_END, sentence)]


def _identifiers() -> dict[str, str]:
    """The identifier of every clause; one that several sentences share has one."""
    found: dict[str, str] = {}
    for key, sentence in SENTENCES.items():
        parts = _clauses(sentence)
        for k, part in enumerate(parts, 1):
            found.setdefault(part, key if len(parts) == 1 else f"{key}.{k}")
    return found


_CLAUSES = _identifiers()
_FREE = "is free software"  # whatever a grant calls the work, and with a copyright line before it
#: Whoever's name may not be used, and whoever's contributors.
_NAMES = "be used to endorse or promote products derived from this software without specific prior written permission"
#: A notice within a sentence, such as "This project is licensed under ... - see the LICENSE file for details."
_NOTICE = r"^(?:.*(?<!not) )?(?:licensed|released|distributed|available) under (?:the terms of )?(?:the )?(.*?)(?: see .*)?$"


def _steps(keys: list[str]) -> list[str]:
    """The clauses of a rule's sentences, in order."""
    return [_CLAUSES[part] for key in keys for part in _clauses(SENTENCES[key])]


def _known(sentences: Column) -> Column:
    """The identifiers of the known ones among ``sentences``, in order."""
    table = F.create_map(*(F.lit(x) for pair in _CLAUSES.items() for x in pair))
    forms = F.transform(sentences, lambda s: F.trim(F.regexp_replace(F.lower(s), "[^a-z0-9]+", " ")))
    notice = lambda s: F.when(s.contains(" under "), F.element_at(table, F.regexp_replace(s, _NOTICE, "licensed under the $1")))
    found = F.transform(forms, lambda s: F.when(s.endswith(_FREE), F.lit(_CLAUSES[f"this program {_FREE}"])).when(s.endswith(_NAMES), F.lit("bsd-names")).otherwise(F.coalesce(F.element_at(table, s), notice(s))))
    return F.filter(found, lambda x: x.isNotNull())


def _tagged(text: Column) -> Column:
    """The licences that SPDX lines name, without exceptions to them."""
    named = F.regexp_replace(F.array_join(F.regexp_extract_all(text, F.lit(_SPDX), F.lit(1)), " AND "), rf"\s+WITH\s+\(*{_SPDX_ID}", "")
    ids = F.filter(F.regexp_extract_all(named, F.lit(f"({_SPDX_ID})"), F.lit(1)), lambda x: ~x.isin("AND", "OR", "NONE", "NOASSERTION"))
    return F.transform(ids, lambda x: F.regexp_replace(F.regexp_replace(x, r"^([AL]?GPL-[0-9.]+)\+$", "$1-or-later"), r"^([AL]?GPL-[0-9.]+)-only$", "$1"))


def licence_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``licences`` and ``sentences`` for each row of ``docs``.

    ``licences`` are the names of all rules met and of those in SPDX lines, each once, in alphabetical order; one whose
    rule is only the start of another rule that is met, too, gives way to it. ``sentences``
    are the identifiers found, line by line and then across line breaks. NULL, empty and
    other texts without a licence have empty lists; repeated rows get equal results.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.when(text.rlike(_HINT), text).otherwise("").alias("text"))
    rows = rows.withColumn("lines", _known(F.split("text", rf"\n|{_END}")))
    rows = rows.withColumn("wrapped", _known(F.split(F.regexp_replace("text", r"\n(?!\s*\n)", " "), rf"\n|{_END}")))
    path = lambda ids: F.regexp_replace(F.concat(F.lit("|"), F.array_join(ids, "|"), F.lit("|")), _SAMPLE, "")
    rows = rows.withColumns({"in_lines": path("lines"), "in_wrapped": path("wrapped")})

    def met(ids: list[str]) -> Column:
        wanted = F.lit(f"|{'|'.join(ids)}|")
        return F.contains("in_lines", wanted) | F.contains("in_wrapped", wanted)

    names, rules = [], [(name, _steps(keys)) for name, keys in RULES]
    for name, ids in rules:
        longer = [met(other) for _, other in rules if len(other) > len(ids) and other[: len(ids)] == ids]
        holds = met(ids)
        for more in longer:
            holds &= ~more
        names.append(F.when(holds, F.lit(name)))
    licences = F.array_sort(F.array_distinct(F.concat(F.array_compact(F.array(*names)), _tagged(F.col("text")))))
    return rows.select(F.col("id").alias(id_col), licences.alias("licences"), F.array_distinct(F.concat("lines", "wrapped")).alias("sentences"))
