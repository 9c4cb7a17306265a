"""Licence catalogues: reference tables with ``licence``, ``category`` and ``text`` columns.

Instead of a text, a row may provide its digest in a ``sha256`` column, as computed by ``licences.licence_digests``.
"""

from collections.abc import Iterator
from importlib.resources import files
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.tables import literal_table

# Ordered from least to most restrictive. Unclassified licences must be assumed to be restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "proprietary",
    "unclassed",
)

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Maps each SPDX identifier to its category and the aliases used in licence notices.
_LICENCES = {
    "CC0-1.0": ("public-domain", "CC0", "CC0 1.0 Universal"),
    "Unlicense": ("public-domain",),
    "MIT": ("permissive",),
    "ISC": ("permissive",),
    "Zlib": ("permissive",),
    "0BSD": ("permissive", "BSD Zero Clause License"),
    "BSD-2-Clause": ("permissive", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": (
        "permissive",
        "3-Clause BSD License",
        "New BSD License",
        "Modified BSD License",
    ),
    "Apache-2.0": ("permissive", "Apache License 2.0", "Apache License, Version 2.0"),
    "CC-BY-4.0": (
        "permissive",
        "Creative Commons Attribution 4.0 International License",
    ),
    "MPL-1.1": (
        "weak-copyleft",
        "Mozilla Public License 1.1",
        "Mozilla Public License, version 1.1",
    ),
    "MPL-2.0": (
        "weak-copyleft",
        "Mozilla Public License 2.0",
        "Mozilla Public License, version 2.0",
    ),
    "LGPL-2.0": ("weak-copyleft", "GNU Library General Public License, version 2"),
    "LGPL-2.1": (
        "weak-copyleft",
        "LGPLv2.1",
        "GNU Lesser General Public License, version 2.1",
    ),
    "LGPL-3.0": (
        "weak-copyleft",
        "LGPLv3",
        "GNU Lesser General Public License, version 3",
    ),
    "GPL-2.0": (
        "copyleft",
        "GPLv2",
        "GNU General Public License v2.0",
        "GNU General Public License, version 2",
    ),
    "GPL-3.0": (
        "copyleft",
        "GPLv3",
        "GNU General Public License v3.0",
        "GNU General Public License, version 3",
    ),
    "AGPL-3.0": ("copyleft", "AGPLv3", "GNU Affero General Public License, version 3"),
    "GFDL-1.2": ("copyleft", "GNU Free Documentation License, version 1.2"),
    "GFDL-1.3": ("copyleft", "GNU Free Documentation License, version 1.3"),
    "CC-BY-SA-4.0": (
        "copyleft",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "restricted",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": ("restricted",),
    "CC-BY-NC-ND-4.0": ("restricted",),
}

# Fragments combined to generate one-sentence notices.
_SUBJECTS = ("", "This work is", "This project is", "This software is")
_VERBS = ("licensed under", "released under", "distributed under")
_ARTICLES = ("", "the", "a")

# Opening paragraphs of the standard licence headers for source files.
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation, either version {} of the License, or (at your option) "
    "any later version."
)
_HEADERS = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ),
    "GPL-2.0": _GNU_HEADER.format("General", 2),
    "GPL-3.0": _GNU_HEADER.format("General", 3),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General", 3),
    "AGPL-3.0": _GNU_HEADER.format("Affero General", 3),
}


def _generate_text_variants(licence: str, names: list[str]) -> Iterator[str]:
    names = [licence, f"{licence} License", *names]
    yield from map(" ".join, product(_SUBJECTS, _VERBS, _ARTICLES, names))
    yield from (f"License: {name}" for name in names)
    for suffix in ("", "-only", "-or-later") if "GPL" in licence else ("",):
        yield f"SPDX-License-Identifier: {licence}{suffix}"
    if licence in _HEADERS:
        yield _HEADERS[licence]
    if (file := files(__package__) / "licence_texts" / f"{licence}.txt").is_file():
        terms = file.read_text(encoding="utf-8")
        titles = (
            "",
            *names,
            f"The {licence} License",
            f"The {licence} License ({licence})",
        )
        variants = dict.fromkeys(
            [terms, terms.replace("and/or distribute", "and distribute")]
        )
        yield from map("\n".join, product(titles, variants))


def common_licences(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue: short licences in full, digests of long ones, and common notices and headers."""
    rows = [
        (licence, category, text, None)
        for licence, (category, *names) in _LICENCES.items()
        for text in _generate_text_variants(licence, names)
    ]
    rows.append((ALL_RIGHTS_RESERVED, "proprietary", "All rights reserved.", None))
    for line in (
        (files(__package__) / "licence_texts" / "digests.txt")
        .read_text(encoding="utf-8")
        .splitlines()
    ):
        digest, licence = line.split()[:2]
        rows.append((licence, _LICENCES[licence][0], None, digest))
    return literal_table(
        spark, rows, "licence string, category string, text string, sha256 string"
    )


def read_licence_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalogue from a folder with one file per licence, named by identifier, as in the SPDX licence list."""
    licence = F.regexp_replace(F.col("_metadata.file_name"), r"\.txt$", "")
    category_map = F.create_map(
        *(F.lit(part) for name, entry in _LICENCES.items() for part in (name, entry[0]))
    )
    category = F.try_element_at(
        category_map, F.regexp_replace(licence, "-only$|-or-later$", "")
    )
    texts = spark.read.text(folder, wholetext=True)
    return texts.select(licence, category, "value").toDF("licence", "category", "text")
