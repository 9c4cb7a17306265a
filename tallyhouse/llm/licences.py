"""Detect licences by hashing normalized text, following the SPDX matching guidelines.

Copies of a licence differ in layout, party names and spelling. Normalization removes these differences, so identical
terms have identical digests and can be matched with a single hash join. Any change to the terms themselves changes
the digest, so neither a modified licence nor a sentence that merely mentions one matches the original. Only text in
copyright statements or in place of a party name is ignored.

Each document is looked up as a whole, and also by paragraph and by line, since notices are usually embedded in a
larger text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import document_key, sanitize_text
from tallyhouse.llm.known_licences import CATEGORIES, ALL_RIGHTS_RESERVED
from tallyhouse.sources.scratch import materialize

# Equivalent spellings and word stems, applied after punctuation has been replaced with spaces.
_EQUIVALENTS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "offence": "offense",
    "organis": "organiz",
    "per cent": "percent",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "sub licens": "sublicens",
    "utilis": "utiliz",
    "whilst": "while",
    "willful": "wilful",
}

_LINE_PREFIX_PATTERN = r"(?md)^[^\p{L}\p{N}\n©]*+"
_YEAR_PATTERN = r"[ \t,:<{\[]*+(?:\d{4}|year|yyyy)"

# Require a copyright symbol or a year, to preserve wrapped lines of terms that happen to start with "copyright".
_COPYRIGHT_PATTERN = rf"(?:copyright[ \t]*+(?:\(c\)|©)|(?:copyright|c\)){_YEAR_PATTERN}|©).*?(?=all\W++rights\W++reserved|$)"
_LIST_MARKER_PATTERN = r"(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=[ \t])"
_RIGHTS_RESERVED_TEXT = "all rights reserved"

# Phrases that delimit a party name in the short licences, and the maximum name length in words.
_PARTY_NAME_DELIMITERS = (
    ("neither the names? of", "may be used to endorse"),
    ("software is provided by", "as is"),
    ("provided as is and", "disclaims all warranties"),
    ("in no event shall", "be liable"),
)
_MAX_NAME_WORDS = 20


def normalize_lines(text: Column) -> Column:
    """Lowercase each line, standardize spelling, and strip punctuation, copyright statements and list markers."""
    terms = F.regexp_replace(
        F.lower(text),
        f"{_LINE_PREFIX_PATTERN}(?:{_COPYRIGHT_PATTERN}|{_LIST_MARKER_PATTERN})",
        "",
    )
    words_only = F.regexp_replace(
        F.replace(terms, F.lit("&"), F.lit(" and ")), r"[^\p{L}\p{N}\n]++", " "
    )
    lines = F.replace(
        F.replace(words_only, F.lit(" \n"), F.lit("\n")), F.lit("\n "), F.lit("\n")
    )
    for variant, canonical in _EQUIVALENTS.items():
        for search_text in dict.fromkeys([variant, variant.replace(" ", "\n")]):
            lines = F.replace(lines, F.lit(search_text), F.lit(canonical))
    return F.trim(lines)


def _strip_party_names(lines: Column) -> Column:
    """Remove party names. Skips texts without "liable", since every licence that names a party contains that word."""
    stripped = lines
    for before, after in _PARTY_NAME_DELIMITERS:
        name_pattern = rf"({before})(?: \S++){{1,{_MAX_NAME_WORDS}}}?(?= {after})"
        stripped = F.regexp_replace(stripped, name_pattern.replace(" ", r"\s++"), "$1")
    return F.when(lines.contains("liable"), stripped).otherwise(lines)


def _digest(lines: Column) -> Column:
    """Beside other terms, "all rights reserved" belongs to the copyright statement; alone, it is a notice."""
    words = F.array_join(
        F.array_remove(F.split(_strip_party_names(lines), "\n"), ""), " "
    )
    terms = F.trim(
        F.replace(F.concat(words, F.lit(" ")), F.lit(f"{_RIGHTS_RESERVED_TEXT} "))
    )
    return F.unhex(
        F.sha2(F.when(words == _RIGHTS_RESERVED_TEXT, words).otherwise(terms), 256)
    ).alias("digest")


def licence_digests(catalogue: DataFrame) -> DataFrame:
    """Return the catalogue with the hexadecimal ``sha256`` of each normalized text, and ``text`` set to null."""
    provided_digest = (
        F.col("sha256") if "sha256" in catalogue.columns else F.lit(None).cast("string")
    )
    lines = F.explode(F.array(normalize_lines(sanitize_text()))).alias("lines")
    normalized = catalogue.select(
        "licence", "category", provided_digest.alias("given"), lines
    )
    computed_digest = F.when(
        F.col("lines").rlike(r"[^\n]"), F.lower(F.hex(_digest(F.col("lines"))))
    )
    digests = normalized.withColumns(
        {
            "text": F.lit(None).cast("string"),
            "sha256": F.coalesce(computed_digest, "given"),
        }
    )
    return digests.drop("given", "lines").dropna(subset=["licence", "sha256"])


def _known_digests(catalogue: DataFrame) -> DataFrame:
    category = F.when(F.col("category").isin(*CATEGORIES), F.col("category")).otherwise(
        CATEGORIES[-1]
    )
    strictness = (
        F.array_position(F.lit(list(CATEGORIES)), category)
        .cast("int")
        .alias("strictness")
    )
    lookup = licence_digests(catalogue).select(
        F.unhex("sha256").alias("digest"), "licence", strictness
    )
    # Materialize so that Spark knows the table's actual size and broadcasts it only if it is small.
    return materialize(lookup.distinct())


def _text_unit_digests(docs: DataFrame) -> DataFrame:
    texts = docs.select(document_key(), normalize_lines(sanitize_text()).alias("lines"))
    lines = F.col("lines")
    paragraphs = F.when(lines.contains("\n\n"), F.split(lines, r"\n{2,}")).otherwise(
        F.array()
    )
    units = F.posexplode(
        F.concat(F.array(lines), paragraphs, F.split(lines, "\n"))
    ).alias("number", "unit")
    return texts.select("key", units).select(
        "key", (F.col("number") == 0).alias("is_whole"), _digest(F.col("unit"))
    )


def scan_licences(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, the sorted ``licences`` found, their strictest ``category``, and the ``scope``.

    The scope is 'document' if the entire text matches a catalogue entry (see ``known_licences``), in which case
    passage matches are ignored. It is 'passage' if only paragraphs or lines match. Unmatched texts, including null
    and empty ones, have no licences, the category 'unknown' and a null scope. Catalogue rows with no licence name or
    nothing to match on are ignored, and a text listed under two licences matches both.

    "All rights reserved" precedes many open licences, so it determines the category only if nothing else matches.
    """
    matches = _text_unit_digests(docs).join(_known_digests(catalogue), "digest")
    strictest = F.max(F.struct(F.col("licence") != ALL_RIGHTS_RESERVED, "strictness"))[
        "strictness"
    ]
    by_scope = matches.groupBy("key", "is_whole").agg(
        F.sort_array(F.collect_set("licence")).alias("licences"),
        strictest.alias("strictness"),
    )
    widest_scope = by_scope.groupBy("key").agg(
        F.max(F.struct("is_whole", "strictness", "licences")).alias("widest")
    )
    doc_licences = widest_scope.select(
        "key",
        "widest.licences",
        F.element_at(F.lit(list(CATEGORIES)), F.col("widest.strictness")).alias(
            "category"
        ),
        F.when(F.col("widest.is_whole"), "document")
        .otherwise("passage")
        .alias("scope"),
    )
    return (
        docs.select(document_key())
        .join(doc_licences, "key", "left")
        .select(
            "key.doc_id",
            F.coalesce("licences", F.array()).alias("licences"),
            F.coalesce("category", F.lit("unknown")).alias("category"),
            "scope",
        )
    )
