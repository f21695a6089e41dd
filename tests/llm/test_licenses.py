"""Tests for license text normalization and matching. All copyright holders are fictional."""

from __future__ import annotations

import re
import textwrap
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_multiset
from tilewise.llm import queries
from tilewise.llm.license_texts import LICENSE_VARIANTS, known_texts
from tilewise.llm.licenses import EQUIVALENT_SPELLINGS, scan_licenses
from tilewise.runtime import create_small_dataframe

MIT, BSD, APACHE = (
    dict(LICENSE_VARIANTS)[name] for name in ("MIT", "BSD-2-Clause", "Apache-2.0")
)
SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def plain_digest(text: str) -> str:
    """Normalize the text word by word and return its reference digest. Assumes no copyright statement."""
    words = text.lower().replace("all rights reserved", "").split()
    normalized_chars = []
    for prev_word, word in zip(["", *words], words):
        label = word.removeprefix("(")[:-1]
        is_number = (
            label.isascii()
            and label.isdigit()
            and len(label) < 3
            and not prev_word.endswith("version")
        )
        if not (
            word[-1] in ".)"
            and (is_number or (len(label) == 1 and "a" <= label <= "z"))
        ):
            for spelling, canonical in EQUIVALENT_SPELLINGS.items():
                word = word.replace(spelling, canonical)
            normalized_chars += filter(str.isalnum, word)
    return sha256("".join(normalized_chars).encode()).hexdigest()


def make_rewrapped_variants(text: str) -> list[str]:
    """Return a single-line version of the text, plus versions wrapped at a range of widths."""
    paragraphs = [
        " ".join(paragraph.split()) for paragraph in re.split(r"\n\s*\n", text)
    ]
    wrapped = (
        "\n\n".join(textwrap.fill(paragraph, width) for paragraph in paragraphs)
        for width in range(40, 121, 2)
    )
    return [" ".join(paragraphs), *wrapped]


def test_license_matches_despite_formatting_changes(spark, each_join):
    variants = {
        f"The MIT License (MIT)\n\nCopyright (c) 2020 Ada Example\n{MIT}": "MIT",
        f"© Example Ltd\r\nCopyright The Example Authors\r\n{MIT.upper()}".replace(
            "\n\n", "\r\n\r\n"
        ): "MIT",
        textwrap.indent(textwrap.fill(MIT, 17), " * "): "MIT",
        MIT.replace("sublicense", "sub-licence")
        .replace('"', "”")
        .replace(" and ", " & "): "MIT",
        f"# Copyright 1999-2004, Bo Sample\n# All rights reserved.\n{BSD}": "BSD-2-Clause",
        BSD.replace("1. ", "* ")
        .replace("2. ", "(b) ")
        .replace("HOLDER ", "OWNER "): "BSD-2-Clause",
        "Copyright [yyyy] [name of copyright owner]\n"
        + APACHE.replace("http:", "https:"): "Apache-2.0",
    }
    assert collect_by_doc_id(
        scan_licenses(make_docs_df(spark, variants)), "license"
    ) == dict(enumerate(variants.values()))


def test_wording_changes_prevent_match(spark):
    texts = [
        MIT + "The Software shall be used for good.",
        MIT.replace("free of charge", "for a fee"),
        MIT[:-40],
        "This is not released under the MIT License.",
        "Licensed under the Apache License, Version 1.1.",
    ]
    assert collect_multiset(
        scan_licenses(make_docs_df(spark, texts)).selectExpr("license", "size(notices)")
    ) == {(None, 0): 5}


def test_every_known_text_matches_its_license(spark):
    names, texts = zip(*known_texts())
    assert collect_by_doc_id(
        scan_licenses(make_docs_df(spark, texts)), "license"
    ) == dict(enumerate(names))


def test_normalization_is_compatible_with_stored_digests(spark):
    digest = scan_licenses(make_docs_df(spark, [MIT])).first().digest
    assert digest == "16678a14b4fec6a8c2e31ca2edb5437349d0d2f28eb44936e9ad828592d8ec11"


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(),
    reason="this system has no copies of the long licences",
)
def test_long_licenses_match_by_digest(spark):
    license_by_file = {
        "Apache-2.0": "Apache-2.0",
        "GPL-3": "GPL-3.0-only",
        "MPL-2.0": "MPL-2.0",
        "Artistic": None,
    }
    texts = [
        (SYSTEM_LICENSES / file).read_text().replace("License", "LICENCE")
        for file in license_by_file
    ]
    assert collect_by_doc_id(
        scan_licenses(make_docs_df(spark, texts)), "license"
    ) == dict(enumerate(license_by_file.values()))


def test_matching_ignores_line_wrapping(spark):
    texts = [
        f"Copyright (c) 2019-2020 The Regents of the University of Example\n{text}"
        for _, text in LICENSE_VARIANTS
    ]
    files = [
        "Apache-2.0",
        "CC0-1.0",
        "GFDL-1.3",
        "GPL-2",
        "GPL-3",
        "LGPL-2.1",
        "LGPL-3",
        "MPL-2.0",
    ]
    texts += [
        (SYSTEM_LICENSES / file).read_text()
        for file in files
        if SYSTEM_LICENSES.is_dir()
    ]
    ids, variants = zip(
        *(
            (doc_id, variant)
            for doc_id, text in enumerate(texts)
            for variant in make_rewrapped_variants(text)
        )
    )
    actual = collect_multiset(
        scan_licenses(make_docs_df(spark, variants, ids)), "doc_id", "license"
    )
    assert len(actual) == len(texts) and all(name for _, name in actual)


def test_copyright_removal_preserves_surrounding_text(spark):
    holders = [
        "Acme Inc.",
        "jdoe",
        "Bo J. Sample <bo@x.test>",
        "Acme Co., Ltd.",
        "Ada van Example and contributors",
    ]
    cases = {
        **{
            f"Copyright (c) 2018, 2020 {holder} {' '.join(MIT.split())}": ("MIT", False)
            for holder in holders
        },
        f"Copyright 2020 Ada Example\n{dict(LICENSE_VARIANTS)['MPL-2.0'].strip()}": (
            "MPL-2.0",
            False,
        ),
        f"Copyright (c) 2020 Acme Inc. All rights reserved.\n{MIT}": ("MIT", True),
        f"Copyright 2020 Acme. Commercial use is forbidden.\n{MIT}": (None, False),
        f"Copyright 2020 Acme\nNOT FOR RESALE\n{MIT}": (None, False),
        f"Copyright 2020 Acme, resale is forbidden\n{MIT}": (None, False),
    }
    result_df = (
        scan_licenses(make_docs_df(spark, cases))
        .orderBy("doc_id")
        .select("license", "rights_reserved")
    )
    assert result_df.collect() == list(cases.values())


def test_corpus_digests_match_reference(spark, medium_tables):
    texts = [
        *(row[1] for row in read_table_rows(medium_tables, "documents")),
        *(text for _, text in known_texts()),
    ]
    texts_with_copyright = (
        f"Copyright © {1990 + index % 30} Example Ltd.\n{text}"
        for index, text in enumerate(texts)
    )
    assert collect_by_doc_id(
        scan_licenses(make_docs_df(spark, texts_with_copyright)), "digest"
    ) == dict(enumerate(map(plain_digest, texts)))


def test_detects_line_and_paragraph_notices_in_long_text(spark):
    header = textwrap.indent(
        dict(LICENSE_VARIANTS)["MPL-2.0"], "// ", lambda line: True
    )
    footer = (
        "LICENCED UNDER CC BY-NC 4.0\nlicensed under cc-by-nc-4.0.\nAll Rights Reserved"
    )
    text = f"{prose(1, 30_000)}\n{header}//\ncode\n{footer}"
    row = scan_licenses(make_docs_df(spark, [text])).first()
    assert (row.license, row.notices, row.rights_reserved) == (
        None,
        ["CC-BY-NC-4.0", "MPL-2.0"],
        True,
    )


def test_custom_catalog_with_ties_and_nulls(spark):
    catalog = [
        ("B", "Do as you like."),
        ("A", "do as you LIKE"),
        (None, "Keep out"),
        ("Blank", "..."),
        ("Null", None),
    ]
    docs_df = make_docs_df(spark, ["Do, as you like!", "Keep out", "", None, MIT])
    result_df = scan_licenses(
        docs_df, create_small_dataframe(spark, catalog, "license string, text string")
    )
    assert collect_by_doc_id(result_df, "license") == dict(
        enumerate(["A", None, None, None, None])
    )


def test_edge_case_rows(spark):
    ids = [*range(len(EDGE_CASE_TEXTS)), None, None, None, 0]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [*EDGE_CASE_TEXTS, MIT, MIT, BSD, BSD], ids),
        "license",
        "digest",
        "lines",
    )
    expected = [
        *((n, None) for n in range(len(EDGE_CASE_TEXTS))),
        (None, "MIT"),
        (None, "BSD-2-Clause"),
        (0, "BSD-2-Clause"),
    ]
    assert collect_multiset(scan_licenses(docs_df), "doc_id", "license") == Counter(
        expected
    )


def test_detects_notices_in_corpus(spark, medium_tables):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Released under the MIT License.": "MIT",
    }
    expected = {
        doc_id: [name for line, name in notices.items() if line in text.split("\n")]
        for doc_id, text, *_ in read_table_rows(medium_tables, "documents")
    }
    assert any(expected.values())
    assert (
        collect_by_doc_id(queries.license_scan(spark, medium_tables), "notices")
        == expected
    )
