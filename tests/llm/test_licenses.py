"""Tests that license texts match regardless of formatting, but only if their terms are unchanged."""

import hashlib
import textwrap

import pytest
from seriesloom.llm.license_texts import TEXTS
from seriesloom.llm.licenses import scan_licenses
from tests.llm.support import collect_by_id, make_documents_df, make_df

# The copyright holders are fictional.
COPYRIGHT_NOTICES = [
    "Copyright (c) 2019 Acme Example\nAll rights reserved.",
    "© Example Ltd",
    "COPYRIGHT 2001-2020 The Authors",
]


def test_matches_reformatted_licenses_but_not_modified_terms(spark):
    cases = []
    for license_id, text in TEXTS.items():
        spelling_variant = (
            text.replace("icense", "icence")
            .replace(" and ", " & ")
            .replace("HOLDER", "OWNER")
        )
        bullet_variant = (
            text.replace("\n1. ", "\n(a) ")
            .replace("\n2. ", "\n * ")
            .replace("\n3. ", "\niii. ")
        )
        cases += [
            (f"{notice}\n{spelling_variant}".upper(), license_id)
            for notice in COPYRIGHT_NOTICES
        ]
        cases += [
            (
                textwrap.indent(
                    f"{COPYRIGHT_NOTICES[0]}\n{bullet_variant}", " // "
                ).replace("\n", "\r\n"),
                license_id,
            )
        ]
        cases += [(f"{text} Not for sale.", None), (text[:-20], None)]
    cases += [
        (
            f"The MIT License (MIT)\n{COPYRIGHT_NOTICES[1]}\n{textwrap.fill(TEXTS['MIT'], n)}",
            "MIT",
        )
        for n in range(20, 90)
    ]
    results = collect_by_id(
        scan_licenses(make_documents_df(spark, [text for text, _ in cases]))
    )
    assert [results[n].license_id for n in range(len(cases))] == [
        license_id for _, license_id in cases
    ]
