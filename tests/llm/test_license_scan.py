"""Tests for the license scanner on held-out text. All notices are synthetic."""

import re
from collections import Counter
from random import Random

import pytest

from habitlens.llm import license_texts
from habitlens.llm.license_scan import (
    classify_paragraphs,
    fit_license_model,
    scan_licenses,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, DOCUMENTS_SCHEMA, make_df, generate_text
from tests.support import physical_plan, read_records

HELD_OUT_CASES = {
    "The widget library ships under the MIT licence, so do as you please.": "MIT",
    "We distribute this tool under the Apache License 2.0.": "Apache",
    "You may copy it under the\n * GNU General Public\n * License, version 3 or later.": "GPL",
    "Covered by the GNU Lesser General Public License v2.1.": "LGPL",
    "The server falls under the GNU Affero General Public License.": "AGPL",
    "Photo by a reader, CC BY-SA 3.0.": "CC-BY-SA",
    "These notes may be shared under CC BY-NC 2.5.": "CC-BY-NC",
    "Figure 2 is reproduced under CC BY 4.0.": "CC-BY",
    "Redistribution and use in source and binary forms, with or without\nmodification, are"
    " permitted provided that these conditions are met:": "BSD",
    "© 2031 Imaginary Press - ALL RIGHTS RESERVED": "proprietary",
    "My fishing license expires in May.": None,
    "The Apache helicopter flew over the public park.": None,
    "An MIT professor reserved all the rooms.": None,
    "Licensed under the Frobnicator Community License.": None,
    "Wir fahren mit dem Zug.": None,
}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_license_model(spark.read.parquet(f"{sample_dir}/documents.parquet"))


def test_classifies_held_out_notices_without_false_positives(spark, model):
    assert not HELD_OUT_CASES.keys() & {
        text for _, text in license_texts.labelled_paragraphs()
    }
    rng = Random(16)
    cases = [
        (f"{generate_text(rng, 30)}.\n{text}", (family,) if family else ())
        for text, family in HELD_OUT_CASES.items()
    ]
    cases += [(text, ()) for text in [None, *EDGE_CASE_TEXTS]]
    long_text = f"MIT License\n\n{generate_text(rng, 30_000)} all rights reserved"
    cases += [(long_text, ("MIT", "proprietary"))] * 2
    rows = [(None, text) for text, _ in cases]
    docs_df = make_df(
        spark, DOCUMENTS_SCHEMA, rows, clashing="licenses words family row"
    )
    actual = scan_licenses(docs_df, model).collect()
    assert Counter((row.text, tuple(row.licenses)) for row in actual) == Counter(cases)
    assert all(
        0 < finding.probability <= 1 for row in actual for finding in row.findings
    )
    assert not re.search(
        "Python|Arrow|UDF|RDD", physical_plan(classify_paragraphs(docs_df, model))
    )


def test_detects_all_notices_in_sample_documents(spark, model, sample_dir):
    family_by_phrase = {
        "Apache License": "Apache",
        "CC BY-NC": "CC-BY-NC",
        "General Public License": "GPL",
    }
    family_by_phrase |= {"MIT License": "MIT", "All rights reserved": "proprietary"}
    expected = {
        row["doc_id"]: [
            family
            for phrase, family in family_by_phrase.items()
            if phrase in row["text"]
        ]
        for row in read_records(sample_dir, "documents")
    }
    scanned_df = scan_licenses(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), model
    )
    assert any(expected.values())
    assert dict(scanned_df.select("doc_id", "licenses").collect()) == expected
