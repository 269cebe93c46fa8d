"""Tests for the licence scan against a brute-force comparison of all passages and templates."""

import random
import re
from itertools import pairwise

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tillhouse.llm import queries
from tillhouse.llm.license_templates import TEMPLATES, TERMS
from tillhouse.llm.licenses import scan_licenses


def bigrams_of(text: str) -> set:
    return set(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens")))
    )


TEMPLATE_BIGRAMS = [
    (bigrams_of(text), TERMS.index(terms), name, base)
    for name, terms, text, base in TEMPLATES
]


def reference_license_scan(text: str | None, threshold: float) -> tuple:
    split_patterns, matches = (r"\Z", r"\n[ \t\r#*/;-]*\n", r"\n", r"[.!?]\s"), []
    for bigrams in map(
        bigrams_of,
        {
            passage
            for pattern in split_patterns
            for passage in re.split(pattern, text or "")
        },
    ):
        dice, rank, name, base = max(
            (2 * len(bigrams & template) / (len(bigrams) + len(template)), *metadata)
            for template, *metadata in TEMPLATE_BIGRAMS
        )
        if dice >= threshold:
            matches.append((rank, bool(base), dice, name, base))
    *_, dice, name, _ = max(matches, default=[None] * 5)
    return (
        name,
        dice,
        sorted({name for *_, name, _ in matches} - {base for *_, base in matches}),
    )


def collect_license_matches(scanned_df) -> dict:
    return {
        row.doc_id: (row.license, row.dice, row.licenses)
        for row in scanned_df.collect()
    }


@pytest.mark.parametrize("threshold", [0.55, 0.8, 1.0])
def test_pruning_preserves_all_matches(documents, threshold):
    rng = random.Random(0)
    texts = list(EDGE_CASE_TEXTS)
    for seed, template in enumerate(TEMPLATES * 2):
        # Deliberately corrupt each notice by dropping words and appending synthetic ones.
        words = [word for word in template.text.split() if rng.random() > 0.08]
        notice = " ".join([*words, generate_text(seed, rng.choice([0, 0, 1, 3, 9]))])
        texts.append(
            rng.choice(["\n", "\n\n", ". "]).join(
                [generate_text(-seed, 20), notice, "The end"]
            )
        )
    expected = {
        doc_id: reference_license_scan(text, threshold)
        for doc_id, text in enumerate(texts)
    }
    assert (
        collect_license_matches(scan_licenses(documents(texts), threshold=threshold))
        == expected
    )


def test_detects_comment_headers_and_multiple_licenses_per_id(documents):
    mit_text = next(
        template.text for template in TEMPLATES if template.license == "MIT"
    )
    header = "".join(f"# {line.strip()}\n" for line in mit_text.splitlines())
    rows = [
        (
            1,
            f"import this\n\n# Copyright 2020 A Made-Up Author\n#\n{header}\n{generate_text(1, 90)}",
        ),
        *[(2, "RELEASED UNDER THE MIT LICENCE")] * 2,
        (2, "Some words. Licensed under CC BY-NC 4.0. More words."),
        (None, "All rights reserved"),
    ]
    assert collect_license_matches(scan_licenses(documents(rows))) == {
        1: ("MIT", 1.0, ["MIT"]),
        2: ("CC-BY-NC-4.0", 1.0, ["CC-BY-NC-4.0", "MIT"]),
        None: ("All-Rights-Reserved", 1.0, ["All-Rights-Reserved"]),
    }


def test_detects_licenses_in_common_file_layouts(documents):
    # The copyright holder is fictional.
    header = "Copyright (c) 2020 Nobody Ltd.\nAll rights reserved.\n"
    bsd_2_clause = f"""{header}
        Redistribution and use in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met:

        * Redistributions of source code must retain the above copyright notice, this
          list of conditions and the following disclaimer.

        * Redistributions in binary form must reproduce the above copyright notice,
          this list of conditions and the following disclaimer in the documentation
          and/or other materials provided with the distribution.
    """
    bsd_3_clause = f"""{bsd_2_clause}
        * Neither the name of Nobody Ltd nor the names of its contributors may be used to
          endorse or promote products derived from this software without specific prior
          written permission.
    """
    texts = [
        header,
        bsd_2_clause,
        bsd_3_clause,
        f"{bsd_3_clause}\nProprietary and confidential",
        "   GNU LESSER GENERAL PUBLIC LICENSE\n   Version 2.1, February 1999\n\nPreamble",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without\nfee is hereby granted, provided that the above copyright notice and this "
        "permission\nnotice appear in all copies.",
    ]
    scanned_df = scan_licenses(documents(texts)).orderBy("doc_id")
    assert scanned_df.select("license", "terms", "licenses").collect() == [
        ("All-Rights-Reserved", "rights-reserved", ["All-Rights-Reserved"]),
        ("BSD-2-Clause", "permissive", ["All-Rights-Reserved", "BSD-2-Clause"]),
        ("BSD-3-Clause", "permissive", ["All-Rights-Reserved", "BSD-3-Clause"]),
        (
            "Proprietary",
            "proprietary",
            ["All-Rights-Reserved", "BSD-3-Clause", "Proprietary"],
        ),
        ("LGPL-2.1", "copyleft", ["LGPL-2.1"]),
        ("ISC", "permissive", ["ISC"]),
    ]


def test_empty_input_returns_no_rows(documents):
    assert scan_licenses(documents([])).collect() == []


def test_query_matches_reference_without_python_udfs(spark, sample):
    docs = queries.read_table(spark, sample.path, "documents").collect()
    scanned_df = queries.detect_document_licenses(spark, sample.path)
    assert not re.search(
        "Python|Arrow|Pandas|RDD|NestedLoop", str(scanned_df._jdf.queryExecution())
    )
    assert collect_license_matches(scanned_df) == {
        doc.doc_id: reference_license_scan(doc.text, 0.8) for doc in docs
    }
