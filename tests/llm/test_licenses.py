"""Tests for the licence scan, using brute-force template matching as the reference."""

import random
import re
from collections import defaultdict

import pytest

from tests.llm.samples import documents, generate_text, with_conflicting_columns
from tests.support import collect_by_key, get_physical_plan, rows
from trayline.llm.corpus import read_corpus
from trayline.llm.license_templates import LICENSES, License
from trayline.llm.licenses import (
    BandingConfig,
    document_licenses,
    match_licenses,
    scan_licenses,
)


def shingles(text):
    tokens = re.findall(r"[^\W_]+", text.lower())
    return list(zip(tokens, tokens[1:], tokens[2:]))


TEMPLATES = [(lic, shingles(wording)) for lic in LICENSES for wording in lic.wordings]


def by_every_template(text):
    positions, matches = defaultdict(list), []
    for pos, shingle in enumerate(shingles(text)):
        positions[shingle].append(pos)
    for lic, template in TEMPLATES:
        pairs = [
            (pos, offset)
            for offset, shingle in enumerate(template)
            for pos in positions.get(shingle, ())
        ]
        for origin in {pos - offset for pos, offset in pairs}:
            aligned = [
                (pos, offset)
                for pos, offset in pairs
                if 0 <= pos - offset - origin <= 15 * len(template) // 100
            ]
            if (n_matched := len({offset for _, offset in aligned})) >= 0.85 * len(
                template
            ):
                matches.append(
                    (
                        lic,
                        (n_matched / len(template), n_matched),
                        set(range(min(aligned)[0], max(aligned)[0] + 1)),
                    )
                )

    def has_better_match(lic, score, span):
        return any(
            other.family == lic.family and other_score > score and span & other_span
            for other, other_score, other_span in matches
        )

    return sorted({match[0].name for match in matches if not has_better_match(*match)})


@pytest.mark.parametrize(
    "banding",
    [BandingConfig(), BandingConfig(window=6, piece=4, rows=2, miss_probability=0.01)],
)
def test_uses_fewest_bands_that_meet_worst_case_miss_probability(banding):
    band_miss_prob = 1 - (banding.window + banding.piece - 1) ** -banding.rows
    assert (
        band_miss_prob**banding.bands
        <= banding.miss_probability
        < band_miss_prob ** (banding.bands - 1)
    )


def test_detects_templates_at_every_offset_and_edited_copies_by_containment(spark):
    rng = random.Random(0)
    cases = [
        (lic.name, wording, offset)
        for lic in LICENSES
        for wording in lic.wordings
        for offset in range(9)
    ]
    texts = [
        f"{generate_text(offset, rng.random())} {wording.upper()}\n{generate_text(offset % 3 * 9, 0)}"
        for _, wording, offset in cases
    ]
    texts += [
        " ".join(word for word in text.split() if rng.random() > 0.06) for text in texts
    ]
    actual = collect_by_key(
        scan_licenses(documents(spark, texts)), "doc_id", "licenses"
    )
    assert [actual[doc_id] for doc_id in range(len(cases))] == [
        [name] for name, _, _ in cases
    ]
    assert actual == dict(enumerate(map(by_every_template, texts)))


def test_resolves_license_matches_by_span(spark):
    lgpl = (
        "This library is free software; you may redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License."
    )
    bsd = (
        "Copyright (c) the authors. All rights reserved. Redistribution and use in source and binary forms, with or "
        "without modification, are permitted provided that the following conditions are met:"
    )
    filler = generate_text(1500, 0)
    cases = {
        f"Apache License, Version 1.1 {filler} Mozilla Public License Version 2.0": (
            ["Apache-1.1", "MPL-2.0"],
            "copyleft",
        ),
        f"GNU General Public License, version 2. {filler} GNU Lesser General Public License, version 3": (
            ["GPL-2.0", "LGPL-3.0"],
            "copyleft",
        ),
        f"{lgpl} GNU General Public License v3": (["GPL-3.0", "LGPL-2.1"], "copyleft"),
        bsd: (["All-Rights-Reserved", "BSD"], "permissive"),
        "// SPDX-License-Identifier: GPL-3.0-only": (["GPL-3.0"], "copyleft"),
        "CC BY-SA 3.0": (["CC-BY-SA-3.0"], "copyleft"),
        "Under the MIT License, the photos CC BY-NC 3.0": (
            ["CC-BY-NC-3.0", "MIT"],
            "restricted",
        ),
    }
    actual = collect_by_key(
        scan_licenses(documents(spark, list(cases))), "doc_id", "licenses", "category"
    )
    assert list(actual.values()) == list(cases.values())
    assert rows(match_licenses(documents(spark, [bsd])), "start", "end") == [
        (4, 7),
        (7, 28),
    ]


def test_handles_edge_case_rows_and_resolves_category(spark):
    mit = "Released under the MIT License."
    reserved = "All rights reserved"
    texts = [
        (1, None),
        (2, ""),
        (3, "all rights"),
        (4, f"{generate_text(100_000, 0)} {reserved}"),
        (5, mit),
        (5, mit),
        (5, reserved),
        (6, mit),
        (None, mit),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "licenses", "category", "words", "key", "template"
    )
    assert rows(scan_licenses(docs)) == [
        *((doc_id, [], None, None) for doc_id in (1, 2, 3)),
        (4, ["All-Rights-Reserved"], "proprietary", 1),
        (5, ["All-Rights-Reserved", "MIT"], "permissive", 1),
        (6, ["MIT"], "permissive", 1),
    ]
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_custom_catalogue_with_two_rows_per_band(spark):
    custom_license = License("House", "House", "restricted", (generate_text(60, 1),))
    docs = documents(
        spark, [f"{generate_text(40, 2)} {generate_text(56, 1)}", generate_text(30, 1)]
    )
    licenses_df = scan_licenses(
        docs,
        [custom_license],
        banding=BandingConfig(window=6, piece=4, rows=2, miss_probability=0.5),
    )
    assert collect_by_key(licenses_df, "doc_id", "licenses") == {0: ["House"], 1: []}
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(docs, [custom_license._replace(wordings=("too short",))])


def test_corpus_scan_matches_brute_force_without_python_udfs(
    spark, data_dir, runs_python
):
    corpus_dir = str(data_dir / "sf0.01")
    licenses_df = document_licenses(spark, corpus_dir)
    assert not runs_python(licenses_df)
    texts = collect_by_key(read_corpus(spark, corpus_dir), "doc_id", "text")
    assert collect_by_key(licenses_df, "doc_id", "licenses") == {
        doc_id: by_every_template(text) for doc_id, text in texts.items()
    }


def test_scan_matches_brute_force_without_broadcast_joins(spark, without_broadcasts):
    texts = [
        f"{generate_text(9, seed)} {lic.wordings[-1]}"
        for seed, lic in enumerate(LICENSES)
    ] + [generate_text(30, 0)]
    licenses_df = scan_licenses(documents(spark, texts))
    assert "Broadcast" not in get_physical_plan(licenses_df)
    assert collect_by_key(licenses_df, "doc_id", "licenses") == dict(
        enumerate(map(by_every_template, texts))
    )
