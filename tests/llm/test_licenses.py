"""Test the license scan on injected notices and against exact containment scores."""

from __future__ import annotations

import re
from itertools import pairwise
from random import Random

import pytest

from gradelake.llm import licenses
from gradelake.llm.license_templates import TEMPLATES, Template
from gradelake.llm.licenses import scan_licenses
from tests.builders import collect_ordered_rows, rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_words,
)


def test_detects_every_template_at_any_position(spark):
    rng = Random(1)
    texts = [
        " ".join(
            [*generate_words(rng, prefix_len), notice, *generate_words(rng, suffix_len)]
        )
        for notice in (
            template.text.upper().replace(" ", "\n * ", 2) for template in TEMPLATES
        )
        for prefix_len, suffix_len in [(0, 0), (0, 9), (9, 0), (rng.randrange(99), 1)]
    ]
    scanned_df = scan_licenses(documents(spark, enumerate(texts)))
    actual = [names for _, names in rows(scanned_df, "doc_id", "licenses")]
    assert actual == [[template.license] for template in TEMPLATES for _ in range(4)]
    plan = scanned_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|Join", plan)
    # Projecting the index as a separate column would copy it into every row.
    assert " AS index#" not in plan


def test_edited_notices_match_iff_containment_meets_threshold(spark):
    rng, texts, expected = Random(1), [], []
    template_words = [generate_words(rng, size) for size in (3, 6, 11, 21, 60, 200)]
    for template_id, words in list(enumerate(template_words)) * 40:
        edited = [f"x{word}" if rng.random() < 0.08 else word for word in words]
        containment = len(set(pairwise(words)) & set(pairwise(edited))) / (
            len(words) - 1
        )
        texts.append(
            " ".join([*generate_words(rng, 20), *edited, *generate_words(rng, 20)])
        )
        expected.append([(str(template_id), containment)] if containment >= 0.8 else [])
    templates = [
        Template(str(n), "", " ".join(words)) for n, words in enumerate(template_words)
    ]
    actual = rows(
        scan_licenses(documents(spark, enumerate(texts)), templates),
        "doc_id",
        "notices",
    )
    assert [
        [(n["license"], n["containment"]) for n in notices] for _, notices in actual
    ] == expected


def test_handles_edge_case_rows_and_multiple_notices(spark, nothing_is_small):
    long_text = " ".join(
        ["all rights", *generate_words(Random(1), 50_000), "rights reserved"]
    )
    texts = [
        long_text,
        f"{long_text}. Licensed under CC BY-NC 4.0." + " All rights reserved." * 3000,
        "This work is licensed under the GNU General Public License, version 3.",
    ]
    records = [
        *make_edge_case_rows(),
        *[(doc_id, text) for text in texts for doc_id in (None, 1, 1)],
    ]
    scanned_df = scan_licenses(documents(spark, records))
    actual = collect_ordered_rows(scanned_df, "text", "notices")
    expected = {
        texts[1]: [
            ("All-Rights-Reserved", 50_011, 50_014),
            ("CC-BY-NC-4.0", 50_006, 50_011),
        ],
        texts[2]: [("GPL-3.0", 6, 12)],
    }
    assert len(actual) == len(records)
    for text, notices in actual:
        assert [(n["license"], n["start"], n["end"]) for n in notices] == expected.get(
            text, []
        )
    assert_extra_columns_preserved(scanned_df)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("text", ["too short", "word " * 50_001], ids=["short", "long"])
def test_rejects_templates_outside_length_limits(spark, text):
    with pytest.raises(ValueError, match="words"):
        scan_licenses(documents(spark, []), [Template("x", "", text)])


def test_lsh_band_count_is_minimal_for_target_miss_probability():
    miss_prob_per_band = 1 - licenses.MIN_SIMILARITY**licenses.ROWS_PER_BAND
    num_bands = licenses.min_lsh_bands(1e-6)
    assert miss_prob_per_band**num_bands <= 1e-6 < miss_prob_per_band ** (num_bands - 1)
