import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadflow.llm import queries
from roadflow.llm.licenses import Rule, scan_licenses, standard_rules
from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.building import (
    documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)

RULES = standard_rules()


@given(st.data())
@settings(
    max_examples=3,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
def test_keyword_prefilter_has_no_false_negatives(data):
    assert len(RULES) >= 200
    for rule in RULES:
        example = data.draw(
            st.from_regex(rule.pattern.replace("[^ ]+", "word"), fullmatch=True)
        )
        assert rule.keywords and set(rule.keywords) <= set(example.split(" ")), example


def test_overlaps_are_resolved_by_priority_and_containment():
    expected = {
        "Released under the MIT License.": (["mit"], 0.7),
        "GNU Lesser General Public License": (["lgpl"], 0.7),
        "the GNU General\nPublic License, version 3.": (["gpl-3.0"], 0.85),
        "SPDX-License-Identifier: Apache-2.0": (["apache-2.0"], 1.0),
        "CC BY-NC-SA 4.0. All rights reserved.": (
            ["cc-by-nc-sa-4.0", "proprietary"],
            0.85,
        ),
        "This is not licensed under the MIT License.": ([], 0.0),
        "Please submit license plates.": ([], 0.0),
    }
    result_df = scan_licenses(documents(enumerate(expected))).select(
        "doc_id", "labels", "score"
    )
    assert_rows(
        result_df,
        [(doc_id, *outcome) for doc_id, outcome in enumerate(expected.values())],
    )


def test_handles_ties_partial_overlaps_and_keyword_prefilter():
    rules = [
        Rule("first", "name", ("a",), "a b"),
        Rule("tied", "name", ("a",), "a b"),
        Rule("overlapping", "name", ("c",), "b c"),
        Rule("weaker", "hint", ("d",), "d e"),
        Rule("stronger", "version", ("f",), "e f"),
        Rule("gated", "identifier", ("absent",), "a"),
    ]
    [result] = scan_licenses(documents([(1, "a b c d e f")]), rules).collect()
    assert result.labels == ["first", "overlapping", "stronger"]
    assert [
        (hit.start, hit.stop, hit.rule)
        for hit in result.detections
        if hit.is_suppressed
    ] == [(0, 2, 1), (3, 5, 3)]


def test_scan_handles_edge_case_rows_and_uses_no_python_udfs(capsys):
    rows = [(1, None), (2, ""), (None, "MIT license"), *[(3, "isc license")] * 2]
    rows.append((4, f"{random_text(1, 10)} mit license " * 5000))
    scanned_df = scan_licenses(
        with_conflicting_columns(documents(rows), "labels", "score")
    )
    actual = [
        (row.doc_id, row.n_words, len(row.detections), row.labels)
        for row in scanned_df.collect()
    ]
    expected = [
        (1, 0, 0, []),
        (2, 0, 0, []),
        (None, 2, 1, ["mit"]),
        (3, 2, 1, ["isc"]),
        (4, 60_000, 5000, ["mit"]),
    ]
    assert_rows(actual, expected)
    scanned_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
    assert scan_licenses(documents([])).collect() == []


def test_reports_all_base_phrase_mentions_including_suppressed(
    spark, sample_dir, tmp_path
):
    injected_rows = [
        (-1, "ÉMIT license, MIT_license; Lesser General Public License. mit licence"),
        (-2, None),
    ]
    rows = [*read_table_rows(sample_dir, "documents", "doc_id", "text"), *injected_rows]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text in rows:
        words = brute_force.normalized_words(text)
        hits = {
            start: label
            for phrase, label in queries.BASE_PHRASES.items()
            for start, ngram in enumerate(
                brute_force.windows(words, len(phrase.split()))
            )
            if ngram == phrase.encode()
        }
        hit_bounds = (min(hits, default=None), max(hits, default=None))
        expected.append(
            (
                doc_id,
                len(words),
                len(hits),
                *hit_bounds,
                ",".join(sorted(set(hits.values()))),
            )
        )
    actual = queries.license_mentions(spark, str(tmp_path)).collect()
    assert_rows([row[:6] for row in actual], expected)
    assert [row.labels for row in actual if row.doc_id == -1] == ["gpl,lgpl,mit"]
