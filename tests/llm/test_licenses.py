import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelmill.llm import queries
from panelmill.llm.licenses import scan_licenses
from panelmill.llm.templates import TemplateAutomaton
from panelmill.llm.words import Words
from tests.compare import assert_rows, to_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import documents

# The copyright holder is fictional.
BSD = """Redistribution and use in source and binary forms, with or without modification, are
 * permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of
 *    conditions and the following disclaimer.
 * -  Redistributions in binary form must reproduce the above copyright notice, this list of
 *    conditions and the following disclaimer in the documentation and/or other materials provided
 *    with the distribution.
 * {}
 * This software is provided by Example Widgets Ltd. and contributors "as is" and any express"""
THIRD_CLAUSE = """(c) Neither the name of Example Widgets nor the names of its contributors may be
    used to endorse or promote products derived from this software without specific prior written
    permission."""

# Strategies for (template markup, regex) pairs that are equivalent on texts of one-letter words.
WORD_STRATEGY = st.sampled_from("ab").map(lambda word: (word, word))
REPLACEABLE_STRATEGY = st.sampled_from([(0, 1), (1, 1), (1, 3), (2, 3)]).map(
    lambda bounds: (
        "<<var;name=x;words={},{}>>".format(*bounds),
        ".{{{},{}}}".format(*bounds),
    )
)


def join_template_parts(parts):
    return " ".join(markup for markup, _ in parts), "".join(
        pattern for _, pattern in parts
    )


def optional(parts):
    markup, pattern = join_template_parts(parts)
    return f"<<beginOptional>>{markup}<<endOptional>>", f"(?:{pattern})?"


PART_STRATEGY = st.recursive(
    WORD_STRATEGY | REPLACEABLE_STRATEGY,
    lambda inner: st.lists(inner).map(optional),
    max_leaves=4,
)
TEMPLATE_STRATEGY = st.builds(
    lambda first, rest: join_template_parts([first, *rest]),
    WORD_STRATEGY,
    st.lists(PART_STRATEGY, max_size=4),
)


@given(
    st.lists(TEMPLATE_STRATEGY, max_size=3),
    st.lists(st.text("abc", max_size=9), max_size=3),
)
def test_automaton_matches_equivalent_regex(templates, texts):
    words = Words.alphanumeric(pa.array(map(" ".join, texts), pa.string()))
    expected = [
        [offset + start, offset + end, template_index]
        for offset, text in zip(words.bounds, texts, strict=False)
        for start in range(len(text))
        for end in range(start, len(text) + 1)
        for template_index, (_, pattern) in enumerate(templates)
        if re.fullmatch(pattern, text[start:end])
    ]
    assert (
        TemplateAutomaton([markup for markup, _ in templates]).find(words).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "markup",
    ["", "<<var>> a", "a <<beginOptional>> b", "a <<endOptional>>", "a <<other>>"],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError, match="template"):
        TemplateAutomaton([markup])


def test_matching_requires_mandatory_text_and_allows_other_variations(spark):
    expected = {
        BSD.format(""): {"bsd-2-clause"},
        BSD.format(THIRD_CLAUSE): {"bsd-3-clause"},
        BSD.format("").replace("must retain", "may retain"): set(),
        "under the GNU General Public License, version 3.": {"gpl-3"},
        "the GNU General Public License as published by\nthe Free Software Foundation; "
        "either version 2 of the License": {"gpl-2"},
        "Under the terms of the MIT license. All rights reserved.": {
            "mit",
            "all-rights-reserved",
        },
        "under a Creative Commons Attribution-ShareAlike 4.0 International License": {
            "cc-by-sa"
        },
        "thunder the mit license, under the mit licenses, cc by ncé": set(),
    }
    rows = scan_licenses(documents(spark, enumerate(expected))).collect()
    assert {
        row.text: {match.label for match in row.licenses} for row in rows
    } == expected


def test_scans_full_text_of_edge_case_rows_without_shuffle(spark, plan_of):
    text_with_license = F.expr("IF(doc_id = 6, text || ' CC-BY-NC', text)")
    docs = corpora.make_edge_case_documents(spark).withColumns(
        {"text": text_with_license, "N_WORDS": F.lit("old")}
    )
    scanned_df = scan_licenses(docs)
    rows = scanned_df.collect()
    assert len(rows) == len(corpora.EDGE_CASE_TEXTS)
    assert [(row.licenses, row.license_share) for row in rows if row.license_share] == [
        ([("cc-by-nc", "phrase", 120_000, 120_003)], 3 / 120_003)
    ]
    assert {row.N_WORDS for row in rows if not row.text} == {0}
    corpora.assert_conflicting_columns_preserved(rows)
    assert "Exchange" not in plan_of(scanned_df)
    assert scan_licenses(documents(spark, [])).collect() == []


def test_query_counts_every_phrase_occurrence(spark, tmp_path):
    text = "x CC BY-NC; Under_the MIT\nlicense, cc by nc. All rights reserved, y z"
    documents(spark, [(1, text), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (1, 16, 3, 1, 8, "cc-by-nc,mit", "all-rights-reserved,cc-by-nc,mit", 13 / 16),
        (2, 0, 0, None, None, "", "", 0.0),
    ]
    assert_rows(queries.license_findings(spark, str(tmp_path)), expected)


def test_query_matches_reference_sql(spark, medium_dir):
    expected = corpora.run_sql(queries.LICENSE_PHRASES_SQL, medium_dir)
    findings_df = queries.license_findings(spark, medium_dir)
    assert_rows(findings_df.select(*expected.column_names), to_sorted_rows(expected))
