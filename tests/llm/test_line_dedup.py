import random
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from stallflow.llm import queries
from stallflow.llm.line_dedup import remove_repeated_lines
from stallflow.llm.suffix_array import (
    resolve_block_matches,
    build_lcp_array,
    find_earlier_matches,
    build_suffix_array,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    TextGenerator,
    make_corpus_df,
    sort_in_corpus_order,
    preserves_extra_columns,
    collect_rows,
    table,
)


def test_suffix_array_lcp_and_earlier_matches_agree_with_brute_force(spark):
    rng = random.Random(1)
    sequences = [rng.choices([-7, 0, 3], k=rng.randint(1, 12)) for _ in range(30)] + [
        [3] * 14,
        [0, 3] * 6,
    ] * 2
    rows = [
        (doc, 0, 0, offset, symbol)
        for doc, symbols in enumerate(sequences)
        for offset, symbol in enumerate(symbols)
    ]
    symbols_df = table(
        spark,
        rows,
        doc="int64",
        version="int64",
        stretch="int32",
        place="int32",
        symbol="int64",
    )

    lcp_df = build_lcp_array(
        build_suffix_array(symbols_df, doublings_per_pass=1)
    ).cache()
    entries = sorted(collect_rows(lcp_df), key=lambda entry: entry["slot"])
    suffixes = [sequences[entry["doc"]][entry["place"] :] for entry in entries]
    assert [entry["slot"] for entry in entries] == list(range(len(rows)))
    assert suffixes == sorted(suffixes)
    assert [entry["common"] for entry in entries] == [
        len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]

    def compute_lcp(*positions: tuple[int, int]) -> int:
        return len(commonprefix([sequences[doc][offset:] for doc, offset in positions]))

    positions = [(doc, offset) for doc, _, _, offset, _ in rows]
    max_lcp = {
        position: max(
            [
                0,
                *(
                    compute_lcp(position, other)
                    for other in positions
                    if other < position
                ),
            ]
        )
        for position in positions
    }
    matches = collect_rows(find_earlier_matches(lcp_df, len(rows), block_bits=3))
    assert len(matches) == sum(map(bool, max_lcp.values()))
    for match in matches:
        position, source = (match["doc"], match["place"]), (
            match["source_doc"],
            match["source_place"],
        )
        assert source < position and match["length"] == max_lcp[
            position
        ] == compute_lcp(position, source)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=1, max_size=9), min_size=1, max_size=8),
    st.integers(1, 20),
)
def test_finds_longest_matches_for_any_block_size(texts, block_size):
    suffixes = {
        (doc, offset): text[offset:]
        for doc, text in enumerate(texts)
        for offset in range(len(text))
    }
    sorted_positions = sorted(suffixes, key=suffixes.get)

    def compute_lcp(*positions: tuple[int, int] | None) -> int:
        return len(commonprefix([suffixes.get(position, "") for position in positions]))

    entries = pa.Table.from_pylist(
        [
            {
                "slot": rank,
                "common": compute_lcp(previous, current),
                "doc": current[0],
                "version": 0,
                "place": current[1],
            }
            for rank, (previous, current) in enumerate(
                zip([None, *sorted_positions], sorted_positions)
            )
        ]
    )
    first_pass = pa.concat_tables(
        resolve_block_matches(entries.slice(start, block_size), False)
        for start in range(0, len(entries), block_size)
    )
    second_pass = resolve_block_matches(
        first_pass.filter(first_pass["source_doc"].is_null()), True
    )
    matches = [
        (position, match["common"], compute_lcp(position, source), source < position)
        for match in first_pass.drop_null().to_pylist() + second_pass.to_pylist()
        for position, source in [
            (
                (match["doc"], match["place"]),
                (match["source_doc"], match["source_place"]),
            )
        ]
    ]
    max_lcp = {
        position: max(
            [
                0,
                *(
                    compute_lcp(position, other)
                    for other in suffixes
                    if other < position
                ),
            ]
        )
        for position in suffixes
    }
    assert sorted(matches) == [
        (position, length, length, True)
        for position, length in max_lcp.items()
        if length
    ]


def test_block_of_duplicates_leaves_only_first_and_last_suffix_unresolved():
    doc_ids = range(1000)
    block = pa.table(
        {
            "slot": doc_ids,
            "common": [5] * 1000,
            "doc": doc_ids,
            "version": [0] * 1000,
            "place": [0] * 1000,
        }
    )
    assert resolve_block_matches(block, False)["source_doc"].to_pylist() == [
        None,
        *[0] * 998,
        None,
    ]


@pytest.mark.parametrize("min_lines", [1, 3])
def test_removes_duplicate_line_runs_after_first_occurrence(spark, min_lines):
    generator = TextGenerator()
    line_pool = [generator.words(count) for count in (1, 1, 1, 2, 2, 9, 12)] + [
        "",
        "  ",
    ]
    docs = [
        (
            doc_id,
            "\n".join(generator.random.choices([*line_pool, generator.words(8)], k=12)),
        )
        for doc_id in range(60)
    ]
    docs += [
        (100, docs[7][1]),
        (101, f"\n {line_pool[5]}\t\r\nfresh"),
        (102, "}\n" * 400),
        (103, line_pool[6]),
        (103, line_pool[5]),
    ]
    docs += [*EDGE_CASE_DOCS, (None, docs[3][1])]
    rows = collect_rows(remove_repeated_lines(make_corpus_df(spark, docs), min_lines))

    expected_runs = brute_force.find_duplicate_line_runs(
        sort_in_corpus_order(make_corpus_df(spark, docs)), min_lines, min_chars=30
    )

    def build_expected(doc_id, text):
        runs = expected_runs[doc_id, text]
        removed_indices = {
            index for start, length in runs for index in range(start, start + length)
        }
        deduplicated_text = "\n".join(
            line
            for index, line in enumerate(brute_force.split_lines(text))
            if index not in removed_indices
        )
        return (
            doc_id,
            deduplicated_text if removed_indices else text,
            len(removed_indices),
            runs,
        )

    def extract_actual(row):
        runs = [(run["first_line"], run["n_lines"]) for run in row["removed_runs"]]
        return row["doc_id"], row["text"], row["n_removed_lines"], runs

    assert sorted(map(extract_actual, rows), key=repr) == sorted(
        (build_expected(*doc) for doc in docs), key=repr
    )
    assert {row["doc_id"]: row["text"] for row in rows}.items() >= {
        100: "",
        101: "\nfresh",
        102: "}",
    }.items()
    assert preserves_extra_columns(rows)


def test_job_and_pipeline_stage_remove_short_headers_and_footers(spark, inbox):
    generator = TextGenerator()
    bodies = [generator.words(10) for _ in range(6)]
    texts = [*(f"Home\n{body}\nThe end." for body in bodies), "ok\nfirst", "second\nok"]
    expected = dict(enumerate([texts[0], *bodies[1:], "ok\nfirst", "second"]))
    inbox.add("documents", pa.table({"doc_id": list(expected), "text": texts}))

    job_df = queries.documents_without_repeated_lines(spark, inbox.path)
    stage_df = corpus_pipeline.delete_repeated_lines(
        spark, make_corpus_df(spark, list(enumerate(texts))), inbox.path
    )
    for result_df in (job_df, stage_df):
        assert {
            row["doc_id"]: row["text"] for row in collect_rows(result_df)
        } == expected
