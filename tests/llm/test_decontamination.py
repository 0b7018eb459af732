import pytest

from stallflow.llm.corpus import BROADCAST_ROWS
from stallflow.llm.decontamination import with_contamination
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    TextGenerator,
    make_corpus_df,
    preserves_extra_columns,
    collect_rows,
    table,
)
from tests.support import spark_settings


@pytest.mark.parametrize("broadcast_rows", [BROADCAST_ROWS.default, 12])
def test_contamination_matches_brute_force(spark, broadcast_rows):
    generator = TextGenerator()
    words = generator.words(30).split()
    items = [
        (10, " ".join(words)),
        (9, ", ".join(words[5:17])),
        (9, "Two Words"),
        (None, "one"),
        (3, "Éa b c d"),
    ]
    items += [(4, None), (5, "?!"), (6, "x " * 12)]
    texts = [
        f"{generator.words(30_000)} {'-'.join(words)}",
        "\n".join(words[5:15]).upper().replace("É", "é"),
        " ".join(words[:9]),
        " ".join(words[:10] + ["gap"] + words[10:19] + words[:10]),
        " ".join(reversed(words)),
        "in two_words, two words",
        "éa b c d",
        "ÉA B C D",
        "x " * 25,
    ]
    docs = [*enumerate(texts), *EDGE_CASE_DOCS, (None, texts[1]), (2, texts[1])]
    with spark_settings(spark, {BROADCAST_ROWS.name: broadcast_rows}):
        rows = collect_rows(
            with_contamination(
                make_corpus_df(spark, docs),
                table(spark, items, item_id="int64", text="string"),
            )
        )
    expected = brute_force.compute_contamination([text for _, text in docs], items, 10)
    assert len(rows) == len(docs) and preserves_extra_columns(rows)
    for row in rows:
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == expected[row["text"]]
        assert row["contaminated"] == (row["n_hit"] > 0)
