import textwrap

from stallflow.llm.license_catalog import SENTENCES, LicenseRule
from stallflow.llm.licenses import with_licenses
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    TextGenerator,
    make_corpus_df,
    preserves_extra_columns,
    collect_rows,
)


def make_license_comment(*names: str) -> str:
    """Format the named catalog sentences as a line-wrapped source code comment."""
    paragraphs = (
        textwrap.fill(" ".join(SENTENCES[name][0].split()), 45) for name in names
    )
    return textwrap.indent("\n\n".join(paragraphs), " * ")


def test_detects_licenses_from_notices_and_ordered_sentences(spark):
    bsd = ("rights-reserved", "bsd-grant", "bsd-source", "bsd-binary")
    filler = f"{TextGenerator().words(5)}. "
    bsd_with_holder = make_license_comment(*bsd, "bsd-endorsement").replace(
        "the copyright holder", "Acme, Inc."
    )
    cases = {
        "a | b |\nReleased under the MIT License.\nc": ["MIT"],
        "LICENSED UNDER THE APACHE LICENCE, VERSION 2.0": ["Apache-2.0"],
        "This work is licensed under the GNU General Public License, version 3.": [
            "GPL-3.0"
        ],
        "Licensed under CC BY 4.0. The photos are licensed under CC BY-NC 4.0.": [
            "CC-BY-NC-4.0",
            "CC-BY-4.0",
        ],
        "// SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1"],
        make_license_comment("mit-grant", "mit-notice"): ["MIT"],
        make_license_comment("mit-notice", "mit-grant"): [],
        f"{make_license_comment('mit-grant')}\n{filler * 40}{make_license_comment('mit-notice')}": [],
        make_license_comment(*bsd): ["BSD-2-Clause", "All-Rights-Reserved"],
        bsd_with_holder: ["BSD-3-Clause", "All-Rights-Reserved"],
        make_license_comment("grant:AGPL-3.0", "gnu-warranty"): ["AGPL-3.0"],
        make_license_comment("mpl-header"): ["MPL-2.0"],
        f"{filler * 20_000}All rights reserved.": ["All-Rights-Reserved"],
        "This is not licensed under the MIT License. We studied at MIT, under all rights reserved for guests.": [],
    }
    rows = collect_rows(
        with_licenses(make_corpus_df(spark, [*enumerate(cases), *EDGE_CASE_DOCS]))
    )
    assert [row["licenses"] for row in rows] == [
        *cases.values(),
        *[[]] * len(EDGE_CASE_DOCS),
    ]
    assert [
        (row["license"], row["license_category"]) for row in (rows[3], rows[-1])
    ] == [
        ("CC-BY-NC-4.0", "restricted"),
        (None, None),
    ]
    assert rows[8]["license_sentences"] == list(bsd) and preserves_extra_columns(rows)


def test_supports_custom_catalog(spark):
    sentences = {
        "grant": ["You may copy this."],
        "thanks": ["Please say thanks.", "Kindly say thanks."],
    }
    docs_df = make_corpus_df(
        spark,
        [
            (1, "You may copy this! Hello. Kindly say\nthanks"),
            (2, "You may copy this."),
        ],
    )
    result_df = with_licenses(
        docs_df,
        sentences,
        [LicenseRule("Thanks-1.0", "permissive", ("grant", "thanks"))],
    )
    assert [row["license"] for row in collect_rows(result_df)] == ["Thanks-1.0", None]


def test_detects_inline_notices_license_lists_and_wrapped_text(spark):
    cases = {
        "\n".join(make_license_comment("mit-grant", "mit-notice").split()): ["MIT"],
        "This project is licensed under the MIT License - see the LICENSE file for details.": [
            "MIT"
        ],
        "Copyright 2020 Acme, all rights reserved.": ["All-Rights-Reserved"],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        "SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) AND ISC OR MIT": [
            "GPL-2.0",
            "MIT",
            "ISC",
        ],
        "License: MIT": ["MIT"],
        '{"license": "BSD-3-Clause", "name": "x"}': ["BSD-3-Clause"],
        "Text is available under CC BY-SA 3.0; additional terms may apply.": [
            "CC-BY-SA-3.0"
        ],
        "Licensed under a Creative Commons Attribution-NoDerivs 2.5 Generic License by us.": [
            "CC-BY-ND-2.5"
        ],
        "   GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Copyright (C) 2007": [
            "LGPL-3.0"
        ],
        "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\nNot a law firm.\n\nStatement of Purpose\n": [
            "CC0-1.0"
        ],
        "It isn't licensed under MIT or GPLv3, and was released under MIT supervision.": [],
        "-" * 200_000 + " under " + ".\t" * 100_000: [],
    }
    assert [
        row["licenses"]
        for row in collect_rows(
            with_licenses(make_corpus_df(spark, [*enumerate(cases)]))
        )
    ] == [*cases.values()]


def test_rules_match_sequential_scan(spark):
    generator = TextGenerator()
    sentences = {name: [f"Clause {name} applies here."] for name in "abc"}
    rules = [
        LicenseRule("near", "x", ("a", "b"), max_gap=2),
        LicenseRule("far", "x", ("a", "c"), max_gap=None),
    ]
    sequences = [
        generator.random.choices("abc??", k=generator.random.randrange(7))
        for _ in range(300)
    ]

    def scan_licenses(names: list[str]) -> list[str]:
        remaining = [
            token
            for name in names
            for token in ([] if name == "?" else [name]) + ["end"]
        ]
        matched = []
        for rule in rules:
            for start in range(len(remaining)):
                window = remaining[start + 1 :][: rule.max_gap and rule.max_gap + 1]
                if (
                    remaining[start : start + 1] == [rule.sentences[0]]
                    and rule.sentences[1] in window
                ):
                    remaining[start : start + window.index(rule.sentences[1]) + 2] = [
                        "end"
                    ]
                    matched.append(rule.license)
        return list(dict.fromkeys(matched))

    texts = (
        " ".join(sentences.get(name, [f"{generator.words(4)}."])[0] for name in names)
        for names in sequences
    )
    rows = collect_rows(
        with_licenses(make_corpus_df(spark, [*enumerate(texts)]), sentences, rules)
    )
    assert [row["license_sentences"] for row in rows] == [
        [name for name in names if name != "?"] for names in sequences
    ]
    assert [row["licenses"] for row in rows] == list(map(scan_licenses, sequences))
