"""Licence detection by sentence matching (German, Manabe and Inoue, ASE 2010), with built-in functions and no shuffle.

Text is normalised to words separated by a single character: a newline at the end of a sentence or line, a tab at the
end of a clause, and a space otherwise. A known sentence may start at any word and wrap across lines, but must end at a
clause boundary. Each matched sentence's identifier is encoded as one character, so a rule is a short regex over the
encoded sequence.
"""

import json
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    from_json,
    get,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    struct,
    transform,
    translate,
    when,
)

from stallflow.functions.columns import let
from stallflow.llm.corpus import matches, text_or_empty, with_struct_fields
from stallflow.llm.license_catalog import RULES, SENTENCES, LicenseRule

_UNKNOWN_CODE = "_"
_FIRST_CODE_POINT = 0x4E00
_NOTICE_PHRASE = "licensed under"

# Regex replacements that map variants of a sentence to a canonical form. They behave the same in Java and Python.
_NORMALIZATION_RULES = (
    (r"\b(?:spdx-)?licen[cs]e(?:-identifier)?[\"']? *[:=]", f"\t{_NOTICE_PHRASE} "),
    (r"[.!?;:][\"')]*+\s|\r", "\n"),
    (r"[^\w\s](?= )|(?<= )[^\w\s]|\blicen[cs]es?\b", "\t"),
    (r"_|\b(?:an?|the|version|international|unported|generic|v|0)\b|\bv(?=\d)", " "),
    (r"(?<!\W)[^\w\n]*+\n\W*", "\n"),
    (r"(?<!\W)[^\w\t]*+\t\W*", "\t"),
    (r"[^\w\t\n]{2,}|[^\w\t\n ]", " "),
    (
        r"\b(?:licen[cs]ed|released|distributed|published|available)\Wunder(?:\W(?:terms|of|either|both)\b)*+",
        _NOTICE_PHRASE,
    ),
    (r"\bthis\W(?:library|file|software)\Wis\b", "this program is"),
    (r"(?s)\bneither\Wname\Wof\W.{1,300}?\Wnor\b", "neither name nor"),
)

# Drop negated notices, and split a notice that lists several licences into one notice per licence.
_NOTICE_REWRITE_RULES = (
    (
        rf"(?:\bnot|\bnever|\bno\Wlonger|n\Wt)\W(?:(?:be|been|yet|\w+ly)\W)?{_NOTICE_PHRASE}",
        "not",
    ),
    (
        rf"({_NOTICE_PHRASE}|\G(?!\A))((?:[ \t]\w++){{1,10}}?)[ \t](?:or|and)(?=[ \t])",
        f"$1$2\t{_NOTICE_PHRASE}",
    ),
)

_CLAUSE_END_PATTERN = r"(?=[\t\n]| ?\z| only\b| with\b)"


def with_licenses(
    docs: DataFrame,
    sentences: Mapping[str, Sequence[str]] = SENTENCES,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Add the licences detected in each document's full text. ``sentences`` maps sentence identifiers to their variants.

    ``license_sentences`` lists the identifiers found, in order of appearance. Rules are applied in order, and each
    consumes the sentences it matches so that later rules can't reuse them. ``licenses`` lists every matched licence;
    ``license`` and ``license_category`` come from the first. Each row is scanned independently. If its text is null or
    states no licence, the lists are empty and the other two columns are null.
    """
    code_by_id = {
        sentence_id: chr(_FIRST_CODE_POINT + i)
        for i, sentence_id in enumerate(sentences)
    }
    code_by_sentence = {
        _normalise_wording(variant): code_by_id[sentence_id]
        for sentence_id, variants in sentences.items()
        for variant in variants
    }
    id_by_code = _json_literal(
        {code: sentence_id for sentence_id, code in code_by_id.items()},
        "map<string, string>",
    )

    def encode_text(text: Column) -> Column:
        return when(
            _may_contain_sentences(text, list(code_by_sentence)),
            _encode_sentences(text, code_by_sentence),
        ).otherwise("")

    def build_result(sequence: Column) -> Column:
        return let(
            _matching_rules(sequence, rules, code_by_id),
            lambda matched: struct(
                get(matched, 0)["license"].alias("license"),
                get(matched, 0)["category"].alias("license_category"),
                array_distinct(matched["license"]).alias("licenses"),
                transform(
                    matches(sequence, f"[^{_UNKNOWN_CODE}]"),
                    lambda code: id_by_code[code],
                ).alias("license_sentences"),
            ),
        )

    return with_struct_fields(
        docs, let(let(lower(text_or_empty()), encode_text), build_result)
    )


def _normalise_wording(wording: str) -> str:
    wording = wording.lower()
    for pattern, replacement in _NORMALIZATION_RULES:
        wording = re.sub(pattern, replacement, wording)
    return " ".join(wording.split())


def _may_contain_sentences(text: Column, sentences: list[str]) -> Column:
    """Prefilter texts cheaply, with no false negatives. A substring check guards each regex."""
    keywords = [
        "under",
        *_prefilter_keywords(
            [sentence for sentence in sentences if _NOTICE_PHRASE not in sentence]
        ),
    ]
    conditions = (
        text.contains(word) & text.rlike(f"{word}(?<![a-z]{word})(?![a-z])")
        for word in keywords
    )
    return reduce(or_, conditions, text.contains("licen"))


def _prefilter_keywords(sentences: list[str]) -> list[str]:
    """Greedily pick a few long words that cover every sentence, excluding words that normalisation may insert."""
    keywords, uncovered = [], [
        set(sentence.replace("this program is", "this is").split())
        for sentence in sentences
    ]
    while uncovered:
        candidates = sorted(set().union(*uncovered))
        keywords.append(
            max(
                candidates,
                key=lambda word: (
                    min(len(word), 5),
                    sum(word in words for words in uncovered),
                ),
            )
        )
        uncovered = [words for words in uncovered if keywords[-1] not in words]
    return keywords


def _encode_sentences(text: Column, code_by_sentence: Mapping[str, str]) -> Column:
    """Encode each known sentence as its code, and each sentence or line end outside them as ``_UNKNOWN_CODE``."""
    for pattern, replacement in (*_NORMALIZATION_RULES, *_NOTICE_REWRITE_RULES):
        text = regexp_replace(text, f"(?U){pattern}", replacement)
    matched = matches(
        text,
        rf"(?<!\S){_build_trie_pattern([sentence.split() for sentence in code_by_sentence])}{_CLAUSE_END_PATTERN}|\n",
    )
    code_map = _json_literal(code_by_sentence, "map<string, string>")
    return array_join(
        transform(
            matched, lambda sentence: code_map[translate(sentence, "\t\n", "  ")]
        ),
        "",
        _UNKNOWN_CODE,
    )


def _build_trie_pattern(sentences: list[list[str]]) -> str:
    """Build a regex that matches common sentence prefixes only once and prefers the longest match."""
    suffixes_by_word = defaultdict(list)
    for first_word, *suffix in sentences:
        suffixes_by_word[first_word].append(suffix)
    branches = []
    for first_word, suffixes in suffixes_by_word.items():
        tail = (
            rf"\s{_build_trie_pattern(non_empty)}"
            if (non_empty := list(filter(None, suffixes)))
            else ""
        )
        branches.append(
            f"{first_word}(?:{tail})?" if tail and [] in suffixes else first_word + tail
        )
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def _matching_rules(
    sequence: Column, rules: Sequence[LicenseRule], code_by_id: Mapping[str, str]
) -> Column:
    def compile_rule(rule: LicenseRule) -> dict[str, str]:
        gap = ".*?" if rule.max_gap is None else f".{{0,{rule.max_gap}}}?"
        pattern = gap.join(code_by_id[sentence_id] for sentence_id in rule.sentences)
        return {"license": rule.license, "category": rule.category, "pattern": pattern}

    def build_state(remaining: Column, matched: Column) -> Column:
        return struct(remaining.alias("rest"), matched.alias("matched"))

    def apply_rule(state: Column, rule: Column) -> Column:
        remaining = regexp_replace(state["rest"], rule["pattern"], _UNKNOWN_CODE)
        is_match = regexp_like(state["rest"], rule["pattern"])
        return when(
            is_match, build_state(remaining, array_append(state["matched"], rule))
        ).otherwise(state)

    schema = "array<struct<license: string, category: string, pattern: string>>"
    no_rules = array().cast(schema)
    all_rules = _json_literal(list(map(compile_rule, rules)), schema)
    candidate_rules = when(sequence.rlike(f"[^{_UNKNOWN_CODE}]"), all_rules).otherwise(
        no_rules
    )
    return aggregate(candidate_rules, build_state(sequence, no_rules), apply_rule)[
        "matched"
    ]


def _json_literal(value: object, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)
