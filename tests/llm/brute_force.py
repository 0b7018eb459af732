"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations

from tests.llm.corpora import Doc


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sliding_windows[Item](items: list[Item], width: int) -> list[tuple[Item, ...]]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def base_statistics(text: str | None) -> dict[str, int]:
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    counts = Counter(trigrams := sliding_windows(words, 3))
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + offset
                for i, gram in enumerate(trigrams)
                if counts[gram] > 1
                for offset in range(3)
            }
        ),
    }


def split_lines(text: str | None) -> list[str]:
    """Split text into lines, attaching blank lines to the preceding line."""
    lines = []
    for line in (text or "").split("\n"):
        if lines and not tokenize(line):
            lines[-1] += f"\n{line}"
        else:
            lines.append(line)
    return lines


def find_duplicate_line_runs(
    docs: list[Doc], min_lines: int, min_chars: int
) -> dict[Doc, list[tuple[int, int]]]:
    """Return the (start line, length) of each maximal duplicate run, found by searching all preceding text."""
    line_symbols, encoded_prefix, runs = {}, "", {}
    for doc in docs:
        lines = [line.strip(" \t\n\v\f\r") for line in split_lines(doc[1])]
        encoded = "".join(
            line_symbols.setdefault(line or doc, chr(0x10000 + len(line_symbols)))
            for line in lines
        )
        runs[doc], end = [], 0
        for start in range(len(lines)):
            prev_end = end = max(end, start)
            while (
                end < len(lines)
                and encoded[start : end + 1] in encoded_prefix + encoded[:end]
            ):
                end += 1
            if end > prev_end and (
                end - start >= min_lines or len("".join(lines[start:end])) >= min_chars
            ):
                runs[doc].append((start, end - start))
        encoded_prefix += f"{encoded} "
    return runs


def shingle_set(text: str | None, shingle_size: int) -> frozenset:
    words = tokenize(ascii_lower(text))
    return frozenset(
        sliding_windows(words, min(shingle_size, len(words))) if words else ()
    )


def components(
    docs: list[Doc], shingle_size: int, min_jaccard_pct: int
) -> dict[int, int]:
    shingle_sets = [
        (doc_id, shingle_set(text, shingle_size))
        for doc_id, text in docs
        if doc_id is not None
    ]
    groups = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= min_jaccard_pct * (
            len(left) + len(right) - overlap
        ):
            groups |= dict.fromkeys(
                merged := groups[left_id] | groups[right_id], merged
            )
    return {doc_id: min(group) for doc_id, group in groups.items()}


def remove_duplicate_substrings(
    docs: list[Doc], window_size: int
) -> dict[Doc, tuple[bytes, list[tuple[int, int]]]]:
    """Return each document's deduplicated bytes and the maximal byte ranges removed."""
    seen, results = set(), {}
    for doc in docs:
        data = (doc[1] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                duplicate_mask[start : start + window_size] = b"x" * window_size
            seen.add(data[start : start + window_size])
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc] = deduplicated, [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ]
    return results


def compute_contamination(
    texts: list[str | None], items: list[Doc], ngram_size: int
) -> dict[str | None, tuple]:
    """Return each text's word count, contaminated word count and matching benchmark item IDs."""

    def split_words(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_ids_by_ngram, results = defaultdict(set), {}
    for item_id, text in items:
        if words := split_words(text):
            for ngram in sliding_windows(words, min(ngram_size, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for text in texts:
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, ngram in enumerate(sliding_windows(words, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        results[text] = (
            len(words),
            len(matched_positions),
            sorted(map(str, matched_ids)),
        )
    return results
