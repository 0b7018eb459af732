"""Byte-pair encoding (BPE) and decoding of a corpus using a lookup table of its distinct words.

Texts are pre-tokenized into words at boundaries that no token crosses, and each distinct word is encoded once.
The most frequent words are broadcast, up to a size limit in bytes. Only occurrences of the remaining rare words go
through a shuffle join with the table, and their token ids are merged back into each document by position. This avoids
join skew from hot keys, and the texts themselves are never shuffled.
"""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_set,
    explode,
    floor,
    log2,
    octet_length,
    posexplode,
    size,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from stallflow.functions.text import decode_utf8_lossy
from stallflow.llm.batches import (
    Texts,
    to_binary_array,
    chunk_batches,
    split_by_size,
    group_offsets,
)
from stallflow.llm.corpus import (
    DOC_KEY,
    join_by_document,
    repartition_by_keys,
    key,
    matches,
    pack_rows,
    stored,
    unpack_rows,
    text_or_empty,
)
from stallflow.settings import IntSetting

# Maximum size in bytes of the broadcast words and their token ids.
COMMON_WORD_BYTES = IntSetting("spark.stallflow.commonWordBytes", 16 << 20)

# A word includes its leading whitespace, and trailing sentence punctuation starts the next word. This suits tokenizers
# that drop whitespace or attach it to the following word, and that never merge letters with punctuation.
PRETOKENIZE_PATTERN = r"(?U)\s*+(?:[A-Za-z]++(?=[ .,;:!?])|\S++)|\s++"

# Between the two joins, each word is represented by its 24-bit index into the common words. The maximum value is a
# sentinel for rare words.
_RARE_WORD_ID = 2**24 - 1

_CHUNK_ITEMS = 1 << 20
_LEVELS_PER_DOUBLING = 8


@dataclass(frozen=True)
class Vocabulary:
    """A BPE tokenizer in the JSON format of the ``tokenizers`` library, and a regex that splits texts into words.

    The words must cover the entire text, and encoding them individually must give the same ids as encoding the text.
    """

    definition: str
    word_pattern: str = PRETOKENIZE_PATTERN

    @classmethod
    def load(
        cls,
        name: str,
        folder: str | None = None,
        word_pattern: str = PRETOKENIZE_PATTERN,
    ) -> "Vocabulary":
        """Load a tokenizer file from ``folder`` (default ``$TOKENIZER_DIR``). Executors don't need access to it."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            ),
            word_pattern,
        )

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def pieces(self) -> tuple[pa.Array, bytes]:
        """Return the decoded bytes of each token id (null for unused ids) and the separator between tokens."""
        piece_to_id = self.tokenizer.get_vocab()
        pieces: list[bytes | None] = [None] * (max(piece_to_id.values()) + 1)
        match json.loads(self.definition)["decoder"]:
            case None:
                to_bytes, separator = str.encode, b" "
            case {"type": "ByteLevel"}:
                to_bytes, separator = _piece_to_bytes, b""
            case decoder:
                raise ValueError(
                    f"a {decoder['type']} decoder does not work piece by piece"
                )
        for piece, token_id in piece_to_id.items():
            pieces[token_id] = to_bytes(piece)
        return pa.array(pieces, pa.binary()), separator


def build_word_table(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per distinct ``word`` in the corpus, with its ``count`` and token ``ids``."""
    # Workers reuse a broadcast value across tasks, which matters because the library never frees a tokenizer's cache.
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(vocabulary.tokenizer)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_bc.value
        for chunk in chunk_batches(batches, "word"):
            encoded = tokenizer.encode(
                chunk["word"].to_pylist(),
                is_pretokenized=True,
                add_special_tokens=False,
            )
            offsets = np.searchsorted(encoded.word_ids, np.arange(len(chunk) + 1))
            yield chunk.append_column(
                "ids",
                pa.ListArray.from_arrays(offsets, pa.array(encoded.ids, pa.int32())),
            )

    word_counts = (
        docs.select(explode(_words(vocabulary)).alias("word")).groupBy("word").count()
    )
    return repartition_by_keys(word_counts, "word").mapInArrow(
        encode_words, "word string, count long, ids array<int>"
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``text`` with its token ``ids``, without truncation, padding or added special tokens.

    Null or empty text yields no ids, and duplicate rows each get their own ids. Other columns pass through.
    """
    joined_df, common_ids_bc = _join_word_table(docs, vocabulary)

    def assemble_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _assemble_token_ids(batches, common_ids_bc.value)

    # Mark the UDF nondeterministic so that Catalyst doesn't re-evaluate it in every expression that uses the ids.
    return unpack_rows(
        joined_df,
        ids=arrow_udf(assemble_ids, "array<int>").asNondeterministic()("words"),
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, into a ``decoded`` column. Other columns pass through.

    Each task looks up ids in a broadcast table of pieces, which is bounded by the vocabulary size. Null and unknown
    ids are skipped, a null array is treated as empty, and invalid UTF-8 bytes become replacement characters.
    """
    pieces_bc = df.sparkSession.sparkContext.broadcast(vocabulary.pieces())

    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _join_pieces(id_lists, sizes, *pieces_bc.value)
            for id_lists, sizes in _chunk_list_batches(batches)
        )

    return unpack_rows(
        pack_rows(
            df,
            decode_utf8_lossy(arrow_udf(decode_ids, "binary")("ids")).alias("decoded"),
        ),
        "decoded",
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one Python worker to show each text as a model will see it.

    Replaces ``text`` with ``decoded`` and ``token_bytes``, the token ids as little-endian unsigned 32-bit integers.
    """
    joined_df, common_ids_bc = _join_word_table(docs, vocabulary)
    pieces_bc = docs.sparkSession.sparkContext.broadcast(vocabulary.pieces())

    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists, sizes in _chunk_list_batches(
            _assemble_token_ids(batches, common_ids_bc.value)
        ):
            token_bytes = to_binary_array(
                id_lists.flatten().to_numpy().astype("<u4"), sizes
            )
            yield pa.StructArray.from_arrays(
                [token_bytes, _join_pieces(id_lists, sizes, *pieces_bc.value)],
                ["tokens", "text"],
            )

    result_df = joined_df.select(
        "row",
        arrow_udf(encode_and_decode, "tokens binary, text binary")("words").alias(
            "result"
        ),
    )
    return unpack_rows(
        result_df,
        token_bytes=col("result.tokens"),
        decoded=decode_utf8_lossy("result.text"),
    )


def _join_word_table(
    docs: DataFrame, vocabulary: Vocabulary
) -> tuple[DataFrame, Broadcast]:
    """Return the packed rows with a ``words`` struct, and a broadcast of the common words' token ids.

    ``words`` holds the output of :func:`_to_word_ids` and ``rare_ids``, the token ids of the row's rare words.
    """
    word_table = stored(build_word_table(docs, vocabulary))
    words = _words(vocabulary)
    is_common = _frequency_level() >= _min_broadcast_level(word_table)
    common_table = (
        word_table.filter(is_common)
        .select("word", "ids", "count")
        .toArrow()
        .sort_by([("count", "descending")])
    )
    common_words_bc, common_ids_bc = (
        docs.sparkSession.sparkContext.broadcast(common_table[name].combine_chunks())
        for name in ("word", "ids")
    )

    # Compute the key in a separate select. Alongside posexplode, it would be recomputed from the full text per word.
    occurrences = docs.select(*key(), "text").select(
        *DOC_KEY, posexplode(words).alias("position", "word")
    )
    rare_occurrences = occurrences.join(
        broadcast(word_table.filter(is_common).select("word")), "word", "left_anti"
    )
    rare_with_ids = rare_occurrences.join(
        word_table.filter(~is_common).hint("shuffle_hash"), "word"
    )
    ids_by_position = sort_array(collect_set(struct("position", "ids")))["ids"]
    rare_ids_df = stored(
        rare_with_ids.groupBy(*DOC_KEY).agg(ids_by_position.alias("rare_ids"))
    )

    word_ids_df = pack_rows(
        docs, *key(), _to_word_ids(words, common_words_bc).alias("numbers")
    )
    joined_df = join_by_document(
        word_ids_df.withColumn("row", col("row").dropFields("text")), rare_ids_df
    )
    return (
        joined_df.select("row", struct("numbers.*", "rare_ids").alias("words")),
        common_ids_bc,
    )


def _words(vocabulary: Vocabulary) -> Column:
    return matches(text_or_empty(), vocabulary.word_pattern)


def _frequency_level() -> Column:
    return floor(log2("count") * _LEVELS_PER_DOUBLING)


def _min_broadcast_level(word_table: DataFrame) -> int:
    """Return the minimum frequency level whose words, with all more frequent ones, fit in the broadcast.

    There are at most a few hundred levels to collect.
    """
    entry_bytes = octet_length("word") + 4 * size("ids") + 8
    remaining_bytes = min(
        COMMON_WORD_BYTES.get(word_table.sparkSession), 8 * _RARE_WORD_ID
    )
    for level, level_bytes in sorted(
        word_table.groupBy(_frequency_level()).agg(F.sum(entry_bytes)).collect(),
        reverse=True,
    ):
        if (remaining_bytes := remaining_bytes - level_bytes) < 0:
            return level + 1
    return 0


def _to_word_ids(words: Column, common_words_bc: Broadcast) -> Column:
    """Map words to ids, split into the ``low`` 16 bits and the ``high`` 8, which are mostly 0 and compress well."""

    def lookup_word_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for word_lists, sizes in _chunk_list_batches(batches):
            # Build the hash table from the chunk's distinct words, since they are the smaller side of the lookup.
            chunk_words = word_lists.flatten().dictionary_encode()
            dictionary_indices = pc.index_in(
                common_words_bc.value, chunk_words.dictionary
            )
            id_lookup = np.full(len(chunk_words.dictionary), _RARE_WORD_ID, np.int32)
            id_lookup[dictionary_indices.drop_null().to_numpy()] = pc.indices_nonzero(
                dictionary_indices.is_valid()
            ).to_numpy()
            word_ids = id_lookup[chunk_words.indices.to_numpy()]
            parts = [
                to_binary_array(part, sizes)
                for part in (word_ids.astype("<u2"), (word_ids >> 16).astype(np.uint8))
            ]
            yield pa.StructArray.from_arrays(parts, ["low", "high"])

    return arrow_udf(lookup_word_ids, "struct<low: binary, high: binary>")(words)


def _assemble_token_ids(
    batches: Iterator[pa.Array], common_ids: pa.Array
) -> Iterator[pa.Array]:
    """Build the token ids for each row of :func:`_join_word_table`, merging common and rare words in text order."""
    for chunk in chunk_batches(map(pa.RecordBatch.from_struct_array, batches), "high"):
        high_bytes = Texts.of(chunk["high"])
        word_ids = high_bytes.data.astype(np.int32) << 16 | np.frombuffer(
            Texts.of(chunk["low"]).data, "<u2"
        )
        rare_ids = chunk["rare_ids"].flatten().cast(common_ids.type)
        word_ids[word_ids == _RARE_WORD_ID] = len(common_ids) + np.arange(len(rare_ids))
        tokens_per_word = pa.concat_arrays([common_ids, rare_ids]).take(word_ids)
        yield pa.ListArray.from_arrays(
            tokens_per_word.offsets.take(high_bytes.offsets), tokens_per_word.values
        )


def _join_pieces(
    id_lists: pa.Array, sizes: np.ndarray, pieces: pa.Array, separator: bytes
) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    in_vocab = np.append(pieces.is_valid().to_numpy(zero_copy_only=False), False)[
        ids.clip(-1, len(pieces))
    ]
    piece_lists = pa.ListArray.from_arrays(
        group_offsets(in_vocab)[group_offsets(sizes)], pieces.take(ids[in_vocab])
    )
    return pc.binary_join(piece_lists, separator)


def _chunk_list_batches(
    batches: Iterator[pa.Array],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Split list arrays at row boundaries into chunks of about ``_CHUNK_ITEMS`` items, each with its list sizes."""
    for batch in batches:
        sizes = pc.list_value_length(batch).fill_null(0).to_numpy()
        for start, end in split_by_size(sizes, _CHUNK_ITEMS):
            yield batch[start:end], sizes[start:end]


# Byte-level BPE maps printable Latin-1 bytes to themselves, and all other bytes to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(code_point): byte
    for code_point, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}), 256)
}


def _piece_to_bytes(piece: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, piece))
        if _CHAR_TO_BYTE.keys() >= set(piece)
        else piece.encode()
    )
