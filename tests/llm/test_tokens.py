"""Check that encoding, Re-Pair shard compression and sequence packing preserve all token IDs."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from seatpost.llm import jobs
from seatpost.llm.arrays import Texts
from seatpost.llm.grammar import Grammar
from seatpost.llm.packing import pack_best_fit, pack_sequences, explode_pieces
from seatpost.llm.token_shards import document_digests, read_shards, write_shards
from seatpost.llm.tokens import Encoder, resolve_tokenizer_path
from seatpost.session import overridden
from tests.llm.corpora import make_documents_df, make_edge_case_rows, prose
from tests.support import collect_rows, read_stored_rows, collect_sorted_tuples

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
THREE_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}
fast_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)

FRAGMENTS = [*" \n\t\r.,'!aAsé7ßΣ世 \u0085 　́\x1c\U0010ffff", "'s", "<|endoftext|>"]


@cache
def tokenizer(name: str) -> Tokenizer:
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    reference_tokenizer.encode_special_tokens = True
    return reference_tokenizer


@cache
def forgetful_encoder(name: str) -> Encoder:
    return Encoder(resolve_tokenizer_path(name), end_id=1, memo_bytes=2000)


def encode_text(text: str | None, name: str, end_id: int) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def serialize_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def compute_digests(rows: list[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return row[0] is not None, row[0], zlib.crc32((row[1] or "").encode())

    digests, offset = [], 0
    for doc_id, text in sorted(rows, key=sort_key):
        ids = encode_text(text, WORDS, 1)
        digests.append((doc_id, offset, len(ids), zlib.crc32(serialize_token_ids(ids))))
        offset += len(ids)
    return digests


@pytest.mark.parametrize("name", [WORDS, BYTES])
@fast_settings
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = forgetful_encoder(name).encode(
        Texts.of([text.encode() for text in texts])
    )
    encoded = [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert encoded == [encode_text(text, name, 1) for text in texts]


def test_plain_words_need_no_separators_when_tokenizer_marks_word_ends():
    encoder = Encoder(resolve_tokenizer_path(WORDS), end_id=1)
    tokenizer_inputs = []
    original_tokenizer = encoder._tokenizer

    class TokenizerSpy:
        def __getattr__(self, name):
            return getattr(original_tokenizer, name)

        def encode_batch_fast(self, texts, **kwargs):
            tokenizer_inputs.extend(texts)
            return original_tokenizer.encode_batch_fast(texts, **kwargs)

    encoder._tokenizer = TokenizerSpy()
    text = " Zebras\n\ngrüßen 42 世界 unhurriedly zebras"
    ids, _ = encoder.encode(Texts.of([text.encode()]))

    assert ids.tolist() == encode_text(text, WORDS, 1)
    assert text.replace(" 42", "") in tokenizer_inputs


@pytest.mark.parametrize("word", ["İstanbul", "a\u0958b", "it's", "a</w>b"])
def test_word_split_by_tokenizer_does_not_affect_adjacent_token_ids(word):
    text = f" first {word} second third third {word} first second"
    ids, _ = Encoder(resolve_tokenizer_path(WORDS), end_id=1).encode(
        Texts.of([text.encode()])
    )
    assert ids.tolist() == encode_text(text, WORDS, 1)


def test_falls_back_to_full_text_when_per_word_encoding_is_unsupported(tmp_path):
    prefix_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTES))
    prefix_tokenizer.pre_tokenizer.add_prefix_space = True
    prefix_tokenizer.save(path := str(tmp_path / "prefixed.json"))
    ids, _ = Encoder(path, end_id=0).encode(Texts.of([b"one, two.\nthree", b""]))
    assert ids.tolist() == [*prefix_tokenizer.encode("one, two.\nthree").ids, 0, 0]


@fast_settings
@given(
    runs=st.lists(
        st.tuples(st.lists(st.sampled_from([0, 1, 2, 70_000])), st.integers(1, 12))
    ),
    data=st.data(),
)
def test_grammar_round_trips_any_token_range(runs, data):
    ids = np.array(
        [5, *(token for phrase, repeats in runs for token in phrase * repeats)],
        np.uint32,
    )
    grammar = Grammar.from_columns(Grammar.of(ids).to_columns())
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.decode(0, len(ids)).tolist() == ids.tolist()
    assert grammar.decode(start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("phrase", [[7], [1, 2], list(range(200))])
def test_nested_rules_compress_repeated_phrase(phrase):
    grammar = Grammar.of(np.array(phrase * (20_000 // len(phrase))))
    assert len(grammar.sequence) < 20 and len(grammar.lefts) < len(phrase) + 20
    assert grammar.lengths.max() >= 2000


def test_shards_round_trip_in_full_and_by_id_range(spark, out_dir):
    rows = [(i * 7 % 40, prose(i, 10 * i)) for i in range(40)] + make_edge_case_rows()
    encoder = Encoder(resolve_tokenizer_path(WORDS), end_id=1)
    with overridden(spark, THREE_PARTITIONS_CONF):
        write_shards(
            make_documents_df(spark, rows), encoder, out_dir, shard_tokens=5000
        )

    assert collect_sorted_tuples(
        document_digests(read_shards(spark, out_dir))
    ) == compute_digests(rows)
    expected = [
        (doc_id, serialize_token_ids(encode_text(text, WORDS, 1)))
        for doc_id, text in rows
        if doc_id in range(11, 15)
    ]
    assert collect_sorted_tuples(
        read_shards(spark, out_dir, (11, 14)), "doc_id", "ids"
    ) == sorted(expected)


@pytest.mark.parametrize("n_texts", [1, 90], ids=["one row", "one id"])
def test_hot_key_is_written_by_multiple_tasks(spark, out_dir, n_texts):
    rows = [(7, str(i % n_texts)) for i in range(90)]
    range_df = spark.range(90, numPartitions=3)
    docs_df = range_df.selectExpr("7 AS doc_id", f"string(id % {n_texts}) AS text")
    with overridden(spark, THREE_PARTITIONS_CONF):
        write_shards(docs_df, Encoder(resolve_tokenizer_path(WORDS), end_id=1), out_dir)

    assert spark.read.parquet(f"{out_dir}/parts").count() == 3
    assert collect_sorted_tuples(
        document_digests(read_shards(spark, out_dir))
    ) == compute_digests(rows)


def test_empty_input_produces_no_shards_or_sequences(spark, out_dir):
    empty_df = make_documents_df(spark, [])
    encoder = jobs.load_sequence_encoder()
    write_shards(empty_df, encoder, out_dir)
    assert document_digests(read_shards(spark, out_dir)).count() == 0
    assert pack_sequences(empty_df, encoder).count() == 0


@pytest.mark.parametrize("max_open", [1, 3, 1000])
def test_bitset_best_fit_matches_linear_scan(max_open):
    sizes = random.Random(max_open).choices(range(1, 101), k=500)
    closed_loads, open_loads = [], []
    for size in sizes:
        if load := max((load for load in open_loads if load + size <= 100), default=0):
            open_loads.remove(load)
        if load + size < 100 and len(open_loads) == max_open:
            closed_loads.append(open_loads.pop(open_loads.index(max(open_loads))))
        (closed_loads if load + size == 100 else open_loads).append(load + size)

    bins = list(pack_best_fit(zip(sizes, sizes), 100, max_open))

    assert list(map(sum, bins)) == closed_loads + sorted(open_loads, reverse=True)


def assert_valid_packing(pieces: list[dict], rows: list[tuple], capacity: int) -> int:
    """Assert all pieces are packed contiguously within capacity and return the sequence count."""
    expected = Counter()
    for doc_id, text in rows:
        ids = encode_text(text, BYTES, 0)
        boundaries = sorted({0, *range(len(ids), 0, -capacity)})
        for piece_index, (start, end) in enumerate(pairwise(boundaries)):
            expected[
                doc_id,
                piece_index,
                start,
                end - start,
                zlib.crc32(serialize_token_ids(ids[start:end])),
            ] += 1
    assert Counter(tuple(piece.values())[:5] for piece in pieces) == expected
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_edge_case_rows_are_packed_without_token_loss(spark):
    rows = [(1, " a" * 63), (2, " a" * 64), (3, " a" * 127), *make_edge_case_rows()]
    sequences_df = pack_sequences(
        make_documents_df(spark, rows), jobs.load_sequence_encoder(), 64, max_open=2
    )
    assert_valid_packing(collect_rows(explode_pieces(sequences_df)), rows, 64)


def test_sample_packing_is_near_optimal(spark, samples):
    sample_dir = samples / "sf0.001"
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(sample_dir, "documents")
    ]
    pieces = collect_rows(jobs.packed_sequences(spark, str(sample_dir)))
    min_sequences = -(-sum(piece["length"] for piece in pieces) // 2048)
    assert assert_valid_packing(pieces, rows, 2048) <= min_sequences + 1
