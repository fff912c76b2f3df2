"""Test byte-level BPE against tiktoken and sequence packing against full-text tokenization."""

import base64
import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from lapsewatch.llm import queries, tokenizing
from lapsewatch.llm.byte_bpe import ByteBpe
from lapsewatch.llm.packing import PackingConfig, pack, assemble_sequences
from lapsewatch.llm.tokenizing import BatchEncoder, get_vocabulary_path
from lapsewatch.operators.reshape import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import assert_same_table, collect_sorted_tuples

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def generate_random_texts() -> list[str]:
    fragments = [
        *" \t\n\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000\u200b\ufeff\x00",
        "  ",
        " ",
    ]
    fragments += [
        *"aaJE'.,1²ñÀİŉßΣª場🙂\u0301\u030c",
        "'s",
        "'LL",
        "the",
        "ing",
        "<|endoftext|>",
    ]
    rng = random.Random(1)
    return ["".join(rng.choices(fragments, k=rng.randint(0, 20))) for _ in range(5_000)]


def load_tokenizer(vocab_name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(vocab_name)))
    tokenizer.encode_special_tokens = True
    return tokenizer


def encode_to_lists(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    ids, bounds = BatchEncoder(tokenizer).encode(pa.array(texts))
    return [part.tolist() for part in np.split(ids, bounds[1:-1])]


@pytest.fixture(scope="module")
def ranked() -> ByteBpe:
    return ByteBpe.from_ranks(get_vocabulary_path(queries.BYTE_RANKS))


@pytest.fixture(scope="module")
def by_tiktoken():
    lines = get_vocabulary_path(queries.BYTE_RANKS).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def by_words():
    tokenizer = load_tokenizer(queries.PACKING_VOCABULARY)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("remembered", [0, 10**6])
def test_segmented_encoding_preserves_token_ids(
    ranked, by_tiktoken, by_words, monkeypatch, remembered
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_SEGMENTS", remembered)
    texts = generate_random_texts()
    assert encode_to_lists(ranked.tokenizer, texts) == [*map(by_tiktoken, texts)]
    assert encode_to_lists(load_tokenizer(queries.PACKING_VOCABULARY), texts) == [
        *map(by_words, texts)
    ]


def test_edge_cases_match_tiktoken_and_round_trip(spark, ranked, by_tiktoken):
    rows = ranked.decode(ranked.encode(documents(spark, EDGE_CASE_ROWS))).collect()
    expected = [
        (doc_id, *by_tiktoken(text), text or "") for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter((row.doc_id, *row.ids, row.text) for row in rows) == Counter(
        expected
    )
    assert ranked.decode(ranked.encode(documents(spark, []))).isEmpty()


def test_round_trip_query_matches_tiktoken(tiny, sample_rows, by_tiktoken):
    def summarize_encoding(text: str) -> tuple:
        ids = by_tiktoken(text)
        contents = ",".join(map(str, ids)), text
        return len(ids), *[
            hashlib.sha256(content.encode()).hexdigest() for content in contents
        ]

    expected = [
        (doc_id, *summarize_encoding(text)) for doc_id, text in sorted(sample_rows)
    ]
    assert (
        collect_sorted_tuples(queries.byte_bpe_round_trip(tiny.spark, tiny.folder))
        == expected
    )


def test_offsets_match_huggingface_tokenizers(spark):
    texts = generate_random_texts()[:300]
    vocab_name = "byte_bpe_50k.json"
    docs = documents(spark, list(enumerate(texts)))
    rows = sorted(
        ByteBpe.from_json(get_vocabulary_path(vocab_name))
        .encode(docs, offsets=True)
        .collect()
    )
    expected = load_tokenizer(vocab_name).encode_batch(texts, add_special_tokens=False)
    assert [(row.ids, [*zip(row.starts, row.ends)]) for row in rows] == [
        (encoding.ids, encoding.offsets) for encoding in expected
    ]


def test_partial_utf8_and_unknown_ids_decode_to_replacement_character(
    spark, ranked, by_tiktoken
):
    ids = by_tiktoken("a𝒜")
    id_lists = [ids[:-1], ids[-1:], [ids[0], -1, None, 10**6], None]
    df = create_small_dataframe(spark, enumerate(id_lists), "n int, ids array<int>")
    rows = sorted(ranked.decode(df).collect())
    assert [row.text for row in rows] == ["a\ufffd", "\ufffd", "a" + "\ufffd" * 3, ""]
    assert rows[0].bytes + rows[1].bytes == "a𝒜".encode()


def assert_contiguous(pdf, group_col: str, start_col: str) -> None:
    ordered = pdf.sort_values([group_col, start_col])
    assert (
        ordered.groupby(group_col).length.cumsum() - ordered.length
        == ordered[start_col]
    ).all()


def test_packing_query_packs_each_token_once_with_little_padding(
    tiny, sample_rows, by_words
):
    pdf = queries.packed_pieces(tiny.spark, tiny.folder).toArrow().to_pandas()
    ids_by_doc = {
        doc_id: np.array([*by_words(text), 1], "<u4") for doc_id, text in sample_rows
    }
    for chunk in pdf.itertuples():
        ids = ids_by_doc[chunk.doc_id]
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.start : chunk.start + chunk.length]
        )
        assert chunk.doc_tokens == len(ids)
    assert dict(pdf.groupby("doc_id").length.sum()) == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    assert_contiguous(pdf, "doc_id", "start")
    assert_contiguous(pdf, "sequence_id", "offset")
    sequence_lengths = pdf.groupby("sequence_id").length.sum()
    assert (
        sequence_lengths.max() == 2048
        and (~sequence_lengths.isin([512, 1024, 2048])).sum() <= 1
    )


def test_steps_are_load_balanced_and_independent_of_input_partitioning(spark):
    rng = random.Random(1)
    config = PackingConfig(tiers=(32, 64, 128), devices=2, shard_bytes=30_000)
    docs = documents(
        spark,
        [(n, generate_prose(n, int(rng.expovariate(1 / 8)))) for n in range(1_000)],
    )
    tokenizer = load_tokenizer(queries.PACKING_VOCABULARY)
    chunks = pack(docs, tokenizer, 1, config).toArrow()
    assert_same_table(pack(docs.repartition(3), tokenizer, 1, config), chunks)

    pdf = chunks.to_pandas().assign(cost=lambda df: df.length**2)
    assert (
        set(pdf.tier) == {32, 64, 128}
        and (pdf.groupby("step").tier.nunique() == 1).all()
    )
    assert (pdf.doc_tokens[pdf.tier == 128] <= 32).any()
    last_steps = pdf.groupby(pdf.step // 2**32).step.max()
    by_device = pdf[~pdf.step.isin(last_steps)].groupby(["step", "device"])
    assert len(last_steps) > 1 and (by_device.length.sum() == 128).all()
    costs = by_device.cost.sum().groupby("step")
    assert costs.mean().sum() / costs.max().sum() > 0.95


def test_edge_cases_round_trip_through_packed_sequences(spark, by_words):
    tokenizer = load_tokenizer(queries.PACKING_VOCABULARY)
    rows = [*EDGE_CASE_ROWS, (-4, "Another")]
    chunks = pack(documents(spark, rows), tokenizer, 1)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(chunks).collect()
    }
    restored = {}
    for chunk in chunks.orderBy(col("start")).collect():
        ids = sequences[chunk.sequence_id][chunk.offset :][: chunk.length].tolist()
        restored.setdefault(chunk.document, [chunk.doc_id]).extend(ids)
    expected = [[doc_id, *by_words(text), 1] for doc_id, text in set(rows)]
    assert sorted(restored.values(), key=str) == sorted(expected, key=str)
    assert pack(documents(spark, []), tokenizer, 1).isEmpty()
    with pytest.raises(ValueError, match="divide"):
        PackingConfig(tiers=(3, 8))


def test_empty_texts_are_distributed_across_shards(spark):
    docs = documents(
        spark, [(doc_id, "" if doc_id % 2 else None) for doc_id in range(600)]
    )
    config = PackingConfig(shard_bytes=4096)
    chunks = pack(docs, load_tokenizer(queries.PACKING_VOCABULARY), 1, config).collect()
    assert sorted((chunk.doc_id, chunk.length) for chunk in chunks) == [
        (i, 1) for i in range(600)
    ]
    assert max(Counter(chunk.sequence_id for chunk in chunks).values()) < 100
