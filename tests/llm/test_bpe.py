"""Tests for the serialised SentencePiece model, using tiktoken as the reference."""

import base64
import os
import random
from pathlib import Path

import pytest
import tiktoken

from tallytree.errors import InputError
from tallytree.llm import bpe
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    create_corpus_df,
)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    entries = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    reference_encoding = tiktoken.Encoding(
        name, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rng = random.Random(1)
    alphabet = "ab1 \t\n\r'sé▁語😀\x00\x1c\x1f\x85\xa0 \u200b\ufeff²٣.-"
    texts = ["".join(rng.choices(alphabet, k=300)) for _ in range(40)]
    texts += ["<unk> <|endoftext|> <s>", "it's  we'll\n\n ", "=" * 3000, "ab" * 4000]
    texts += ["\n".join(token.decode(errors="ignore") for token in ranks)]
    docs_df = create_corpus_df(
        spark, make_edge_case_documents() + [(0, text) for text in texts]
    )
    for row in bpe.round_trip(docs_df, bpe.load_tokenizer(str(path))).collect():
        assert row.token_ids == reference_encoding.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()
        assert all(row[column] == column for column in CONFLICTING_COLUMNS)


def test_encode_and_decode_work_independently(spark):
    tokenizer = bpe.load_tokenizer()
    encoded_df = bpe.encode(
        create_corpus_df(spark, [(1, "Hello world", 0)], ", token_ids int"), tokenizer
    )
    assert encoded_df.first().token_ids == [15496, 995]
    token_id_lists = [[15496, 995], [], None, [995, None], [50_256], [-1]]
    tokens_df = spark.createDataFrame(
        [(ids,) for ids in token_id_lists], "token_ids array<int>"
    )
    decoded = [
        row.decoded for row in bpe.decode(tokens_df.coalesce(1), tokenizer).collect()
    ]
    assert decoded == [b"Hello world", b"", None, None, None, None]
    assert bpe.round_trip(create_corpus_df(spark, []), tokenizer).collect() == []


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(InputError):
        bpe.serialise_model([b"a", b"b"])
