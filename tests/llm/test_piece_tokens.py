"""Pieces equal the library's own encoding, and their spans cover the text."""

from __future__ import annotations

import hashlib
import random

import pytest
import sentencepiece

from tests.llm.rows import ODD_TEXTS, documents, prose
from vireo.llm.piece_tokens import Normalizer, encode_pieces, encoded_documents, model_file


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=model_file())


def test_ids_and_spans(spark, library):
    rng = random.Random(1)
    texts = ODD_TEXTS + [prose(rng, 50) for _ in range(20)] + ["  two  blanks ", "\u2581x \u2581", "<s> </s> <0x41>", "ﬁ Ａ\u00a0½"]
    for row in encode_pieces(documents(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode(text)
        assert row.decoded == library.decode(row.ids)
        data = text.encode()
        assert [0, *row.ends] == [*row.starts, len(data)] if data else not row.ids
        for i, start, end in zip(row.ids, row.starts, row.ends):
            piece = library.id_to_piece(i)
            if not library.is_byte(i) and "\u2581" not in text:
                shown = piece.replace("\u2581", " ")
                assert data[start:end].decode() in (shown, shown[1:])


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_character_map(rule):
    """The compiled maps that come with the library, applied here and by the library."""
    theirs = sentencepiece.SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=True)
    ours = Normalizer.of_model(theirs.serialized_model_proto())
    for text in ["ﬁ Ａ½ ①  Ünïcode \t x ", "", "   ", "\u00a0a\u3000b", "漢字カﾞ", "ÀÉ e\u0301"]:
        normal, source = ours(text.encode())
        assert normal.decode() == theirs.normalize(text)
        assert len(source) == len(normal) + 1 and list(source) == sorted(source)


def test_whole_table_and_empty_table(spark, data_dir, library):
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    expected = []
    for doc_id, text in rows:
        ids = library.encode(text or "")
        expected.append((doc_id, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids))))
    assert sorted(map(tuple, encoded_documents(spark, data_dir).collect())) == sorted(expected)
    assert encode_pieces(documents(spark, [])).count() == 0
