"""Test token counts against SentencePiece's unigram segmentation."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from crewlens.llm.queries import PIECE_VOCABULARY, tokenizer_file
from crewlens.llm.token_counts import UnigramCounter, count_tokens
from tests.llm.support import (
    make_documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)


def make_small_model(seed, alphabet):
    """Build a synthetic SentencePiece model with few distinct scores, so that many segmentations tie."""
    rng, model = random.Random(seed), ModelProto()
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece in sorted(
        {"".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(30)}
        | {"▁", "▁a"}
    ):
        model.pieces.add(piece=piece, score=-len(piece) - rng.choice([0, 0, 0, 1]))
    model.normalizer_spec.remove_extra_whitespaces = seed % 2 == 0
    return model.SerializeToString()


@pytest.mark.parametrize("alphabet", ["abc", "ab▁", "aaabbbé"])
@pytest.mark.parametrize("seed", range(6))
def test_counts_match_sentencepiece_for_ties_and_unknown_characters(seed, alphabet):
    model = make_small_model(seed, alphabet)
    rng = random.Random(seed)
    texts = [
        "".join(rng.choices("aaabbbcé? ", k=rng.randint(0, 40))) for _ in range(300)
    ]
    expected = map(
        len, SentencePieceProcessor(model_proto=model).encode(texts, num_threads=1)
    )
    assert UnigramCounter(model).count(
        [text.encode() for text in texts]
    ).tolist() == list(expected)


def test_document_token_counts_match_sentencepiece(spark):
    model = ModelProto.FromString(tokenizer_file(PIECE_VOCABULARY).read_bytes())
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in model.pieces:
        piece.score = max(piece.score, -len(model.pieces))
    reference_tokenizer = SentencePieceProcessor(model_proto=model.SerializeToString())
    rows = [
        (1, f"<s>  two   spaces\n\n{generate_text(1, 500)} 12345 ▁ 𠀋 "),
        *make_edge_case_rows(),
    ]
    counter = UnigramCounter.from_file(tokenizer_file(PIECE_VOCABULARY))
    expected = [
        (doc_id, len(reference_tokenizer.encode(text or ""))) for doc_id, text in rows
    ]
    assert sort_rows(
        count_tokens(make_documents(spark, rows), counter).collect()
    ) == sort_rows(expected)
    assert count_tokens(make_documents(spark, []), counter).isEmpty()
