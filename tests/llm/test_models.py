"""Learned operators on held-out texts, and piece ids against the original library."""

from types import SimpleNamespace

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from sensorflow.llm.jobs import document_quality
from sensorflow.llm.language import UNDETERMINED, identify_language, language_prototypes
from sensorflow.llm.pieces import decode_pieces, encode_pieces
from sensorflow.llm.quality import fit_quality, score_quality
from sensorflow.llm.token_files import default_tokenizer
from sensorflow.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity, tag
from tests.llm.samples import ODD, table, words

# Three made-up languages that differ in how often they use letters.
LETTERS = {"aa": "aaeioulmnr", "bb": "bcdkzzptka", "cc": "xyywvqqhue"}


def test_languages_of_held_out_texts(spark):
    labelled = [(i, words(i, 30, LETTERS[lang]), lang) for i, lang in enumerate(list(LETTERS) * 20)]
    prototypes = language_prototypes(spark.createDataFrame([*labelled, (99, "zzz", None)], "doc_id bigint, text string, lang string"))
    assert sorted(prototypes) == sorted(LETTERS)
    fresh = [(500 + i, words(500 + i, 25, LETTERS[lang])) for i, lang in enumerate(list(LETTERS) * 5)]
    found = {r.doc_id: r for r in identify_language(table(spark, fresh), prototypes, ["doc_id", "score"]).collect()}
    assert [found[key].lang_pred for key, _ in fresh] == list(LETTERS) * 5
    odd = identify_language(table(spark, [*ODD, (50, "12 34 !")]), prototypes, ["doc_id", "text"]).collect()
    assert len(odd) == len(ODD) + 1
    assert all((r.lang_pred == UNDETERMINED) == (not any(c.isalpha() for c in r.text or "")) and 0 <= r.score <= 1 for r in odd)
    assert identify_language(table(spark, ODD), {}, ["doc_id"]).where("lang_pred <> 'und'").count() == 0


def test_rare_languages_have_prototypes(spark):
    rows = [(i, words(i, 10, LETTERS["aa"]), "aa") for i in range(2000)] + [(5000 + i, words(i, 10, LETTERS["bb"]), "bb") for i in range(3)]
    prototypes = language_prototypes(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), max_rows=20)
    assert sorted(prototypes) == ["aa", "bb"]


def test_toxic_words_are_found_in_held_out_texts(spark):
    # Made-up insults.
    insults = ["blorkhead", "snarfling"]
    texts = [(i, words(i, 40) + (f" {insults[i % 4 // 2]} {insults[1]}. " if i % 2 else ". ") + words(i + 9000, 20), i % 2) for i in range(400)]
    rows = spark.createDataFrame(texts, "doc_id bigint, text string, toxic int")
    model = fit_toxicity(rows.where("doc_id < 300"))
    held = score_toxicity(rows.where("doc_id >= 300"), model, ["doc_id", "text", "toxic"]).collect()
    assert all((r.score >= 0.5) == (r.toxic == 1) for r in held)
    found = [r.text[s.start : s.end] for r in held for s in r.spans]
    assert set(insults) <= set(found) and sum(word in insults for word in found) > 0.9 * len(found)
    odd = score_toxicity(table(spark, ODD + [(60, "İİ you BLORKHEAD snarfling")]), model, ["doc_id", "text", "score"]).collect()
    assert len(odd) == len(ODD) + 1 and all(0 <= r.score <= 1 for r in odd)
    last = next(r for r in odd if r.doc_id == 60)
    assert [last.text[s.start : s.end] for s in last.spans][-2:] == ["BLORKHEAD", "snarfling"]


def test_quality_from_trusted_and_unlabelled_texts(spark):
    def text(i: int, good: bool) -> str:
        return words(i, 80) + "." if good else " ".join(["BUY", "now!!", "$$$"] * 20 + words(i, 5).split())

    good = table(spark, [(i, text(i, True)) for i in range(300)])
    mixed = table(spark, [(1000 + i, text(1000 + i, i % 2 == 0)) for i in range(600)])
    model = fit_quality(good, mixed)
    assert 0.35 < model.prior < 0.65
    fresh = table(spark, [(5000 + i, text(5000 + i, i % 2 == 0)) for i in range(100)])
    rows = score_quality(fresh, model, ["doc_id"]).collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in rows) >= 95
    odd = score_quality(table(spark, ODD), model, ["doc_id", "score"]).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    with pytest.raises(ValueError, match="trusted"):
        fit_quality(good.limit(0), mixed)


@pytest.mark.parametrize(("documents", "good"), [(0, 0), (12, 0), (12, 1), (12, 12)])
def test_quality_with_too_little_to_learn_from(spark, scratch, documents, good):
    # 1 is not held out.
    table(spark, [(i, words(i, 20)) for i in range(1, documents + 1)]).write.parquet(f"{scratch}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(1, good + 1)], "doc_id bigint, quality int, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    rows = document_quality(spark, scratch).collect()
    assert sorted((r.doc_id, r.score, r.predicted) for r in rows) == [(i, 0.5, 0) for i in range(1, documents + 1)]


def test_piece_ids_match_the_original_library(spark):
    file = default_tokenizer("piece_bpe_32k.model")
    texts = ODD + [(i, words(i, 50 + i) + ", ça va?") for i in range(20, 40)] + [(41, " a"), (42, "a "), (43, "a\n\nb  c")]
    rows = encode_pieces(table(spark, texts), file, ["doc_id", "text"]).cache()
    processor = SentencePieceProcessor(model_file=file)
    found = rows.collect()
    assert len(found) == len(texts)
    for r in found:
        assert r.ids == processor.encode(r.text or "")
        # The model writes its own marker for a space, so a text that holds the marker changes.
        assert r.parity and r.round_trip == ("▁" not in (r.text or "")) and r.n_tokens == len(r.ids)
    decoded = decode_pieces(rows.drop("text"), file, ["doc_id"]).collect()
    assert sorted((r.doc_id or 0, r.text) for r in decoded) == sorted((key or 0, (text or "").replace("▁", " ")) for key, text in texts)


def unigram_model(charsmap: bytes, byte_fallback: bool) -> bytes:
    """A small model written by hand: letters, a few words, the control pieces and the bytes."""
    proto = sentencepiece_model_pb2.ModelProto()
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = 1, byte_fallback
    proto.normalizer_spec.precompiled_charsmap = charsmap
    special = [("<unk>", 2), ("<s>", 3), ("</s>", 3)] + [(f"<0x{i:02X}>", 6) for i in range(256) if byte_fallback]
    for piece, kind in special:
        proto.pieces.add(piece=piece, score=0.0, type=kind)
    plain = [*"▁abcdefghiklmnoprstu<>/0x41", "▁a", "the", "▁the", "abc", "ing", "▁s", "er", "<s", "x4"]
    for rank, piece in enumerate(dict.fromkeys(plain)):
        proto.pieces.add(piece=piece, score=-4.0 - rank / 7 + 2 * len(piece), type=1)
    return proto.SerializeToString()


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("rule", ["identity", "nmt_nfkc"])
def test_piece_ids_of_unigram_models(spark, tmp_path, rule, byte_fallback):
    """Line breaks that become spaces, and texts with the names of control and byte pieces."""
    normalizer = sentencepiece_model_pb2.ModelProto.FromString(SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
    file = tmp_path / "unigram.model"
    file.write_bytes(unigram_model(normalizer.normalizer_spec.precompiled_charsmap, byte_fallback))
    texts = [words(i, 5) + "\n" + words(i + 50, 5) + "\t" + words(i + 90, 5) for i in range(20)]
    texts += ["<s>abc</s>", "the <0x41> <unk>", "\tabc", "  abc  the ", "é<0x41>é", "", "<s>"]
    processor = SentencePieceProcessor(model_file=str(file))
    rows = encode_pieces(table(spark, list(enumerate(texts))), str(file), ["doc_id", "text"]).collect()
    assert len(rows) == len(texts)
    assert [(r.text, r.ids) for r in rows if r.ids != processor.encode(r.text) or not r.parity] == []


@pytest.mark.parametrize("toxic", [0, 1, 5])
def test_toxicity_from_few_labels(spark, toxic):
    """With few toxic texts to learn from, others with the same made-up insult still score higher."""
    rows = [(i, words(i, 30) + (" you blorkhead." if i < toxic else "."), int(i < toxic)) for i in range(60)]
    model = fit_toxicity(spark.createDataFrame(rows, "doc_id bigint, text string, toxic int"))
    fresh = [(100 + i, words(100 + i, 30) + (" you blorkhead." if i % 2 else ".")) for i in range(20)]
    scores = {r.doc_id: r.score for r in score_toxicity(table(spark, fresh), model, ["doc_id"]).collect()}
    low, high = max(s for i, s in scores.items() if i % 2 == 0), min(s for i, s in scores.items() if i % 2)
    assert (low < 0.5 and high < 0.5) if toxic == 0 else high > low


def test_a_new_model_gets_its_own_word_scores():
    """A worker's next model may come to lie where the last one was."""
    shared = SimpleNamespace(value=ToxicityModel({}, -10.0, np.zeros((2, 2)), (1.0, -1.0)))
    low = tag(["blorkhead"], shared)["score"][0]
    shared.value = ToxicityModel({"blorkhead": 20.0}, -10.0, np.zeros((2, 2)), (1.0, -1.0))
    assert tag(["blorkhead"], shared)["score"][0] > low


def test_labels_that_no_word_explains(spark):
    rows = [(i, "the same words here", int(i == 0)) for i in range(4)] + [(9, "", 1)]
    model = fit_toxicity(spark.createDataFrame(rows, "doc_id bigint, text string, toxic int"))
    assert {0 < r.score < 1 for r in score_toxicity(table(spark, ODD), model, ["doc_id"]).collect()} == {True}
