"""SentencePiece models run by the tokenizers library.

The model file is parsed and its parts are rebuilt: the normaliser, the marker for spaces,
the unigram scores or the merges that the scores imply, and the fallback to bytes.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from sensorflow.llm.batches import map_texts
from sensorflow.llm.tokens import WordEncoder, expand, flat

MARKER = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
UNIGRAM, BPE = 1, 2
# Words that are joined into one text.
JOINED = 500
# Threads that the tokenizers library uses in a task, and text that it gets at once. Both
# bound a task's memory.
THREADS = 2
BATCH_BYTES = 1 << 20
REMEMBERED = 250_000


def merges(scores: dict[str, float]) -> list[tuple[str, str]]:
    """Every way to join two pieces into one, best piece first."""
    found = []
    for piece, score in scores.items():
        for cut in range(1, len(piece)):
            if piece[:cut] in scores and piece[cut:] in scores:
                found.append((-score, len(found), piece[:cut], piece[cut:]))
    return [(left, right) for *_, left, right in sorted(found)]


def rebuild(model: bytes) -> Tokenizer:
    """A tokenizers model that encodes and decodes as the SentencePiece model does."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    spec, trainer = proto.normalizer_spec, proto.trainer_spec
    names = [p.piece for p in proto.pieces]
    unknown = next((i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN), 0)
    if trainer.model_type == UNIGRAM:
        # Control pieces and the unknown one never stand for text, so texts must not hold their names.
        hidden = [f"\uffff{i}\uffff" if p.type in (UNKNOWN, CONTROL) else p.piece for i, p in enumerate(proto.pieces)]
        core = models.Unigram([(name, p.score) for name, p in zip(hidden, proto.pieces, strict=True)], unknown, trainer.byte_fallback)
    elif trainer.model_type == BPE:
        scores = {p.piece: p.score for p in proto.pieces if p.type in (NORMAL, USER_DEFINED)}
        vocabulary = {name: i for i, name in enumerate(names)}
        core = models.BPE(vocabulary, merges(scores), unk_token=names[unknown], fuse_unk=True, byte_fallback=trainer.byte_fallback)
    else:
        raise ValueError(f"model type {trainer.model_type} is neither unigram nor BPE")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(spec.precompiled_charsmap)] if spec.precompiled_charsmap else []
    if spec.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex(r"\A +| +\z"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    if spec.add_dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
    if trainer.model_type == UNIGRAM and trainer.byte_fallback:
        # A byte piece's name in a text is cut, so that it isn't taken for the byte.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex("<(?=0x[0-9A-F]{2}>)"), "isolated")
    own = [AddedToken(p.piece, normalized=False) for p in proto.pieces if p.type == USER_DEFINED]
    if own:
        tokenizer.add_tokens(own)
    parts = [decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse()]
    tokenizer.decoder = decoders.Sequence([*parts, decoders.Strip(" ", 1, 0)] if spec.add_dummy_prefix else parts)
    return tokenizer


def cuts_at_spaces(model: bytes) -> bool:
    """Whether words between single spaces are encoded alike alone and in a text.

    A normaliser with a character map may write spaces of its own, for line breaks for instance.
    """
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    crossing = any(MARKER in p.piece.lstrip(MARKER) for p in proto.pieces)
    own = any(p.type == USER_DEFINED for p in proto.pieces)
    spec = proto.normalizer_spec
    return spec.add_dummy_prefix and not spec.precompiled_charsmap and not crossing and not own


class PieceIds:
    """Encodes words with the rebuilt tokenizer and compares the ids with SentencePiece's.

    Many words are joined by spaces into one text, and a batch of such texts is encoded by
    several threads. As pieces hold the marker in front only, each word begins with a piece
    that has it. Without `splits`, texts are encoded one by one.
    """

    def __init__(self, tokenizer: Tokenizer, processor: SentencePieceProcessor, splits: bool) -> None:
        self.tokenizer, self.processor, self.splits = tokenizer, processor, splits
        self.opens = np.array([processor.id_to_piece(i).startswith(MARKER) for i in range(processor.get_piece_size())])

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[bool]]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return ids, [a == b for a, b in zip(ids, self.processor.encode(texts, num_threads=1), strict=True)]

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids, how many each word has, and whether both libraries agree on it."""
        plain = np.fromiter((self.splits and w != "" and " " not in w and MARKER not in w for w in words), bool, len(words))
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        singles = [words[i] for i in order[plain.sum() :]]
        joined = [words[i] for i in order[: plain.sum()]]
        texts = [" ".join(joined[i : i + JOINED]) for i in range(0, len(joined), JOINED)]
        parts, same = self.encode(texts)
        ids = flat(parts)[0]
        counts = np.diff(np.append(np.flatnonzero(self.opens[ids]), len(ids)))
        agrees = np.repeat(same, [min(JOINED, len(joined) - i) for i in range(0, len(joined), JOINED)]) if joined else np.ones(0, bool)
        parts, same = self.encode(singles)
        more, sizes = flat(parts)
        ids, counts, agrees = np.concatenate([ids, more]), np.concatenate([counts, sizes]), np.concatenate([agrees, np.array(same, bool)])
        # Back to the order of the words.
        place = np.argsort(order)
        starts = np.cumsum(counts) - counts
        return ids[expand(starts[place], counts[place])], counts[place], agrees[place]


@cache
def piece_encoder(model: bytes) -> tuple[Tokenizer, WordEncoder, Callable[[str], list[str]]]:
    """The tokenizer, an encoder that compares its ids with SentencePiece's, and how it cuts texts."""
    os.environ.setdefault("RAYON_NUM_THREADS", str(THREADS))
    tokenizer = rebuild(model)
    processor = SentencePieceProcessor(model_proto=model)
    splits = cuts_at_spaces(model)

    def cut(text: str) -> list[str]:
        whole = not splits or "  " in text or MARKER in text or text[:1] == " " or text[-1:] == " "
        return [text] if whole else text.split(" ")

    # Whole texts seldom come again and are large, so they are not remembered.
    return tokenizer, WordEncoder(PieceIds(tokenizer, processor, splits), REMEMBERED if splits else 0), cut


def encode(texts: list[str], model: Broadcast) -> dict[str, object]:
    tokenizer, encoder, cut = piece_encoder(model.value)
    ids, counts, parity = encoder.encode([cut(t) for t in texts])
    offsets = np.concatenate([[0], np.cumsum(counts)])
    lists = [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    decoded = tokenizer.decode_batch(lists, skip_special_tokens=False)
    return {
        "ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32))),
        "n_tokens": counts,
        "parity": parity,
        "round_trip": [a == b for a, b in zip(decoded, texts, strict=True)],
    }


def encode_pieces(docs: DataFrame, model_file: str, keep: list[str], text: str = "text") -> DataFrame:
    """The columns `keep` of docs with the piece ids of their whole texts.

    ids: array<int>, without begin and end marks; n_tokens: their number; parity: whether the
    SentencePiece library gives the same ids; round_trip: whether decoding them gives the text
    back, which a model that changes texts can't promise. Null and empty texts have no ids.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    added = {"ids": "array<int>", "n_tokens": "bigint", "parity": "boolean", "round_trip": "boolean"}
    return map_texts(docs, partial(encode, model=model), added, keep, text, BATCH_BYTES)


def decode_pieces(encoded: DataFrame, model_file: str, keep: list[str], ids: str = "ids") -> DataFrame:
    """The columns `keep` of encoded with text, the text that each list of piece ids stands for.

    A null list gives an empty text. A kept column named text gives way to it.
    """
    with open(model_file, "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())
    kept = [name for name in keep if name.lower() != "text"]
    rows = encoded.select(*kept, F.coalesce(F.col(ids), F.array().cast("array<int>")).alias("_ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_encoder(model.value)[0]
        for batch in batches:
            texts = tokenizer.decode_batch(batch.column(len(kept)).to_pylist(), skip_special_tokens=False)
            arrays = [*batch.columns[: len(kept)], pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, names=[*kept, "text"])

    kinds = dict(rows.select(*kept).dtypes)
    return rows.mapInArrow(run, ", ".join([*(f"`{n}` {t}" for n, t in kinds.items()), "text string"]))
