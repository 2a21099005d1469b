"""Batched SentencePiece encoding and decoding, without a shuffle.

Supports BPE models with byte fallback and no text normalization. Output matches the
``sentencepiece`` library, which is used only to load the model. BPE merges are applied once per
distinct word in a batch.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.errors import InputError
from tillstar.functions.columns import column
from tillstar.llm import arrays
from tillstar.llm.batches import add_columns, sanitize_text, get_column_type
from tillstar.llm.piece_merges import MergeTable

_SPACE_MARK = "▁"
_INVALID_BYTE = re.compile("[\udc80-\udcff]")

# Detects unsupported models: any that normalize, strip whitespace or are not BPE encode this differently.
_PROBE_TEXT = "  Tokenization's ﬁne,\tＡ  ½ é unbelievably 1234567 ▁ \U0001f9ff\n "


@dataclass(frozen=True)
class PieceModel:
    """An array-backed vocabulary; ``spellings`` holds the bytes that each token id decodes to."""

    merges: MergeTable
    character_ids: np.ndarray
    byte_ids: np.ndarray
    spellings: pa.Array
    is_control: np.ndarray
    opens_word: np.ndarray
    begin_id: int
    end_id: int

    def encode(self, texts: pa.Array, add_ends: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        texts = pc.replace_substring(texts, _SPACE_MARK, " ")
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        data, offsets = arrays.get_binary_buffers(prefixed)
        is_space = data == ord(" ")
        is_boundary = np.append(is_space, True)
        is_boundary[1:] &= ~is_space
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = arrays.make_binary_array(data, word_offsets).dictionary_encode()
        word_tokens = self._encode_words(words.dictionary.view(pa.string())).take(
            words.indices
        )
        ids = word_tokens.flatten().to_numpy()
        token_offsets = word_tokens.offsets.to_numpy()[
            np.searchsorted(word_offsets, offsets)
        ]
        if add_ends:
            special_ids = np.tile([self.begin_id, self.end_id], len(texts))
            ids = np.insert(ids, np.repeat(token_offsets, 2)[1:-1], special_ids)
        return ids, np.diff(token_offsets).astype(np.int64) + 2 * add_ends

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode the token ids between consecutive offsets. Each invalid UTF-8 byte becomes U+FFFD."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.spellings):
            raise ValueError(f"Ids must lie between 0 and {len(self.spellings) - 1}")
        data, byte_offsets = arrays.get_binary_buffers(self.spellings.take(ids))
        is_control = self.is_control[ids]
        # A control token ends a byte sequence, so a continuation byte right after it is invalid.
        after_control = byte_offsets[np.flatnonzero(is_control)]
        data = np.append(data, np.uint8(0))
        data[after_control[data[after_control] >> 6 == 0b10]] = 0xFF

        first_token = offsets[:-1].copy()
        while (
            skipped := (first_token < offsets[1:])
            & np.append(is_control, False)[first_token]
        ).any():
            first_token += skipped
        has_text = first_token < offsets[1:]
        text_starts = byte_offsets[first_token]
        text_starts[has_text] += self.opens_word[ids[first_token[has_text]]]
        spans = zip(text_starts.tolist(), byte_offsets[offsets[1:]].tolist())
        return pa.array(
            [_decode_utf8(data[start:end].tobytes()) for start, end in spans],
            pa.string(),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """BPE-encode words from their characters, using byte fallback for out-of-vocabulary ones."""
        data, offsets = arrays.get_binary_buffers(words)
        is_lead_byte = data >> 6 != 0b10
        code_points = arrays.to_code_points(words)[0].clip(
            max=len(self.character_ids) - 1
        )
        char_ids = self.character_ids[code_points][np.cumsum(is_lead_byte) - 1]
        symbol_starts = np.flatnonzero(is_lead_byte | (char_ids < 0))
        symbols = np.where(char_ids < 0, self.byte_ids[data], char_ids)[symbol_starts]
        offsets = np.searchsorted(symbol_starts, offsets)
        pieces = self.merges.merge(symbols, offsets[:-1])
        sizes = np.diff(arrays.sizes_to_offsets(pieces >= 0)[offsets])
        return arrays.make_list_array(pieces[pieces >= 0].astype(np.int32), sizes)


def load_model(path: str) -> PieceModel:
    """Load a SentencePiece ``.model`` file, raising ``InputError`` if the model is unsupported."""
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    vocab, byte_ids, token_bytes = {}, {}, []
    for token_id in range(len(processor)):
        piece = processor.id_to_piece(token_id).replace(_SPACE_MARK, " ")
        if processor.is_byte(token_id):
            token_bytes.append(bytes.fromhex(piece[3:5]))
            byte_ids[token_bytes[-1]] = token_id
        elif processor.is_control(token_id) or processor.is_unknown(token_id):
            token_bytes.append(processor.decode([token_id]).encode())
        else:
            token_bytes.append(piece.encode())
            vocab[piece] = token_id
    char_vocab = {
        ord(piece): token_id for piece, token_id in vocab.items() if len(piece) == 1
    }
    unsupported_error = InputError(
        f"{path} is not a BPE model with byte fallback and without normalization"
    )
    spans_words = any(" " in piece.lstrip(" ") for piece in vocab)
    if len(byte_ids) != 256 or spans_words or not set("".join(vocab)) <= set(vocab):
        raise unsupported_error

    character_ids = np.full(max(char_vocab) + 2, -1, np.int32)
    character_ids[[*char_vocab]] = [*char_vocab.values()]
    token_ids = list(range(len(processor)))
    model = PieceModel(
        merges=MergeTable.of(vocab, np.array(processor.get_score(token_ids))),
        character_ids=character_ids,
        byte_ids=np.array([byte_ids[byte] for byte in sorted(byte_ids)]),
        spellings=pa.array(token_bytes),
        is_control=np.array(processor.is_control(token_ids)),
        opens_word=np.array(
            [x.startswith(_SPACE_MARK) for x in processor.id_to_piece(token_ids)]
        ),
        begin_id=processor.bos_id(),
        end_id=processor.eos_id(),
    )
    if model.encode(pa.array([_PROBE_TEXT]), add_ends=False)[
        0
    ].tolist() != processor.encode(_PROBE_TEXT):
        raise unsupported_error
    return model


def encode(
    docs: DataFrame,
    model: PieceModel,
    text: str = "text",
    add_ends: bool = True,
    packed: bool = False,
    keep_text: bool = True,
) -> DataFrame:
    """Add token ``ids`` and their count ``n_tokens``, including BOS and EOS if ``add_ends`` is set.

    The ids are an array, or binary little-endian 32-bit integers if ``packed`` is set. Texts are
    never truncated, and null is treated as empty. Rows are encoded independently, so duplicates
    and empty input need no special handling. Other columns pass through unless they share a name
    with an added column.
    """

    def encode_batch(texts: pa.Array) -> list:
        ids, sizes = model.encode(texts, add_ends)
        if packed:
            return [
                arrays.make_binary_array(ids, 4 * arrays.sizes_to_offsets(sizes)),
                sizes,
            ]
        return [arrays.make_list_array(ids, sizes), sizes]

    fields = f"ids {'binary' if packed else 'array<int>'}, n_tokens long"
    return add_columns(
        docs,
        sanitize_text(text),
        fields,
        encode_batch,
        drop=[] if keep_text else [text],
    )


def decode(docs: DataFrame, model: PieceModel, ids: str = "ids") -> DataFrame:
    """Decode packed or array token ids into a ``decoded`` column, replacing any existing one.

    Null ids are skipped, a row without ids decodes to an empty string, and an out-of-range id
    raises an error.
    """

    def decode_packed(rows: pa.Array) -> list:
        data, offsets = arrays.get_binary_buffers(rows)
        if (offsets % 4).any():
            raise ValueError("Packed ids must take four bytes each")
        return [model.decode(data.view("<u4"), offsets // 4)]

    def decode_arrays(rows: pa.Array) -> list:
        offsets = arrays.sizes_to_offsets(pc.list_value_length(rows).to_numpy())
        return [model.decode(rows.flatten().to_numpy(), offsets)]

    if get_column_type(docs, ids) == "binary":
        return add_columns(
            docs, F.coalesce(column(ids), F.lit(b"")), "decoded string", decode_packed
        )
    non_null_ids = F.coalesce(F.array_compact(column(ids)), F.array())
    return add_columns(docs, non_null_ids, "decoded string", decode_arrays)


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE.sub("\ufffd", data.decode(errors="surrogateescape"))
