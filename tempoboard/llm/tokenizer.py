"""SentencePiece encoding and decoding of text columns."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tempoboard.llm import arrays
from tempoboard.llm.broadcasts import broadcast_model
from tempoboard.llm.columns import sanitize_utf8
from tempoboard.llm.model_files import read_model
from tempoboard.llm.piece_model import PieceModel
from tempoboard.llm.transducer import PieceTransducer

DEFAULT_MODEL_NAME = "piece_bpe_32k.model"


class Tokenizer:
    """A SentencePiece model, compiled once into a transducer and broadcast to the executors.

    Token IDs match the SentencePiece library. Texts are encoded in full, row by row and without a
    shuffle, so duplicate rows, extra columns and empty input need no special handling.
    """

    def __init__(self, spark: SparkSession, model_path: str | None = None):
        """Load the model from any Spark-readable path, or from ``TOKENIZER_DIR`` by default."""
        model = PieceModel.parse(read_model(spark, model_path, DEFAULT_MODEL_NAME))
        self._transducer = broadcast_model(spark, PieceTransducer(model))

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of piece IDs. Null or empty text gives an empty array.

        Control strings such as ``</s>`` are treated as plain text, while user-defined pieces are
        recognized. Out-of-vocabulary characters use byte fallback if the model has byte pieces.
        BPE has only one segmentation. Unigram ties are broken in favor of the longest last piece,
        then the longest piece before it, and so on.
        """
        transducer = self._transducer

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return arrays.map_texts(transducer.value.encode, texts)

        return encode(sanitize_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of piece IDs to text. A null or empty array gives an empty string.

        Control pieces are skipped, null and out-of-range IDs decode as the unknown piece, and each
        invalid UTF-8 byte is replaced with U+FFFD.
        """
        transducer = self._transducer

        @F.arrow_udf("string")
        def decode(id_lists: pa.Array) -> pa.Array:
            sizes = id_lists.value_lengths().fill_null(0).to_numpy()
            batches = arrays.slice_by_size(sizes + 1, arrays.SLICE_BYTES)
            return pa.concat_arrays(
                [transducer.value.decode(id_lists[batch]) for batch in batches]
            )

        return decode(ids)

    def encode_checked(self, text: Column | str) -> Column:
        """Return a struct of ``token_ids`` and ``round_trip`` (whether they decode to the input).

        The round trip succeeds unless normalization changed the text. U+2581, the meta symbol that
        pieces use for a space, is always normalized to a space.
        """
        transducer = self._transducer

        def encode_and_verify(texts: pa.Array) -> pa.Array:
            ids = transducer.value.encode(texts)
            is_lossless = pc.equal(transducer.value.decode(ids), texts)
            return pa.StructArray.from_arrays(
                [ids, is_lossless], ["token_ids", "round_trip"]
            )

        @F.arrow_udf("token_ids array<int>, round_trip boolean")
        def encode_checked(texts: pa.Array) -> pa.Array:
            return arrays.map_texts(encode_and_verify, texts)

        return encode_checked(sanitize_utf8(text))
