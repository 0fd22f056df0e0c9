"""Count SentencePiece tokens while skipping BPE merges for most of the text.

If no vocabulary entry has a space after a non-space character, no merge crosses the start of a run
of spaces. A text can then be split into pre-tokens at those positions and their counts summed.
Vocabulary entries that encode to a single token are precomputed, and a matching pre-token counts as
one. Only the remaining pre-tokens are encoded, after being deduplicated within each chunk.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from chatmere.llm.batches import map_text_chunks, with_struct_fields
from chatmere.llm.corpus import read_table, get_tokenizer_path
from chatmere.llm.words import SPACE, from_utf8_buffer, to_utf8_buffer

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
# SentencePiece represents a space with this symbol, and treats the symbol as a space in its input.
SPACE_SIGN = "▁"
# Prepended to a pre-token to absorb the dummy prefix space that the model adds to every text.
PREFIX_CHAR = "a"
# Each of SentencePiece's built-in normalization rules would alter this string.
NORMALIZATION_PROBE = " A  ﬁ\té\n "


@dataclass(frozen=True)
class TokenCounter:
    """A SentencePiece model and the pre-tokens verified to encode to a single token."""

    model: SentencePieceProcessor
    whole_tokens: pa.Array

    @classmethod
    def load(cls, model_file: str) -> "TokenCounter":
        """Load and validate a model. Raises ValueError if it does not support counting per pre-token."""
        model = SentencePieceProcessor(model_file=model_file)
        vocab = [
            model.id_to_piece(i).replace(SPACE_SIGN, " ")
            for i in range(model.get_piece_size())
        ]
        if any(" " in token.lstrip(" ") for token in vocab):
            raise ValueError(f"{model_file} has tokens that span words")
        if (
            model.normalize(NORMALIZATION_PROBE).replace(SPACE_SIGN, " ")
            != f" {NORMALIZATION_PROBE}"
        ):
            raise ValueError(
                f"{model_file} does more to a text than put a space before it"
            )
        pre_tokens = pa.array(
            [token for token in vocab if token.startswith(" ")], pa.large_string()
        )
        return cls(model, pre_tokens.filter(_merged_lengths(model, pre_tokens) == 1))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, SPACE_SIGN, " "), 0, 0, " "
        )
        data, offsets = to_utf8_buffer(prefixed)
        is_start = data == SPACE
        is_start[1:] &= ~is_start[:-1]
        is_start[offsets[:-1]] = True
        starts = np.flatnonzero(is_start)
        pre_tokens = from_utf8_buffer(
            data, np.append(starts, len(data))
        ).dictionary_encode()
        lengths = np.ones(len(pre_tokens.dictionary), np.int64)
        needs_encoding = ~pc.is_in(pre_tokens.dictionary, self.whole_tokens).to_numpy(
            zero_copy_only=False
        )
        lengths[needs_encoding] = _merged_lengths(
            self.model, pre_tokens.dictionary.filter(needs_encoding)
        )
        totals = np.add.reduceat(
            lengths[pre_tokens.indices.to_numpy()],
            np.searchsorted(starts, offsets[:-1]),
        )
        return np.where(np.diff(offsets) > 1, totals, 0)


def _merged_lengths(model: SentencePieceProcessor, pre_tokens: pa.Array) -> np.ndarray:
    encoded = model.encode(
        [
            PREFIX_CHAR,
            *(PREFIX_CHAR + pre_token for pre_token in pre_tokens.to_pylist()),
        ],
        num_threads=1,
    )
    lengths = np.fromiter(map(len, encoded), np.int64)
    return lengths[1:] - lengths[0]


def count_tokens(
    docs: DataFrame, counter: TokenCounter, text_column: str = "text"
) -> DataFrame:
    """Add `n_bytes` and `n_tokens` for each row's full text, replacing existing columns with those names.

    BOS and EOS tokens are not counted. Null and empty texts have zero bytes and tokens. Duplicate rows
    are counted separately, other columns pass through, and empty input produces empty output.
    """

    def compute_counts(texts: pa.Array) -> pa.Array:
        counts = [
            pc.binary_length(texts).cast(pa.int64()),
            pa.array(counter.count(texts)),
        ]
        return pa.StructArray.from_arrays(counts, ["n_bytes", "n_tokens"])

    return with_struct_fields(
        docs,
        map_text_chunks(compute_counts, text_column, "n_bytes bigint, n_tokens bigint"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length limit."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        TokenCounter.load(get_tokenizer_path(MODEL_FILE)),
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
