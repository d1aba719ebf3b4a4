"""Token counting and encoding of full texts with the compiled tokenizer. Neither requires a shuffle."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from loanlens.llm.arrays import to_binary_array
from loanlens.llm.expressions import text_or_empty
from loanlens.llm.tasks import CachedBroadcast, map_texts, read_vocabulary
from loanlens.llm.transducer import TokenTransducer, validate_tokenizer_definition

WORD_BPE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048

# Tokenization is vectorized across chunks, so a larger batch amortizes the overhead between NumPy calls.
_BATCH_BYTES = 1 << 20


def _broadcast_transducer(
    spark: SparkSession, tokenizer_path: str
) -> CachedBroadcast[TokenTransducer]:
    definition = read_vocabulary(tokenizer_path)
    validate_tokenizer_definition(definition)
    return CachedBroadcast(spark, TokenTransducer(definition))


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str = WORD_BPE,
    limit: int = CONTEXT_TOKENS,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    No BOS or EOS token is added to the count, and a special token's string inside a text counts as one token. Null and
    empty texts have no tokens. Long texts are not truncated, and duplicate rows are each counted. Existing columns
    with these three names are replaced, and empty input gives empty output.
    """
    transducer = _broadcast_transducer(docs.sparkSession, tokenizer_path)
    n_tokens = map_texts(
        lambda texts: pa.array(transducer.value.count(texts)),
        "long",
        text_col,
        _BATCH_BYTES,
    )
    n_bytes = octet_length(text_or_empty(text_col)).cast("long")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": n_tokens, "over_limit": n_tokens > limit}
    )


def encode_tokens(
    docs: DataFrame, tokenizer_path: str = WORD_BPE, text_col: str = "text"
) -> DataFrame:
    """Add ``ids``: the tokens that :func:`count_tokens` counts, as little-endian unsigned 32-bit integers."""
    transducer = _broadcast_transducer(docs.sparkSession, tokenizer_path)

    def encode_batch(texts: list[str]) -> pa.Array:
        ids, offsets = transducer.value.encode(texts)
        return to_binary_array(ids.astype("<u4", copy=False), offsets)

    return docs.withColumn(
        "ids", map_texts(encode_batch, "binary", text_col, _BATCH_BYTES)
    )
