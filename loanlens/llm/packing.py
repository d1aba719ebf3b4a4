"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

Only the length histogram, at most ``capacity`` rows, is collected for the planner. The plan reserves numbered slots for
each length, and each piece is assigned the slot matching its rank among the pieces of that length.

Pieces are stored in numbered *blocks*, and ranking uses only their lengths and positions. Each block's placements are
then sent to the task that reads it. Token ids are not shuffled or sorted until :func:`assemble_sequences` concatenates
them.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, groupby
from uuid import uuid4

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    least,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
)

from loanlens import settings
from loanlens.llm.configurations import Configuration, plan_sequences
from loanlens.llm.tokens import CONTEXT_TOKENS, WORD_BPE, encode_tokens
from loanlens.sources.workspace import materialize, scratch_path, create_small_df

_ID_BYTES = 4

# Parquet writers and readers of the stored pieces buffer a whole row group in memory.
_ROW_GROUP_BYTES = 4 << 20

_ROW_BITS = 33
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

_PLACEMENT_SCHEMA = "length long, first_rank long, n_places long, per_sequence long, first_sequence long, first_offset long"


def split_documents(
    docs: DataFrame,
    tokenizer_path: str = WORD_BPE,
    capacity: int = CONTEXT_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids`` (little-endian 32-bit).
    ``end_id`` is appended to every document, so null or empty text yields one piece of length 1. Only a document's last
    piece can be shorter than ``capacity``. Duplicate rows each produce their own pieces. Other columns are ignored, and
    empty input returns an empty DataFrame.
    """
    ids = concat("ids", lit(end_id.to_bytes(_ID_BYTES, "little")))
    encoded = encode_tokens(docs.select("doc_id", "text"), tokenizer_path).select(
        "doc_id", ids.alias("ids")
    )
    n_ids = (F.length("ids") / _ID_BYTES).cast("long")
    starts = posexplode(
        sequence(lit(0).cast("long"), n_ids - 1, lit(capacity).cast("long"))
    )
    return encoded.select("doc_id", "ids", starts.alias("piece", "start")).select(
        "doc_id",
        "piece",
        "start",
        least(n_ids - col("start"), lit(capacity)).alias("length"),
        substring(
            "ids", (col("start") * _ID_BYTES + 1).cast("int"), capacity * _ID_BYTES
        ).alias("ids"),
    )


def pack_pieces(pieces: DataFrame, capacity: int = CONTEXT_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0 and filled contiguously. Other columns are preserved. Pieces with duplicate or null
    ids each get their own slot; a null or out-of-range length raises an error. Existing ``sequence_id`` and ``offset``
    columns are overwritten, and empty input returns an empty DataFrame.
    """
    spark = pieces.sparkSession
    columns = [name for name in pieces.columns if name not in ("sequence_id", "offset")]
    bucketed_df = _write_bucketed_blocks(
        pieces.select("length", struct(*columns).alias("row"))
    )
    histogram = dict(
        bucketed_df.groupBy(coalesce("length", lit(0)))
        .count()
        .limit(capacity + 1)
        .collect()
    )
    slot_ranges = create_small_df(
        spark, _places(plan_sequences(histogram, capacity)), _PLACEMENT_SCHEMA
    )

    placements = _assign_placements(
        _rank_within_length(bucketed_df.drop("row")), slot_ranges
    )
    sorted_placements = sort_array(
        collect_list(struct("position", "sequence_id", "offset"))
    ).alias("places")
    blocks = (
        placements.groupBy("block")
        .agg(sorted_placements)
        .select("block", "places.sequence_id", "places.offset")
    )
    return bucketed_df.join(
        materialize(blocks, "places").hint("shuffle_hash"), "block"
    ).select(
        *[col("row")[name].alias(name) for name in columns],
        *[col(name)[col("position")].alias(name) for name in ("sequence_id", "offset")],
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per sequence, with ``doc_ids`` and their ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _places(plan: Counter[Configuration]) -> Iterator[tuple[int, ...]]:
    """Yield a slot range for each length in each configuration, as rows matching ``_PLACEMENT_SCHEMA``."""
    next_rank = Counter()
    first_sequences = accumulate(plan.values(), initial=0)
    for (configuration, n_sequences), first_sequence in zip(
        plan.items(), first_sequences
    ):
        offset = 0
        for length, group in groupby(configuration):
            per_sequence = len(list(group))
            yield length, next_rank[
                length
            ], n_sequences * per_sequence, per_sequence, first_sequence, offset
            next_rank[length] += n_sequences * per_sequence
            offset += per_sequence * length


def _write_bucketed_blocks(df: DataFrame) -> DataFrame:
    """Write rows with a ``block`` id (a bounded chunk of one task's output) and their 0-based ``position`` in it.

    The files are bucketed by block, so Spark knows that one task reads a whole block and can join it without a shuffle.
    """
    spark = df.sparkSession
    table = f"loanlens_pieces_{uuid4().hex}"
    # Blocks are hashed into buckets. Using several buckets per expected task keeps collisions rare.
    n_tasks = max(len(df.inputFiles()), spark.sparkContext.defaultParallelism)
    target_buckets = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * n_tasks
    )
    n_buckets = min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    # The low bits of the id hold the row number within the partition.
    numbered = df.withColumn("id", monotonically_increasing_id())
    position = col("id") % (1 << _ROW_BITS) % settings.ROWS_PER_BLOCK.read(spark)
    blocks = numbered.withColumns(
        {"block": col("id") - position, "position": position.cast("int")}
    )
    writer = (
        blocks.drop("id")
        .write.bucketBy(n_buckets, "block")
        .option("parquet.block.size", _ROW_GROUP_BYTES)
    )
    # Most tasks write a single block, but Spark still sorts their rows by bucket unless concurrent writers are enabled.
    original_max_writers = spark.conf.get(_MAX_WRITERS_CONF)
    spark.conf.set(_MAX_WRITERS_CONF, max(int(original_max_writers), 2))
    try:
        writer.saveAsTable(table, format="parquet", path=scratch_path(spark, "pieces"))
        return spark.table(table)
    finally:
        spark.conf.set(_MAX_WRITERS_CONF, original_max_writers)
        # The table is external, so dropping it removes the catalog entry but keeps the files.
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def _rank_within_length(df: DataFrame) -> DataFrame:
    """Add each stored piece's 0-based ``rank`` among all pieces of the same length."""
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("block"))
    counts = (
        df.groupBy("block", "length")
        .count()
        .withColumn("before", running_count - col("count"))
    )
    rank_offsets = map_from_entries(
        sort_array(collect_list(struct("length", "before")))
    )
    blocks = counts.groupBy("block").agg(rank_offsets.alias("before"))
    row_number = F.row_number().over(
        Window.partitionBy("block", "length").orderBy("position")
    )
    numbered = df.withColumn("number", row_number).join(
        blocks.hint("shuffle_hash"), "block"
    )
    return numbered.select(
        *df.columns, (col("before")[col("length")] + col("number") - 1).alias("rank")
    )


def _assign_placements(ranked_df: DataFrame, slot_ranges: DataFrame) -> DataFrame:
    """Look up each piece's ``sequence_id`` and ``offset`` in the plan by its length and rank."""
    # Small enough to broadcast: one row per length, at most ``capacity`` in total, derived only from the plan.
    ranges_by_length = slot_ranges.groupBy("length").agg(
        collect_list(struct(*slot_ranges.columns[1:])).alias("runs")
    )
    slot_range = F.filter(
        "runs",
        lambda r: col("rank").between(r.first_rank, r.first_rank + r.n_places - 1),
    )[0]
    matched_df = ranked_df.join(broadcast(ranges_by_length), "length").select(
        *ranked_df.columns, slot_range.alias("run")
    )
    slot_idx = col("rank") - col("run.first_rank")
    return matched_df.select(
        "block",
        "position",
        (
            col("run.first_sequence")
            + call_function("div", slot_idx, col("run.per_sequence"))
        ).alias("sequence_id"),
        (
            col("run.first_offset") + slot_idx % col("run.per_sequence") * col("length")
        ).alias("offset"),
    )
