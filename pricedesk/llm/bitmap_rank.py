"""Rank 64-bit keys within each group using compressed bitmaps instead of a sort.

Each group's bitmap is split into containers of 4,096 keys. A container stores only its nonzero 64-bit words, an
occupancy mask, and the cumulative popcount before each word. Container counts are summed hierarchically in directories
of at most 65,536 entries, so no task has to process an entire group, regardless of group size or key sparsity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricedesk.functions.columns import let
from pricedesk.workspace import Store, materialize, scratch_tables

_WORD_BITS = 6
_CONTAINER_BITS = 2 * _WORD_BITS
_DIRECTORY_BITS = 16


def build_bitmaps(keys: DataFrame, keep: Store = materialize) -> DataFrame:
    """Build and store containers from (group, key) rows. ``before`` counts the group's keys in earlier containers."""
    key, word = F.col("key"), F.col("word")
    words = keys.groupBy("group", F.shiftright(key, _WORD_BITS).alias("word")).agg(
        F.bit_or(_bit_mask(key)).alias("bits")
    )
    containers = words.groupBy(
        "group", F.shiftright(word, _WORD_BITS).alias("prefix")
    ).agg(
        F.bit_or(_bit_mask(word)).alias("occupied"),
        collect_by_slot(word, F.col("bits"), 1 << _WORD_BITS).alias("words"),
        F.sum(F.bit_count("bits")).alias("count"),
    )
    directory = F.aggregate(
        "words",
        F.array(F.lit(0)),
        lambda acc, bits: F.array_append(
            acc, F.element_at(acc, -1) + F.bit_count(bits)
        ),
    )
    with scratch_tables(keys.sparkSession) as store:
        containers = store(containers.withColumn("directory", directory))
        min_prefix, max_prefix = containers.agg(
            F.min("prefix"), F.max("prefix")
        ).first()
        indexed_containers = containers.withColumn(
            "place", F.col("prefix") - (min_prefix or 0)
        )
        return keep(
            with_prefix_sum(
                indexed_containers, (max_prefix or 0) - (min_prefix or 0)
            ).drop("place")
        )


def with_rank(df: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add ``rank`` to (group, key) rows: the number of smaller keys in the group, or null if the key is not set."""
    key = F.col("key")
    word = F.shiftright("key", _WORD_BITS)
    word_index = _rank_in_word(F.col("occupied"), word)
    rank = (
        F.col("before")
        + F.get("directory", word_index)
        + _rank_in_word(F.get("words", word_index), key)
    )
    joined = df.withColumn("prefix", F.shiftright(key, _CONTAINER_BITS)).join(
        bitmaps, ["group", "prefix"], "left"
    )
    return joined.select(*df.columns, rank.alias("rank"))


def get_ranked_keys(bitmaps: DataFrame) -> DataFrame:
    """Return a (group, key, rank) row for every key set in the bitmaps."""

    def unpack_bits(bits: Column, prefix: Column) -> Column:
        positions = F.filter(
            F.sequence(F.lit(0), F.lit(63)),
            lambda position: F.bit_get(bits, position) == 1,
        )
        return F.transform(
            positions, lambda position: F.shiftleft(prefix, _WORD_BITS) + position
        )

    keys = F.flatten(
        F.zip_with(
            "words", unpack_bits(F.col("occupied"), F.col("prefix")), unpack_bits
        )
    )
    exploded = bitmaps.select(
        "group", "before", F.posexplode(keys).alias("place", "key")
    )
    return exploded.selectExpr("group", "key", "before + place as rank")


def with_prefix_sum(entries: DataFrame, max_position: int) -> DataFrame:
    """Add ``before``, each group's exclusive prefix sum of ``count`` by ``place``. (group, place) must be unique."""
    entries = entries.withColumn("parent", F.shiftright("place", _DIRECTORY_BITS))
    local_offset = F.sum("count").over(
        Window.partitionBy("group", "parent").orderBy("place")
    ) - F.col("count")
    if not max_position >> _DIRECTORY_BITS:
        return entries.withColumn("before", local_offset).drop("parent")
    parents = entries.groupBy("group", F.col("parent").alias("place")).agg(
        F.sum("count").alias("count")
    )
    parent_offsets = with_prefix_sum(
        parents, max_position >> _DIRECTORY_BITS
    ).selectExpr("group", "place as parent", "before")
    joined = entries.join(parent_offsets, ["group", "parent"])
    return joined.withColumn("before", F.col("before") + local_offset).drop("parent")


def collect_by_slot(position: Column, value: Column, width: int) -> Column:
    """Collect values into an array ordered by slot (``position % width``, which must be unique), omitting gaps."""
    by_slot = F.map_from_entries(
        F.collect_list(F.struct(F.pmod(position, F.lit(width)).cast("int"), value))
    )
    slots = F.sequence(F.lit(0), F.lit(width - 1))
    return F.array_compact(
        let(by_slot, lambda values: F.transform(slots, lambda slot: values[slot]))
    )


def _bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only bit ``position % 64`` set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )


def _rank_in_word(bits: Column, position: Column) -> Column:
    """Count the set bits below bit ``position % 64``, or return null if that bit is not set."""
    shifted = F.call_function(
        "shiftleft", bits, (63 - position.bitwiseAND(63)).cast("int")
    )
    return F.when(shifted < 0, F.bit_count(shifted) - 1)
