"""Which items share most baskets with each item, also when baskets are large."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from lakeloom.session import materialize, ship_package

# About so many items and rows are in a block at most; a group holds two blocks in memory.
BLOCK_ITEMS = 8192
BLOCK_ROWS = 2_000_000
# Within a group, so many counters are kept and so many pairs listed at a time.
_COUNTERS = 1 << 17
_PAIRS = 1 << 20


def most_shared(rows: DataFrame, basket: Sequence[str], item: str, k: int, crowded: int) -> DataFrame:
    """(item, other, n, position): per item, the ``k`` others in most of its baskets; ties by the lesser other.

    ``rows`` has a row per basket and whole-number item, without nulls. Pairs are counted in one of two ways:

    * If an item is only in baskets of up to ``crowded`` items, its pairs are joined and counted.
    * A crowded basket would give a row for any two of its items. So its items are dealt into blocks.
      Two blocks meet in one group, which counts all baskets of their items in arrays and returns
      only the first ``k`` others of each item.
    """
    basket = list(basket)
    rows = materialize(rows.select(*basket, F.col(item).cast("bigint").alias("item")), "baskets")
    large = rows.groupBy(*basket).count().where(F.col("count") > crowded).select(*basket)
    often = materialize(rows.join(large, basket, "left_semi").select("item").distinct(), "crowded-items")
    blocks = max(often.count() // BLOCK_ITEMS, rows.count() // BLOCK_ROWS) + 1
    marked = rows.join(often.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int")), "item", "left")

    others = marked.select(*basket, F.col("item").alias("other"), F.col("block").alias("other_block"))
    pairs = marked.where("block is null").join(others, basket).where("item < other or other_block is not null")
    pairs = pairs.groupBy("item", "other").agg(F.count(F.lit(1)).alias("n"))
    both = F.array(F.struct("item", "other"), F.struct(F.col("other").alias("item"), F.col("item").alias("other")))
    pairs = pairs.select(F.explode(both).alias("p"), "n").select("p.*", "n")

    parts = marked.where("block is not null").groupBy(*basket, "block").agg(F.collect_list("item").alias("items"))
    meeting = parts.join(parts.select(*basket, F.col("block").alias("other_block"), F.col("items").alias("others")), basket)
    meeting = meeting.where("block < other_block or block = other_block and size(items) > 1")
    ship_package(rows.sparkSession)
    met = meeting.select("block", "other_block", "items", "others").groupBy("block", "other_block").applyInArrow(
        _first_of_blocks(k), "item bigint, other bigint, n bigint")

    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("n"), "other"))
    return pairs.union(met).withColumn("position", place).where(F.col("position") <= k)


def _first_of_blocks(k: int) -> Callable[[tuple, pa.Table], pa.Table]:
    def run(key: tuple, table: pa.Table) -> pa.Table:
        same = key[0] == key[1]
        one = _lists(table["items"])
        two = one if same else _lists(table["others"])
        found = [*_first(one, two, k, same), *([] if same else _first(two, one, k, same))]
        columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("item", "other", "n"), columns)))

    return run


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct items in order; for each entry of the lists, its item's place there; the lists' lengths."""
    names, places = np.unique(pa.chunked_array([c.flatten() for c in column.chunks]).to_numpy(), return_inverse=True)
    return names, places, np.concatenate([c.value_lengths().to_numpy(zero_copy_only=False) for c in column.chunks]).astype(np.int64)


def _first(one: tuple, two: tuple, k: int, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(items, others, counts): for each item of ``one``, the ``k`` items of ``two`` in most of the same lists."""
    (names, places, lengths), (other_names, other_places, other_lengths) = one, two
    order = np.argsort(places, kind="stable")
    lists, places, width = np.repeat(np.arange(len(lengths)), lengths)[order], places[order], len(other_names)
    starts, sizes = (np.cumsum(other_lengths) - other_lengths)[lists], other_lengths[lists]
    band = max(1, _COUNTERS // width)  # so many items at a time that their counters stay in the processor's cache
    for low in range(0, len(names), band):
        a, b = np.searchsorted(places, [low, low + band])
        high = min(low + band, len(names))
        counts = np.zeros((high - low) * width, np.int64)
        for part in np.array_split(np.arange(a, b), sizes[a:b].sum() // _PAIRS + 1):
            n = sizes[part]
            at = np.arange(n.sum()) + np.repeat(starts[part] - np.cumsum(n) + n, n)
            counts += np.bincount(np.repeat((places[part] - low) * width, n) + other_places[at], minlength=len(counts))
        counts, rows = counts.reshape(-1, width), np.arange(high - low)
        if same:
            counts[rows, rows + low] = 0
        for _ in range(min(k, width)):
            best = counts.argmax(axis=1)  # of equal counts the first, so the least item
            n = counts[rows, best]
            yield names[low:high][n > 0], other_names[best[n > 0]], n[n > 0]
            counts[rows, best] = 0
