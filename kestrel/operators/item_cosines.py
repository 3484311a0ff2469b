"""Cosines between all items that somebody rated both of, without shuffling pairs.

Items are dealt to blocks, and each two blocks meet in one task, which adds up the
products of their common raters and returns the cosines a part at a time.  Only
ratings are shuffled, once for each block, however many pairs they make.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.windows import global_row_index
from kestrel.sources.tables import stored

LEAST_BLOCKS = 8
RATINGS_IN_BLOCK = 500_000
RATINGS_IN_ROW = 10_000  # an item with more raters takes several rows
PAIRS_AT_ONCE = 500_000


class _Items:
    """A block of items in their order, with one entry for each rating."""

    def __init__(self, rows: list[tuple[int, str, float, np.ndarray, np.ndarray]]):
        self.number, first, place = np.unique([row[0] for row in rows], return_index=True, return_inverse=True)
        self.names = [rows[k][1] for k in first.tolist()]
        self.norm = np.array([rows[k][2] for k in first.tolist()], float)
        item = np.repeat(place, [len(row[3]) for row in rows])
        order = np.argsort(item, kind="stable")
        self.item, self.user, self.rating = item[order], *(np.concatenate([row[k] for row in rows])[order] for k in (3, 4))


def _products(left: _Items, right: _Items) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places of two items and the sum of products over their common raters; within
    one block only for the first item before the second."""
    by_user = np.argsort(right.user, kind="stable")
    users, items, ratings = right.user[by_user], right.item[by_user], right.rating[by_user]
    start = np.searchsorted(users, left.user)
    count = np.searchsorted(users, left.user, side="right") - start
    ends, width = np.cumsum(count), len(right.number)
    open_key, open_sum, first = np.zeros(0, np.int64), np.zeros(0), 0
    while first < len(count):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] - count[first] + PAIRS_AT_ONCE, side="right")))
        n = count[first:last]
        at = np.arange(n.sum()) + np.repeat(start[first:last] - np.cumsum(n) + n, n)
        own = np.repeat(left.item[first:last], n)
        product = np.repeat(left.rating[first:last], n) * ratings[at]
        wanted = items[at] > own if left is right else slice(None)
        key = np.concatenate([open_key, (own * width + items[at])[wanted]])
        order = np.argsort(key, kind="stable")
        key, product = key[order], np.concatenate([open_sum, product[wanted]])[order]
        starts = np.flatnonzero(np.diff(key, prepend=-1))
        key, total = key[starts], np.add.reduceat(product, starts) if len(starts) else open_sum
        # an item whose ratings go on in the next part is returned there
        done = len(key) if last == len(count) else int(np.searchsorted(key, left.item[last] * width))
        yield key[:done] // width, key[:done] % width, total[:done]
        open_key, open_sum, first = key[done:], total[done:], last


def item_cosines(ratings: DataFrame, user: str, item: str, rating: str) -> DataFrame:
    """``a``, ``b`` and ``similarity`` of every two items ``a < b`` with a common rater:
    the cosine of their zero-filled rating columns, null for a column of zeros.

    One row per user and item expected; a null rating counts as 0."""
    named = ratings.select(user, item, F.coalesce(F.col(rating).cast("double"), F.lit(0.0)).alias("_r")).dropna(subset=[user, item])
    named = stored(named, "item-ratings")
    n = max(LEAST_BLOCKS, -(-named.count() // RATINGS_IN_BLOCK))
    users = global_row_index(named.select(user).distinct(), [user], "_u")
    items = global_row_index(named.select(item).distinct(), [item], "_i")
    sizes = named.groupBy(item).agg(F.sqrt(F.sum(F.col("_r") * F.col("_r"))).alias("_norm"), F.ceil(F.count(F.lit(1)) / RATINGS_IN_ROW).alias("_rows"))
    entries = named.join(users, user).join(items.join(sizes, item), item)
    rows = entries.groupBy("_i", item, "_norm", F.pmod(F.xxhash64("_u"), "_rows").alias("_row")).agg(F.collect_list(F.struct("_u", "_r")).alias("_rated"))
    block = F.pmod(F.xxhash64("_i"), F.lit(n)).cast("int")
    rows = stored(rows.select("_i", F.col(item).alias("_name"), "_norm", "_rated", block.alias("_block")), "item-columns")
    other = F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    low, high = F.least("_block", "_other"), F.greatest("_block", "_other")
    task = F.shiftright(high * (high + 1), 1) + low
    alone = {k * (k + 3) // 2 for k in range(n)}  # tasks that compare a block with itself
    met = rows.withColumn("_other", other).select(task.alias("_task"), "_block", "_i", "_name", "_norm", "_rated")

    def found(task: int | None, blocks: dict[int, list]) -> Iterator[pa.RecordBatch]:
        if len(blocks) < 2 and task not in alone:
            return
        sides = [_Items(rows) for rows in blocks.values()]
        left, right = sides[0], sides[-1]
        names, number, norm = pa.array(left.names + right.names), np.concatenate([left.number, right.number]), np.concatenate([left.norm, right.norm])
        for a, b, total in _products(left, right):
            b = b + len(left.number)
            turned = number[a] > number[b]
            first, second = np.where(turned, b, a), np.where(turned, a, b)
            scale = norm[a] * norm[b]
            cosine = np.divide(total, scale, out=np.zeros(len(total)), where=scale > 0)
            yield pa.RecordBatch.from_arrays([names.take(pa.array(first)), names.take(pa.array(second)), pa.array(cosine, mask=scale <= 0)], ["a", "b", "similarity"])

    def compared(batches):
        now, blocks = None, {}
        for batch in batches:
            for task, block, number, name, norm, rated in zip(*(batch.column(k).to_pylist() for k in range(5)), batch.column(5)):
                if task != now:
                    yield from found(now, blocks)
                    now, blocks = task, {}
                entry = (number, name, norm, rated.values.field("_u").to_numpy(), rated.values.field("_r").to_numpy())
                blocks.setdefault(block, []).append(entry)
        yield from found(now, blocks)

    name = ratings.schema[item].dataType.simpleString()
    dealt = met.repartitionById(n * (n + 1) // 2, "_task").sortWithinPartitions("_task")
    return dealt.mapInArrow(compared, f"a {name}, b {name}, similarity double")
