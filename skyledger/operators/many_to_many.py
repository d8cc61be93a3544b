"""Skew handling for many-to-many joins, where a few hot keys can make the output quadratic.

Adaptive query execution does not catch this: it uses input size, and a few megabytes can yield billions of pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.skew import (
    LookupTable,
    can_broadcast,
    row_size_sql,
    get_shuffle_partitions,
)

# A key is hot if its pair count exceeds these per-row allowances, summed over its left and right rows.
PAIRS_PER_LEFT_ROW, PAIRS_PER_RIGHT_ROW = 64, 4
# Skew handling only pays off when the hot keys produce more than this many pairs in total.
PAIR_BUDGET = 4_000_000
# Fraction of rows sampled to estimate the skew and the size of each side.
SAMPLE_SHARE = 0.05
BLOCK_ROWS = 1000


class ManyToManyJoin:
    """An inner join on a single key that estimates input sizes and skew before it runs.

    ``leeway`` multiplies the number of right rows each left row may match before its key is considered hot.

    Attributes:
        crowded: The hot keys with their ``n_left`` and ``n_right`` counts. None in the usual case of negligible
            skew, which the sample detects without counting every key.
    """

    def __init__(self, left: DataFrame, right: DataFrame, key: str, leeway: int = 1):
        self._left = left
        self._right = right
        self._key = key
        pairs_per_left_row = leeway * PAIRS_PER_LEFT_ROW
        key_rows = left.selectExpr(
            key, "true AS is_left", f"{row_size_sql(left)} AS size"
        ).union(right.selectExpr(key, "false", row_size_sql(right)))
        counts = F.expr("count_if(is_left) AS n_left"), F.expr(
            "count_if(NOT is_left) AS n_right"
        )
        sizes = F.expr("sum(IF(is_left, size, 0)) AS left_size"), F.expr(
            "sum(IF(is_left, 0, size)) AS right_size"
        )

        # Add one to each key's left count, since the sample may have missed all of its few left rows.
        hot_pairs_sql = f"IF(n_right >= {int(pairs_per_left_row * SAMPLE_SHARE)}, (n_left + 1D) * n_right, 0)"
        sampled = key_rows.sample(SAMPLE_SHARE, 0).groupBy(key).agg(*counts, *sizes)
        totals = sampled.selectExpr(
            "sum(left_size)",
            "sum(right_size)",
            f"sum({hot_pairs_sql}) / {SAMPLE_SHARE}",
        ).first()
        self._left_bytes, self._right_bytes, estimated_hot_pairs = (
            (total or 0) / SAMPLE_SHARE for total in totals
        )

        self.crowded: LookupTable | None = None
        if estimated_hot_pairs > PAIR_BUDGET:
            pairs_sql = "double(n_left) * n_right"
            is_hot = f"{pairs_sql} > {pairs_per_left_row} * n_left + {PAIRS_PER_RIGHT_ROW} * n_right"
            hot_keys = LookupTable(
                key_rows.groupBy(key).agg(*counts).filter(is_hot),
                n_pairs=F.expr(f"sum({pairs_sql})"),
            )
            self.crowded = (
                hot_keys if (hot_keys.measured["n_pairs"] or 0) > PAIR_BUDGET else None
            )

    def calm_pairs(self) -> DataFrame:
        """Return the joined pairs, excluding hot keys."""
        left, right = self._sides("anti") if self.crowded else (self._left, self._right)
        if not can_broadcast(left, min(self._left_bytes, self._right_bytes)):
            return left.join(right.hint("merge"), self._key)
        if self._left_bytes < self._right_bytes:
            return F.broadcast(left).join(right, self._key)
        return left.join(F.broadcast(right), self._key)

    def crowded_sides(self) -> tuple[DataFrame, DataFrame]:
        """Return the unjoined left and right rows of the hot keys, for callers that do not need every pair."""
        return self._sides("semi")

    def all_pairs(self) -> DataFrame:
        """Return all pairs. Hot keys are salted into blocks on both sides, and each block pair is joined separately."""
        if not self.crowded:
            return self.calm_pairs()
        left = self._in_blocks(self._left, "left", "right")
        right = self._in_blocks(self._right, "right", "left")
        return self.calm_pairs().unionByName(
            left.join(right, [self._key, "_left", "_right"]).drop("_left", "_right")
        )

    def _sides(self, how: str) -> tuple[DataFrame, DataFrame]:
        return self.crowded.join(self._left, [self._key], how), self.crowded.join(
            self._right, [self._key], how
        )

    def _in_blocks(self, df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        n_blocks = {
            side: F.ceil(F.col(f"n_{side}") / BLOCK_ROWS)
            for side in (this_side, other_side)
        }
        return (
            self.crowded.join(df, [self._key])
            .withColumn(
                f"_{this_side}",
                F.pmod(F.xxhash64(*df.columns), n_blocks[this_side]) + 1,
            )
            .withColumn(
                f"_{other_side}", F.explode(F.sequence(F.lit(1), n_blocks[other_side]))
            )
            .drop("n_left", "n_right")
            .repartition(get_shuffle_partitions(df), self._key, "_left", "_right")
            .hint("merge")
        )
