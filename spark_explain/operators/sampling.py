"""Deterministic train/test splits, folds, samples and noise columns derived from row keys and a seed.

Keys must be unique. Hash-based assignments are simple projections that match the requested sizes on average.
Exact assignments first compute hash cutoffs, then apply them as simple projections.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_explain.functions import keyed, sql
from spark_explain.functions.columns import col, cols, stack
from spark_explain.plans.bounded import TooLargeError
from spark_explain.plans.layout import (
    COPIES,
    cut_lineage,
    deduplicate_with_counts,
    shuffle_partitions,
    spread,
)
from spark_explain.plans.lookup import lookup
from spark_explain.plans.ordering import row_numbers, running_totals, slice_by_range
from spark_explain.plans.selection import Group, by_leading_bits, order_statistics

TRAIN, TEST = "train", "test"
IS_TRAIN = f"split = '{TRAIN}'"
IS_TEST = f"split = '{TEST}'"
MAX_CLASSES = 64
MIN_PREFIX_DIGITS = 3
BACKGROUND_ROWS = 100


def _validate_test_fraction(test_share: float) -> None:
    if not 0 < test_share < 1:
        raise ValueError("test_share must lie between 0 and 1.")


def _split_label(is_test: Column) -> Column:
    return F.when(is_test, TEST).otherwise(TRAIN)


def _label(stratify: str | None) -> Column:
    return col(stratify).cast("string") if stratify else F.lit("")


def hash_split(
    df: DataFrame, key: str, seed: int, test_share: float = 0.25
) -> DataFrame:
    """Add a hash-based ``split`` column. Assignments are stable when other rows are added or removed."""
    _validate_test_fraction(test_share)
    return df.withColumn(
        "split", _split_label(keyed.in_md5_sample(key, f"split/{seed}", test_share))
    )


def exact_split(
    df: DataFrame,
    key: str,
    seed: int,
    test_share: float = 0.25,
    stratify: str | None = None,
) -> DataFrame:
    """Add a ``split`` column holding out exactly ``test_share`` of the rows (rounded up), optionally stratified."""
    _validate_test_fraction(test_share)

    def get_test_train_sizes(class_sizes: list[int]) -> list[list[int]]:
        quotas = _apportion(math.ceil(test_share * sum(class_sizes)), class_sizes)
        return [[quota, size - quota] for quota, size in zip(quotas, class_sizes)]

    salt = f"split/{seed}"
    try:
        assigned_df = _assign_stratified_parts(
            df, key, {"split": salt}, stratify, get_test_train_sizes
        )
    except TooLargeError:
        return _split_by_rank(df, key, salt, test_share, stratify)
    return assigned_df.withColumn("split", _split_label(col("split") == 0))


def _split_by_rank(
    df: DataFrame, key: str, salt: str, test_share: float, stratify: str | None
) -> DataFrame:
    """Compute the same split as :func:`exact_split` for any number of classes, at the cost of a sort.

    Large classes are ranked across multiple range partitions.
    """
    hashed_df = df.withColumns(
        {"_label": _label(stratify), "_hash": keyed.hash64(key, salt)}
    )
    quotas_df = _test_quotas(
        cut_lineage(deduplicate_with_counts(hashed_df, ["_label"])), test_share
    )
    ranked_df = lookup(
        row_numbers(hashed_df, ["_label"], ["_hash"], "_rank"), quotas_df, ["_label"]
    )
    split_df = ranked_df.withColumn("split", _split_label(col("_rank") < col("_quota")))
    return split_df.select(*cols(dict.fromkeys([*df.columns, "split"])))


def _test_quotas(sizes_df: DataFrame, test_share: float) -> DataFrame:
    """Allocate test rows across a DataFrame of class sizes, as :func:`_apportion` does.

    Uses DECIMAL because the product of two counts may overflow a BIGINT.
    """
    (n_rows,) = sizes_df.agg(F.sum(COPIES)).first()
    n_test = math.ceil(test_share * n_rows)
    product = f"(CAST({COPIES} AS DECIMAL(19, 0)) * {n_test})"
    shares_df = sizes_df.selectExpr(
        "_label",
        f"{product} DIV {n_rows} AS whole",
        f"-bigint({product} % {n_rows}) AS claim",
    )
    n_remaining = n_test - shares_df.agg(F.sum("whole")).first()[0]
    ranked_df = row_numbers(shares_df, [], ["claim", "_label"], "turn")
    return cut_lineage(
        ranked_df.selectExpr(
            "_label", f"whole + bigint(turn < {n_remaining}) AS _quota"
        )
    )


def _apportion(total: int, sizes: Sequence[int]) -> list[int]:
    """Allocate ``total`` in proportion to ``sizes`` using the largest remainder method."""
    shares = [divmod(total * size, sum(sizes)) for size in sizes]
    by_remainder = sorted(range(len(sizes)), key=lambda i: -shares[i][1])
    round_up_indices = by_remainder[: total - sum(quotient for quotient, _ in shares)]
    return [
        quotient + (i in round_up_indices) for i, (quotient, _) in enumerate(shares)
    ]


def _assign_stratified_parts(
    df: DataFrame,
    key: str,
    salts: Mapping[str, str],
    stratify: str | None,
    get_part_sizes: Callable[[list[int]], list[list[int]]],
) -> DataFrame:
    """Randomly assign each class's rows to numbered parts, adding one column per entry in ``salts``.

    ``get_part_sizes`` takes the class sizes and returns the part sizes for each class.
    """
    hashes = {name: keyed.hash64(key, salt) for name, salt in salts.items()}
    hashed_df = df.withColumns({"_label": _label(stratify)} | hashes)
    part_starts: dict[str | None, list[int]] = {}

    def get_start_ranks(sizes: dict[Group, int]) -> dict[Group, list[int]]:
        classes = sorted(
            {name for _, name in sizes}, key=lambda name: (name is not None, name)
        )
        if len(classes) > MAX_CLASSES:
            raise TooLargeError(f"More than {MAX_CLASSES} classes to stratify by.")
        for name, part_sizes in zip(
            classes, get_part_sizes([sizes[0, name] for name in classes])
        ):
            part_starts[name] = [
                rank for rank in accumulate(part_sizes) if rank < sizes[0, name]
            ]
        return {(repeat, name): part_starts[name] for repeat, name in sizes}

    exploded_df = hashed_df.select(
        "_label", F.posexplode(F.array(*salts)).alias("_draw", "_hash")
    )
    _, cutoffs = order_statistics(
        exploded_df,
        ["_draw", "_label"],
        "_hash",
        get_start_ranks,
        bucket=by_leading_bits,
    )

    def build_part_id(repeat: int, column: str) -> Column:
        by_class = []
        for name, ranks in part_starts.items():
            cases = (
                (f"{column} < {sql.literal(cutoffs[(repeat, name), rank])}", f"{i}L")
                for i, rank in enumerate(ranks)
            )
            by_class.append(
                (
                    f"_label <=> {sql.literal(name)}",
                    sql.first_match(cases, f"{len(ranks)}L"),
                )
            )
        return F.expr(sql.first_match(by_class, "0L"))

    return hashed_df.withColumns(
        {column: build_part_id(i, column) for i, column in enumerate(salts)}
    ).drop("_label")


@dataclass(frozen=True)
class Folds:
    """Repeated k-fold assignments, stored as one ``fold_<repeat>`` column per repeat."""

    k: int = 5
    repeats: int = 5
    salt: str = "fold"

    @property
    def columns(self) -> list[str]:
        return [f"fold_{repeat}" for repeat in range(self.repeats)]

    @property
    def fits(self) -> list[tuple[int, int]]:
        """All ``(repeat, held-out fold)`` pairs."""
        return [
            (repeat, fold) for repeat in range(self.repeats) for fold in range(self.k)
        ]

    @property
    def _salts(self) -> dict[str, str]:
        return {
            name: f"{self.salt}/{repeat}" for repeat, name in enumerate(self.columns)
        }

    def trains_on(self) -> list[Column]:
        """Return a predicate selecting the training rows for each entry in :attr:`fits`."""
        return [col(self.columns[repeat]) != fold for repeat, fold in self.fits]

    def each_repeat(self) -> Column:
        """Return a generator expression that unpivots the fold columns into ``(repeat_no, fold)`` rows."""
        return stack(
            [(F.lit(i).cast("long"), name) for i, name in enumerate(self.columns)],
            ["repeat_no", "fold"],
        )

    def by_hash(self, df: DataFrame, key: str) -> DataFrame:
        """Assign folds by hashing the key, without a shuffle. Fold sizes are equal on average."""
        return df.withColumns(
            {
                name: keyed.md5_int(key, salt) % self.k
                for name, salt in self._salts.items()
            }
        )

    def balanced(
        self, df: DataFrame, key: str, stratify: str | None = None
    ) -> DataFrame:
        """Assign folds whose sizes differ by at most one, both overall and within each class."""

        def get_fold_sizes(class_sizes: list[int]) -> list[list[int]]:
            return [
                [
                    len(range((fold - offset) % self.k, size, self.k))
                    for fold in range(self.k)
                ]
                for offset, size in zip(accumulate(class_sizes, initial=0), class_sizes)
            ]

        try:
            return _assign_stratified_parts(
                df, key, self._salts, stratify, get_fold_sizes
            )
        except TooLargeError:
            return self._balanced_by_rank(df, key, stratify)

    def _balanced_by_rank(
        self, df: DataFrame, key: str, stratify: str | None
    ) -> DataFrame:
        """Compute the same folds as :meth:`balanced` for any number of classes, at the cost of a sort.

        Large classes are ranked across multiple range partitions.
        """
        labeled_df = df.select(col(key), _label(stratify).alias("_label"))
        sizes_df = slice_by_range(
            deduplicate_with_counts(labeled_df, ["_label"]), ["_label"]
        )
        offsets_df = running_totals(sizes_df, [], ["_label"], [COPIES]).select(
            "_label", COPIES, f"{COPIES}_before"
        )
        hashes = F.array(*(keyed.hash64(key, salt) for salt in self._salts.values()))
        hashed_df = labeled_df.select(
            "*", F.posexplode(hashes).alias("_repeat", "_hash")
        )
        ranked_df = lookup(
            row_numbers(hashed_df, ["_repeat", "_label"], ["_hash"], "_rank"),
            cut_lineage(offsets_df),
            ["_label"],
        )
        k = self.k
        fold_sizes = [
            f"({COPIES} + {k - 1} - pmod({fold} - {COPIES}_before, {k})) DIV {k}"
            for fold in range(k)
        ]
        fold = sql.add(
            f"bigint(_rank >= {sql.add(fold_sizes[: i + 1])})" for i in range(k)
        )
        return self._beside(df, key, ranked_df, F.expr(fold))

    def _beside(
        self, df: DataFrame, key: str, ranked_df: DataFrame, fold: Column
    ) -> DataFrame:
        """Pivot ``fold`` into one column per ``_repeat`` of ``ranked_df`` and join the result to ``df``."""
        # A key's repeats are in different partitions, so partial aggregation before the shuffle would not help.
        by_key = (
            ranked_df.select(col(key), "_repeat", fold.alias("_fold"))
            .repartition(col(key))
            .groupBy(col(key))
        )
        fold_aggs = (
            F.max(F.when(col("_repeat") == repeat, col("_fold")))
            for repeat in range(self.repeats)
        )
        return df.join(by_key.agg(*fold_aggs).toDF(key, *self.columns), key)

    def round_robin(
        self, df: DataFrame, key: str, stratify: str | None = None
    ) -> DataFrame:
        """Assign folds round-robin, ordering rows by class (as a string) and then by MD5 hash.

        Folds are as even as with :meth:`balanced`, for any number of classes, and are reproducible in any SQL
        engine, at the cost of a shuffle. Rows are numbered within hash-prefix buckets to avoid skew from large classes.
        """
        label = (
            F.coalesce(F.concat(F.lit("="), col(stratify).cast("string")), F.lit(""))
            if stratify
            else F.lit("")
        )
        hashes = F.array(*(keyed.md5_hex(key, salt) for salt in self._salts.values()))
        hashed_df = spread(df, key).select(
            col(key),
            label.alias("_label"),
            F.posexplode(hashes).alias("_repeat", "_hash"),
        )
        prefix_digits = max(
            MIN_PREFIX_DIGITS, math.ceil(math.log(shuffle_partitions(df), 16))
        )
        prefix = F.conv(F.substring("_hash", 1, prefix_digits), 16, 10).cast("long")
        # Spark's sort prefix covers only the first key, so put the highest-cardinality key first.
        hashed_df = hashed_df.withColumns({"_lead": prefix, "_hash": F.unhex("_hash")})
        bucket_keys = ["_lead", "_repeat", "_label"]

        sizes_df = slice_by_range(
            hashed_df.groupBy(*bucket_keys).count(), ["_repeat", "_label", "_lead"]
        )
        offsets_df = running_totals(
            sizes_df, ["_repeat"], ["_label", "_lead"], ["count"]
        )
        ranked_df = hashed_df.withColumn(
            "_place",
            F.row_number().over(Window.partitionBy(*bucket_keys).orderBy("_hash")) - 1,
        )
        return self._beside(
            df,
            key,
            ranked_df.join(offsets_df, bucket_keys),
            (col("count_before") + col("_place")) % self.k,
        )


def _add_row_number(top: DataFrame, order: Column, name: str, first: int) -> DataFrame:
    """Add row numbers starting at ``first``. The window is unpartitioned, so ``top`` should be a small top-k result."""
    return top.select(
        (F.row_number().over(Window.orderBy(order)) + (first - 1))
        .cast("long")
        .alias(name),
        "*",
    )


def first_rows(df: DataFrame, key: str, size: int = 5) -> DataFrame:
    """Return the ``size`` rows with the smallest keys, numbered from 0 in ``row_no``."""
    return _add_row_number(
        df.orderBy(col(key)).limit(size), col(key), "row_no", first=0
    )


def sample_by_hash(
    df: DataFrame, key: str, size: int = BACKGROUND_ROWS, salt: str = "background"
) -> DataFrame:
    """Sample uniformly by taking the ``size`` rows with the smallest MD5 hashes, numbered from 1 in ``sample_no``."""
    sample_df = (
        df.withColumn("_draw", keyed.md5_hex(key, salt)).orderBy("_draw").limit(size)
    )
    return _add_row_number(sample_df, col("_draw"), "sample_no", first=1).drop("_draw")


def add_noise_probes(df: DataFrame, key: str, seed: int) -> DataFrame:
    """Add the noise features ``random_cat`` (0 to 2) and ``random_num`` (standard normal).

    Any importance attributed to them indicates bias.
    """
    return df.withColumns(
        {
            "random_cat": keyed.uniform_int(key, f"random_cat/{seed}", 3).cast("int"),
            "random_num": keyed.normal(key, f"random_num/{seed}"),
        }
    )
