"""Reproducible cross-validation folds, stored as a column rather than as copies of the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from foldsmith.functions.names import quoted
from foldsmith.operators.joins import lookup_join
from foldsmith.operators.ranking import (
    SLICE,
    number_slices,
    slice_sizes,
    with_running_total,
)
from foldsmith.session import get_shuffle_partitions

DEFAULT_SEED = 42
SLICES_PER_PARTITION = 16
COPIES_PER_CHUNK = 100_000


def explode_one_to_n(n: int) -> Column:
    """Return a generator column that emits one row for each integer from 1 to ``n``."""
    return explode(sequence(lit(1), lit(n)))


def with_row_ids(df: DataFrame, id_column: str = "row_id") -> DataFrame:
    """Add row IDs to a table without a key, based on row content rather than partitioning.

    Duplicate rows are aggregated into a count instead of being sorted, then re-expanded in chunks.
    """
    data_columns = [col(quoted(column)) for column in df.columns]
    distinct_df = df.groupBy(*data_columns).agg(count("*").alias("_copies"))
    chunk_starts_sql = (
        f"explode(sequence(_last - _copies + 1, _last, {COPIES_PER_CHUNK}))"
    )
    row_ids_sql = (
        f"explode(sequence(_first, least(_first + {COPIES_PER_CHUNK - 1}, _last)))"
    )
    return (
        with_running_total(distinct_df, [], data_columns, col("_copies"), "_last")
        .withColumn("_first", expr(chunk_starts_sql))
        .repartition(get_shuffle_partitions(df.sparkSession), "_first")
        .select(*data_columns, expr(row_ids_sql).alias(id_column))
    )


def _digest_sql(seed: int, rep: str, key: str) -> str:
    return f"md5(concat_ws(':', {seed:d}, {rep}, {quoted(key)}))"


def digest_slice(seed: int, rep: str, key: str, slices: Column | float) -> Column:
    """Return a row's 0-based slice index in the :class:`StratifiedShuffle` order.

    The digest range is divided into ``slices`` equal parts. If ``slices`` is not an integer, the
    last part is smaller than the others.
    """
    fraction = expr(
        f"bigint(conv(left({_digest_sql(seed, rep, key)}, 13), 16, 10)) / {16**13}D"
    )
    return (fraction * slices).cast("int")


class StratifiedShuffle:
    """A reproducible random ordering of each stratum's rows, independent per repetition ``rep``.

    Rows are ordered by the MD5 digest of ``<seed>:<rep>:<key>``, so the result does not depend on
    partitioning or task retries. Digests are uniformly distributed, so their leading digits can
    range-partition even the largest class into equal ``slices`` without sampling.
    """

    def __init__(
        self,
        df: DataFrame,
        strata: Sequence[str],
        *,
        key: str = "row_id",
        repetitions: int = 1,
        seed: int = DEFAULT_SEED,
        slices: Column | float | None = None,
    ):
        if slices is None:
            slices = SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
        self.groups = ["rep", *strata]
        self.order = ["_digest", quoted(key)]
        digest = expr(_digest_sql(seed, "rep", key))
        slice_id = digest_slice(seed, "rep", key, slices)
        repeated_df = df.withColumn("rep", explode_one_to_n(repetitions))
        self.sliced = repeated_df.withColumns({"_digest": digest, SLICE: slice_id})

    def sizes(self) -> DataFrame:
        """Return the row count of each slice, per stratum and repetition."""
        return slice_sizes(self.sliced, self.groups)

    def positions(
        self, offsets: DataFrame | None = None, num_partitions: int = 0
    ) -> DataFrame:
        """Return the rows with ``rep`` and their 0-based ``position`` within the stratum.

        Pass precomputed ``offsets`` to avoid a scan, and ``num_partitions`` to set the number of
        output partitions.
        """
        sliced_df = (
            self.sliced.repartitionById(num_partitions, SLICE)
            if num_partitions
            else self.sliced
        )
        numbered_df = number_slices(
            sliced_df, self.groups, self.order, "position", offsets=offsets
        )
        return numbered_df.drop("_digest")


def fold_for_position(position: Column, num_folds: Column | int) -> Column:
    """Map a shuffled position to a 1-based fold by round-robin assignment."""
    return (position % num_folds + 1).cast("int")


def pair_id(rep: Column, fold: Column, num_folds: Column | int) -> Column:
    """Return the ID of a train/test pair, from 1 to ``num_folds`` times the repetition count."""
    return ((rep - 1) * num_folds + fold).cast("int")


def stratified_folds(
    df: DataFrame,
    strata: Sequence[str],
    num_folds: int = 5,
    *,
    key: str = "row_id",
    repetitions: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign rows to ``num_folds`` stratified folds, adding ``rep``, ``fold`` and ``file_id``.

    Within a stratum, fold sizes differ by at most one row, and the first folds get the extra rows.
    """
    shuffled_df = StratifiedShuffle(
        df, strata, key=key, repetitions=repetitions, seed=seed
    ).positions()
    return (
        shuffled_df.withColumn("fold", fold_for_position(col("position"), num_folds))
        .withColumn("file_id", pair_id(col("rep"), col("fold"), num_folds))
        .drop("position")
    )


def hashed_folds(
    df: DataFrame,
    num_folds: int = 5,
    *,
    key: str = "row_id",
    repetitions: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``rep`` and a ``fold`` assigned by hashing the row's key.

    Classes are balanced only on average, but no shuffle is needed and fold assignments stay stable
    as the table grows.
    """
    key_hash = xxhash64(lit(seed), "rep", quoted(key))
    return df.withColumn("rep", explode_one_to_n(repetitions)).withColumn(
        "fold", (pmod(key_hash, lit(num_folds)) + 1).cast("int")
    )


def train_test_views(folds_df: DataFrame, num_folds: int) -> DataFrame:
    """Replicate each row for every train/test pair in its repetition, adding its ``role``.

    In the result, ``fold`` and ``file_id`` identify the pair. Aggregate first where possible,
    since this multiplies the row count by ``num_folds``.
    """
    return (
        folds_df.withColumnRenamed("fold", "_own_fold")
        .withColumn("fold", explode_one_to_n(num_folds))
        .withColumn("file_id", pair_id(col("rep"), col("fold"), num_folds))
        .withColumn("role", expr("if(fold = _own_fold, 'test', 'train')"))
        .drop("_own_fold")
    )


def count_nonzero_training_rows(
    folds_df: DataFrame, names: Column, num_folds: int
) -> DataFrame:
    """Count the training rows whose ``names`` array contains each ``name``, per ``file_id``."""
    exploded_df = folds_df.select("rep", "fold", explode(names).alias("name"))
    counts_df = exploded_df.groupBy("rep", "fold", "name").count()
    train_df = train_test_views(counts_df, num_folds).where("role = 'train'")
    return train_df.groupBy("file_id", "name").agg(F.sum("count").alias("nonzero_rows"))


def class_sizes(labelled_df: DataFrame, num_folds: int) -> DataFrame:
    """Return the ``train_rows`` and ``test_rows`` counts per ``label`` and stratified ``fold``.

    Round-robin assignment gives exact fold sizes, so the counts are derived from the class totals
    without assigning any rows.
    """
    return (
        labelled_df.groupBy("label")
        .count()
        .withColumn("fold", explode_one_to_n(num_folds))
        .withColumn("test_rows", expr(f"(count + {num_folds} - fold) div {num_folds}"))
        .selectExpr("fold", "label", "count - test_rows AS train_rows", "test_rows")
    )


def index_shared_classes(labelled_df: DataFrame, num_folds: int) -> DataFrame:
    """Flag and index the labels present in both the training and test sets of each fold."""
    running_count = count_if("shared").over(Window.partitionBy("fold").orderBy("label"))
    return (
        class_sizes(labelled_df, num_folds)
        .withColumn("shared", expr("train_rows > 0 AND test_rows > 0"))
        .withColumn("shared_index", when(col("shared"), running_count - 1).cast("int"))
    )


def balanced_training_rows(
    labelled_df: DataFrame,
    num_folds: int,
    *,
    key: str = "row_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the training rows of every ``fold`` with a ``weight`` that balances the classes."""
    fold_window = Window.partitionBy("fold")
    weight = F.sum("train_rows").over(fold_window) / (
        count("*").over(fold_window) * col("train_rows")
    )
    weights_df = (
        class_sizes(labelled_df, num_folds)
        .where("train_rows > 0")
        .select("fold", "label", weight.alias("weight"))
    )
    folds_df = stratified_folds(labelled_df, ["label"], num_folds, key=key, seed=seed)
    train_df = (
        train_test_views(folds_df, num_folds)
        .where("role = 'train'")
        .drop("rep", "file_id", "role")
    )
    return lookup_join(train_df, weights_df, ["fold", "label"])
