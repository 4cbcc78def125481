"""Missing value imputation: k-nearest neighbours for numeric columns, mode for categorical ones.

Distance is the unscaled mean squared difference over the numeric columns observed in both rows
(Dixon 1979; Troyanskaya et al. 2001). Donors are chosen per missing value and may have missing
values themselves. Only observed values are used, so one imputed value never affects another.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.functions.cells import sum_columns, count_missing
from panelwise.functions.names import named, quoted
from panelwise.operators.columns import (
    fill_missing_summary_rows,
    union_by_name,
    unpivot_columns,
)
from panelwise.operators.fold_neighbours import FoldIndex
from panelwise.operators.lookup import GroupLookup, attach
from panelwise.operators.neighbours import EXACT, NEIGHBOURS, NeighbourIndex
from panelwise.operators.quantiles import exact_quantiles, value_counts
from panelwise.operators.space import DistanceMetric
from panelwise.operators.splitting import filter_split, explode_fold_splits
from panelwise.schema import KEY

# A column with at most this many distinct values is categorical.
MAX_LEVELS = 5
SKETCH_BITS = 12


def column_roles(
    frame: DataFrame, columns: Sequence[str], max_levels: int = MAX_LEVELS
) -> DataFrame:
    """Return each column's exact `n_distinct` and its `role`.

    String and low-cardinality columns are categorical.
    """
    types = dict(frame.dtypes)
    string_columns = [name for name in columns if types[name] == "string"]
    numeric_columns = [name for name in columns if name not in string_columns]
    distinct_dfs = [value_counts(frame, numeric_columns)] if numeric_columns else []
    if string_columns:
        unpivoted = frame.unpivot(
            [], [quoted(name) for name in string_columns], "column_name", "text"
        )
        distinct_dfs.append(unpivoted.dropna().distinct())
    counts = (
        union_by_name(distinct_dfs)
        .groupBy("column_name")
        .agg(F.count("*").alias("n_distinct"))
    )
    role = F.when(F.col("column_name").isin(string_columns), "categorical").otherwise(
        _column_role(max_levels)
    )
    return fill_missing_summary_rows(counts, columns).fillna(0).withColumn("role", role)


def sketched_column_roles(
    frame: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute `column_roles` per group in one scan, shuffling only fixed-size HyperLogLog sketches.

    A sketch keeps its first few hundred values as a plain set of hashes, so small counts, which
    decide the role, are not estimates. Large counts have a relative error of about 1.6%.
    """

    def estimate_distinct_count(name: str) -> Column:
        # The hash gives the sketch an integer to count, and is the same for 0 and -0.
        hashed = F.when(named(name).isNotNull(), F.xxhash64(named(name)))
        sketch = F.hll_sketch_agg(hashed, SKETCH_BITS)
        # Union the sketch with itself to make the estimate independent of input order.
        return F.hll_sketch_estimate(F.hll_union(sketch, sketch)).alias(name)

    counts = frame.groupBy(*by).agg(*map(estimate_distinct_count, columns))
    unpivoted = counts.unpivot(
        list(by), [*map(quoted, columns)], "column_name", "n_distinct"
    )
    return unpivoted.withColumn("role", _column_role(MAX_LEVELS))


def fill_with_mode(frame: DataFrame, column: str) -> DataFrame:
    """Fill nulls in a column of any type with its mode, flagging those rows in `was_missing`."""
    value = named(column)
    counts = frame.filter(value.isNotNull()).groupBy(value.alias("_mode")).count()
    mode = counts.orderBy(F.desc("count"), "_mode").select("_mode")
    fill_exprs = {column: F.coalesce(value, "_mode"), "was_missing": value.isNull()}
    return attach(frame, mode.limit(1), ()).withColumns(fill_exprs).drop("_mode")


@dataclass(frozen=True)
class MedianImputer:
    """Imputes missing values with previously fitted column medians, using only a projection."""

    medians: Mapping[str, float]

    @classmethod
    def fit(cls, frame: DataFrame, columns: Sequence[str]) -> Self:
        """Compute exact medians. An all-null column has no median and is not imputed."""
        rows = exact_quantiles(frame, columns, {"median": 0.5}).collect()
        return cls({row.column_name: row.median for row in rows})

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace missing values with the fitted medians."""
        medians = self.medians.items()
        return df.withColumns(
            {name: F.coalesce(named(name), F.lit(m)) for name, m in medians}
        )


class Imputer:
    """A k-nearest neighbours imputer, fitted on donors and applicable to them or any other table.

    A column in `measures` is imputed with the mean of the `k` nearest donors where it is observed,
    falling back to the mean of all donors. A column in `categoricals` is imputed with the donors'
    mode, the smallest on a tie. So is a measure with at most `max_levels` distinct values, which
    is also excluded from the distance. With `by`, each group is imputed independently.

    Distance ties are broken by the lowest `key`. A `reach` below `EXACT` trades accuracy for
    speed, and `lasting` materialises the donors for many small queries, such as streaming
    micro-batches. The methods take `keys`: non-null columns that uniquely identify a row to impute.
    """

    def __init__(
        self,
        donors: DataFrame,
        measures: Sequence[str],
        categoricals: Sequence[str] = (),
        *,
        by: Sequence[str] = (),
        max_levels: int = 0,
        k: int = NEIGHBOURS,
        key: str = KEY,
        reach: float = EXACT,
        lasting: bool = False,
    ):
        self._measures = list(measures)
        self._columns = [*measures, *categoricals]
        self._k, self._reach = k, reach
        name = F.col("column_name")
        is_numeric = name.isin(self._measures) & (F.col("n_distinct") > max_levels)
        rule = F.struct(
            is_numeric.alias("is_numeric"),
            F.when(is_numeric, F.col("mean"))
            .otherwise(F.col("mode"))
            .alias("fallback"),
        )
        mode_columns = self._columns if max_levels else categoricals
        rules = (
            _summarise_columns(donors, self._columns, mode_columns, by)
            .groupBy(*by)
            .agg(
                F.map_from_entries(F.collect_list(F.struct(name, rule))).alias("rules")
            )
            .withColumn(
                "rules", F.transform(F.lit(self._columns), lambda c: F.col("rules")[c])
            )
            .selectExpr(
                *by,
                *(
                    f"rules[{n}].is_numeric AS _is_numeric_{n}"
                    for n in range(len(measures))
                ),
                *(
                    f"rules[{n}].fallback AS _fallback_{n}"
                    for n in range(len(self._columns))
                ),
            )
        )
        self._rules = GroupLookup(rules, by)
        metric = DistanceMetric(self._measures, averaged=True, by=by)
        self._index = self._lay_out(donors, key, metric, lasting)

    def numeric_columns(self) -> list[str]:
        """Return the columns imputed from neighbours. Only valid for an ungrouped imputer."""
        return [
            c
            for n, c in enumerate(self._measures)
            if self._rules.row[f"_is_numeric_{n}"]
        ]

    def nearest_donors(self, df: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
        """Return one row per missing numeric value and donor, ranked nearest first by `place`.

        `distance` is Euclidean, scaled up from the `n_shared` shared measures to all of them.
        """
        distance = F.sqrt(
            len(self._measures) * (F.col("squared_sum") / F.col("n_shared"))
        )
        donor_columns = [
            "donor_id",
            "donor_value",
            "n_shared",
            distance.alias("distance"),
        ]
        return self._donors_of(df, keys).select(
            *keys, "column_name", "place", *donor_columns
        )

    def fill_cells(self, df: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
        """Return one row per missing value, with its `filled` value, `n_donors` and `donor_ids`."""
        fallbacks = F.map_from_arrays(
            F.lit(self._columns),
            F.array(*(f"_fallback_{n}" for n in range(len(self._columns)))),
        )
        null_conditions = {name: named(name).isNull() for name in self._columns}
        missing = _explode_by_condition(self._rules.attach(df), null_conditions)
        return (
            missing.select(
                *keys, "column_name", fallbacks[F.col("column_name")].alias("fallback")
            )
            .join(self._donor_means(df, keys), [*keys, "column_name"], "left")
            .select(
                *keys,
                "column_name",
                F.coalesce("donor_ids", F.array()).alias("donor_ids"),
                F.zeroifnull("n_donors").cast("int").alias("n_donors"),
                F.coalesce("donor_mean", "fallback").alias("filled"),
            )
        )

    def transform(self, df: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
        """Impute missing values, leaving observed values and other columns unchanged.

        Complete rows bypass the join, so only rows with missing values are shuffled.
        """
        column_index = F.array_position(F.lit(self._columns), F.col("column_name")) - 1
        mean_template = "max(IF(number = {0}, donor_mean, NULL)) AS _mean_{0}"
        means = (
            self._donor_means(df, keys)
            .withColumn("number", column_index)
            .groupBy(*keys)
            .agg(*(F.expr(mean_template.format(n)) for n in range(len(self._columns))))
        )
        df = df.withColumns(
            {name: named(name).cast("double") for name in self._measures}
        )
        types = dict(df.dtypes)
        has_missing = count_missing(self._columns) > 0
        fill_exprs = {
            name: F.expr(f"coalesce({quoted(name)}, _mean_{n}, _fallback_{n})").cast(
                types[name]
            )
            for n, name in enumerate(self._columns)
        }
        joined = self._rules.attach(
            df.filter(has_missing).join(means, list(keys), "left")
        )
        return df.filter(~has_missing).union(
            joined.withColumns(fill_exprs).select(*map(quoted, types))
        )

    def _lay_out(
        self, donors: DataFrame, key: str, metric: DistanceMetric, lasting: bool
    ):
        numeric_donors = self._numeric_only(self._rules.attach(donors))
        return NeighbourIndex(numeric_donors, key, metric, self._k, lasting)

    def _numeric_only(self, df_with_rules: DataFrame) -> DataFrame:
        return df_with_rules.withColumns(
            self._per_measure("IF(_is_numeric_{n}, {name}, NULL)")
        )

    def _donors_of(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        df_with_rules = self._numeric_only(self._rules.attach(df))
        missing = _explode_by_condition(
            df_with_rules, self._per_measure("_is_numeric_{n} AND {name} IS NULL")
        )
        return self._index.search(missing, keys, "column_name", reach=self._reach)

    def _per_measure(self, template: str) -> dict[str, Column]:
        indexed_measures = enumerate(self._measures)
        return {
            name: F.expr(template.format(n=n, name=quoted(name)))
            for n, name in indexed_measures
        }

    def _donor_means(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        # Sum in rank order so that identical rows get bitwise identical means.
        total = sum_columns(
            F.expr(f"sum(IF(place = {rank}, donor_value, 0))")
            for rank in range(1, self._k + 1)
        )
        return (
            self._donors_of(df, keys)
            .groupBy(*keys, "column_name")
            .agg(
                (total / F.count("*")).alias("donor_mean"),
                F.count("*").alias("n_donors"),
                F.sort_array(F.collect_list("donor_id")).alias("donor_ids"),
            )
        )


class FoldImputer(Imputer):
    """An `Imputer` for cross-validation splits (`sides`), fitted on each fold's training split.

    Rows are indexed and searched once, regardless of how many training splits they appear in.
    """

    def __init__(self, df_with_folds: DataFrame, measures: Sequence[str], n_folds: int):
        self._folded = df_with_folds
        self._n_folds = n_folds
        self.sides = explode_fold_splits(df_with_folds, n_folds)
        super().__init__(filter_split(self.sides, "train"), measures, by=["fold"])

    def _lay_out(
        self, donors: DataFrame, key: str, metric: DistanceMetric, lasting: bool
    ):
        return FoldIndex(
            self._folded, key, replace(metric, by=()), self._k, self._n_folds
        )

    def _donors_of(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        missing = _explode_by_condition(
            filter_split(df, "val"), self._per_measure("{name} IS NULL")
        )
        return self._index.search(missing, "column_name")


def _column_role(max_levels: int) -> Column:
    return F.when(F.col("n_distinct") <= max_levels, "categorical").otherwise("numeric")


def _summarise_columns(
    frame: DataFrame,
    columns: Sequence[str],
    mode_columns: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Compute each column's mean, plus the mode and distinct count of `mode_columns`.

    All values of any other column count as one level, so that only their sum is shuffled.
    """
    level, n = F.col("level"), F.col("n")
    return (
        unpivot_columns(frame, columns, by)
        .withColumn(
            "level",
            F.when(F.col("column_name").isin(list(mode_columns)), F.col("value")),
        )
        .groupBy(*by, "column_name", level)
        .agg(F.count("*").alias("n"), F.sum("value").alias("total"))
        .groupBy(*by, "column_name")
        .agg(
            F.count("*").alias("n_distinct"),
            F.min_by(level, F.struct(-n, level)).alias("mode"),
            (F.sum(F.coalesce(level * n, "total")) / F.sum(n)).alias("mean"),
        )
    )


def _explode_by_condition(df: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    """Emit each row once per matching condition, with the condition's name in `column_name`."""
    names = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return df.withColumn("column_name", F.explode(names)).filter(
        F.isnotnull("column_name")
    )
