"""The provider feature table and its array, packed, wide and long formats."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.features.encoding import Levels
from claimsieve.functions.columns import literal_array, quoted
from claimsieve.operators.packing import pack_numbers, unpack_numbers
from claimsieve.schema import MissingColumnError
from claimsieve.storage import checkpoint

FEATURES = "features"


@dataclass(frozen=True)
class FeatureTable:
    """A DataFrame of key columns and a `features` array of doubles, ordered as in `names`.

    Using one array instead of about 300 columns keeps plans small and preserves whole-stage
    codegen. `levels` holds the category levels used for dummy encoding, if known.
    """

    rows: DataFrame
    names: tuple[str, ...]
    levels: Levels | None = None

    @property
    def keys(self) -> list[str]:
        """The names of all non-feature columns."""
        return [name for name in self.rows.columns if name != FEATURES]

    def with_rows(self, df: DataFrame) -> FeatureTable:
        """Return a copy backed by `df`, which must hold the same features."""
        return replace(self, rows=df)

    def checkpoint(self) -> FeatureTable:
        """Checkpoint the table to avoid recomputation in jobs that read it several times."""
        return self.with_rows(checkpoint(self.rows))

    def packed_rows(self) -> DataFrame:
        """Return the rows with their features packed to reduce shuffle and sort size."""
        return self.rows.withColumn(FEATURES, pack_numbers(FEATURES, len(self.names)))

    def unpack(self, packed_df: DataFrame) -> DataFrame:
        """Restore the feature array in a DataFrame derived from `packed_rows`."""
        return packed_df.withColumn(FEATURES, unpack_numbers(FEATURES, len(self.names)))

    def head(self, n: int = 5) -> FeatureTable:
        """Return the first `n` rows in key order."""
        return self.with_rows(self.rows.orderBy(*self.keys).limit(n))

    def positions(self, names: Sequence[str]) -> list[int]:
        """Return each named feature's array index, or raise `MissingColumnError`."""
        index_by_name = {name: i for i, name in enumerate(self.names)}
        missing = [name for name in names if name not in index_by_name]
        if missing:
            raise MissingColumnError(
                f"The feature table has no column {', '.join(missing)}"
            )
        return [index_by_name[name] for name in names]

    def column(self, name: str) -> Column:
        """Return a column expression for the named feature."""
        return F.col(FEATURES)[self.positions([name])[0]]

    def select(self, names: Sequence[str]) -> FeatureTable:
        """Select the named features in the given order, summing features that share a name."""
        if tuple(names) == self.names:
            return self
        self.positions(names)
        index_groups = (
            [str(i) for i, feature in enumerate(self.names) if feature == name]
            for name in names
        )
        arrays_sql = ", ".join(
            f"array({', '.join(indices)})" for indices in index_groups
        )
        sum_sql = (
            f"places -> aggregate(places, 0D, (total, no) -> total + {FEATURES}[no])"
        )
        df = self.rows.withColumn(
            FEATURES, F.expr(f"transform(array({arrays_sql}), {sum_sql})")
        )
        return replace(self, rows=df, names=tuple(names))

    def wide(self) -> DataFrame:
        """Convert to wide format, with one column per feature."""
        feature_exprs = (
            f"{FEATURES}[{i}] AS {quoted(name)}" for i, name in enumerate(self.names)
        )
        return self.rows.selectExpr(*self.keys, *feature_exprs)

    def long(self) -> DataFrame:
        """Unpivot to long format, with `feature` and `feature_value` columns."""
        keys = self.keys
        exploded_df = self.rows.select(
            *keys, F.posexplode(FEATURES).alias("position", "feature_value")
        )
        feature_name = F.get(literal_array(self.names), F.col("position"))
        return exploded_df.select(*keys, feature_name.alias("feature"), "feature_value")

    @classmethod
    def from_wide(
        cls, wide_df: DataFrame, keys: Sequence[str], levels: Levels | None = None
    ) -> FeatureTable:
        """Build a table from a wide DataFrame, treating every non-key column as a feature."""
        names = tuple(name for name in wide_df.columns if name not in keys)
        array_expr = f"CAST(array({', '.join(map(quoted, names))}) AS ARRAY<DOUBLE>) AS {FEATURES}"
        return cls(wide_df.selectExpr(*keys, array_expr), names, levels)
