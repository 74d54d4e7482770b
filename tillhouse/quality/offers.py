"""Stage incoming batches for warehouse tables, filling omitted columns with their defaults."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import conform_to_schema, union_all
from tillhouse.schema import Table
from tillhouse.sources.store import Store


@dataclass(frozen=True)
class StagedBatch:
    """A batch of unvalidated rows for the `target` table."""

    name: str
    target: Table
    rows: DataFrame

    @property
    def staging_table(self) -> Table:
        """The target schema. Supplied columns keep their types, as values may not fit yet."""
        types = self.target.types | dict(self.rows.dtypes)
        fields = (
            replace(field, type=types[field.name]) for field in self.target.fields
        )
        return Table(self.name, tuple(fields))


def conform_batches(store: Store, batches: Sequence[StagedBatch]) -> DataFrame:
    """Publish each batch with all target columns; return value counts for columns with defaults.

    Row counts and nulls in supplied columns are preserved. If any batch omits a required
    column without a default, `MissingColumnsError` is raised before anything is written.
    """
    staged = {
        batch.staging_table: conform_to_schema(batch.rows, batch.staging_table)
        for batch in batches
    }
    release = store.publish(staged)
    values = union_all(
        release.read(table).select(
            F.lit(table.name).alias("offer"),
            F.lit(field.name).alias("column_name"),
            F.coalesce(F.col(field.name).cast("string"), F.lit("null")).alias(
                "column_value"
            ),
        )
        for table in staged
        for field in table.fields
        if field.default is not None
    )
    return values.groupBy(*values.columns).agg(F.count("*").alias("row_count"))
