"""A document table with schema evolution: each new field adds a column."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, time, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from changefold.folders import materialize
from changefold.functions.documents import has_value, with_computed_column
from changefold.functions.times import utc_date
from changefold.operators.records import parse_record_documents
from changefold.session import empty_dataframe, session_setting
from changefold.sinks.tables import BatchTable

_PROFILE_SCHEMA = (
    "field_name string, first_date date, n_filled bigint, n_null bigint, n_older bigint"
)
_DAY_FOLDER = r"=(\d{4}-\d\d-\d\d)/[^/]*$"


def _DATE_PARTITION_PATTERN(
    documents: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Flatten ``document`` into one variant column per field. Missing and JSON null fields become SQL null.

    Variants store any type losslessly, so a field's type can change between records.
    """
    cleaned_df = with_computed_column(
        documents,
        "document",
        F.map_filter("document", lambda _, value: has_value(value)),
    )
    document = F.col("document")
    return cleaned_df.select(*keep, *(document[name] for name in columns)).toDF(
        *keep, *columns
    )


class EvolvingTable:
    """A document table partitioned by UTC date. Columns added later read as null in older partitions.

    Consecutive days with the same schema are written in one job, using the last day's ordinal as the batch ID.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.table = BatchTable(spark, path)

    def append_days(self, records: DataFrame) -> None:
        """Append complete days of topic records in date order, skipping days on or before the last one written."""
        if self.table.exists():
            records = records.filter(
                F.col("record_time")
                >= _start_of_day(date.fromordinal(self.table.next_batch_id()))
            )
        new_fields, columns = _new_fields_by_day(records), self.columns()
        days = sorted(new_fields)
        batch_starts = [
            day for day in days if day == days[0] or new_fields[day] - set(columns)
        ]
        for start, end in pairwise(
            [*batch_starts, *(last_day + timedelta(days=1) for last_day in days[-1:])]
        ):
            columns += sorted(new_fields[start] - set(columns))
            in_range = (F.col("record_time") >= _start_of_day(start)) & (
                F.col("record_time") < _start_of_day(end)
            )
            self._append_run(
                records.filter(in_range), columns, batch_id=end.toordinal() - 1
            )

    def read(self) -> DataFrame:
        """Read all documents, with one variant column per field."""
        with self.exact_names():
            return self.table.read().select(*map(_quote_identifier, self.columns()))

    def columns(self) -> list[str]:
        """Return the names of the document fields in the current schema."""
        with self.exact_names():
            return (
                _variant_column_names(self.table.read().schema)
                if self.table.exists()
                else []
            )

    def column_profile(self) -> DataFrame:
        """Return each column's first-seen date, non-null and null counts, and the number of rows that predate it."""
        if not self.columns():
            return empty_dataframe(self.spark, _PROFILE_SCHEMA)
        schemas, cutoff_dates = self.table.schemas(), {}
        for previous_id, schema in zip(
            [date.min.toordinal(), *schemas], schemas.values()
        ):
            cutoff_dates = (
                dict.fromkeys(
                    _variant_column_names(schema), date.fromordinal(previous_id)
                )
                | cutoff_dates
            )
        with self.exact_names():
            return materialize(_profile_fields(self.read(), cutoff_dates))

    @contextmanager
    def exact_names(self) -> Iterator[None]:
        """Enable case-sensitive column names. Required to query a table whose field names differ only in case."""
        with session_setting(self.spark, "spark.sql.caseSensitive", "true"):
            yield

    def _append_run(
        self, records: DataFrame, columns: Sequence[str], batch_id: int
    ) -> None:
        day_col = "day"
        while day_col in columns:
            day_col += "_"
        # A data file needs at least one column, even if its documents have no fields.
        placeholder_cols = [] if columns else [uuid.uuid4().hex]
        with self.exact_names():
            dated_df = records.select(
                utc_date(F.col("record_time")).alias(day_col), "record_value"
            ).hint("rebalance", day_col)
            documents = parse_record_documents(dated_df).withColumns(
                dict.fromkeys(placeholder_cols, F.lit(True))
            )
            daily_table = BatchTable(
                self.spark, self.table.folder.path, partition_by=[day_col]
            )
            daily_table.append(
                _DATE_PARTITION_PATTERN(
                    documents, columns, keep=[day_col, *placeholder_cols]
                ),
                batch_id,
            )


def _new_fields_by_day(records: DataFrame) -> dict[date, set[str]]:
    """Map each day that has documents to the field names first seen on that day."""
    day = utc_date(F.col("record_time")).alias("day")
    name = F.col("name")
    # Append a null sentinel and group it by day, so days with no new fields still appear in the result.
    names = F.explode(F.array_append(F.map_keys("document"), None)).alias("name")
    fields_df = parse_record_documents(records).select(day, names)
    first_seen_df = fields_df.groupBy(name, F.when(name.isNull(), F.col("day"))).agg(
        F.min("day").alias("day")
    )
    return {
        day: set(fields)
        for day, fields in first_seen_df.groupBy("day")
        .agg(F.collect_list(name))
        .collect()
    }


def _profile_fields(df: DataFrame, cutoff_dates: dict[str, date]) -> DataFrame:
    """Compute column statistics. ``cutoff_dates`` maps each column to the last day written before it was added."""
    day = F.col("day")
    predates_column = F.col("day") <= F.col("last_without")
    partition_date = (
        F.regexp_extract(F.input_file_name(), _DAY_FOLDER, 1).cast("date").alias("day")
    )
    non_null_flags = [
        F.col(_quote_identifier(name)).isNotNull().alias(f"filled_{i}")
        for i, name in enumerate(cutoff_dates)
    ]
    non_null_counts = F.array(
        *(F.count_if(f"filled_{i}") for i in range(len(non_null_flags)))
    ).alias("n_filled")
    daily_df = (
        df.select(partition_date, *non_null_flags)
        .groupBy("day")
        .agg(F.count("*").alias("n_rows"), non_null_counts)
    )
    cutoffs = F.lit([cutoff.isoformat() for cutoff in cutoff_dates.values()]).cast(
        "array<date>"
    )
    labeled_df = daily_df.withColumns(
        {"field_name": F.lit(list(cutoff_dates)), "last_without": cutoffs}
    )
    stats_df = labeled_df.select(
        "day",
        "n_rows",
        F.inline(F.arrays_zip("field_name", "last_without", "n_filled")),
    )
    return stats_df.groupBy("field_name").agg(
        F.min(F.when(~predates_column, day)).alias("first_date"),
        F.sum("n_filled").alias("n_filled"),
        F.sum(F.col("n_rows") - F.col("n_filled")).alias("n_null"),
        F.sum(F.when(predates_column, F.col("n_rows")).otherwise(0)).alias("n_older"),
    )


def _variant_column_names(schema: StructType) -> list[str]:
    return [
        column.name for column in schema if isinstance(column.dataType, VariantType)
    ]


def _start_of_day(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
