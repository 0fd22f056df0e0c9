"""Field completeness profiling, to detect when a producer stops populating a field."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    to_date,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from chatmere.check_sql import EVENT_TIME
from chatmere.functions.text import non_empty
from chatmere.functions.times import event_time
from chatmere.records import (
    CHAT_FIELDS,
    DELIVERY_COLUMNS,
    NOTICE_FIELDS,
    STRING,
    UPDATE_FIELDS,
)
from chatmere.sources.datasets import Datasets

RECORD_FIELDS_BY_TABLE = {
    "chat_records": CHAT_FIELDS,
    "notice_records": NOTICE_FIELDS,
    "update_records": UPDATE_FIELDS,
}


def profile_fields(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null, empty and invalid values per table, arrival date and field, scanning each table once."""
    return reduce(
        DataFrame.union, [_profile_table(name, df) for name, df in tables.items()]
    )


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report field completeness per arrival date for the three record tables."""
    datasets = Datasets(spark, data_dir)
    return profile_fields(
        {name: datasets.read(name) for name in RECORD_FIELDS_BY_TABLE}
    )


def _profile_table(table_name: str, records_df: DataFrame) -> DataFrame:
    field_metrics = [
        struct(
            lit(field.name).alias("field_name"),
            count("*").alias("n_rows"),
            count_if(col(field.name).isNull()).alias("n_null"),
            count_if(_is_empty(field)).alias("n_empty"),
            count_if(_is_invalid(field)).alias("n_invalid"),
        )
        for field in records_df.schema
        if field.name not in DELIVERY_COLUMNS
    ]
    return (
        records_df.groupBy(to_date("arrival_ts").alias("arrival_date"))
        .agg(array(*field_metrics).alias("fields"))
        .select(lit(table_name).alias("table_name"), "arrival_date", inline("fields"))
    )


def _is_empty(field: StructField) -> Column:
    column = col(field.name)
    if isinstance(field.dataType, ArrayType):
        return array_size(column) == 0
    if isinstance(field.dataType, StructType):
        null_checks = [column[name].isNull() for name in field.dataType.names]
        return reduce(operator.and_, null_checks, column.isNotNull())
    return column.cast(STRING) == ""


def _is_invalid(field: StructField) -> Column:
    if field.name != "timestamp":
        return lit(False)
    return non_empty(field.name) & event_time(field.name).isNull()


FIELD_COMPLETENESS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, arrival_ts::DATE AS arrival_date, '{field}' AS field_name,
        count(*) AS n_rows, count(*) - count({field}) AS n_null,
        count(*) FILTER (
            regexp_full_match(to_json({field})::TEXT, '""|\\[\\]|\\{{("\\w+":null,?)+\\}}')
        ) AS n_empty,
        count(*) FILTER (
            '{field}' = 'timestamp' AND timestamp <> '' AND {EVENT_TIME} IS NULL
        ) AS n_invalid
    FROM {table} GROUP BY arrival_date
    """ for table, fields in RECORD_FIELDS_BY_TABLE.items() for field in fields)
