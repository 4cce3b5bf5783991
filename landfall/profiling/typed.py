"""Column profiling for typed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from landfall.functions.logic import any_of, total
from landfall.functions.text import cleaned, column
from landfall.operators.frames import repartition_if_small
from landfall.sources.tables import local_table


def profile_table(df: DataFrame) -> DataFrame:
    """Compute completeness and exact distinct count for every column, plus the length range for string columns.

    Values are counted in their native type, using one slot column per data type, because casting to string
    is slow and can collapse distinct values.
    """
    fields = df.schema.fields
    data_types = dict.fromkeys([StringType(), *(field.dataType for field in fields)])
    slot_by_type = {
        data_type: f"slot_{index}" for index, data_type in enumerate(data_types)
    }
    string_value = F.col(slot_by_type[StringType()])

    def build_value_struct(column_no: int, name: str, column_type: DataType) -> Column:
        value = cleaned(name) if column_type == StringType() else column(name)
        slot_cols = (
            (value if data_type == column_type else F.lit(None).cast(data_type)).alias(
                slot
            )
            for data_type, slot in slot_by_type.items()
        )
        return F.struct(F.lit(column_no).alias("column_no"), *slot_cols)

    value_structs = F.array(
        *(
            build_value_struct(column_no, field.name, field.dataType)
            for column_no, field in enumerate(fields)
        )
    )
    is_populated = any_of(F.col(slot).isNotNull() for slot in slot_by_type.values())
    metrics = (
        repartition_if_small(df)
        .select(F.inline(value_structs))
        .groupBy("column_no", *slot_by_type.values())
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("total_rows"),
            total("count", where=is_populated).alias("populated"),
            total("count", where=~is_populated).alias("null_blank"),
            F.count_if(is_populated).alias("distinct_values"),
            F.min(F.length(string_value)).alias("min_len"),
            F.max(F.length(string_value)).alias("max_len"),
        )
    )
    column_metadata = local_table(
        df.sparkSession,
        [
            (column_no, field.name, field.dataType == StringType())
            for column_no, field in enumerate(fields)
        ],
        "column_no int, column_name string, is_text boolean",
    )
    lengths = {
        name: F.when(F.col("is_text"), F.col(name)) for name in ("min_len", "max_len")
    }
    return (
        column_metadata.join(metrics, "column_no", "left")
        .fillna(0)
        .withColumns(lengths)
        .drop("column_no", "is_text")
    )
