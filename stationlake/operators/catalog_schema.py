"""Infer the schema of the catalogue JSON and widen the declared schema to resolve type mismatches."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    create_map,
    every,
    explode,
    forall,
    lit,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    size,
    sort_array,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from stationlake.functions.text import is_json
from stationlake.schemas import FULL_CATALOG_SCHEMA
from stationlake.workspace import checkpoint

WILDCARD_KEY = "*"
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "BIGINT": "bigint",
}


def with_records(documents: DataFrame) -> DataFrame:
    """Parse ``body`` into a ``records`` array, or null if it is not a valid JSON object or array of objects."""
    value = when(is_json(col("body")), try_parse_json("body"))
    records = when(_json_type(value) == "object", array(value)).otherwise(
        value.try_cast("array<variant>")
    )
    only_objects = forall(
        "records", lambda record: _json_type(record).eqNullSafe("object")
    )
    return documents.withColumn("records", records).withColumn(
        "records", when(only_objects, col("records"))
    )


def schema_report(
    documents: DataFrame, declared_ddl: str = FULL_CATALOG_SCHEMA
) -> DataFrame:
    """Report the inferred type, declared type, value count and mismatch count for each ``path`` in ``records``.

    Nested objects are traversed breadth-first to any depth; arrays are not traversed. Integers are compatible
    with fields declared as double.
    """
    objects = documents.select(
        lit(None).cast("string").alias("path"), explode("records").alias("value")
    )
    levels = []
    while not levels or not objects.isEmpty():
        entries = objects.select(
            "path", explode(col("value").cast("map<string, variant>"))
        )
        value_type = _json_type(col("value"))
        nested = when(value_type == "object", col("value"))
        level = checkpoint(
            entries.select(concat_ws(".", "path", "key"), value_type, nested).toDF(
                "path", "kind", "value"
            )
        )
        levels.append(level.drop("value"))
        objects = level.filter("kind = 'object'")

    declared_types = dict(_declared_paths(StructType.fromDDL(declared_ddl)))
    type_by_path = create_map(
        *(lit(part) for item in declared_types.items() for part in item)
    )
    declared_type = coalesce(
        type_by_path[col("path")], type_by_path[_to_wildcard_path(col("path"))]
    ).alias("declared_type")
    value_type = col("kind")
    observed_types = sort_array(collect_set("kind"))
    common_type = when(observed_types == lit(["bigint", "double"]), "double").otherwise(
        "string"
    )
    inferred_type = when(size(observed_types) == 1, observed_types[0]).otherwise(
        common_type
    )
    is_compatible = (value_type == col("declared_type")) | (
        (value_type == "bigint") & (col("declared_type") == "double")
    )
    return (
        reduce(DataFrame.union, levels)
        .groupBy("path", "kind")
        .agg(count("kind").alias("n"))
        .select("*", declared_type)
        .groupBy("path", "declared_type")
        .agg(
            inferred_type.alias("found_type"),
            F.sum("n").alias("n_values"),
            F.sum(when(~is_compatible, col("n")).otherwise(0)).alias("n_misfits"),
        )
        .select("path", "found_type", "declared_type", "n_values", "n_misfits")
    )


def widen_schema(report: DataFrame, declared_ddl: str = FULL_CATALOG_SCHEMA) -> str:
    """Widen ``declared_ddl`` to resolve every type mismatch found by :func:`schema_report`.

    Mismatched integer fields become doubles if all their values are numeric. Mismatched structs and maps become
    variants, and all other mismatched fields become strings.
    """
    schema = StructType.fromDDL(declared_ddl)
    path = col("path")
    declared_path = when(path.isin(*dict(_declared_paths(schema))), path).otherwise(
        _to_wildcard_path(path)
    )
    mismatches = (
        report.filter("n_misfits > 0")
        .groupBy(declared_path)
        .agg(every(col("found_type") == "double"))
    )
    is_numeric_by_path = dict(mismatches.collect())

    def widen_type(dtype: DataType, path: tuple[str, ...]) -> DataType:
        if ".".join(path) in is_numeric_by_path:
            if isinstance(dtype, StructType | MapType):
                return VariantType()
            return (
                DoubleType()
                if is_numeric_by_path[".".join(path)] and dtype != StringType()
                else StringType()
            )
        if isinstance(dtype, StructType):
            return StructType(
                [
                    StructField(
                        field.name, widen_type(field.dataType, (*path, field.name))
                    )
                    for field in dtype
                ]
            )
        return (
            MapType(dtype.keyType, widen_type(dtype.valueType, (*path, WILDCARD_KEY)))
            if isinstance(dtype, MapType)
            else dtype
        )

    return widen_type(schema, ()).toDDL()


def _json_type(value: Column) -> Column:
    """Return the type name of a JSON value, or null if the value is null."""
    variant_type = regexp_extract(schema_of_variant(value), r"\w+", 0)
    json_type = create_map(
        *(lit(part) for item in _JSON_TYPES.items() for part in item)
    )[variant_type]
    return when(variant_type != "VOID", coalesce(json_type, lit("double")))


def _to_wildcard_path(path: Column) -> Column:
    return regexp_replace(path, r"\.[^.]*\z", f".{WILDCARD_KEY}")


def _declared_paths(
    dtype: StructType | MapType, prefix: str = ""
) -> Iterator[tuple[str, str]]:
    children = (
        {WILDCARD_KEY: dtype.valueType}
        if isinstance(dtype, MapType)
        else {field.name: field.dataType for field in dtype}
    )
    for name, child in children.items():
        if isinstance(child, StructType | MapType):
            yield prefix + name, "object"
            yield from _declared_paths(child, f"{prefix}{name}.")
        else:
            yield prefix + name, child.simpleString()
