"""Strict parsing, snapshots and exports of profiles as nested JSON documents."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NumericType,
    StructField,
    VariantType,
)

from ordertide.functions.literals import empty_table
from ordertide.functions.numbers import is_finite
from ordertide.functions.orders import first_violation
from ordertide.functions.text import parse_iso_time
from ordertide.operators.profiles import PRODUCT_PROFILE, RETAILER_PROFILE, ProfileSpec
from ordertide.schemas import BOOLEAN, DOUBLE, INT, LONG, STRING, TIMESTAMP_NTZ, struct
from ordertide.sources.files import ManifestLog, exists, overwrite_table

_COUNT_MAP_TYPE = MapType(STRING, LONG)
_VARIANT = VariantType()

DOCUMENT_SCHEMAS = {
    RETAILER_PROFILE.name: struct(
        order_count=LONG,
        avg_quantity=DOUBLE,
        avg_order_value=DOUBLE,
        favourite_products=_COUNT_MAP_TYPE,
        preferred_regions=_COUNT_MAP_TYPE,
        last_order_date=TIMESTAMP_NTZ,
        demand_history=ArrayType(DOUBLE),
        reorder_pattern=ArrayType(INT),
    ),
    PRODUCT_PROFILE.name: struct(
        total_orders=LONG,
        total_quantity_sold=DOUBLE,
        total_revenue=DOUBLE,
        unique_buyers=ArrayType(STRING),
        avg_order_quantity=DOUBLE,
        demand_history=ArrayType(DOUBLE),
        buyer_regions=_COUNT_MAP_TYPE,
        days_since_last_sale=INT,
        last_sale_date=TIMESTAMP_NTZ,
        is_slow_mover=BOOLEAN,
    ),
}

# Spark's JSON parser accepts many timestamp formats and coerces any value to a string,
# so these types are first read in a raw form that can be validated before casting.
_READ_TYPE_OVERRIDES = {TIMESTAMP_NTZ: STRING, ArrayType(STRING): ArrayType(_VARIANT)}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SNAPSHOT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}


def parse_profiles(kind: ProfileSpec, raw_df: DataFrame) -> DataFrame:
    """Parse ``profile_json`` into typed columns, setting ``reason`` on rows that fail validation.

    A valid profile is a JSON object with every field present, correctly typed and free of nulls.
    The raw JSON is retained only for invalid rows.
    """
    schema = DOCUMENT_SCHEMAS[kind.name]
    read_schema = struct(
        **{f.name: _READ_TYPE_OVERRIDES.get(f.dataType, f.dataType) for f in schema}
    )
    raw_json = F.col("profile_json")
    parsed_df = raw_df.select(
        kind.key,
        raw_json,
        F.from_json(raw_json, read_schema, _STRICT_JSON_OPTIONS).alias("parsed"),
    )
    typed_df = parsed_df.select(
        kind.key,
        raw_json,
        *(
            _cast_value(F.col("parsed")[f.name], f.dataType).alias(f.name)
            for f in schema
        ),
    )
    # The parser stops after the first JSON value, so wrap the input in an array to detect trailing content.
    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), raw_json, F.lit("]"))) == 1
    )
    rules = {
        "missing": raw_json.isNotNull(),
        "not_an_object": is_single_value & raw_json.rlike(r"(?s)^\s*\{.*\}\s*\z"),
        **{f"bad_{f.name}": _is_complete(F.col(f.name), f.dataType) for f in schema},
    }
    validated_df = typed_df.withColumn("reason", first_violation(rules))
    return validated_df.withColumn(
        "profile_json", F.when(F.isnotnull("reason"), raw_json)
    )


def get_valid_profiles(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.isnull("reason")).drop("profile_json", "reason")


def get_invalid_profiles(kind: ProfileSpec, parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.isnotnull("reason")).select(
        kind.key, "profile_json", "reason"
    )


def write_snapshot(documents_df: DataFrame, folder: str) -> None:
    overwrite_table(documents_df, folder, "json", **_SNAPSHOT_OPTIONS)


def read_snapshot(spark: SparkSession, kind: ProfileSpec, folder: str) -> DataFrame:
    """Read a snapshot's documents, or return an empty DataFrame if the snapshot does not exist."""
    schema = struct(struct(**{kind.key: STRING}), DOCUMENT_SCHEMAS[kind.name])
    if not exists(spark, folder):
        return empty_table(spark, schema)
    return (
        spark.read.schema(schema)
        .options(**_SNAPSHOT_OPTIONS, mode="FAILFAST")
        .json(folder)
    )


def write_export(
    spark: SparkSession, sections: Mapping[str, DataFrame], folder: str
) -> None:
    """Write each profile type's documents as JSON Lines, atomically replacing the previous export."""
    manifest_log = ManifestLog(spark, f"{folder}/commits")
    export_id = uuid.uuid4().hex
    for section, documents_df in sections.items():
        write_snapshot(documents_df, f"{folder}/{export_id}/{section}")
    version = (manifest_log.latest() or {"number": 0})["number"] + 1
    manifest_log.publish(version, {"number": version, "edition": export_id})


def read_export(spark: SparkSession, kind: ProfileSpec, folder: str) -> DataFrame:
    """Read the latest export as a saved-profiles table with the key and ``profile_json`` columns."""
    if not (manifest := ManifestLog(spark, f"{folder}/commits").latest()):
        raise FileNotFoundError(f"{folder} holds no finished export of profiles")
    raw_df = spark.read.text(f"{folder}/{manifest['edition']}/{kind.name}")
    key = F.from_json("value", struct(**{kind.key: STRING}))[kind.key]
    return raw_df.select(key.alias(kind.key), F.col("value").alias("profile_json"))


def flatten_documents(kind: ProfileSpec, documents_df: DataFrame) -> DataFrame:
    """Flatten documents into one row per scalar field, array element and map entry."""
    entries = [_build_field_entries(field) for field in DOCUMENT_SCHEMAS[kind.name]]
    return documents_df.select(
        F.lit(kind.name).alias("section"),
        F.col(kind.key).alias("profile_key"),
        F.inline(F.concat(*entries)),
    )


def _cast_value(value: Column, kind: DataType) -> Column:
    if kind == TIMESTAMP_NTZ:
        return parse_iso_time(value)
    if kind == ArrayType(STRING):
        return F.transform(
            value,
            lambda item: F.when(
                F.schema_of_variant(item) == "STRING", item.cast("string")
            ),
        )
    return value


def _is_complete(value: Column, kind: DataType) -> Column:
    if isinstance(kind, MapType):
        return _is_complete(F.map_values(value), ArrayType(kind.valueType))
    if isinstance(kind, ArrayType):
        return F.forall(value, lambda item: _is_complete(item, kind.elementType))
    return is_finite(value) if kind == DOUBLE else value.isNotNull()


def _build_field_entries(field: StructField) -> Column:
    def build_entry(name: Column, value: Column, kind: DataType) -> Column:
        number_value, text_value = (
            (value, None) if isinstance(kind, NumericType) else (None, value)
        )
        return F.struct(
            F.lit(field.name).alias("field_name"),
            name.cast("string").alias("entry"),
            F.lit(number_value).cast("double").alias("number_value"),
            F.lit(text_value).cast("string").alias("text_value"),
        )

    value, dtype = F.col(field.name), field.dataType
    if isinstance(dtype, MapType):
        entries = F.map_entries(value)
        return F.transform(
            entries,
            lambda pair: build_entry(pair["key"], pair["value"], dtype.valueType),
        )
    if isinstance(dtype, ArrayType):
        return F.transform(
            value, lambda item, index: build_entry(index, item, dtype.elementType)
        )
    return F.array(build_entry(F.lit(""), value, dtype))
