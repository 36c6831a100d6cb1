"""JSON directory scans and stored, additive schemas.

The schema of landing files is inferred once (a distributed pass of ``spark.read.json``) and
stored as JSON text; later runs merge the schema of new files into it. Merging only adds fields,
recursing through structs and arrays of structs, and never changes a type that is already
stored, so older rows read new fields as NULL and a mistyped value is rescued, not re-typed.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from touchline.session import path_exists


def json_scan(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None) -> DataFrame:
    """Read JSON-lines files (a folder or a list of files); with no schema the types are inferred
    in one distributed pass."""
    reader = spark.read.option("mode", "PERMISSIVE").option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def merge_schemas(old: T.DataType, new: T.DataType) -> T.DataType:
    """``old`` with every field of ``new`` it lacks added (recursively); existing types win."""
    if isinstance(old, T.StructType) and isinstance(new, T.StructType):
        fields = list(old.fields)
        index = {f.name: i for i, f in enumerate(fields)}
        for f in new.fields:
            if f.name in index:
                cur = fields[index[f.name]]
                fields[index[f.name]] = T.StructField(cur.name, merge_schemas(cur.dataType, f.dataType), True)
            else:
                fields.append(T.StructField(f.name, f.dataType, True))
        return T.StructType(fields)
    if isinstance(old, T.ArrayType) and isinstance(new, T.ArrayType):
        return T.ArrayType(merge_schemas(old.elementType, new.elementType), True)
    return old


def _read_text(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    return "\n".join(r.value for r in spark.read.text(path).collect())


def load_schema(spark: SparkSession, location: str) -> T.StructType | None:
    """The schema stored at ``location``, or None."""
    stored = _read_text(spark, f"{location}/current")
    return T.StructType.fromJson(json.loads(stored)) if stored else None


def infer_json_schema(lines: DataFrame, col: str = "value") -> T.StructType:
    """Schema of a column of JSON texts, inferred in one distributed pass over the rows already in
    hand (``DataFrameReader.json`` over a Dataset of strings), without listing or reading files."""
    spark = lines.sparkSession
    encoder = spark.sparkContext._jvm.org.apache.spark.sql.Encoders.STRING()
    texts = getattr(lines.select(col)._jdf, "as")(encoder)
    jschema = spark._jsparkSession.read().option("mode", "PERMISSIVE").json(texts).schema()
    return T.StructType.fromJson(json.loads(jschema.json()))


def widen_schema(
    spark: SparkSession, lines: DataFrame, location: str, seed: T.StructType | None = None, col: str = "value"
) -> T.StructType:
    """Merge the inferred schema of ``lines`` (the new lines of one batch) into the stored schema
    and store the result. Merging the same lines again gives the same schema."""
    base = load_schema(spark, location) or seed or T.StructType([])
    inferred = infer_json_schema(lines, col)
    inferred = T.StructType([f for f in inferred.fields if f.name != "_corrupt_record"])
    merged = merge_schemas(base, inferred)
    if merged != base or load_schema(spark, location) is None:
        spark.createDataFrame([(merged.json(),)], "value string").coalesce(1).write.mode("overwrite").text(
            f"{location}/current"
        )
    return merged


def stored_schema(
    spark: SparkSession, landing_dir: str, location: str, seed: T.StructType | None = None
) -> T.StructType:
    """The stored schema at ``location`` widened with the fields of the files in ``landing_dir``
    (inferred in one distributed pass), written back as a new version. ``seed`` gives the types
    to start from when nothing is stored yet (a field that is always NULL infers as text)."""
    stored = _read_text(spark, f"{location}/current")
    base = T.StructType.fromJson(json.loads(stored)) if stored else (seed or T.StructType([]))
    inferred = json_scan(spark, landing_dir).schema
    inferred = T.StructType([f for f in inferred.fields if f.name != "_corrupt_record"])
    merged = merge_schemas(base, inferred)
    if merged != base or not stored:
        spark.createDataFrame([(merged.json(),)], "value string").coalesce(1).write.mode("overwrite").text(
            f"{location}/current"
        )
    return merged
