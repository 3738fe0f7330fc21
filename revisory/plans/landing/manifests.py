"""Build and validate the JSON manifests that record batch identity, source and file metadata."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revisory.functions import layout
from revisory.functions.rules import first_failed_rule
from revisory.functions.times import (
    format_iso_instant,
    parse_http_date,
    parse_iso_instant,
)
from revisory.plans.landing.downloads import (
    csv_error,
    get_earliest_downloads,
    with_batch_identity,
    with_subject,
)
from revisory.session import (
    built_once,
    materialize,
    scratch_path,
    repartition_for_parallelism,
)
from revisory.sources.archives import inspect_archive
from revisory.sources.data_folder import read_table
from revisory.sources.files import file_content, write_file
from revisory.sources.folder import Folder
from revisory.tables import DATASET_CATALOG, LANDING_OBJECTS, SOURCE_ARCHIVES

ARTIFACTS = ("source_archive", "data_csv")

_ARTIFACT_FIELDS = {
    "role": "STRING",
    "path": "STRING",
    "media_type": "STRING",
    "sha256": "STRING",
    "size_bytes": "BIGINT",
}
_REQUIRED_FIELDS = {
    "batch_id": "STRING",
    "table_id": "STRING",
    "product_id": "STRING",
    "subject": "STRING",
    "source_url": "STRING",
    "ingested_at_utc": "STRING",
    "source_record_count": "BIGINT",
}
_OPTIONAL_FIELDS = (
    "schema_version",
    "status",
    "source_last_modified",
    "source_last_modified_utc",
)


def _struct_type(fields: dict[str, str]) -> str:
    return f"STRUCT<{', '.join(f'{name}: {data_type}' for name, data_type in fields.items())}>"


_SCHEMA = _struct_type(
    {
        **_REQUIRED_FIELDS,
        **dict.fromkeys(_OPTIONAL_FIELDS, "STRING"),
        **dict.fromkeys(ARTIFACTS, _struct_type(_ARTIFACT_FIELDS)),
        "source_columns": "ARRAY<STRING>",
    }
)


def _sorted_object(**fields: Column) -> Column:
    return F.struct(*(fields[name].alias(name) for name in sorted(fields)))


@built_once
def manifest_json() -> Column:
    """Serialize a manifest from a download's batch identity and ``data`` inspection columns."""
    manifest = _sorted_object(
        **{
            name: F.col(name)
            for name in ("batch_id", "table_id", "product_id", "subject")
        },
        schema_version=F.lit("1.0"),
        status=F.lit("READY"),
        source_url=F.col("source_url"),
        source_last_modified=F.col("source_last_modified"),
        source_last_modified_utc=format_iso_instant(
            parse_http_date(F.col("source_last_modified"))
        ),
        ingested_at_utc=format_iso_instant(F.col("fetched_at")),
        source_record_count=F.col("data.record_count"),
        source_columns=F.col("data.header"),
        source_archive=_sorted_object(
            role=F.lit("source_archive"),
            media_type=F.lit("application/zip"),
            path=F.col("archive_path"),
            sha256=F.col("sha256"),
            size_bytes=F.col("size_bytes"),
        ),
        data_csv=_sorted_object(
            role=F.lit("data_csv"),
            media_type=F.lit("text/csv"),
            path=F.col("data_path"),
            sha256=F.col("data.sha256"),
            size_bytes=F.col("data.size_bytes"),
        ),
    )
    json_text = F.to_json(manifest, {"ignoreNullFields": "false", "pretty": "true"})
    return F.concat(json_text, F.lit("\n")).cast("binary")


def _field_validation_sql() -> str:
    """Build the SQL predicate that validates the manifest's field types and values.

    Types are checked on the variant, because a cast would accept ``"7"`` as a number.
    """
    field_types = dict(_REQUIRED_FIELDS)
    for artifact in ARTIFACTS:
        field_types |= {
            f"{artifact}.{name}": data_type
            for name, data_type in _ARTIFACT_FIELDS.items()
        }
    rules = [
        *(
            f"schema_of_variant(variant_get(_json, '$.{path}')) = '{data_type}'"
            for path, data_type in field_types.items()
        ),
        *(
            f"manifest.{artifact}.sha256 RLIKE r'{layout.SHA256_PATTERN}'"
            f" AND manifest.{artifact}.role IN {ARTIFACTS} AND manifest.{artifact}.size_bytes > 0"
            for artifact in ARTIFACTS
        ),
        "manifest.source_record_count > 0",
        "(variant_get(_json, '$.status') IS NULL OR manifest.status = 'READY')",
        "forall(try_variant_get(_json, '$.source_columns', 'array<variant>'),"
        " name -> schema_of_variant(name) = 'STRING')",
    ]
    return " AND ".join(rules)


@built_once
def _failure_reason() -> Column:
    short_hash = F.substring(
        "manifest.source_archive.sha256", 1, layout.BATCH_HASH_DIGITS
    )
    ingested_at = parse_iso_instant(F.col("manifest.ingested_at_utc"))
    return first_failed_rule(
        {
            "MISSING": F.col("manifest_file").isNotNull(),
            "MALFORMED": F.schema_of_variant("_json").startswith("OBJECT"),
            "INVALID_FIELD": F.expr(_field_validation_sql()) & ingested_at.isNotNull(),
            "MISMATCH": F.expr("manifest.batch_id = batch_id")
            & F.endswith("batch_id", short_hash),
        }
    )


def read_manifests(batches: DataFrame) -> DataFrame:
    """Parse the bytes in ``manifest_file`` and validate them against ``batch_id``.

    Adds the ``manifest`` struct and a failure ``reason``, which is null for a valid manifest.
    Duplicate JSON keys resolve to the last value, which Spark only allows via a session config.
    """
    batches.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores anything after the first value. To detect trailing content, append a
    # sentinel the text cannot contain (its own MD5) and check that it is the next element parsed.
    json_with_sentinel = F.expr(
        "try_parse_json(concat("
        "'[', try_validate_utf8(string(manifest_file)), ',\"', md5(manifest_file), '\"]'))"
    )
    verified_json = F.expr(
        "IF(try_variant_get(_json, '$[1]', 'string') = md5(manifest_file),"
        " variant_get(_json, '$[0]'), NULL)"
    )
    return (
        batches.withColumn("_json", json_with_sentinel)
        .withColumn("_json", verified_json)
        .withColumn("manifest", F.try_variant_get("_json", "$", _SCHEMA))
        .withColumn("reason", _failure_reason())
        .drop("_json")
    )


def batch_files(objects: DataFrame, prefix: str = layout.DEFAULT_PREFIX) -> DataFrame:
    """Return the files directly under a batch folder, with table_id, batch_id and file_name."""
    path_parts = layout.parse_batch_path(F.col("path"), prefix)
    return objects.withColumns(path_parts).filter("file_name <> ''")


def read_landed_manifests(
    objects: DataFrame, prefix: str = layout.DEFAULT_PREFIX
) -> DataFrame:
    """Parse and validate every manifest in the ``(path, content)`` rows, without a shuffle."""
    files = batch_files(
        objects.filter(F.col("path").endswith(f"/{layout.MANIFEST_FILE}")), prefix
    )
    return read_manifests(
        files.selectExpr("table_id", "batch_id", "content AS manifest_file")
    )


def validate_manifests(
    objects: DataFrame, prefix: str = layout.DEFAULT_PREFIX
) -> DataFrame:
    """Return one validation result per batch folder, including folders with no manifest."""
    folders = batch_files(objects, prefix).select("table_id", "batch_id").distinct()
    validation_results = read_landed_manifests(objects, prefix).selectExpr(
        "table_id", "batch_id", "reason IS NULL AS valid", "reason"
    )
    return folders.join(
        validation_results, ["table_id", "batch_id"], "left"
    ).selectExpr(
        "table_id",
        "batch_id",
        "valid IS TRUE AS valid",
        "IF(valid IS NULL, 'MISSING', reason) AS reason",
    )


def build_manifests(
    downloads: DataFrame, catalog: DataFrame, output: Folder
) -> DataFrame:
    """Write a manifest for every valid release to ``output`` and read each one back."""
    valid_df = (
        with_subject(with_batch_identity(downloads), catalog)
        .filter("subject IS NOT NULL")
        .withColumn("data", inspect_archive("content"))
        .drop("content")
        .filter(csv_error(F.col("data")).isNull())
    )
    written_df = materialize(
        repartition_for_parallelism(
            get_earliest_downloads(valid_df, "batch_id"), "manifest_path"
        ).select(
            "batch_id",
            "manifest_path",
            write_file(output, "manifest_path", manifest_json()).alias("written"),
        )
    )
    manifest_files = written_df.withColumn(
        "manifest_file", file_content(output, "manifest_path")
    )
    return read_manifests(manifest_files).select("manifest.*")


def manifest_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a manifest for each valid release and return the manifests as flattened rows."""
    manifests = build_manifests(
        read_table(spark, data_dir, SOURCE_ARCHIVES),
        read_table(spark, data_dir, DATASET_CATALOG),
        Folder(scratch_path(spark, "manifests")),
    )
    return manifests.select(
        "batch_id",
        "table_id",
        "product_id",
        "subject",
        "source_url",
        "source_last_modified",
        *(
            parse_iso_instant(F.col(name)).alias(name)
            for name in ("source_last_modified_utc", "ingested_at_utc")
        ),
        *(
            F.col(f"{artifact}.{field}").alias(f"{column_prefix}_{field}")
            for column_prefix, artifact in zip(("archive", "data"), ARTIFACTS)
            for field in ("path", "sha256", "size_bytes")
        ),
        "source_record_count",
        F.array_join("source_columns", "|").alias("source_columns"),
        "schema_version",
        "status",
    )


def manifest_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each batch folder has a well-formed manifest that matches its batch."""
    return validate_manifests(read_table(spark, data_dir, LANDING_OBJECTS))
