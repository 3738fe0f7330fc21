"""Build and read ready markers: single-record CSVs that signal a batch folder is complete."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisory.functions.rules import first_failed_rule
from revisory.functions.times import format_iso_instant, parse_iso_instant
from revisory.session import built_once, materialize, repartition_for_parallelism
from revisory.sources.compressed import DecompressingFolder, prepare_text
from revisory.sources.csv_files import scan_csv
from revisory.sources.folder import Folder
from revisory.tables import MARKER_COLUMNS

# In order of precedence: a marker with several errors is rejected with the first matching code.
MARKER_ERROR_CODES = (
    "BAD_COMPRESSION",
    "MALFORMED_CSV",
    "WRONG_FIELD_COUNT",
    "EMPTY_FIELD",
)

_OPTIONAL_COLUMN = "source_last_modified_utc"


@built_once
def marker_csv() -> Column:
    """Serialize a marker CSV from the parsed ``manifest`` and its ``manifest_path``."""
    overrides = {
        "source_archive_sha256": F.col("manifest.source_archive.sha256"),
        "data_csv_sha256": F.col("manifest.data_csv.sha256"),
        "data_path": F.col("manifest.data_csv.path"),
        "manifest_path": F.col("manifest_path"),
    }
    for name in ("source_last_modified_utc", "ingested_at_utc"):
        overrides[name] = format_iso_instant(
            parse_iso_instant(F.col(f"manifest.{name}"))
        )
    fields = (
        overrides.get(name, F.col(f"manifest.{name}")).alias(name)
        for name in MARKER_COLUMNS
    )
    record = F.to_csv(
        F.struct(*fields),
        {
            "escape": '"',
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        },
    )
    return F.concat(F.lit(",".join(MARKER_COLUMNS) + "\n"), record, F.lit("\n")).cast(
        "binary"
    )


def read_markers(files: DataFrame, landing: Folder) -> DataFrame:
    """Read marker records as strings, with an error code in ``fault`` (null if valid)."""
    required_not_null = " AND ".join(
        f"{name} IS NOT NULL" for name in MARKER_COLUMNS if name != _OPTIONAL_COLUMN
    )
    error_code = first_failed_rule(
        {
            "MALFORMED_CSV": F.col("number").isNotNull(),
            "WRONG_FIELD_COUNT": F.col("field_count") == len(MARKER_COLUMNS),
            "EMPTY_FIELD": F.expr(required_not_null),
        }
    )
    unreadable_df = None
    if isinstance(landing, DecompressingFolder):
        prepared_df = repartition_for_parallelism(files, "path").select(
            "path", prepare_text(landing, "path").alias("text")
        )
        files = materialize(prepared_df.select("path", "text.*"))
        unreadable_df = files.selectExpr(
            "path AS source_file", "error AS fault"
        ).dropna()
    records = scan_csv(files, landing, MARKER_COLUMNS).select(
        *MARKER_COLUMNS,
        F.col("path").alias("source_file"),
        F.col("number").alias("source_row_number"),
        error_code.alias("fault"),
    )
    return (
        records.unionByName(unreadable_df, allowMissingColumns=True)
        if unreadable_df
        else records
    )
