"""Schema evolution and strict validation jobs for raw JSON files of KPI readings."""

from pyspark.sql import DataFrame

from cellwatch.jobs.maintenance import append_unseen
from cellwatch.operators.json_records import merge_profiles
from cellwatch.plans import reading_files
from cellwatch.runtime.scratch import materialize
from cellwatch.sources.lake import Lake
from cellwatch.sources.table import BY_BATCH


def evolve_schema(lake: Lake, new_files_df: DataFrame, load_number: int) -> DataFrame:
    """Store the schema inferred from one load and return the merged schema of all loads.

    Earlier files are not reread, and rerunning a ``load_number`` does not double-count.
    """
    profiles_table = lake.table("bronze.kpi_schema", BY_BATCH)
    profiles_table.write_batch(reading_files.infer_columns(new_files_df), load_number)
    return merge_profiles(profiles_table.read()).drop("kinds")


def validate_and_quarantine(lake: Lake, files_df: DataFrame) -> DataFrame:
    """Write invalid readings and files to ``quarantine.kpi_files`` and return per-file counts."""
    validated_df = materialize(reading_files.validate_files(files_df))
    append_unseen(
        lake.table("quarantine.kpi_files"), reading_files.rejects(validated_df)
    )
    return validated_df.drop("rejects")
