"""Jobs that each ingest one type of source into a typed table and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ginigrid.jobs import landing
from ginigrid.operators.dedupe import with_first_row_flag
from ginigrid.sources import gdp, rents, stata, survey
from ginigrid.sources.csv_tables import read_csv, write_csv
from ginigrid.sources.delivered_files import (
    FILE_METADATA_COLUMNS,
    SourceFiles,
    with_record_numbers,
)
from ginigrid.sources.layouts import DEFAULT_TEXT_FORMAT, TextFormat
from ginigrid.sources.stored_tables import replace_table
from ginigrid.sources.tables import (
    SCHEMAS,
    read_table,
    get_table_path,
    compute_tables_fingerprint,
)
from ginigrid.sources.yearly_files import Manifest
from ginigrid.workspace import materialize, run_concurrently, new_scratch_path, store

PERSON_COLUMNS = (
    "source",
    *survey.PERSON_KEY,
    "year",
    "statefip",
    "countyfip",
    "hhwt",
    "perwt",
    "hhincome",
    "ownershp",
    "rooms",
    "housing_cost",
    "age",
    "educ",
    "empstat",
    "gq",
    "respmode",
)


def ingest_rent_folder(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    years: Manifest | None = None,
    text_format: TextFormat = DEFAULT_TEXT_FORMAT,
) -> DataFrame:
    """Load a folder of yearly rent files into one rent area table, using each file's own header.

    ``years`` maps file names to years; without it, years are assigned in file name order. Lines
    without an area code, such as blanks and footers, are quarantined with their file name.
    """
    output_dir = output_dir or new_scratch_path(spark, "rent-areas")
    files = SourceFiles(
        spark, folder, f"*{rents.RENT_FILES.suffix}", years, text_format
    )
    landing.require_fixed_years(files)
    parsed_df = rents.parse_lines(
        files.lines(), rents.parse_file_layouts(files.headers(), years)
    )
    raw_record = F.when(
        F.isnull("area_code"), F.struct(*FILE_METADATA_COLUMNS, "line_text")
    )
    staged_df = materialize(
        parsed_df.select(*rents.AREA_COLUMNS, raw_record.alias("unkeyed"))
    )
    missing_key_df = staged_df.filter("area_code IS NULL").select("unkeyed.*")
    headers_df = missing_key_df.groupBy("file_id").agg(F.min("row_no").alias("row_no"))
    rejected_df = missing_key_df.join(headers_df, "row_no", "left_anti").select(
        "file_name", "line_text"
    )
    return _write_with_quarantine(
        rents.rent_areas(staged_df), rejected_df, f"{output_dir}/rent_areas", "year"
    )


def ingest_survey_files(files: SourceFiles, output_dir: str | None = None) -> DataFrame:
    """Load survey extracts into one typed table, using each file's own header.

    ``record_no`` is a 1-based sequence across all files in name order, and ``first_of_household``
    flags the record that represents its household. Duplicates are kept, and columns missing from a
    file are null. A file that lacks a required variable or household key raises an error naming the
    file and leaves the table unchanged.
    """
    output_dir = output_dir or new_scratch_path(files.spark, "survey-records")
    required_columns = landing.REQUIRED_VARIABLES
    typed_df = landing.records_by_name(
        required_columns, files, "survey_persons", own_numbers=False
    )
    persons_df = store(typed_df, "records")
    landing.require_household_keys(persons_df)
    flagged_df = with_first_row_flag(
        persons_df, survey.HOUSEHOLD_KEY, "row_no", "first_of_household"
    )
    data_columns = persons_df.drop("row_no", *landing.PROVENANCE_COLUMNS).columns
    numbered_df = with_record_numbers(flagged_df, persons_df)
    records_df = numbered_df.select("record_no", "first_of_household", *data_columns)
    return replace_table(records_df, f"{output_dir}/survey_records")


def gdp_industry_long(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write real GDP by area, industry and year, with the reason for each missing value.

    Header and footer lines are quarantined.
    """
    output_dir = output_dir or new_scratch_path(spark, "gdp")
    parsed_df = gdp.parse_lines(read_table(spark, data_dir, "gdp_lines"))
    return _write_with_quarantine(
        gdp.extract_industry_output(parsed_df),
        parsed_df.filter("fips IS NULL").select("row_no", "line_text"),
        f"{output_dir}/gdp_by_industry",
    )


def stata_extract_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode all Stata extracts into one person table, quarantining corrupt files with a reason."""
    output_dir = output_dir or new_scratch_path(spark, "extracts")
    files_df = read_table(spark, data_dir, "stata_extracts")
    decoded_df = store(stata.decode_extracts(files_df), "decoded")
    errors_df = decoded_df.filter("problem IS NOT NULL").select("file_id", "problem")
    return _write_with_quarantine(
        stata.readable_records(decoded_df),
        files_df.select("file_id", "file_name").join(errors_df, "file_id"),
        f"{output_dir}/extract_persons",
    )


def survey_vintage_union(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both survey vintages as one deduplicated person table, partitioned by year."""
    output_dir = output_dir or new_scratch_path(spark, "persons")
    persons_df = survey.map_and_union_vintages(
        survey.read_vintages(spark, data_dir),
        lambda df: survey.distinct_persons(df.drop("issued_at"), packed=True),
    )
    cleaned_df = persons_df.withColumn("hhincome", survey.reported_income()).selectExpr(
        *PERSON_COLUMNS
    )
    return replace_table(cleaned_df, f"{output_dir}/persons", ["year"])


def store_households(spark: SparkSession, data_dir: str) -> None:
    """Write the cleaned households alongside the raw tables, partitioned by year.

    Reducing persons to households is the only shuffle as large as the survey itself. Storing the
    result lets later queries skip that shuffle until the survey tables change.
    """
    path = get_table_path(data_dir, survey.HOUSEHOLDS_TABLE)
    fingerprint = compute_tables_fingerprint(spark, data_dir, survey.VINTAGES)
    households_df = survey.households(survey.read_vintages(spark, data_dir))
    replace_table(households_df, path, ["year"], fingerprint)


def survey_csv_export_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the survey rows as CSV for statistics packages, and read the export back.

    Headers are uppercase to match the extracts that those packages' scripts expect.
    """
    path = f"{output_dir or new_scratch_path(spark, 'export')}/survey_persons_csv"
    persons_df = read_table(spark, data_dir, "survey_persons")
    write_csv(persons_df.toDF(*[name.upper() for name in persons_df.columns]), path)
    return read_csv(spark, path, SCHEMAS["survey_persons"])


def household_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cleaned households as CSV, and read the export back."""
    path = f"{output_dir or new_scratch_path(spark, 'export')}/households_csv"
    households_df = survey.read_households(spark, data_dir)
    write_csv(households_df, path)
    return read_csv(spark, path, households_df.schema)


def _write_with_quarantine(
    valid_df: DataFrame, rejected_df: DataFrame, path: str, *partition_by: str
) -> DataFrame:
    """Write a table and its quarantine table, and return the main table as stored."""
    stored_df, _ = run_concurrently(
        valid_df.sparkSession,
        lambda: replace_table(valid_df, path, partition_by),
        lambda: replace_table(rejected_df, f"{path}_quarantine"),
    )
    return stored_df
