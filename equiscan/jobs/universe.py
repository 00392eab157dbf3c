"""Jobs of the security dimension: universe build, quarantine, changes, validation, enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equiscan.operators import enrich, quality
from equiscan.operators import universe as ops
from equiscan.sources import load_securities, read_table
from equiscan.sources.listings import NASDAQ_FIELDS, OTHER_FIELDS, read_directory_file
from equiscan.sources.profiles import parse_profiles as _parse


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.listing_lines(read_table(spark, tables_dir, "nasdaq_directory"),
                             read_table(spark, tables_dir, "other_directory"))


def listing_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both directories as (source, line_no, ticker, exchange, asset_class) per kept line."""
    return ops.listing_candidates(_lines(spark, tables_dir))


def build_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The security dimension built from the two directories."""
    return ops.build_universe(ops.listing_candidates(_lines(spark, tables_dir)))


def rejected_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory lines that do not become securities, with the reason."""
    return ops.rejected_listings(_lines(spark, tables_dir))


def file_lines(spark: SparkSession, nasdaq_file: str, other_file: str) -> DataFrame:
    """The lines of the two downloaded directory files, numbered in file order."""
    return ops.listing_lines(read_directory_file(spark, nasdaq_file, NASDAQ_FIELDS),
                             read_directory_file(spark, other_file, OTHER_FIELDS))


def universe_from_files(spark: SparkSession, nasdaq_file: str, other_file: str, landed_dir: str) -> DataFrame:
    """The security dimension built from the directory files, with the profiles looked up so far."""
    built = ops.build_universe(ops.listing_candidates(file_lines(spark, nasdaq_file, other_file)))
    return enrich.apply_profiles(built, parse_profiles(spark, landed_dir))


def universe_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fresh build compared with the stored dimension."""
    return ops.universe_changes(build_universe(spark, tables_dir), load_securities(spark, tables_dir))


def validate_securities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule violations of the stored dimension."""
    return quality.validate_securities(read_table(spark, tables_dir, "securities"))


def parse_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed profile lookup as sector and industry."""
    return _parse(read_table(spark, tables_dir, "profile_payloads"))


def missing_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Securities whose sector has not been looked up yet."""
    return enrich.missing_profiles(load_securities(spark, tables_dir))


def enrich_securities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension with missing sectors and industries filled from the lookups."""
    return enrich.apply_profiles(load_securities(spark, tables_dir), parse_profiles(spark, tables_dir))


def enrichment_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Securities per profile state."""
    return enrich.enrichment_progress(load_securities(spark, tables_dir))
