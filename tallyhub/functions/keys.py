"""Build and parse object keys and table names.

Keys are split on ``/`` into *segments*, the first of which is the stage. Names are split on ``__``,
left to right, into *pieces*. Builders read the columns ``study``, ``data_package``, ``site``,
``study_version`` and ``filename`` unless a keyword argument overrides them with another expression.
"""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

PACKAGE_ID = "{study}__{data_package}__{study_version}"
FLAT_TABLE_ID = "{study}__{data_package}__{site}__{study_version}"
PACKAGE_FOLDER = "{study}/{study}__{data_package}/{site}/{study_version}"
FLAT_FOLDER = "{study}/{site}/" + FLAT_TABLE_ID

# Folder template for each stage, relative to the stage prefix.
STAGE_FOLDERS = {
    "upload_staging": "{study}/{site}/{study_version}",
    "site_upload": "{study}/{data_package}/{site}/{study_version}",
    "latest": PACKAGE_FOLDER,
    "last_valid": PACKAGE_FOLDER,
    "study_metadata": PACKAGE_FOLDER,
    "error": PACKAGE_FOLDER,
    "archive": PACKAGE_FOLDER,
    "latest_flat": FLAT_FOLDER,
    "flat": FLAT_FOLDER,
    "aggregates": "{study}/{study}__{data_package}/" + PACKAGE_ID,
    "manifest": "{study}/{site}/{study}__{site}__{study_version}",
}

# Key templates for published tables.
AGGREGATE_KEY = (
    f"aggregates/{STAGE_FOLDERS['aggregates']}/"
    + "{study}__{data_package}__aggregate.parquet"
)
FLAT_KEY = f"flat/{FLAT_FOLDER}/" + "{study}__{data_package}__{site}__flat.parquet"
ACCEPTED_MANIFEST_KEY = "manifest/{study}/{study_version}/manifest.json"


def format_template(template: str, **fields: Column) -> Column:
    """Replace each ``{name}`` in a template with that column. Return null if any value is null."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name:
            parts.append(fields.get(name, name))
    return F.concat(*parts)


def segments(key: Column | str) -> Column:
    return F.split(key, "/")


def get_segment(key: Column | str, index: int) -> Column:
    """Return a key segment by 1-based index (negative from the end), or null if out of range."""
    return F.try_element_at(segments(key), F.lit(index))


def split_name(name: Column | str) -> Column:
    return F.split(name, "__")


def piece(name: Column | str, index: int) -> Column:
    """Return a name piece by 1-based index (negative from the end), or null if out of range."""
    return F.try_element_at(split_name(name), F.lit(index))


def is_in_stages(*stages: str) -> Column:
    """Return whether ``object_key`` is in any of the stages. Supports Parquet predicate pushdown."""
    predicate = F.lit(False)
    for stage in stages:
        predicate |= F.col("object_key").startswith(f"{stage}/")
    return predicate


def key_folder(key: Column | str) -> Column:
    return F.regexp_replace(key, r"/?[^/]*\z", "")


def key_filename(key: Column | str) -> Column:
    return F.substring_index(key, "/", -1)


def uri_to_key(uri: Column | str) -> Column:
    """Strip the scheme and bucket from an ``s3://`` URI. Plain keys are returned unchanged."""
    return F.regexp_replace(uri, r"\As3://[^/]*/?", "")


def package_id(**fields: Column) -> Column:
    return format_template(PACKAGE_ID, **fields)


def flat_table_id(**fields: Column) -> Column:
    return format_template(FLAT_TABLE_ID, **fields)


def table_id(is_flat: Column) -> Column:
    return F.when(is_flat, flat_table_id()).otherwise(package_id())


def package_name(is_flat: Column) -> Column:
    """Return the name used for a table in listings. Flat table names include the site."""
    return F.when(is_flat, format_template("{data_package}__{site}")).otherwise(
        F.col("data_package")
    )


def object_key(stage: str, **fields: Column) -> Column:
    """Build the object key for a file in the given stage."""
    if stage not in STAGE_FOLDERS:
        raise ValueError(f"stage {stage!r} has no key layout")
    return format_template(f"{stage}/{STAGE_FOLDERS[stage]}/{{filename}}", **fields)


def published_aggregate_key() -> Column:
    return format_template(AGGREGATE_KEY)


def published_flat_key() -> Column:
    return format_template(FLAT_KEY)


def published_key(is_flat: Column) -> Column:
    return F.when(is_flat, published_flat_key()).otherwise(published_aggregate_key())


def archived_zip_key(timestamp: Column) -> Column:
    return format_template(
        "archive/{study}/{site}/{study_version}/{time}/{filename}", time=timestamp
    )


def parse_member_package(member_name: Column | str) -> Column:
    """The package of an archive member: ``study__package.cube.parquet`` gives ``package``."""
    stem = F.substring_index(member_name, ".", 1)
    return F.coalesce(piece(stem, 2), stem)


def is_version_number(version: Column) -> Column:
    return version.rlike(r"\A[0-9]{1,9}\z")


def pad_version(version: Column) -> Column:
    """Zero-pad a version number to at least three digits. A null version defaults to 0."""
    return F.format_string("%03d", F.coalesce(version, F.lit("0")).try_cast("bigint"))


def version_sort_key(version: Column) -> Column:
    """Build a sort key for all-digit versions of any length, where the latest version is greatest.

    Versions compare numerically. Ties go to the lexicographically smallest string, which is the one
    with the most padding (``001`` over ``1``), except for zero (``0`` over ``000``).
    """
    digits = F.regexp_replace(version, r"\A0+", "")
    tiebreaker = F.when(digits == "", -F.length(version)).otherwise(F.length(version))
    return F.struct(
        F.length(digits).alias("magnitude"),
        digits.alias("digits"),
        tiebreaker.alias("spelling"),
    )
