"""Domain model and constants shared by all jobs.

A *site* uploads files for a *study*. A *package* is one table of one study version. It is either
a *cube* (a count column and dimensions, where a null dimension means "all values") or a *flat*
table. Cubes from all sites are merged into the package's *aggregate*; flat tables stay per site.
"""

STUDY_VERSION_KEYS = ["study", "study_version"]
PACKAGE_KEYS = ["study", "data_package", "study_version"]
SITE_PACKAGE_KEYS = [*PACKAGE_KEYS, "site"]
SITE_FILE_KEYS = ["file_id", *SITE_PACKAGE_KEYS]
SITE_STUDY_KEYS = ["site", "study"]
SITE_STUDY_VERSION_KEYS = ["site", *STUDY_VERSION_KEYS]

# Sentinel that sites use for values missing in the source data, since null is reserved for subtotals.
NONE_LABEL = "source__none"

# Rejection reason for a valid chart request whose regular expression fails to evaluate on some value.
PATTERN_FAILED = "pattern_failed"

# Dimension columns of the cube_rows table, in schema order.
DIMENSION_TYPES = {
    "gender": "string",
    "age": "bigint",
    "visit_class": "string",
    "visit_month": "string",
    "visit_week": "string",
    "onset_day": "string",
    "dx_code": "string",
    "dx_display": "string",
    "dose_mg": "string",
    "deceased": "boolean",
}
DIMENSIONS = list(DIMENSION_TYPES)

# Value columns of the flat_rows table, in schema order.
FLAT_VALUE_TYPES = {
    "resource_type": "string",
    "subgroup": "string",
    "numerator": "bigint",
    "denominator": "bigint",
    "percentage": "double",
    "report_year": "int",
    "remark": "string",
}
FLAT_VALUE_COLUMNS = list(FLAT_VALUE_TYPES)

# Data file stages, in order: new uploads, then accepted files.
CUBE_STAGES = ["latest", "last_valid"]
FLAT_STAGES = ["latest_flat", "flat"]


class NotFoundError(KeyError):
    """Raised when a requested package, study, file or metadata key does not exist."""
