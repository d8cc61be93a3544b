"""Column lists, schemas and length limits for every table the library reads or writes."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Decimal places for stored measurements. Coordinates are stored as fixed-point degrees.
DECIMALS = 7
COORDINATE_TYPE = DecimalType(11, DECIMALS)

# Source columns, in the order they appear in source files.
COORDINATES = ("ra", "dec", "glon", "glat")
PHOTOMETRY = (
    "w1mpro",
    "w1sigmpro",
    "w2mpro",
    "w2sigmpro",
    "w3mpro",
    "w3sigmpro",
    "w4mpro",
    "w4sigmpro",
    "j_m_2mass",
    "j_msig_2mass",
    "h_m_2mass",
    "h_msig_2mass",
    "k_m_2mass",
    "k_msig_2mass",
)
SOURCE_COLUMNS = ("designation", *COORDINATES, *PHOTOMETRY)

SUBJECT_COLUMNS = ("ddid", "wise_id", "state", "im_2massj", "im_2massk")

# External catalogues, mapped to the measurement columns copied into each match.
CATALOGS = {
    "hip": ("plx", "pmde", "pmra", "e_pmra", "e_pmde", "hpmag", "e_hpmag"),
    "urat": (
        "pmra",
        "pmde",
        "e_pm",
        "bmag",
        "vmag",
        "rmag",
        "imag",
        "gmag",
        "e_bmag",
        "e_vmag",
        "e_rmag",
        "e_imag",
        "e_gmag",
    ),
    "ais": ("fuv", "nuv", "e_fuv", "e_nuv"),
    "hip_main": ("btmag", "vtmag", "e_btmag", "e_vtmag"),
    "iphas": ("r", "rerr", "i", "ierr", "ha", "haerr"),
}

# Maximum length of each stored string column, in characters.
MAX_LENGTHS = {
    "designation": 20,
    "ddid": 24,
    "wise_id": 20,
    "state": 20,
    "im_2massj": 100,
    "im_2massk": 100,
    "classified_as": 20,
}

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()


def get_measurement_columns(*catalogs: str) -> tuple[str, ...]:
    """Return the distinct measurement columns of the given catalogues."""
    return tuple(
        dict.fromkeys(column for name in catalogs for column in CATALOGS[name])
    )


def _build_schema(*field_groups: tuple[DataType, *tuple[str, ...]]) -> StructType:
    return StructType(
        [
            StructField(name, data_type)
            for data_type, *names in field_groups
            for name in names
        ]
    )


_SOURCE_FIELDS = (
    (_TEXT, "designation"),
    (COORDINATE_TYPE, *COORDINATES),
    (_DOUBLE, *PHOTOMETRY),
)
FILE_LINES_SCHEMA = _build_schema(
    (_TEXT, "file_name"), (_LONG, "line_no"), (_TEXT, "line")
)
EXPORT_LINES_SCHEMA = _build_schema((_LONG, "line_no"), (_TEXT, "line"))
REJECTED_LINES_SCHEMA = _build_schema(
    (_TEXT, "file_name"), (_LONG, "line_no"), (_TEXT, "line", "reason", "field")
)

# Database table schemas. In a match table, file_id references sed.id and cat_id references the matched entry.
STORED_TABLES = {
    "sed": _build_schema((_LONG, "id"), *_SOURCE_FIELDS),
    "subjects": _build_schema((_LONG, "id"), (_TEXT, *SUBJECT_COLUMNS)),
    "classifications": _build_schema((_LONG, "id"), (_TEXT, "ddid", "classified_as")),
    **{
        name: _build_schema((_LONG, "id", "file_id", "cat_id"), (_DOUBLE, *columns))
        for name, columns in CATALOGS.items()
    },
}

# External input schemas. Only catalog_entries is ever stored, when it is loaded from extracts.
INPUT_TABLES = {
    "source_lines": FILE_LINES_SCHEMA,
    "list_lines": FILE_LINES_SCHEMA,
    "subject_lines": EXPORT_LINES_SCHEMA,
    "classification_lines": EXPORT_LINES_SCHEMA,
    "survey": _build_schema(
        *_SOURCE_FIELDS,
        (_DOUBLE, "w1snr", "w4snr", "w4rchi2"),
        (_INT, "w4nm", "na", "nb", "n_2mass"),
        (_TEXT, "cc_flags"),
        (_DOUBLE, "xscprox"),
        (_INT, "ext_flg"),
    ),
    "catalog_entries": _build_schema(
        (_LONG, "cat_id"),
        (_TEXT, "cat_name"),
        (_DOUBLE, "raj2000", "dej2000", *get_measurement_columns(*CATALOGS)),
    ),
    "cone_requests": _build_schema(
        (_LONG, "request_id"),
        (_TEXT, "cat_name"),
        (_DOUBLE, "ra", "dec", "radius_arcsec"),
    ),
}

TABLES = STORED_TABLES | INPUT_TABLES
