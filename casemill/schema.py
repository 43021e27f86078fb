"""The case report schema and column names shared across jobs."""

from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

CASE_ID = "safetyreportid"
SUBSTANCE = "activesubstancename"

# Report date columns, stored as DateType in the patient table.
REPORT_DATES = ("receivedate", "receiptdate", "transmissiondate")

# Drug date columns, kept as strings.
DRUG_DATES = ("drugstartdate", "drugenddate")

# Array columns added to each drug entry from the product catalogue.
PRODUCT_LISTS = (
    "application_number",
    "brand_name",
    "generic_name",
    "manufacturer_name",
    "nui",
    "package_ndc",
    "pharm_class_cs",
    "pharm_class_epc",
    "pharm_class_moa",
    "product_ndc",
    "product_type",
    "route",
    "rxcui",
    "spl_id",
    "spl_set_id",
    "substance_name",
    "unii",
)

# Columns excluded from each table's features: identifiers, keys, format codes and narratives.
NON_FEATURE_COLUMNS = {
    "patients": (
        "companynumb",
        "duplicate",
        "duplicatenumb",
        "duplicatesource",
        "fulfillexpeditecriteria",
        "narrativeincludeclinical",
        "patientonsetageunit",
        "receiptdateformat",
        "receivedateformat",
        "reporttype",
        "safetyreportid",
        "safetyreportversion",
        "transmissiondateformat",
    ),
    "drugs": (
        "application_number",
        "drug_key",
        "drugstartdate",
        "drugstartdateformat",
        "index",
        "package_ndc",
        "product_ndc",
        "safetyreportid",
        "spl_id",
        "spl_set_id",
    ),
    "reactions": ("index", "reaction_key", "safetyreportid"),
}

# Features known before a drug is administered, so they can predict its outcome without target leakage.
PRE_OUTCOME_FEATURES = {
    "patients": ("occurcountry", "patientsex", "patientonsetage", "patientweight"),
    "drugs": (
        "medicinalproduct",
        "activesubstancename",
        "drugindication",
        "drugadministrationroute",
        "drugdosageform",
    ),
}

# Provenance columns that the jobs add to record each row's source.
FILE_COLUMNS = ("file_id", "file_year", "file_quarter")
PROVENANCE_COLUMNS = (*FILE_COLUMNS, "position", "delivery_id", "delivered_at")

# All columns that the jobs may add to a report's source fields.
ADDED_COLUMNS = (
    *PROVENANCE_COLUMNS,
    "index",
    "drug_key",
    "reaction_key",
    "load",
    "read_slice",
    "write_attempt",
)


def _struct(*fields: str | tuple[str, DataType]) -> StructType:
    """Build a StructType from field names or (name, type) pairs, defaulting to StringType."""
    return StructType(
        [
            StructField(f, StringType()) if isinstance(f, str) else StructField(*f)
            for f in fields
        ]
    )


RECURRENCE_SCHEMA = _struct("drugrecuraction")

DRUG_SCHEMA = _struct(
    "medicinalproduct",
    "drugcharacterization",
    ("activesubstance", _struct("activesubstancename")),
    "drugindication",
    "drugadministrationroute",
    "drugdosageform",
    "drugdosagetext",
    "drugstructuredosagenumb",
    "drugstructuredosageunit",
    "drugstartdate",
    "drugstartdateformat",
    "drugenddate",
    "drugenddateformat",
    "actiondrug",
    ("drugrecurrence", ArrayType(RECURRENCE_SCHEMA)),
    ("product", _struct(*[(name, ArrayType(StringType())) for name in PRODUCT_LISTS])),
)

REACTION_SCHEMA = _struct(
    "reactionmeddrapt", "reactionmeddraversionpt", "reactionoutcome"
)

PATIENT_SCHEMA = _struct(
    "patientonsetage",
    "patientonsetageunit",
    "patientsex",
    "patientweight",
    ("summary", _struct("narrativeincludeclinical")),
    ("drug", ArrayType(DRUG_SCHEMA)),
    ("reaction", ArrayType(REACTION_SCHEMA)),
)

REPORT_SCHEMA = _struct(
    CASE_ID,
    "safetyreportversion",
    "companynumb",
    "duplicate",
    "fulfillexpeditecriteria",
    "reporttype",
    "occurcountry",
    "receivedate",
    "receivedateformat",
    "receiptdate",
    "receiptdateformat",
    "transmissiondate",
    "transmissiondateformat",
    "serious",
    "seriousnessdeath",
    "seriousnesshospitalization",
    ("primarysource", _struct("qualification", "reportercountry")),
    ("sender", _struct("senderorganization")),
    ("reportduplicate", _struct("duplicatesource", "duplicatenumb")),
    ("patient", PATIENT_SCHEMA),
)
