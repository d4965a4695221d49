"""Names and constants shared by the readers and analyses."""

from __future__ import annotations

from pyspark.sql import types as T

# Three-letter English month abbreviations, January first. A completion label's
# first three characters are looked up here, case-sensitively.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# The four study types the SQL analysis restricts its type counts to.
LISTED_TYPES = ["Interventional", "Observational", "Observational [Patient Registry]", "Expanded Access"]

# The nine fields of a registry record, in file order, as output column names.
REGISTRY_FIELDS = [
    "id", "sponsor", "status", "start", "completion",
    "type", "submission", "conditions", "interventions",
]

# Header names of a registry extract, in file order; index i names REGISTRY_FIELDS[i].
REGISTRY_HEADER = [
    "Id", "Sponsor", "Status", "Start", "Completion",
    "Type", "Submission", "Conditions", "Interventions",
]

# Header names a registry extract must carry for the analyses to run.
REGISTRY_REQUIRED = ["Id", "Sponsor", "Status", "Completion", "Type", "Conditions"]

# Header names of a penalty file, in file order; columns are their lower-case forms.
VIOLATION_HEADER = [
    "Company", "Parent_Company", "Penalty_Amount", "Penalty_Year", "Offense_Group",
    "Secondary_Offense", "HQ_Country_of_Parent", "HQ_State_of_Parent", "Description",
]
VIOLATION_FIELDS = [name.lower() for name in VIOLATION_HEADER]

# Header names a penalty file must carry.
VIOLATION_REQUIRED = ["Parent_Company", "Secondary_Offense", "HQ_Country_of_Parent", "HQ_State_of_Parent"]

# All twelve columns of a parsed registry row as stored in the trials table.
TRIALS_COLUMNS = REGISTRY_FIELDS + ["release", "source_file", "loaded_at"]

TRIALS_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in REGISTRY_FIELDS + ["release", "source_file"]]
    + [T.StructField("loaded_at", T.TimestampType(), True)]
)

LANDED_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("value", T.StringType(), True),
])

BYTE_ORDER_MARK = "\ufeff"
