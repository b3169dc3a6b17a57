"""Declared schemas for all inputs. Keys are strings to preserve leading zeros; timestamps have no time zone."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP_NTZ = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A request's core attributes and current status. Status messages share these columns.
_REQUEST_STATE_FIELDS = {
    "request_id": STRING,
    "patient_id": STRING,
    "provider_npi": STRING,
    "payer_id": STRING,
    "procedure_code": STRING,
    "submitted_at": TIMESTAMP_NTZ,
    "decided_at": TIMESTAMP_NTZ,
    "status": STRING,
    "is_urgent": BOOLEAN,
    "denial_reason_code": STRING,
    "denial_reason_text": STRING,
}
REQUEST_STATE_COLUMNS = tuple(_REQUEST_STATE_FIELDS)

REQUESTS = _build_schema(
    **_REQUEST_STATE_FIELDS,
    elapsed_hours=DOUBLE,
    sla_limit_hours=INT,
    sla_breach_flag=BOOLEAN,
    approaching_breach=BOOLEAN,
    days_pending=DOUBLE,
    auto_approve_score=DOUBLE,
    created_at=TIMESTAMP_NTZ,
)
REQUEST_COLUMNS = tuple(REQUESTS.names)

PAYERS = _build_schema(
    payer_id=STRING, payer_name=STRING, avg_response_hrs=DOUBLE, base_denial_rate=DOUBLE
)
PROCEDURES = _build_schema(
    procedure_code=STRING, description=STRING, specialty=STRING, high_denial=BOOLEAN
)
PROVIDERS = _build_schema(
    provider_npi=STRING,
    provider_name=STRING,
    specialty=STRING,
    state=STRING,
    organization=STRING,
)
DENIAL_REASONS = _build_schema(denial_reason_code=STRING, reason_label=STRING)

MESSAGES = _build_schema(
    update_id=LONG,
    **_REQUEST_STATE_FIELDS,
    changed_at=TIMESTAMP_NTZ,
    received_at=TIMESTAMP_NTZ,
)
FORMS = _build_schema(
    form_id=LONG,
    patient_id=STRING,
    patient_name=STRING,
    patient_age=INT,
    patient_sex=STRING,
    provider_npi=STRING,
    payer_id=STRING,
    procedure_code=STRING,
    clinical_notes=STRING,
    is_urgent=BOOLEAN,
    submitted_at=TIMESTAMP_NTZ,
)
CSV_LINES = _build_schema(line_id=LONG, file_name=STRING, line_no=INT, line_text=STRING)
TICKS = _build_schema(as_of=TIMESTAMP_NTZ)

SCHEMAS_BY_TABLE = {
    "pa_requests": REQUESTS,
    "payers": PAYERS,
    "procedure_codes": PROCEDURES,
    "providers": PROVIDERS,
    "denial_reasons": DENIAL_REASONS,
    "request_updates": MESSAGES,
    "request_forms": FORMS,
    "request_csv_lines": CSV_LINES,
}
