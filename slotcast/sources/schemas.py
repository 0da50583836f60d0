"""Schema definitions and validation for all input tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_DATE = DateType()
_MOMENT = TimestampNTZType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, dtype) for name, dtype in column_types.items()]
    )


_APPOINTMENT_FIELDS = dict(
    appointmentid=_ID,
    parentappointmentid=_ID,
    appointmenttypeid=_ID,
    departmentid=_ID,
    schedulingproviderid=_ID,
    patientid=_ID,
    claimid=_ID,
    appointmentdate=_DATE,
    appointmentstarttime=_TEXT,
    appointmentstatus=_TEXT,
    appointmentcreateddatetime=_MOMENT,
    appointmentscheduleddatetime=_MOMENT,
    appointmentcancelleddatetime=_MOMENT,
    appointmentcancelreason=_TEXT,
    frozenyn=_TEXT,
    appointmentfrozenreason=_TEXT,
)

APPOINTMENT_COLUMNS = tuple(_APPOINTMENT_FIELDS)

SCHEMAS = {
    "appointment": _build_schema(**_APPOINTMENT_FIELDS),
    "appointment_feed": _build_schema(
        changeid=_ID, changeddatetime=_MOMENT, deletedyn=_TEXT, **_APPOINTMENT_FIELDS
    ),
    "appointmenttype": _build_schema(
        appointmenttypeid=_ID,
        appointmenttypename=_TEXT,
        appointmenttypeclass=_TEXT,
        duration=_INT,
    ),
    "department": _build_schema(
        departmentid=_ID, departmentname=_TEXT, longitude=_DOUBLE, latitude=_DOUBLE
    ),
    "provider": _build_schema(
        providerid=_ID,
        schedulingname=_TEXT,
        providerfirstname=_TEXT,
        providerlastname=_TEXT,
        specialty=_TEXT,
        providertypecategory=_TEXT,
        providertype=_TEXT,
        entitytype=_TEXT,
    ),
    "patient": _build_schema(
        patientid=_ID,
        enterpriseid=_ID,
        dob=_DATE,
        sex=_TEXT,
        zip=_TEXT,
        language=_TEXT,
        cdcethnicitycode=_TEXT,
        ethnicity=_TEXT,
        cdcracecode=_TEXT,
        race=_TEXT,
        donotcallyn=_TEXT,
        maritalstatus=_TEXT,
        registrationdate=_DATE,
        providergroupid=_ID,
        unconfirmedfamilysize=_INT,
        unconfirmedyearlyincome=_DOUBLE,
        smsoptindate=_DATE,
        patientstatus=_TEXT,
        testpatientyn=_TEXT,
    ),
    "claim_transaction": _build_schema(claimid=_ID, procedurecode=_TEXT),
    "procedurecode": _build_schema(
        procedurecode=_TEXT, procedurecodedescription=_TEXT, procedurecodegroup=_TEXT
    ),
    "zip_centroid": _build_schema(zipcode=_TEXT, lng=_DOUBLE, lat=_DOUBLE),
    "risk_score": _build_schema(
        appointmentid=_ID, modelname=_TEXT, probability=_DOUBLE, scoreddatetime=_MOMENT
    ),
    "model_weight": _build_schema(
        modelname=_TEXT, feature=_TEXT, featurelevel=_TEXT, coefficient=_DOUBLE
    ),
    "working_slot": _build_schema(
        appointmentid=_ID,
        appointmentdate=_DATE,
        schedulingname=_TEXT,
        appointmentstarttime=_TEXT,
        appointmentcreateddatetime=_MOMENT,
        appointmentstatus=_TEXT,
        appointment_status_cat=_TEXT,
        slot_noshow=_INT,
        slot_open=_INT,
        patientid=_ID,
        specialty=_TEXT,
        departmentname=_TEXT,
        department_longitude=_DOUBLE,
        department_latitude=_DOUBLE,
    ),
}

SCHEDULING_TABLES = (
    "appointment",
    "appointmenttype",
    "department",
    "provider",
    "patient",
)
BILLING_TABLES = ("claim_transaction", "procedurecode")
WAREHOUSE_TABLES = SCHEDULING_TABLES + BILLING_TABLES

_NARROWER_TYPES = {
    _ID: (ByteType(), ShortType(), _INT),
    _INT: (ByteType(), ShortType()),
    _DOUBLE: (FloatType(),),
}


class SchemaError(ValueError):
    """Raised when a required column is missing, duplicated or has an incompatible type."""


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate a DataFrame and return the table's declared columns, lowercased and in schema order.

    Column names match case-insensitively, extra columns are dropped and narrower numeric types are
    upcast. All other mismatches are reported in a single ``SchemaError``.
    """
    expected, actual = SCHEMAS[table], df.schema
    if actual == expected:
        return df
    errors = list(
        filter(None, (_describe_mismatch(field, actual) for field in expected))
    )
    if errors:
        raise SchemaError(f"table {table} does not fit its schema: {'; '.join(errors)}")
    source_fields = {field.name.lower(): field for field in actual}

    def cast_field(field: StructField) -> Column:
        source = source_fields[field.name]
        return (
            df[source.name]
            .cast(field.dataType)
            .alias(field.name, metadata=source.metadata)
        )

    return df.select(*map(cast_field, expected))


def _describe_mismatch(expected: StructField, actual: StructType) -> str | None:
    actual_types = [
        field.dataType for field in actual if field.name.lower() == expected.name
    ]
    if not actual_types:
        return f"column {expected.name} is missing"
    if len(actual_types) > 1:
        return f"column {expected.name} appears {len(actual_types)} times"
    if not _is_compatible_type(actual_types[0], expected.dataType):
        expected_type = expected.dataType.simpleString()
        return f"column {expected.name} is {actual_types[0].simpleString()}, not {expected_type}"
    return None


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    # SQL warehouses commonly report integers as decimals with scale 0.
    if isinstance(actual, DecimalType):
        return actual.scale == 0 and expected in (_ID, _INT)
    return actual == expected or actual in _NARROWER_TYPES.get(expected, ())
