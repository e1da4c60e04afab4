"""Schema definitions for the source, staging and target tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
INT = IntegerType()
MONEY = DecimalType(18, 2)
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a flat schema from ``base_fields`` followed by one nullable field per keyword."""
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


CUSTOMER_LINK = build_schema(
    location_name=TEXT,
    link_id=TEXT,
    customer_id=TEXT,
    customer_name=TEXT,
    link_name=TEXT,
    customer_address=TEXT,
    contact=TEXT,
)
EMPLOYEE = build_schema(
    employee_id=LONG,
    full_name=TEXT,
    mobile_no=TEXT,
    official_email=TEXT,
    location_name=TEXT,
    designation_name=TEXT,
)
BILLING_CUSTOMER = build_schema(
    customer_id=TEXT,
    customer_name=TEXT,
    address=TEXT,
    mobile=TEXT,
    email=TEXT,
    is_without_onu=BOOLEAN,
)
SURVEY = build_schema(
    link_name=TEXT,
    item_code=TEXT,
    link_record_id=LONG,
    link_id=TEXT,
    otc=MONEY,
    mrc=MONEY,
    quantity=INT,
    location_type=INT,
    address=TEXT,
)
LINK_SITES = build_schema(
    link_record_id=LONG,
    link_name=TEXT,
    link_id=TEXT,
    otc=MONEY,
    mrc=MONEY,
    address=TEXT,
)
COMPANY = build_schema(
    company_id=TEXT,
    company_name=TEXT,
    contact_person=TEXT,
    contact_phone=TEXT,
    contact_email=TEXT,
    status=INT,
)
CIRCUIT = build_schema(
    company_id=TEXT, circuit_id=TEXT, location_name=TEXT, address=TEXT
)
USER = build_schema(employee_id=LONG, full_name=TEXT, official_email=TEXT)

# Each target has its source columns plus a target-only `remark` column that no source writes.
TARGETS = {
    "tgt_customer_link": build_schema(*CUSTOMER_LINK, remark=TEXT),
    "tgt_employee": build_schema(*EMPLOYEE, remark=TEXT),
    "tgt_billing_customer": build_schema(*BILLING_CUSTOMER, remark=TEXT),
    "tgt_survey": build_schema(*SURVEY, remark=TEXT),
    "tgt_company": build_schema(*COMPANY, remark=TEXT),
    "tgt_circuit": build_schema(*CIRCUIT, remark=TEXT),
    "tgt_user": build_schema(*USER, remark=TEXT),
}

SOURCES = {
    "erp_customer": build_schema(
        cust_record_id=LONG, customer_id=TEXT, customer_name=TEXT, customer_address=TEXT
    ),
    "erp_link": build_schema(
        link_record_id=LONG,
        cust_record_id=LONG,
        link_id=TEXT,
        link_name=TEXT,
        location_name=TEXT,
        service_id=INT,
        otc=MONEY,
        mrc=MONEY,
    ),
    "erp_link_site": build_schema(
        link_record_id=LONG,
        location_type=INT,
        address=TEXT,
        contact_name=TEXT,
        contact_no=TEXT,
    ),
    "erp_equipment": build_schema(
        link_record_id=LONG, item_code=TEXT, quantity=INT, location_type=INT
    ),
    "erp_employee": build_schema(
        employee_id=LONG,
        full_name=TEXT,
        mobile_no=TEXT,
        official_email=TEXT,
        location_id=LONG,
        func_designation_id=LONG,
    ),
    "erp_location": build_schema(location_id=LONG, location_name=TEXT),
    "erp_designation": build_schema(designation_id=LONG, designation_name=TEXT),
    "erp_client": build_schema(
        customer_id=TEXT,
        company_name=TEXT,
        contact_person=TEXT,
        mobile=TEXT,
        email=TEXT,
        status=INT,
    ),
    "erp_client_service": build_schema(
        customer_id=TEXT, circuit_id=TEXT, company_branch=TEXT, setup_address=TEXT
    ),
    "billing_customer": build_schema(
        *BILLING_CUSTOMER, snapshot_no=INT, landed_at=TIMESTAMP
    ),
    "sync_log": build_schema(
        line_id=LONG, installation=TEXT, logged_at=TIMESTAMP, message=TEXT
    ),
}
