"""Explicit schemas and string column widths for all inputs. Schemas are never inferred."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Billing strings are truncated to these widths, in characters, when loaded into the warehouse.
ID_WIDTH = 32
STATUS_WIDTH = 32
CLASS_WIDTH = 64
RATE_WIDTH = 16
LAMP_WIDTH = 64

# Every column of an importer table is a string of at most this many characters.
IMPORTER_WIDTH = 50

# String column widths declared by the GIS export.
INVENTORY_WIDTHS = {
    "street": 64,
    "subtype_cd": 32,
    "manufacturer": 64,
    "model": 64,
    "light_type": 16,
    "image_path": 256,
    "tag_number": 16,
    "pole": 32,
    "comments": 128,
    "bracket_type": 16,
    "banners": 32,
    "circuit": 16,
}


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


BILLING_CONNECTIONS = schema_of(
    location_id=StringType(),
    equipment_id=StringType(),
    connection_date=TimestampNTZType(),
    disconnection_date=TimestampNTZType(),
    connection_status=StringType(),
    consumption=DecimalType(19, 5),
)

BILLING_EQUIPMENT = schema_of(equipment_id=StringType(), equipment_class=StringType())

RATE_HISTORY = schema_of(
    location_id=StringType(),
    equipment_id=StringType(),
    connect_seq=IntegerType(),
    rate_code=StringType(),
)

CONNECTION_CHANGES = schema_of(
    change_id=LongType(),
    change_type=StringType(),
    changed_at=TimestampNTZType(),
    posted_at=TimestampNTZType(),
    **{field.name: field.dataType for field in BILLING_CONNECTIONS},
)

RATE_WATTAGE = schema_of(
    bill_rate=StringType(),
    es_rate=StringType(),
    light_type=StringType(),
    wattage=IntegerType(),
    nominal_wattage=IntegerType(),
)

# The same lookup with the column names of the manually maintained file, which the raw layer preserves.
RATE_WATTAGE_FILE = schema_of(
    BillRate=StringType(),
    ESRate=StringType(),
    LightType=StringType(),
    Wattage=IntegerType(),
    NominalWattage=IntegerType(),
)

DARKNESS_DAILY = schema_of(
    month_num=ShortType(), day_num=ShortType(), darkness_hours=DecimalType(6, 4)
)

INVENTORY = schema_of(
    object_id_1=LongType(),
    object_id=LongType(),
    street=StringType(),
    kwh_hr=DoubleType(),
    subtype_cd=StringType(),
    manufacturer=StringType(),
    model=StringType(),
    light_type=StringType(),
    image_path=StringType(),
    date_installed=DateType(),
    tag_number=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    pole=StringType(),
    lumens=IntegerType(),
    wattage=IntegerType(),
    comments=StringType(),
    bracket_type=StringType(),
    banners=StringType(),
    circuit=StringType(),
)

EXPORT_LINES = schema_of(
    line_id=LongType(),
    file_name=StringType(),
    line_no=IntegerType(),
    line_text=StringType(),
)

# Parquet tables in a data directory.
TABLES = {
    "billing_connections": BILLING_CONNECTIONS,
    "billing_equipment": BILLING_EQUIPMENT,
    "rate_history": RATE_HISTORY,
    "connection_changes": CONNECTION_CHANGES,
    "rate_wattage": RATE_WATTAGE,
    "darkness_daily": DARKNESS_DAILY,
    "street_lights": INVENTORY,
    "street_lights_prior": INVENTORY,
    "light_export_lines": EXPORT_LINES,
}

# Inputs that arrive as CSV files with a header row and are reloaded on every run.
SEEDS = {
    "rate_wattage": RATE_WATTAGE_FILE,
    "darkness_daily": DARKNESS_DAILY,
    "street_lights": INVENTORY,
}
