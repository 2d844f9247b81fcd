"""Schemas of the input tables. Every column is nullable unless its comment says otherwise."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(**types: type[DataType]) -> list[StructField]:
    return [StructField(name, data_type()) for name, data_type in types.items()]


# The fields of a reading, in the column order of delivered CSV files.
OBSERVATIONS = StructType(
    _fields(
        station_id=StringType,
        date_int=StringType,
        element=StringType,
        value=IntegerType,
        m_flag=StringType,
        q_flag=StringType,
        s_flag=StringType,
        obs_time=StringType,
    )
)

# The natural key of a reading. It is not unique: the archive may have multiple rows per key.
READING_KEY = ["station_id", "date_int", "element"]

# Raw lines of delivered files. No column is null, and line_id is unique.
OBSERVATION_LINES = StructType(
    _fields(line_id=LongType, file_name=StringType, line=StringType)
)

# The sender's manifest, one row per file. file_name is unique and never null.
DELIVERIES = StructType(
    _fields(
        file_name=StringType, announced_at=TimestampNTZType, declared_lines=LongType
    )
)

# Live messages. The first three columns are never null; rows sharing a message_id are duplicates.
OBSERVATION_FEED = StructType(
    _fields(message_id=LongType, sent_at=TimestampNTZType, withdrawn=BooleanType)
    + OBSERVATIONS.fields
)

# Daily summaries in wide format. row_id is unique and never null.
DAILY_WEATHER = StructType(
    _fields(
        row_id=LongType,
        station_id=StringType,
        obs_date=DateType,
        mintemp=DoubleType,
        maxtemp=DoubleType,
        humidity9am=IntegerType,
        humidity3pm=IntegerType,
        windspeed9am=IntegerType,
        windspeed3pm=IntegerType,
        rainfall=DoubleType,
        raintomorrow=StringType,
    )
)

# The station dimension table. station_id is unique and never null.
STATIONS = StructType(
    _fields(
        station_id=StringType,
        station_name=StringType,
        territory=StringType,
        latitude=DoubleType,
        longitude=DoubleType,
        elevation=DoubleType,
    )
)

# The unit and plausible raw value range of each element. element is unique and never null.
ELEMENT_CATALOG = StructType(
    _fields(
        element=StringType,
        description=StringType,
        unit=StringType,
        divisor=IntegerType,
        min_value=IntegerType,
        max_value=IntegerType,
    )
)

TABLE_SCHEMAS = {
    "observations": OBSERVATIONS,
    "observation_lines": OBSERVATION_LINES,
    "deliveries": DELIVERIES,
    "observation_feed": OBSERVATION_FEED,
    "daily_weather": DAILY_WEATHER,
    "stations": STATIONS,
    "element_catalog": ELEMENT_CATALOG,
}
