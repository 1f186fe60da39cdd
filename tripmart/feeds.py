"""Declared schemas of the trip feeds and what distinguishes each feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

TS = T.TimestampNTZType()


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Green (street-hail) feed: the 20 columns in file order.
GREEN_COLUMNS = [
    ("VendorID", T.IntegerType()), ("lpep_pickup_datetime", TS), ("lpep_dropoff_datetime", TS),
    ("store_and_fwd_flag", T.StringType()), ("RatecodeID", T.IntegerType()),
    ("PULocationID", T.IntegerType()), ("DOLocationID", T.IntegerType()),
    ("passenger_count", T.IntegerType()), ("trip_distance", T.DoubleType()),
    ("fare_amount", T.DoubleType()), ("extra", T.DoubleType()), ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()), ("tolls_amount", T.DoubleType()), ("ehail_fee", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()), ("total_amount", T.DoubleType()),
    ("payment_type", T.IntegerType()), ("trip_type", T.IntegerType()),
    ("congestion_surcharge", T.DoubleType()),
]

# Yellow (medallion) feed: the 18 columns in file order.
YELLOW_COLUMNS = [
    ("VendorID", T.IntegerType()), ("tpep_pickup_datetime", TS), ("tpep_dropoff_datetime", TS),
    ("passenger_count", T.IntegerType()), ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.IntegerType()), ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()), ("DOLocationID", T.IntegerType()),
    ("payment_type", T.IntegerType()), ("fare_amount", T.DoubleType()), ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()), ("tip_amount", T.DoubleType()), ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()), ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
]

# For-hire vehicle feed: 7 columns.
FHV_COLUMNS = [
    ("dispatching_base_num", T.StringType()), ("pickup_datetime", TS), ("dropOff_datetime", TS),
    ("PUlocationID", T.LongType()), ("DOlocationID", T.LongType()), ("SR_Flag", T.LongType()),
    ("Affiliated_base_number", T.StringType()),
]

# High-volume for-hire feed: 7 columns.
HVFHV_COLUMNS = [
    ("hvfhs_license_num", T.StringType()), ("dispatching_base_num", T.StringType()),
    ("pickup_datetime", TS), ("dropoff_datetime", TS),
    ("PULocationID", T.IntegerType()), ("DOLocationID", T.IntegerType()),
    ("SR_Flag", T.StringType()),
]

FILENAME = ("filename", T.StringType())

ZONES_SCHEMA = _schema([
    ("locationid", T.IntegerType()), ("borough", T.StringType()),
    ("zone", T.StringType()), ("service_zone", T.StringType()),
])

BASE_REGISTRY_SCHEMA = _schema([
    ("base_num", T.StringType()), ("snapshot_date", T.DateType()), ("base_name", T.StringType()),
    ("dba_name", T.StringType()), ("license_status", T.StringType()), ("borough", T.StringType()),
    ("fleet_size", T.IntegerType()), ("phone", T.StringType()),
])

TRIP_EVENTS_SCHEMA = _schema([
    ("event_key", T.StringType()), ("event_value", T.StringType()), ("event_ts", TS),
])


@dataclass(frozen=True)
class Feed:
    """What a job needs to know about one trip feed."""

    name: str
    table: str
    columns: list
    pickup: str
    dropoff: str
    pickup_location: str
    dropoff_location: str
    vendor: str
    descriptions: dict

    @property
    def schema(self) -> T.StructType:
        return _schema(self.columns)

    @property
    def schema_with_filename(self) -> T.StructType:
        return _schema(self.columns + [FILENAME])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def fingerprint_columns(self) -> list[str]:
        """Columns whose values identify a delivered trip row."""
        return [self.vendor, self.pickup, self.dropoff, self.pickup_location, self.dropoff_location]

    def file_name(self, year: int, month: int) -> str:
        return f"{self.name}_tripdata_{year:04d}-{month:02d}.csv"


_COMMON_DESCRIPTIONS = {
    "unique_row_id": "Hash that names a trip: who drove it, when, and between which zones",
    "filename": "CSV file of the month in which the row arrived",
    "VendorID": "Company whose equipment sent the row; missing on about one row in a hundred",
    "passenger_count": "How many people rode along; not always known",
    "trip_distance": "Miles driven; a few values are absurdly large",
    "RatecodeID": "Tariff code; 99 stands for none given",
    "store_and_fwd_flag": "Y where the row was sent later, N where it was sent at once",
    "PULocationID": "Id of the zone where the ride began, as in taxi_zones",
    "DOLocationID": "Id of the zone where the ride ended, as in taxi_zones",
    "payment_type": "Way of paying, as a code that payment_type_description spells out",
    "fare_amount": "Price of the ride before extras, in dollars; refunds are negative",
    "extra": "Sum of small additions to the fare, in dollars",
    "mta_tax": "Transit tax, in dollars",
    "tip_amount": "Tip in dollars; what the tip model predicts",
    "tolls_amount": "Road and bridge tolls, in dollars",
    "ehail_fee": "Fee for booking by app; never filled",
    "improvement_surcharge": "Fixed amount per ride that pays for better cabs, in dollars",
    "total_amount": "What the rider was billed, in dollars; may differ from the sum of its parts by a cent",
    "congestion_surcharge": "Charge for driving in crowded areas, in dollars; empty in 2019",
    "trip_type": "How the cab was found: 1 on the street, 2 by a call",
    "lpep_pickup_datetime": "Start of the ride, local wall clock",
    "lpep_dropoff_datetime": "End of the ride, local wall clock",
    "tpep_pickup_datetime": "Start of the ride, local wall clock",
    "tpep_dropoff_datetime": "End of the ride, local wall clock",
    "dispatching_base_num": "Base that sent the car, B and five digits, as in base_registry",
    "pickup_datetime": "Start of the ride, local wall clock",
    "dropOff_datetime": "End of the ride, local wall clock",
    "dropoff_datetime": "End of the ride, local wall clock",
    "PUlocationID": "Id of the zone where the ride began; empty on every fourth row",
    "DOlocationID": "Id of the zone where the ride ended; empty on every eighth row",
    "SR_Flag": "Set where strangers shared the car",
    "Affiliated_base_number": "Base that the car belongs to",
    "hvfhs_license_num": "Licence of the ride-hailing company",
}

GREEN = Feed("green", "green_trips", GREEN_COLUMNS, "lpep_pickup_datetime", "lpep_dropoff_datetime",
             "PULocationID", "DOLocationID", "VendorID", _COMMON_DESCRIPTIONS)
YELLOW = Feed("yellow", "yellow_trips", YELLOW_COLUMNS, "tpep_pickup_datetime", "tpep_dropoff_datetime",
              "PULocationID", "DOLocationID", "VendorID", _COMMON_DESCRIPTIONS)
FHV = Feed("fhv", "fhv_trips", FHV_COLUMNS, "pickup_datetime", "dropOff_datetime",
           "PUlocationID", "DOlocationID", "dispatching_base_num", _COMMON_DESCRIPTIONS)
HVFHV = Feed("hvfhv", "hvfhv_trips", HVFHV_COLUMNS, "pickup_datetime", "dropoff_datetime",
             "PULocationID", "DOLocationID", "dispatching_base_num", _COMMON_DESCRIPTIONS)

FEEDS = {f.name: f for f in (GREEN, YELLOW, FHV, HVFHV)}


def feed(name: str) -> Feed:
    try:
        return FEEDS[name.lower()]
    except KeyError:
        raise ValueError(f"unknown feed {name!r}; expected one of {sorted(FEEDS)}") from None
