"""Table schemas and constraints.

`wall_time` is a site's local time in whole seconds, without a time zone; `ts` is an instant.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

KEY = ("site_id", "wall_time")

# Increases with each append, so it orders the loaded rows, which have no `row_id`.
LOAD_NO = "load_no"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, columns and constraints.

    Loads enforce the non-nullable fields and `max_lengths`.
    `load_fields` are extra columns populated by loads; they are null in rows from other writers.
    """

    name: str
    fields: list[StructField]
    load_fields: list[StructField] = field(default_factory=list)
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType(self.fields)

    @property
    def measurements(self) -> StructType:
        """The schema of the measurement columns: all fields except the key and the row id."""
        return StructType([f for f in self.fields if f.name not in ("row_id", *KEY)])

    def widened(self, *sensors: str) -> "TableSpec":
        """Return a copy with a nullable double column for each of `sensors` not in the schema."""
        new_columns = [
            name for name in dict.fromkeys(sensors) if name not in self.schema.names
        ]
        return replace(
            self, fields=self.fields + _optional_fields(DoubleType(), *new_columns)
        )


def _required_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type, nullable=False) for name in names]


def _optional_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


_KEY_FIELDS = _required_fields(LongType(), "site_id") + _required_fields(
    TimestampNTZType(), "wall_time"
)
_ROW_ID_AND_KEY_FIELDS = _optional_fields(LongType(), "row_id") + _KEY_FIELDS
_LOAD_FIELDS = _optional_fields(LongType(), LOAD_NO)
_LINEAGE_FIELDS = (
    _optional_fields(LongType(), "file_id")
    + _optional_fields(IntegerType(), "line_no")
    + _LOAD_FIELDS
)


def _event_fields(id_column: str) -> list[StructField]:
    return _required_fields(LongType(), id_column, "site_id") + _required_fields(
        TimestampType(), "ts"
    )


# The engine controller's columns, in table order.
_ENGINE_FIELDS = [
    *_required_fields(
        DoubleType(),
        "head_temperature_set_point_c",
        "head_control_temperature_c",
        "head_limit_temperature_c",
        "coolant_inlet_temperature_c",
        "coolant_outlet_temperature_c",
        "back_end_temperature_c",
        "ambient_temperature_c",
        "pcb_temperature_c",
        "coolant_flow_rate_l_min",
        *(f"{axis}_axis_vibration_magnitude_g" for axis in "xyz"),
        "power_w",
        "voltage_v",
        "current_a",
        "frequency_hz",
        "phase_angle",
        "energy_generated_kwh",
    ),
    *_required_fields(
        IntegerType(),
        "engine_running",
        "engine_demand",
        "heat_source_enabled",
        "heat_source_running",
        "automatic_reset_flag",
        "user_reset_flag",
        "service_reset_flag",
        "integrity_check_signal",
        "control_state",
        "active_error_code",
    ),
    *_required_fields(
        DoubleType(),
        "automatic_reset_time_s",
        "fan_set_point_rpm",
        "fan_speed_rpm",
        "fan_drive",
    ),
    *_required_fields(StringType(), "ecu_software_id", "vi_protection_software_id"),
    *_required_fields(DoubleType(), "device_operating_time_h", "engine_running_time_h"),
    *_required_fields(IntegerType(), "engine_starts", "engine_stops"),
    *_required_fields(
        DoubleType(),
        "average_site_voltage_v",
        "average_running_voltage_v",
        "external_modulation_signal",
        "heat_input_rate_s",
    ),
    *_required_fields(IntegerType(), "checksum_fail_count", "packet_count"),
    *_optional_fields(StringType(), "comments"),
]

# The weather station's columns, in export order. `co` holds carbon dioxide.
_WEATHER_COLUMNS = (
    "barometric_pressure_absolute",
    "barometric_pressure_relative",
    "indoor_temperature",
    "indoor_humidity",
    "outdoor_temperature",
    "outdoor_humidity",
    "dew_point",
    "heat_index",
    "wind_chill",
    "feels_like",
    "wind_direction",
    "wind_speed",
    "_10_min_avg",
    "wind_gust",
    "rain_rate",
    "hourly_rainfall",
    "daily_rainfall",
    "uv_index",
    "light_intensity",
    *(
        f"ch{n}_{quantity}"
        for n in range(1, 8)
        for quantity in ("temperature", "humidity", "dew_point", "heat_index")
    ),
    "last_strike",
    "lightning_distance",
    "lightning_hourly_count",
    *(
        f"lightning_total_in_{span}"
        for span in ("5_minutes", "30_minutes", "1_hour", "1_day")
    ),
    *(f"water_leakage_ch{n}" for n in range(1, 8)),
    "co_ch1",
    "co_sensor_battery_ch1",
    *(
        name
        for n in range(1, 5)
        for name in (
            f"pm2_5_ch{n}",
            f"pm10_ch{n}",
            f"pm_sensor_ch{n}_battery",
            f"pm_sensor_ch{n}_connect",
            f"pm_2_5_ch{n}_aqi",
            f"pm_10_ch{n}_aqi",
        )
    ),
    "hcho",
    "hcho_voc_sensor_battery",
    "co",
    "co_sensor_battery",
)

# The thermocouple numbers wired to each of a site's three loggers.
_LOGGER_CHANNELS = {
    1: (37, 41, 36, 39, 21, 30, 28, 23),
    2: (26, 32, 29, 35, 44, 34, 42, 33),
    3: (24, 27, 19, 20, 45, 43, 31, 25),
}

# The measured dish angles, followed by the tracker's target angles.
DISH_ANGLES = (
    "current_elevation_angle",
    "current_azimuth_angle",
    "sun_elevation_angle",
    "sun_azimuth_angle",
)

ENGINE = TableSpec(
    "stored_engine",
    _KEY_FIELDS + _ENGINE_FIELDS,
    _LINEAGE_FIELDS,
    max_lengths={"ecu_software_id": 50, "vi_protection_software_id": 50},
)
WEATHER = TableSpec(
    "stored_weather",
    _KEY_FIELDS + _optional_fields(DoubleType(), *_WEATHER_COLUMNS),
    _LINEAGE_FIELDS,
)
IRRADIANCE = TableSpec(
    "stored_irradiance",
    _ROW_ID_AND_KEY_FIELDS + _optional_fields(DoubleType(), "irradiance"),
    _LINEAGE_FIELDS,
)
DISH = TableSpec(
    "stored_dish",
    _ROW_ID_AND_KEY_FIELDS + _optional_fields(DoubleType(), *DISH_ANGLES),
    _LINEAGE_FIELDS,
)
METER = TableSpec(
    "stored_meter",
    _ROW_ID_AND_KEY_FIELDS
    + _optional_fields(LongType(), "power_produced", "battery_level"),
    _optional_fields(LongType(), "power_produced_latest") + _LOAD_FIELDS,
)
THERMOCOUPLES = {
    logger: TableSpec(
        f"stored_thermocouples_{logger}",
        _KEY_FIELDS + _optional_fields(DoubleType(), *(f"tc{n}_c" for n in channels)),
        _LINEAGE_FIELDS,
    )
    for logger, channels in _LOGGER_CHANNELS.items()
}
METER_HISTORY = TableSpec(
    "meter_history",
    _KEY_FIELDS
    + _optional_fields(
        LongType(), "power_produced", "power_produced_latest", "revision"
    )
    + _optional_fields(StringType(), "merge_action"),
)
LOGGED_POLLS = TableSpec(
    "logged_polls", _KEY_FIELDS + _required_fields(LongType(), "poll_id")
)

_COORDINATE_FIELDS = _optional_fields(DoubleType(), "latitude", "longitude")
_CORRECTION_SCHEMA = StructType(
    _optional_fields(TimestampType(), "entered_at") + _COORDINATE_FIELDS
)

SITES = TableSpec(
    "sites",
    _required_fields(LongType(), "site_id")
    + _optional_fields(StringType(), "time_zone", "link_type")
    + _COORDINATE_FIELDS
    + _optional_fields(ArrayType(_CORRECTION_SCHEMA), "corrections"),
)
DROP_FILES = TableSpec(
    "drop_files",
    _required_fields(LongType(), "file_id", "site_id")
    + _required_fields(StringType(), "folder", "file_name")
    + _required_fields(TimestampType(), "modified_at")
    + _required_fields(BinaryType(), "file_bytes"),
)
METER_RESPONSES = TableSpec(
    "meter_responses",
    _event_fields("response_id")
    + _optional_fields(IntegerType(), "http_status")
    + _optional_fields(StringType(), "response_body"),
)
TRACKER_POLLS = TableSpec(
    "tracker_polls", _event_fields("poll_id") + _optional_fields(StringType(), "reply")
)
TRACKER_COMMANDS = TableSpec(
    "tracker_commands",
    _event_fields("command_id")
    + _optional_fields(StringType(), "wire_text")
    + _optional_fields(BinaryType(), "wire_bytes"),
)
PULSE_TICKS = TableSpec(
    "pulse_ticks",
    _event_fields("tick_id")
    + _required_fields(StringType(), "axis")
    + _optional_fields(LongType(), "pulses")
    + _optional_fields(IntegerType(), "direction")
    + _optional_fields(DoubleType(), "set_angle"),
)
PIN_SAMPLES = TableSpec(
    "pin_samples",
    _event_fields("sample_id")
    + _required_fields(StringType(), "axis")
    + _required_fields(IntegerType(), "sensor")
    + _optional_fields(IntegerType(), "pin_level"),
)
