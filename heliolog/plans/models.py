"""Jobs that fit models on fleet data and return their results."""

from pyspark.sql import DataFrame, SparkSession

from heliolog.models.fault_warning import predict_fault_risk
from heliolog.models.light_sensor import calibrate_sensors, estimate_irradiance
from heliolog.models.power import predict_expected_power
from heliolog.models.regimes import assign_regimes
from heliolog.schemas import ENGINE, IRRADIANCE, WEATHER
from heliolog.warehouse import Warehouse


def robust_sensor_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each light sensor's gain and bias against its site's irradiance logger."""
    data = Warehouse(spark, data_dir)
    return calibrate_sensors(data.read(WEATHER), data.read(IRRADIANCE))


def fill_irradiance_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate irradiance from the light sensor, including where logger data is missing."""
    data = Warehouse(spark, data_dir)
    return estimate_irradiance(data.read(WEATHER), data.read(IRRADIANCE))


def engine_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster engine samples into four regimes by power, heat, coolant flow and vibration."""
    return assign_regimes(Warehouse(spark, data_dir).read(ENGINE))


def engine_power_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the expected power for each healthy sample to detect underperformance."""
    data = Warehouse(spark, data_dir)
    return predict_expected_power(data.read(ENGINE), data.read(IRRADIANCE))


def engine_fault_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk of a fault within ten minutes, holding each engine out of training."""
    return predict_fault_risk(Warehouse(spark, data_dir).read(ENGINE))
