"""Care close to home: who lives near whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.nearest import nearest
from skein.plans.accounts import account_latest, councillor_latest, patient_latest
from skein.plans.schedule import located_people
from skein.session import work_dir
from skein.sinks.files import stage


def patient_nearest_councillor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every located patient with the nearest located councillor and the
    distance between them, so that care can be arranged close to home."""
    accounts = stage(account_latest(spark, tables_dir).select("account_id", "latitude", "longitude", "region"), f"{work_dir(spark, 'homes')}/accounts")
    patients, councillors = (located_people(people(spark, tables_dir), accounts, "id", "") for people in (patient_latest, councillor_latest))
    return nearest(patients, councillors).select(F.col("id").alias("patients_id"), F.col("nearest_id").alias("councilors_id"), "distance_km")
