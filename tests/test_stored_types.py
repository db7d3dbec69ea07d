"""Numbers beyond their column's precision are found in files that store them more widely."""

from pyspark.sql import functions as F

from haulage.plans import quality
from haulage.sources.schemas import OPERATIONAL
from haulage.sources.sinks import write_tables
from haulage.sources.tables import read_tables


def test_numbers_that_do_not_fit_are_reported(spark, sf0001, workdir):
    t = read_tables(spark, sf0001)
    key = t.vehicles.agg(F.min("vehicle_id")).first()[0]
    wide = t.vehicles.withColumn("capacity_kg", F.when(F.col("vehicle_id") == key, F.lit("123456789012.50").cast("decimal(14,2)"))
                                 .otherwise(F.col("capacity_kg").cast("decimal(14,2)")))
    write_tables({s.name: wide if s.name == "vehicles" else t[s.name] for s in OPERATIONAL}, workdir)
    found = quality.check_types(spark, workdir).where("rule = 'out_of_range'").collect()
    assert [tuple(r) for r in found] == [("vehicles", "out_of_range", "capacity_kg", key)]
