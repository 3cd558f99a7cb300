import os

from metrosense.plans.profile import PROFILE_SCHEMA, read_profile_csv, write_profile_csv


def test_csv_roundtrip_keeps_text_and_nulls(spark, scratch_dir):
    names = [f.split()[0] for f in PROFILE_SCHEMA.split(", ")]
    # Made-up profile rows with commas, quotes, apostrophes, non-ASCII and nulls.
    row = {n: None for n in names}
    a = dict(row, Segment="K'wallan_Link", geometry="LINESTRING (144.9 -37.8, 145 -37.81)",
             freewayName='Say "hi", Fwy', segment_name="Ártesá Rd, to 'B'", max_congestion_index=0.5,
             actual_travel_time=120, Closest_SA2_Name="Été", Closest_Weather_ID=80001, avg_pm25=4.25)
    b = dict(row, Segment="Empty")
    df = spark.createDataFrame([tuple(r[n] for n in names) for r in (a, b)], PROFILE_SCHEMA)
    path = os.path.join(scratch_dir, "profile_csv")
    write_profile_csv(df, path)
    back = read_profile_csv(spark, path)
    assert back.schema == df.schema
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
